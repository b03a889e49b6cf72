"""Base classes for streaming jobs: checkpointing, exactly-once batches and deduplication of redelivered changes.

The jobs set no watermark because changes must be processed however late they arrive. Executor state could
therefore never be evicted, so the jobs keep all state in their own tables instead.
"""

from abc import ABC, abstractmethod
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from surebook.functions.dates import utc_date
from surebook.functions.quoting import is_in
from surebook.operators.joins import find_new_rows
from surebook.sources import files
from surebook.sources.batches import CompactedTable


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under one folder."""

    # Name of the input table the job consumes.
    source_table = "policy_changes"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start_from(self, extract_df: DataFrame) -> None:
        """Write the initial state, for jobs that bootstrap from an extract. Idempotent."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Runs at ``trigger_interval`` (e.g. "1 minute") if given, else until caught up."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.writer(stream_df)
            .trigger(**trigger)
            .start(checkpointLocation=f"{self.folder}/progress")
        )


class MicroBatchJob(StreamJob):
    """A job that writes each micro-batch by batch ID, so that its tables skip batches replayed after a failure."""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply row-level transformations. Columns dropped here are pruned from the source scan."""
        return stream_df

    @abstractmethod
    def store(self, df: DataFrame, batch_id: int) -> None:
        """Write one prepared micro-batch. Batch IDs start at 1 because 0 is reserved for a table's initial state."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return self.prepare(stream_df).writeStream.foreachBatch(
            lambda df, epoch_id: self.store(df, epoch_id + 1)
        )


class ChangeLedger(CompactedTable):
    """A table deduplicated on ``change_id``, regardless of how late or how often a change is delivered."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, compact_after: int = 64
    ):
        super().__init__(
            spark, folder, f"{schema}, received_on date", "received_on", compact_after
        )

    def add(self, changes_df: DataFrame, batch_id: int) -> None:
        """Append changes that are not already stored. The input needs ``received_at`` as well as the table's columns.

        A redelivery is an exact duplicate, including its original arrival time. Deduplication therefore opens only
        batches with matching months and reads only the matching dates, so its cost does not grow with history.
        """
        if self.has(batch_id):
            return
        df = changes_df.withColumn("received_on", utc_date("received_at")).select(
            *self.columns
        )
        dates = [
            row.received_on for row in df.select("received_on").distinct().collect()
        ]
        prior_batch_ids = self._enter_in_month_index(dates, batch_id)
        if prior_batch_ids:
            new_df = find_new_rows(
                df,
                self.read_batches(prior_batch_ids).filter(is_in("received_on", dates)),
                "change_id",
            )
        else:
            new_df = df.distinct()
        self.append(new_df, batch_id)

    def _enter_in_month_index(self, dates: list[date], batch_id: int) -> list[int]:
        """Index this batch under each month in ``dates`` and return the committed batch IDs for those months."""
        indexed_ids = set()
        for month_path in {f"{self.folder}/_months/{day:%Y-%m}" for day in dates}:
            indexed_ids.update(map(int, files.list_folder(self.spark, month_path)))
            files.touch(self.spark, f"{month_path}/{batch_id}")
        return sorted(filter(self.has, indexed_ids))
