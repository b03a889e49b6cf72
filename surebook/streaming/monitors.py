"""Streaming metrics. Each micro-batch applies its delta to a small aggregate table, avoiding a full recompute."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, window

from surebook.feed.books import CHANGE_ORDER, IS_DELETE, PolicyBook
from surebook.functions.dates import utc_date, utc_midnight
from surebook.lapse.rates import (
    lapse_count_aggregates,
    sum_lapse_counts,
    with_lapse_rate,
)
from surebook.operators.gate import status_counts
from surebook.policy.gold import is_lapse_eligible, is_lapsed
from surebook.policy.rules import POLICY_GATE
from surebook.policy.schema import SEGMENT_COLUMNS, schema_of
from surebook.sources.batches import DELETED, BatchedTable
from surebook.streaming.base import ChangeLedger, MicroBatchJob


class QualityWindows(MicroBatchJob):
    """Counts changed records by status and channel over seven-day sliding windows starting every UTC midnight.

    ``alert`` is set when a window's blocked share exceeds ``alert_share``. Late changes update earlier windows.
    """

    _WINDOWS = (
        "window_start timestamp, distribution_channel string, window_end timestamp, "
        "passed bigint, degraded bigint, blocked bigint, blocked_share double, alert boolean"
    )

    def __init__(self, spark: SparkSession, folder: str, alert_share: float = 0.05):
        super().__init__(spark, folder)
        self.alert_share = alert_share
        ledger_schema = "change_id bigint, changed_on date, distribution_channel string, dq_status string"
        self.counted = ChangeLedger(spark, f"{folder}/counted", ledger_schema)
        self.windows = BatchedTable(spark, f"{folder}/windows", self._WINDOWS)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return POLICY_GATE.grade(stream.filter(f"NOT {IS_DELETE}")).select(
            "change_id",
            "received_at",
            utc_date("changed_at").alias("changed_on"),
            "distribution_channel",
            "dq_status",
        )

    def store(self, df: DataFrame, batch_id: int) -> None:
        self.counted.add(df, batch_id)
        count_cols = ["passed", "degraded", "blocked"]
        # Pre-aggregate by day so that only daily counts, not individual changes, fan out to seven windows.
        delta_df = (
            self.counted.read_batches([batch_id])
            .groupBy("changed_on", "distribution_channel")
            .agg(*status_counts())
            .withColumn("week", window(utc_midnight("changed_on"), "7 days", "1 day"))
            .selectExpr(
                "week.start AS window_start",
                "distribution_channel",
                "week.end AS window_end",
                *count_cols,
            )
        )
        updated_df = (
            delta_df.unionByName(
                self.windows.read_last(batch_id - 1).select(*delta_df.columns)
            )
            .groupBy("window_start", "distribution_channel", "window_end")
            .agg(*(F.sum(name).alias(name) for name in count_cols))
            .withColumn(
                "blocked_share", expr("blocked / (passed + degraded + blocked)")
            )
            .withColumn("alert", col("blocked_share") > self.alert_share)
        )
        self.windows.append(updated_df, batch_id)

    def result(self) -> DataFrame:
        return self.windows.read_last()


class _EligiblePolicies(PolicyBook):
    """Tracks the segment and status of lapse-eligible policies only."""

    read_columns = [*SEGMENT_COLUMNS, "policy_status", "age", "sum_assured_gbp"]
    stored_columns = remembered_columns = [*SEGMENT_COLUMNS, "policy_status"]

    def holds(self) -> Column:
        return POLICY_GATE.admits() & is_lapse_eligible().eqNullSafe(True)


class LiveLapseRates(MicroBatchJob):
    """Maintains lapse rates by product and channel across lapses, reinstatements, segment changes and removals."""

    _RATES = f"{schema_of(SEGMENT_COLUMNS)}, lapsed_count bigint, eligible_count bigint, lapse_rate double"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.book = _EligiblePolicies(spark, f"{folder}/book")
        self.rates = BatchedTable(spark, f"{folder}/rates", self._RATES)

    def start_from(self, extract_df: DataFrame) -> None:
        """Bootstrap the eligible policies and their lapse rates from the extract, unless already loaded."""
        self.book.start_from(extract_df)
        self.rates.append(
            with_lapse_rate(
                self.book.read()
                .groupBy(*SEGMENT_COLUMNS)
                .agg(*lapse_count_aggregates())
            ),
            0,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            "policy_id", "change_type", *CHANGE_ORDER, *self.book.read_columns
        )

    def store(self, df: DataFrame, batch_id: int) -> None:
        self.book.merge(df, batch_id)
        upserts = self.book.table.upserted(batch_id)
        added = upserts.filter(f"NOT {DELETED}").selectExpr(
            *self.book.stored_columns, "1 AS eligible_count"
        )
        removed = upserts.filter("replaced IS NOT NULL").selectExpr(
            "replaced.*", "-1 AS eligible_count"
        )
        delta = added.unionByName(removed).withColumn(
            "lapsed_count", is_lapsed().cast("int") * col("eligible_count")
        )
        counts = delta.unionByName(
            self.rates.read_last(batch_id - 1), allowMissingColumns=True
        )
        updated_counts = (
            counts.groupBy(*SEGMENT_COLUMNS)
            .agg(*sum_lapse_counts())
            .filter("eligible_count > 0")
        )
        self.rates.append(with_lapse_rate(updated_counts), batch_id)

    def result(self) -> DataFrame:
        return self.rates.read_last()
