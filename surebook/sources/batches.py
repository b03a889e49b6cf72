"""Parquet tables for incremental jobs, partitioned by batch ID.

A batch is committed once its folder contains a ``_SUCCESS`` marker. A job that fails midway therefore leaves
the table unchanged, and a replayed batch is detected and skipped. Committed folders are never
rewritten. Concurrent writers are not supported.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from surebook.functions.quoting import is_in, sql_literal
from surebook.operators.frames import literal_rows, union_all
from surebook.operators.grouping import latest_per_key
from surebook.operators.joins import build_key_set
from surebook.sources import files
from surebook.sources.workspace import new_scratch_path, materialize

BATCH = "batch"
DELETED = "is_deleted"


class BatchedTable:
    """An append-only table with exactly-once batch writes."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        fields = StructType.fromDDL(schema)
        self.columns = fields.names
        self._typed = [
            f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in fields
        ]
        self._finished: set[int] = set()

    def has(self, batch_id: int) -> bool:
        """Return whether a batch is committed."""
        if batch_id not in self._finished and files.exists(
            self.spark, f"{self.path(batch_id)}/_SUCCESS"
        ):
            self._finished.add(batch_id)
        return batch_id in self._finished

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        names = files.list_folder(self.spark, self.folder)
        batch_ids = [
            int(name.removeprefix(f"{BATCH}="))
            for name in names
            if name.startswith(f"{BATCH}=")
        ]
        return sorted(filter(self.has, batch_ids))

    def path(self, batch_id: int) -> str:
        """Return the partition path of a batch."""
        return f"{self.folder}/{BATCH}={batch_id}"

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch unless it is already committed, overwriting any partial output from an earlier attempt."""
        if not self.has(batch_id):
            self._write(df.selectExpr(*self._typed), self.path(batch_id))
            # Some clusters disable Spark's own _SUCCESS marker.
            files.touch(self.spark, f"{self.path(batch_id)}/_SUCCESS")

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self.read_batches(self.batches()).drop(BATCH)

    def read_last(self, expected_id: int | None = None) -> DataFrame:
        """Read the latest committed batch, for small tables where each batch is a full snapshot.

        Pass ``expected_id`` when the latest batch ID is known, to avoid listing all batches.
        """
        batch_ids = (
            [expected_id]
            if expected_id is not None and self.has(expected_id)
            else self.batches()[-1:]
        )
        return self.read_batches(batch_ids).drop(BATCH)

    def read_batches(self, batch_ids: list[int]) -> DataFrame:
        """Read the given batches, including the batch ID column."""
        schema = f"{self.schema}, {BATCH} bigint"
        if not batch_ids:
            return literal_rows(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.folder)
            .parquet(*map(self.path, batch_ids))
        )

    def _write(self, df: DataFrame, path: str) -> None:
        df.write.mode("overwrite").parquet(path)


class CompactedTable(BatchedTable):
    """An append-only table for many small batches. Each span of ``compact_after`` IDs is compacted into a few files.

    Rows keep their batch IDs, so compaction is transparent to readers. The original folders are not read again.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        sort_by: str,
        compact_after: int,
    ):
        super().__init__(spark, folder, schema)
        self.sort_by = sort_by
        self.compact_after = compact_after
        self._spans = BatchedTable(
            spark, f"{folder}/_compacted", f"{schema}, source_batch bigint"
        )

    def has(self, batch_id: int) -> bool:
        return super().has(batch_id) or self._is_folded(batch_id)

    def append(self, df: DataFrame, batch_id: int) -> None:
        self._fold(batch_id // self.compact_after - 1)
        super().append(df, batch_id)

    def read(self) -> DataFrame:
        return (
            self._read_loose(self.batches())
            .unionByName(self._read_spans(self._spans.batches()))
            .drop(BATCH)
        )

    def read_batches(self, batch_ids: list[int]) -> DataFrame:
        compacted_ids = list(filter(self._is_folded, batch_ids))
        if not compacted_ids:
            return self._read_loose(batch_ids)
        compacted_df = self._read_spans(
            sorted({batch_id // self.compact_after for batch_id in compacted_ids})
        )
        return self._read_loose(batch_ids).unionByName(
            compacted_df.filter(is_in(BATCH, compacted_ids))
        )

    def superseded_folders(self) -> list[str]:
        """Return the batch folders that have been compacted, for a retention job to delete."""
        return [
            self.path(batch_id)
            for batch_id in self.batches()
            if self._is_folded(batch_id)
        ]

    def _is_folded(self, batch_id: int) -> bool:
        return self._spans.has(batch_id // self.compact_after)

    def _fold(self, span_id: int) -> None:
        if span_id >= 0 and not self._spans.has(span_id):
            batch_ids = filter(
                self.has,
                range(span_id * self.compact_after, (span_id + 1) * self.compact_after),
            )
            df = self._read_loose(list(batch_ids)).withColumnRenamed(
                BATCH, "source_batch"
            )
            self._spans.append(
                df.hint("rebalance", self.sort_by).sortWithinPartitions(self.sort_by),
                span_id,
            )

    def _read_loose(self, batch_ids: list[int]) -> DataFrame:
        return super().read_batches(
            [batch_id for batch_id in batch_ids if not self._is_folded(batch_id)]
        )

    def _read_spans(self, span_ids: list[int]) -> DataFrame:
        return (
            self._spans.read_batches(span_ids)
            .drop(BATCH)
            .withColumnRenamed("source_batch", BATCH)
        )


class _BucketedSnapshots(BatchedTable):
    """Full table snapshots, bucketed and sorted by key so that joins on the key do not shuffle them.

    A snapshot has one bucket per shuffle partition of the session that wrote it.
    """

    _MARKER = "_buckets-"

    def __init__(self, spark: SparkSession, folder: str, schema: str, key: list[str]):
        super().__init__(spark, folder, schema)
        self._key = key

    def locate(
        self, batch_id: int | None, keys_df: DataFrame
    ) -> tuple[list[int] | None, int | None]:
        """Return the bucket IDs and row count of ``keys_df`` in one scan, or (None, None) if there are no buckets."""
        num_buckets = self._buckets_of(batch_id)
        key_sql = ", ".join(self._key)
        if num_buckets is None:
            return None, None
        return tuple(
            keys_df.selectExpr(
                f"collect_set(pmod(hash({key_sql}), {num_buckets}))", "count(*)"
            ).first()
        )

    def bucketed(
        self, batch_id: int | None, bucket_ids: list[int] | None = None
    ) -> DataFrame:
        """Read a snapshot, pruned to the files of ``bucket_ids`` if given."""
        num_buckets = self._buckets_of(batch_id)
        key_sql = ", ".join(self._key)
        if num_buckets is None:
            return self.read_batches([] if batch_id is None else [batch_id])
        with self._catalog_entry() as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({self.schema}) USING parquet "
                f"CLUSTERED BY ({key_sql}) SORTED BY ({key_sql}) INTO {num_buckets} BUCKETS "
                f"LOCATION {sql_literal(files.qualify_path(self.spark, self.path(batch_id)))}"
            )
            df = self.spark.table(table_name)
        if bucket_ids is not None:
            df = df.filter(
                is_in(
                    r"int(regexp_extract(_metadata.file_name, '_([0-9]+)[.]'))",
                    bucket_ids,
                )
            )
        return df.withColumn(BATCH, lit(batch_id).cast("bigint"))

    def _buckets_of(self, batch_id: int | None) -> int | None:
        names = (
            []
            if batch_id is None
            else files.list_folder(self.spark, self.path(batch_id))
        )
        return next(
            (
                int(name.removeprefix(self._MARKER))
                for name in names
                if name.startswith(self._MARKER)
            ),
            None,
        )

    def _write(self, df: DataFrame, path: str) -> None:
        num_buckets = _get_bucket_count(self.spark)
        writer = (
            df.repartition(num_buckets, *self._key)
            .write.bucketBy(num_buckets, *self._key)
            .sortBy(*self._key)
        )
        with self._catalog_entry() as table_name:
            writer.saveAsTable(
                table_name,
                "parquet",
                "overwrite",
                path=files.qualify_path(self.spark, path),
            )
        files.touch(self.spark, f"{path}/{self._MARKER}{num_buckets}")

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark reads bucketing metadata only from a catalog. The table is external, so dropping it deletes no files.
        """
        table_name = f"surebook_snapshot_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")


class KeyedTable:
    """A merge-on-read table with one row per non-null key, stored as a snapshot plus subsequent upsert batches.

    Changed keys are spread across all files, so copy-on-write would rewrite the whole table.
    An upsert instead writes only its own rows, and every ``compact_after`` upserts are compacted into a new
    snapshot. Deletes are tombstones with ``is_deleted`` set, retained so that writers can see what they replaced.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: list[str],
        compact_after: int = 16,
    ):
        self.key = key
        self.compact_after = compact_after
        self._snapshots = _BucketedSnapshots(
            spark, f"{folder}/snapshots", f"{schema}, {DELETED} boolean", key
        )
        self._upserts = BatchedTable(spark, f"{folder}/upserts", self._snapshots.schema)

    def last_batch(self) -> int | None:
        """Return the latest committed batch ID, or None for a new table."""
        return max(self._snapshots.batches() + self._upserts.batches(), default=None)

    def last_snapshot(self) -> int | None:
        """Return the batch ID of the latest snapshot, or None if there is none."""
        return max(self._snapshots.batches(), default=None)

    def next_batch(self) -> int:
        """Return the next available batch ID."""
        last_id = self.last_batch()
        return 0 if last_id is None else last_id + 1

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this batch or a later one has been committed."""
        return batch_id < self.next_batch()

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``. Readers see the old version until the new one is committed."""
        self._snapshots.append(_ensure_deleted_column(df), self.next_batch())

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch with one row per key. Rows where ``is_deleted`` is present and true are deletes."""
        if self.has_batch(batch_id):
            return
        self._upserts.append(_ensure_deleted_column(df), batch_id)
        if len(self._current_batches()[1]) >= self.compact_after:
            self._snapshots.append(self.entries(), batch_id)

    def read(self) -> DataFrame:
        """Read the current rows, excluding tombstones."""
        return self.entries().filter(~col(DELETED)).drop(DELETED, BATCH)

    def entries(self) -> DataFrame:
        """Return the latest record for each key with its batch ID, including tombstones."""
        snapshot_id, upsert_ids = self._current_batches()
        snapshot_df = self._snapshots.bucketed(snapshot_id)
        if not upsert_ids:
            return snapshot_df
        upserts_df = self._upserts.read_batches(upsert_ids)
        unchanged_df = snapshot_df.join(
            build_key_set(upserts_df, self.key), self.key, "left_anti"
        )
        return unchanged_df.unionByName(latest_per_key(upserts_df, self.key, [BATCH]))

    def entries_for(
        self, keys_df: DataFrame, columns: list[str], among: str = "true"
    ) -> DataFrame:
        """Look up ``columns`` of the latest record for each key in ``keys_df``.

        Only the matching snapshot buckets are read, and the join does not shuffle them. ``among`` is a predicate
        on those columns of the latest records. It is pushed down so that the scan can skip parts of the snapshot.
        """
        snapshot_id, upserts = self._current_batches()
        buckets, row_count = self._snapshots.locate(snapshot_id, keys_df)
        key_set_df = build_key_set(keys_df, self.key, row_count)
        matched_df = union_all(
            df.select(*self.key, *columns, DELETED, BATCH).join(
                key_set_df, self.key, "left_semi"
            )
            for df in (
                self._snapshots.bucketed(snapshot_id, buckets).filter(among),
                self._upserts.read_batches(upserts),
            )
        )
        return latest_per_key(matched_df, self.key, [BATCH]).drop(BATCH).filter(among)

    def upserted(self, batch_id: int) -> DataFrame:
        """Return the records upserted by one batch."""
        return self._upserts.read_batches([batch_id]).drop(BATCH)

    def upserted_from(self, start_id: int) -> DataFrame:
        """Return the records upserted by batch ``start_id`` and all later batches, with their batch IDs."""
        return self._upserts.read_batches(
            [batch_id for batch_id in self._upserts.batches() if batch_id >= start_id]
        )

    def superseded_folders(self) -> list[str]:
        """Return the folders older than the latest snapshot, for a retention job to delete."""
        snapshot_id = max(self._snapshots.batches(), default=0)
        tables = (self._snapshots, self._upserts)
        return [
            table.path(batch_id)
            for table in tables
            for batch_id in table.batches()
            if batch_id < snapshot_id
        ]

    def _current_batches(self) -> tuple[int | None, list[int]]:
        snapshot_id = self.last_snapshot()
        return snapshot_id, [
            batch
            for batch in self._upserts.batches()
            if snapshot_id is None or batch > snapshot_id
        ]


class KeyedLookupCache:
    """A cache of selected columns and keys of a keyed table, reused across a series of batches.

    On first use the records are copied to a bucketed scratch table. Later reads scan only that copy and subsequent
    upserts. A new snapshot supersedes those upserts, so it invalidates the cache.
    """

    def __init__(self, table: KeyedTable, keys_df: DataFrame, columns: list[str]):
        self._table = table
        self._keys = keys_df
        self._columns = columns
        self._copy: DataFrame | None = None
        self._snapshot: int | None = None
        self._first_uncopied = 0

    def entries(self) -> DataFrame:
        """Return the latest record for each cached key, reflecting the table's current state."""
        if self._copy is None or self._snapshot != self._table.last_snapshot():
            self._take_copy()
        df, key = self._copy, self._table.key
        if self._table.has_batch(self._first_uncopied):
            upserts_df = self._table.upserted_from(self._first_uncopied).select(
                *df.columns
            )
            # Co-partition the upserts with the cache and put them first so the union stays bucketed without a shuffle.
            repartitioned_df = upserts_df.repartition(
                _get_bucket_count(upserts_df.sparkSession), *key
            )
            df = latest_per_key(repartitioned_df.union(df), key, [BATCH])
        # Hint a sort-merge join: Spark estimates size from the compressed files and might broadcast too much data.
        return df.drop(BATCH).hint("merge")

    def _take_copy(self) -> None:
        # Deduplicate and materialize: keys repeat across batches, and the lookup rereads and may broadcast them as is.
        keys_df = materialize(self._keys.select(*self._table.key).distinct())
        spark = keys_df.sparkSession
        df = self._table.entries_for(keys_df, self._columns)
        cache_table = _BucketedSnapshots(
            spark,
            new_scratch_path(spark, "scratch"),
            df.schema.toDDL(),
            self._table.key,
        )
        cache_table.append(df, 0)
        files.remove_at_exit(spark, cache_table.folder)
        self._copy = cache_table.bucketed(0)
        self._snapshot, self._first_uncopied = (
            self._table.last_snapshot(),
            self._table.next_batch(),
        )


def _get_bucket_count(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _ensure_deleted_column(df: DataFrame) -> DataFrame:
    return df if DELETED in df.columns else df.withColumn(DELETED, lit(False))
