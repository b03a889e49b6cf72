"""Batch jobs that update a stored layer incrementally, writing only changed records."""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, expr, lit, struct, xxhash64

from surebook.feed.books import GoldBook, PolicyBook
from surebook.functions.dates import utc_midnight, utc_month
from surebook.policy.gold import VALUATION_DATE, get_latest_policy_records, to_gold
from surebook.policy.schema import GOLD_COLUMNS, GOLD_SCHEMA, POLICY_COLUMNS
from surebook.session import run_concurrently
from surebook.sources import files
from surebook.sources.batches import DELETED, BatchedTable, KeyedLookupCache, KeyedTable
from surebook.sources.stores import Store

logger = logging.getLogger(__name__)


def initialise_book(book: PolicyBook, extract: DataFrame, rejects: Store) -> None:
    """Load the initial extract into the book, and write records with no policy id to ``rejects``."""
    write_rejects = partial(_reject_null_policy_ids, extract, "row_key", rejects)
    run_concurrently(
        extract.sparkSession, [write_rejects, partial(book.start_from, extract)]
    )


def merge_changes(book: PolicyBook, changes: DataFrame, rejects: Store) -> None:
    """Merge any subset of the change feed into the book, and write changes with no policy id to ``rejects``."""
    write_rejects = partial(_reject_null_policy_ids, changes, "change_id", rejects)
    run_concurrently(
        changes.sparkSession,
        [write_rejects, partial(book.merge, changes, book.table.next_batch())],
    )


def _reject_null_policy_ids(rows: DataFrame, id_column: str, rejects: Store) -> None:
    origin = f"concat('{id_column} ', {id_column}) AS origin"
    rejects.append_new(
        rows.filter("policy_id IS NULL").selectExpr(origin, *POLICY_COLUMNS), "origin"
    )


def list_received_months(changes: DataFrame) -> list[date]:
    """Return the first day of each UTC month in which changes arrived, in ascending order."""
    return sorted(
        row[0] for row in changes.select(utc_month("received_at")).distinct().collect()
    )


def _filter_by_received_months(changes: DataFrame, months: list[date]) -> DataFrame:
    """Return the changes received in the given UTC months. The range filter enables predicate pushdown."""
    start = utc_midnight(lit(min(months)))
    end = utc_midnight(add_months(lit(max(months)), 1))
    received_at = col("received_at")
    return changes.filter(
        (received_at >= start)
        & (received_at < end)
        & utc_month(received_at).isin(months)
    )


class MonthlyGoldRefresh:
    """Refreshes Gold incrementally by arrival month, and publishes each month's inserts, updates and deletes.

    Before a batch starts, a marker file records its month and a checksum of that month's changes. A new instance on the
    same folder uses these markers and the committed batches of both tables to resume where the last one stopped.
    """

    _MOVEMENTS = (
        "batch_month date, policy_id string, action string, change_id bigint, dq_status string, "
        "policy_duration_years double, is_lapsed boolean"
    )

    def __init__(
        self, spark: SparkSession, folder: str, valuation_date: date = VALUATION_DATE
    ):
        self.gold = GoldBook(spark, f"{folder}/gold", valuation_date)
        self.movements = BatchedTable(spark, f"{folder}/movements", self._MOVEMENTS)
        self._spark = spark
        self._markers = f"{folder}/begun"

    def run(
        self, extract: DataFrame, changes: DataFrame, months: Sequence[date]
    ) -> None:
        """Merge the given months in order. ``changes`` must return the same rows throughout a run, as file sources do.

        A previously merged month is skipped unless its checksum has changed. If a late-arriving file has changed it,
        the month is merged again in a new batch, which publishes only the movements caused by the late changes.
        """
        self.gold.start_from(extract)
        markers = [
            name.split("_")
            for name in sorted(files.list_folder(self._spark, self._markers))
        ]
        seen = {
            date.fromisoformat(month): int(checksum) for _, month, checksum in markers
        }
        for batch_id, month, _ in markers[-1:]:
            self._merge(changes, date.fromisoformat(month), int(batch_id))
        by_month = changes.groupBy(utc_month("received_at"))
        checksums = dict(
            by_month.agg(F.sum(xxhash64("change_id").cast("decimal(38, 0)"))).collect()
        )
        pending = [
            month
            for month in set(months)
            if month not in seen or checksums.get(month, seen[month]) != seen[month]
        ]
        cache = (
            self.gold.excerpt_for(_filter_by_received_months(changes, pending))
            if len(pending) > 1
            else None
        )
        for month in sorted(pending):
            if month not in seen and month < max(seen, default=month):
                raise ValueError(
                    f"Gold has already moved past {month:%Y-%m}; months must be merged in order."
                )
            batch_id, seen[month] = self.gold.table.next_batch(), int(
                checksums.get(month, 0)
            )
            files.touch(
                self._spark, f"{self._markers}/{batch_id:09}_{month}_{seen[month]}"
            )
            self._merge(changes, month, batch_id, cache)

    def _merge(
        self,
        changes: DataFrame,
        month: date,
        batch_id: int,
        cache: KeyedLookupCache | None = None,
    ) -> None:
        """Merge a batch and publish its movements, skipping any step that has already completed."""
        if not self.movements.has(batch_id):
            self.gold.merge(
                _filter_by_received_months(changes, [month]), batch_id, cache
            )
            self.movements.append(
                self._moved(batch_id).withColumn("batch_month", lit(month)), batch_id
            )

    def _moved(self, batch_id: int) -> DataFrame:
        action = expr(
            f"CASE WHEN {DELETED} THEN 'delete' WHEN replaced IS NULL THEN 'insert' ELSE 'update' END"
        )
        entries = self.gold.table.upserted(batch_id).filter(
            f"replaced IS NOT NULL OR NOT {DELETED}"
        )
        return entries.withColumns(
            {"action": action, "change_id": col("last_change_id")}
        )


class ExtractMerge:
    """A Gold table with one row per policy, kept in sync with the latest full extract."""

    def __init__(
        self, spark: SparkSession, folder: str, valuation_date: date = VALUATION_DATE
    ):
        self.valuation_date = valuation_date
        self._table = KeyedTable(
            spark,
            folder,
            f"{GOLD_SCHEMA}, action string, merge_no bigint",
            ["policy_id"],
        )

    def read(self) -> DataFrame:
        """Return the current Gold records."""
        return self._table.read().drop("action", "merge_no")

    def merge(self, extract: DataFrame) -> None:
        """Validate an extract, upsert new and changed policies, and delete those now missing or blocked."""
        incoming = to_gold(get_latest_policy_records(extract), self.valuation_date)
        batch_id = self._table.next_batch()
        if batch_id == 0:
            self._table.replace(
                incoming.selectExpr("*", "'inserted' AS action", "0 AS merge_no")
            )
            return
        record = struct(*GOLD_COLUMNS)
        stored = self.read().select("policy_id", record.alias("old"))
        changed = (
            incoming.withColumn("new", record)
            .join(stored, "policy_id", "full")
            .filter("NOT old <=> new")
        )
        action = "CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted' ELSE 'updated' END"
        entries = changed.selectExpr(
            "*",
            f"{action} AS action",
            f"{batch_id} AS merge_no",
            f"new IS NULL AS {DELETED}",
        )
        self._table.upsert(entries, batch_id)

    def last_actions(self) -> DataFrame:
        """Return each policy in Gold before or after the last merge, with its stored values and ``action``."""
        in_last_merge = f"merge_no = {self._table.next_batch() - 1}"
        entries = self._table.entries().filter(f"{in_last_merge} OR NOT {DELETED}")
        return entries.withColumn(
            "action", expr(f"if({in_last_merge}, action, 'unchanged')")
        )

    def report(self) -> dict[str, int]:
        """Log and return the number of policies per action in the last merge."""
        counts = dict(self.last_actions().groupBy("action").count().collect())
        logger.info("Merged the extract into Gold: %s", counts)
        return counts
