"""Policy books: tables with one record per policy, initialised from an extract and updated from the change feed.

The latest change per policy wins, ordered by ``changed_at`` and then ``change_id``. Deleted policies keep a tombstone
with that change's time and id, so duplicates, late changes and batch boundaries do not affect the result.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct, when

from surebook.operators.grouping import latest_per_key
from surebook.policy.gold import VALUATION_DATE, enrich, get_latest_policy_records
from surebook.policy.rules import POLICY_GATE
from surebook.policy.schema import ATTRIBUTE_COLUMNS, GOLD_COLUMNS, schema_of
from surebook.sources.batches import DELETED, KeyedLookupCache, KeyedTable

IS_DELETE = "change_type = 'delete'"
CHANGE_ORDER = ["changed_at", "change_id"]


class PolicyBook:
    """The latest source record for each policy, unmodified. Subclasses choose which policies and columns to store.

    If ``remember_replaced`` is false, the ``replaced`` column stays null and merges need not read the initial records.
    """

    # In addition to policy_id: the columns read from the source, the columns stored, and the columns whose
    # previous values are kept in ``replaced``.
    read_columns = ATTRIBUTE_COLUMNS
    stored_columns = ATTRIBUTE_COLUMNS
    remembered_columns = ["policy_status"]

    def __init__(
        self, spark: SparkSession, folder: str, *, remember_replaced: bool = True
    ):
        schema = (
            f"{schema_of(['policy_id', *self.stored_columns])}, last_change_id bigint, "
            f"last_changed_at timestamp, replaced struct<{schema_of(self.remembered_columns)}>"
        )
        self.table = KeyedTable(spark, folder, schema, ["policy_id"])
        self.remember_replaced = remember_replaced
        self._looked_up = [
            "last_changed_at",
            "last_change_id",
            *self.remembered_columns,
        ]

    def holds(self) -> Column:
        """Return a predicate for whether a record belongs in the book. It never evaluates to null."""
        return lit(True)

    def derive(self, records: DataFrame) -> DataFrame:
        """Add any stored columns that the source lacks."""
        return records

    def read(self) -> DataFrame:
        """Return the current records with their ``last_change_id``, which is null for records from the extract."""
        return self.table.read().drop("last_changed_at", "replaced")

    def start_from(self, extract: DataFrame) -> None:
        """Load the extract's policies, unless the book is already initialised."""
        if self.table.last_batch() is None:
            records = self.derive(
                get_latest_policy_records(extract, self.read_columns).filter(
                    self.holds()
                )
            )
            null_metadata = dict.fromkeys(
                ["last_change_id", "last_changed_at", "replaced"], lit(None)
            )
            self.table.replace(records.withColumns(null_metadata))

    def excerpt_for(self, changes: DataFrame) -> KeyedLookupCache:
        """Return a lookup cache of the stored entries needed to merge any subset of ``changes``."""
        return KeyedLookupCache(self.table, changes, self._looked_up)

    def merge(
        self, changes: DataFrame, batch_id: int, cache: KeyedLookupCache | None = None
    ) -> None:
        """Apply ``changes`` as inserts, updates and deletes. Do nothing if ``batch_id`` was already merged.

        Batches that share a ``cache`` built for all of their changes scan the book only once in total.
        """
        if self.table.has_batch(batch_id):
            return
        latest = self.derive(self._deciding(changes, cache)).withColumn(
            DELETED, expr(IS_DELETE) | ~self.holds()
        )
        entries = latest.selectExpr(
            "policy_id",
            *(f"if({DELETED}, NULL, {name}) AS {name}" for name in self.stored_columns),
            "change_id AS last_change_id",
            "changed_at AS last_changed_at",
            "replaced",
            DELETED,
        )
        self.table.upsert(entries, batch_id)

    def _deciding(
        self, changes: DataFrame, cache: KeyedLookupCache | None
    ) -> DataFrame:
        """Return each policy's latest change, if it is newer than the last one applied."""
        projected = changes.select(
            "policy_id", "change_type", *CHANGE_ORDER, *self.read_columns
        )
        latest = latest_per_key(
            projected.filter("policy_id IS NOT NULL"), ["policy_id"], CHANGE_ORDER
        )
        # Any change supersedes an initial record, so look it up only when it is needed for ``replaced``.
        lookup_filter = (
            "true" if self.remember_replaced else "last_change_id IS NOT NULL"
        )
        stored = (
            cache.entries()
            if cache
            else self.table.entries_for(projected, self._looked_up, lookup_filter)
        )
        keep_replaced = lit(self.remember_replaced) & ~col(DELETED)
        replaced = when(keep_replaced, struct(*self.remembered_columns)).alias(
            "replaced"
        )
        return latest.join(
            stored.select("policy_id", "last_changed_at", "last_change_id", replaced),
            "policy_id",
            "left",
        ).filter(
            "last_change_id IS NULL OR (changed_at, change_id) > (last_changed_at, last_change_id)"
        )


class GoldBook(PolicyBook):
    """Validated and enriched records. A policy whose latest record is blocked is treated as deleted."""

    stored_columns = [name for name in GOLD_COLUMNS if name != "policy_id"]

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        valuation_date: date = VALUATION_DATE,
        *,
        remember_replaced: bool = True,
    ):
        super().__init__(spark, folder, remember_replaced=remember_replaced)
        self.valuation_date = valuation_date

    def holds(self) -> Column:
        return POLICY_GATE.admits()

    def derive(self, records: DataFrame) -> DataFrame:
        return enrich(POLICY_GATE.grade(records), self.valuation_date)
