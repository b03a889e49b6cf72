"""Track blocked spells: periods during which a policy stays blocked until it is corrected or deleted upstream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, expr, lit, struct, unix_micros, when

from surebook.feed.books import CHANGE_ORDER, IS_DELETE
from surebook.functions.dates import utc_date, utc_midnight
from surebook.operators.joins import Lookup
from surebook.operators.ordered import SlicedWindow, preceding_min
from surebook.policy.rules import POLICY_GATE
from surebook.sources import files
from surebook.sources.batches import BATCH, DELETED, KeyedTable
from surebook.sources.workspace import checkpoint
from surebook.streaming.base import ChangeLedger, MicroBatchJob


def find_spells(changes: DataFrame) -> DataFrame:
    """Group each policy's consecutive blocked changes into spells. ``changes`` must already be deduplicated.

    ``outcome`` is null for a blocked change and otherwise records how the change ends a spell. Blocked changes
    are grouped by the next change with a non-null outcome. Each row counts as ``weight`` changes.
    """
    latest_first = [-unix_micros("changed_at"), bitwise_not("change_id")]
    closing_change = when(col("outcome").isNotNull(), struct(*CHANGE_ORDER, "outcome"))
    return (
        SlicedWindow(changes, latest_first, ["policy_id"])
        .annotate(changes, ending=preceding_min(closing_change))
        .filter("outcome IS NULL")
        .groupBy("policy_id", "ending")
        .agg(
            F.min(struct(*CHANGE_ORDER)).alias("first"),
            F.sum("weight").alias("bad_changes"),
        )
        .selectExpr(
            "first.change_id AS first_change_id",
            "policy_id",
            "first.changed_at AS blocked_at",
            "bad_changes",
            "ending.changed_at AS ended_at",
            "ifnull(ending.outcome, 'open') AS outcome",
        )
    )


class BlockedSpells(MicroBatchJob):
    """Incrementally maintains a table of blocked spells. A late change may split, extend or close an earlier spell.

    Each batch recomputes only the affected policies, starting from their earliest new change. The ledger lookback
    therefore depends on how late the batch's changes are, not on the age of the stream or of a spell.
    """

    _CHANGES = (
        "change_id bigint, policy_id string, changed_at timestamp, outcome string"
    )
    _SPELLS = (
        "first_change_id bigint, policy_id string, blocked_at timestamp, bad_changes bigint, "
        "ended_at timestamp, outcome string"
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.changes = ChangeLedger(spark, f"{folder}/changes", self._CHANGES)
        self.spells = KeyedTable(
            spark, f"{folder}/spells", self._SPELLS, ["first_change_id"]
        )
        self._index = f"{folder}/changes/_latest_change"

    def prepare(self, stream: DataFrame) -> DataFrame:
        outcome = when(expr(IS_DELETE), "deleted").when(
            POLICY_GATE.admits(), "resolved"
        )
        keyed_stream = stream.filter("policy_id IS NOT NULL")
        return keyed_stream.select(
            "policy_id", *CHANGE_ORDER, "received_at", outcome.alias("outcome")
        )

    def store(self, df: DataFrame, batch_id: int) -> None:
        if self.spells.has_batch(batch_id):
            return
        self.changes.add(df, batch_id)
        incoming = self.changes.read_batches([batch_id])
        affected_policies = incoming.groupBy("policy_id").agg(
            F.min("changed_at").alias("since")
        )
        lookup = Lookup(checkpoint(affected_policies), ["policy_id"])
        stale = checkpoint(
            lookup.join(self.spells.read(), "inner").filter(
                "ended_at IS NULL OR ended_at >= since"
            )
        )
        recent = checkpoint(
            lookup.join(self._ledger_tail(incoming, batch_id), "inner").filter(
                "changed_at >= since"
            )
        )
        prefixes = _get_spell_prefixes(stale, recent.filter(col(BATCH) != batch_id))
        recomputed = find_spells(
            checkpoint(recent.withColumn("weight", lit(1)).unionByName(prefixes, True))
        )
        upserts = recomputed.join(
            stale.select("first_change_id"), "first_change_id", "full"
        )
        self.spells.upsert(
            upserts.withColumn(DELETED, col("outcome").isNull()), batch_id
        )

    def _ledger_tail(self, incoming: DataFrame, batch_id: int) -> DataFrame:
        """Read the stored changes dated on or after the UTC date of the batch's earliest change.

        Each batch writes a marker file under the date of its latest change, so batches that ended earlier are pruned.
        """
        min_date, max_date = incoming.select(
            utc_date(F.min("changed_at")), utc_date(F.max("changed_at"))
        ).first()
        if min_date is None:
            return incoming
        files.touch(self.spark, f"{self._index}/{max_date}/{batch_id}")
        days = [
            day
            for day in files.list_folder(self.spark, self._index)
            if day >= min_date.isoformat()
        ]
        batch_ids = [
            int(name)
            for day in days
            for name in files.list_folder(self.spark, f"{self._index}/{day}")
        ]
        return self.changes.read_batches(batch_ids).filter(
            col("changed_at") >= utc_midnight(lit(min_date))
        )

    def result(self) -> DataFrame:
        return self.spells.read()


def _get_spell_prefixes(stale_spells: DataFrame, reprocessed: DataFrame) -> DataFrame:
    """Collapse the part of each spell that precedes its policy's new changes into a single weighted change.

    The weight is the total count for the policy's stale spells minus the blocked changes in ``reprocessed``.
    """
    spells = stale_spells.selectExpr(
        "policy_id",
        "bad_changes AS weight",
        "if(blocked_at < since, struct(blocked_at AS changed_at, first_change_id AS change_id), NULL) AS first",
    )
    weights = spells.unionByName(
        reprocessed.filter("outcome IS NULL").selectExpr("policy_id", "-1 AS weight"),
        True,
    )
    totals = weights.groupBy("policy_id").agg(
        F.sum("weight").alias("weight"), F.min("first").alias("first")
    )
    return totals.filter("first IS NOT NULL").select("policy_id", "weight", "first.*")
