"""Quarantine blocked records and release them to Gold once data stewards have corrected them."""

from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    explode,
    expr,
    lit,
    split,
    struct,
)

from surebook.audit.log import LOG_COLUMNS, add_audit_metadata
from surebook.functions.quoting import sql_literal
from surebook.operators.changes import Correction, build_correction_log
from surebook.operators.gate import BLOCKED, REASON_SEPARATOR
from surebook.policy.gold import VALUATION_DATE, enrich, is_lapsed
from surebook.policy.rules import POLICY_GATE
from surebook.policy.schema import (
    COLUMN_TYPES,
    GOLD_COLUMNS,
    POLICY_COLUMNS,
    POLICY_SCHEMA,
)
from surebook.sources.batches import DELETED, KeyedTable
from surebook.sources.stores import Store
from surebook.sources.workspace import checkpoint

# Stewards may only correct the fields that can cause a record to be blocked.
FIXABLE_FIELDS = ["policy_id", "age", "sum_assured_gbp"]
FIX_RULE = "Fixed by a data steward"

# Limit to nine digits so the value cannot overflow an int column.
_INTEGER_PATTERN = r"\A-?\d{1,9}\z"
_SCHEMA = (
    f"row_key bigint, {POLICY_SCHEMA}, dq_reason string, "
    "review_count bigint, last_decision string, last_reviewed_at timestamp"
)


class Quarantine:
    """A table of an extract's blocked records, with their failure reasons and manual review state."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = KeyedTable(spark, folder, _SCHEMA, ["row_key"])

    def read(self) -> DataFrame:
        """Return the currently quarantined records."""
        return self._table.read()

    def replace(self, records: DataFrame, reviews: DataFrame) -> None:
        """Overwrite the quarantine table with the records excluded from Gold."""
        self._table.replace(build_quarantine_records(records, reviews))

    def release(
        self,
        reviews: DataFrame,
        gold: Store,
        audit_log: Store,
        valuation_date: date = VALUATION_DATE,
    ) -> DataFrame:
        """Apply and log steward fixes, then move records that are no longer blocked to Gold.

        Returns each record's ``outcome``: released, held or rejected. A release is idempotent and safe to resume
        because both appends skip existing keys and the quarantine table is updated last.
        """
        corrected = checkpoint(
            _apply_fixes(self.read().select("row_key", *POLICY_COLUMNS), reviews)
        )
        is_released = col("outcome") == "released"
        audit_log.append_new(_build_log_entries(corrected), "transformation_id")
        gold.append_new(
            enrich(corrected.filter(is_released), valuation_date).select(
                "row_key", *GOLD_COLUMNS
            ),
            "row_key",
        )
        self._table.upsert(
            corrected.filter("review_count > 0").withColumn(DELETED, is_released),
            self._table.next_batch(),
        )
        return corrected.select(
            "row_key", *FIXABLE_FIELDS, "dq_status", "outcome", "fields_changed"
        )


def build_quarantine_records(records: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the blocked records with their quality status, failure reasons and review state."""
    return _with_reviews(
        POLICY_GATE.grade(records.filter(~POLICY_GATE.admits())), reviews
    )


def summarise_backlog(quarantined: DataFrame) -> DataFrame:
    """Count quarantined records, and lapses excluded from the lapse rates, by blocking ``reason`` and last decision.

    A record blocked for several reasons is counted once per reason.
    """
    blocking_reasons = [
        rule.message for rule in POLICY_GATE.rules if rule.severity == BLOCKED
    ]
    return (
        quarantined.withColumn("reason", explode(split("dq_reason", REASON_SEPARATOR)))
        .filter(col("reason").isin(blocking_reasons))
        .groupBy("reason", expr("ifnull(last_decision, 'unreviewed') AS review_state"))
        .agg(
            count("*").alias("records"),
            count_if(is_lapsed()).alias("lapsed_count"),
            F.min("last_reviewed_at").alias("waiting_since"),
        )
    )


def _with_reviews(records: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add each record's review state and the latest valid fix for each fixable field as ``<field>_fix``."""
    review_state = reviews.groupBy("row_key").agg(
        expr("count(DISTINCT review_id) AS review_count"),
        expr("max_by(decision, (reviewed_at, review_id)) AS last_decision"),
        expr("max(reviewed_at) AS last_reviewed_at"),
        *map(_latest_valid_fix, FIXABLE_FIELDS),
    )
    return records.join(review_state, "row_key", "left").fillna(0, ["review_count"])


def _latest_valid_fix(field: str) -> Column:
    data_type = COLUMN_TYPES[field]
    is_valid_sql = (
        "new_value IS NOT NULL"
        if data_type == "string"
        else f"new_value RLIKE {sql_literal(_INTEGER_PATTERN)}"
    )
    fix_sql = (
        f"struct(reviewed_at, review_id, try_cast(new_value AS {data_type}) AS value)"
    )
    return expr(
        f"max(if(decision = 'fix' AND field_name = '{field}' AND {is_valid_sql}, {fix_sql}, NULL)) AS {field}_fix"
    )


def _apply_fixes(blocked: DataFrame, reviews: DataFrame) -> DataFrame:
    """Apply steward fixes to non-rejected records, then regrade. ``received`` holds the original values."""
    is_rejected_sql = "last_decision <=> 'reject'"
    corrected_columns = {
        name: expr(f"if({is_rejected_sql}, {name}, coalesce({name}_fix.value, {name}))")
        for name in FIXABLE_FIELDS
    }
    corrected = _with_reviews(blocked, reviews).withColumns(
        {"received": struct(*FIXABLE_FIELDS), **corrected_columns}
    )
    changed_count_sql = " + ".join(
        f"int({name} IS DISTINCT FROM received.{name})" for name in FIXABLE_FIELDS
    )
    return POLICY_GATE.grade(corrected).selectExpr(
        "*",
        f"CASE WHEN {is_rejected_sql} THEN 'rejected' WHEN dq_status = '{BLOCKED}' THEN 'held' ELSE 'released' END AS outcome",
        f"{changed_count_sql} AS fields_changed",
    )


def _build_log_entries(corrected: DataFrame) -> DataFrame:
    """Build audit log entries. IDs derive from the row key and the fix's review ID, so are stable across retries."""
    review_ids = create_map(
        *(
            part
            for name in FIXABLE_FIELDS
            for part in (lit(name), f"{name}_fix.review_id")
        )
    )
    before_after = corrected.select(
        "row_key",
        review_ids.alias("reviews"),
        "received.*",
        struct(*FIXABLE_FIELDS).alias("mended"),
    )
    corrections = [
        Correction(name, f"mended.{name}", FIX_RULE) for name in FIXABLE_FIELDS
    ]
    changes = build_correction_log(
        before_after, ["row_key", "reviews", "mended"], corrections, log_nulls=True
    )
    entries = add_audit_metadata(
        changes, ["row_key", expr("reviews[field_name]")], datetime.now(UTC)
    )
    return entries.withColumn("policy_id", col("mended.policy_id")).select(*LOG_COLUMNS)
