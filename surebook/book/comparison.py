"""Compare two full extracts.

Each extract is first deduplicated to one record per policy. This removes hot keys that would skew the join and
leaves both sides partitioned by policy, so the join needs no additional shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct

from surebook.operators.changes import diff_fields
from surebook.operators.frames import stack_columns
from surebook.policy.gold import get_latest_policy_records, filter_trusted
from surebook.policy.rules import POLICY_GATE
from surebook.policy.schema import ATTRIBUTE_COLUMNS, CATEGORY_COLUMNS

DRIFT_COLUMNS = (*CATEGORY_COLUMNS, "months_in_arrears", "policy_status")


def _join_extracts(
    prior: DataFrame, current: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Full outer join each policy's latest records as ``old`` and ``new`` structs, with null for a missing side."""
    old, new = (
        get_latest_policy_records(extract, columns).select(
            "policy_id", struct("policy_id", *columns).alias(side)
        )
        for side, extract in (("old", prior), ("new", current))
    )
    return old.join(new, "policy_id", "full")


def diff_extracts(prior: DataFrame, current: DataFrame) -> DataFrame:
    """Return one row per added or removed policy, and one per changed field for policies in both extracts."""
    joined = _join_extracts(prior, current, ATTRIBUTE_COLUMNS).selectExpr(
        "policy_id",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_kind",
        "old",
        "new",
    )
    # Fill a missing side with a copy of the other that has a null ID, so only policy_id appears in the diff.
    null_id = lit(None).cast("string")
    filled = joined.withColumns(
        {
            "old": coalesce("old", col("new").withField("policy_id", null_id)),
            "new": coalesce("new", col("old").withField("policy_id", null_id)),
        }
    )
    differences = diff_fields(filled, ["policy_id", "change_kind"], "old", "new")
    return differences.select(
        "policy_id", "field_name", "change_kind", "old_value", "new_value"
    )


def count_status_transitions(prior: DataFrame, current: DataFrame) -> DataFrame:
    """Count the policies per data quality status transition, and how many have unchanged failure reasons."""
    return (
        _join_extracts(
            POLICY_GATE.grade(prior),
            POLICY_GATE.grade(current),
            ["dq_status", "dq_reason"],
        )
        .groupBy(
            expr("ifnull(old.dq_status, 'ABSENT') AS prior_status"),
            expr("ifnull(new.dq_status, 'ABSENT') AS current_status"),
        )
        .agg(
            expr("count(*) AS policies"),
            expr(
                "count_if(old.dq_reason = new.dq_reason AND new.dq_reason != '') AS same_reasons"
            ),
        )
    )


def movements(prior: DataFrame, current: DataFrame) -> DataFrame:
    """Roll forward the trusted in-force book: policy count, opening and closing sum assured by product and movement."""
    return (
        _join_extracts(
            filter_trusted(prior),
            filter_trusted(current),
            ["policy_type", "policy_status", "sum_assured_gbp"],
        )
        .selectExpr(
            "*",
            "old.policy_status <=> 'Active' AS was_active",
            "new.policy_status <=> 'Active' AS is_active",
        )
        .filter("was_active OR is_active")
        .groupBy(
            expr("if(new IS NULL, old.policy_type, new.policy_type) AS policy_type"),
            expr("""CASE WHEN was_active AND is_active THEN 'continuing'
                        WHEN old IS NULL THEN 'new'
                        WHEN is_active THEN 'reinstated'
                        WHEN new IS NULL THEN 'missing'
                        WHEN new.policy_status = 'Lapsed' THEN 'lapsed'
                        WHEN new.policy_status = 'Matured' THEN 'matured'
                        WHEN new.policy_status = 'Claimed' THEN 'claimed'
                        ELSE 'other_exit' END AS movement"""),
        )
        .agg(
            expr("count(*) AS policies"),
            expr(
                "sum(if(was_active, ifnull(old.sum_assured_gbp, 0), 0)) AS opening_sum_assured"
            ),
            expr(
                "sum(if(is_active, ifnull(new.sum_assured_gbp, 0), 0)) AS closing_sum_assured"
            ),
        )
    )


def compute_arrears_roll_rates(prior: DataFrame, current: DataFrame) -> DataFrame:
    """Compute transition rates for active policies from each arrears band to a closing band, lapse or other exit.

    ``roll_rate`` is the share of the opening band, and shows how early arrears predict a lapse.
    """
    band_template = """CASE WHEN {0} <= 0 THEN 'up to date' WHEN {0} <= 2 THEN '1-2 months'
        WHEN {0} > 2 THEN '3+ months' ELSE 'unknown' END"""
    outcome = f"""CASE new.policy_status WHEN 'Active' THEN {band_template.format("new.months_in_arrears")}
        WHEN 'Lapsed' THEN 'lapsed' ELSE 'other exit' END"""
    return (
        _join_extracts(
            filter_trusted(prior),
            filter_trusted(current),
            ["policy_status", "months_in_arrears"],
        )
        .filter("old.policy_status = 'Active'")
        .groupBy(
            expr(band_template.format("old.months_in_arrears")).alias("opening_band"),
            expr(outcome).alias("outcome"),
        )
        .agg(count("*").alias("policies"))
        .withColumn(
            "roll_rate",
            expr("policies / sum(policies) OVER (PARTITION BY opening_band)"),
        )
    )


def compute_category_drift(
    prior: DataFrame, current: DataFrame, columns: Sequence[str] = DRIFT_COLUMNS
) -> DataFrame:
    """Compute each column's population stability index (PSI), with additive smoothing of 0.5 per category.

    PSI is the sum of (q - p) * ln(q / p) over the proportions p and q. Both distributions sum to 1, so the totals
    cancel out of the logarithm, which avoids joining the category counts to their column totals.
    """
    prior_values = stack_columns(prior, columns).withColumn("is_current", lit(False))
    current_values = stack_columns(current, columns).withColumn("is_current", lit(True))
    return (
        prior_values.unionByName(current_values)
        .groupBy("column_name", "value")
        .agg(
            expr("count_if(NOT is_current) + 0.5D AS old"),
            expr("count_if(is_current) + 0.5D AS new"),
        )
        .groupBy("column_name")
        .agg(
            expr("count(*) AS categories"),
            expr("count_if(old < 1) AS new_categories"),
            expr("count_if(new < 1) AS lost_categories"),
            expr(
                """greatest(sum(new * ln(new / old)) / sum(new) - sum(old * ln(new / old)) / sum(old), 0)
                   AS stability_index"""
            ),
        )
    )
