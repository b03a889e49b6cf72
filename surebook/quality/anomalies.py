"""Rank records that pass the quality gate by anomaly score, to find issues that no rule covers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit, when

from surebook.operators.gate import PASS
from surebook.operators.joins import Lookup
from surebook.operators.ordered import SlicedWindow, row_index
from surebook.policy.gold import enrich
from surebook.policy.rules import POLICY_GATE
from surebook.sources.workspace import checkpoint


def _log2_bin_sql(amount: str) -> str:
    """Return SQL that bins an amount on a log2 scale. Zero, negative and null amounts each get their own bin."""
    return f"struct(sign({amount}), floor(log2({amount})))"


_AGE_BAND = "age div 10"
_DURATION_BAND = "floor(policy_duration_years / 5)"

# Each finding compares a value within the record's peer group: (value expression, peer group keys).
FINDINGS = {
    "premium for the cover": (
        _log2_bin_sql("monthly_premium_gbp / sum_assured_gbp"),
        ["policy_type", _AGE_BAND],
    ),
    "premium for the income": (
        _log2_bin_sql("try_divide(monthly_premium_gbp, annual_income_gbp)"),
        [_AGE_BAND],
    ),
    "cover for the income": (
        _log2_bin_sql("try_divide(sum_assured_gbp, annual_income_gbp)"),
        [],
    ),
    "income for the age": (_log2_bin_sql("annual_income_gbp"), [_AGE_BAND]),
    "age at entry": ("floor((age - policy_duration_years) / 10)", []),
    "dependents for the marital status": ("number_of_dependents", ["marital_status"]),
    "arrears for the status": ("floor(months_in_arrears / 6)", ["policy_status"]),
    "status for the duration": ("policy_status", [_DURATION_BAND]),
    "duration for the channel": (_DURATION_BAND, ["distribution_channel"]),
    "product and channel": ("struct(policy_type, distribution_channel)", []),
    "marital status": ("marital_status", [_AGE_BAND]),
    "smoking status": ("smoking_status", []),
}


def score_anomalies(df: DataFrame) -> DataFrame:
    """Return the ``anomaly_score``, 1-based ``anomaly_rank`` and ``main_finding`` for each PASS record.

    A finding's surprisal is ``ln(mode count / count of the record's value)`` within the record's peer group.
    The score is the L2 norm of the surprisals, so one extreme outlier outweighs several mildly unusual values.
    A record that matches the mode for every finding scores 0 and has a null ``main_finding``.
    """
    pass_df = enrich(POLICY_GATE.grade(df).filter(col("dq_status") == PASS))
    exprs = ", ".join(
        f"{index}, xxhash64({', '.join([str(index), *peer_keys])}), xxhash64({value_expr})"
        for index, (value_expr, peer_keys) in enumerate(FINDINGS.values())
    )
    long_df = pass_df.selectExpr(
        "row_key",
        "policy_id",
        f"stack({len(FINDINGS)}, {exprs}) AS (finding, peers, value)",
    )
    score_df = checkpoint(
        Lookup(_compute_surprisal(long_df), ["peers", "value"])
        .join(long_df, "inner")
        .groupBy("row_key", "policy_id")
        .agg(
            expr("sqrt(sum(surprise * surprise)) / 1000 AS anomaly_score"),
            expr(f"max_by(finding, surprise * {len(FINDINGS)} - finding) AS finding"),
        )
    )
    rank_df = SlicedWindow(score_df, [-col("anomaly_score"), col("row_key")]).annotate(
        score_df, odder=row_index()
    )
    main_finding = when(col("anomaly_score") > 0, get(lit(list(FINDINGS)), "finding"))
    return rank_df.select(
        "row_key",
        "policy_id",
        "anomaly_score",
        expr("odder + 1 AS anomaly_rank"),
        main_finding.alias("main_finding"),
    )


def _compute_surprisal(long_df: DataFrame) -> DataFrame:
    """Compute each value's surprisal within its peer group, in integer thousandths so sums are order-independent."""
    counts_df = checkpoint(long_df.groupBy("peers", "value").count())
    mode_counts = Lookup(
        counts_df.groupBy("peers").agg(F.max("count").alias("commonest")), ["peers"]
    )
    return mode_counts.join(counts_df).selectExpr(
        "peers", "value", "floor(1000 * ln(commonest / count)) AS surprise"
    )
