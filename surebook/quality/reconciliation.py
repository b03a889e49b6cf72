"""Reconcile record counts and monetary totals across the source, Gold and the lapse-eligible policies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, expr, lit, when

from surebook.functions.numbers import is_finite, total
from surebook.operators.frames import literal_rows
from surebook.policy.gold import is_lapse_eligible
from surebook.policy.rules import IMPLAUSIBLE_AGE, MISSING_ID, NON_POSITIVE_COVER

BLOCKING_STEPS = {
    "missing_id": MISSING_ID,
    "bad_sum_assured": NON_POSITIVE_COVER,
    "bad_age": IMPLAUSIBLE_AGE,
}
GOLD_STEPS = ["matured", "claimed", "other_status", "eligible"]
STEPS = ["source", *BLOCKING_STEPS, "gold", *GOLD_STEPS]


def reconcile(records: DataFrame) -> DataFrame:
    """Return the record count, total sum assured and total premium at each step from source to eligible policies.

    Each record's final step is the first it matches, so ``source`` equals the blocking steps plus ``gold``, and
    ``gold`` equals the sum of the four steps after it. Premiums are rounded to pence per record and summed exactly.
    """
    gold_step = (
        when(is_lapse_eligible(), "eligible")
        .when(col("policy_status") == "Matured", "matured")
        .when(col("policy_status") == "Claimed", "claimed")
        .otherwise("other_status")
    )
    final_step = coalesce(
        *(when(expr(rule.fires), step) for step, rule in BLOCKING_STEPS.items()),
        gold_step
    )
    rounded_premium = when(
        is_finite("monthly_premium_gbp"),
        col("monthly_premium_gbp").cast("decimal(28,2)"),
    )
    final_step_totals = records.groupBy(final_step.alias("step")).agg(
        count("*").alias("records"),
        F.sum("sum_assured_gbp").alias("cover"),
        F.sum(rounded_premium).alias("premium"),
    )
    rollup_steps = array(
        lit("source"), when(col("step").isin(GOLD_STEPS), "gold"), "step"
    )
    step_rows = [
        {"step_no": step_no, "step": step}
        for step_no, step in enumerate(STEPS, start=1)
    ]
    return (
        literal_rows(records.sparkSession, step_rows, "step_no int, step string")
        .join(
            final_step_totals.withColumn("step", explode(rollup_steps)), "step", "left"
        )
        .groupBy("step_no", "step")
        .agg(
            total("records").alias("records"),
            total("cover").alias("total_sum_assured"),
            total("premium").cast("decimal(28,2)").alias("total_premium"),
        )
        .orderBy("step_no")
    )
