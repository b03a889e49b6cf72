"""Lapse rates as a proportion of validated, lapse-eligible policies.

Each function accepts raw policy records or the stored Gold table, since the Gold filter is idempotent.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    grouping_id,
    lit,
    try_divide,
    when,
)

from surebook.functions.dates import completed_years
from surebook.functions.numbers import (
    is_positive_amount,
    integer_divide,
    rounded_rate,
    total,
    wilson_limits,
)
from surebook.operators.frames import stack_columns
from surebook.operators.ordered import SlicedWindow, preceding_sum
from surebook.policy.gold import VALUATION_DATE, eligible, is_lapsed
from surebook.policy.rules import POLICY_GATE
from surebook.policy.schema import SEGMENT_COLUMNS
from surebook.sources.workspace import checkpoint

RATING_FACTORS = (
    "policy_type",
    "distribution_channel",
    "marital_status",
    "health_status",
    "smoking_status",
    "gender_standardised",
)
COUNT_COLUMNS = ["lapsed_count", "eligible_count"]


def lapse_count_aggregates() -> list[Column]:
    """Return aggregate expressions for the lapsed and eligible record counts."""
    return [
        count_if(is_lapsed()).alias("lapsed_count"),
        count("*").alias("eligible_count"),
    ]


def sum_lapse_counts() -> list[Column]:
    """Return aggregate expressions that sum the counts produced by ``lapse_count_aggregates``."""
    return [F.sum(name).alias(name) for name in COUNT_COLUMNS]


def with_lapse_rate(counts_df: DataFrame) -> DataFrame:
    """Add ``lapse_rate``, rounded half up to four decimals."""
    return counts_df.withColumn(
        "lapse_rate", rounded_rate(col("lapsed_count"), col("eligible_count"))
    )


def compute_rates_by_segment(policies_df: DataFrame, *segment_cols: str) -> DataFrame:
    """Compute lapse rates grouped by ``segment_cols``, highest rate first. Nulls form their own segment."""
    counts_df = (
        eligible(policies_df).groupBy(*segment_cols).agg(*lapse_count_aggregates())
    )
    return with_lapse_rate(counts_df).orderBy(desc("lapse_rate"), *segment_cols)


def compute_one_way_rates(policies_df: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Compute the unrounded lapse rate for each ``factor`` and ``segment`` in a single scan."""
    return (
        stack_columns(eligible(policies_df), factors, keep=["policy_status"])
        .groupBy(col("column_name").alias("factor"), col("value").alias("segment"))
        .agg(*lapse_count_aggregates())
        .withColumn("lapse_rate", expr("lapsed_count / eligible_count"))
    )


def compute_dashboard_rates(policies_df: DataFrame) -> DataFrame:
    """Compute the dashboard's lapse rates by product and by channel, excluding null or empty segments."""
    return compute_one_way_rates(policies_df, SEGMENT_COLUMNS).filter("segment != ''")


def compute_rates_with_intervals(
    policies_df: DataFrame, factors: Sequence[str] = RATING_FACTORS, z: float = 1.96
) -> DataFrame:
    """Compute one-way rates with Wilson confidence intervals, to show which differences the data supports."""
    lower, upper = wilson_limits(col("lapsed_count"), col("eligible_count"), z)
    return compute_one_way_rates(
        POLICY_GATE.standardise(policies_df), factors
    ).withColumns({"rate_low": lower, "rate_high": upper})


def cube(policies_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute lapse rates by count and by sum assured for every combination and subtotal of ``dimensions``.

    ``rolled_up`` is the grouping ID: one bit is set per rolled-up dimension, with the last dimension in the lowest bit.
    Records are pre-aggregated at the finest grain so the cube does not replicate them for every grouping set.
    """
    aggregated_df = (
        eligible(policies_df)
        .groupBy(*dimensions)
        .agg(
            *lapse_count_aggregates(),
            total(when(is_lapsed(), col("sum_assured_gbp"))).alias(
                "lapsed_sum_assured"
            ),
            total("sum_assured_gbp").alias("eligible_sum_assured"),
        )
    )
    amount_cols = ["lapsed_sum_assured", "eligible_sum_assured"]
    cube_df = aggregated_df.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        *sum_lapse_counts(),
        *(F.sum(name).alias(name) for name in amount_cols),
    )
    amount_lapse_rate = try_divide(*amount_cols).alias("amount_lapse_rate")
    return with_lapse_rate(cube_df).select(
        "rolled_up",
        *dimensions,
        *COUNT_COLUMNS,
        "lapse_rate",
        *amount_cols,
        amount_lapse_rate,
    )


def compute_rates_by_duration(
    policies_df: DataFrame, valuation_date: date = VALUATION_DATE
) -> DataFrame:
    """Compute each product's rate by completed years in force, raw and smoothed over a centred three-year window."""
    counts_df = (
        eligible(policies_df)
        .filter(col("policy_start_date") <= valuation_date)
        .groupBy(
            "policy_type",
            completed_years("policy_start_date", valuation_date).alias("duration_year"),
        )
        .agg(*lapse_count_aggregates())
    )
    smoothing_window = (
        Window.partitionBy("policy_type").orderBy("duration_year").rangeBetween(-1, 1)
    )
    pooled_counts = [F.sum(name).over(smoothing_window) for name in COUNT_COLUMNS]
    return with_lapse_rate(counts_df).withColumn(
        "smoothed_rate", rounded_rate(*pooled_counts)
    )


def compute_rates_by_premium_decile(policies_df: DataFrame) -> DataFrame:
    """Compute lapse rates by exact premium decile. Ties share a decile; missing or invalid premiums go in decile 0."""
    premium = when(
        is_positive_amount("monthly_premium_gbp"), col("monthly_premium_gbp")
    )
    counts_df = checkpoint(
        eligible(policies_df)
        .groupBy(premium.alias("premium"))
        .agg(*lapse_count_aggregates())
    )
    valid_df = counts_df.filter("premium IS NOT NULL")
    ranked_df = SlicedWindow(valid_df, [col("premium")]).annotate(
        valid_df, cheaper=preceding_sum(col("eligible_count"))
    )
    decile = 1 + integer_divide(
        col("cheaper") * 10, valid_df.select(F.sum("eligible_count")).scalar()
    )
    return (
        ranked_df.select(*counts_df.columns, decile.cast("int").alias("decile"))
        .unionByName(counts_df.filter("premium IS NULL").withColumn("decile", lit(0)))
        .groupBy("decile")
        .agg(
            F.min("premium").alias("min_premium"),
            F.max("premium").alias("max_premium"),
            *sum_lapse_counts(),
        )
        .transform(with_lapse_rate)
    )
