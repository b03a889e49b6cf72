"""Annual lapse experience for policies that were active at the start of the year."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, product, try_divide

from surebook.functions.dates import completed_years
from surebook.policy.gold import (
    PRIOR_VALUATION_DATE,
    is_lapse_eligible,
    is_lapsed,
    get_latest_policy_records,
    filter_trusted,
)
from surebook.policy.schema import SEGMENT_COLUMNS

# Standard full-credibility threshold: lapses needed for a rate to be within 5% of the true rate with 90% probability.
FULL_CREDIBILITY = 1082


def get_exposed_policies(
    prior: DataFrame, current: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return prior ``columns`` and ``is_lapsed`` for policies active in the prior extract and now active or lapsed."""
    opening = get_latest_policy_records(
        filter_trusted(prior), ["policy_status", *columns]
    )
    closing = get_latest_policy_records(filter_trusted(current), ["policy_status"])
    outcomes = closing.filter(is_lapse_eligible()).select(
        "policy_id", is_lapsed().alias("is_lapsed")
    )
    return (
        opening.filter("policy_status = 'Active'")
        .drop("policy_status")
        .join(outcomes, "policy_id")
    )


def compute_actual_vs_expected(prior: DataFrame, current: DataFrame) -> DataFrame:
    """Compare the year's actual lapses per product and channel with those expected at the product-level rate."""
    product_window = Window.partitionBy("policy_type")
    product_rate = F.sum("actual_lapses").over(product_window) / F.sum("exposed").over(
        product_window
    )
    return (
        get_exposed_policies(prior, current, SEGMENT_COLUMNS)
        .groupBy(*SEGMENT_COLUMNS)
        .agg(*_exposure_counts())
        .withColumn("annual_lapse_rate", expr("actual_lapses / exposed"))
        .withColumn("expected_lapses", col("exposed") * product_rate)
        .withColumn(
            "actual_to_expected", try_divide("actual_lapses", "expected_lapses")
        )
    )


def compute_credibility_weighted_rates(
    prior: DataFrame, current: DataFrame, full_credibility: int = FULL_CREDIBILITY
) -> DataFrame:
    """Compute a proposed annual lapse rate per product and channel using limited-fluctuation credibility.

    A segment's observed rate is weighted in proportion to the square root of its lapse count, up to a weight of 1.
    The product-level rate gets the remaining weight.
    """
    return (
        compute_actual_vs_expected(prior, current)
        .selectExpr(
            *SEGMENT_COLUMNS,
            "exposed",
            "annual_lapse_rate AS own_rate",
            "expected_lapses / exposed AS product_rate",
            f"least(sqrt(actual_lapses / {full_credibility}), 1) AS credibility",
        )
        .withColumn(
            "assumed_rate",
            expr("credibility * own_rate + (1 - credibility) * product_rate"),
        )
    )


def persistency(
    prior: DataFrame, current: DataFrame, prior_date: date = PRIOR_VALUATION_DATE
) -> DataFrame:
    """Compute, per product, the fraction of new policies surviving each duration year at this year's lapse rates.

    A duration year with no exposed policies has no row and is assumed to have no lapses.
    """
    duration_window = Window.partitionBy("policy_type").orderBy("duration_year")
    return (
        get_exposed_policies(prior, current, ["policy_type", "policy_start_date"])
        .filter(col("policy_start_date") <= prior_date)
        .groupBy(
            "policy_type",
            completed_years("policy_start_date", prior_date).alias("duration_year"),
        )
        .agg(*_exposure_counts())
        .withColumn(
            "persistency",
            product(expr("1 - actual_lapses / exposed")).over(duration_window),
        )
    )


def _exposure_counts() -> list[Column]:
    return [count("*").alias("exposed"), count_if("is_lapsed").alias("actual_lapses")]
