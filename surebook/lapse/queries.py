"""Lapse report queries over the extracts in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from surebook.lapse import experience, rates
from surebook.policy.schema import SEGMENT_COLUMNS
from surebook.sources.tables import EXTRACTS, read_table, read_tables


def lapse_rate_by_segment(
    spark: SparkSession, data_dir: str, segment_col: str = "policy_type"
) -> DataFrame:
    """Return the lapse rate per segment for validated, lapse-eligible policies, highest rate first."""
    return rates.compute_rates_by_segment(
        read_table(spark, data_dir, "policyholders"), segment_col
    )


def lapse_rate_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unrounded lapse rates by product and by channel, sorted in dashboard display order."""
    rates_df = rates.compute_dashboard_rates(
        read_table(spark, data_dir, "policyholders")
    )
    return rates_df.orderBy(
        "factor", "lapse_rate", "segment", ascending=[True, False, True]
    )


def lapse_rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-way lapse rates for every rating factor, with 95% confidence intervals."""
    return rates.compute_rates_with_intervals(
        read_table(spark, data_dir, "policyholders")
    )


def lapse_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lapse rates by count and by cover for all subtotals of product, channel and smoking status."""
    return rates.cube(
        read_table(spark, data_dir, "policyholders"),
        [*SEGMENT_COLUMNS, "smoking_status"],
    )


def lapse_rate_by_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's raw and smoothed lapse rate by completed years in force."""
    return rates.compute_rates_by_duration(read_table(spark, data_dir, "policyholders"))


def lapse_rate_by_premium_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lapse rates by exact monthly premium decile."""
    return rates.compute_rates_by_premium_decile(
        read_table(spark, data_dir, "policyholders")
    )


def annual_lapse_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year's actual and expected lapses by product and channel."""
    return experience.compute_actual_vs_expected(
        *read_tables(spark, data_dir, *EXTRACTS)
    )


def lapse_assumptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return proposed credibility-weighted annual lapse rates by product and channel."""
    return experience.compute_credibility_weighted_rates(
        *read_tables(spark, data_dir, *EXTRACTS)
    )


def persistency_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's cumulative survival rate by year in force, assuming this year's lapse rates."""
    return experience.persistency(*read_tables(spark, data_dir, *EXTRACTS))
