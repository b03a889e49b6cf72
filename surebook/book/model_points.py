"""Aggregate the in-force book into grouped model points for actuarial models."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from surebook.functions.dates import completed_years
from surebook.functions.numbers import band, is_positive_amount, total
from surebook.policy.gold import VALUATION_DATE, filter_in_force
from surebook.policy.rules import POLICY_GATE


def build_model_points(
    records: DataFrame, valuation_date: date = VALUATION_DATE, age_band_width: int = 5
) -> DataFrame:
    """Policies, cover and yearly premium per product, gender, smoking status, age band and year in force."""
    valid_premium = when(
        is_positive_amount("monthly_premium_gbp"), col("monthly_premium_gbp")
    )
    return (
        POLICY_GATE.standardise(filter_in_force(records))
        .groupBy(
            "policy_type",
            "gender_standardised",
            "smoking_status",
            band(col("age"), age_band_width).alias("age_band"),
            completed_years("policy_start_date", valuation_date).alias("duration_year"),
        )
        .agg(
            count("*").alias("policy_count"),
            total("sum_assured_gbp").alias("total_sum_assured"),
            (total(valid_premium) * 12).alias("annual_premium"),
        )
    )
