"""Explanatory lapse models that estimate the effect of each factor while controlling for the others."""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when

from surebook.functions.dates import completed_years, years_since
from surebook.functions.numbers import band
from surebook.lapse.rates import lapse_count_aggregates
from surebook.operators.fitting import fit_multiplicative_rates, fit_ridge_logistic
from surebook.operators.frames import literal_rows
from surebook.policy.gold import VALUATION_DATE, eligible, is_lapsed
from surebook.policy.schema import SEGMENT_COLUMNS
from surebook.sources.workspace import checkpoint

BAND_YEARS = 5
LAST_BAND = 20

INDICATORS = {
    "smoker": "smoking_status <=> 'Smoker'",
    "term_assurance": "policy_type <=> 'Term Assurance'",
    "ifa": "distribution_channel <=> 'IFA'",
    "bancassurance": "distribution_channel <=> 'Bancassurance'",
    "online": "distribution_channel <=> 'Online'",
}


def fit_factor_table(
    records: DataFrame, valuation_date: date = VALUATION_DATE
) -> DataFrame:
    """Fit a multiplicative lapse table by product, channel and duration band, smoothing rates in sparse segments."""
    years = completed_years("policy_start_date", valuation_date)
    duration_band = (
        when(years < 0, 0)
        .when(years > LAST_BAND, LAST_BAND)
        .otherwise(band(years, BAND_YEARS))
    )
    grouped = eligible(records).groupBy(
        *SEGMENT_COLUMNS, duration_band.alias("duration_band")
    )
    counts_df = grouped.agg(*reversed(lapse_count_aggregates()))
    return fit_multiplicative_rates(
        counts_df, [*SEGMENT_COLUMNS, "duration_band"], "lapsed_count", "eligible_count"
    )


def fit_odds_ratios(
    records: DataFrame, valuation_date: date = VALUATION_DATE
) -> DataFrame:
    """Estimate lapse odds ratios per decade of age, per decade of duration and for each indicator.

    The intercept is the odds at age 50 and duration 0. The result is empty unless both classes are present. Records
    with identical feature values are pre-aggregated, so only that one scan scales with the size of the book.
    """
    terms = {
        "age_decades": (col("age") - 50) / 10,
        "duration_decades": years_since("policy_start_date", valuation_date) / 10,
        **{
            name: expr(f"double({condition})") for name, condition in INDICATORS.items()
        },
    }
    counts_df = checkpoint(
        eligible(records)
        .filter("age IS NOT NULL AND policy_start_date IS NOT NULL")
        .groupBy(*(value.alias(name) for name, value in terms.items()))
        .agg(count("*").alias("trials"), count_if(is_lapsed()).alias("events"))
    )
    coefficients = fit_ridge_logistic(counts_df, list(terms))
    named_coefficients = (
        [] if coefficients is None else zip(["intercept", *terms], coefficients)
    )
    ratios = [
        {"term": term, "odds_ratio": math.exp(value)}
        for term, value in named_coefficients
    ]
    ratios_df = literal_rows(
        records.sparkSession, ratios, "term string, odds_ratio double"
    )
    return ratios_df.withColumn("records", counts_df.select(F.sum("trials")).scalar())
