"""Conform upstream records to the policy schema and match them to existing customers."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from surebook.book.customers import aggregate_cover_in_force
from surebook.functions.dates import years_since
from surebook.functions.draws import KeyedRandom
from surebook.functions.text import recode, remove_token
from surebook.operators.joins import Lookup
from surebook.policy.gold import VALUATION_DATE
from surebook.policy.rules import ARREARS_AT_LAPSE
from surebook.policy.schema import POLICY_COLUMNS
from surebook.sources.workspace import checkpoint

# The upstream system adds a marker to customer ids and uses different product and monetary column names.
CUSTOMER_ID_MARKER = "mostly"
PRODUCT_NAMES = {
    "Term Life": "Term Assurance",
    "Whole Life": "Whole of Life",
    "Universal Life": "Whole of Life (Flexible Premium)",
    "Variable Life": "Investment-Linked Life",
}
MONEY_COLUMNS = {
    "annual_income": "annual_income_gbp",
    "coverage_amount": "sum_assured_gbp",
    "monthly_premium": "monthly_premium_gbp",
}

# Distributions used to generate the policy fields missing from upstream records.
CHANNEL_MIX = {"Direct": 0.35, "IFA": 0.30, "Bancassurance": 0.20, "Online": 0.15}
ARREARS_MIX = {0: 0.80, 1: 0.08, 2: 0.05, 3: 0.03, 6: 0.02, 9: 0.01, 12: 0.01}
START_DATE_RANGE = (date(2000, 1, 1), date(2024, 6, 30))
MATURITY_YEARS = 20
MATURITY_PROBABILITY = 0.3
CLAIM_PROBABILITY = 0.03
DRAW_SEED = 42


def clean_customer_id() -> Column:
    """Normalize the upstream customer id by removing the marker and any leading or trailing hyphens."""
    return remove_token("customer_id", CUSTOMER_ID_MARKER)


def conform(upstream: DataFrame) -> DataFrame:
    """Clean customer ids, recode product names and rename the monetary columns without converting their values."""
    cleaned_columns = {
        "customer_id": clean_customer_id(),
        "policy_type": recode("policy_type", PRODUCT_NAMES),
    }
    return upstream.withColumns(cleaned_columns).withColumnsRenamed(MONEY_COLUMNS)


def with_synthetic_fields(
    df: DataFrame, seed: int = DRAW_SEED, valuation_date: date = VALUATION_DATE
) -> DataFrame:
    """Add a unique policy id, channel, start date, arrears and status, derived deterministically from ``row_key``."""
    rng = KeyedRandom("row_key", seed)
    synthetic_columns = {
        "policy_id": rng.surrogate_key("policy id", "POL-"),
        "distribution_channel": rng.weighted("channel", CHANNEL_MIX),
        "policy_start_date": rng.day("start date", *START_DATE_RANGE),
        "months_in_arrears": rng.weighted("arrears", ARREARS_MIX),
    }
    is_maturity_eligible = (
        years_since("policy_start_date", valuation_date) >= MATURITY_YEARS
    )
    status = (
        when(col("months_in_arrears") >= ARREARS_AT_LAPSE, "Lapsed")
        .when(
            is_maturity_eligible & (rng.uniform("maturity") < MATURITY_PROBABILITY),
            "Matured",
        )
        .when(rng.uniform("claim") < CLAIM_PROBABILITY, "Claimed")
        .otherwise("Active")
    )
    return df.withColumns(synthetic_columns).withColumn("policy_status", status)


def to_policy_records(upstream: DataFrame, seed: int = DRAW_SEED) -> DataFrame:
    """Return ``row_key`` and the 16 policy columns for every upstream record."""
    return with_synthetic_fields(conform(upstream), seed).select(
        "row_key", *POLICY_COLUMNS
    )


def match_customers(upstream: DataFrame, records: DataFrame) -> DataFrame:
    """Join each upstream record to its customer's trusted in-force cover, and total the existing and new cover."""
    existing_cover = aggregate_cover_in_force(records).toDF(
        "customer_id", "held_policies", "held_sum_assured"
    )
    incoming = upstream.select(
        "row_key", clean_customer_id().alias("customer_id"), "coverage_amount"
    )
    return (
        Lookup(checkpoint(existing_cover), ["customer_id"])
        .join(incoming)
        .fillna(0, ["held_policies", "held_sum_assured", "coverage_amount"])
        .withColumn("combined_sum_assured", expr("held_sum_assured + coverage_amount"))
        .drop("coverage_amount")
    )
