"""Individual quality gate and enrichment steps, for inspecting a single rule or derived column."""

from pyspark.sql import DataFrame, SparkSession

from surebook.operators.gate import Rule, filter_unblocked
from surebook.policy import rules
from surebook.policy.gold import eligible, enrich
from surebook.policy.queries import dq_gate
from surebook.sources.tables import read_table

_ID_COLUMNS = ("row_key", "policy_id")


def _find_violations(
    spark: SparkSession, data_dir: str, rule: Rule, *detail_cols: str
) -> DataFrame:
    policies_df = read_table(spark, data_dir, "policyholders")
    return rules.POLICY_GATE.violations(policies_df, rule).select(
        *_ID_COLUMNS, *detail_cols, "dq_status"
    )


def standardise_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw and standardised gender."""
    return dq_gate(spark, data_dir).select(
        *_ID_COLUMNS, "gender", "gender_standardised"
    )


def rule_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with a null policy id, including the customer id to help trace them."""
    return _find_violations(spark, data_dir, rules.MISSING_ID, "customer_id")


def rule_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose sum assured is zero or negative."""
    return _find_violations(
        spark, data_dir, rules.NON_POSITIVE_COVER, "sum_assured_gbp"
    )


def rule_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose age is outside the valid range."""
    return _find_violations(spark, data_dir, rules.IMPLAUSIBLE_AGE, "age")


def rule_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose gender value was changed by standardisation."""
    return _find_violations(
        spark, data_dir, rules.GENDER_CORRECTED, "gender", "gender_standardised"
    )


def rule_domain_standardised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose gender value is still unrecognised after standardisation."""
    return _find_violations(spark, data_dir, rules.UNKNOWN_GENDER, "gender")


def rule_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with an unrecognised health status."""
    return _find_violations(spark, data_dir, rules.UNKNOWN_HEALTH, "health_status")


def rule_cross_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active records whose arrears have reached the lapse threshold."""
    return _find_violations(
        spark, data_dir, rules.ACTIVE_IN_ARREARS, "policy_status", "months_in_arrears"
    )


def dq_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's rule violation messages."""
    return dq_gate(spark, data_dir).select(*_ID_COLUMNS, "dq_reason")


def dq_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's DQ status."""
    return dq_gate(spark, data_dir).select(*_ID_COLUMNS, "dq_status")


def drop_blocked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade the records and drop the blocked ones ahead of enrichment."""
    return filter_unblocked(dq_gate(spark, data_dir))


def duration_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's policy duration in years as of the valuation date."""
    enriched_df = enrich(read_table(spark, data_dir, "policyholders"))
    return enriched_df.select(
        *_ID_COLUMNS, "policy_start_date", "policy_duration_years"
    )


def lapse_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's policy status and lapse flag."""
    return enrich(read_table(spark, data_dir, "policyholders")).select(
        *_ID_COLUMNS, "policy_status", "is_lapsed"
    )


def eligible_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records eligible for lapse rate calculations."""
    return eligible(read_table(spark, data_dir, "policyholders"))
