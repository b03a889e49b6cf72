"""Data quality jobs that run on the tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from surebook.operators import grouping
from surebook.policy.gold import to_gold
from surebook.policy.queries import dq_gate
from surebook.policy.rules import POLICY_GATE
from surebook.policy.schema import CATEGORY_COLUMNS, POLICY_COLUMNS
from surebook.quality import consistency, mappings, summaries
from surebook.quality.anomalies import score_anomalies
from surebook.quality.order_lines import grade_order_lines
from surebook.quality.profiling import profile_columns
from surebook.quality.quarantine import (
    Quarantine,
    summarise_backlog,
    build_quarantine_records,
)
from surebook.quality.reconciliation import reconcile
from surebook.quality.rule_table import (
    compute_change_impact,
    load_rules,
    count_rule_hits,
)
from surebook.quality.suggestions import evaluate_suggested_rules
from surebook.session import run_concurrently
from surebook.sources.stores import PathTable
from surebook.sources.tables import EXTRACTS, read_table, read_tables
from surebook.sources.workspace import new_scratch_path


def dq_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records for each quality status present in the data."""
    return summaries.status_summary(dq_gate(spark, data_dir))


def dq_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of records in each quality status."""
    return summaries.scorecard(dq_gate(spark, data_dir))


def dq_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by individual failure reason."""
    return summaries.reason_summary(dq_gate(spark, data_dir))


def dq_reason_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by combination of failure reasons."""
    return summaries.reason_combinations(dq_gate(spark, data_dir))


def dq_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise data quality by distribution channel and policy type to trace the source of bad records."""
    return summaries.quality_by_segment(
        dq_gate(spark, data_dir), ["distribution_channel", "policy_type"]
    )


def value_counts(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("policy_status", "distribution_channel"),
) -> DataFrame:
    """Count occurrences of each value in the given categorical columns, before grading."""
    return grouping.value_counts(read_table(spark, data_dir, "policyholders"), columns)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, cardinality and range of each policy column."""
    return profile_columns(dq_gate(spark, data_dir), POLICY_COLUMNS)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile record counts and monetary totals from the source to the lapse-eligible policies."""
    return reconcile(read_table(spark, data_dir, "policyholders"))


def standardise_by_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise each record's categorical columns using the mapping table."""
    records, value_mappings = read_tables(
        spark, data_dir, "policyholders", "value_mappings"
    )
    return mappings.standardise(
        records.select("row_key", "policy_id", *CATEGORY_COLUMNS), value_mappings
    )


def rule_table_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each record against the rule table."""
    records, rules = read_tables(spark, data_dir, "policyholders", "gate_rules")
    return (
        load_rules(rules)
        .grade(records)
        .select("row_key", "policy_id", "rules_fired", "dq_reason", "dq_status")
    )


def rule_hit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits for each rule in the rule table to identify rules that never fire or are redundant."""
    records, rules = read_tables(spark, data_dir, "policyholders", "gate_rules")
    return count_rule_hits(records, load_rules(rules))


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how quality statuses would change if the rule table replaced the built-in rules."""
    records, rules = read_tables(spark, data_dir, "policyholders", "gate_rules")
    return compute_change_impact(records, POLICY_GATE, load_rules(rules))


def blocked_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write blocked records to quarantine with their failure reasons and review state, then read them back."""
    quarantine = Quarantine(spark, new_scratch_path(spark, "quarantine"))
    quarantine.replace(
        *read_tables(spark, data_dir, "policyholders", "steward_reviews")
    )
    return quarantine.read()


def quarantine_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the stewards' backlog of blocked records by reason and review state."""
    return summarise_backlog(
        build_quarantine_records(
            *read_tables(spark, data_dir, "policyholders", "steward_reviews")
        )
    )


def quarantine_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the extract into Gold and quarantine, release corrected records and return the outcomes."""
    records, reviews = read_tables(spark, data_dir, "policyholders", "steward_reviews")
    base_path = new_scratch_path(spark, "release")
    gold = PathTable(f"{base_path}/gold")
    quarantine = Quarantine(spark, f"{base_path}/quarantine")
    run_concurrently(
        spark,
        [
            lambda: gold.replace(to_gold(records)),
            lambda: quarantine.replace(records, reviews),
        ],
    )
    return quarantine.release(reviews, gold, PathTable(f"{base_path}/audit"))


def order_line_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade every order line, including checks against its parent order and for duplicate line numbers."""
    lines, orders = read_tables(spark, data_dir, "lineitem", "orders")
    id_columns = ["l_orderkey", "l_linenumber", "l_partkey"]
    gate_input = lines.select(
        *id_columns, "l_quantity", "l_discount", "l_returnflag", "l_shipdate"
    )
    return grade_order_lines(gate_input, orders).select(
        *id_columns, "dq_reason", "dq_status"
    )


def duplicate_policy_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicated policy IDs with the duplicate type and the surviving record."""
    return consistency.find_duplicate_policies(
        read_table(spark, data_dir, "policyholders")
    )


def customer_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose trusted records have conflicting personal details."""
    return consistency.find_conflicting_customers(
        read_table(spark, data_dir, "policyholders")
    )


def premium_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose premium rate is an outlier among comparable policies."""
    return consistency.find_premium_outliers(
        read_table(spark, data_dir, "policyholders")
    )


def record_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the records that pass the quality gate by multivariate anomaly score."""
    return score_anomalies(read_table(spark, data_dir, "policyholders"))


def rule_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer candidate rules from the prior extract and evaluate them on the current one."""
    return evaluate_suggested_rules(*read_tables(spark, data_dir, *EXTRACTS))
