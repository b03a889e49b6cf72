"""Audit jobs that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from surebook.audit.evidence import export_evidence
from surebook.audit.log import Run, build_correction_entries, build_gate_entries, search
from surebook.audit.reports import (
    summarise_search_requests,
    check_completeness,
    build_run_report,
    trace_to_source,
)
from surebook.functions.draws import KeyedRandom
from surebook.operators.changes import build_correction_log
from surebook.operators.sampling import stratified_sample
from surebook.policy.gold import PRIOR_VALUATION_DATE
from surebook.policy.rules import POLICY_GATE
from surebook.quality.mappings import CLEAN_UP_CORRECTIONS, with_mapped_values
from surebook.sources.stores import PathTable
from surebook.sources.tables import read_table, read_tables
from surebook.sources.workspace import new_scratch_path


def audit_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the quality gate's corrections, without transformation IDs or timestamps."""
    return build_correction_log(
        read_table(spark, data_dir, "policyholders"),
        ["policy_id"],
        POLICY_GATE.corrections(),
    )


def audit_gate_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries that a new run would append to the audit log."""
    return build_gate_entries(read_table(spark, data_dir, "policyholders"), Run())


def audit_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the quality gate's corrections to a stored copy of the audit history and return the full log."""
    log_table = PathTable(new_scratch_path(spark, "audit"))
    log_table.append(read_table(spark, data_dir, "audit_history"))
    return log_table.append(audit_gate_log(spark, data_dir))


def audit_multi_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build log entries for mapped category values and negative arrears clamped to zero."""
    mapped = with_mapped_values(
        *read_tables(spark, data_dir, "policyholders", "value_mappings")
    )
    return build_correction_entries(mapped, CLEAN_UP_CORRECTIONS, Run())


def audit_search(
    spark: SparkSession, data_dir: str, pattern: str = "0a|f[0-3]"
) -> DataFrame:
    """Return the log entries whose policy ID matches a regular expression."""
    return search(read_table(spark, data_dir, "audit_history"), pattern)


def audit_evidence_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the log as CSV partitioned by month, verify the export and return its manifest."""
    return export_evidence(
        read_table(spark, data_dir, "audit_history"),
        new_scratch_path(spark, "evidence"),
    )


def audit_request_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the matching log entries for each auditor search request."""
    return summarise_search_requests(
        *read_tables(spark, data_dir, "audit_requests", "audit_history")
    )


def audit_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each past run's corrections into first-time, recurring and rerun duplicates."""
    return build_run_report(read_table(spark, data_dir, "audit_history"))


def audit_completeness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the expected corrections for the prior extract with those logged by its run."""
    return check_completeness(
        *read_tables(spark, data_dir, "prior_policyholders", "audit_history"),
        PRIOR_VALUATION_DATE
    )


def audit_policy_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each logged issue has been fixed in the source system."""
    return trace_to_source(
        *read_tables(spark, data_dir, "audit_history", "policyholders")
    )


def stratified_audit_sample(
    spark: SparkSession, data_dir: str, size: int = 25, seed: int = 42
) -> DataFrame:
    """Return a weighted random sample for audit review, stratified by data quality status and product."""
    strata = ["dq_status", "policy_type"]
    graded = POLICY_GATE.grade(read_table(spark, data_dir, "policyholders"))
    return stratified_sample(
        graded.select("row_key", "policy_id", *strata),
        strata,
        size,
        KeyedRandom("row_key", seed),
    )
