"""Summary and reconciliation reports on the audit log."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, lower, max_by, min_by, struct

from surebook.functions.dates import utc_date, utc_midnight
from surebook.functions.numbers import total
from surebook.operators.changes import build_correction_log
from surebook.operators.joins import Lookup
from surebook.operators.substrings import join_on_substring
from surebook.policy.gold import get_latest_policy_records
from surebook.policy.rules import POLICY_GATE
from surebook.policy.schema import TEXT_COLUMNS
from surebook.sources.workspace import checkpoint

_CORRECTION_KEY = ["policy_id", "field_name", "old_value", "new_value"]


def _entry_aggregates() -> list[Column]:
    return [
        count("*").alias("entries"),
        F.min("transformed_at").alias("first_logged"),
        F.max("transformed_at").alias("last_logged"),
    ]


def summarise_search_requests(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Count the entries and policies whose policy ID contains each request's literal search text, ignoring case.

    Null or empty search text matches the entire log. Each distinct search term is evaluated once.
    """
    search_terms = requests.selectExpr(
        "request_id", "search_text", "lower(ifnull(search_text, '')) AS term"
    )
    policies = checkpoint(
        log.groupBy("policy_id").agg(*_entry_aggregates())
    ).withColumn("folded_id", lower("policy_id"))
    term_stats = (
        join_on_substring(policies, "folded_id", search_terms, "term")
        .unionByName(policies.withColumn("term", lit("")))
        .groupBy("term")
        .agg(
            F.sum("entries").alias("entries"),
            count("policy_id").alias("policies"),
            F.min("first_logged").alias("first_logged"),
            F.max("last_logged").alias("last_logged"),
        )
    )
    return (
        Lookup(checkpoint(term_stats), ["term"])
        .join(search_terms)
        .drop("term")
        .fillna(0, ["entries", "policies"])
    )


def build_run_report(log: DataFrame) -> DataFrame:
    """Count untraceable, same-day duplicate, recurring and first-time entries per run and field.

    Only a correction's first run of each day is compared with earlier days; entries from later runs that day are
    duplicates. This limits each window partition to one row per day, however often the correction was logged.
    """
    run_counts = (
        log.filter("policy_id != ''")
        .groupBy(*_CORRECTION_KEY, "transformed_at")
        .count()
    )
    first_daily_runs = run_counts.groupBy(
        *_CORRECTION_KEY, utc_date("transformed_at").alias("day")
    ).agg(
        F.min("transformed_at").alias("transformed_at"),
        min_by("count", "transformed_at").alias("count"),
    )
    is_first_day = col("day") == F.min("day").over(Window.partitionBy(*_CORRECTION_KEY))
    classified = first_daily_runs.withColumn("is_first_day", is_first_day).selectExpr(
        "transformed_at",
        "field_name",
        "if(is_first_day, 0, count) AS recurring",
        "if(is_first_day, count, 0) AS first_time",
    )
    all_entries = log.selectExpr(
        "transformed_at",
        "field_name",
        "1 AS entries",
        "if(policy_id != '', 0, 1) AS untraceable",
    )
    return (
        all_entries.unionByName(classified, allowMissingColumns=True)
        .groupBy("transformed_at", "field_name")
        .agg(
            *(
                total(name).alias(name)
                for name in ("entries", "untraceable", "recurring", "first_time")
            )
        )
        .selectExpr(
            "transformed_at",
            "field_name",
            "entries",
            "untraceable",
            "entries - untraceable - recurring - first_time AS rerun_doubles",
            "recurring",
            "first_time",
        )
    )


def check_completeness(extract: DataFrame, log: DataFrame, run_date: date) -> DataFrame:
    """Reconcile an extract's expected entry count per correction with the count logged on the UTC run date.

    The ``verdict`` is complete, unlogged or unsupported. Both sides are counted in one aggregation to avoid a join.
    """
    corrections = POLICY_GATE.corrections()
    key_columns = ["policy_id", "old_value", "new_value"]
    start, end = (utc_midnight(lit(run_date + timedelta(days))) for days in (0, 1))
    run_date_entries = log.filter(
        (col("transformed_at") >= start) & (col("transformed_at") < end)
    )
    logged = run_date_entries.filter(
        col("field_name").isin([correction.field for correction in corrections])
    )
    expected = build_correction_log(extract, ["policy_id"], corrections)
    verdict_sql = """CASE WHEN due_entries = logged_entries THEN 'complete'
                      WHEN due_entries > logged_entries THEN 'unlogged' ELSE 'unsupported' END"""
    return (
        expected.selectExpr(*key_columns, "true AS is_due")
        .unionByName(logged.selectExpr(*key_columns, "false AS is_due"))
        .groupBy(*key_columns)
        .agg(
            expr("count_if(is_due) AS due_entries"),
            expr("count_if(NOT is_due) AS logged_entries"),
        )
        .withColumn("verdict", expr(verdict_sql))
    )


def trace_to_source(log: DataFrame, extract: DataFrame) -> DataFrame:
    """Return the latest logged correction per policy and text field, and whether it has since been fixed upstream."""
    latest_correction = max_by(
        struct("old_value", "new_value"), struct("transformed_at", "transformation_id")
    )
    logged = (
        log.filter(col("policy_id").isNotNull() & col("field_name").isin(TEXT_COLUMNS))
        .groupBy("policy_id", "field_name")
        .agg(*_entry_aggregates(), latest_correction.alias("last"))
        .select(
            "policy_id",
            "field_name",
            "entries",
            "first_logged",
            "last_logged",
            "last.*",
        )
    )
    current = get_latest_policy_records(
        extract, [name for name in TEXT_COLUMNS if name != "policy_id"]
    )
    when_clauses = " ".join(f"WHEN '{name}' THEN {name}" for name in TEXT_COLUMNS)
    return logged.join(
        current.withColumn("on_book", lit(True)), "policy_id", "left"
    ).selectExpr(
        *logged.columns,
        f"if(on_book, CASE field_name {when_clauses} END, NULL) AS current_value",
        """CASE WHEN on_book IS NULL THEN 'gone'
                WHEN current_value = new_value THEN 'mended'
                WHEN current_value = old_value THEN 'still_faulty'
                ELSE 'changed' END AS state""",
    )
