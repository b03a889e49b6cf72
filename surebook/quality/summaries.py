"""Summaries of graded rows. Functions that reference no policy columns work on the output of any quality gate."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    desc,
    explode,
    expr,
    size,
    split,
    try_divide,
)

from surebook.operators.gate import PASS, REASON_SEPARATOR, STATUSES, status_counts
from surebook.sources.workspace import checkpoint


def status_summary(graded: DataFrame) -> DataFrame:
    """Count rows for each status present in the data, sorted alphabetically by status."""
    return graded.groupBy("dq_status").count().orderBy("dq_status")


def scorecard(graded: DataFrame) -> DataFrame:
    """Return the row count and share for all three statuses, including those with no rows, in alphabetical order."""
    counts = graded.selectExpr(
        "count(*) AS total_records",
        *(f"count_if(dq_status = '{status}') AS {status}" for status in STATUSES),
    )
    return counts.unpivot(
        "total_records", list(STATUSES), "dq_status", "count"
    ).selectExpr(
        "dq_status",
        "count",
        "total_records",
        "try_divide(count, total_records) AS share",
    )


def reason_summary(graded: DataFrame) -> DataFrame:
    """Count rows by failure ``reason``, most frequent first. A row with several reasons is counted once per reason."""
    return (
        _filter_flagged(graded)
        .select(explode(split("dq_reason", REASON_SEPARATOR)).alias("reason"))
        .groupBy("reason")
        .count()
        .orderBy(desc("count"), "reason")
    )


def reason_combinations(graded: DataFrame) -> DataFrame:
    """Count rows and distinct customers for each combination of failure reasons."""
    rule_count = size(split("dq_reason", REASON_SEPARATOR)).alias("rule_count")
    return (
        _filter_flagged(graded)
        .groupBy("dq_reason", "dq_status")
        .agg(
            rule_count,
            count("*").alias("count"),
            count_distinct("customer_id").alias("customers"),
        )
    )


def quality_by_segment(graded: DataFrame, segment_columns: Sequence[str]) -> DataFrame:
    """Return each segment's status counts, blocked rate and share of all blocked rows."""
    segment_counts = checkpoint(
        graded.groupBy(*segment_columns).agg(
            count("*").alias("records"), *status_counts()
        )
    )
    total_blocked = segment_counts.select(F.sum("blocked")).scalar()
    return segment_counts.withColumns(
        {
            "blocked_share": expr("blocked / records"),
            "share_of_all_blocked": try_divide("blocked", total_blocked),
        }
    )


def _filter_flagged(graded: DataFrame) -> DataFrame:
    return graded.filter(f"dq_status != '{PASS}'")
