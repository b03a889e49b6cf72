"""Build the Gold layer of trusted, enriched records and filter the populations used in reports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr

from surebook.functions.dates import rounded_years
from surebook.functions.numbers import total
from surebook.operators.grouping import latest_per_key
from surebook.policy.rules import POLICY_GATE
from surebook.policy.schema import ATTRIBUTE_COLUMNS, SEGMENT_COLUMNS
from surebook.sources.workspace import checkpoint

# As-of dates of the current and prior extracts. Durations use a fixed date so that reruns are reproducible.
VALUATION_DATE = date(2025, 1, 1)
PRIOR_VALUATION_DATE = date(2024, 1, 1)


def is_lapsed() -> Column:
    """Return whether the policy status is exactly Lapsed, or null if the status is null."""
    return expr("policy_status = 'Lapsed'")


def is_lapse_eligible() -> Column:
    """Return whether a policy counts in the lapse rate denominator. Matured and claimed policies are excluded."""
    return expr("policy_status IN ('Active', 'Lapsed')")


def filter_trusted(df: DataFrame) -> DataFrame:
    """Return the records not blocked by the quality gate."""
    return df.filter(POLICY_GATE.admits())


def eligible(df: DataFrame) -> DataFrame:
    """Return the trusted records eligible for lapse rate calculations."""
    return filter_trusted(df).filter(is_lapse_eligible())


def filter_in_force(df: DataFrame) -> DataFrame:
    """Return the trusted records of active policies."""
    return filter_trusted(df).filter("policy_status = 'Active'")


def get_latest_policy_records(
    extract_df: DataFrame, columns: Sequence[str] = tuple(ATTRIBUTE_COLUMNS)
) -> DataFrame:
    """Return ``policy_id`` and ``columns`` from each policy's latest record by ``row_key``. Null ids are dropped."""
    non_null_df = extract_df.filter("policy_id IS NOT NULL").select(
        "policy_id", "row_key", *columns
    )
    return latest_per_key(non_null_df, ["policy_id"], ["row_key"]).drop("row_key")


def enrich(df: DataFrame, valuation_date: date | None = VALUATION_DATE) -> DataFrame:
    """Add ``policy_duration_years`` as of ``valuation_date`` (today if None) and ``is_lapsed``."""
    duration = rounded_years("policy_start_date", valuation_date)
    return df.withColumns({"policy_duration_years": duration, "is_lapsed": is_lapsed()})


def to_gold(df: DataFrame, valuation_date: date | None = VALUATION_DATE) -> DataFrame:
    """Grade and enrich the trusted records, regardless of policy status."""
    return enrich(POLICY_GATE.grade(filter_trusted(df)), valuation_date)


def summarise_segment_layout(stored_gold_df: DataFrame) -> DataFrame:
    """Return Gold totals by product and channel, with the number of files a query must scan for each segment."""
    per_file_df = checkpoint(
        stored_gold_df.groupBy(
            *SEGMENT_COLUMNS, col("_metadata.file_path").alias("file")
        ).agg(
            count("*").alias("row_count"),
            count_if("is_lapsed").alias("lapsed_count"),
            total("sum_assured_gbp").alias("total_sum_assured"),
        )
    )
    totals = [
        F.sum(name).alias(name)
        for name in ("row_count", "lapsed_count", "total_sum_assured")
    ]
    return (
        per_file_df.groupBy(*SEGMENT_COLUMNS)
        .agg(*totals, count("*").alias("file_count"))
        .withColumn("total_files", per_file_df.select(count_distinct("file")).scalar())
    )
