"""Intake and fault injection jobs that run on the extracts in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from surebook.functions.draws import KeyedRandom
from surebook.intake.conforming import conform, match_customers, with_synthetic_fields
from surebook.intake.fault_drill import (
    FAULT_SEED,
    FAULT_SHARE,
    measure_fault_recall,
    inject_policy_faults,
)
from surebook.operators.sampling import sample_group
from surebook.sources.tables import read_table, read_tables


def conform_upstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upstream extract with cleaned customer ids and canonical product and column names."""
    return conform(read_table(spark, data_dir, "upstream_extract"))


def draw_policy_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a unique policy id and a deterministic channel, start date, arrears and status per upstream record."""
    return with_synthetic_fields(
        read_table(spark, data_dir, "upstream_extract").select("row_key")
    )


def intake_customer_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each upstream record to its customer's existing cover."""
    return match_customers(
        *read_tables(spark, data_dir, "upstream_extract", "policyholders")
    )


def exact_sample_split(
    spark: SparkSession, data_dir: str, groups: int = 5
) -> DataFrame:
    """Take a reproducible 4% random sample of the records and split it into groups of near-equal size."""
    records = read_table(spark, data_dir, "policyholders")
    group = sample_group(
        records, KeyedRandom("row_key", FAULT_SEED), FAULT_SHARE, groups
    )
    return records.select("row_key", "policy_id", group.alias("sample_group")).filter(
        "sample_group IS NOT NULL"
    )


def inject_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records, with five known fault types injected across exactly 4% of them."""
    return inject_policy_faults(read_table(spark, data_dir, "policyholders"))


def gate_fault_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the quality gate's recall for each injected fault type."""
    return measure_fault_recall(read_table(spark, data_dir, "policyholders"))
