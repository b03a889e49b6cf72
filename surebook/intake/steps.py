"""Individual source preparation steps, for inspecting a single mapping, synthetic field or fault type."""

from pyspark.sql import DataFrame, SparkSession

from surebook.functions.draws import KeyedRandom
from surebook.functions.text import recode
from surebook.intake.conforming import (
    MONEY_COLUMNS,
    PRODUCT_NAMES,
    clean_customer_id,
    to_policy_records,
)
from surebook.intake.fault_drill import FAULT_SEED, FAULT_SHARE, build_policy_faults
from surebook.intake.queries import draw_policy_fields, exact_sample_split
from surebook.operators.sampling import sample_group
from surebook.sources.tables import read_table


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the upstream extract's columns to their canonical names, leaving values unchanged."""
    return read_table(spark, data_dir, "upstream_extract").withColumnsRenamed(
        MONEY_COLUMNS
    )


def clean_identifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and cleaned customer id for each upstream record."""
    cleaned = clean_customer_id().alias("clean_customer_id")
    return read_table(spark, data_dir, "upstream_extract").select(
        "row_key", "customer_id", cleaned
    )


def recode_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and canonical product name for each upstream record."""
    recoded = recode("policy_type", PRODUCT_NAMES).alias("recoded_policy_type")
    return read_table(spark, data_dir, "upstream_extract").select(
        "row_key", "policy_type", recoded
    )


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the generated policy id for each upstream record."""
    return draw_policy_fields(spark, data_dir).select("row_key", "policy_id")


def weighted_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the generated distribution channel for each upstream record."""
    return draw_policy_fields(spark, data_dir).select("row_key", "distribution_channel")


def weighted_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the generated months in arrears for each upstream record."""
    return draw_policy_fields(spark, data_dir).select("row_key", "months_in_arrears")


def uniform_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the generated start date for each upstream record."""
    return draw_policy_fields(spark, data_dir).select("row_key", "policy_start_date")


def derive_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upstream record's status, with the start date and arrears it is derived from."""
    return draw_policy_fields(spark, data_dir).drop("policy_id", "distribution_channel")


def conform_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the upstream extract to complete policy records, without injecting faults."""
    return to_policy_records(read_table(spark, data_dir, "upstream_extract"))


def exact_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records sampled for fault injection, before they are split into groups."""
    return exact_sample_split(spark, data_dir, groups=1).drop("sample_group")


def _get_fault_group_records(
    spark: SparkSession, data_dir: str, group: int
) -> DataFrame:
    """Return one fault group's records, with each affected column's original value and its ``faulty_<column>``."""
    records = read_table(spark, data_dir, "policyholders")
    rng = KeyedRandom("row_key", FAULT_SEED)
    faults = build_policy_faults(rng)
    group_records = records.filter(
        sample_group(records, rng, FAULT_SHARE, len(faults)) == group
    )
    fault = faults[group - 1]
    return group_records.select(
        "row_key",
        *fault,
        *(value.alias(f"faulty_{name}") for name, value in fault.items()),
    )


def fault_non_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records whose sum assured is set to zero or a negative value."""
    return _get_fault_group_records(spark, data_dir, 1)


def fault_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records whose policy id is set to null."""
    return _get_fault_group_records(spark, data_dir, 2).drop("faulty_policy_id")


def fault_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records whose age is set to an implausible value."""
    return _get_fault_group_records(spark, data_dir, 3)


def fault_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records whose gender is replaced with a non-standard spelling."""
    return _get_fault_group_records(spark, data_dir, 4)


def fault_contradiction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that are set to Active with arrears that contradict that status."""
    return _get_fault_group_records(spark, data_dir, 5)
