"""Input table schemas and readers. Each table is a Parquet file or folder at ``<data folder>/<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from surebook.policy.schema import POLICY_SCHEMA

# The two full extracts, oldest first.
EXTRACTS = ("prior_policyholders", "policyholders")

SCHEMAS = {
    **dict.fromkeys(EXTRACTS, f"row_key bigint, {POLICY_SCHEMA}"),
    "source_lines": "line_id bigint, file_name string, line_no bigint, line string",
    "upstream_extract": (
        "row_key bigint, customer_id string, age int, gender string, marital_status string, "
        "number_of_dependents int, annual_income int, health_status string, smoking_status string, "
        "policy_type string, coverage_amount int, monthly_premium double"
    ),
    "policy_changes": (
        f"change_id bigint, change_type string, changed_at timestamp, received_at timestamp, {POLICY_SCHEMA}"
    ),
    "audit_history": (
        "transformation_id string, policy_id string, field_name string, old_value string, "
        "new_value string, rule_applied string, transformed_at timestamp"
    ),
    "audit_requests": "request_id bigint, requester string, requested_at timestamp, search_text string",
    "steward_reviews": (
        "review_id bigint, row_key bigint, decision string, field_name string, new_value string, "
        "reviewed_at timestamp"
    ),
    "value_mappings": "mapping_id bigint, field_name string, raw_value string, standard_value string",
    "gate_rules": (
        "rule_id bigint, severity string, kind string, column_name string, min_value double, "
        "max_value double, allowed array<string>, only_status string, message string"
    ),
}


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema, or infer the schema if none is declared."""
    return spark.read.load(
        f"{folder}/{table_name}.parquet",
        format="parquet",
        schema=SCHEMAS.get(table_name),
    )


def read_tables(spark: SparkSession, folder: str, *table_names: str) -> list[DataFrame]:
    """Read several input tables, in the order given."""
    return [read_table(spark, folder, table_name) for table_name in table_names]
