"""Helpers for building small test DataFrames and inspecting results."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, date, datetime, timedelta
from io import StringIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from surebook.sources.tables import SCHEMAS

# Synthetic record that passes every data quality rule.
VALID_RECORD = {
    "policy_id": "POL-0000A001",
    "customer_id": "holder-7",
    "age": 47,
    "gender": "Male",
    "marital_status": "Single",
    "number_of_dependents": 2,
    "annual_income_gbp": 38500,
    "health_status": "Fair",
    "smoking_status": "Smoker",
    "policy_type": "Whole of Life",
    "sum_assured_gbp": 120000,
    "monthly_premium_gbp": 82.4,
    "distribution_channel": "IFA",
    "policy_start_date": date(2016, 9, 12),
    "months_in_arrears": 0,
    "policy_status": "Active",
}


def create_df(
    spark: SparkSession, schema: str, rows: list[dict] | list[tuple]
) -> DataFrame:
    """Create a DataFrame from dictionaries or from tuples in ``schema`` column order."""
    struct_type = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def extract(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Create a policy extract with one row per dictionary of overrides to ``VALID_RECORD``."""
    rows = [
        {"row_key": key, **VALID_RECORD, **values}
        for key, values in enumerate(overrides, start=1)
    ]
    return create_df(spark, SCHEMAS["policyholders"], rows)


def create_source_lines_df(spark: SparkSession, **files: list[str]) -> DataFrame:
    """Create a ``source_lines`` DataFrame from file names and their lines."""
    rows = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    return create_df(
        spark, SCHEMAS["source_lines"], [(key, *row) for key, row in enumerate(rows)]
    )


def day(offset: float) -> datetime:
    """Return the UTC timestamp ``offset`` days after 2025-01-01."""
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(days=offset)


def change(
    change_id: int, offset: float, change_type: str = "update", **values
) -> dict:
    """Build a change event from ``VALID_RECORD``; ``changed_at`` and ``received_at`` default to ``day(offset)``."""
    meta = {
        "change_id": change_id,
        "change_type": change_type,
        "changed_at": day(offset),
        "received_at": day(offset),
    }
    return {**meta, **VALID_RECORD, **values}


def feed(spark: SparkSession, *changes: dict) -> DataFrame:
    """Create a change feed DataFrame from the given change events."""
    return create_df(spark, SCHEMAS["policy_changes"], list(changes))


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def is_within_sampling_error(count: int, trials: int, probability: float) -> bool:
    """Return whether a binomial count is within five standard deviations, plus 3, of its expected value."""
    return (
        abs(count - trials * probability)
        <= 5 * math.sqrt(trials * probability * (1 - probability)) + 3
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as text."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plan of every query run in the block.

    AQE is disabled inside the block so that the initial plans are captured.
    """
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_latest_execution_id() -> int:
        spark.range(0).collect()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    start_id = get_latest_execution_id()
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.ui.explainMode": "simple"},
    ):
        yield plans
    plans += [
        status_store.execution(i).get().physicalPlanDescription()
        for i in range(start_id + 1, get_latest_execution_id())
    ]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
