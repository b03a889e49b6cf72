"""Inject reproducible faults into a known fraction of rows to measure what a set of validation rules detects."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from surebook.functions.draws import KeyedRandom
from surebook.functions.quoting import Scalar
from surebook.operators.sampling import sample_group

# A fault maps each affected column name to an expression for its corrupted value.
Fault = Mapping[str, Column]


def non_positive_fault(column: str, rng: KeyedRandom) -> Fault:
    """Build a fault that makes a number zero or negative with equal probability. Nulls are preserved."""
    value = col(column)
    return {
        column: when(value > 0, -value).otherwise(value)
        * rng.index(f"{column} sign", 2)
    }


def one_of(column: str, values: Sequence[Scalar], rng: KeyedRandom) -> Fault:
    """Build a fault that replaces a value with a random choice from ``values``."""
    return {column: rng.one_of(f"{column} value", values)}


def misspelling_fault(
    column: str, variants: Mapping[str, Sequence[str]], rng: KeyedRandom
) -> Fault:
    """Build a fault that replaces each value listed in ``variants`` with one of its misspellings."""
    replacements = [
        when(col(column) == value, rng.one_of(f"{column} spelling", misspellings))
        for value, misspellings in variants.items()
    ]
    return {column: coalesce(*replacements, column)}


def fixed_value_fault(**values: Scalar) -> Fault:
    """Build a fault that sets columns to literals, such as a null or mutually inconsistent values."""
    return {column: lit(value) for column, value in values.items()}


def inject_faults(
    df: DataFrame, faults: Sequence[Fault], fraction: float, rng: KeyedRandom
) -> DataFrame:
    """Apply one fault each to exactly ``fraction`` of the rows, adding the fault's 1-based index as ``fault_group``."""
    corrupted_columns: dict[str, Column] = {}
    for group, fault in enumerate(faults, start=1):
        for column, value in fault.items():
            fallback = corrupted_columns.get(column, col(column))
            corrupted_columns[column] = when(
                expr(f"fault_group = {group}"), value
            ).otherwise(fallback)
    return df.withColumn(
        "fault_group", sample_group(df, rng, fraction, len(faults))
    ).withColumns(corrupted_columns)
