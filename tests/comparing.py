"""Helpers for comparing Spark results with DuckDB query results over the same Parquet tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each table in ``data_dir`` registered as a view of the same name."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(sql))


def fetch_sql_rows(sql: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query and return its rows as dictionaries."""
    return run_sql(sql, data_dir).to_pylist()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` matches the query's schema and rows, ignoring row order and floating-point rounding error."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _columns(actual) == _columns(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (col.name, "timestamp" if pa.types.is_timestamp(col.type) else str(col.type))
        for col in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by all columns, with floating-point columns last so that rounding error cannot misalign rows."""
    sort_cols = sorted(table.schema, key=lambda col: pa.types.is_floating(col.type))
    sorted_table = table.sort_by([(col.name, "ascending") for col in sort_cols])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(found) and math.isnan(expected)
        )
    return found == expected
