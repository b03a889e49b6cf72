"""Helpers for creating, reshaping and caching DataFrames."""

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from surebook.functions.quoting import identifier, sql_literal


def literal_array(rows: Iterable[Mapping[str, object]], schema: str) -> Column:
    """Build a literal array of structs with the given DDL schema, sent to the JVM in a single call."""
    return from_json(lit(json.dumps(list(rows))), f"array<struct<{schema}>>")


def literal_numbers(values: Iterable[float]) -> Column:
    """Build a literal array of doubles, sent to the JVM in a single call."""
    return from_json(lit(json.dumps(list(map(float, values)))), "array<double>")


def literal_rows(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals. Unlike ``createDataFrame``, reading it starts no Python workers."""
    return spark.range(1, numPartitions=1).select(inline(literal_array(rows, schema)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def stack_columns(
    df: DataFrame,
    columns: Sequence[str],
    value_type: str = "string",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``value`` rows in a single scan."""
    stack_args = ", ".join(
        f"{sql_literal(name)}, CAST({identifier(name)} AS {value_type})"
        for name in columns
    )
    return df.selectExpr(
        *map(identifier, keep),
        f"stack({len(columns)}, {stack_args}) AS (column_name, value)",
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the block. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
