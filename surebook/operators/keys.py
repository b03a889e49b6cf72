"""Deterministic surrogate keys for rows without a key, independent of row order and partitioning.

Duplicate rows are counted and then re-expanded, so no task has to hold or sort a large group of duplicates.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, md5, struct, to_json

from surebook.operators.ordered import SlicedWindow, preceding_sum
from surebook.sources.workspace import materialize

_COPIES_PER_BLOCK = 100_000


def with_copy_numbers(df: DataFrame) -> DataFrame:
    """Prepend ``copy``, a zero-based index among duplicates. Combined with the other columns, it is a unique key."""
    return _expand_counts(_count_identical_rows(df).withColumn("first", lit(0)), "copy")


def with_content_keys(df: DataFrame) -> DataFrame:
    """Prepend a unique ``row_key``: the row's index when ordered by content hash, which depends only on the data."""
    counts_df = materialize(_count_identical_rows(df))
    window = SlicedWindow(counts_df, [md5(to_json("record", {"timeZone": "UTC"}))])
    return _expand_counts(
        window.annotate(counts_df, first=preceding_sum(col("count"))), "row_key"
    )


def _count_identical_rows(df: DataFrame) -> DataFrame:
    return df.select(struct("*").alias("record")).groupBy("record").count()


def _expand_counts(df: DataFrame, index_col: str) -> DataFrame:
    """Repeat each record ``count`` times, indexed from ``first``. Large counts are split into blocks across tasks."""
    starts = (
        f"explode(sequence(first, first + count - 1, {_COPIES_PER_BLOCK})) AS start"
    )
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks_df = df.selectExpr("record", "first + count AS end", starts).repartition(
        num_partitions, "record", "start"
    )
    indices = expr(
        f"explode(sequence(start, least(start + {_COPIES_PER_BLOCK}, end) - 1))"
    )
    return blocks_df.select(indices.alias(index_col), "record").select(
        index_col, "record.*"
    )
