"""Cluster rows by key so that equal keys are colocated in the output files.

Spark's range partitioner finds its bounds by computing every column of every row an extra time. Here the bounds
are derived from per-key counts, which read only the columns needed by the key and the filters.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, greatest, lit

from surebook.operators.joins import fits_broadcast, join_on
from surebook.operators.skew import row_salt
from surebook.sources.workspace import materialize

_MIN_ROWS_PER_FILE = 10_000


def cluster_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Sort ``df`` by ``key`` into partitions of roughly equal size. A hot key spans several adjacent partitions.

    Falls back to Spark's range partitioner if the counts cannot be broadcast, as the join would add a second shuffle.
    """
    counts = materialize(df.groupBy(*key).agg(count("*").alias("_rows")))
    salted = df.withColumn("_spread", row_salt(df))
    partitioned = (
        _partition_by_counts(salted, counts, key)
        if fits_broadcast(counts)
        else salted.repartitionByRange(*key, "_spread")
    )
    return partitioned.drop("_spread").sortWithinPartitions(*key)


def _partition_by_counts(
    df: DataFrame, counts: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Range-partition across all shuffle partitions, or fewer for a small table if partition coalescing is enabled."""
    conf = df.sparkSession.conf
    window = Window.orderBy(*key)
    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    coalesce_enabled = (
        conf.get("spark.sql.adaptive.coalescePartitions.enabled").lower() == "true"
    )
    total_rows = F.sum("_rows").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    rows_per_file = greatest(
        total_rows / num_partitions, lit(_MIN_ROWS_PER_FILE if coalesce_enabled else 1)
    )
    offsets = counts.withColumns(
        {
            "_first": F.sum("_rows").over(window) - col("_rows"),
            "_file_rows": rows_per_file,
        }
    )
    joined = join_on(df, broadcast(offsets), list(key), "left", match_nulls=True)
    with_file_ids = joined.withColumn(
        "_file", expr("int((_first + pmod(_spread, _rows)) / _file_rows)")
    )
    return with_file_ids.repartitionById(num_partitions, "_file").drop(
        "_first", "_rows", "_file_rows", "_file"
    )
