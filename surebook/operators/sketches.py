"""Bounded-size sketches that avoid shuffling every value."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    expr,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    split,
    struct,
    when,
    xxhash64,
)

from surebook.functions.numbers import is_finite
from surebook.operators.frames import stack_columns

# 2**14 registers: 8 kB per sketch and a standard error of 0.8%.
_REGISTER_BITS = 14
# A sketch's relative rank error is at most 1 / accuracy. Reducing it to this many points doubles that error.
_QUANTILE_ACCURACY = 2_500
# Map-side sketches are merged in this many shards, so no task receives a sketch from every map task.
_SHARDS = 256
# More buckets mean fewer collisions between rare and frequent values, but each map task emits one count per bucket.
_BUCKETS_PER_FREQUENT_VALUE = 32


def _shard() -> Column:
    return spark_partition_id() % _SHARDS


def build_hll_sketches(df: DataFrame, dims: Sequence[str], column: str) -> DataFrame:
    """Group by ``dims`` and compute a ``records`` count and a storable, mergeable HyperLogLog ``sketch`` of a column."""
    # Hash the values first, because the sketch ignores empty strings.
    value_hash = when(col(column).isNotNull(), xxhash64(column))
    sketch = hll_sketch_agg(value_hash, _REGISTER_BITS)
    shards = df.withColumn("_shard", _shard()).groupBy(*dims, "_shard")
    partial_df = shards.agg(count("*").alias("records"), sketch.alias("sketch"))
    return partial_df.groupBy(*dims).agg(
        F.sum("records").alias("records"), hll_union_agg("sketch").alias("sketch")
    )


def estimate_distinct_subtotals(
    sketches_df: DataFrame, dims: Sequence[str], output_col: str
) -> DataFrame:
    """Estimate distinct counts as ``output_col`` for every group and subtotal of ``dims``, using only the sketches."""
    totals_df = sketches_df.cube(*dims).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("records").alias("records"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias(output_col),
    )
    return totals_df.select("rolled_up", *dims, "records", output_col)


def quantiles(
    df: DataFrame,
    dims: Sequence[str],
    measures: Sequence[str],
    percentiles: Sequence[int],
) -> DataFrame:
    """Compute approximate percentiles of each measure's finite values, grouped by ``dims``, in a single scan.

    Each shard is reduced to evenly spaced quantiles, which are then ranked, weighted by the shard's value count.
    """
    fractions = " ".join(
        str(step / _QUANTILE_ACCURACY) for step in range(1, _QUANTILE_ACCURACY + 1)
    )
    quantile_grid = split(lit(fractions), " ").cast("array<double>")

    def summarise_measure(measure: str) -> Column:
        value = col(measure).cast("double")
        finite_value = when(is_finite(value), value)
        return struct(
            lit(measure).alias("measure"),
            count(finite_value).alias("weight"),
            percentile_approx(finite_value, quantile_grid, _QUANTILE_ACCURACY).alias(
                "points"
            ),
        )

    points_df = (
        df.withColumn("_shard", _shard())
        .groupBy(*dims, "_shard")
        .agg(array(*map(summarise_measure, measures)).alias("summaries"))
        .select(*dims, inline("summaries"))
        .select(*dims, "measure", "weight", explode("points").alias("value"))
    )
    window = Window.partitionBy(*dims, "measure")
    ranked_df = points_df.withColumns(
        {
            "reached": F.sum("weight").over(window.orderBy("value")),
            "total": F.sum("weight").over(window),
        }
    )
    return (
        ranked_df.withColumn("percentile", explode(lit(list(percentiles))))
        .filter("reached >= total * (percentile / 100)")
        .groupBy(
            *dims,
            "measure",
            "percentile",
            expr(f"total DIV {_QUANTILE_ACCURACY} AS value_count"),
        )
        .agg(F.min("value").alias("approx_value"))
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], inverse_support: int
) -> DataFrame:
    """Count the non-null values of string ``columns`` that occur in more than 1 / ``inverse_support`` of the rows.

    The first pass counts rows per hash bucket. A frequent value implies a frequent bucket, and a column has fewer than
    ``inverse_support`` of those. The second pass counts only their values, so most rare values are never shuffled.
    """
    bucket = pmod(xxhash64("value"), lit(_BUCKETS_PER_FREQUENT_VALUE * inverse_support))
    values_df = stack_columns(df, columns).withColumn("bucket", bucket)
    frequent_buckets_df = (
        values_df.groupBy("column_name", "bucket")
        .count()
        .selectExpr("*", "sum(count) OVER (PARTITION BY column_name) AS table_rows")
        .filter(f"count * {inverse_support} > table_rows")
    )
    return (
        values_df.filter("value IS NOT NULL")
        .join(broadcast(frequent_buckets_df), ["column_name", "bucket"])
        .groupBy("column_name", "value")
        .agg(count("*").alias("approx_count"), F.max("table_rows").alias("table_rows"))
        .filter(f"approx_count * {inverse_support} > table_rows")
    )
