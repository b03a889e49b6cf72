"""Aggregations that combine rows map-side before the shuffle, so hot keys add no extra cost."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, max_by, struct

from surebook.functions.numbers import is_finite
from surebook.operators.frames import stack_columns
from surebook.sources.workspace import checkpoint


def latest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to ``order``. Select only the required columns beforehand."""
    value_cols = [name for name in df.columns if name not in key]
    latest = max_by(struct(*value_cols), struct(*order))
    return df.groupBy(*key).agg(latest.alias("_latest")).select(*key, "_latest.*")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the occurrences of each non-null value in each of ``columns``, most frequent first."""
    values_df = stack_columns(df, columns).filter("value IS NOT NULL")
    return (
        values_df.groupBy("column_name", "value")
        .count()
        .orderBy("column_name", desc("count"), "value")
    )


def histogram(df: DataFrame, column: str, bins: int, decimals: int) -> DataFrame:
    """Count finite values in ``bins`` equal-width bins between their minimum and maximum, including empty bins.

    Values are rounded to ``decimals`` places and binned as integers, so a value on an edge always falls in the
    bin that starts there. The last bin includes the maximum; a constant column falls entirely in the first.
    """
    scale = 10**decimals
    scaled_value = floor(col(column) * scale + 0.5).alias("units")
    counts_df = checkpoint(df.filter(is_finite(column)).groupBy(scaled_value).count())
    range_df = counts_df.selectExpr(
        "min(units) AS low", "max(units) - min(units) AS width"
    ).filter("width >= 0")
    binned_df = counts_df.select(
        "*", range_df.select(struct("low", "width")).scalar().alias("extent")
    ).selectExpr(
        f"int(least((units - extent.low) * {bins} div greatest(extent.width, 1) + 1, {bins})) AS bin",
        "extent.*",
        "count",
    )
    all_bins_df = range_df.selectExpr(
        f"explode(sequence(1, {bins})) AS bin", "low", "width", "0L AS count"
    )
    return (
        binned_df.unionByName(all_bins_df)
        .groupBy("bin", "low", "width")
        .agg(F.sum("count").alias("count"))
        .selectExpr(
            "bin",
            f"(low * {bins} + width * (bin - 1)) / {bins * scale} AS bin_start",
            f"(low * {bins} + width * bin) / {bins * scale} AS bin_end",
            "count",
        )
        .orderBy("bin")
    )
