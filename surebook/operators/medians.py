"""Exact medians for groups of any size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, shiftright

from surebook.operators.joins import Lookup
from surebook.operators.ordered import SlicedWindow
from surebook.sources.workspace import checkpoint


def lower_medians(
    df: DataFrame, key: list[str], value_col: str, id_col: str
) -> DataFrame:
    """Compute the ``median`` of a non-null numeric column per key, using the lower middle value for even counts.

    Spark's built-in exact percentile collects all of a group's values in one task. This only counts the rows
    in each range slice, then shuffles and sorts just the slice that contains the group's median.
    """
    sliced_window = SlicedWindow(df, [col(value_col), col(id_col)], key)
    sliced_df = sliced_window.sliced(df.select(*key, value_col, id_col))
    slice_key = [*key, sliced_window.slice_column]
    group_window = Window.partitionBy(*key)
    rank = shiftright(F.sum("count").over(group_window) + 1, 1)
    offset = F.sum("count").over(
        group_window.orderBy(sliced_window.slice_column)
    ) - col("count")
    median_slices_df = checkpoint(
        sliced_df.groupBy(*slice_key)
        .count()
        .withColumn("_middle", rank - offset)
        .filter("_middle BETWEEN 1 AND count")
    )
    return (
        Lookup(median_slices_df.drop("count"), slice_key, match_nulls=True)
        .join(sliced_df, "inner")
        .withColumn(
            "_place",
            row_number().over(Window.partitionBy(*slice_key).orderBy(value_col)),
        )
        .filter("_place = _middle")
        .select(*key, col(value_col).alias("median"))
    )
