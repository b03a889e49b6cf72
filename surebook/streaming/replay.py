"""Backfill a streaming job by replaying a stored table as a series of deliveries in arrival order."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx

from surebook.streaming.base import StreamJob


def replay(
    job: StreamJob, df: DataFrame, arrival_order: str, num_deliveries: int = 3
) -> DataFrame:
    """Write ``df`` to the job's input directory one delivery at a time and return the job's result.

    The stream stops after each delivery and restarts from its checkpoint for the next.
    """
    input_dir = f"{job.folder}/inbox"
    for predicate in _build_range_predicates(df, arrival_order, num_deliveries):
        df.filter(predicate).write.mode("append").parquet(input_dir)
        job.start(
            job.spark.readStream.schema(df.schema).parquet(input_dir)
        ).awaitTermination()
    return job.result()


def _build_range_predicates(
    df: DataFrame, column: str, num_ranges: int
) -> list[Column]:
    """Build predicates that split a non-null column into ``num_ranges`` contiguous ranges of roughly equal size."""
    quantiles = [i / num_ranges for i in range(1, num_ranges)]
    bounds = (
        quantiles
        and df.select(percentile_approx(column, quantiles, accuracy=100)).collect()[0][
            0
        ]
    )
    up_to_bound = [
        lit(False),
        *(col(column) <= bound for bound in sorted(bounds or [])),
        lit(True),
    ]
    return [upper & ~lower for lower, upper in pairwise(up_to_bound)]
