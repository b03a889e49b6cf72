"""Reproducible random samples of an exact size.

Each row gets a random score derived from its key, and the lowest are selected. The table is never sorted or shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, row_number, shiftright, when

from surebook.functions.draws import KeyedRandom
from surebook.operators.joins import Lookup
from surebook.sources.workspace import checkpoint

# Each counting pass resolves 12 more bits of the 64-bit score; four passes are enough for a trillion rows.
_BUCKET_SHIFTS = (52, 40, 28, 16, 4, 0)


def group_sizes(row_count: int, fraction: float, num_groups: int) -> list[int]:
    """Split ``fraction`` of the rows, rounded down, into group sizes that differ by at most one, largest first."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"A share must lie between 0 and 1, not {fraction}.")
    base_size, remainder = divmod(int(row_count * Fraction(str(fraction))), num_groups)
    return [base_size + (group < remainder) for group in range(num_groups)]


def sample_group(
    df: DataFrame, rng: KeyedRandom, fraction: float, num_groups: int = 1
) -> Column:
    """Return each row's one-based group number in an exact-size sample of ``df``, or null if it is not sampled.

    Each group's score cutoff is computed eagerly, using a few counting passes over the key column.
    """
    score = rng.bits("sample")
    scores_df = df.select(score.alias("ticket"))
    first_shift, *remaining_shifts = _BUCKET_SHIFTS
    buckets = _count_buckets(scores_df, first_shift)
    sizes = group_sizes(sum(count for _, count in buckets), fraction, num_groups)
    searches = [
        _Search(rank).narrowed(buckets, first_shift)
        for rank in accumulate(filter(None, sizes))
    ]
    for shift in remaining_shifts:
        if filters := [
            f"ticket BETWEEN {search.low} AND {search.high}"
            for search in searches
            if not search.settled
        ]:
            buckets = _count_buckets(scores_df.filter(" OR ".join(filters)), shift)
            searches = [
                search if search.settled else search.narrowed(buckets, shift)
                for search in searches
            ]
    if not all(search.settled for search in searches):
        raise ValueError(
            f"An exact sample needs a unique key, but values of {rng.key} repeat."
        )
    group_ids = [
        when(score <= search.high, group_id)
        for group_id, search in enumerate(searches, start=1)
    ]
    return coalesce(*group_ids, lit(None).cast("int"))


@dataclass(frozen=True)
class _Search:
    """Radix selection state for the score at rank ``position`` in a range; settled once that is the range's highest."""

    position: int
    low: int = -(2**63)
    high: int = 2**63 - 1
    settled: bool = False

    def narrowed(self, buckets: list[tuple[int, int]], shift: int) -> "_Search":
        rank = self.position
        for bucket, count in buckets:
            if bucket << shift < self.low:
                continue
            if rank <= count:
                return _Search(
                    rank, bucket << shift, ((bucket + 1) << shift) - 1, rank == count
                )
            rank -= count
        raise RuntimeError("The rows changed while they were being sampled.")


def _count_buckets(scores_df: DataFrame, shift: int) -> list[tuple[int, int]]:
    """Count scores by their leading bits, collecting at most 4,096 rows per searched range."""
    return sorted(scores_df.groupBy(shiftright("ticket", shift)).count().collect())


def stratified_sample(
    df: DataFrame, strata: Sequence[str], sample_size: int, rng: KeyedRandom
) -> DataFrame:
    """Sample ``sample_size`` rows per stratum, or all if it has fewer, and add ``stratum_size`` and ``weight``."""
    stratum_sizes_df = checkpoint(
        df.groupBy(*strata).agg(F.count("*").alias("stratum_size"))
    )
    score = rng.uniform("stratified sample")
    # Prefilter before ranking so that a large stratum is never sent to one task. About 2 * sample_size + 200 rows
    # pass this threshold; the probability of getting fewer than sample_size is below 1e-80.
    candidates_df = (
        Lookup(stratum_sizes_df, list(strata), match_nulls=True)
        .join(df, "inner")
        .filter(score * col("stratum_size") < 2 * sample_size + 200)
    )
    rank = row_number().over(Window.partitionBy(*strata).orderBy(score, rng.key))
    sampled_df = (
        candidates_df.withColumn("_place", rank)
        .filter(col("_place") <= sample_size)
        .drop("_place")
    )
    return sampled_df.withColumn(
        "weight", expr(f"stratum_size / least(stratum_size, {sample_size})")
    )
