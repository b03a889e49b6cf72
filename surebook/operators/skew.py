"""Measure data skew so that operators can split work that is too large for one task.

Sampling here only affects how rows are partitioned, never the contents of a result.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    aggregate,
    get,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from surebook.functions.arrays import evaluate_once
from surebook.functions.quoting import identifier
from surebook.operators.frames import literal_array

_SLICES_PER_PARTITION = 4
_MAX_SLICES = 16_384
_SAMPLED_ROWS_PER_SLICE = 20


def key_hash(key: list[str]) -> str:
    """Return a SQL expression for the 64-bit hash of the key columns."""
    return f"xxhash64({', '.join(map(identifier, key))})"


def sample_for_skew(df: DataFrame) -> DataFrame:
    """Sample enough rows to find range bounds and hot keys. The target size is independent of the table size."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_size = _SAMPLED_ROWS_PER_SLICE * min(
        _SLICES_PER_PARTITION * num_partitions, _MAX_SLICES
    )
    return df.sample(fraction=sample_size / max(df.count(), sample_size), seed=0)


def compute_range_bounds(df: DataFrame) -> list[Row]:
    """Return sorted bounds that split a DataFrame of non-null numbers or strings into slices of roughly equal size.

    There are a few slices per shuffle partition. A value that spans several slices appears several times.
    """
    return sorted(sample_for_skew(df).collect())[
        _SAMPLED_ROWS_PER_SLICE::_SAMPLED_ROWS_PER_SLICE
    ]


class RangeSlices:
    """Sort key ranges of roughly equal size, sampled from ``sort_keys_df``, which has a column per sort expression."""

    def __init__(self, sort_keys_df: DataFrame):
        self.cuts = compute_range_bounds(sort_keys_df)
        self._names = sort_keys_df.columns
        self._schema = ", ".join(
            f"{name} {dtype}" for name, dtype in sort_keys_df.dtypes
        )

    def number(self, *sort_cols: Column) -> Column:
        """Return the slice ID of a sort key: the number of bounds at or below it, found by binary search."""
        bounds = literal_array((bound.asDict() for bound in self.cuts), self._schema)
        strides = [
            2**power for power in reversed(range(len(self.cuts).bit_length() or 1))
        ]

        def bisect(sort_key: Column) -> Column:
            def advance(index: Column, stride: Column) -> Column:
                return when(
                    get(bounds, index + stride - 1) <= sort_key, index + stride
                ).otherwise(index)

            return aggregate(lit(strides), lit(0), advance)

        return evaluate_once(
            struct(
                *(
                    col.alias(name)
                    for col, name in zip(sort_cols, self._names, strict=True)
                )
            ),
            bisect,
        )


def row_salt(df: DataFrame) -> Column:
    """Return a hash-based salt that distributes rows, including duplicates from different input partitions.

    The salt is independent of row order within a partition, so task retries send each row to the same partition.
    Nested columns are excluded because they may be large and maps cannot be hashed.
    """
    atomic_cols = [
        identifier(field.name)
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
    ]
    return xxhash64(spark_partition_id(), *atomic_cols)
