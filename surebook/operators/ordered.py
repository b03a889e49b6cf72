"""Window functions for groups that may be too large for one task, up to the whole table.

A standard window sends all rows of a key to one task. Here the sort order is split into ranges (slices) of roughly
equal size and the window runs per key and slice. Only keys on a range boundary can span slices; those keys are
summarised per slice, and each slice receives carry-over values from the others. There are at most two such
summaries per boundary. They are broadcast if their measured size allows, in which case the rows are shuffled once.
"""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lag,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from surebook.functions.quoting import is_in
from surebook.operators.joins import fits_broadcast, join_on
from surebook.operators.skew import RangeSlices, key_hash
from surebook.sources.workspace import materialize


@dataclass(frozen=True)
class WindowFunction:
    """A window function that can be computed per slice and then merged.

    ``over`` is applied both to the rows within a slice and to the per-slice summaries. ``summarise`` aggregates a
    slice, given the value and each row's sort key. ``combine`` merges the local and carry-over results.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def previous(value: Column) -> WindowFunction:
    """Return the previous row's value (lag). ``value`` must be non-null, so wrap nullable columns in a struct."""
    return WindowFunction(
        value, lambda column, window: lag(column).over(window), max_by, coalesce
    )


def lead(value: Column) -> WindowFunction:
    """Return the next row's value. ``value`` must be non-null, so wrap nullable columns in a struct."""
    return WindowFunction(
        value, lambda column, window: F.lead(column).over(window), min_by, coalesce
    )


def preceding_sum(value: Column) -> WindowFunction:
    """Return the running sum of all preceding rows, or 0 for the first row."""
    return _aggregate_preceding(
        value, F.sum, lambda local, carry: zeroifnull(local) + zeroifnull(carry)
    )


def preceding_min(value: Column) -> WindowFunction:
    """Return the minimum non-null value of all preceding rows."""
    return _aggregate_preceding(value, F.min, least)


def row_index() -> WindowFunction:
    """Return the zero-based row number."""
    return preceding_sum(lit(1))


def _aggregate_preceding(
    value: Column,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> WindowFunction:
    return WindowFunction(
        value,
        lambda column, window: aggregate(column).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        lambda column, _sort_key: aggregate(column),
        combine,
    )


class SlicedWindow:
    """A window sorted in ascending order within each key and split into balanced range slices.

    ``order`` lists non-null numeric or string columns with no ties within a key; negate a number to sort descending.
    Range bounds are computed eagerly from ``df``. Results are exact regardless of the bounds, so they may be
    computed from a cheaper DataFrame with roughly the same distribution as the one to be processed.
    """

    def __init__(self, df: DataFrame, order: Sequence[Column], key: Sequence[str] = ()):
        self._key = list(key)
        self._order = list(order)
        self.slice_column = f"_slice_{uuid.uuid4().hex[:8]}"
        self._terms = [expr(key_hash(self._key)), *order] if key else self._order
        sort_cols = [
            column.alias(f"term{index}") for index, column in enumerate(self._terms)
        ]
        self._place = struct(*sort_cols)
        self._slices = RangeSlices(df.select(*sort_cols))
        on_boundary = (
            is_in(
                key_hash(self._key), sorted({bound[0] for bound in self._slices.cuts})
            )
            if key
            else "true"
        )
        self._may_span_slices = expr(on_boundary)

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add the slice ID column, which is non-decreasing in each key's sort order."""
        if self.slice_column in df.columns:
            return df
        slice_id = when(
            self._may_span_slices, self._slices.number(*self._terms)
        ).otherwise(0)
        return df.withColumn(self.slice_column, slice_id)

    def annotate(self, df: DataFrame, **window_funcs: WindowFunction) -> DataFrame:
        """Add one column per window function. The slice column is kept so that later calls avoid another shuffle.

        The slice summaries are materialized eagerly, so the returned plan reads ``df`` only once.
        """
        df = self.sliced(df)
        slice_key = [*self._key, self.slice_column]
        window = Window.partitionBy(*slice_key).orderBy(*self._order)
        local_df = df.withColumns(
            {name: func.over(func.value, window) for name, func in window_funcs.items()}
        )
        carry = materialize(self._carried(df, window_funcs))
        joined_df = join_on(
            local_df,
            broadcast(carry) if fits_broadcast(carry) else carry,
            slice_key,
            "left",
            True,
        )
        merged_cols = {
            name: func.combine(col(name), col(f"_carried_{name}"))
            for name, func in window_funcs.items()
        }
        return joined_df.withColumns(merged_cols).drop(
            *(f"_carried_{name}" for name in window_funcs)
        )

    def _carried(
        self, df: DataFrame, window_funcs: dict[str, WindowFunction]
    ) -> DataFrame:
        """For keys on a range boundary, compute each slice's carry-over values from the key's other slices."""
        grouped = df.filter(self._may_span_slices).groupBy(
            *self._key, self.slice_column
        )
        summaries_df = grouped.agg(
            *(
                func.summarise(func.value, self._place).alias(name)
                for name, func in window_funcs.items()
            )
        )
        window = Window.partitionBy(*self._key).orderBy(self.slice_column)
        carry_cols = [
            func.over(col(name), window).alias(f"_carried_{name}")
            for name, func in window_funcs.items()
        ]
        return summaries_df.select(*self._key, self.slice_column, *carry_cols)
