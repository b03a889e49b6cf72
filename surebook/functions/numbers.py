"""Numeric helpers for totals, bands, rates and confidence intervals."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, pmod, sqrt, when


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite: false for NaN and infinities, null for null input."""
    return F.abs(value) < float("inf")


def is_positive_amount(column: str) -> Column:
    """Check whether an amount is finite and greater than zero."""
    return (col(column) > 0) & (col(column) < float("inf"))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform integer division, which stays exact beyond the 53-bit precision of a double."""
    return call_function("div", dividend, divisor)


def band(value: Column, width: int) -> Column:
    """Round an integer down to a multiple of ``width``."""
    return value - pmod(value, lit(width))


def rounded_rate(events: Column, exposure: Column, decimals: int = 4) -> Column:
    """Return the ratio of two counts, rounded half up in integer arithmetic so that ties are handled exactly."""
    scale = 10**decimals
    return integer_divide(events * (2 * scale) + exposure, exposure * 2) / scale


def wilson_limits(events: Column, exposure: Column, z: float) -> tuple[Column, Column]:
    """Return the lower and upper bounds of the Wilson score interval for a proportion.

    The lower bound is exactly 0 with no events, and the upper bound is exactly 1 when events equal exposure.
    """
    centre = events + z * z / 2
    margin = z * sqrt(events * ((exposure - events) / exposure) + z * z / 4)
    denominator = exposure + z * z
    return (
        when(events == 0, 0.0).otherwise((centre - margin) / denominator),
        when(events == exposure, 1.0).otherwise((centre + margin) / denominator),
    )
