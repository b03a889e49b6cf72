"""Durations in years, and UTC date conversions that are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    current_date,
    date_from_unix_date,
    datediff,
    floor,
    lit,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_seconds,
)

DAYS_PER_YEAR = 365.25
MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def years_since(start: Column | str, end: date | None = None) -> Column:
    """Return fractional years from ``start`` to ``end`` (today by default); negative if ``start`` is later."""
    return datediff(lit(end) if end else current_date(), start) / DAYS_PER_YEAR


def completed_years(start: Column | str, end: date | None = None) -> Column:
    """Return the years since ``start``, rounded down."""
    return floor(years_since(start, end)).cast("int")


def rounded_years(start: Column | str, end: date | None = None) -> Column:
    """Return the years since ``start``, rounded to two decimal places.

    No whole number of days falls on a rounding tie, so this equals ``round(years, 2)`` while avoiding that
    function's decimal conversion of every value.
    """
    return floor(years_since(start, end) * 100 + 0.5) / 100


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(timestamp), "month")


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp of 00:00 UTC on the given date."""
    return timestamp_seconds(unix_date(day).cast("long") * SECONDS_PER_DAY)
