"""Exposure study: policy exits relative to actual time at risk."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count_if,
    date_add,
    explode,
    expr,
    greatest,
    least,
    lit,
    months_between,
    sequence,
    struct,
    timestamp_micros,
    transform,
    try_divide,
    unix_micros,
    when,
)

from surebook.feed.history import build_policy_states, state_time
from surebook.functions.dates import (
    DAYS_PER_YEAR,
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    utc_midnight,
    utc_month,
)
from surebook.operators.ordered import SlicedWindow, lead
from surebook.policy.gold import filter_in_force
from surebook.policy.schema import SEGMENT_COLUMNS

EXIT_STATUSES = {"lapses": "Lapsed", "claims": "Claimed", "maturities": "Matured"}

_MICROS_PER_YEAR = DAYS_PER_YEAR * SECONDS_PER_DAY * MICROS_PER_SECOND


def compute_exposure_study(
    extract: DataFrame, changes: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute exposure years and exit counts by UTC month, product and channel over an inclusive date range.

    A policy is at risk while it is active and trusted. An exit is a transition from that state to a lapse, claim or
    maturity, and is attributed to the policy's segment before the exit. A reinstated policy may exit again.
    """
    states = build_policy_states(
        extract, changes, [*SEGMENT_COLUMNS, "policy_status", "age", "sum_assured_gbp"]
    )
    state = struct(
        state_time().alias("time"), expr("if(is_delete, NULL, policy_status) AS status")
    )
    with_next = SlicedWindow(states, [state_time()], ["policy_id"]).annotate(
        states, next=lead(state)
    )

    study_end = _utc_midnight_micros(date_add(lit(end_date), 1))
    end = col("next.time")
    month = col("study_month")
    start = greatest(state_time(), _utc_midnight_micros(lit(start_date)))
    inclusive_end = least(end, study_end - 1)
    intervals = filter_in_force(with_next.filter("NOT is_delete")).filter(
        start <= inclusive_end
    )
    # Expand each interval to one row per month, including the exit month even if the exit is at its first instant.
    monthly_intervals = intervals.withColumn(
        "study_month", explode(_month_range(start, inclusive_end))
    )

    month_end = least(_utc_midnight_micros(add_months(month, 1)), study_end)
    exposure_micros = least(end, month_end) - greatest(
        start, _utc_midnight_micros(month)
    )
    exit_status = when(end < month_end, col("next.status"))
    totals = monthly_intervals.groupBy(month, *SEGMENT_COLUMNS).agg(
        F.sum(exposure_micros / _MICROS_PER_YEAR).alias("exposure_years"),
        *(
            count_if(exit_status == status).alias(name)
            for name, status in EXIT_STATUSES.items()
        ),
    )
    return totals.withColumn(
        "lapses_per_year", try_divide("lapses", "exposure_years")
    ).filter(f"exposure_years > 0 OR {' + '.join(EXIT_STATUSES)} > 0")


def _utc_midnight_micros(day: Column) -> Column:
    return unix_micros(utc_midnight(day))


def _month_range(start_micros: Column, end_micros: Column) -> Column:
    first_month, last_month = (
        utc_month(timestamp_micros(micros)) for micros in (start_micros, end_micros)
    )
    offsets = sequence(lit(0), months_between(last_month, first_month).cast("int"))
    return transform(offsets, lambda offset: add_months(first_month, offset))
