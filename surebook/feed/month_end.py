"""Month-end lapse rates, as originally reported and as restated for late-arriving changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    explode,
    expr,
    greatest,
    last_day,
    lit,
    stack,
    struct,
    when,
)

from surebook.feed.books import CHANGE_ORDER, IS_DELETE
from surebook.functions.dates import utc_date
from surebook.lapse.rates import sum_lapse_counts, with_lapse_rate
from surebook.policy.gold import is_lapse_eligible, is_lapsed, get_latest_policy_records
from surebook.policy.rules import POLICY_GATE


def compute_month_end_rates(extract: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute reported and restated lapse rates by product at the end of each month with changes.

    ``restated`` includes every change made by month end; ``reported`` includes only those also received by then.
    Opening counts are rolled forward with monthly deltas to avoid rebuilding the book for each month.
    """
    state = when(
        POLICY_GATE.admits() & is_lapse_eligible(),
        struct("policy_type", is_lapsed().alias("lapsed")),
    )
    opening_states = get_latest_policy_records(
        extract.withColumn("opening", state), ["opening"]
    )
    change_month_end = last_day(utc_date("changed_at"))
    reported_month_end = greatest(change_month_end, last_day(utc_date("received_at")))
    changes_by_basis = changes.filter("policy_id IS NOT NULL").select(
        "policy_id",
        struct(*CHANGE_ORDER, when(~expr(IS_DELETE), state).alias("standing")).alias(
            "change"
        ),
        stack(
            lit(2),
            lit("restated"),
            change_month_end,
            lit("reported"),
            reported_month_end,
        ).alias("basis", "since"),
    )
    opening_deltas = opening_states.selectExpr(
        "explode(array('restated', 'reported')) AS basis",
        "NULL AS since",
        "opening AS standing",
        "1 AS sign",
    )
    net_deltas = (
        _compute_monthly_deltas(opening_states, changes_by_basis)
        .unionByName(opening_deltas)
        .filter("standing IS NOT NULL")
        .groupBy("basis", "since", "standing.policy_type")
        .agg(
            expr("sum(if(standing.lapsed, sign, 0)) AS lapsed_count"),
            expr("sum(sign) AS eligible_count"),
        )
    )
    return (
        net_deltas.withColumn(
            "month_ends", changes.select(collect_set(change_month_end)).scalar()
        )
        .withColumn("month_end", explode("month_ends"))
        .filter("since IS NULL OR since <= month_end")
        .groupBy("month_end", "basis", "policy_type")
        .agg(*sum_lapse_counts())
        .filter("eligible_count > 0")
        .transform(with_lapse_rate)
    )


def _compute_monthly_deltas(
    opening_states: DataFrame, changes_by_basis: DataFrame
) -> DataFrame:
    """For each month in which a policy changed, emit its new state with sign 1 and its old state with sign -1.

    Only each month's latest change is kept, so a window partition has at most one row per month, even for a hot key.
    """
    window = Window.partitionBy("policy_id", "basis").orderBy("since")
    previous_change = F.max("change").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        changes_by_basis.groupBy("policy_id", "basis", "since")
        .agg(F.max("change").alias("change"))
        .join(opening_states, "policy_id", "left")
        .withColumn("earlier", previous_change)
        .filter("earlier IS NULL OR change > earlier")
        .selectExpr(
            "basis",
            "since",
            "stack(2, change.standing, 1, if(earlier IS NULL, opening, earlier.standing), -1) AS (standing, sign)",
        )
    )
