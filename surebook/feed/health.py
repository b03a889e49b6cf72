"""Daily health metrics for the change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, unix_micros

from surebook.functions.dates import MICROS_PER_SECOND, utc_date
from surebook.operators.ordered import SlicedWindow, preceding_min

LATE_AFTER_SECONDS = 3600


def compute_daily_health(
    changes: DataFrame, extract: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS
) -> DataFrame:
    """Count deliveries, distinct changes, and invalid, late or out-of-order changes per UTC arrival date.

    A change is out of order if a newer change to the same policy arrived before it. A policy is unknown if it
    is not in the extract and has no insert in the feed.
    """
    deduplicated = changes.groupBy(
        "change_id", "policy_id", "changed_at", "received_at"
    ).count()
    # Sort latest first, so preceding rows are newer changes, or simultaneous ones that arrived no earlier.
    latest_first = [
        -unix_micros("changed_at"),
        -unix_micros("received_at"),
        col("change_id"),
    ]
    annotated = SlicedWindow(changes, latest_first, ["policy_id"]).annotate(
        deduplicated, overtaken_at=preceding_min(col("received_at"))
    )
    delay_micros = unix_micros("received_at") - unix_micros("changed_at")
    # Pre-aggregate by policy and day so that a hot key cannot skew the join below.
    daily_policy_stats = annotated.groupBy(
        "policy_id", utc_date("received_at").alias("received_date")
    ).agg(
        F.sum("count").alias("deliveries"),
        count("*").alias("changes"),
        count_if(delay_micros > late_after_seconds * MICROS_PER_SECOND).alias("late"),
        expr(
            "count_if(policy_id IS NOT NULL AND overtaken_at < received_at) AS out_of_order"
        ),
        F.max(delay_micros).alias("max_delay"),
    )
    inserted_ids = changes.filter("change_type = 'insert'").select("policy_id")
    known_ids = (
        extract.select("policy_id")
        .union(inserted_ids)
        .distinct()
        .withColumn("is_known", lit(True))
    )
    return (
        daily_policy_stats.join(known_ids, "policy_id", "left")
        .groupBy("received_date")
        .agg(
            expr("sum(deliveries) AS deliveries"),
            expr("sum(changes) AS changes"),
            expr("sum(if(policy_id IS NULL, changes, 0)) AS missing_id"),
            expr("sum(late) AS late"),
            expr("sum(out_of_order) AS out_of_order"),
            expr(
                "sum(if(policy_id IS NULL OR is_known, 0, changes)) AS unknown_policy"
            ),
            expr(f"max(max_delay) / {MICROS_PER_SECOND} AS max_delay_seconds"),
        )
    )
