"""Cross-record consistency checks: duplicates, conflicting attributes and outliers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_distinct,
    lit,
    struct,
    when,
)

from surebook.functions.numbers import band, is_positive_amount
from surebook.operators.gate import STATUSES
from surebook.operators.joins import Lookup
from surebook.operators.medians import lower_medians
from surebook.policy.gold import filter_trusted
from surebook.policy.rules import POLICY_GATE
from surebook.policy.schema import POLICY_COLUMNS
from surebook.sources.workspace import checkpoint


def find_duplicate_policies(records: DataFrame) -> DataFrame:
    """Return each duplicated policy ID and its survivor, chosen by best quality status, then highest ``row_key``.

    ``kind`` is ``copy`` for identical records, ``clash`` if they have different customer IDs, else ``conflict``.
    Duplicates are detected on ``policy_id`` first, so only those records are compared across all columns.
    """
    duplicate_ids = (
        records.filter("policy_id IS NOT NULL")
        .groupBy("policy_id")
        .count()
        .filter("count > 1")
    )
    candidates = Lookup(
        checkpoint(duplicate_ids.select("policy_id")), ["policy_id"]
    ).join(records, "left_semi")
    variants = candidates.groupBy(*POLICY_COLUMNS).agg(
        count("*").alias("records"), F.max("row_key").alias("row_key")
    )
    status_rank = array_position(lit(list(STATUSES)), col("dq_status"))
    return (
        POLICY_GATE.grade(variants)
        .groupBy("policy_id")
        .agg(
            F.sum("records").alias("records"),
            count("*").alias("variants"),
            count_distinct("customer_id").alias("customers"),
            F.max(struct(status_rank, "row_key", "dq_status")).alias("survivor"),
        )
        .selectExpr(
            "policy_id",
            "records",
            "variants",
            "customers",
            "CASE WHEN variants = 1 THEN 'copy' WHEN customers > 1 THEN 'clash' ELSE 'conflict' END AS kind",
            "survivor.row_key AS survivor_row_key",
            "survivor.dq_status AS survivor_status",
        )
    )


def find_conflicting_customers(records: DataFrame) -> DataFrame:
    """Return customers whose trusted records differ in gender, in smoking status, or in age by more than a year."""
    return (
        POLICY_GATE.standardise(filter_trusted(records).filter("customer_id != ''"))
        .groupBy("customer_id")
        .agg(
            count("*").alias("records"),
            count_distinct("gender_standardised").alias("gender_values"),
            count_distinct("smoking_status").alias("smoking_values"),
            F.min("age").alias("min_age"),
            F.max("age").alias("max_age"),
        )
        .filter("gender_values > 1 OR smoking_values > 1 OR max_age - min_age > 1")
    )


def find_premium_outliers(records: DataFrame, factor: float = 5.0) -> DataFrame:
    """Return trusted records whose premium rate is above ``median * factor`` or below ``median / factor``.

    The rate is the monthly premium per 1,000 of sum assured, and the median is per policy type and ten-year age band.
    This detects unit errors, such as annual premiums entered as monthly or pence entered as pounds.
    """
    group_columns = ["policy_type", "age_band"]
    premium_rates = (
        filter_trusted(records)
        .filter(
            "age IS NOT NULL AND sum_assured_gbp IS NOT NULL AND policy_type IS NOT NULL"
        )
        .filter(is_positive_amount("monthly_premium_gbp"))
        .withColumn("age_band", band(col("age"), 10))
        .selectExpr(
            "row_key",
            "policy_id",
            *group_columns,
            "1000 * monthly_premium_gbp / sum_assured_gbp AS premium_rate"
        )
    )
    medians = lower_medians(
        premium_rates, group_columns, "premium_rate", "row_key"
    ).withColumnRenamed("median", "median_rate")
    rate = col("premium_rate")
    median = col("median_rate")
    return (
        Lookup(checkpoint(medians), group_columns)
        .join(premium_rates, "inner")
        .withColumn(
            "direction",
            when(rate > median * factor, "high").when(rate < median / factor, "low"),
        )
        .filter("direction IS NOT NULL")
    )
