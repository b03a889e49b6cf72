"""Post-run reconciliation reports for the stored layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, explode, lit

from surebook.audit.log import LOG_SCHEMA, Run, entry_id
from surebook.functions.numbers import total
from surebook.operators.frames import union_all
from surebook.plans.full_run import Destinations
from surebook.policy.rules import POLICY_GATE
from surebook.policy.schema import GOLD_SCHEMA, POLICY_SCHEMA


def _read_layers(
    spark: SparkSession, destinations: Destinations
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        destinations.bronze.read(spark, f"row_key bigint, {POLICY_SCHEMA}"),
        destinations.gold.read(spark, f"row_key bigint, {GOLD_SCHEMA}"),
        destinations.audit.read(spark, LOG_SCHEMA),
    )


def layer_totals(spark: SparkSession, destinations: Destinations) -> DataFrame:
    """Return one row with each layer's row count, Gold's total sum assured and the distinct audit id count."""
    bronze_df, gold_df, audit_df = _read_layers(spark, destinations)
    gold_agg = gold_df.selectExpr(
        "struct(count(*) AS gold_rows, ifnull(sum(sum_assured_gbp), 0) AS gold_sum_assured)"
    )
    audit_agg = audit_df.selectExpr(
        "struct(count(*) AS audit_rows, count(DISTINCT transformation_id) AS audit_ids)"
    )
    return (
        bronze_df.selectExpr("count(*) AS bronze_rows")
        .withColumns({"gold": gold_agg.scalar(), "log": audit_agg.scalar()})
        .select("bronze_rows", "gold.*", "log.*")
    )


def snapshot_totals(spark: SparkSession, destinations: Destinations) -> DataFrame:
    """Return the row count, policy count and total sum assured from a fresh read of Bronze and Gold."""
    return union_all(
        store.read(spark, POLICY_SCHEMA).select(
            lit(layer).alias("layer"),
            count("*").alias("row_count"),
            count_distinct("policy_id").alias("policy_count"),
            total("sum_assured_gbp").alias("total_sum_assured"),
        )
        for layer, store in (
            ("bronze", destinations.bronze),
            ("gold", destinations.gold),
        )
    )


def layer_breakdown(spark: SparkSession, destinations: Destinations) -> DataFrame:
    """Total rows, policies and sum assured for Bronze by policy status, Gold by DQ status and audit by field."""
    bronze_df, gold_df, audit_df = _read_layers(spark, destinations)
    sum_assured = total("sum_assured_gbp")
    null_amount = lit(None).cast("bigint")
    breakdowns = [
        ("bronze", bronze_df, "policy_status", sum_assured),
        ("gold", gold_df, "dq_status", sum_assured),
        ("audit", audit_df, "field_name", null_amount),
    ]
    return union_all(
        df.groupBy(lit(layer).alias("layer"), col(category_col).alias("category")).agg(
            count("*").alias("row_count"),
            count_distinct("policy_id").alias("policy_count"),
            amount.alias("total_sum_assured"),
        )
        for layer, df, category_col, amount in breakdowns
    )


def trace_record_lineage(
    spark: SparkSession, destinations: Destinations, run: Run
) -> DataFrame:
    """Return each keyed Bronze record's DQ status, Gold row count and audit entry count for ``run``.

    The audit log has no row keys, so the run's transformation ids are recomputed and used as the join key.
    """
    bronze_df, gold_df, audit_df = _read_layers(spark, destinations)
    field_col = explode(
        lit([correction.field for correction in POLICY_GATE.corrections()])
    ).alias("field_name")
    ids_df = bronze_df.select("row_key", field_col).select(
        "row_key", entry_id(run.identity("row_key"))
    )
    counts_df = (
        ids_df.join(audit_df, "transformation_id")
        .groupBy("row_key")
        .agg(count("*").alias("audit_entries"))
    )
    return (
        POLICY_GATE.grade(bronze_df)
        .select("row_key", "policy_id", "dq_status")
        .join(
            gold_df.groupBy("row_key").agg(count("*").alias("gold_rows")),
            "row_key",
            "left",
        )
        .join(counts_df, "row_key", "left")
        .fillna(0, ["gold_rows", "audit_entries"])
    )
