"""Customer-level reports. Expect skew: a group scheme is one customer and may hold a large share of all policies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, try_divide

from surebook.functions.numbers import total
from surebook.operators.components import connected_components
from surebook.operators.frames import union_all
from surebook.operators.joins import Lookup
from surebook.operators.ordered import SlicedWindow, preceding_sum
from surebook.policy.gold import filter_in_force
from surebook.sources.workspace import checkpoint


def aggregate_cover_in_force(records: DataFrame) -> DataFrame:
    """Compute ``active_policies`` and ``total_sum_assured`` per non-empty customer ID from trusted in-force records."""
    return (
        filter_in_force(records)
        .filter("customer_id != ''")
        .groupBy("customer_id")
        .agg(
            count("*").alias("active_policies"),
            total("sum_assured_gbp").alias("total_sum_assured"),
        )
    )


def rank_customers_by_exposure(records: DataFrame) -> DataFrame:
    """Rank customers by in-force sum assured, descending, and compute the cumulative share of total exposure.

    Tied customers have the same rank and cumulative share, so only the distinct totals need to be sorted.
    """
    customers = checkpoint(aggregate_cover_in_force(records))
    exposure_levels = checkpoint(
        customers.groupBy("total_sum_assured").agg(
            count("*").alias("customers"), F.sum("total_sum_assured").alias("cover")
        )
    )
    running_totals = SlicedWindow(
        exposure_levels, [-col("total_sum_assured")]
    ).annotate(
        exposure_levels,
        customers_above=preceding_sum(col("customers")),
        cover_above=preceding_sum(col("cover")),
    )
    total_exposure = exposure_levels.select(F.sum("cover")).scalar()
    exposure_ranks = running_totals.select(
        "total_sum_assured",
        expr("customers_above + 1 AS exposure_rank"),
        try_divide(expr("cover_above + cover"), total_exposure).alias(
            "cumulative_share"
        ),
    )
    return Lookup(checkpoint(exposure_ranks), ["total_sum_assured"]).join(customers)


def group_linked_customers(tables: Sequence[DataFrame]) -> DataFrame:
    """Group customers into connected components, linking those who have held the same policy.

    ``group_id`` is the component's minimum customer ID. A policy's holders are linked to a single holder rather
    than pairwise, so the edge count never exceeds the row count.
    """
    records = union_all(
        table.select("policy_id", "customer_id") for table in tables
    ).filter("customer_id != ''")
    holdings = records.filter("policy_id != ''")
    shared_policies = (
        holdings.groupBy("policy_id")
        .agg(
            F.min("customer_id").alias("first_holder"),
            F.max("customer_id").alias("last_holder"),
        )
        .filter("first_holder != last_holder")
        .drop("last_holder")
    )
    edges = Lookup(checkpoint(shared_policies), ["policy_id"]).join(holdings, "inner")
    components = checkpoint(
        connected_components(edges.selectExpr("first_holder AS a", "customer_id AS b"))
    )
    groups = components.groupBy("leader").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    linked_customers = (
        Lookup(groups, ["leader"])
        .join(components)
        .withColumnRenamed("node", "customer_id")
    )
    return (
        records.select("customer_id")
        .distinct()
        .join(linked_customers, "customer_id", "left")
        .selectExpr(
            "customer_id",
            "ifnull(group_id, customer_id) AS group_id",
            "ifnull(group_size, 1) AS group_size",
        )
    )
