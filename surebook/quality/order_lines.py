"""Order line quality gate. Demonstrates cross-row and cross-table rules by joining their inputs before grading."""

from pyspark.sql import DataFrame

from surebook.operators.gate import (
    BLOCKED,
    DEGRADED,
    QualityGate,
    Rule,
    is_null,
    is_not_in,
    is_not_positive,
    is_out_of_range,
)
from surebook.operators.joins import Lookup
from surebook.operators.skew import sample_for_skew
from surebook.sources.workspace import checkpoint

ORDER_LINE_GATE = QualityGate(
    [
        Rule(BLOCKED, is_null("order_found"), "unknown order"),
        Rule(BLOCKED, is_not_positive("l_quantity"), "quantity is not positive"),
        Rule(BLOCKED, is_out_of_range("l_discount", 0, 1), "discount out of range"),
        Rule(
            DEGRADED,
            is_not_in("l_returnflag", ["A", "N", "R"]),
            "unrecognised return flag",
        ),
        Rule(DEGRADED, "l_shipdate < o_orderdate", "shipped before ordered"),
        Rule(DEGRADED, "lines_with_number > 1", "repeated line number"),
    ]
)

_LINE_KEY = ["l_orderkey", "l_linenumber"]


def grade_order_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Add ``dq_reason`` and ``dq_status`` to every order line."""
    known_orders = orders.selectExpr(
        "o_orderkey AS l_orderkey", "o_orderdate", "true AS order_found"
    )
    duplicate_keys = (
        lines.filter("l_linenumber IS NOT NULL")
        .groupBy(*_LINE_KEY)
        .count()
        .filter("count > 1")
    )
    duplicate_lookup = Lookup(
        checkpoint(duplicate_keys.withColumnRenamed("count", "lines_with_number")),
        _LINE_KEY,
    )
    key_sample = checkpoint(sample_for_skew(lines.select(*_LINE_KEY)))
    enriched = Lookup(known_orders, ["l_orderkey"]).join(
        duplicate_lookup.join(lines, like=key_sample), like=key_sample
    )
    return ORDER_LINE_GATE.grade(enriched).select(
        *lines.columns, "dq_reason", "dq_status"
    )
