"""Table-driven quality rules that data stewards can edit without code changes.

Rules are embedded in the query plan as one array literal per column and rule kind, filtered for each record. Grading
is a single projection whose size scales with the 16 columns rather than the number of rules.
"""

import logging
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    size,
    sort_array,
    try_divide,
    when,
)

from surebook.functions.numbers import total
from surebook.operators.frames import literal_array
from surebook.operators.gate import (
    BLOCKED,
    DEGRADED,
    PASS,
    REASON_SEPARATOR,
    QualityGate,
)
from surebook.policy.gold import is_lapse_eligible, is_lapsed
from surebook.policy.schema import NUMERIC_COLUMNS, POLICY_COLUMNS, TEXT_COLUMNS
from surebook.sources.workspace import checkpoint

logger = logging.getLogger(__name__)

_COLUMNS_BY_KIND = {
    "required": POLICY_COLUMNS,
    "range": NUMERIC_COLUMNS,
    "domain": TEXT_COLUMNS,
}
_VIOLATION_CHECKS = {
    "required": lambda value, _rule: value.isNull(),
    "range": lambda value, rule: (value < rule["min_value"])
    | (value > rule["max_value"]),
    "domain": lambda value, rule: ~array_contains(rule["allowed"], value),
}
_RULE_SCHEMA = (
    "rule_id bigint, severity string, message string, "
    "min_value double, max_value double, allowed array<string>, only_status string"
)


@dataclass(frozen=True)
class RuleSet:
    """A rule table, its usable rules by column and kind, and why the others cannot be applied. Those never fire."""

    table: DataFrame
    usable: dict[tuple[str, str], list[dict]]
    unusable: dict[int, str]

    def fired(self) -> Column:
        """Return an array column of the rules each record violates, in ascending ``rule_id`` order."""
        fired_arrays = [
            _filter_fired_rules(rules, *group_key)
            for group_key, rules in self.usable.items()
        ]
        return sort_array(concat(literal_array([], _RULE_SCHEMA), *fired_arrays))

    def grade(self, records: DataFrame) -> DataFrame:
        """Add the ``rules_fired`` count, plus ``dq_reason`` and ``dq_status`` in the built-in gate's format."""
        fired_rules = col("_fired")
        status = when(array_contains(fired_rules["severity"], BLOCKED), BLOCKED).when(
            size(fired_rules) > 0, DEGRADED
        )
        dq_columns = {
            "rules_fired": size(fired_rules),
            "dq_reason": array_join(fired_rules["message"], REASON_SEPARATOR),
            "dq_status": status.otherwise(PASS),
        }
        return (
            records.withColumn("_fired", self.fired())
            .withColumns(dq_columns)
            .drop("_fired")
        )


def load_rules(rule_table: DataFrame) -> RuleSet:
    """Read a table of required, range and domain rules, warning of each that cannot be applied."""
    valid_rules = defaultdict(list)
    validation_errors = {}
    for row in rule_table.collect():
        if error := _get_validation_error(row):
            validation_errors[row.rule_id] = error
            logger.warning("Rule %d cannot be applied: %s", row.rule_id, error)
        else:
            allowed_values = [value for value in row.allowed or [] if value is not None]
            valid_rules[row.column_name, row.kind].append(
                {**row.asDict(), "allowed": allowed_values}
            )
    return RuleSet(rule_table, valid_rules, validation_errors)


def _get_validation_error(row: Row) -> str | None:
    if row.kind not in _COLUMNS_BY_KIND:
        return f"unknown kind {row.kind!r}"
    if row.column_name not in POLICY_COLUMNS:
        return f"unknown column {row.column_name!r}"
    if row.column_name not in _COLUMNS_BY_KIND[row.kind]:
        return f"a {row.kind} rule does not suit column {row.column_name!r}"
    return None


def _filter_fired_rules(rules: list[dict], column: str, kind: str) -> Column:
    def is_violated(rule: Column) -> Column:
        is_applicable = rule["only_status"].isNull() | (
            rule["only_status"] == col("policy_status")
        )
        return _VIOLATION_CHECKS[kind](col(column), rule) & is_applicable

    return F.filter(literal_array(rules, _RULE_SCHEMA), is_violated)


def count_rule_hits(records: DataFrame, rule_set: RuleSet) -> DataFrame:
    """Count the records that violate each rule and only that rule, with the lowest ``row_key`` as an example.

    Records are first aggregated by their combination of violated rules, so any number of rules needs only one scan.
    """
    grouped = records.groupBy(rule_set.fired()["rule_id"].alias("fired"))
    combination_counts = checkpoint(
        grouped.agg(
            count("*").alias("records"), F.min("row_key").alias("first_row_key")
        )
    )
    hits = (
        combination_counts.withColumn("rule_id", explode("fired"))
        .groupBy("rule_id")
        .agg(
            expr("sum(records) AS fired_count"),
            expr("sum(if(size(fired) = 1, records, 0)) AS sole_count"),
            expr("min(first_row_key) AS first_row_key"),
        )
    )
    rules = rule_set.table.select("rule_id", "severity", "message")
    fired_share = try_divide(
        "fired_count", combination_counts.select(F.sum("records")).scalar()
    )
    return (
        rules.join(hits, "rule_id", "left")
        .fillna(0, ["fired_count", "sole_count"])
        .select(
            *rules.columns,
            "fired_count",
            "sole_count",
            fired_share.alias("fired_share"),
            "first_row_key",
        )
    )


def compute_change_impact(
    records: DataFrame, current_gate: QualityGate, proposed_gate: QualityGate | RuleSet
) -> DataFrame:
    """Aggregate record counts, lapse counts and positive sum assured by current and proposed quality status."""
    graded = current_gate.standardise(records).withColumn(
        "current_status", current_gate.status()
    )
    return (
        proposed_gate.grade(graded)
        .groupBy("current_status", col("dq_status").alias("proposed_status"))
        .agg(
            count("*").alias("records"),
            count_if(is_lapse_eligible()).alias("eligible_count"),
            count_if(is_lapsed()).alias("lapsed_count"),
            total(expr("greatest(sum_assured_gbp, 0)")).alias("total_sum_assured"),
        )
    )
