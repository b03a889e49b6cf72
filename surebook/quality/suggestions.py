"""Infer candidate quality rules from one extract and evaluate them on another.

Suggestions use the rule table's schema, so a data steward can adopt them unchanged.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surebook.operators import sketches
from surebook.operators.frames import literal_rows
from surebook.operators.gate import DEGRADED
from surebook.policy.schema import NUMERIC_COLUMNS, POLICY_COLUMNS, TEXT_COLUMNS
from surebook.quality.rule_table import load_rules, count_rule_hits
from surebook.sources.tables import SCHEMAS

# The profiled extract also contains bad data, so tolerate up to this percentage of violations in a suggested rule.
MAX_VIOLATION_PERCENT = 2
# A value is included in a domain if it occurs in more than one in this many records.
DOMAIN_FREQUENCY_DIVISOR = 200


def suggest_rules(extract: DataFrame) -> DataFrame:
    """Return a rule table of the required, range and domain rules that nearly all records in ``extract`` satisfy."""
    total_count, *counts = extract.select(
        F.count("*"), *map(F.count, POLICY_COLUMNS)
    ).collect()[0]
    non_null_counts = dict(zip(POLICY_COLUMNS, counts))
    candidates = [
        *_suggest_required_rules(non_null_counts, total_count),
        *_suggest_range_rules(extract),
        *_suggest_domain_rules(extract, non_null_counts),
    ]
    rules = [
        {"rule_id": rule_id, "severity": DEGRADED, **rule}
        for rule_id, rule in enumerate(candidates, start=1)
    ]
    return literal_rows(extract.sparkSession, rules, SCHEMAS["gate_rules"])


def evaluate_suggested_rules(prior: DataFrame, current: DataFrame) -> DataFrame:
    """Return the rules inferred from ``prior``, with their violation metrics on both extracts."""
    suggested_rules = suggest_rules(prior)
    rule_set = load_rules(suggested_rules)
    prior_hits = count_rule_hits(prior, rule_set).selectExpr(
        "rule_id", "fired_share AS prior_share"
    )
    current_hits = count_rule_hits(current, rule_set).selectExpr(
        "rule_id",
        "fired_count AS flagged_records",
        "fired_share AS flagged_share",
        "first_row_key AS example_row_key",
    )
    return (
        suggested_rules.join(prior_hits, "rule_id")
        .join(current_hits, "rule_id")
        .orderBy("rule_id")
    )


def _build_rule(
    kind: str, column: str, message_suffix: str, **rule_params: object
) -> dict:
    return {
        "kind": kind,
        "column_name": column,
        "message": f"{column} {message_suffix}",
        **rule_params,
    }


def _suggest_required_rules(
    non_null_counts: dict[str, int], total_count: int
) -> list[dict]:
    return [
        _build_rule("required", name, "is absent")
        for name, count in non_null_counts.items()
        if _is_within_tolerance(count, total_count)
    ]


def _suggest_range_rules(extract: DataFrame) -> list[dict]:
    percentiles = [MAX_VIOLATION_PERCENT, 50, 100 - MAX_VIOLATION_PERCENT]
    quantile_rows = sketches.quantiles(
        extract, [], NUMERIC_COLUMNS, percentiles
    ).collect()
    rules = []
    for name in NUMERIC_COLUMNS:
        if quantiles := sorted(
            row.approx_value for row in quantile_rows if row.measure == name
        ):
            lower_bound, upper_bound = _compute_outlier_bounds(*quantiles)
            message_suffix = f"is outside {lower_bound:.12g} to {upper_bound:.12g}"
            rules.append(
                _build_rule(
                    "range",
                    name,
                    message_suffix,
                    min_value=lower_bound,
                    max_value=upper_bound,
                )
            )
    return rules


def _compute_outlier_bounds(
    low: float, median: float, high: float
) -> tuple[float, float]:
    """Return bounds twice as far from the median as the outer percentiles, rounded to three significant digits.

    Positive quantities are skewed, so their distance is measured as a ratio. If ``low`` is 0, the lower bound stays 0.
    """
    if low > 0:
        bounds = low * low / median, high * high / median
    else:
        bounds = 0.0 if low == 0 else 2 * low - median, 2 * high - median
    lower_bound, upper_bound = (float(f"{bound:.3g}") for bound in bounds)
    return min(lower_bound, low), max(upper_bound, high)


def _suggest_domain_rules(
    extract: DataFrame, non_null_counts: dict[str, int]
) -> list[dict]:
    frequent_values = sketches.find_frequent_values(
        extract, TEXT_COLUMNS, DOMAIN_FREQUENCY_DIVISOR
    ).collect()
    rules = []
    for name in TEXT_COLUMNS:
        domain_rows = [row for row in frequent_values if row.column_name == name]
        if _is_within_tolerance(
            sum(row.approx_count for row in domain_rows), non_null_counts[name]
        ):
            rules.append(
                _build_rule(
                    "domain",
                    name,
                    "is not a known value",
                    allowed=sorted(row.value for row in domain_rows),
                )
            )
    return rules


def _is_within_tolerance(valid_count: int, total_count: int) -> bool:
    return (
        total_count > 0
        and (total_count - valid_count) * 100 <= total_count * MAX_VIOLATION_PERCENT
    )
