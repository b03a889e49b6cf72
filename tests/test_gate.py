from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, lit

from surebook.functions.numbers import rounded_rate
from surebook.lapse import rates
from surebook.operators.gate import (
    BLOCKED,
    DEGRADED,
    PASS,
    QualityGate,
    Rule,
    Standardiser,
    is_not_in,
)
from surebook.operators.grouping import histogram, value_counts
from surebook.policy.gold import enrich, to_gold
from surebook.policy.rules import POLICY_GATE
from surebook.policy.schema import ATTRIBUTE_COLUMNS
from surebook.quality import summaries
from tests.support import extract, create_df, collect_sorted

ARREARS_MESSAGE = "policy_status Active conflicts with months_in_arrears >= 6"


@pytest.mark.parametrize(
    ("departure", "status", "reason"),
    [
        ({}, PASS, ""),
        ({"policy_id": ""}, PASS, ""),
        (dict.fromkeys(ATTRIBUTE_COLUMNS), PASS, ""),
        ({"age": 0, "sum_assured_gbp": 1, "months_in_arrears": 5}, PASS, ""),
        ({"age": 120, "policy_status": "Lapsed", "months_in_arrears": 6}, PASS, ""),
        ({"policy_id": None}, BLOCKED, "missing policy_id"),
        ({"sum_assured_gbp": 0}, BLOCKED, "sum_assured_gbp is not positive"),
        ({"age": -1}, BLOCKED, "age outside plausible human range"),
        ({"age": 121}, BLOCKED, "age outside plausible human range"),
        ({"gender": "FEMALE"}, DEGRADED, "gender value standardised"),
        ({"gender": " m"}, DEGRADED, "unrecognised gender category"),
        ({"health_status": "good"}, DEGRADED, "unrecognised health_status category"),
        ({"months_in_arrears": 6}, DEGRADED, ARREARS_MESSAGE),
        (
            {"policy_id": None, "gender": "f"},
            BLOCKED,
            "missing policy_id;gender value standardised",
        ),
    ],
)
def test_gate_assigns_dq_status_and_reason(spark, departure, status, reason):
    assert collect_sorted(
        POLICY_GATE.grade(extract(spark, departure)), "dq_status", "dq_reason"
    ) == [(status, reason)]


def test_gate_supports_arbitrary_schemas(spark):
    standardiser = Standardiser(
        "unit (raw)", {"kg": ["kilo", "k.g."]}, "Unit spelt out"
    )
    gate = QualityGate(
        [Rule(DEGRADED, is_not_in(standardiser.output, ["kg"]), "unknown unit")],
        [standardiser],
    )
    df = create_df(
        spark, "`unit (raw)` string", [("KILO",), ("k.g.",), ("kxgx",), (None,)]
    )
    assert collect_sorted(gate.grade(df), standardiser.output, "dq_status") == [
        (None, PASS),
        ("kg", PASS),
        ("kg", PASS),
        ("kxgx", DEGRADED),
    ]


def test_gate_supports_empty_and_large_rule_sets(spark):
    df = spark.range(2)
    gate = QualityGate([Rule(BLOCKED, f"id = {i}", str(i)) for i in range(1, 601)])
    assert collect_sorted(QualityGate([]).grade(df)) == [(0, "", PASS), (1, "", PASS)]
    assert collect_sorted(gate.grade(df).select("*", gate.fired_count())) == [
        (0, "", PASS, 0),
        (1, "1", BLOCKED, 1),
    ]


def test_gold_retains_degraded_and_lapsed_policies(spark):
    policies_df = extract(
        spark,
        {"policy_start_date": date(2015, 1, 1), "gender": "m"},
        {"policy_start_date": date(2026, 1, 1), "policy_status": "Lapsed"},
        {"policy_start_date": None, "policy_status": None},
        {"age": 130},
    )
    actual = collect_sorted(
        to_gold(policies_df), "row_key", "policy_duration_years", "is_lapsed"
    )
    assert actual == [(1, 10.0, False), (2, -1.0, True), (3, None, None)]


def test_duration_uses_current_date_when_valuation_date_is_none(spark):
    policies_df = extract(
        spark, {"policy_start_date": date.today() - timedelta(days=1461)}
    )
    assert enrich(policies_df, None).first().policy_duration_years == 4.0


def test_duration_matches_decimal_rounding(spark):
    days_df = spark.range(-9000, 45000)
    policies_df = days_df.selectExpr(
        "id", "DATE '2025-01-01' - int(id) AS policy_start_date", "'' AS policy_status"
    )
    assert (
        enrich(policies_df)
        .filter("policy_duration_years != round(id / 365.25D, 2)")
        .isEmpty()
    )


def test_rates_round_half_up(spark):
    actual_df = spark.range(801).select("id", rounded_rate(col("id"), lit(800)))
    expected = [
        (Decimal(events) / 800).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        for events in range(801)
    ]
    assert collect_sorted(actual_df) == list(enumerate(map(float, expected)))


def test_lapse_rates_count_only_eligible_policies_and_sort_descending(spark):
    policies = [
        ("A", "Active"),
        (None, "Lapsed"),
        ("B", "Lapsed"),
        ("B", "Active"),
        ("B", "Claimed"),
        ("C", "Matured"),
    ]
    records = [
        {"policy_type": policy_type, "policy_status": status}
        for policy_type, status in policies
    ]
    blocked_record = {
        "policy_type": "A",
        "policy_status": "Lapsed",
        "sum_assured_gbp": -1,
    }
    actual = rates.compute_rates_by_segment(
        extract(spark, *records, blocked_record), "policy_type"
    ).collect()
    assert actual == [(None, 1, 1, 1.0), ("B", 1, 2, 0.5), ("A", 0, 1, 0.0)]


def test_summaries_count_each_reason_and_are_sorted(spark):
    graded_df = POLICY_GATE.grade(
        extract(spark, {"policy_id": None, "gender": "f"}, {"policy_id": None}, {}, {})
    )
    assert summaries.reason_summary(graded_df).collect() == [
        ("missing policy_id", 2),
        ("gender value standardised", 1),
    ]
    assert summaries.scorecard(graded_df).collect() == [
        (BLOCKED, 2, 4, 0.5),
        (DEGRADED, 0, 4, 0.0),
        (PASS, 2, 4, 0.5),
    ]
    assert value_counts(graded_df, ["gender"]).collect() == [
        ("gender", "Male", 3),
        ("gender", "f", 1),
    ]


@pytest.mark.parametrize(
    ("values", "bins"),
    [
        (
            [0.0, 0.1, 0.3, 0.3, None, float("nan")],
            [(1, 0.0, 0.1, 1), (2, 0.1, 0.2, 1), (3, 0.2, 0.3, 2)],
        ),
        ([-0.3, 0.6], [(1, -0.3, 0.0, 1), (2, 0.0, 0.3, 0), (3, 0.3, 0.6, 1)]),
        ([2.5, 2.5], [(1, 2.5, 2.5, 2), (2, 2.5, 2.5, 0), (3, 2.5, 2.5, 0)]),
        ([None], []),
    ],
)
def test_histogram_bin_edges(spark, values, bins):
    df = create_df(spark, "value double", [(value,) for value in values])
    assert histogram(df, "value", bins=3, decimals=2).collect() == bins
