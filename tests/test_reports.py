"""Test reports on small synthetic datasets against hand-calculated results."""

import math
from datetime import date

import pytest

from surebook.audit.reports import check_completeness, trace_to_source
from surebook.book.comparison import (
    compute_arrears_roll_rates,
    compute_category_drift,
    movements,
)
from surebook.feed.exposure import compute_exposure_study
from surebook.feed.history import compute_field_changes
from surebook.ingest.inference import infer_file_schemas
from surebook.lapse.experience import compute_credibility_weighted_rates, persistency
from surebook.lapse.rates import compute_rates_with_intervals
from surebook.quality.consistency import find_duplicate_policies
from surebook.quality.order_lines import grade_order_lines
from surebook.quality.quarantine import summarise_backlog, build_quarantine_records
from surebook.sources.tables import SCHEMAS
from tests.support import (
    change,
    day,
    create_source_lines_df,
    extract,
    feed,
    create_df,
    collect_sorted,
)

LAPSED = {"policy_status": "Lapsed"}


def policies(spark, **overrides_by_id: dict):
    return extract(
        spark,
        *(
            {"policy_id": policy_id, **overrides}
            for policy_id, overrides in overrides_by_id.items()
        ),
    )


def create_audit_log(spark, *entries: tuple):
    """Build an audit log from (policy ID, field, old value, new value, day offset) tuples."""
    rows = [
        (str(i), *entry[:4], "rule", day(entry[4])) for i, entry in enumerate(entries)
    ]
    return create_df(spark, SCHEMAS["audit_history"], rows)


def approx_rows(*rows: tuple) -> list:
    return [
        tuple(pytest.approx(x, abs=1e-4) if isinstance(x, float) else x for x in row)
        for row in rows
    ]


def test_book_movement(spark):
    sums_assured = {
        policy_id: {"sum_assured_gbp": amount}
        for policy_id, amount in (("A", 100), ("B", 20), ("D", 3))
    }
    prior = policies(spark, **sums_assured, C=LAPSED, F={})
    current = policies(
        spark,
        A={"sum_assured_gbp": 150, "policy_type": "Term"},
        B=LAPSED,
        C={"sum_assured_gbp": 7},
        D={"age": 130},
        E={"sum_assured_gbp": None},
        F={"policy_status": None},
    )
    assert collect_sorted(movements(prior, current)) == [
        ("Term", "continuing", 1, 100, 150),
        ("Whole of Life", "lapsed", 1, 20, 0),
        ("Whole of Life", "missing", 1, 3, 0),
        ("Whole of Life", "new", 1, 0, 0),
        ("Whole of Life", "other_exit", 1, 120000, 0),
        ("Whole of Life", "reinstated", 1, 0, 7),
    ]


def test_arrears_roll_rates(spark):
    prior = policies(
        spark, A={}, B={}, C={}, D={}, E={"months_in_arrears": 3}, F=LAPSED
    )
    current = policies(spark, A={}, B={}, C={"months_in_arrears": 2}, E=LAPSED, F={})
    assert collect_sorted(compute_arrears_roll_rates(prior, current)) == [
        ("3+ months", "lapsed", 1, 1.0),
        ("up to date", "1-2 months", 1, 0.25),
        ("up to date", "other exit", 1, 0.25),
        ("up to date", "up to date", 2, 0.5),
    ]


def test_category_drift(spark):
    prior = extract(spark, {}, {"gender": None})
    current = extract(spark, {}, {"gender": "Female"})
    # The null and Female categories swap smoothed proportions of 1.5 / 3.5 and 0.5 / 3.5.
    expected = approx_rows(
        ("gender", 3, 1, 1, 2 / 3.5 * math.log(3)), ("policy_type", 1, 0, 0, 0.0)
    )
    assert (
        collect_sorted(
            compute_category_drift(prior, current, ["gender", "policy_type"])
        )
        == expected
    )


def test_lapse_rate_confidence_intervals(spark):
    records = extract(
        spark,
        LAPSED,
        *[{}] * 9,
        *[{"smoking_status": None}] * 4,
        {"policy_status": "Matured"},
    )
    result = collect_sorted(
        compute_rates_with_intervals(records, ["smoking_status"]),
        "segment",
        "eligible_count",
        "rate_low",
        "rate_high",
    )
    assert result == approx_rows((None, 4, 0.0, 0.4899), ("Smoker", 10, 0.0179, 0.4042))


def test_credibility_weighted_rates(spark):
    online = {"distribution_channel": "Online"}
    prior = policies(spark, A={}, B={}, C=online, D=online)
    current = policies(spark, A={}, B={}, C={}, D=LAPSED)
    assert collect_sorted(
        compute_credibility_weighted_rates(prior, current, full_credibility=4).drop(
            "policy_type"
        )
    ) == [
        ("IFA", 2, 0.0, 0.25, 0.0, 0.25),
        ("Online", 2, 0.5, 0.25, 0.5, 0.375),
    ]


def test_persistency(spark):
    recent, older, future = (
        {"policy_start_date": date(year, 6, 1)} for year in (2023, 2021, 2024)
    )
    prior = policies(
        spark, A=recent, B=recent, C=recent, D=recent, E=older, F=older, G=future
    )
    current = policies(spark, A=LAPSED, B={}, C={}, D={}, E=LAPSED, F={}, G=LAPSED)
    assert collect_sorted(persistency(prior, current).drop("policy_type")) == [
        (0, 4, 1, 0.75),
        (2, 2, 1, 0.375),
    ]


def test_exposure_study(spark):
    changes = feed(
        spark,
        change(1, 10, policy_id="A", **LAPSED),
        change(2, 20, policy_id="A"),
        change(3, 31, policy_id="A", policy_status="Claimed", policy_type="Other"),
        change(4, 40, "delete", policy_id="B", **LAPSED),
        change(5, 50, policy_id="C", **LAPSED),
    )
    policies_df = policies(
        spark, A={"policy_type": "Term"}, B={"policy_type": None}, C={"age": 130}
    )
    result = compute_exposure_study(
        policies_df, changes, date(2025, 1, 1), date(2025, 3, 31)
    )
    days_df = result.selectExpr(
        "month(study_month)",
        "policy_type",
        "exposure_years * 365.25D",
        "lapses",
        "claims",
    )
    assert collect_sorted(days_df) == approx_rows(
        (1, None, 31.0, 0, 0),
        (1, "Term", 10.0, 1, 0),
        (1, "Whole of Life", 11.0, 0, 0),
        (2, None, 9.0, 0, 0),
        (2, "Whole of Life", 0.0, 0, 1),
    )
    assert collect_sorted(result, "lapses_per_year") == approx_rows(
        (None,), (0.0,), (0.0,), (0.0,), (36.525,)
    )


def test_field_changes(spark):
    changes = feed(
        spark,
        *[change(2, 1, age=48, marital_status=None)] * 2,
        change(1, 2, age=48),
        change(3, 3, "delete"),
        change(4, 4, "insert", age=20),
        change(5, 5, policy_id="unknown"),
    )
    assert collect_sorted(
        compute_field_changes(extract(spark, {}), changes),
        "change_id",
        "field_name",
        "old_value",
        "new_value",
    ) == [
        (1, "marital_status", None, "Single"),
        (2, "age", "47", "48"),
        (2, "marital_status", "Single", None),
    ]


def test_trace_audit_entries_to_source(spark):
    entries = [
        ("A", "gender", "M", "Male", -9),
        *((key, "gender", "m", "Male", -5) for key in (*"ABCD", None)),
    ]
    source = policies(spark, A={}, B={"gender": "m"}, C={"gender": None})
    assert collect_sorted(
        trace_to_source(create_audit_log(spark, *entries), source),
        "policy_id",
        "entries",
        "old_value",
        "state",
    ) == [
        ("A", 2, "m", "mended"),
        ("B", 1, "m", "still_faulty"),
        ("C", 1, "m", "changed"),
        ("D", 1, "m", "gone"),
    ]


def test_audit_log_completeness(spark):
    records = extract(
        spark,
        *({"policy_id": key, "gender": "m"} for key in ("A", None, None, "B")),
        {},
    )
    entries = [("A", 0), (None, 0.99), ("", 0.5), ("B", 1)]
    audit_log = create_audit_log(
        spark,
        *((key, "gender", "m", "Male", offset) for key, offset in entries),
        ("A", "age", "m", "Male", 0),
    )
    assert collect_sorted(
        check_completeness(records, audit_log, date(2025, 1, 1)).drop(
            "old_value", "new_value"
        )
    ) == [
        (None, 2, 1, "unlogged"),
        ("", 0, 1, "unsupported"),
        ("A", 1, 1, "complete"),
        ("B", 1, 0, "unlogged"),
    ]


def test_duplicate_policies(spark):
    duplicates = {
        "A": {},
        "B": {"customer_id": "other", "gender": "m"},
        "C": {"age": 130},
        None: {},
    }
    records = [
        {"policy_id": key, **values}
        for key, overrides in duplicates.items()
        for values in ({}, overrides)
    ]
    assert collect_sorted(find_duplicate_policies(extract(spark, *records, {}))) == [
        ("A", 2, 1, 1, "copy", 2, "PASS"),
        ("B", 2, 2, 2, "clash", 3, "PASS"),
        ("C", 2, 2, 1, "conflict", 5, "PASS"),
    ]


def test_quarantine_backlog(spark):
    records = extract(
        spark,
        {"age": 130, "policy_id": None, "gender": "m"},
        {"age": -1, **LAPSED},
        {"age": 200},
        {},
    )
    reviews = [
        (1, 1, "fix", "age", "x", day(1)),
        *((key + 1, key, "query", None, None, day(2)) for key in (1, 4)),
    ]
    backlog = summarise_backlog(
        build_quarantine_records(
            records, create_df(spark, SCHEMAS["steward_reviews"], reviews)
        )
    )
    assert collect_sorted(
        backlog.withColumn("waiting_since", backlog.waiting_since == day(2))
    ) == [
        ("age outside plausible human range", "query", 1, 0, True),
        ("age outside plausible human range", "unreviewed", 2, 1, None),
        ("missing policy_id", "query", 1, 0, True),
    ]


def test_order_line_validation(spark):
    schema = "l_orderkey int, l_linenumber int, l_quantity int, l_discount double, l_returnflag string, l_shipdate int"
    rows = [
        (1, 1, 5, 1.0, "A", 10),
        *[(1, 2, 5, 0.0, "N", 9)] * 2,
        (1, 3, 0, 1.5, "x", 11),
        (2, 1),
    ]
    result = grade_order_lines(
        create_df(spark, schema, rows),
        create_df(spark, "o_orderkey int, o_orderdate int", [(1, 10)]),
    )
    assert collect_sorted(
        result, "l_orderkey", "l_linenumber", "dq_status", "dq_reason"
    ) == [
        (1, 1, "PASS", ""),
        *[(1, 2, "DEGRADED", "shipped before ordered;repeated line number")] * 2,
        (
            1,
            3,
            "BLOCKED",
            "quantity is not positive;discount out of range;unrecognised return flag",
        ),
        (2, 1, "BLOCKED", "unknown order"),
    ]


def test_schema_inference(spark):
    mixed_type_lines = [
        "n,big,x,day,odd,none",
        "1,3000000000,1,2024-02-29,2023-02-29,",
        "",
        "-2,1,.5",
    ]
    lines_df = create_source_lines_df(spark, a=mixed_type_lines, b=["n", "x"])
    assert collect_sorted(infer_file_schemas(lines_df)) == [
        ("a", 1, "n", "int", 0),
        ("a", 2, "big", "bigint", 0),
        ("a", 3, "x", "double", 0),
        ("a", 4, "day", "date", 1),
        ("a", 5, "odd", "string", 1),
        ("a", 6, "none", "string", 2),
        ("b", 1, "n", "string", 0),
    ]
