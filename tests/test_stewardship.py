import math
from bisect import bisect_left

import pytest
from pyspark.sql.functions import col

from surebook.policy.gold import to_gold
from surebook.quality import queries, rule_table
from surebook.quality.anomalies import score_anomalies
from surebook.quality.quarantine import Quarantine
from surebook.quality.suggestions import evaluate_suggested_rules
from surebook.sources.batches import KeyedTable
from surebook.sources.stores import PathTable
from surebook.sources.tables import SCHEMAS, read_table
from tests.support import day, extract, create_df, collect_sorted


def test_release_is_idempotent_after_interruption(spark, tmp_path, monkeypatch):
    records_df = extract(
        spark, {}, {"policy_id": None}, {"age": 150, "sum_assured_gbp": 0}, {"age": -5}
    )
    decisions = [
        (1, 2, "fix", "policy_id", "POL-0000B002", day(1)),
        (2, 3, "fix", "age", "50", day(1)),
        (3, 4, "fix", "age", "5", day(1)),
        (4, 4, "reject", None, None, day(1)),
    ]
    reviews_df = create_df(spark, SCHEMAS["steward_reviews"], decisions)
    gold = PathTable(str(tmp_path / "gold"))
    audit_log = PathTable(str(tmp_path / "log"))
    quarantine = Quarantine(spark, str(tmp_path / "quarantine"))
    gold.replace(to_gold(records_df))
    quarantine.replace(records_df, reviews_df)

    def raise_interrupted(*_args) -> None:
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", raise_interrupted)
        quarantine.release(reviews_df, gold, audit_log)
    for _ in range(2):
        quarantine.release(reviews_df, gold, audit_log)
        assert collect_sorted(gold.read(spark), "row_key", "policy_id") == [
            (1, "POL-0000A001"),
            (2, "POL-0000B002"),
        ]
        assert collect_sorted(quarantine.read(), "row_key", "age") == [(3, 50), (4, -5)]
        assert collect_sorted(audit_log.read(spark), "old_value", "new_value") == [
            (None, "POL-0000B002"),
            ("150", "50"),
        ]

    all_reviews_df = create_df(
        spark,
        SCHEMAS["steward_reviews"],
        [*decisions, (5, 3, "fix", "sum_assured_gbp", "900", day(2))],
    )
    assert collect_sorted(
        quarantine.release(all_reviews_df, gold, audit_log), "row_key", "outcome"
    ) == [(3, "released"), (4, "rejected")]
    assert (gold.read(spark).count(), audit_log.read(spark).count()) == (3, 3)


def test_fix_is_logged_once_when_new_fix_arrives_before_retry(
    spark, tmp_path, monkeypatch
):
    fixes = [
        (1, 1, "fix", "age", "50", day(1)),
        (2, 1, "fix", "sum_assured_gbp", "900", day(2)),
    ]
    first_fix_df, all_fixes_df = (
        create_df(spark, SCHEMAS["steward_reviews"], fixes[:count]) for count in (1, 2)
    )
    gold = PathTable(str(tmp_path / "gold"))
    audit_log = PathTable(str(tmp_path / "log"))
    quarantine = Quarantine(spark, str(tmp_path / "quarantine"))
    quarantine.replace(extract(spark, {"age": 150, "sum_assured_gbp": 0}), first_fix_df)
    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "upsert", lambda *_: None)
        quarantine.release(first_fix_df, gold, audit_log)
    quarantine.release(all_fixes_df, gold, audit_log)
    assert collect_sorted(audit_log.read(spark), "old_value", "new_value") == [
        ("0", "900"),
        ("150", "50"),
    ]


def test_load_rules_reports_invalid_rules(spark, awkward_data, caplog):
    rule_set = rule_table.load_rules(read_table(spark, awkward_data, "gate_rules"))
    assert len(rule_set.unusable) == caplog.text.count("cannot be applied") == 6
    assert "unknown kind 'pattern'" in rule_set.unusable.values()


def test_grading_scales_to_thousands_of_rules(spark, medium_data):
    limits = [500.0 * i for i in range(2000)]
    base_rule = {
        "severity": "DEGRADED",
        "kind": "range",
        "column_name": "sum_assured_gbp",
        "message": "m",
    }
    rules = [
        {"rule_id": rule_id, "max_value": limit, **base_rule}
        for rule_id, limit in enumerate(limits)
    ]
    rule_set = rule_table.load_rules(create_df(spark, SCHEMAS["gate_rules"], rules))
    graded_df = rule_set.grade(read_table(spark, medium_data, "policyholders"))
    for sum_assured, rules_fired in collect_sorted(
        graded_df, "sum_assured_gbp", "rules_fired"
    ):
        assert rules_fired == bisect_left(limits, sum_assured or 0)


def test_injected_anomalies_rank_in_top_five_percent(spark, medium_data):
    anomalies = {
        "premium for the cover": {"monthly_premium_gbp": 8240.0},
        "dependents for the marital status": {"number_of_dependents": 40},
        "age at entry": {"age": 22, "policy_start_date": day(-365 * 55).date()},
        "arrears for the status": {"policy_status": "Lapsed"},
    }
    anomalies_df = extract(spark, *anomalies.values()).withColumn(
        "row_key", -col("row_key")
    )
    scores = score_anomalies(
        read_table(spark, medium_data, "policyholders").union(anomalies_df)
    ).collect()
    ranks = {row.row_key: row.anomaly_rank for row in scores if row.row_key < 0}
    assert len(ranks) == len(anomalies)
    assert max(ranks.values()) < len(scores) / 20
    assert (
        next(row.main_finding for row in scores if row.row_key == -2)
        == "dependents for the marital status"
    )


def test_anomaly_score_measures_value_rarity(spark):
    one_anomaly = {"smoking_status": "Y"}
    two_anomalies = {"smoking_status": "Y", "number_of_dependents": 99}
    scores_df = score_anomalies(
        extract(spark, one_anomaly, two_anomalies, {"age": 130}, *[{}] * 40)
    )
    first, second, *normal_rows = collect_sorted(
        scores_df, "anomaly_rank", "row_key", "main_finding", "anomaly_score"
    )
    smoking_score = math.log(40 / 2)
    combined_score = math.hypot(smoking_score, math.log(41 / 1))
    assert first == (
        1,
        2,
        "dependents for the marital status",
        pytest.approx(combined_score, abs=2e-3),
    )
    assert second == (2, 1, "smoking status", pytest.approx(smoking_score, abs=1e-3))
    assert [row[2:] for row in normal_rows] == [(None, 0.0)] * 40


def test_anomaly_ranks_cover_exactly_the_passing_records(spark, awkward_data):
    scores = queries.record_anomaly_scores(spark, awkward_data).collect()
    passing_df = queries.dq_gate(spark, awkward_data).filter("dq_status = 'PASS'")
    assert sorted((row.row_key,) for row in scores) == collect_sorted(
        passing_df, "row_key"
    )
    sorted_scores = sorted(scores, key=lambda row: (-row.anomaly_score, row.row_key))
    assert [row.anomaly_rank for row in sorted_scores] == list(
        range(1, len(scores) + 1)
    )


def test_suggested_rules_ignore_prior_outliers_and_flag_new_violations(spark):
    valid_records = [
        {
            "policy_id": f"POL-{n}",
            "age": 30 + n % 30,
            "marital_status": "Single" if n % 2 else None,
        }
        for n in range(400)
    ]
    prior_df = extract(
        spark, *valid_records, {"age": 900}, {"gender": "?"}, {"age": None}
    )
    current_df = extract(
        spark, {"marital_status": None}, {"age": 900}, {"gender": "?"}, {"age": None}
    )
    suggestions = {
        (row.kind, row.column_name): row
        for row in evaluate_suggested_rules(prior_df, current_df).collect()
    }
    assert not {("domain", "policy_id"), ("required", "marital_status")} & set(
        suggestions
    )
    assert suggestions["domain", "gender"].allowed == ["Male"]
    assert suggestions["domain", "marital_status"].allowed == ["Single"]
    flagged_keys = {
        rule: row.example_row_key
        for rule, row in suggestions.items()
        if row.flagged_records
    }
    assert flagged_keys == {
        ("range", "age"): 2,
        ("domain", "gender"): 3,
        ("required", "age"): 4,
    }


def test_suggested_rules_generalize_to_next_extract(spark, medium_data, empty_data):
    suggestions = queries.rule_suggestions(spark, medium_data).collect()
    assert {row.kind for row in suggestions} == {"required", "range", "domain"}
    assert max(row.flagged_share for row in suggestions) < 0.03
    assert queries.rule_suggestions(spark, empty_data).isEmpty()
