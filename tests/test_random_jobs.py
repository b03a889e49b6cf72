"""Test random draws, sampling and fault injection for exact sizes, expected proportions and partition independence."""

import re
from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import col

from surebook.audit.queries import stratified_audit_sample
from surebook.audit.sql import STRATUM_SIZES
from surebook.functions.draws import KeyedRandom
from surebook.intake import queries, steps
from surebook.intake.conforming import to_policy_records
from surebook.intake.fault_drill import inject_policy_faults
from surebook.intake.sql import CORRUPTIBLE_RECORD_COUNT
from surebook.operators.sampling import group_sizes, sample_group, stratified_sample
from surebook.plans.source_preparation import prepare_source
from surebook.policy.schema import POLICY_COLUMNS, POLICY_SCHEMA
from surebook.sources.csv_files import read_exported_csv
from surebook.sources.tables import read_table
from tests.comparing import fetch_sql_rows
from tests.support import is_within_sampling_error, collect_sorted

COLUMNS_BY_FAULT = {
    None: set(),
    1: {"sum_assured_gbp"},
    2: {"policy_id"},
    3: {"age"},
    4: {"gender"},
    5: {"months_in_arrears", "policy_status"},
}


def assert_proportions(values: list, proportions: dict) -> None:
    counts = Counter(values)
    assert set(counts) <= set(proportions)
    assert all(
        is_within_sampling_error(counts[value], len(values), p)
        for value, p in proportions.items()
    ), counts


def assert_only_expected_fault(before: dict, after: dict) -> None:
    group = after["fault_group"]
    assert {
        name for name in POLICY_COLUMNS if repr(before[name]) != repr(after[name])
    } <= COLUMNS_BY_FAULT[group]
    sum_assured = before["sum_assured_gbp"]
    gender_variants = {"Female": ["female", "F", "f"], "Male": ["male", "M", "m"]}
    assert {
        None: True,
        1: after["sum_assured_gbp"]
        in ([None] if sum_assured is None else [0, -abs(sum_assured)]),
        2: after["policy_id"] is None,
        3: after["age"] in (-5, 0, 130, 150),
        4: after["gender"] in gender_variants.get(before["gender"], [before["gender"]]),
        5: (after["months_in_arrears"], after["policy_status"]) == (8, "Active"),
    }[group]


@pytest.mark.parametrize(
    ("rows", "share", "sizes"),
    [
        (24, 0.04, [0] * 5),
        (325, 0.04, [3, 3, 3, 2, 2]),
        (50, 0.04, [1, 1, 0, 0, 0]),
        (100, 0.29, [6, 6, 6, 6, 5]),
    ],
)
def test_group_sizes(rows, share, sizes):
    assert group_sizes(rows, share, 5) == sizes


@pytest.mark.parametrize(
    ("count", "share"), [(0, 0.04), (24, 0.04), (50, 0.04), (7, 1.0), (60_000, 0.04)]
)
def test_sample_selects_rows_with_lowest_random_values(spark, count, share):
    df, rng = spark.range(count), KeyedRandom("id", 5)
    groups = [
        group
        for group, size in enumerate(group_sizes(count, share, 5), start=1)
        for _ in range(size)
    ]
    expected_rows = df.orderBy(rng.bits("sample")).limit(len(groups)).collect()
    sample = df.select("id", sample_group(df, rng, share, 5).alias("group")).dropna()
    assert collect_sorted(sample) == sorted(
        (row.id, group) for row, group in zip(expected_rows, groups)
    )


def test_sample_rejects_duplicate_keys(spark):
    with pytest.raises(ValueError, match="unique key"):
        sample_group(spark.range(100).selectExpr("1 AS id"), KeyedRandom("id", 5), 0.5)


def test_sample_groups_are_uniformly_distributed(spark, large_data):
    total = read_table(spark, large_data, "policyholders").count()
    sample = queries.exact_sample_split(spark, large_data).collect()
    assert len(sample) == total * 4 // 100
    cells = [(row.sample_group, (row.row_key - 1) * 4 // total) for row in sample]
    assert_proportions(
        cells,
        {(group, quartile): 1 / 20 for group in range(1, 6) for quartile in range(4)},
    )
    assert collect_sorted(steps.exact_sample(spark, large_data), "row_key") == sorted(
        (row.row_key,) for row in sample
    )


def test_generated_fields_match_expected_distributions(spark, large_data):
    rows = queries.draw_policy_fields(spark, large_data).collect()
    assert len({row.policy_id for row in rows}) == len(rows)
    assert all(re.fullmatch("POL-[0-9A-F]{16}", row.policy_id) for row in rows)
    channels = {"Direct": 0.35, "IFA": 0.3, "Bancassurance": 0.2, "Online": 0.15}
    arrears = {0: 0.8, 1: 0.08, 2: 0.05, 3: 0.03, 6: 0.02, 9: 0.01, 12: 0.01}
    joint_probs = {
        (channel, months): a * b
        for channel, a in channels.items()
        for months, b in arrears.items()
    }
    assert_proportions(
        [(row.distribution_channel, row.months_in_arrears) for row in rows], joint_probs
    )
    days = [
        date.fromordinal(day)
        for day in range(date(2000, 1, 1).toordinal(), date(2024, 7, 1).toordinal())
    ]
    assert {row.policy_start_date for row in rows} <= set(days)
    year_probs = {
        year: count / len(days)
        for year, count in Counter(day.year for day in days).items()
    }
    assert_proportions([row.policy_start_date.year for row in rows], year_probs)

    def get_statuses(in_arrears: bool, is_old: bool) -> list[str]:
        matching_rows = (
            row for row in rows if (row.months_in_arrears >= 6) == in_arrears
        )
        return [
            row.policy_status
            for row in matching_rows
            if (row.policy_start_date <= date(2005, 1, 1)) == is_old
        ]

    assert set(get_statuses(True, True) + get_statuses(True, False)) == {"Lapsed"}
    assert_proportions(
        get_statuses(False, True), {"Matured": 0.3, "Claimed": 0.021, "Active": 0.679}
    )
    assert_proportions(get_statuses(False, False), {"Claimed": 0.03, "Active": 0.97})


@pytest.mark.parametrize(
    "step",
    [
        steps.surrogate_key,
        steps.weighted_category,
        steps.weighted_number,
        steps.uniform_date,
        steps.derive_status,
    ],
)
def test_generated_columns_match_conformed_source(spark, awkward_data, step):
    result = step(spark, awkward_data)
    assert collect_sorted(result) == collect_sorted(
        steps.conform_source(spark, awkward_data), *result.columns
    )


def test_fault_injection_modifies_only_target_columns(spark, awkward_data):
    before = {
        row.row_key: row.asDict()
        for row in read_table(spark, awkward_data, "policyholders").collect()
    }
    after = inject_policy_faults(
        read_table(spark, awkward_data, "policyholders"), share=0.9
    ).collect()
    assert sorted(row.row_key for row in after) == sorted(before)
    for row in after:
        assert_only_expected_fault(before[row.row_key], row.asDict())


def test_fault_variants_are_equally_likely(spark, large_data):
    rows = (
        queries.inject_faults(spark, large_data)
        .dropna(subset=["fault_group", "sum_assured_gbp"])
        .collect()
    )
    assert_proportions(
        [row.sum_assured_gbp == 0 for row in rows if row.fault_group == 1],
        {True: 0.5, False: 0.5},
    )
    assert_proportions(
        [row.age for row in rows if row.fault_group == 3],
        dict.fromkeys([-5, 0, 130, 150], 0.25),
    )


@pytest.mark.parametrize(
    ("group", "step"),
    [
        (1, steps.fault_non_positive),
        (2, steps.fault_null),
        (3, steps.fault_out_of_range),
        (4, steps.fault_variant),
        (5, steps.fault_contradiction),
    ],
)
def test_fault_step_output_matches_injected_faults(spark, awkward_data, group, step):
    result = step(spark, awkward_data)
    faulty_columns = [name for name in result.columns if name.startswith("faulty_")]
    injected = queries.inject_faults(spark, awkward_data).filter(
        col("fault_group") == group
    )
    base_columns = [name.removeprefix("faulty_") for name in faulty_columns]
    assert (
        collect_sorted(result, "row_key", *faulty_columns)
        == collect_sorted(injected, "row_key", *base_columns)
        != []
    )


def test_results_depend_on_seed_but_not_partitioning(spark, small_data):
    upstream = read_table(spark, small_data, "upstream_extract")
    repartitioned = upstream.repartition(5, "age").sortWithinPartitions("customer_id")
    baseline = collect_sorted(inject_policy_faults(to_policy_records(upstream)))
    assert baseline == collect_sorted(
        inject_policy_faults(to_policy_records(repartitioned))
    )
    assert baseline != collect_sorted(
        inject_policy_faults(to_policy_records(upstream), seed=44)
    )


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_quality_gate_detects_all_faults_except_zero_age(spark, request, data):
    data_dir = request.getfixturevalue(data)
    groups = {
        row.fault_group: row
        for row in queries.gate_fault_recall(spark, data_dir).collect()
    }
    total = fetch_sql_rows(CORRUPTIBLE_RECORD_COUNT, data_dir)[0]["n"]
    assert [groups[group].records for group in range(1, 6)] == group_sizes(
        total, 0.04, 5
    )
    assert groups[0].passed == groups[0].records == total - total * 4 // 100
    assert all(groups[group].blocked == groups[group].records for group in (1, 2))
    assert all(groups[group].degraded == groups[group].records for group in (4, 5))
    assert groups[3].degraded == 0
    assert groups[3].recall == groups[3].blocked / groups[3].records
    assert is_within_sampling_error(groups[3].passed, groups[3].records, 0.25)


def test_published_csv_matches_returned_records(spark, awkward_data, tmp_path):
    upstream = read_table(spark, awkward_data, "upstream_extract")
    records = prepare_source(upstream, str(tmp_path / "source"))
    published = read_exported_csv(spark, str(tmp_path / "source"), POLICY_SCHEMA)
    assert sorted(map(repr, published.collect())) == sorted(
        map(repr, records.select(*POLICY_COLUMNS).collect())
    )
    assert records.dropna(subset=["fault_group"]).count() == upstream.count() * 4 // 100
    conformed = {
        row.row_key: row.asDict() for row in to_policy_records(upstream).collect()
    }
    for row in records.collect():
        assert_only_expected_fault(conformed[row.row_key], row.asDict())


def test_stratified_sample_selects_lowest_random_values_per_stratum(spark):
    df = spark.range(20_000).selectExpr(
        "id", "CASE WHEN id < 3 THEN 'tiny' WHEN id > 900 THEN 'huge' END AS kind"
    )
    rng = KeyedRandom("id", 1)
    ranked = df.orderBy(rng.uniform("stratified sample")).collect()
    expected = [
        [(row.id,) for row in ranked if row.kind == stratum][:10]
        for stratum in ("tiny", "huge", None)
    ]
    assert collect_sorted(stratified_sample(df, ["kind"], 10, rng), "id") == sorted(
        sum(expected, [])
    )


def test_audit_sample_covers_all_strata_and_weights_sum_to_population(
    spark, awkward_data
):
    sample = stratified_audit_sample(spark, awkward_data).collect()
    strata = fetch_sql_rows(STRATUM_SIZES, awkward_data)
    sample_counts = Counter(
        (row.dq_status, row.policy_type, row.stratum_size) for row in sample
    )
    assert sample_counts == {
        tuple(stratum.values()): min(stratum["n"], 25) for stratum in strata
    }
    assert sum(row.weight for row in sample) == pytest.approx(
        sum(stratum["n"] for stratum in strata)
    )
