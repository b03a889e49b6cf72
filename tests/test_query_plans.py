"""Test the physical plan properties that matter at scale, such as scan and shuffle counts."""

import re
from datetime import date

import pytest

from surebook.catalogue import all_queries
from surebook.feed.merges import MonthlyGoldRefresh
from surebook.plans.full_run import Destinations, run_flow
from surebook.sources.batches import KeyedLookupCache, KeyedTable
from surebook.sources.tables import read_tables
from surebook.streaming.gold import GoldStream
from tests.support import (
    change,
    executed_plans,
    extract,
    feed,
    get_physical_plan,
    settings,
    collect_sorted,
)

QUERIES = all_queries()


@pytest.mark.parametrize(
    "name",
    [
        "dq_gate",
        "rule_table_gate",
        "audit_gate_log",
        "conform_source",
        "inject_faults",
        "exact_sample_split",
    ],
)
def test_row_level_queries_use_single_scan_and_no_shuffle(spark, small_data, name):
    plan = get_physical_plan(QUERIES[name](spark, small_data))
    assert plan.count("FileScan") == 1
    assert "Exchange" not in plan


def test_lapse_rate_uses_column_pruning_and_predicate_pushdown(spark, small_data):
    plan = get_physical_plan(QUERIES["lapse_rate_by_segment"](spark, small_data))
    columns = re.findall(r"(\w+)#", re.search(r"FileScan parquet \[(.*?)\]", plan)[1])
    assert set(columns) == {
        "policy_id",
        "age",
        "policy_type",
        "sum_assured_gbp",
        "policy_status",
    }
    assert "In(policy_status, [Active,Lapsed])" in plan


@pytest.mark.parametrize(
    "name",
    ["column_profile", "lapse_rate_intervals", "lapse_rate_cube", "approx_quantiles"],
)
def test_multi_column_aggregations_use_single_scan(spark, small_data, name):
    assert get_physical_plan(QUERIES[name](spark, small_data)).count("FileScan") == 1


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(
    "name", ["extract_field_diff", "book_movement", "annual_lapse_experience"]
)
def test_extract_comparison_shuffles_each_side_once(spark, small_data, name):
    assert (
        get_physical_plan(QUERIES[name](spark, small_data)).count(
            "hashpartitioning(policy_id"
        )
        == 2
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_order_lines_are_scanned_three_times_and_each_join_runs_once(spark, small_data):
    with executed_plans(spark) as plans:
        QUERIES["order_line_gate"](spark, small_data).collect()
    # The row count reads only Parquet footers and no columns, so its scan does not match this pattern.
    assert len(re.findall(r"FileScan parquet \[l_", "".join(plans))) == 3
    assert "".join(plans).count("SortMergeJoin") == 2


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(
    ("name", "feed_scans"), [("policy_version_history", 1), ("change_field_audit", 2)]
)
def test_history_queries_avoid_redundant_scans(spark, small_data, name, feed_scans):
    with executed_plans(spark) as plans:
        QUERIES[name](spark, small_data).collect()
    scan_counts = [
        "".join(plans).count(f"/{table}.parquet")
        for table in ("policyholders", "policy_changes")
    ]
    assert scan_counts == [1, feed_scans]


def test_clustered_gold_write_scans_full_rows_once(spark, small_data):
    with executed_plans(spark) as plans:
        QUERIES["gold_clustered_write"](spark, small_data)
    assert (
        len(re.findall(r"FileScan parquet \[[^\]]*health_status", "".join(plans))) == 1
    )


def test_run_flow_reads_audit_log_only_to_count_rows(spark, tmp_path):
    with executed_plans(spark) as plans:
        assert (
            run_flow(
                spark,
                extract(spark, {"gender": "m"}),
                Destinations.in_folder(str(tmp_path)),
            ).audit_rows
            == 1
        )
    assert not re.search(r"FileScan parquet \[[^\]]*transform", "".join(plans))


def test_frequent_keys_query_avoids_single_partition_shuffle(spark, small_data):
    assert "SinglePartition" not in get_physical_plan(
        QUERIES["approx_frequent_keys"](spark, small_data)
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_join_does_not_shuffle_bucketed_snapshot(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint, value bigint", ["id"])
    table.replace(spark.range(100).selectExpr("id", "id AS value"))
    table.upsert(spark.range(5).selectExpr("id", "-id AS value"), 1)
    for df in (table.read(), table.entries_for(spark.range(50), ["value"])):
        snapshot_subplan = re.search(
            r"(?s)SortMergeJoin.*?Bucketed: true", get_physical_plan(df)
        )[0]
        assert "Exchange" not in snapshot_subplan


def test_lookup_cache_shuffles_only_upserts_made_after_caching(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint, value bigint", ["id"])
    table.replace(spark.range(100).selectExpr("id", "id AS value"))
    cache = KeyedLookupCache(table, spark.range(50, 150), ["value"])
    assert "Exchange" not in get_physical_plan(cache.entries())
    table.upsert(spark.range(90, 110).selectExpr("id", "-id AS value"), 1)
    assert get_physical_plan(cache.entries()).count("Exchange") == 1
    assert collect_sorted(cache.entries()) == collect_sorted(
        table.entries_for(spark.range(50, 150), ["value"])
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_refresh_scans_gold_once_and_each_additional_month_once(
    spark, small_data, tmp_path
):
    records, changes = read_tables(spark, small_data, "policyholders", "policy_changes")
    feed_scans = []
    for num_months in (2, 3):
        refresh = MonthlyGoldRefresh(spark, str(tmp_path / str(num_months)))
        with settings(
            spark, {"spark.sql.maxMetadataStringLength": "1000"}
        ), executed_plans(spark) as plans:
            refresh.run(
                records,
                changes,
                [date(2025, month + 1, 1) for month in range(num_months)],
            )
        assert len(re.findall(r"FileScan.*/gold/snapshots/", "".join(plans))) == 1
        assert (
            len(re.findall(r"FileScan.*Bucketed: true.*/scratch-", "".join(plans)))
            == num_months
        )
        feed_scans.append("".join(plans).count("/policy_changes.parquet"))
    # One scan per month, plus one for the checksums and one for the policy IDs.
    assert feed_scans == [4, 5]


def test_gold_stream_pushes_down_filter_to_skip_unchanged_policies(spark, tmp_path):
    job = GoldStream(spark, str(tmp_path))
    job.start_from(extract(spark, {}))
    with executed_plans(spark) as plans:
        job.store(feed(spark, change(1, 1)), 1)
    [scan] = re.findall(r"FileScan parquet \S*surebook_snapshot.*", "".join(plans))
    assert "IsNotNull(last_change_id)" in scan


@pytest.mark.parametrize(
    ("count", "scans", "is_broadcast"), [(64, 2, True), (65, 1, False)]
)
def test_size_estimation_is_skipped_when_too_many_keys_to_broadcast(
    spark, tmp_path, count, scans, is_broadcast
):
    table = KeyedTable(spark, str(tmp_path), "id bigint, value bigint", ["id"])
    table.replace(spark.range(100).selectExpr("id", "id AS value"))
    keys = spark.range(count).selectExpr("nullif(id % 3, 0) AS id")
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}
    ), executed_plans(spark) as plans:
        result = table.entries_for(keys, ["value"])
    assert "".join(plans).count("Range (") == scans
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert ("BroadcastHashJoin" in get_physical_plan(result)) == is_broadcast
    assert collect_sorted(result, "id", "value") == [(1, 1), (2, 2)]
