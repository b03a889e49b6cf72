"""Check that each query with reference SQL returns the same result as that SQL."""

import importlib
import re

import pytest

from surebook.catalogue import all_queries
from tests.comparing import assert_matches_sql
from tests.support import get_physical_plan

QUERIES = all_queries()


def _get_reference_sql(name: str) -> str | None:
    module = QUERIES[name].__module__.rpartition(".")[0] + ".sql"
    return getattr(importlib.import_module(module), name.upper(), None)


REFERENCE_SQL = {
    name: statement for name in QUERIES if (statement := _get_reference_sql(name))
}

# Queries that use a different execution path when a table is too large to broadcast.
SIZE_DEPENDENT = [
    "audit_request_answers",
    "bronze_merge_changes",
    "customer_exposure",
    "delivery_validation",
    "duplicate_policy_records",
    "intake_customer_match",
    "order_line_gate",
    "premium_outliers",
    "standardise_by_mapping",
    "stream_blocked_resolution",
]


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_sql_on_sample_tables(spark, small_data, name):
    result = QUERIES[name](spark, small_data)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas", get_physical_plan(result)
    )
    assert_matches_sql(result, REFERENCE_SQL[name], small_data)


@pytest.mark.usefixtures("far_from_utc")
@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_sql_on_edge_cases_in_non_utc_time_zone(spark, awkward_data, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward_data), REFERENCE_SQL[name], awkward_data
    )


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("name", SIZE_DEPENDENT)
def test_matches_sql_with_broadcast_joins_disabled(spark, awkward_data, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward_data), REFERENCE_SQL[name], awkward_data
    )


@pytest.mark.parametrize(
    "name",
    [
        "audit_evidence_export",
        "column_profile",
        "customer_exposure",
        "customer_link_groups",
        "dashboard_refresh",
        "distribution_drift",
        "dq_scorecard",
        "duration_histogram",
        "full_run_to_folders",
        "gold_incremental_refresh",
        "lapse_rate_cube",
        "layer_reconciliation",
        "rule_hit_report",
        "stream_lapse_rates",
    ],
)
def test_matches_sql_on_empty_tables(spark, empty_data, name):
    assert_matches_sql(
        QUERIES[name](spark, empty_data), REFERENCE_SQL[name], empty_data
    )
