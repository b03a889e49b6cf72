"""Check approximate aggregations against exact counts and ranks."""

from bisect import bisect_left, bisect_right

import pytest

from surebook.book import queries
from surebook.book.sql import EXACT_DISTINCT_CUSTOMERS, ORDERED_MEASURES
from tests.comparing import fetch_sql_rows


@pytest.fixture(params=["large_data", "awkward_data", "empty_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_customers_are_within_five_percent(spark, data):
    expected = {
        tuple(row.values())[:4]: row["customers"]
        for row in fetch_sql_rows(EXACT_DISTINCT_CUSTOMERS, data)
    }
    actual = {
        row[:4]: row.approx_customers
        for row in queries.approx_distinct_customers(spark, data).collect()
    }
    assert actual == pytest.approx(expected, rel=0.05)


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, data):
    groups = {
        (row["policy_type"], row["measure"]): row["ordered"]
        for row in fetch_sql_rows(ORDERED_MEASURES, data)
    }
    actual = queries.approx_quantiles(spark, data).collect()
    assert {row[:3] for row in actual} == {
        (*group, pct) for group in groups for pct in (1, 25, 50, 75, 99)
    }
    for row in actual:
        values = groups[row.policy_type, row.measure]
        target_rank = len(values) * row.percentile / 100
        tolerance = len(values) / 1000 + 1
        min_rank = bisect_left(values, row.approx_value) + 1
        max_rank = bisect_right(values, row.approx_value)
        assert row.value_count == len(values)
        assert min_rank <= max_rank
        assert min_rank - tolerance <= target_rank <= max_rank + tolerance
