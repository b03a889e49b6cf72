"""Test the skew-handling operators against naive reference implementations."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lag,
    spark_partition_id,
    struct,
    zeroifnull,
)

from surebook.operators.components import connected_components
from surebook.operators.joins import Lookup, get_broadcast_threshold, find_new_rows
from surebook.operators.medians import lower_medians
from surebook.operators.ordered import (
    SlicedWindow,
    lead,
    preceding_min,
    previous,
    preceding_sum,
)
from surebook.operators.substrings import join_on_substring
from tests.support import create_df, settings, collect_sorted


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share a hot key and a sixth have a null key."""
    return spark.range(6000, numPartitions=3).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 'common' WHEN id % 6 != 1 THEN string(id % 500) END AS key",
        "nullif(pmod(hash(id), 1000), 7) AS value",
    )


@pytest.mark.parametrize("key", [["key"], []])
def test_sliced_window_matches_native_window(skewed, key):
    value = col("value")
    value_struct = struct("value")
    actual = SlicedWindow(skewed, [-col("id")], key).annotate(
        skewed,
        before=previous(value_struct),
        after=lead(value_struct),
        total=preceding_sum(value),
        least=preceding_min(value),
    )
    window = Window.partitionBy(*key).orderBy(desc("id"))
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected = skewed.select(
        "id",
        lag(value_struct).over(window),
        F.lead(value_struct).over(window),
        zeroifnull(F.sum(value).over(preceding_window)),
        F.min(value).over(preceding_window),
    )
    assert collect_sorted(
        actual, "id", "before", "after", "total", "least"
    ) == collect_sorted(expected)


def test_hot_key_is_split_into_small_slices(skewed):
    window = SlicedWindow(skewed, [col("id")], ["key"])
    slice_sizes = window.sliced(skewed).groupBy("key", window.slice_column).count()
    assert slice_sizes.agg(F.max("count")).first()[0] < 6000 / 12


def test_lower_medians_match_median_low(skewed):
    df = skewed.dropna(subset=["value"])
    values_by_key = defaultdict(list)
    for row in df.collect():
        values_by_key[row.key].append(row.value)
    actual = dict(lower_medians(df, ["key"], "value", "id").collect())
    assert actual == {
        key: statistics.median_low(values) for key, values in values_by_key.items()
    }


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(
    ("how", "match_nulls"), [("left", False), ("inner", True), ("left_anti", False)]
)
def test_salted_lookup_matches_unsalted_join(spark, skewed, how, match_nulls):
    dim_df = create_df(
        spark,
        "key string, label string",
        [("common", "c"), (None, "n"), ("2", "two"), ("unused", "u")],
    )
    lookup = Lookup(dim_df, ["key"], match_nulls)
    expected = skewed.join(
        dim_df,
        skewed.key.eqNullSafe(dim_df.key) if match_nulls else skewed.key == dim_df.key,
        how,
    )
    assert not lookup.is_broadcast
    assert collect_sorted(lookup.join(skewed, how)) == collect_sorted(
        expected.drop(dim_df.key)
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_salted_lookup_spreads_hot_key_across_partitions(spark, skewed):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = Lookup(
            create_df(spark, "key string, label string", [("common", "c")]), ["key"]
        ).join(skewed)
        partitions = (
            joined.select("label", spark_partition_id().alias("task"))
            .filter("label = 'c'")
            .distinct()
        )
        assert partitions.count() >= 4


@pytest.mark.parametrize(
    ("setting", "limit"), [("10485760b", 10 * 2**20), ("64MB", 64 * 2**20), ("-1", -1)]
)
def test_broadcast_threshold_is_read_from_session_config(spark, setting, limit):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": setting}):
        assert get_broadcast_threshold(spark) == limit


def test_broadcast_size_estimate_accounts_for_string_length(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        assert Lookup(
            spark.range(3).selectExpr("id", "repeat('x', 100) AS text"), ["id"]
        ).is_broadcast
        assert not Lookup(
            spark.range(3).selectExpr("id", "repeat('x', 10000) AS text"), ["id"]
        ).is_broadcast


def test_find_new_rows_excludes_existing_keys(spark):
    assert collect_sorted(find_new_rows(spark.range(3, 7), spark.range(5), "id")) == [
        (5,),
        (6,),
    ]


@pytest.mark.parametrize("threshold", ["10MB", "4k"])
def test_connected_components_of_chain_star_and_cycle(spark, threshold):
    chain = [(node, node + 1) for node in range(1000)]
    star = [(2500, leaf) for leaf in range(2000, 2600)]
    cycle = [(3000, 3001), (3001, 3002), (3002, 3000), (3001, 3000)]
    edges = create_df(spark, "a int, b int", [*chain, *star, *cycle, (4000, 4000)])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        components = (
            connected_components(edges)
            .groupBy("leader")
            .agg(F.min("node"), F.max("node"), count("*"))
        )
        assert collect_sorted(components.drop("leader")) == [
            (0, 1000, 1001),
            (2000, 2599, 600),
            (3000, 3002, 3),
        ]


def test_substring_join_matches_brute_force(spark):
    rng = random.Random(3)
    texts = [
        "",
        "a" * 300,
        *("".join(rng.choices("ab😀", k=rng.randrange(12))) for _ in range(80)),
    ]
    terms = [
        "",
        "a" * 299,
        *("".join(rng.choices("ab😀", k=rng.randrange(1, 6))) for _ in range(60)),
    ]
    df = create_df(spark, "id int, text string", list(enumerate([*texts, None])))
    actual = join_on_substring(
        df,
        "text",
        create_df(spark, "term string", [(term,) for term in [*terms, None]]),
        "term",
    )
    expected = [
        (text_id, term)
        for text_id, text in enumerate(texts)
        for term in set(terms)
        if term and term in text
    ]
    assert collect_sorted(actual, "id", "term") == sorted(expected)
