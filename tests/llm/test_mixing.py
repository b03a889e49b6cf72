import random
from collections import Counter

import pytest

from surebook.llm.mixing import MixConfig, assign_round_robin_weights, mix, plan_mix
from tests.llm.corpora import create_corpus, with_conflicting_columns
from tests.support import create_df, collect_sorted

WEIGHT_SCHEMA = "source string, weight double"


@pytest.fixture(scope="module")
def docs(spark):
    """Build sources of 6,000, 1,000, 200 and 800 words from document pairs totalling 20 words each."""
    rng, rows = random.Random(0), []
    for source, num_pairs in (
        ("big", 300),
        (None, 50),
        ("small", 10),
        ("unwanted", 40),
    ):
        for size in (rng.randint(1, 19) for _ in range(num_pairs)):
            rows += [
                (len(rows), "w " * size, None, source),
                (len(rows) + 1, "w\n" * (20 - size), None, source),
            ]
    return create_corpus(spark, rows)


@pytest.fixture(scope="module")
def recipe(spark) -> MixConfig:
    return MixConfig(
        create_df(
            spark,
            WEIGHT_SCHEMA,
            [
                ("big", 1.0),
                (None, 1.0),
                ("small", 1.0),
                ("small", 3.0),
                ("absent", 9.0),
            ],
        )
    )


# The small source hits its cap first. The null source only exceeds its own cap once that excess is redistributed.
TARGETS = {"big": 4400, None: 3000, "small": 600, "unwanted": 0}


def test_plan_approximates_source_targets_regardless_of_partitioning(docs, recipe):
    plan_rows = collect_sorted(plan_mix(docs, recipe))
    assert plan_rows == collect_sorted(plan_mix(docs.repartition(5), recipe))
    assert {
        source: target for _, source, _, _, target, _ in plan_rows
    } == pytest.approx(TARGETS)
    sampled_words = Counter()
    for _, source, size, _, _, copies in plan_rows:
        sampled_words[source] += size * copies
    assert sampled_words == pytest.approx(TARGETS, abs=19)
    assert 8000 - 19 <= sampled_words.total() <= 8000
    assert max(row[-1] for row in plan_rows) == 3


def test_stream_is_ordered_by_finish_time_and_every_prefix_is_proportional(
    docs, recipe
):
    stream = mix(docs, recipe).collect()
    emitted_words = Counter()
    finish_times = []
    for row in stream:
        emitted_words[row.source] += len(row.text.split())
        finish_times.append(emitted_words[row.source] / TARGETS[row.source])
        assert all(
            abs(emitted_words[source] - target * emitted_words.total() / 8000) < 40
            for source, target in TARGETS.items()
        )
    assert finish_times == pytest.approx(sorted(finish_times))
    assert [row.position for row in stream] == list(range(len(stream)))
    assert len({(row.doc_id, row.epoch) for row in stream}) == len(stream)
    big_source_ids = [row.doc_id for row in stream if row.source == "big"]
    assert big_source_ids != sorted(big_source_ids)


@pytest.mark.usefixtures("without_broadcasts")
def test_handles_edge_case_rows(spark):
    rows = [
        *[(1, "same row", None, "a")] * 3,
        (None, "no id", None, "a"),
        (2, None, None, "a"),
        (3, "", None, "é"),
    ]
    edge_case_docs = with_conflicting_columns(
        create_corpus(
            spark, [*rows, (4, "w " * 200_000, None, None), (5, " ", None, "Z")]
        )
    )
    weights_df = assign_round_robin_weights(edge_case_docs, (1, 2, 3))
    assert collect_sorted(weights_df) == [(None, 1), ("Z", 1), ("a", 2), ("é", 3)]
    two_epoch_config = MixConfig(weights_df, budget_share=5, epochs=2)
    plan_rows = collect_sorted(
        plan_mix(edge_case_docs, two_epoch_config), "doc_id", "size", "copies"
    )
    assert plan_rows == [
        (None, 2, 2),
        *[(1, 2, 2)] * 3,
        (2, 0, 0),
        (3, 0, 0),
        (4, 200_000, 2),
        (5, 0, 0),
    ]
    mixed_df = mix(edge_case_docs, two_epoch_config)
    assert mixed_df.columns == edge_case_docs.columns
    assert Counter(collect_sorted(mixed_df, "doc_id")) == {(None,): 2, (1,): 6, (4,): 2}


def test_handles_empty_corpus_and_empty_weights(spark, recipe):
    assert plan_mix(create_corpus(spark, []), recipe).isEmpty()
    unweighted_plan_df = plan_mix(
        create_corpus(spark, [(1, "a")]), MixConfig(create_df(spark, WEIGHT_SCHEMA, []))
    )
    assert collect_sorted(unweighted_plan_df, "target", "copies") == [(0, 0)]
