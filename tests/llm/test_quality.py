import random

import numpy as np

from surebook.llm.quality import CoTrainingConfig, score_quality
from tests.llm.corpora import create_corpus, generate_text, with_conflicting_columns
from tests.support import create_df, collect_sorted

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_co_training_generalises_to_unlabelled_topics_and_sites(spark):
    # Labels cover two topics on two sites. Unlabelled rows have new topics on those sites, or known topics on new sites.
    rng = random.Random(0)
    topic_site_pairs = [
        ("ga", "good"),
        ("ba", "bad"),
        ("gb", "good"),
        ("bb", "bad"),
        ("ga", "fine"),
        ("ba", "poor"),
    ]
    rows = [
        (
            doc_id,
            " ".join(f"{topic}{rng.randrange(10, 30)}" for _ in range(30)),
            None,
            site,
        )
        for doc_id, (topic, site) in enumerate(topic_site_pairs * 150)
    ]
    labels = create_df(
        spark,
        LABEL_SCHEMA,
        [(doc_id, 1 - doc_id % 2) for doc_id in range(len(rows)) if doc_id % 6 < 2],
    )

    def mean_true_class_probability(rounds: int) -> np.ndarray:
        scored_df = score_quality(
            create_corpus(spark, rows),
            labels,
            ["source"],
            CoTrainingConfig(rounds=rounds),
        )
        scores = np.array(collect_sorted(scored_df))[:, 1:].reshape(-1, 3, 2, 3)
        return (scores[:, :, 0] + 1 - scores[:, :, 1]).mean(axis=0) / 2

    baseline = mean_true_class_probability(0)
    co_trained = mean_true_class_probability(2)
    content_on_new_topics = (1, 0)
    metadata_on_new_sites = (2, 1)
    assert (
        baseline[content_on_new_topics] < 0.6 and baseline[metadata_on_new_sites] < 0.6
    )
    assert co_trained.min() > 0.9


def test_handles_edge_case_rows(spark):
    rng = random.Random(1)
    rows = [
        (
            doc_id,
            (
                generate_text(rng, 40)
                if doc_id % 2
                else "$$$ BUY NOW " * rng.randint(5, 60)
            ),
        )
        for doc_id in range(200)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(200)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (999, 0),
        (-1, 0),
    ]
    edge_case_rows = [
        (-1, None),
        (-2, ""),
        (-3, generate_text(rng, 150_000)),
        *[(None, generate_text(rng, 40))] * 2,
        rows[2],
    ]
    docs = with_conflicting_columns(create_corpus(spark, rows + edge_case_rows))
    scored_df = score_quality(
        docs,
        create_df(spark, LABEL_SCHEMA, labels),
        ["source", "a.b c"],
        CoTrainingConfig(rounds=1),
    )
    actual = collect_sorted(scored_df, "doc_id", "quality_score")
    assert len(actual) == len(rows + edge_case_rows)
    assert all(0 <= score <= 1 for _, score in actual)
    assert actual[0] == actual[1] and actual[0][1] > 0.5
    assert dict(actual)[-1] == dict(actual)[-2]
    assert dict(actual)[2] < 0.5


def test_handles_empty_tables(spark):
    config = CoTrainingConfig(rounds=1)
    assert collect_sorted(
        score_quality(
            create_corpus(spark, [(1, "a")]),
            create_df(spark, LABEL_SCHEMA, []),
            (),
            config,
        )
    ) == [(1, 0.5, 0.5, 0.5)]
    assert score_quality(
        create_corpus(spark, []), create_df(spark, LABEL_SCHEMA, [(1, 1)]), (), config
    ).isEmpty()
