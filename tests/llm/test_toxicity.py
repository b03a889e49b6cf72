"""The toxic words in these tests are made-up placeholders."""

import random

import numpy as np
import pytest

from surebook.llm.linear import Examples, fit_logistic
from surebook.llm.toxicity import ClassifierChain, fit_category_models, train_chain
from surebook.llm.wide_linear import OccurrenceMatrix, fit_sparse_logistic
from tests.llm.corpora import create_corpus, generate_text, with_conflicting_columns
from tests.support import create_df, collect_sorted

CATEGORIES = ["toxic", "insult", "threat"]
LABEL_SCHEMA = "doc_id bigint, toxic int, insult int, threat int"
SCORE_COLUMNS = [f"{category}_score" for category in CATEGORIES]


def generate_labelled_texts(
    rng: random.Random, count: int
) -> tuple[list[tuple], list[tuple]]:
    docs, labels = [], []
    for doc_id in range(count):
        insult = int(rng.random() < 0.15)
        threat = int(rng.random() < 0.08)
        toxic_words = rng.sample(
            ["grobnik", "Snerdle", "blivét"], 2 * insult
        ) + rng.sample(["zapzap", "krunch"], threat)
        docs.append((doc_id, " ".join([generate_text(rng, 30), *toxic_words])))
        labels.append((doc_id, insult | threat, insult, threat))
    return docs, labels


@pytest.fixture(scope="module")
def chain(spark) -> ClassifierChain:
    docs, labels = generate_labelled_texts(random.Random(0), 1500)
    docs += [docs[0], (None, "grobnik"), (-1, None)]
    labels += [
        labels[0],
        (None, 1, 1, 1),
        (-1, 0, None, None),
        (-2, 1, 1, 1),
        (1, None, None, None),
    ]
    return train_chain(
        with_conflicting_columns(create_corpus(spark, docs)),
        create_df(spark, LABEL_SCHEMA, labels),
        CATEGORIES,
        3,
        400,
    )


def test_held_out_scores_are_accurate_and_calibrated_per_category(spark, chain):
    docs, labels = generate_labelled_texts(random.Random(1), 500)
    scores = np.array(
        collect_sorted(
            chain.score(create_corpus(spark, docs)), "doc_id", *SCORE_COLUMNS
        )
    )
    true_labels = np.array(labels)
    assert ((scores[:, 1:] > 0.5) == true_labels[:, 1:]).mean(axis=0).min() >= 0.99
    assert scores[:, 1:].mean(axis=0) == pytest.approx(
        true_labels[:, 1:].mean(axis=0), abs=0.02
    )


def test_chain_relies_on_upstream_classifier_only_if_it_generalises():
    rng, num_rows = np.random.default_rng(2), 400
    target = (rng.random(num_rows) < 0.5).astype(float)

    def fit_upstream_weight(word_ids: np.ndarray) -> float:
        examples = Examples.of([1] * num_rows, word_ids, num_rows)
        _, downstream = fit_category_models(
            examples,
            np.column_stack([target, target]),
            np.full(num_rows, 5.0),
            np.arange(num_rows) % 4,
        )
        return downstream.model.weights[-1]

    # A unique word per row lets the first classifier overfit, so its out-of-fold predictions carry no signal.
    assert (
        abs(fit_upstream_weight(np.arange(num_rows))) < 1
        or fit_upstream_weight(np.arange(num_rows)) < 0
    )
    assert fit_upstream_weight(rng.integers(0, 20, num_rows) + 20 * target) > 5


def test_rare_toxic_word_outweighs_co_occurring_words():
    # Word 0 occurs only in six toxic rows. Words 1 to 20 occur in those rows too, and at random in clean rows.
    rng = np.random.default_rng(3)
    matrix = np.vstack(
        [
            np.ones((6, 21)),
            np.column_stack([np.zeros(300), rng.random((300, 20)) < 0.3]),
        ]
    )
    target = (np.arange(306) < 6).astype(float)
    (classifier,) = fit_category_models(
        Examples.of_matrix(matrix), target[:, None], np.ones(306), np.arange(306) % 4
    )
    weights = classifier.model.weights[np.argsort(classifier.words)]
    assert weights[0] > 3 * weights[1:].max()


def test_learns_weights_for_entire_vocabulary():
    # 1,500 words each occur in three toxic rows, and another 1,500 each occur in three clean rows.
    word_ids = np.arange(9000) % 3000
    examples = Examples.of([1] * 9000, word_ids, 3000)
    target = (word_ids < 1500).astype(float)
    (classifier,) = fit_category_models(
        examples, target[:, None], np.ones(9000), np.arange(9000) % 4
    )
    assert np.sign(classifier.model.weights).tolist() == [1] * 1500 + [-1] * 1500
    assert ((classifier.predict(examples, np.empty((9000, 0))) > 0.5) == target).all()


def test_word_seen_in_one_document_affects_score(spark):
    docs = create_corpus(spark, [(1, "grobnik"), (2, "kano"), (3, "")])
    scored_df = train_chain(
        docs, create_df(spark, "doc_id bigint, toxic int", [(1, 1), (2, 0)]), ["toxic"]
    ).score(docs)
    toxic_score, clean_score, empty_score = (
        score for _, score in collect_sorted(scored_df, "doc_id", "toxic_score")
    )
    assert toxic_score > empty_score > clean_score


def test_training_deduplicates_labelled_copies_of_long_toxic_text(spark):
    rng = random.Random(4)
    docs, labels = generate_labelled_texts(rng, 800)
    long_text = f"{generate_text(rng, 4000, 'ul')} grobnik snerdle"
    held_out_docs, held_out_labels = generate_labelled_texts(rng, 300)

    def train_and_score(num_copies: int) -> np.ndarray:
        doc_ids = range(1000, 1000 + num_copies)
        training_df = create_corpus(
            spark, docs + [(doc_id, long_text) for doc_id in doc_ids]
        )
        labels_df = create_df(
            spark, LABEL_SCHEMA, labels + [(doc_id, 1, 1, 0) for doc_id in doc_ids]
        )
        scored_df = train_chain(training_df, labels_df, CATEGORIES, 3, 400).score(
            create_corpus(spark, held_out_docs)
        )
        return np.array(collect_sorted(scored_df, "doc_id", *SCORE_COLUMNS))[:, 1:]

    scores_with_duplicates = train_and_score(300)
    assert ((scores_with_duplicates > 0.5) == np.array(held_out_labels)[:, 1:]).mean(
        axis=0
    ).min() >= 0.99
    assert scores_with_duplicates == pytest.approx(train_and_score(1))


def test_fit_sparse_logistic_converges_to_optimum():
    rng = np.random.default_rng(5)
    matrix = (rng.random((200, 8)) < 0.2).astype(float)
    dense_features = rng.random((200, 2))
    matrix[:, 3] = 0
    target = (matrix[:, 0] + dense_features[:, 0] > 2 * rng.random(200)).astype(float)
    sample_weights = rng.random(200)
    actual = fit_sparse_logistic(
        OccurrenceMatrix(Examples.of_matrix(matrix)),
        dense_features,
        target,
        sample_weights,
        np.full(10, 0.5),
    )
    expected = fit_logistic(
        Examples.of_matrix(np.hstack([matrix, dense_features])),
        target,
        sample_weights,
        0.5,
    )
    assert [*actual.weights, actual.bias] == pytest.approx(
        [*expected.weights, expected.bias], abs=0.02
    )


def test_handles_edge_case_rows(spark, chain):
    long_text = f"{'kano ' * 300_000}ZAPZAP!"
    docs = with_conflicting_columns(
        create_corpus(
            spark,
            [(1, None), (2, ""), *[(None, "grobnik, snerdle")] * 2, (3, long_text)],
        )
    )
    scored_df = chain.score(docs.withColumn("toxic_score", docs.lang))
    assert scored_df.columns == [*docs.columns, *SCORE_COLUMNS]
    predictions = [
        [score > 0.5 for score in row[1:]]
        for row in collect_sorted(scored_df, "doc_id", *SCORE_COLUMNS)
    ]
    assert predictions == [[True, True, False]] * 2 + [[False] * 3] * 2 + [
        [True, False, True]
    ]


def test_handles_empty_tables(spark, chain):
    docs = create_corpus(spark, [(1, "text")])
    assert collect_sorted(
        train_chain(docs, create_df(spark, LABEL_SCHEMA, []), CATEGORIES).score(docs),
        *SCORE_COLUMNS,
    ) == [(0.5,) * 3]
    assert chain.score(create_corpus(spark, [])).isEmpty()
