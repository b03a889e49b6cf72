import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from surebook.llm.fingerprints import BottomK, from_hex, to_hex
from tests.llm.corpora import (
    create_corpus,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import create_df, collect_sorted

SKETCHES = BottomK()


def shingles(text: list[str]) -> set[tuple]:
    return {tuple(text[start : start + 5]) for start in range(len(text) - 4)}


def compare_sketches(spark, pairs: list[tuple]) -> list[tuple]:
    df = create_df(spark, "a string, b string", pairs).withColumns(
        {name: SKETCHES.sketch(col(name)) for name in "ab"}
    )
    a, b = col("a"), col("b")
    return df.select(
        SKETCHES.resemblance(a, b),
        SKETCHES.containment(a, b),
        SKETCHES.distinct_count(a),
    ).collect()


def compute_estimated_and_exact_metrics(
    spark, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    rng = random.Random(num_words)
    token_lists = [words(rng, num_words) for _ in range(60)]
    pairs = [
        (tokens[: num_words * 2 // 3] * 2, tokens[rng.randrange(num_words * 2 // 3) :])
        for tokens in token_lists
    ]
    exact = [
        (len(a & b) / len(a | b), len(a & b) / len(a), len(a))
        for a, b in (map(shingles, pair) for pair in pairs)
    ]
    return np.array(
        compare_sketches(spark, [tuple(map(" ".join, pair)) for pair in pairs])
    ), np.array(exact)


def test_untruncated_sketches_are_exact(spark):
    estimated, exact = compute_estimated_and_exact_metrics(spark, 120)
    assert estimated == pytest.approx(exact)


def test_estimates_for_long_texts_are_unbiased_with_low_variance(spark):
    estimated, exact = compute_estimated_and_exact_metrics(spark, 3000)
    errors = np.column_stack(
        [estimated[:, :2] - exact[:, :2], estimated[:, 2] / exact[:, 2] - 1]
    )
    assert (np.abs(errors.mean(axis=0)) < [0.015, 0.02, 0.04]).all()
    assert (errors.std(axis=0) < [0.05, 0.06, 0.12]).all()


def test_merged_chunk_sketches_match_full_text_sketch(spark):
    tokens = words(random.Random(1), 100_000)
    rows = [
        (1, " ".join(tokens[start : start + 1004]))
        for start in range(0, len(tokens), 1000)
    ]
    full_sketch = (
        SKETCHES.fingerprint(create_corpus(spark, [(1, " ".join(tokens))]))
        .first()
        .sketch
    )
    chunks_df = SKETCHES.fingerprint(
        with_conflicting_columns(create_corpus(spark, [*rows, rows[0], (None, None)]))
    )
    assert collect_sorted(SKETCHES.merge_by(chunks_df, ["doc_id"])) == [
        (None, []),
        (1, full_sketch),
    ]
    half_sketches = (
        SKETCHES.sketch(lit(" ".join(half))) for half in (tokens[:504], tokens[500:])
    )
    assert (
        spark.range(1)
        .select(from_hex(to_hex(SKETCHES.merge(*half_sketches))))
        .first()[0]
        == full_sketch
    )


def test_handles_null_empty_and_short_texts(spark):
    text = generate_text(random.Random(2), 20)
    pairs = [
        (None, " "),
        ("", text),
        (text, None),
        ("two words", "TWO\n words"),
        ("two words", "words two"),
    ]
    assert compare_sketches(spark, pairs) == [
        (1, None, 0),
        (0, None, 0),
        (0, 0, 16),
        (1, 1, 1),
        (0, 0, 1),
    ]


def test_handles_empty_table(spark):
    assert SKETCHES.merge_by(
        SKETCHES.fingerprint(create_corpus(spark, [])), ["source"]
    ).isEmpty()
