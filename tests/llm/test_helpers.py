import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, xxhash64

from surebook.llm.linear import Examples, fit_logistic, sigmoid
from surebook.llm.rows import build_hash_filter
from surebook.llm.sampling import bounded_sample
from surebook.llm.spans import (
    mask_spans,
    find_matches,
    find_matches_with_context,
    merge_spans,
)
from tests.support import create_df, collect_sorted


def test_match_offsets_are_in_code_points(spark):
    texts = [None, "", "12", "a1 😀😀 22é333", "7 " * 20_000]
    matches_df = create_df(spark, "text string", [(text,) for text in texts]).select(
        "text", find_matches(col("text"), "[0-9]+")
    )
    for text, spans in matches_df.collect():
        assert [span[:3] for span in spans] == [
            (*match.span(), match[0]) for match in re.finditer("[0-9]+", text or "")
        ]
    assert matches_df.filter("text LIKE 'a%'").first()[1][1][3:] == (" 😀😀 ", "é")


def test_context_includes_neighbouring_matches(spark):
    texts = [
        None,
        "",
        "12",
        "a1 😀😀 22é333",
        "x" * 100,
        f"1 {'2' * 90} 3{'é' * 50}4\n5",
        "7 " * 2000,
    ]
    df = create_df(spark, "text string", [(text,) for text in texts])
    for text, spans in df.select(
        "text", find_matches_with_context(col("text"), "[0-9]+|x")
    ).collect():
        offsets = [match.span() for match in re.finditer("[0-9]+|x", text or "")]
        assert spans == [
            (start, end, text[start:end], text[:start][-40:], text[end:][:40])
            for start, end in offsets
        ]


def test_overlapping_spans_are_merged_and_masked_once(spark):
    spans = [(6, 8, "b"), (1, 5, "a"), (2, 3, "c"), (4, 6, "d"), (1, 5, "a")]
    schema = "text string, spans array<struct<start int, end int, kind string>>"
    df = create_df(
        spark, schema, [("😀1234567é9", spans), ("as it was", []), (None, [])]
    )
    actual = df.select(
        mask_spans(col("text"), col("spans")), merge_spans(col("spans"))
    ).collect()
    assert actual == [
        ("😀[A][B]é9", [(1, 6, "a"), (6, 8, "b")]),
        ("as it was", []),
        (None, []),
    ]


def test_sample_is_bounded_distinct_and_deterministic(spark):
    df = spark.range(6000).selectExpr(
        "greatest(id, if(id < 5, 0, 2000)) AS value", "if(id < 5, NULL, 'x') AS kind"
    )
    first, second = (
        collect_sorted(bounded_sample(input_df, col("value"), 50, ["kind"]))
        for input_df in (df, df.repartition(3))
    )
    assert first == second
    assert Counter(kind for _, kind in set(first)) == {None: 5, "x": 50}


def test_hash_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(3000).select(xxhash64("id"))
    might_contain = build_hash_filter(hashes_df)
    assert might_contain(hashes_df.toArrow()[0].to_numpy()).all()
    assert (
        might_contain(np.random.default_rng(0).integers(-(2**63), 2**63, 10_000)).mean()
        < 0.01
    )


def test_fit_logistic_converges_to_optimum():
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(300, 4))
    sample_weights = rng.random(300)
    targets = sigmoid(matrix @ [2, -1, 0, 0.5] + 1)
    model = fit_logistic(Examples.of_matrix(matrix), targets, sample_weights, ridge=0.5)
    residuals = sample_weights * (
        sigmoid(matrix @ model.weights + model.bias) - targets
    )
    assert matrix.T @ residuals + 0.5 * model.weights == pytest.approx(
        np.zeros(4), abs=2e-3
    )


def test_sparse_operations_match_dense_matrix():
    rng = random.Random(0)
    matrix = np.array([[rng.randrange(3) for _ in range(5)] for _ in range(7)], float)
    examples = (
        Examples.of_matrix(matrix)
        .only(np.array([3, 0]))
        .beside(Examples.of_matrix(matrix[:, :1]))
    )
    assert examples.times(np.array([1.0, 10, 100])) == pytest.approx(
        matrix[:, [3, 0, 0]] @ [1, 10, 100]
    )
    assert examples.totals(np.arange(7.0)) == pytest.approx(
        np.arange(7) @ matrix[:, [3, 0, 0]]
    )
