import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from surebook.llm import languages
from surebook.llm.languages import LanguageModel, train_language_model
from surebook.llm.ppm import ContextTree, byte_ngrams
from tests.llm.corpora import (
    SYLLABLES,
    create_corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted


def reference_code_length(
    training_texts: list[bytes], text: bytes, order: int
) -> float:
    next_byte_counts = defaultdict(Counter)
    for padded in (b" " * order + sample for sample in training_texts):
        for pos in range(order, len(padded)):
            for depth in range(order + 1):
                next_byte_counts[padded[pos - depth : pos]][padded[pos]] += 1
    bits, padded = 0.0, b" " * order + text
    for pos in range(order, len(padded)):
        excluded = set()
        for depth in range(order, -1, -1):
            counts = {
                byte: n
                for byte, n in next_byte_counts[padded[pos - depth : pos]].items()
                if byte not in excluded
            }
            if counts:
                bits -= math.log2(
                    counts.get(padded[pos], len(counts))
                    / (sum(counts.values()) + len(counts))
                )
            if padded[pos] in counts:
                break
            excluded.update(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def training_rows() -> list[tuple]:
    rng = random.Random(0)
    return [
        (doc_id, generate_text(rng, 40, lang), lang)
        for doc_id, lang in enumerate(list(SYLLABLES) * 15)
    ]


@pytest.fixture(scope="module")
def model(spark, training_rows) -> LanguageModel:
    invalid_rows = [
        (None, None, "xx"),
        (1, "123", "yy"),
        (2, "no language given", None),
    ]
    return train_language_model(
        with_conflicting_columns(
            create_corpus(spark, training_rows * 2 + invalid_rows)
        ),
        order=3,
    )


def test_code_lengths_match_reference_regardless_of_chunk_size(
    model, training_rows, monkeypatch
):
    rng = random.Random(1)
    texts = [
        b"",
        b"t",
        "\0 未知 😀".encode(),
        *(generate_text(rng, 30, lang).encode() for lang in SYLLABLES),
    ]
    training_texts = {
        lang: [
            f"{text} ".encode()
            for _, text, row_lang in training_rows
            if row_lang == lang
        ]
        for lang in SYLLABLES
    }
    expected = np.array(
        [
            [
                reference_code_length(training_texts[lang], text, 3)
                for lang in sorted(training_texts)
            ]
            for text in texts
        ]
    )
    assert model.code_lengths(texts) == pytest.approx(expected)
    monkeypatch.setattr(languages, "CHUNK_BYTES", 7)
    assert model.code_lengths(texts) == pytest.approx(expected)


@pytest.mark.parametrize("context", [b"ab", b"ra", b"zz", b"za"])
def test_next_byte_probabilities_sum_to_one(context):
    tree = ContextTree(
        *np.unique(byte_ngrams(b"  abracadabra barbara", 2), return_counts=True),
        order=2,
    )
    ngrams = np.concatenate(
        [byte_ngrams(context + bytes([byte]), 2) for byte in range(256)]
    )
    assert np.exp2(-tree.code_lengths(ngrams)).sum() == pytest.approx(1)


def test_identifies_short_unseen_texts_case_insensitively(spark, model):
    rng = random.Random(2)
    rows = [
        (doc_id, generate_text(rng, 4, lang).upper(), lang)
        for doc_id, lang in enumerate(list(SYLLABLES) * 50)
    ]
    assert (
        model.identify(create_corpus(spark, rows))
        .filter("lang_pred != lang OR score < 0.9")
        .isEmpty()
    )


def test_handles_edge_case_rows(spark, model):
    rng = random.Random(3)
    mixed_language_text = (
        f"{generate_text(rng, 100_000, 'ta')} {generate_text(rng, 400_000, 'ul')}"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! 😀"),
        (4, mixed_language_text),
        *[(None, "takemi noru")] * 2,
        (5, "完全に未知の言語"),
    ]
    docs = with_conflicting_columns(create_corpus(spark, rows))
    actual = collect_sorted(
        model.identify(docs).filter("NOT doc_id <=> 5"), "doc_id", "lang_pred", "score"
    )
    full_confidence = pytest.approx(1)
    assert actual == [
        *[(None, "ta", full_confidence)] * 2,
        (1, "und", 0),
        (2, "und", 0),
        (3, "und", 0),
        (4, "ul", full_confidence),
    ]
    assert collect_sorted(model.keep_recognised(docs), "doc_id", "score") == [
        (None, "extra")
    ] * 2 + [(4, "extra")]
    assert collect_sorted(model.keep_recognised(docs, only=["ul"]), "doc_id") == [(4,)]


def test_ties_are_broken_alphabetically(spark):
    docs = create_corpus(spark, [(1, "alike", "b"), (2, "alike", "a")])
    assert (
        collect_sorted(train_language_model(docs).identify(docs), "lang_pred", "score")
        == [("a", 0.5)] * 2
    )


def test_language_is_undetermined_without_training_data(spark, model):
    assert collect_sorted(
        train_language_model(create_corpus(spark, [])).identify(
            create_corpus(spark, [(1, "text")])
        ),
        "lang_pred",
    ) == [("und",)]
    assert model.identify(create_corpus(spark, [])).isEmpty()
