import random
import re

import pytest

from surebook.llm import rows as row_filters
from surebook.llm.decontamination import (
    WinnowingConfig,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpora import (
    create_corpus,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import create_df, collect_sorted

BENCHMARK_SCHEMA = "item_id bigint, text string"


def brute_force_overlap(
    text: str | None, items: list[tuple]
) -> tuple[int, list[int], list[int]]:
    def tokenize(value: str | None) -> list[bytes]:
        return re.findall(rb"[a-z0-9\x80-\xff]+", (value or "").encode().lower())

    doc_tokens = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in ((item_id, tokenize(item)) for item_id, item in items):
        n = min(len(item), 10)
        ngrams = {
            tuple(item[start : start + n]) for start in range(len(item) - n + 1) if n
        }
        for start in (
            start
            for start in range(len(doc_tokens))
            if tuple(doc_tokens[start : start + n]) in ngrams
        ):
            matched_positions.update(range(start, start + n))
            matched_ids.add(item_id)
    return len(doc_tokens), sorted(matched_positions), sorted(matched_ids - {None})


def assert_matches_brute_force(
    spark,
    docs: list[tuple],
    items: list[tuple],
    config: WinnowingConfig = WinnowingConfig(),
) -> None:
    result = find_contamination(
        with_conflicting_columns(create_corpus(spark, docs)),
        create_df(spark, BENCHMARK_SCHEMA, items),
        config,
    )
    actual = [
        (
            row.doc_id,
            row.n_words,
            [position for span in row.spans for position in range(*span)],
            row["items"],
        )
        for row in result.collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        ((key, *brute_force_overlap(text, items)) for key, text in docs), key=repr
    )


@pytest.mark.parametrize("gram_words", [2, 6])
def test_handles_ties_and_near_matches_in_two_word_vocabulary(spark, gram_words):
    rng = random.Random(gram_words)
    texts = [
        " ".join(rng.choices(["a", "B"], k=rng.randrange(9, 60))) for _ in range(150)
    ]
    assert_matches_brute_force(
        spark,
        list(enumerate(texts[6:])),
        list(enumerate(texts[:6])),
        WinnowingConfig(10, gram_words),
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_handles_edge_cases_with_broadcast_disabled_and_saturated_filter(
    spark, monkeypatch
):
    monkeypatch.setattr(row_filters, "_MOST_FILTER_BITS", 64)
    rng = random.Random(1)
    item = words(rng, 300, "zo")
    items = [
        (1, " ".join(item)),
        (1, " ".join(item)),
        (2, "Short, ÉTÉ item"),
        (3, None),
        (4, "?!"),
        (None, "lonely"),
    ]
    docs = [
        *[(1, "-".join(item[5:15]))] * 2,
        (1, " ".join(item[5:14])),
        (2, None),
        (3, ""),
        (None, "a SHORT ÉTÉ_item and a lonely word"),
        (4, "short été item"),
        (5, f"{generate_text(rng, 150_000)} {' '.join(item[280:])}"),
    ]
    assert_matches_brute_force(spark, docs, items)


def test_winnowing_has_expected_density_and_covers_every_window():
    tokens = [word.encode() for word in words(random.Random(2), 3000)]
    positions = [
        fingerprint[2]
        for fingerprint in WinnowingConfig(10, 6).fingerprints(tokens, [10])
    ]
    assert len(positions) == pytest.approx(len(tokens) / 3, rel=0.1)
    assert (
        max(current - previous for previous, current in zip(positions, positions[1:]))
        == 5
    )


def test_only_contaminated_rows_are_dropped(spark):
    rows = [
        (1, "the secret answer"),
        (1, "clean"),
        (1, "clean"),
        (None, "The secret answer."),
        (None, None),
    ]
    docs = with_conflicting_columns(create_corpus(spark, rows))
    clean_docs = drop_contaminated(
        docs, create_df(spark, BENCHMARK_SCHEMA, [(1, "secret answer")])
    )
    assert clean_docs.columns == docs.columns
    assert collect_sorted(clean_docs, "doc_id", "text") == [
        (None, None),
        (1, "clean"),
        (1, "clean"),
    ]


def test_handles_empty_tables(spark):
    assert_matches_brute_force(spark, [(1, "two words")], [])
    assert_matches_brute_force(spark, [], [(1, "two words")])
