import random
from itertools import combinations

import numpy as np
import pytest

from surebook.llm import near_duplicates, screening
from surebook.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from surebook.llm.superminhash import EMPTY_SLOT, compute_signatures
from surebook.llm.texts import HASH_INCREMENT, mix64
from surebook.llm.union_find import find_components
from surebook.sources.workspace import materialize
from tests.llm.corpora import (
    create_corpus,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted

BIGRAM_SIMILARITY = SimilarityConfig(shingle_words=2)


def brute_force_components(num_nodes: int, edges) -> list[frozenset]:
    components = [frozenset([node]) for node in range(num_nodes)]
    for a, b in edges:
        merged = components[a] | components[b]
        for node in merged:
            components[node] = merged
    return components


def brute_force_near_duplicates(texts: list[str]) -> list[tuple]:
    shingles = [set(zip(text.split(), text.split()[1:])) for text in texts]
    pairs = combinations(range(len(shingles)), 2)
    edges = (
        (a, b)
        for a, b in pairs
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    )
    components = brute_force_components(len(shingles), edges)
    return [
        (doc_id, len(shingles[doc_id]), min(component), doc_id == min(component))
        for doc_id, component in enumerate(components)
    ]


def random_sets(rng: np.random.Generator, *sizes: int) -> list[np.ndarray]:
    return [rng.integers(0, 2**64, size, np.uint64) for size in sizes]


def test_early_termination_matches_full_permutation_signatures():
    num_slots = 24
    sets = random_sets(np.random.default_rng(0), 0, 1, 2, 9, 300)
    for elements, signature in zip(sets, compute_signatures(sets, num_slots)):
        expected = [EMPTY_SLOT] * num_slots
        for element in elements[:, None]:
            permutation = list(range(num_slots))
            for rank in range(num_slots):
                hash_value = int(
                    mix64(element + (rank + 1) * HASH_INCREMENT % 2**64)[0]
                )
                swap_index = rank + ((hash_value >> 32) * (num_slots - rank) >> 32)
                permutation[rank], permutation[swap_index] = (
                    permutation[swap_index],
                    permutation[rank],
                )
                expected[permutation[rank]] = min(
                    expected[permutation[rank]], rank << 32 | hash_value % 2**32
                )
        assert signature.tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = random_sets(np.random.default_rng(1), *[40] * 600)
    left_signatures, right_signatures = (
        compute_signatures([union[part] for union in unions], 128)
        for part in (slice(30), slice(10, None))
    )
    estimates = (left_signatures == right_signatures).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * 0.5 * 0.5 / 128


def test_union_find_merges_components_across_tasks(spark):
    rng = random.Random(2)
    edges = (
        [(n, n + 1) for n in range(80)]
        + [(100, n) for n in range(101, 170)]
        + [(199, 199)]
    )
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    edges_df = materialize(
        create_df(spark, "a bigint, b bigint", edges * 2).repartition(7)
    )
    roots = dict(find_components(edges_df, links_per_task=40).collect())
    expected = brute_force_components(300, edges)
    assert all(
        {other for other in roots if roots[other] == root} == expected[node]
        for node, root in roots.items()
    )
    assert set(roots) == {node for edge in edges for node in edge}


@pytest.fixture(scope="module")
def borderline_texts() -> list[str]:
    """Build a large near-threshold cluster, a chain of edits, texts sharing a passage, and pairs at and just below 80% similarity."""
    rng = random.Random(3)
    original = generate_text(rng, 120)
    passage = generate_text(rng, 60)
    texts = [generate_text(rng, 100)]
    for _ in range(25):
        texts.append(replace_random_words(rng, texts[-1], 4))
    texts += [
        replace_random_words(rng, original, rng.randrange(1, 12)) for _ in range(160)
    ]
    texts += [
        f"{passage} {generate_text(rng, rng.randrange(5, 30))}" for _ in range(40)
    ]
    # Sets of 250 and 270 shingles get parity bitmaps of different widths.
    for prefix, short_length, long_length in (
        ("x", 41, 51),
        ("y", 40, 51),
        ("z", 251, 271),
    ):
        texts += [
            " ".join(f"{prefix}{i}" for i in range(length))
            for length in (short_length, long_length)
        ]
    rng.shuffle(texts)
    return texts


def test_groups_match_brute_force(spark, borderline_texts):
    groups_df = find_near_duplicate_groups(
        create_corpus(spark, list(enumerate(borderline_texts))), BIGRAM_SIMILARITY
    )
    assert collect_sorted(groups_df) == brute_force_near_duplicates(borderline_texts)


@pytest.mark.usefixtures("without_broadcasts")
def test_small_tiles_alone_find_all_edges(spark, borderline_texts, monkeypatch):
    monkeypatch.setattr(
        near_duplicates, "_PROMISING_MEETINGS", BIGRAM_SIMILARITY.bands + 1
    )
    groups_df = find_near_duplicate_groups(
        create_corpus(spark, list(enumerate(borderline_texts))),
        BIGRAM_SIMILARITY,
        block_nodes=7,
    )
    assert collect_sorted(groups_df) == brute_force_near_duplicates(borderline_texts)


def test_no_edges_are_lost_when_candidate_pairs_fail_verification(
    spark, borderline_texts, monkeypatch
):
    monkeypatch.setattr(
        near_duplicates, "_PROMISING_MEETINGS", BIGRAM_SIMILARITY.bands + 1
    )
    monkeypatch.setattr(screening, "_BITS_PER_SHINGLE", 0)
    monkeypatch.setattr(screening, "_LEAST_BITS", 64)
    groups_df = find_near_duplicate_groups(
        create_corpus(spark, list(enumerate(borderline_texts))), BIGRAM_SIMILARITY
    )
    assert collect_sorted(groups_df) == brute_force_near_duplicates(borderline_texts)


@pytest.fixture(scope="module")
def odd_rows() -> list[tuple]:
    rng = random.Random(4)
    long_text = generate_text(rng, 120_000)
    return [
        *[
            (1, None),
            (2, None),
            (3, ""),
            (4, " \n"),
            (5, "Word"),
            (6, "word\t"),
            (7, "É"),
            (8, "é"),
        ],
        *[
            (9, long_text),
            (10, replace_random_words(rng, long_text, 50)),
            (11, long_text[: len(long_text) // 2]),
        ],
        *[(12, "said twice")] * 2,
        *[(12, "the same id"), (None, "WORD"), (None, "no id at all")],
    ]


def test_groups_edge_case_rows(spark, odd_rows):
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(create_corpus(spark, odd_rows))
    )
    expected_duplicates = [(None, 5, False), (6, 5, False), (10, 9, False)]
    assert (
        collect_sorted(groups_df.filter("NOT kept"), "doc_id", "component_id", "kept")
        == expected_duplicates
    )
    assert collect_sorted(groups_df.filter("doc_id < 6"), "n_shingles") == [
        (0,)
    ] * 4 + [(1,)]
    assert groups_df.count() == len(odd_rows)


def test_deduplication_keeps_one_row_per_group(spark, odd_rows):
    docs = with_conflicting_columns(create_corpus(spark, odd_rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [doc_id for (doc_id,) in collect_sorted(deduplicated_df, "doc_id")] == [
        None,
        1,
        2,
        3,
        4,
        5,
        7,
        8,
        9,
        11,
        12,
        12,
    ]


def test_empty_corpus_has_no_groups(spark):
    groups_df = find_near_duplicate_groups(create_corpus(spark, []))
    assert (groups_df.columns, groups_df.count()) == (
        ["doc_id", "n_shingles", "component_id", "kept"],
        0,
    )
