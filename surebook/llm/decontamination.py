"""Benchmark contamination detection using winnowing (Schleimer, Wilkerson and Aiken, 2003).

In each sliding window, only the word n-gram with the minimum hash is kept as a fingerprint. The selection depends
only on the window's contents, so a document and a benchmark item that share a window also share its fingerprint.
Both sides are joined on fingerprint, and each candidate is extended word by word to check that it covers a full window.

Each fingerprint stores the context words needed to extend a match, so texts are read once and never shuffled.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    coalesce,
    col,
    collect_set,
    inline,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    zip_with,
)

from surebook.llm.rows import build_hash_filter, row_key, exclude_row_keys
from surebook.llm.spans import merge_spans
from surebook.llm.texts import alphanumeric_words, hash_ngrams, map_texts, hash_words
from surebook.operators.joins import Lookup
from surebook.sources.workspace import materialize

_FINGERPRINTS_SCHEMA = (
    "array<struct<hash bigint, window_words int, position int, "
    "gram array<binary>, before array<binary>, after array<binary>>>"
)


@dataclass(frozen=True)
class WinnowingConfig:
    """Winnowing parameters. All matches of at least ``window_words`` consecutive words are reported, and none shorter.

    ``gram_words`` affects only performance: shorter n-grams give fewer fingerprints but more false-positive candidates.
    """

    window_words: int = 10
    gram_words: int = 6

    def fingerprints(
        self,
        words: list[bytes],
        window_sizes: Sequence[int],
        hash_filter: Callable[[np.ndarray], np.ndarray] | None = None,
    ) -> Iterator[tuple]:
        """Yield the fingerprints for each window size, optionally filtered by ``hash_filter``.

        The ``before`` context is in reverse order. Hash ties within a window resolve to the leftmost n-gram.
        """
        word_hashes = hash_words(words)
        for window_size in (
            window_size for window_size in window_sizes if 0 < window_size <= len(words)
        ):
            ngram_size = min(self.gram_words, window_size)
            ngram_hashes = hash_ngrams(word_hashes, ngram_size).view(np.int64)
            context_size = window_size - ngram_size
            min_offsets = sliding_window_view(ngram_hashes, context_size + 1).argmin(
                axis=1
            )
            positions = min_offsets + np.arange(len(min_offsets))
            if hash_filter:
                positions = positions[hash_filter(ngram_hashes[positions])]
            for start in dict.fromkeys(positions.tolist()):
                end = start + ngram_size
                before = words[max(start - context_size, 0) : start][::-1]
                after = words[end : end + context_size]
                yield ngram_hashes[start], window_size, start, words[
                    start:end
                ], before, after


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: WinnowingConfig = WinnowingConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, contaminated word ``spans`` and matching benchmark ``items``.

    ``benchmark_df`` has ``item_id`` and ``text``. Words are runs of ASCII letters, digits and non-ASCII characters,
    with A-Z lower-cased. An item shorter than a window must match in full. Null text has no words and never matches.
    Item IDs are deduplicated, and an item with a null ID contributes spans but is omitted from ``items``.
    Duplicate rows each get a result, and other columns are ignored. An empty benchmark produces no matches.
    """
    fingerprinted_df, matches_df = _find_benchmark_matches(
        docs_df.select("doc_id", "text"), benchmark_df, config
    )
    joined_df = fingerprinted_df.select("row", "doc_id", "n_words").join(
        matches_df, "row", "left"
    )
    return joined_df.select(
        "doc_id",
        "n_words",
        *(coalesce(name, array()).alias(name) for name in ("spans", "items")),
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: WinnowingConfig = WinnowingConfig(),
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving all columns and any remaining duplicates."""
    _, matches_df = _find_benchmark_matches(docs_df, benchmark_df, config)
    return exclude_row_keys(docs_df, materialize(matches_df.select("row_key")))


def _find_benchmark_matches(
    docs_df: DataFrame, benchmark_df: DataFrame, config: WinnowingConfig
) -> tuple[DataFrame, DataFrame]:
    """Return all fingerprinted documents with row IDs, and the matches for the contaminated rows."""
    index_df = materialize(_index(benchmark_df, config))
    fingerprinted_df = materialize(_fingerprint_documents(docs_df, index_df, config))
    probes_df = fingerprinted_df.select("row", "row_key", inline("fingerprints"))
    candidates_df = (
        Lookup(index_df, ["hash", "window_words"])
        .join(probes_df, "inner")
        .filter("gram = item_gram")
    )
    start = col("position") - _common_prefix_length("before", "item_before")
    end = col("position") + size("gram") + _common_prefix_length("after", "item_after")
    verified_df = candidates_df.withColumns({"start": start, "end": end}).filter(
        "end - start >= window_words"
    )
    matches_df = verified_df.groupBy("row", "row_key").agg(
        collect_set(struct("start", "end")).alias("spans"),
        sort_array(collect_set("item_id")).alias("items"),
    )
    return fingerprinted_df, matches_df.withColumn("spans", merge_spans(col("spans")))


def _index(benchmark_df: DataFrame, config: WinnowingConfig) -> DataFrame:
    def fingerprint_batch(texts: list[bytes]) -> Iterator[list]:
        for words in map(alphanumeric_words, texts):
            yield list(
                config.fingerprints(words, [min(len(words), config.window_words)])
            )

    items_df = benchmark_df.select(
        "item_id",
        map_texts(col("text"), _FINGERPRINTS_SCHEMA, fingerprint_batch).alias(
            "fingerprints"
        ),
    )
    index_df = (
        items_df.select("item_id", inline("fingerprints")).drop("position").distinct()
    )
    return index_df.withColumnsRenamed(
        {name: f"item_{name}" for name in ("gram", "before", "after")}
    )


def _fingerprint_documents(
    docs_df: DataFrame, index_df: DataFrame, config: WinnowingConfig
) -> DataFrame:
    """Fingerprint each document, using a bitmap of benchmark hashes to drop fingerprints that cannot match."""
    window_sizes = [
        row[0] for row in index_df.select("window_words").distinct().collect()
    ]
    hash_filter = build_hash_filter(index_df.select("hash"))

    def fingerprint_batch(texts: list[bytes]) -> Iterator[tuple]:
        for words in map(alphanumeric_words, texts):
            yield len(words), list(
                config.fingerprints(words, window_sizes, hash_filter)
            )

    result = map_texts(
        col("text"),
        f"n_words bigint, fingerprints {_FINGERPRINTS_SCHEMA}",
        fingerprint_batch,
    )
    fingerprinted_df = docs_df.select(
        "doc_id", row_key().alias("row_key"), result.alias("result")
    )
    return fingerprinted_df.select(
        monotonically_increasing_id().alias("row"), "doc_id", "row_key", "result.*"
    )


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    """Return the length of the common prefix of two word arrays."""
    is_equal = zip_with(left_col, right_col, lambda a, b: a.eqNullSafe(b))
    return (array_position(array_append(is_equal, False), False) - 1).cast("int")
