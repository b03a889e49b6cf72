"""Byte-level prediction by partial matching (PPM), with escape method C and full exclusion (Moffat, 1990).

A byte is encoded in the longest context in which it occurred during training. Each longer known context costs an
escape, weighted by the number of distinct bytes seen in that context. Those bytes are then excluded from shorter
contexts. Counts are frozen after training, so a byte's code length depends only on its n-gram: the byte and the bytes
preceding it, packed into one integer with the most recent byte in the least significant position.
"""

from typing import NamedTuple

import numpy as np

MAX_ORDER = 6


def byte_ngrams(data: bytes, order: int) -> np.ndarray:
    """Return the packed n-gram ending at each byte after the first ``order`` bytes."""
    byte_values = np.frombuffer(data, np.uint8)
    ngrams = np.zeros(max(len(byte_values) - order, 0), np.int64)
    for offset in range(order + 1):
        ngrams <<= 8
        ngrams |= byte_values[offset : offset + len(ngrams)]
    return ngrams


class _ContextLevel(NamedTuple):
    """Statistics for contexts of one length. ``excluded`` sums the counts of a context's bytes in the next shorter context."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    varieties: np.ndarray
    excluded: np.ndarray


class ContextTree:
    """Contexts of up to ``order`` bytes, stored as sorted arrays per level and built from the longest n-grams' counts."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self._levels: list[_ContextLevel] = []
        for depth in range(order + 1):
            suffixes, suffix_idx = np.unique(
                _last_bytes(ngrams, depth + 1), return_inverse=True
            )
            suffix_counts = np.bincount(suffix_idx, counts)
            contexts, context_idx, distinct_counts = np.unique(
                suffixes >> 8, return_inverse=True, return_counts=True
            )
            excluded = np.zeros(1)
            if depth:
                parent = self._levels[-1]
                excluded = np.bincount(
                    context_idx,
                    parent.counts[
                        np.searchsorted(parent.grams, _last_bytes(suffixes, depth))
                    ],
                )
            self._levels.append(
                _ContextLevel(
                    suffixes,
                    suffix_counts,
                    contexts,
                    np.bincount(context_idx, suffix_counts),
                    distinct_counts,
                    excluded,
                )
            )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length, in bits, of the last byte of each n-gram."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        excluded_total = np.zeros(len(ngrams))
        excluded_distinct = np.zeros(len(ngrams))
        for depth, level in reversed(list(enumerate(self._levels))):
            context_idx, context_found = _search_sorted(
                level.contexts, _last_bytes(ngrams[pending], depth + 1) >> 8
            )
            active = pending[context_found]
            context_idx = context_idx[context_found]
            ngram_idx, ngram_found = _search_sorted(
                level.grams, _last_bytes(ngrams[active], depth + 1)
            )
            escape_count = level.varieties[context_idx] - excluded_distinct[active]
            total = level.totals[context_idx] - excluded_total[active] + escape_count
            # Escaping from a context whose bytes are all excluded costs zero bits.
            bits[active] += np.log2(
                np.maximum(total, 1)
                / np.where(
                    ngram_found, level.counts[ngram_idx], np.maximum(escape_count, 1)
                )
            )
            excluded_total[active], excluded_distinct[active] = (
                level.excluded[context_idx],
                level.varieties[context_idx],
            )
            pending = np.delete(pending, np.flatnonzero(context_found)[ngram_found])
        bits[pending] += np.log2(256 - excluded_distinct[pending])
        return bits


def _last_bytes(ngrams: np.ndarray, num_bytes: int) -> np.ndarray:
    return ngrams & (1 << 8 * num_bytes) - 1


def _search_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(sorted_values, keys), len(sorted_values) - 1)
    return indices, sorted_values[indices] == keys
