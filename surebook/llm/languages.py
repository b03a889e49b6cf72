"""Compression-based language identification: predict the language whose PPM model encodes a text in the fewest bits.

The full text is lower-cased before encoding, and each run of non-letter ASCII characters is collapsed to one space,
so numbers, markup and punctuation do not affect the prediction.
"""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, octet_length, when

from surebook.llm.ppm import MAX_ORDER, ContextTree, byte_ngrams
from surebook.llm.sampling import bounded_sample
from surebook.llm.texts import (
    CHUNK_BYTES,
    iter_texts,
    iter_text_chunks,
    map_texts,
    make_word_tokenizer,
)

UNDETERMINED = "und"

_HAS_LETTER = r"\p{L}"
_split_letter_words = make_word_tokenizer(string.ascii_letters)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one context tree per language, sorted by language name."""

    trees: dict[str, ContextTree]
    order: int

    def identify(self, docs_df: DataFrame) -> DataFrame:
        """Add ``lang_pred``, its probability ``score`` among the known languages, and its ``bits_per_byte``.

        Only ``text`` is used. Text that is null or has no letters gets ``und``, a score of 0 and null bits, as does
        every text if the model has no languages. Ties resolve to the first language by name. Long texts are encoded
        in chunks without truncation. All rows are kept, including duplicates, and same-named columns are overwritten.
        """
        return docs_df.withColumns(self._verdict())

    def keep_recognised(
        self,
        docs_df: DataFrame,
        min_score: float = 0.65,
        max_bits_per_byte: float = 8.0,
        only: Iterable[str] = (),
    ) -> DataFrame:
        """Filter to rows confidently identified as a known language, or as one of ``only`` if given.

        Text in an unseen language can still score highly but compresses poorly, hence ``max_bits_per_byte``.
        """
        prediction = self._verdict()
        is_allowed = prediction["lang_pred"].isin(list(only) or list(self.trees))
        return docs_df.filter(
            is_allowed
            & (prediction["score"] >= min_score)
            & (prediction["bits_per_byte"] <= max_bits_per_byte)
        )

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Return each text's exact code length in bits per language, unnormalised and with spaces as initial context."""
        chunks_by_text = [_chunk_text(text, self.order) for text in texts]
        text_indices = np.repeat(
            np.arange(len(texts)), [len(chunks) for chunks in chunks_by_text]
        )
        batch_bits = [
            self._piece_lengths(batch)
            for batch in iter_text_chunks(
                chunk for chunks in chunks_by_text for chunk in chunks
            )
        ]
        bits = np.zeros((len(texts), len(self.trees)))
        np.add.at(bits, text_indices, np.concatenate([bits[:0], *batch_bits]))
        return bits

    def _piece_lengths(self, chunks: list[bytes]) -> np.ndarray:
        """Return code lengths per chunk, looking up each distinct n-gram once in sorted order for cache locality."""
        ngrams, starts = _extract_ngrams(chunks, self.order)
        encoded = pa.array(ngrams).dictionary_encode()
        unique_ngrams, ranks = np.unique(
            encoded.dictionary.to_numpy(), return_inverse=True
        )
        inverse_indices = ranks[encoded.indices.to_numpy()]
        bits_by_language = [
            np.add.reduceat(tree.code_lengths(unique_ngrams)[inverse_indices], starts)
            for tree in self.trees.values()
        ]
        return np.column_stack(bits_by_language)

    def _choose(self, texts: list[bytes]) -> Iterator[tuple]:
        texts, languages = [_normalise_text(text) for text in texts], list(self.trees)
        for text, bits in zip(texts, self.code_lengths(texts)):
            best_index = bits.argmin()
            yield languages[best_index], 1 / np.exp2(
                bits[best_index] - bits
            ).sum(), bits[best_index] / max(len(text), 1)

    def _verdict(self) -> dict[str, Column]:
        prediction = map_texts(
            lower("text"),
            "lang_pred string, score double, bits_per_byte double",
            self._choose,
        )
        can_classify = lit(bool(self.trees)) & col("text").rlike(_HAS_LETTER)
        defaults = {"lang_pred": UNDETERMINED, "score": 0.0, "bits_per_byte": None}
        return {
            name: when(can_classify, prediction[name]).otherwise(value)
            for name, value in defaults.items()
        }


def train_language_model(
    labelled_df: DataFrame, order: int = 4, sample_bytes: int = 4_000_000
) -> LanguageModel:
    """Train on rows with a ``lang`` and a ``text`` containing a letter, using contexts of up to ``order`` bytes.

    For each language, distinct texts are sampled whole by hash until they total ``sample_bytes``. Each tree has at
    most one highest-order n-gram per sampled byte, regardless of corpus size.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must lie between 0 and {MAX_ORDER}.")
    valid_df = labelled_df.select("lang", "text").filter(
        col("lang").isNotNull() & col("text").rlike(_HAS_LETTER)
    )
    sample_df = bounded_sample(
        valid_df, col("text"), sample_bytes, ["lang"], cost=octet_length("text")
    )
    partial_counts_df = sample_df.selectExpr(
        "string(lang)", "binary(lower(text)) AS text"
    ).mapInArrow(
        partial(_count_ngrams, order=order), "lang string, gram bigint, count bigint"
    )
    counts = (
        partial_counts_df.groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    trees = {
        lang: ContextTree(group["gram"].to_numpy(), group["count"].to_numpy(), order)
        for lang, group in _group_by_language(counts)
    }
    return LanguageModel(trees, order)


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, group in _group_by_language(batch):
            chunks = (
                chunk
                for text in iter_texts(group["text"])
                for chunk in _chunk_text(_normalise_text(text), order)
            )
            for chunk_batch in iter_text_chunks(chunks):
                ngrams, counts = np.unique(
                    _extract_ngrams(chunk_batch, order)[0], return_counts=True
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(ngrams)),
                        "gram": ngrams,
                        "count": counts,
                    }
                )


def _group_by_language(
    table: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[str, pa.Table | pa.RecordBatch]]:
    return (
        (lang, table.filter(pc.equal(table["lang"], lang)))
        for lang in sorted(table["lang"].unique().tolist())
    )


def _normalise_text(text: bytes) -> bytes:
    return b" ".join([*_split_letter_words(text), b""])


def _chunk_text(text: bytes, order: int) -> list[bytes]:
    """Split a text into bounded-size chunks, each prefixed with the preceding ``order`` bytes as context."""
    padded = b" " * order + text
    return [
        padded[start : start + CHUNK_BYTES + order]
        for start in range(0, len(text), CHUNK_BYTES)
    ]


def _extract_ngrams(chunks: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams of all chunks as one flat array, and each chunk's start offset in that array."""
    offsets = np.cumsum([0, *map(len, chunks[:-1])])
    cross_chunk_indices = (offsets[1:, None] - 1 - np.arange(order)).ravel()
    return np.delete(
        byte_ngrams(b"".join(chunks), order), cross_chunk_indices
    ), offsets - order * np.arange(len(chunks))
