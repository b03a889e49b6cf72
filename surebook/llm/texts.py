"""Executor-side text utilities: tokenization, token hashing, and an Arrow UDF wrapper.

Text is processed as UTF-8 bytes and never decoded, so malformed characters cause no errors.
"""

import string
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

CHUNK_BYTES = 2 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# The increment and the multipliers of the SplitMix64 generator.
HASH_INCREMENT = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def make_word_tokenizer(word_characters: str) -> Callable[[bytes], list[bytes]]:
    """Build a tokenizer that lowercases A-Z and returns the runs of ``word_characters`` and non-ASCII characters."""
    table = bytes(
        code if code > 127 or chr(code) in word_characters else 32
        for code in range(256)
    ).lower()
    return lambda text: text.translate(table).split()


alphanumeric_words = make_word_tokenizer(string.ascii_letters + string.digits)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers that decorrelates similar inputs."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_words(words: list[bytes]) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Combine word hashes into one hash per n-gram of ``n`` consecutive words."""
    num_ngrams = max(len(word_hashes) - n + 1, 0)
    combined = word_hashes[:num_ngrams]
    for offset in range(1, n):
        combined = combined * HASH_INCREMENT + word_hashes[offset : offset + num_ngrams]
    return mix64(combined)


def iter_texts(texts: pa.Array) -> Iterator[bytes]:
    """Iterate over the values of a binary array, replacing nulls with empty bytes."""
    return (text.as_py() or b"" for text in texts)


def iter_text_chunks(texts: Iterable[bytes]) -> Iterator[list[bytes]]:
    """Yield consecutive texts in chunks, flushing each once it reaches ``CHUNK_BYTES`` to bound memory usage."""
    chunk, size = [], 0
    for text in texts:
        chunk.append(text)
        size += len(text)
        if size >= CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def map_texts(
    text: Column, result_type: str, func: Callable[[list[bytes]], Iterable]
) -> Column:
    """Apply ``func`` as an Arrow UDF of DDL type ``result_type``. It maps a chunk of texts to one value per text.

    Spark sends Python batches of up to 64 MB, and both sides hold several copies outside the executor heap. The
    session's Arrow batch size is therefore set to ``CHUNK_BYTES`` unless it is already configured.
    """
    conf = SparkSession.active().conf
    conf.set(_BATCH_BYTES_CONF, conf.get(_BATCH_BYTES_CONF, str(CHUNK_BYTES)))
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(list(func(chunk)), arrow_type)
            for chunk in iter_text_chunks(iter_texts(texts))
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return arrow_udf(process_batch, spark_type)(text.cast("binary"))
