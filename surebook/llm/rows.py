"""Row keys and filters for applying results computed on a narrow projection without shuffling every document's text."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat_ws,
    expr,
    struct,
    to_json,
    xxhash64,
)

from surebook.operators.joins import Lookup

_BITS_PER_KEY = 256
_MOST_FILTER_BITS = 1 << 27


def row_key() -> Column:
    """Return a non-null document key that only identical rows share, even if ``doc_id`` has duplicates."""
    content_hash = xxhash64("text", to_json(struct("*").dropFields("text")))
    return concat_ws(":", col("doc_id").cast("string"), F.hex(content_hash))


def pack_records(docs: DataFrame) -> DataFrame:
    """Return each document's ``row_key``, with its columns nested in a ``record`` struct to avoid name collisions."""
    return docs.select(row_key().alias("row_key"), struct("*").alias("record"))


def build_hash_filter(hashes: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Build an approximate membership filter, with no false negatives, from a one-column table of 64-bit hashes.

    The bitmap is capped at 16 MB regardless of table size. Saturating it only raises the false positive rate.
    """
    num_bits = min(
        1 << max(hashes.count() * _BITS_PER_KEY, 64).bit_length(), _MOST_FILTER_BITS
    )
    positions = hashes.toDF("hash").selectExpr(f"hash & {num_bits - 1} AS place")
    masks = (
        positions.groupBy(expr("place DIV 64"))
        .agg(expr("bit_or(shiftleft(1L, int(place % 64)))"))
        .toArrow()
    )
    bitmap = np.zeros(num_bits // 64, np.int64)
    bitmap[masks[0].to_numpy()] = masks[1].to_numpy()

    def might_contain(values: np.ndarray) -> np.ndarray:
        bit_index = values.view(np.int64) & (num_bits - 1)
        return (bitmap[bit_index >> 6] >> (bit_index & 63) & 1).astype(bool)

    return might_contain


def might_contain_row_key(keys: DataFrame) -> Column:
    """Return a join pre-filter that is true for every ``row_key`` in ``keys``, with few false positives."""
    might_contain = build_hash_filter(keys.select(xxhash64("row_key")))

    def probe_filter(hashes: pa.Array) -> pa.Array:
        return pa.array(might_contain(hashes.to_numpy()))

    return arrow_udf(probe_filter, "boolean")(xxhash64("row_key"))


def exclude_row_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose ``row_key`` is not in the materialized table ``keys``."""
    records = pack_records(docs)
    is_candidate = might_contain_row_key(keys)
    key_lookup = Lookup(keys.select("row_key").distinct(), ["row_key"])
    false_positives = key_lookup.join(
        records.filter(is_candidate), "left_anti", like=keys
    )
    return records.filter(~is_candidate).unionByName(false_positives).select("record.*")
