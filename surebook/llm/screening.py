"""Candidate pair generation between components that share a bucket, without a full self-join or shuffling text.

Each node has a parity bitmap in which every shingle flips one bit (Sandes, Teodoro and Melo, 2020). Shared shingles
cancel when two bitmaps are XORed, so the Hamming distance is a lower bound on the size of the symmetric difference.
This prunes nearly all non-matching pairs with no false negatives.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from surebook.llm.union_find import DisjointSets
from surebook.operators.joins import Lookup
from surebook.sources.workspace import materialize

# Similarity predicate: (sum of the two set sizes, size of their symmetric difference) -> whether the sets match.
Threshold = Callable[[np.ndarray, np.ndarray], np.ndarray]

_BITS_PER_SHINGLE, _LEAST_BITS = 4, 1024
_PAIRS_PER_BATCH = 10_000


def parity_bitmap(hashes: np.ndarray) -> bytes:
    """Build the parity bitmap of a set of shingle hashes. Widths are powers of two, so wider bitmaps fold to match."""
    width = max(1 << (_BITS_PER_SHINGLE * len(hashes)).bit_length(), _LEAST_BITS)
    return np.packbits(
        np.bincount((hashes % width).astype(np.int64), minlength=width) & 1
    ).tobytes()


def generate_candidate_pairs(
    members: DataFrame,
    node_features: DataFrame,
    allows: Threshold,
    block_nodes: int,
    sparing: bool,
) -> DataFrame:
    """Return candidate node pairs (``a``, ``b``) from different components, with the first ``bucket`` they share.

    ``members`` has a ``node`` and its component's ``root`` for each ``bucket`` and ``band``. ``node_features`` has
    each node's ``n_shingles``, ``parity`` and ``bands``. If ``sparing`` is set, each tile emits only a spanning forest
    of its closest pairs, which connects the same components as the full set of pairs.
    """
    screen = partial(_screen_batches, allows=allows, sparing=sparing)
    return _build_tiles(members, node_features, block_nodes).mapInArrow(
        screen, "a bigint, b bigint, bucket bigint"
    )


def _build_tiles(
    members: DataFrame, node_features: DataFrame, block_nodes: int
) -> DataFrame:
    """Split buckets into blocks and return one row (tile) per block pair that may span different components.

    A bucket's largest component is assigned the last blocks, which are never paired with each other. Every other block
    is compared with itself in the tile that pairs it with the first of those, so a small bucket is a single tile.
    """
    component_sizes = members.groupBy("bucket", "root").count()
    stats = component_sizes.groupBy("bucket").agg(
        max_by("root", "count").alias("largest"),
        F.max("count").alias("inside"),
        (F.sum("count") - F.max("count")).alias("outside"),
    )
    df = (
        Lookup(materialize(stats.filter("outside > 0")), ["bucket"])
        .join(members, "inner")
        .join(node_features, "node")
    )

    largest_blocks, other_blocks = (
        ceil(col(name) / block_nodes) for name in ("inside", "outside")
    )
    in_largest = col("root") == col("largest")
    node_hash = xxhash64("node")
    block = when(in_largest, other_blocks + pmod(node_hash, largest_blocks)).otherwise(
        pmod(node_hash, other_blocks)
    )
    partners = sequence(
        lit(0),
        when(in_largest, other_blocks).otherwise(other_blocks + largest_blocks) - 1,
    )
    replicated = df.select(
        "*",
        block.alias("block"),
        explode(array_remove(partners, block)).alias("partner"),
    )

    low = least("block", "partner")
    high = greatest("block", "partner")
    member = expr(
        "struct(block > partner, node, root, n_shingles, parity, substring(bands, 1, 8 * band))"
    )
    tiles = replicated.groupBy(
        "bucket", low, high, (high == other_blocks).alias("meets_itself")
    )
    return tiles.agg(collect_list(member).alias("members")).select(
        "bucket", "meets_itself", "members"
    )


class _BucketMember(NamedTuple):
    is_in_high_block: bool
    node: int
    root: int
    size: int
    parity: bytes
    earlier_bands: bytes


def _screen_batches(
    batches: Iterable[pa.RecordBatch], allows: Threshold, sparing: bool
) -> Iterator[pa.RecordBatch]:
    def iter_candidates() -> Iterator[dict]:
        for bucket, self_join, tile in (
            tile for batch in batches for tile in _unpack_tiles(batch)
        ):
            components = DisjointSets()
            for a, b in _filter_tile_pairs(tile, self_join, allows):
                if not _shares_earlier_band(a, b) and (
                    components.unite(a.root, b.root) or not sparing
                ):
                    yield {"a": a.node, "b": b.node, "bucket": bucket}

    candidates = iter_candidates()
    while pairs := list(islice(candidates, _PAIRS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(pairs)


def _unpack_tiles(
    tiles: pa.RecordBatch,
) -> Iterator[tuple[int, bool, list[_BucketMember]]]:
    """Unpack a batch into one tuple per tile, with the members sorted so that the low block comes first."""
    fields = (
        field.to_numpy(zero_copy_only=False).tolist()
        for field in tiles["members"].flatten().flatten()
    )
    members = map(_BucketMember, *fields)
    members_per_tile = (
        sorted(islice(members, size))
        for size in tiles["members"].value_lengths().tolist()
    )
    return zip(
        tiles["bucket"].tolist(), tiles["meets_itself"].tolist(), members_per_tile
    )


def _filter_tile_pairs(
    tile: list[_BucketMember], self_join: bool, allows: Threshold
) -> Iterator[tuple[_BucketMember, _BucketMember]]:
    """Return the cross-component pairs that pass the bitmap and size filters, closest first."""
    is_high, _, roots, sizes = np.array([member[:4] for member in tile]).T
    low = slice(np.count_nonzero(is_high == 0))
    indices = np.arange(len(tile))
    is_eligible = (
        (indices > indices[low, None])
        & (self_join | (is_high == 1))
        & (roots != roots[low, None])
    )
    bitmaps = [member.parity for member in tile]
    size_sums = sizes + sizes[low, None]
    min_distances = np.maximum(
        _hamming_distances(bitmaps[low], bitmaps), np.abs(sizes - sizes[low, None])
    )
    is_candidate = is_eligible & allows(size_sums, min_distances)
    order = np.argsort((min_distances / size_sums)[is_candidate], kind="stable")
    return ((tile[a], tile[b]) for a, b in np.argwhere(is_candidate)[order].tolist())


def _hamming_distances(left: Sequence[bytes], right: Sequence[bytes]) -> np.ndarray:
    """Compute pairwise Hamming distances at every common width, keeping the last: that of the narrower bitmap."""
    distances = np.zeros((len(left), len(right)), np.int64)
    for width in sorted(set(map(len, right))):
        folded_right = _xor_fold_bitmaps(right, width)
        indices = np.array(list(folded_right))
        bitmaps = np.array(list(folded_right.values()))
        for row, bitmap in _xor_fold_bitmaps(left, width).items():
            distances[row, indices] = np.bitwise_count(bitmaps ^ bitmap).sum(axis=1)
    return distances


def _xor_fold_bitmaps(bitmaps: Sequence[bytes], width: int) -> dict[int, np.ndarray]:
    foldable = {
        i: np.frombuffer(bitmap, np.uint64)
        for i, bitmap in enumerate(bitmaps)
        if len(bitmap) >= width
    }
    return {
        i: np.bitwise_xor.reduce(words.reshape(-1, width // 8))
        for i, words in foldable.items()
    }


def _shares_earlier_band(a: _BucketMember, b: _BucketMember) -> bool:
    offsets = range(0, len(a.earlier_bands), 8)
    return any(
        a.earlier_bands[offset : offset + 8] == b.earlier_bands[offset : offset + 8]
        for offset in offsets
    )
