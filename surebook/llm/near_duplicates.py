"""Near-duplicate detection using SuperMinHash signatures, LSH banding, exact verification and union-find.

A single group of duplicates may hold a third of the corpus, so the pairs within a group are never enumerated:

1. Documents with identical shingle sets are collapsed into one node.
2. Nodes whose signatures match on a band share a bucket. Each node is verified only against its buckets' most central
   nodes, which connects nearly all true duplicates with a few comparisons per node.
3. Buckets that still contain several components are split into tiles of bounded size. Tasks screen cross-component
   pairs with a bound that has no false negatives, and emit just enough candidate pairs to connect the nodes that pass.
4. Components left disconnected by a rejected candidate pair are screened again, and every pair that passes is verified.

Verification always compares the full shingle sets. Bucket sizes are not capped.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    isnull,
    monotonically_increasing_id,
    struct,
)

from surebook.llm.rows import might_contain_row_key, pack_records, row_key
from surebook.llm.screening import parity_bitmap, generate_candidate_pairs
from surebook.llm.superminhash import compute_band_keys, compute_signatures
from surebook.llm.texts import iter_texts, hash_ngrams, map_texts, hash_words
from surebook.llm.union_find import find_components
from surebook.operators.frames import union_all
from surebook.operators.joins import Lookup
from surebook.sources.workspace import materialize

BLOCK_NODES = 256
# Unrelated texts rarely collide in more than one bucket. Pairs sharing fewer buckets are left to the cheaper screening.
_PROMISING_MEETINGS = 3


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity settings: two texts match if their word shingle sets have a Jaccard similarity of at least ``percent``.

    Words are split on ASCII whitespace, with A-Z lower-cased. A text with fewer than ``shingle_words`` words is a single
    shingle. With the default bands, the LSH false negative rate is one in two million at exactly 80% similarity, and
    one in seven billion at 85%. For a lower threshold, use fewer slots per band.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 48
    slots_per_band: int = 6

    def shingle_hashes(self, text: bytes) -> np.ndarray:
        """Return the sorted hashes of the text's distinct shingles."""
        words = text.lower().split()
        hashes = np.sort(
            hash_ngrams(hash_words(words), min(self.shingle_words, len(words)))
        )
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def links(self, first: bytes, second: bytes) -> bool:
        """Return whether the exact Jaccard similarity of two texts meets the threshold. Both must contain words."""
        a = self._shingles(first)
        b = self._shingles(second)
        return self.allows(len(a) + len(b), len(a) + len(b) - 2 * len(a & b))

    def allows(self, total: int, difference_size: int) -> bool:
        """Return whether two sets meet the threshold, given the sum of their sizes and their symmetric difference size."""
        return 100 * (total - difference_size) >= self.percent * (
            total + difference_size
        )

    def _shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the group) and ``kept`` for each row.

    ``kept`` is true when the two ids are equal, so duplicate rows all get the same result. A text that is null or has no
    words has no shingles and forms its own group. Null ids sort last: ``component_id`` is null only if every id in the
    group is. The similarity threshold is inclusive. Other columns are ignored, and empty input returns no rows.
    """
    return _assign_groups(
        docs.select("doc_id", "text"), similarity, block_nodes
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        "doc_id <=> first.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each group, preserving all columns. Identical rows are deduplicated.

    Ties on the id are broken by a content hash. Texts that are null or have no words are kept.
    """
    grouped = _assign_groups(docs, similarity, BLOCK_NODES).groupBy(
        "row_key", expr("row_key = first.row_key AS stays")
    )
    duplicate_keys = materialize(grouped.count().filter("count > 1 OR NOT stays"))
    records = pack_records(docs)
    maybe_duplicate = might_contain_row_key(duplicate_keys)
    deduplicated = (
        records.filter(maybe_duplicate)
        .dropDuplicates(["row_key"])
        .join(duplicate_keys.filter("NOT stays"), "row_key", "left_anti")
    )
    return records.filter(~maybe_duplicate).unionByName(deduplicated).select("record.*")


def _assign_groups(
    docs: DataFrame, similarity: SimilarityConfig, block_nodes: int
) -> DataFrame:
    """Return each row's id, key and shingle count, with the id and key of its group's canonical row in ``first``."""
    signatures = materialize(_compute_signatures(docs, similarity))
    sort_key = struct(isnull("doc_id").alias("nameless"), "doc_id", "row_key")
    by_shingle_set = signatures.filter("n_shingles > 0").groupBy(
        "set_key", "n_shingles"
    )
    nodes = by_shingle_set.agg(
        F.min(sort_key).alias("first"), any_value("bands").alias("bands")
    )
    nodes = materialize(nodes.withColumn("node", monotonically_increasing_id()))
    roots = find_components(
        _find_similarity_edges(docs, nodes, similarity, block_nodes)
    )
    nodes_with_roots = materialize(
        _with_roots(nodes.select("node", "set_key", "first"), roots)
    )
    canonical_by_root = Lookup(
        materialize(
            nodes_with_roots.groupBy("root").agg(F.min("first").alias("first"))
        ),
        ["root"],
    )
    canonical_by_set = Lookup(
        materialize(
            canonical_by_root.join(nodes_with_roots.select("set_key", "root")).drop(
                "root"
            )
        ),
        ["set_key"],
    )
    assignments = canonical_by_set.join(signatures.drop("bands"))
    return assignments.select(
        "doc_id", "row_key", "n_shingles", coalesce("first", sort_key).alias("first")
    )


def _compute_signatures(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def hash_batch(texts: list[bytes]) -> Iterator[tuple]:
        shingle_sets = [similarity.shingle_hashes(text) for text in texts]
        band_keys = compute_band_keys(
            compute_signatures(
                shingle_sets, similarity.bands * similarity.slots_per_band
            ),
            similarity.bands,
        )
        for hashes, bands in zip(shingle_sets, band_keys):
            yield len(hashes), xxhash.xxh3_128_digest(hashes.tobytes()), bands.tobytes()

    signature = map_texts(
        col("text"), "n_shingles bigint, set_key binary, bands binary", hash_batch
    )
    signatures = docs.select(
        "doc_id", row_key().alias("row_key"), signature.alias("signature")
    )
    return signatures.select("doc_id", "row_key", "signature.*")


def _find_similarity_edges(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig, block_nodes: int
) -> DataFrame:
    """Return enough verified edges to connect every pair of similar nodes that share a bucket."""
    members = materialize(_bucket_members(nodes, similarity.bands))
    candidate_nodes = materialize(
        nodes.join(members.groupBy("node").agg(F.sum("size").alias("company")), "node")
    )
    node_details = materialize(_fetch_node_texts(docs, candidate_nodes, similarity))
    text_lookup = Lookup(node_details.select("node", "text"), ["node"])

    def screen_and_verify(
        members_with_roots: DataFrame, spanning_only: bool
    ) -> DataFrame:
        candidate_pairs = generate_candidate_pairs(
            materialize(members_with_roots),
            node_details.drop("text"),
            similarity.allows,
            block_nodes,
            spanning_only,
        )
        return _verify_pairs(candidate_pairs, text_lookup, similarity)

    results = [
        _verify_pairs(
            _pair_with_bucket_leaders(members, candidate_nodes), text_lookup, similarity
        )
    ]
    results.append(
        screen_and_verify(
            _with_roots(members, find_components(_union_verified_edges(results))),
            spanning_only=True,
        )
    )
    rejected_pairs = results[-1].filter("NOT is_link")
    if not rejected_pairs.isEmpty():
        roots = find_components(_union_verified_edges(results))
        recheck_lookup = Lookup(
            materialize(_find_components_to_recheck(rejected_pairs, roots)),
            ["bucket", "root"],
        )
        results.append(
            screen_and_verify(
                recheck_lookup.join(
                    materialize(_with_roots(members, roots)), "left_semi"
                ),
                spanning_only=False,
            )
        )
    return _union_verified_edges(results)


def _bucket_members(nodes: DataFrame, num_bands: int) -> DataFrame:
    """Return one row per node and bucket, with the bucket's ``band`` and ``size``. Singleton buckets are dropped."""
    node_buckets = nodes.selectExpr(
        "node", "bands", f"explode(sequence(0, {num_bands - 1})) AS band"
    ).selectExpr(
        "node", "band", "xxhash64(band, substring(bands, 8 * band + 1, 8)) AS bucket"
    )
    shared_buckets = (
        node_buckets.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1")
    )
    return Lookup(materialize(shared_buckets), ["bucket"]).join(node_buckets, "inner")


def _pair_with_bucket_leaders(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pair each node with any node that leads at least ``_PROMISING_MEETINGS`` of its buckets.

    A bucket's leader is the member with the largest sum of bucket sizes, which tends to be the least edited copy.
    """
    by_bucket = members.join(nodes.select("node", "company"), "node").groupBy("bucket")
    leaders = materialize(
        by_bucket.agg(F.max(struct("company", "node"))["node"].alias("b"))
    )
    pairs = (
        Lookup(leaders, ["bucket"])
        .join(members.selectExpr("bucket", "node AS a"))
        .filter("a != b")
    )
    return pairs.groupBy("a", "b").count().filter(col("count") >= _PROMISING_MEETINGS)


def _find_components_to_recheck(
    rejected_pairs: DataFrame, roots: DataFrame
) -> DataFrame:
    """Return the bucket and root of each component left disconnected by a rejected pair.

    Any skipped edge was covered by a path of candidate pairs, so if it is still missing, both of its components are
    incident to a rejected pair.
    """
    endpoints = _with_roots(
        rejected_pairs.select("*", explode(array("a", "b")).alias("node")), roots
    )
    pairs = (
        endpoints.groupBy("bucket", "a", "b")
        .agg(collect_set("root").alias("roots"))
        .filter("size(roots) > 1")
    )
    return pairs.select("bucket", explode("roots").alias("root")).distinct()


def _union_verified_edges(results: list[DataFrame]) -> DataFrame:
    return union_all(result.filter("is_link").select("a", "b") for result in results)


def _with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


def _fetch_node_texts(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Join each node to the text of its canonical row and add that text's parity bitmap."""
    keyed_nodes = nodes.select("first.row_key", "node", "n_shingles", "bands")
    texts = docs.select(row_key().alias("row_key"), "text").filter(
        might_contain_row_key(keyed_nodes)
    )
    parity = map_texts(
        col("text"),
        "binary",
        lambda batch: map(parity_bitmap, map(similarity.shingle_hashes, batch)),
    )
    return (
        texts.dropDuplicates(["row_key"])
        .join(keyed_nodes, "row_key")
        .drop("row_key")
        .withColumn("parity", parity)
    )


def _verify_pairs(
    pairs: DataFrame, text_lookup: Lookup, similarity: SimilarityConfig
) -> DataFrame:
    """Add ``is_link``, the exact similarity check for each node pair (``a``, ``b``), and materialize the result."""

    def verify_batch(texts_a: pa.Array, texts_b: pa.Array) -> pa.Array:
        return pa.array(
            map(similarity.links, iter_texts(texts_a), iter_texts(texts_b)), pa.bool_()
        )

    pairs_with_text = pairs = materialize(pairs)
    for side in ("a", "b"):
        joined = text_lookup.join(
            pairs_with_text.withColumn("node", col(side)),
            "inner",
            like=pairs.selectExpr(f"{side} AS node"),
        )
        pairs_with_text = joined.selectExpr(
            *pairs_with_text.columns, f"binary(text) AS text_{side}"
        )
    return materialize(
        pairs_with_text.select(
            *pairs.columns,
            arrow_udf(verify_batch, "boolean")("text_a", "text_b").alias("is_link"),
        )
    )
