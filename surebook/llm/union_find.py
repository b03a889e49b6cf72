"""Distributed connected components using union-find, for graphs with more edges than fit in a single task.

Each task runs union-find on a bounded subset of the edges. A node that appears in several tasks adds edges between
its local roots, and those edges form a smaller, contracted graph that is solved the same way.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, sort_array, struct

from surebook.llm.texts import mix64
from surebook.operators.joins import Lookup
from surebook.sources.workspace import materialize

LINKS_PER_TASK = 250_000


class DisjointSets:
    """Union-find with path halving. The root of each set is its smallest member."""

    def __init__(self):
        self._parent: dict[int, int] = {}

    def find(self, node: int) -> int:
        """Return the root of the set containing ``node``."""
        while (parent := self._parent.get(node, node)) != node:
            self._parent[node] = self._parent.get(parent, parent)
            node = self._parent[node]
        return node

    def unite(self, a: int, b: int) -> bool:
        """Merge the sets containing ``a`` and ``b``, and return whether they were previously disjoint."""
        low, high = sorted((self.find(a), self.find(b)))
        self._parent[high] = low
        return low != high


def find_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return each ``node`` in a materialized edge table (``a``, ``b``) with the ``root`` of its connected component."""
    levels = []
    while num_edges := edges.count():
        partitioned = edges.select("a", "b").coalesce(
            math.ceil(num_edges / links_per_task)
        )
        find_roots = partial(_find_local_roots, limit=links_per_task, seed=len(levels))
        local_roots = partitioned.mapInArrow(
            find_roots, "node bigint, root bigint, ticket bigint"
        )
        roots = sort_array(collect_set(struct("ticket", "root")))["root"]
        level = materialize(local_roots.groupBy("node").agg(roots.alias("roots")))
        levels.append(level.selectExpr("node", "roots[0] AS root"))
        root_edges = level.selectExpr(
            "roots[0] AS a", "explode(slice(roots, 2, size(roots))) AS b"
        )
        if root_edges.isEmpty():
            break
        edges = materialize(root_edges.distinct())
    labels = levels.pop() if levels else edges.selectExpr("a AS node", "b AS root")
    for level in reversed(levels):
        root_lookup = Lookup(
            labels.selectExpr("node AS root", "root AS above"), ["root"]
        )
        labels = materialize(
            root_lookup.join(level).selectExpr("node", "coalesce(above, root) AS root")
        )
    return labels


def _find_local_roots(
    batches: Iterable[pa.RecordBatch], limit: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Run union-find on chunks of up to ``limit`` edges and yield each node's local root.

    The node with the lowest random rank (``ticket``) becomes the root, so a path shrinks by a constant factor per
    level regardless of how its nodes are numbered.
    """
    edges = (
        edge
        for batch in batches
        for edge in zip(*(column.to_numpy().tolist() for column in batch.columns))
    )
    while chunk := list(islice(edges, limit)):
        nodes = np.array(chunk, np.int64).ravel()
        node_hashes = mix64(mix64(nodes.view(np.uint64)) + seed).view(np.int64)
        ranks, first_indices, local_ids = np.unique(
            node_hashes, return_index=True, return_inverse=True
        )
        components = DisjointSets()
        for a, b in local_ids.reshape(-1, 2).tolist():
            components.unite(a, b)
        nodes = nodes[first_indices]
        roots = [components.find(local_id) for local_id in range(len(ranks))]
        yield pa.record_batch(
            {"node": nodes, "root": nodes[roots], "ticket": ranks[roots]}
        )
