"""Connected components by randomised contraction (based on Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node picks the lowest-ranked node in its neighbourhood as its leader, and the graph is
contracted onto the leaders. It shrinks by a constant factor each time, so even a long chain converges in a few
iterations and the total cost is little more than that of the first.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from surebook.operators.joins import Lookup
from surebook.sources.workspace import checkpoint, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected graph with a ``leader`` that identifies its connected component.

    ``edges`` must have non-null columns ``a`` and ``b``. Nodes with no edge to another node are omitted.
    """
    edges = _normalise_edges(edges)
    levels: list[DataFrame] = []
    for iteration in count():
        leaders_df = checkpoint(_elect_leaders(edges, iteration))
        leader_lookup = Lookup(leaders_df, ["node"])
        if leader_lookup.is_empty:
            break
        # Merge a broadcast mapping into the previous level without a shuffle. Defer larger ones to the backward pass.
        if levels and leader_lookup.is_broadcast:
            levels[-1] = _relabel_nodes(levels[-1], ["leader"], leader_lookup)
        else:
            levels.append(leaders_df)
        edges = _relabel_nodes(edges, ["a", "b"], leader_lookup)
        if leader_lookup.is_broadcast:
            # A second hop needs no shuffle either, and merges more nodes per iteration.
            levels[-1] = _relabel_nodes(levels[-1], ["leader"], leader_lookup)
            edges = _relabel_nodes(edges, ["a", "b"], leader_lookup)
        edges = _normalise_edges(edges)
    labels = levels.pop() if levels else leaders_df
    for level in reversed(levels):
        labels = _relabel_nodes(
            level, ["leader"], Lookup(materialize(labels), ["node"])
        )
    return labels


def _normalise_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _elect_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the lowest-ranked node among itself and its neighbours.

    Nodes are ranked by ID at first, then by a seeded hash. Each ranking is used for two iterations, because a hub
    takes its lowest neighbour's rank in the first and so becomes the leader of all its other neighbours in the second.
    """
    rank_template = "{}" if iteration < 2 else f"xxhash64({iteration // 2}, {{}})"
    leader_expr = (
        f"if({rank_template.format('a')} <= {rank_template.format('b')}, a, b)"
    )
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"{leader_expr} AS leader"
    )
    return candidates.groupBy("node").agg(
        expr(f"min_by(leader, {rank_template.format('leader')}) AS leader")
    )


def _relabel_nodes(
    df: DataFrame, columns: list[str], leader_lookup: Lookup
) -> DataFrame:
    """Replace the nodes in ``columns`` with their leaders, leaving unmatched nodes unchanged."""
    relabelled_df = df.toDF(*(f"_{name}" for name in df.columns))
    for name in columns:
        joined_df = leader_lookup.join(
            relabelled_df.withColumn("node", col(f"_{name}")),
            like=df.selectExpr(f"{name} AS node"),
        )
        relabelled_df = joined_df.withColumn(
            f"_{name}", coalesce("leader", "node")
        ).drop("node", "leader")
    return relabelled_df.toDF(*df.columns)
