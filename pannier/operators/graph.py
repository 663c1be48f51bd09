"""Graph algorithms on pairs: k-core and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from pannier.operators.baskets import drop_null_rows
from pannier.runtime import (
    MeasuredFrame,
    checkpoint,
    join_with_key_counts,
    join_salted,
    measure,
    measure_with_subset,
    workspace,
)

# During pruning, rewrite the stored pairs once at most this fraction of them remains.
REWRITE_AT_SHARE = 0.75


def dense_core(pairs: DataFrame, min_degree: int) -> DataFrame:
    """Return the k-core (k = ``min_degree``) of the bipartite graph of distinct pairs.

    Adds ``left_degree`` and ``right_degree`` within the core. Nodes below ``min_degree`` are
    pruned until none remain. Each iteration only decrements the degrees of the removed nodes'
    neighbors. The stored pairs are compacted whenever enough have been removed, so an iteration
    reads little more than the remaining pairs.
    """
    is_low_degree = f"degree < {min_degree}"
    arcs_expr = (
        "stack(2, true, left, right, false, right, left) AS (is_left, node, other)"
    )
    with workspace(pairs.sparkSession) as scratch:
        stored = scratch.store(drop_null_rows(pairs.select("left", "right")).distinct())
        arcs = stored.frame.selectExpr(arcs_expr)
        degrees = arcs.groupBy("is_left", "node").agg(expr("count(1) AS degree"))
        while True:
            nodes, to_prune = measure_with_subset(
                degrees, is_low_degree, n_rows=F.sum("degree")
            )
            if not to_prune.rows:
                return checkpoint(_induced_subgraph(stored.frame, nodes))
            if nodes.metrics["n_rows"] / 2 <= REWRITE_AT_SHARE * stored.rows:
                stored = scratch.store(
                    _induced_subgraph(stored.frame, nodes).select("left", "right")
                )
                arcs = stored.frame.selectExpr(arcs_expr)
            arc_counts = nodes.select("node", "degree AS n_rows")
            removed_arcs = join_salted(
                arcs, to_prune, ["node", "is_left"], "other", "left_semi", arc_counts
            )
            degrees = (
                removed_arcs.selectExpr(
                    "NOT is_left AS is_left", "other AS node", "-1L AS degree"
                )
                .unionByName(nodes.frame.where(f"NOT {is_low_degree}"))
                .groupBy("is_left", "node")
                .agg(expr("sum(degree) AS degree"))
                .where("degree > 0")
            )


def _induced_subgraph(pairs: DataFrame, nodes: MeasuredFrame) -> DataFrame:
    """Return the pairs with both endpoints in ``nodes``, adding each endpoint's degree."""
    left_nodes = nodes.where("is_left").select("node AS left", "degree AS left_degree")
    right_nodes = nodes.where("NOT is_left").select(
        "node AS right", "degree AS right_degree"
    )
    core = join_with_key_counts(pairs, left_nodes, ["left"], "left_degree")
    core = join_with_key_counts(core, right_nodes, ["right"], "right_degree")
    return core.select("left", "right", "left_degree", "right_degree")


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked ``node`` with its ``component`` (smallest node ID) and component ``size``.

    ``links`` has the columns ``first`` and ``second``. Alternating large-star and small-star steps
    connect each node's larger and smaller neighbors to its neighborhood minimum, until every
    component is a star (Kiveris et al., 2014). A path of n edges takes about log n iterations,
    and adjacency lists are never collected.
    """
    edges = links.selectExpr(
        "greatest(first, second) AS node", "least(first, second) AS other"
    )
    with workspace(links.sparkSession) as scratch:
        while True:
            edges = scratch.store(edges.where("node != other").distinct()).frame
            arcs = edges.selectExpr(
                "stack(2, node, other, other, node) AS (node, other)"
            )
            nodes = _neighborhood_stats(arcs)
            if not nodes.metrics["unsettled"]:
                break
            joined = join_with_key_counts(
                arcs.where("other > node"), nodes, ["node"], "degree"
            )
            edges = checkpoint(
                joined.selectExpr("other AS node", "smallest AS other").distinct()
            )
            joined = join_with_key_counts(
                edges, _neighborhood_stats(edges), ["node"], "degree"
            )
            edges = joined.selectExpr(
                "explode(array(node, other)) AS node", "smallest AS other"
            )

    roots = nodes.where("node = smallest").select(
        "node AS component", "degree + 1 AS size"
    )
    members = nodes.frame.selectExpr("node", "smallest AS component")
    return join_with_key_counts(members, roots, ["component"], "size").select(
        "node", "component", "size"
    )


def _neighborhood_stats(arcs: DataFrame) -> MeasuredFrame:
    """Compute each node's degree and the smallest ID among the node and its neighbors."""
    nodes = arcs.groupBy("node").agg(
        expr("least(node, min(other)) AS smallest"), expr("count(1) AS degree")
    )
    return measure(nodes, unsettled=expr("count_if(smallest < node AND degree > 1)"))
