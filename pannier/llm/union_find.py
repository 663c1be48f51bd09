"""Connected components using distributed union-find."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, least

from pannier.llm.execution import MeasuredTable, Workspace
from pannier.runtime import join_salted


def find_roots(ws: Workspace, input_edges: DataFrame) -> MeasuredTable:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``input_edges`` has two integer columns. Each task runs union-find on its partition to build a
    forest. The forests are then merged: a node's parents from all tasks are co-located, each with
    its own parent, and unioned again, which also halves every path. This repeats until every tree
    is a star. Edges are partitioned by their larger endpoint to avoid collecting a root's children
    in one task.
    """
    endpoint_cols = input_edges.columns
    edges = input_edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("parent")
    )
    while True:
        local_forests = edges.repartition("node").mapInArrow(
            _union_partition_links, "node bigint, parent bigint"
        )
        forest = ws.store(local_forests).frame
        endpoints = forest.selectExpr(
            "stack(2, node, parent, parent, null) AS (node, parent)"
        )
        nodes = endpoints.groupBy("node").agg(
            expr("min(parent) AS root"),
            expr("max(parent) AS last_root"),
            expr("count_if(parent IS NULL) AS n_rows"),
        )
        n_unconverged = expr(
            "count_if(root < last_root OR root IS NOT NULL AND n_rows > 0)"
        )
        nodes = ws.store(nodes, unsettled=n_unconverged)
        if not nodes.metrics["unsettled"]:
            return nodes.where("root IS NOT NULL").select("node", "root")
        grandparents = nodes.select(
            "node AS parent", "coalesce(root, node) AS grandparent", "n_rows"
        )
        edges = join_salted(forest, grandparents, "parent", "node").drop("n_rows")


def _union_partition_links(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Union the nodes in each row and link every non-root node to the smallest in its component."""
    rows = [
        np.column_stack([column.to_numpy() for column in batch.columns])
        for batch in batches
    ]
    if not rows:
        return
    nodes, edges = np.unique(np.concatenate(rows), return_inverse=True)
    parents = np.arange(len(nodes))
    while len(edges):
        np.minimum.at(parents, edges, edges.min(axis=1, keepdims=True))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        edges = parents[edges]
        edges = edges[edges.min(axis=1) < edges.max(axis=1)]
    is_non_root = parents < np.arange(len(nodes))
    yield pa.record_batch(
        {"node": nodes[is_non_root], "parent": nodes[parents[is_non_root]]}
    )
