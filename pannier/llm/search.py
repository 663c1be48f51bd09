"""Exact top-k inner product search using tiled matrix products, partial selection and a tree merge.

Queries are hash-partitioned into blocks and corpus vectors into shards, both of bounded size. Each
task multiplies one block by one shard, tile by tile, and keeps the top k hits per query. These
partial lists are merged with a bounded fan-in until one remains per query. Nothing is broadcast, so
both sides can be of any size.

Every shard is replicated to every block. Blocks therefore run in waves, and each wave's shuffle
files are freed before the next, which bounds disk usage to a fixed multiple of the vectors' size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, flatten, lit, sort_array
from pyspark.sql.types import IntegralType

from pannier.llm.arrays import list_array
from pannier.llm.execution import checkpoint_and_measure, workspace
from pannier.runtime import spread

# Target size of a block or shard, and the dimensions of the score tile a task holds in memory.
GROUP_BYTES = 32 << 20
TILE_QUERIES = 256
TILE_VECTORS = 4096
MERGE_FAN_IN = 32
# Target tasks per core in each wave. A wave always contains at least one block.
WAVE_TASKS_PER_CORE = 4
_LONG = np.iinfo(np.int64)

# Parallel arrays with one entry per hit: query row index, loss (negated score) and vector ID.
_Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


def top_k_search(
    queries: DataFrame, vectors: DataFrame, k: int, exclude_own_id: bool = False
) -> DataFrame:
    """Find the top ``k`` vectors by inner product for each query, or all if there are fewer.

    Both inputs have ``vec_id`` and ``embedding``. Returns ``query_id``, a one-based ``rank``,
    ``vec_id`` and ``score``. Ties go to the smaller ``vec_id``. If both sides have integer
    embeddings, scores are exact integers clamped to the 64-bit range; otherwise they are doubles.

    Rows with a null ID or vector, or a null or non-finite component, are dropped. Shorter vectors
    are zero-padded and rows are deduplicated. Distinct vectors with the same ID are searched
    separately, but share one result list when used as queries. Other columns are ignored. The
    result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    dtypes = (
        df.select("embedding").schema[0].dataType.elementType
        for df in (queries, vectors)
    )
    sql_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in dtypes)
        else "double"
    )
    queries, vectors = checkpoint_and_measure(
        _filter_valid_vectors(queries, sql_type)
    ), checkpoint_and_measure(_filter_valid_vectors(vectors, sql_type))
    spark = vectors.frame.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    n_blocks = max(-(-queries.size // GROUP_BYTES), 1)
    n_shards = max(
        -(-vectors.size // GROUP_BYTES), min(n_cores, vectors.rows // TILE_VECTORS), 1
    )
    searcher = _TopKSearcher(k, exclude_own_id)

    def search_wave(wave: Sequence[int]) -> DataFrame:
        blocks = queries.frame.withColumn("block", _hash_bucket(n_blocks))
        blocks = blocks.where(col("block").between(wave[0], wave[-1]))
        blocks = _group_by_block_and_shard(
            blocks.withColumn("shard", _replicate_to_groups(range(n_shards)))
        )
        shards = vectors.frame.withColumn("shard", _hash_bucket(n_shards))
        shards = _group_by_block_and_shard(
            shards.withColumn("block", _replicate_to_groups(wave))
        )
        hit_lists = blocks.cogroup(shards).applyInArrow(
            lambda key, block, shard: searcher.search(block, shard, branch=key[1]),
            f"query_id bigint, branch int, best array<struct<loss {sql_type}, vec_id bigint>>",
        )
        return _tree_merge_top_k(hit_lists, n_shards, k)

    waves = list(
        batched(range(n_blocks), max(WAVE_TASKS_PER_CORE * n_cores // n_shards, 1))
    )
    if len(waves) == 1:
        return _explode_ranked_hits(search_wave(waves[0]))
    with workspace(spark) as ws:
        for branch, wave in enumerate(waves):
            ws.store(search_wave(wave).withColumn("branch", lit(branch)))
        hit_lists = spark.read.parquet(ws.folder.path("*"))
        return _explode_ranked_hits(
            checkpoint_and_measure(_tree_merge_top_k(hit_lists, len(waves), k)).frame
        )


def _filter_valid_vectors(rows: DataFrame, sql_type: str) -> DataFrame:
    typed = rows.selectExpr("bigint(vec_id)", f"cast(embedding AS array<{sql_type}>)")
    is_finite = (
        "forall(embedding, x -> coalesce(abs(double(x)) < double('inf'), false))"
    )
    return (
        typed.toDF("vec_id", "embedding")
        .where(f"vec_id IS NOT NULL AND {is_finite}")
        .distinct()
    )


def _hash_bucket(n_groups: int) -> Column:
    """Return a row's hash bucket: the block for a query, or the shard for a corpus vector."""
    return expr(f"int(pmod(xxhash64(vec_id, embedding), {n_groups}))")


def _replicate_to_groups(groups: Sequence[int]) -> Column:
    """Replicate each row to the other side's ``groups``, which must be consecutive."""
    return expr(f"explode(sequence({groups[0]}, {groups[-1]}))")


def _group_by_block_and_shard(rows: DataFrame) -> GroupedData:
    return spread(rows, "block", "shard").groupBy("block", "shard")


def _explode_ranked_hits(hit_lists: DataFrame) -> DataFrame:
    hits = hit_lists.selectExpr("query_id", "posexplode(best) AS (place, hit)")
    return hits.selectExpr(
        "query_id", "place + 1 AS rank", "hit.vec_id", "0 - hit.loss AS score"
    )


def _tree_merge_top_k(hit_lists: DataFrame, n_branches: int, k: int) -> DataFrame:
    """Tree-merge each query's top-k lists. ``loss`` is the negated score, so the best sorts first."""
    top_k = F.slice(sort_array(flatten(collect_list("best"))), 1, k).alias("best")
    while n_branches > MERGE_FAN_IN:
        parent = expr(f"branch div {MERGE_FAN_IN} AS branch")
        hit_lists = hit_lists.groupBy("query_id", parent).agg(top_k)
        n_branches = -(-n_branches // MERGE_FAN_IN)
    return hit_lists.groupBy("query_id").agg(top_k)


@dataclass(frozen=True)
class _TopKSearcher:
    k: int
    exclude_own_id: bool

    def search(self, block: pa.Table, shard: pa.Table, branch: pa.Scalar) -> pa.Table:
        """Return the top-k vectors in ``shard`` for each query in ``block``."""
        shard = shard.sort_by("vec_id")
        query_ids = block["vec_id"].to_numpy()
        vec_ids = shard["vec_id"].to_numpy()
        queries, vectors = _to_aligned_matrices(block["embedding"], shard["embedding"])
        tile_hits = [_empty_hits(queries.dtype)]
        for start in range(0, len(queries), TILE_QUERIES):
            rows = slice(start, start + TILE_QUERIES)
            row, loss, vec_id = self._sweep(
                queries[rows], query_ids[rows], vectors, vec_ids
            )
            tile_hits.append((start + row, loss, vec_id))
        query_idx, loss, vec_id = map(np.concatenate, zip(*tile_hits, strict=True))
        hits = pa.StructArray.from_arrays([loss, vec_id], ["loss", "vec_id"])
        return pa.table(
            {
                "query_id": query_ids,
                "branch": pa.repeat(branch, len(query_ids)),
                "best": list_array(
                    hits, np.bincount(query_idx, minlength=len(query_ids))
                ),
            }
        )

    def _sweep(
        self,
        queries: np.ndarray,
        query_ids: np.ndarray,
        vectors: np.ndarray,
        vec_ids: np.ndarray,
    ) -> _Hits:
        """Return the top-k hits for a tile of queries, scanning vector tiles in ascending ID order.

        Once every query has k hits, only candidates that beat its k-th hit are considered.
        """
        top_k = _empty_hits(queries.dtype)
        for start in range(0, len(vectors), TILE_VECTORS):
            tile_ids = vec_ids[start : start + TILE_VECTORS]
            losses = _inner_products(queries, vectors[start : start + TILE_VECTORS])
            np.negative(losses, out=losses)
            mask = np.ones(losses.shape, bool)
            if self.exclude_own_id:
                np.not_equal(query_ids[:, None], tile_ids, out=mask)
            if len(top_losses := top_k[1]) == self.k * len(queries):
                mask &= losses < top_losses[self.k - 1 :: self.k, None]
                row, column = np.divmod(np.flatnonzero(mask), len(tile_ids))
            else:
                row, column = _select_top_k(losses, mask, self.k)
            top_k = _merge_top_k_hits(
                top_k, (row, losses[row, column], tile_ids[column]), self.k
            )
        return top_k


def _empty_hits(loss_type: np.dtype) -> _Hits:
    return np.zeros(0, np.int64), np.zeros(0, loss_type), np.zeros(0, np.int64)


def _merge_top_k_hits(hits: _Hits, new_hits: _Hits, k: int) -> _Hits:
    """Merge two sets of hits and keep the top ``k`` per query, in rank order."""
    query_idx, loss, vec_id = map(np.concatenate, zip(hits, new_hits, strict=True))
    order = np.lexsort((vec_id, loss, query_idx))
    order = order[
        np.arange(len(order)) - query_idx[order].searchsorted(query_idx[order]) < k
    ]
    return query_idx[order], loss[order], vec_id[order]


def _to_aligned_matrices(*embeddings: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert list columns to zero-padded matrices, truncated to the narrowest matrix's width.

    One side is all zeros beyond that width, so truncation does not change the inner products.
    """
    columns = [chunked.combine_chunks() for chunked in embeddings]
    width = min(column.value_lengths().to_numpy().max(initial=0) for column in columns)
    matrices = []
    for column in columns:
        values = column.values.to_numpy()
        positions = np.arange(width)
        present = positions < column.value_lengths().to_numpy()[:, None]
        matrices.append(np.zeros(present.shape, values.dtype))
        matrices[-1][present] = values[
            (column.offsets.to_numpy()[:-1, None] + positions)[present]
        ]
    return matrices


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute ``queries @ vectors.T``, using the fastest dtype that keeps integer results exact."""
    if queries.dtype.kind == "f":
        return np.nan_to_num(queries @ vectors.T)
    left = queries.astype(np.float64)
    right = vectors.astype(np.float64)
    bound = np.abs(left).sum(axis=1).max() * np.abs(right).max(initial=0)
    if bound < 2**52:
        return (left @ right.T).astype(np.int64)
    if bound < 2**62:
        return queries @ vectors.T
    exact = queries.astype(object) @ vectors.astype(object).T
    return exact.clip(-_LONG.max, _LONG.max).astype(np.int64)


def _select_top_k(
    losses: np.ndarray, mask: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's ``k`` smallest losses where ``mask`` is true.

    Uses partial selection to avoid a full sort. Ties go to the lowest column index.
    """
    kth = min(k, losses.shape[1]) - 1
    thresholds = np.partition(np.where(mask, losses, losses.max()), kth, axis=1)[
        :, kth, None
    ]
    better = mask & (losses < thresholds)
    tied = mask & (losses == thresholds)
    n_remaining = k - better.sum(axis=1, keepdims=True)
    return np.nonzero(
        better | tied & (tied.cumsum(axis=1, dtype=np.int32) <= n_remaining)
    )
