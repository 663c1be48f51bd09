"""Two-pass SON mining over chunks of baskets (Savasere, Omiecinski and Navathe, 1995).

The first pass mines each chunk with a proportionally scaled minimum support. An itemset that is
infrequent in every chunk is infrequent globally, so these candidates have no false negatives. The
second pass counts the candidates over all baskets.

A chunk is a column value, not a Spark partition: candidates do not depend on how the data is
physically partitioned, and one chunk may span the whole cluster.
"""

from __future__ import annotations

import math
import warnings
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, lit, pmod, xxhash64

from pannier.functions.arithmetic import ceil_div, require_positive_int
from pannier.operators.baskets import Baskets, basket_stats
from pannier.operators.containment import (
    count_codes,
    filter_support,
    match_codes,
    support_by_group,
    fill_zero_support,
)
from pannier.operators.index import BasketIndex, index_baskets
from pannier.operators.mining import mine_index
from pannier.operators.sets import distinct_itemsets, distinct_items
from pannier.operators.threshold import Threshold
from pannier.runtime import checkpoint, measure, union_all


@dataclass(frozen=True)
class Chunks:
    """Baskets with a ``chunk`` key, the global minimum support, and each chunk's basket count."""

    baskets: Baskets
    min_support: int
    sizes: Mapping[int, int]

    @property
    def threshold(self) -> Threshold:
        return _scaled_threshold(self.min_support, self.sizes)

    @cached_property
    def index(self) -> BasketIndex:
        """The basket index shared by both passes."""
        if self.sizes and self.threshold.lowest == 1 < self.min_support:
            warnings.warn(
                "a chunk has a threshold of 1, so every subset of its baskets is a candidate; "
                "use fewer chunks",
                stacklevel=3,
            )
        return index_baskets(self.baskets, self.threshold.lowest)


def split_into_chunks(
    baskets: Baskets,
    min_support: int,
    n_chunks: int,
    chunk_by: Column | str | None = None,
) -> Chunks:
    """Assign baskets to chunk ``chunk_by mod n_chunks``, using a hash of their keys by default."""
    require_positive_int("min_support", min_support)
    require_positive_int("n_chunks", n_chunks)
    chunk_by = xxhash64(*baskets.keys) if chunk_by is None else chunk_by
    chunked = baskets.with_key("chunk", pmod(chunk_by, n_chunks).cast("int")).sized()
    # Safe to collect: at most n_chunks rows.
    sizes = dict(chunked.sizes().groupBy("chunk").count().collect())
    return Chunks(chunked, min_support, sizes)


def _scaled_threshold(min_support: int, sizes: Mapping[int, int]) -> Threshold:
    total = sum(sizes.values())
    thresholds = {
        chunk: ceil_div(min_support * size, total) for chunk, size in sizes.items()
    }
    return Threshold.listed("chunk", thresholds)


def chunk_thresholds(chunks: Chunks) -> DataFrame:
    """Return local and global basket counts and thresholds, and maximum basket size, per chunk."""
    return basket_stats(chunks.baskets, ["chunk"]).select(
        "chunk",
        "n_baskets",
        lit(sum(chunks.sizes.values())).cast("bigint").alias("total_baskets"),
        lit(chunks.min_support).cast("bigint").alias("min_support"),
        chunks.threshold.column.alias("threshold"),
        "widest",
    )


def chunk_support(chunks: Chunks, itemsets: DataFrame) -> DataFrame:
    """Return each itemset's ``support`` per chunk, including zeros, with a ``qualifies`` flag."""
    itemsets = checkpoint(distinct_itemsets(itemsets))
    counts = support_by_group(chunks.baskets, itemsets, ["chunk"])
    explode_chunks = explode(lit(list(chunks.sizes)).cast("array<int>")).alias("chunk")
    return (
        fill_zero_support(counts, itemsets.select(explode_chunks, "itemset", "k"))
        .withColumn("threshold", chunks.threshold.column)
        .selectExpr("*", "support >= threshold AS qualifies")
    )


def qualifying_itemsets(chunks: Chunks, itemsets: DataFrame) -> DataFrame:
    """Return, per chunk, the given itemsets that meet its support threshold."""
    return (
        chunk_support(chunks, itemsets)
        .where("qualifies")
        .drop("threshold", "qualifies")
    )


def local_frequent_itemsets(chunks: Chunks, max_size: int | None = None) -> DataFrame:
    """Mine frequent itemsets per chunk: ``chunk``, ``itemset``, ``k`` and local ``support``."""
    return mine_index(chunks.index, chunks.threshold, max_size).drop("codes")


def surviving_items(chunks: Chunks) -> DataFrame:
    """Return each ``item`` of the frequent itemsets per ``chunk`` and ``k`` (all items at 0)."""
    all_items = (
        chunks.baskets.entries().selectExpr("chunk", "0 AS k", "item").distinct()
    )
    return all_items.unionByName(
        distinct_items(local_frequent_itemsets(chunks), by=["chunk", "k"])
    )


def merge_candidates(local_itemsets: DataFrame) -> DataFrame:
    """Deduplicate locally frequent itemsets, counting the chunks of each in ``n_chunks``."""
    return local_itemsets.groupBy("itemset", "k").agg(
        expr("CAST(count(1) AS int) AS n_chunks")
    )


def son_candidates(chunks: Chunks, max_size: int | None = None) -> DataFrame:
    """Run the first pass, returning a superset of the frequent itemsets."""
    return merge_candidates(local_frequent_itemsets(chunks, max_size))


def son_verify(baskets: Baskets, candidates: DataFrame, min_support: int) -> DataFrame:
    """Run the second pass, returning the frequent candidates with their exact ``support``."""
    index = index_baskets(baskets, require_positive_int("min_support", min_support))
    counts = count_codes(index, index.items.encode(distinct_itemsets(candidates)))
    return filter_support(counts, min_support).select("itemset", "k", "support")


def counted_candidates(chunks: Chunks, max_size: int | None = None) -> DataFrame:
    """Run both passes over one index, returning every candidate with its global ``support``.

    The first pass counts an itemset in the chunks where it is frequent, so the second pass only
    counts it in the remaining chunks.
    """
    index = chunks.index
    chunk_ids = lit(list(chunks.sizes)).cast("array<int>")
    local_itemsets = mine_index(index, chunks.threshold, max_size)
    # Track counted chunks in a bitmask, since collecting them in a list would sort all candidates.
    bitmask_words = ", ".join(
        f"bit_or(if(chunk div 64 = {n}, shiftleft(1L, chunk % 64), 0L))"
        for n in range(max(chunks.sizes, default=0) // 64 + 1)
    )
    candidates = measure(
        local_itemsets.repartition("codes")
        .groupBy("codes", "itemset", "k")
        .agg(
            expr("sum(support) AS support"),
            expr(f"array({bitmask_words}) AS counted"),
            expr(f"{len(chunks.sizes)} - count(1) AS n_uncounted"),
        )
        .selectExpr("*", "monotonically_increasing_id() AS set_no"),
        cells=expr("coalesce(sum(n_uncounted * (48L + 8L * k)), 0)"),
    )
    uncounted = (
        candidates.frame.where("k > 1 AND n_uncounted > 0")
        .withColumn("chunk", explode(chunk_ids))
        .where("bit_get(counted[int(chunk div 64)], chunk % 64) = 0")
        .select("set_no", "codes", "chunk")
    )
    uncounted = replace(candidates, frame=uncounted, size=candidates.metrics["cells"])
    extra_counts = match_codes(index, uncounted, shortest=2).groupBy("set_no").count()
    # The counts have fewer and narrower rows, so the candidates' size is an upper bound.
    extra_counts = replace(candidates, frame=extra_counts)
    multi_item = candidates.frame.where("k > 1").join(
        extra_counts.for_join(), "set_no", "left"
    )
    item_counts = index.items.table.select("code", "support AS count").for_join()
    singletons = candidates.frame.where("k = 1").join(
        item_counts, expr("code = codes[0]")
    )
    return multi_item.selectExpr(
        "itemset", "k", "support + coalesce(count, 0) AS support"
    ).union(singletons.select("itemset", "k", "count"))


def compare_chunk_counts(
    baskets: Baskets,
    min_support: int,
    chunk_counts: Sequence[int],
    chunk_by: Column | str | None = None,
) -> DataFrame:
    """Return ``n_candidates``, split into ``n_frequent`` and ``n_false``, per ``n_chunks`` and ``k``.

    Every chunk is a union of chunks from the finest split, given by the least common multiple of
    ``chunk_counts``. Its candidates include all others, so only that split is mined and counted.
    """
    finest = split_into_chunks(baskets, min_support, math.lcm(*chunk_counts), chunk_by)
    candidates = mine_index(finest.index, finest.threshold).select("codes").distinct()
    supports = checkpoint(count_codes(finest.index, candidates, ["chunk"]))

    def rechunk_supports(n_chunks: int) -> DataFrame:
        sizes: Counter[int] = Counter()
        for chunk, size in finest.sizes.items():
            sizes[chunk % n_chunks] += size
        return supports.selectExpr(
            f"{n_chunks} AS n_chunks",
            f"chunk % {n_chunks} AS chunk",
            "codes",
            "support",
        ).withColumn("threshold", _scaled_threshold(min_support, sizes).column)

    return (
        union_all(rechunk_supports(n_chunks) for n_chunks in set(chunk_counts))
        .groupBy("n_chunks", "chunk", "threshold", "codes")
        .agg(expr("sum(support) AS support"))
        .groupBy("n_chunks", "codes")
        .agg(
            expr("any(support >= threshold) AS candidate"),
            expr(f"sum(support) >= {min_support} AS frequent"),
        )
        .where("candidate")
        .groupBy("n_chunks", expr("size(codes) AS k"))
        .agg(
            expr("count(1) AS n_candidates"),
            expr("count_if(frequent) AS n_frequent"),
            expr("count_if(NOT frequent) AS n_false"),
        )
    )
