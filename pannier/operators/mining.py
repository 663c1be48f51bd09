"""Exact frequent itemset mining for itemsets of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from pannier.functions.arithmetic import min_support_from_divisor, require_positive_int
from pannier.operators.baskets import Baskets, basket_stats
from pannier.operators.containment import match_codes
from pannier.operators.growth import PairFilter, grow_itemsets, decode_itemsets
from pannier.operators.index import BasketIndex, index_baskets
from pannier.operators.pairs import frequent_pairs
from pannier.operators.threshold import Threshold
from pannier.runtime import join_with_key_counts, measure


def mine(
    baskets: Baskets, min_support: int | Threshold, max_size: int | None = None
) -> DataFrame:
    """Mine all non-empty itemsets of up to ``max_size`` items in at least ``min_support`` baskets.

    Returns the threshold's group keys, the sorted ``itemset``, its size ``k`` and its ``support``.
    """
    threshold = (
        min_support if isinstance(min_support, Threshold) else Threshold(min_support)
    )
    return mine_index(
        index_baskets(baskets, threshold.lowest), threshold, max_size
    ).drop("codes")


def mine_groups(
    baskets: Baskets, by: Sequence[str], divisor: int, at_least: int = 1
) -> DataFrame:
    """Mine each group with a minimum support of ``max(at_least, ceil(n_baskets / divisor))``.

    All groups share the same stages, so one large group does not end up in one task. Returns
    the group keys, ``itemset``, ``k``, ``support`` and the group's ``n_baskets``.
    """
    require_positive_int("divisor", divisor)
    group_sizes = measure(
        basket_stats(baskets, by).drop("widest"), smallest=F.min("n_baskets")
    )
    lowest_support = min_support_from_divisor(
        group_sizes.metrics["smallest"] or 0, divisor, at_least
    )
    baskets_with_counts = Baskets(
        join_with_key_counts(baskets.frame, group_sizes, by, "n_baskets")
    )
    group_min_support = expr(
        f"greatest({at_least}, (n_baskets + {divisor - 1}) div {divisor})"
    )
    itemsets = mine(
        baskets_with_counts,
        Threshold(lowest_support, (*by, "n_baskets"), group_min_support),
    )
    return itemsets.select(*by, "itemset", "k", "support", "n_baskets")


def mine_pairs(baskets: Baskets, min_support: int) -> DataFrame:
    """Mine frequent pairs as two item columns, with one row per unordered pair.

    Returns ``first``, ``second``, ``support``, ``first_support`` and ``second_support``.
    """
    threshold = Threshold(min_support)
    index = index_baskets(baskets, min_support)
    return index.items.describe(
        frequent_pairs(index, threshold), "first", "second"
    ).selectExpr(
        "first.item AS first",
        "second.item AS second",
        "support",
        "first.support AS first_support",
        "second.support AS second_support",
    )


def mine_occurrences(
    baskets: Baskets, min_support: int, max_size: int | None = None
) -> DataFrame:
    """Return frequent itemsets of two or more items with basket keys, one row per matching basket."""
    index = index_baskets(baskets, min_support)
    itemsets = mine_index(index, Threshold(min_support), max_size).where("k > 1")
    return match_codes(index, measure(itemsets), shortest=2).drop("codes")


def mine_index(
    index: BasketIndex,
    threshold: Threshold,
    max_size: int | None = None,
    keep: PairFilter | None = None,
) -> DataFrame:
    """Mine an existing index. Returns the columns of ``mine`` plus sorted ``codes`` for matching."""
    if max_size is not None:
        require_positive_int("max_size", max_size)
    by = threshold.by
    if by:
        counts = index.entries().groupBy(*by, "code").agg(expr("count(1) AS support"))
        items = index.items.describe(counts, "code").selectExpr(
            "*", "array(code) AS entries"
        )
    else:
        items = index.items.table.frame.selectExpr(
            "support", "array(struct(*)) AS entries"
        )
    singletons = decode_itemsets(items.where(col("support") >= threshold.column), by)
    if max_size == 1 or index.items.table.rows < 2:
        return singletons
    return singletons.unionByName(
        grow_itemsets(index, frequent_pairs(index, threshold), by, max_size, keep)
    )
