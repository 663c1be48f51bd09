"""Compute the negative border: the minimal infrequent itemsets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr

from pannier.functions.itemsets import immediate_subsets
from pannier.operators.baskets import Baskets
from pannier.operators.containment import count_codes, fill_zero_support
from pannier.operators.index import BasketIndex, index_baskets
from pannier.operators.mining import mine_index
from pannier.operators.pairs import frequent_pairs
from pannier.operators.sets import k_subsets
from pannier.operators.threshold import Threshold
from pannier.runtime import MeasuredFrame, checkpoint, measure


def negative_border(baskets: Baskets, min_support: int) -> DataFrame:
    """Return infrequent itemsets whose proper subsets are all frequent, including zero-support ones.

    When baskets are added, no other itemset can become frequent unless one of these does.
    """
    infrequent_items = (
        baskets.entries()
        .groupBy("item")
        .count()
        .where(f"count < {min_support}")
        .selectExpr("array(item) AS itemset", "1 AS k", "count AS support")
    )
    index = index_baskets(baskets, min_support)
    infrequent_pairs = all_pair_supports(index).where(f"support < {min_support}")
    frequent = measure(
        mine_index(index, Threshold(min_support)).where("k > 1").select("codes")
    )
    candidates = checkpoint(
        _generate_candidates(frequent).join(frequent.for_join(), "codes", "left_anti")
    )
    supports = infrequent_pairs.unionByName(
        fill_zero_support(count_codes(index, candidates), candidates)
    )
    return infrequent_items.unionByName(index.items.decode(supports))


def all_pair_supports(index: BasketIndex) -> DataFrame:
    """Return ``codes`` and ``support`` for all pairs of indexed items, including zero-support pairs.

    Intended for an index built with a relative support threshold, where the number of items
    does not grow with the data.
    """
    pairs = frequent_pairs(index, Threshold(1))
    observed_pairs = pairs.selectExpr("array(first, second) AS codes", "support")
    singletons = index.items.table.frame.selectExpr("array(code) AS codes")
    return fill_zero_support(observed_pairs, _join_on_prefix(singletons))


def _generate_candidates(frequent: MeasuredFrame) -> DataFrame:
    """Generate Apriori candidates: itemsets whose immediate subsets are all in ``frequent``."""
    subsets = _join_on_prefix(frequent.frame).select(
        col("codes").alias("candidate"),
        explode(immediate_subsets("codes")).alias("codes"),
    )
    subset_counts = (
        subsets.join(frequent.for_join(), "codes", "left_semi")
        .groupBy("candidate")
        .count()
    )
    return subset_counts.where("count = size(candidate)").selectExpr(
        "candidate AS codes"
    )


def _join_on_prefix(itemsets: DataFrame) -> DataFrame:
    """Merge each pair of encoded itemsets that differ only in their last item."""
    prefix_groups = itemsets.groupBy(
        expr("slice(codes, 1, size(codes) - 1) AS prefix")
    ).agg(expr("sort_array(collect_list(element_at(codes, -1))) AS itemset"))
    return k_subsets(prefix_groups, 2).selectExpr("concat(prefix, itemset) AS codes")
