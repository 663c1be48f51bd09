"""Positive and negative association between items, normalized by their individual supports."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, col, desc, greatest

from pannier.functions.arithmetic import ceil_fraction, decimal_product, ratio_at_least
from pannier.operators.baskets import Baskets
from pannier.operators.growth import grow_itemsets
from pannier.operators.index import index_baskets
from pannier.operators.lattice import all_pair_supports
from pannier.operators.mining import mine_pairs
from pannier.operators.pairs import frequent_pairs
from pannier.operators.ranking import top_per_group
from pannier.operators.threshold import Threshold


def related_items(baskets: Baskets, min_support: int, limit: int) -> DataFrame:
    """Find each ``item``'s top ``limit`` frequently co-occurring items by Jaccard similarity.

    Returns ``item``, ``place``, ``other``, ``support`` and ``jaccard``.
    """
    pairs = mine_pairs(baskets, min_support).selectExpr(
        "stack(2, first, second, second, first) AS (item, other)",
        "support",
        "support / (first_support + second_support - support) AS jaccard",
    )
    top_k = top_per_group(
        pairs, ["item"], [desc("jaccard"), desc("support"), "other"], limit
    )
    return top_k.select("item", "place", "other", "support", "jaccard")


def cohesive_itemsets(
    baskets: Baskets, min_support: int, min_cohesion: Fraction
) -> DataFrame:
    """Mine frequent itemsets of two or more items whose cohesion is at least ``min_cohesion``.

    ``cohesion`` (all-confidence) is an itemset's support divided by its highest item support. It is
    anti-monotone, so only cohesive pairs are extended, and ``min_support`` can be very low.
    """
    index = index_baskets(baskets, min_support)
    is_cohesive = ratio_at_least("support", array_max("item_supports"), min_cohesion)
    # A cohesive itemset needs at least this fraction of its rarest member's support.
    min_cohesive_support = ceil_fraction("item_supports[0]", min_cohesion)
    pairs = frequent_pairs(index, Threshold(min_support))
    pairs = (
        index.items.with_item_supports(
            pairs.selectExpr("*", "array(first, second) AS codes")
        )
        .where(is_cohesive)
        .withColumn("threshold", greatest("threshold", min_cohesive_support))
        .drop("codes", "item_supports")
    )
    itemsets = index.items.with_item_supports(grow_itemsets(index, pairs)).where(
        is_cohesive
    )
    cohesion = "support / array_max(item_supports) AS cohesion"
    return itemsets.selectExpr("itemset", "k", "support", cohesion)


def negatively_correlated_pairs(
    baskets: Baskets, min_support: int, min_expected: int, max_lift: Fraction
) -> DataFrame:
    """Find pairs of frequent items that co-occur far less often than expected under independence.

    Returns ``member_a < member_b``, their ``support``, the ``expected`` support and the ``lift``.
    """
    n_baskets = baskets.count()
    index = index_baskets(baskets, min_support)
    support_product = decimal_product(col("item_supports")[0], col("item_supports")[1])
    low_lift_pairs = (
        index.items.with_item_supports(all_pair_supports(index))
        .where(support_product >= decimal_product(min_expected, n_baskets))
        .where(
            decimal_product("support", n_baskets, max_lift.denominator)
            <= support_product * max_lift.numerator
        )
        .select(
            "codes",
            "support",
            (support_product.cast("double") / n_baskets).alias("expected"),
        )
    )
    return index.items.decode(low_lift_pairs).selectExpr(
        "itemset[0] AS member_a",
        "itemset[1] AS member_b",
        "support",
        "expected",
        "support / expected AS lift",
    )
