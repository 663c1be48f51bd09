"""Top-k itemsets, emerging patterns and support threshold sweeps."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, expr, lit, row_number, when

from pannier.functions.arithmetic import (
    min_support_from_divisor,
    decimal_product,
    require_positive_int,
)
from pannier.operators.baskets import Baskets
from pannier.operators.containment import count_codes
from pannier.operators.growth import grow_itemsets
from pannier.operators.index import BasketIndex, index_baskets
from pannier.operators.mining import mine_index
from pannier.operators.pairs import frequent_pairs
from pannier.operators.threshold import Threshold
from pannier.runtime import checkpoint, measure

# Top pair search: the initial support divisor, and the factor that lowers support on each retry.
_FIRST_GUESS = 1000
_EASING = 8


def top_itemsets(baskets: Baskets, limit: int) -> DataFrame:
    """Return the top ``limit`` itemsets of two or more items by support, ranked in ``place``.

    Ties go to the smaller itemset, then by lexicographic order. The current top itemsets set a
    support cutoff that larger ones must exceed. Each iteration doubles the size limit and updates
    the cutoff, so even many duplicates of a wide basket never have all their subsets enumerated.
    """
    index, pairs = _most_frequent_pairs(baskets, require_positive_int("limit", limit))
    candidates, max_size = (
        pairs.selectExpr("array(first, second) AS codes", "support"),
        2,
    )
    while True:
        top_rows = candidates.orderBy(desc("support")).selectExpr(
            "support", "size(codes) AS k"
        )
        top_rows = top_rows.take(limit)
        cutoff = top_rows[-1].support if len(top_rows) == limit else 0
        candidates = candidates.where(f"support >= {cutoff}")
        if not any(row.k == max_size and row.support > cutoff for row in top_rows):
            break
        seed_pairs = pairs.where(f"support > {cutoff}").withColumn(
            "threshold", lit(cutoff + 1)
        )
        larger = grow_itemsets(index, seed_pairs, max_size=2 * max_size).where(
            f"k > {max_size}"
        )
        candidates, max_size = (
            checkpoint(candidates.unionByName(larger.select("codes", "support"))),
            2 * max_size,
        )

    order_by = [desc("support"), "k", "itemset"]
    top_df = index.items.decode(candidates).orderBy(*order_by).limit(limit)
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def _most_frequent_pairs(
    baskets: Baskets, min_pairs: int
) -> tuple[BasketIndex, DataFrame]:
    """Return the index and pairs, lowering minimum support until ``min_pairs`` qualify or it is 1."""
    min_support = min_support_from_divisor(baskets.count(), _FIRST_GUESS)
    while True:
        index = index_baskets(baskets, min_support)
        pairs = measure(frequent_pairs(index, Threshold(min_support)))
        if pairs.rows >= min_pairs or min_support == 1:
            return index, pairs.frame
        min_support = min_support_from_divisor(min_support, _EASING)


def emerging_itemsets(
    baskets: Baskets, divisor: int, at_least: int, factor: int
) -> DataFrame:
    """Find frequent itemsets whose relative support changes at least ``factor``-fold between periods.

    The boolean basket key ``later`` identifies the period. Each period's minimum support is
    ``max(at_least, ceil(n_baskets / divisor))``. Returns ``itemset``, ``k``, ``support_before``,
    ``support_after`` and ``trend``, which is 'rising' or 'fading'.
    """
    period_sizes = {False: 0, True: 0} | dict(
        baskets.sizes().groupBy("later").count().collect()
    )
    min_supports = {
        later: min_support_from_divisor(size, divisor, at_least)
        for later, size in period_sizes.items()
    }
    threshold = Threshold.listed("later", min_supports)
    # Without baskets in both periods there is nothing to compare.
    index = index_baskets(
        baskets.where(lit(all(period_sizes.values()))), threshold.lowest
    )
    candidates = mine_index(index, threshold).select("codes").distinct()
    supports = (
        count_codes(index, candidates, ["later"])
        .groupBy("codes")
        .agg(
            expr("sum(if(later, 0, support)) AS support_before"),
            expr("sum(if(later, support, 0)) AS support_after"),
        )
    )

    def is_emerging(later: bool, target_col: str, baseline_col: str) -> Column:
        meets_factor = decimal_product(
            target_col, period_sizes[not later]
        ) >= decimal_product(baseline_col, period_sizes[later], factor)
        return meets_factor & (col(target_col) >= min_supports[later])

    trend = when(is_emerging(True, "support_after", "support_before"), "rising").when(
        is_emerging(False, "support_before", "support_after"), "fading"
    )
    return index.items.decode(
        supports.withColumn("trend", trend).where("trend IS NOT NULL")
    )


def support_sweep(
    baskets: Baskets, thresholds: Mapping[int, int], label: str
) -> DataFrame:
    """Return ``n_itemsets`` and ``support_sum`` of the frequent itemsets per threshold and size ``k``.

    ``thresholds`` maps each value of the ``label`` column to a ``min_support``. Itemsets are
    mined once at the lowest threshold and filtered for the others.
    """
    base_threshold = Threshold(min(thresholds.values()))
    stack_args = ", ".join(
        f"{label_value}, {support}L" for label_value, support in thresholds.items()
    )
    stack_expr = f"stack({len(thresholds)}, {stack_args}) AS ({label}, min_support)"
    return (
        mine_index(index_baskets(baskets, base_threshold.lowest), base_threshold)
        .selectExpr(stack_expr, "k", "support")
        .where("support >= min_support")
        .groupBy(label, "k", "min_support")
        .agg(expr("count(1) AS n_itemsets"), expr("sum(support) AS support_sum"))
    )
