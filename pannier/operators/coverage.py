"""Measure how well frequent itemsets cover the baskets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_except, arrays_overlap, expr, lit, when

from pannier.operators.baskets import Baskets
from pannier.operators.containment import match_codes
from pannier.operators.index import BasketIndex, index_baskets
from pannier.operators.mining import mine_index
from pannier.operators.threshold import Threshold
from pannier.runtime import MeasuredFrame, literal_rows, measure


def typicality_scores(baskets: Baskets, min_support: int) -> DataFrame:
    """Score each basket by the frequent itemsets it contains; outliers score near 0.

    Returns the basket keys, ``n_itemsets``, ``largest_k`` and ``typicality``: those itemsets'
    share of the total support of all frequent itemsets (He, Xu, Huang and Deng, 2005).
    """
    keys = baskets.keys
    index = index_baskets(baskets, min_support)
    frequent = mine_index(index, Threshold(min_support)).select("codes", "support")
    itemsets = measure(frequent, total=F.sum("support"))
    matches = match_codes(index, itemsets).selectExpr(
        *keys, "size(codes) AS k", "support"
    )
    return (
        matches.unionByName(
            baskets.sizes().selectExpr(*keys, "0 AS k", "0L AS support")
        )
        .groupBy(*keys)
        .agg(
            expr("count_if(k > 0) AS n_itemsets"),
            expr("max(k) AS largest_k"),
            expr(f"sum(support) / {itemsets.metrics['total'] or 1} AS typicality"),
        )
    )


def covering_itemsets(baskets: Baskets, min_support: int, limit: int) -> DataFrame:
    """Greedily select up to ``limit`` frequent itemsets of two or more items with little overlap.

    An itemset covers its items in every basket that contains it. Each iteration selects the
    largest marginal gain in coverage, breaking ties by smaller size, then lexicographic order.
    Returns the rank (``place``), ``itemset``, ``gain`` and cumulative coverage (``covered``).
    """
    index = index_baskets(baskets, min_support)
    itemsets = mine_index(index, Threshold(min_support)).where("k > 1")
    gains = itemsets.selectExpr("itemset", "codes", "k * support AS gain")
    best = expr(
        "min_by(struct(itemset, codes, gain), struct(-gain, size(codes), itemset))"
    )
    selected, rows, covered = [], [], 0
    for rank in range(1, limit + 1):
        candidates = measure(gains, best=best)
        if not candidates.rows:
            break
        itemset, codes, gain = candidates.metrics["best"]
        covered += gain
        rows.append((rank, itemset, gain, covered))
        gains = _update_gains(index, candidates, codes, selected)
        selected.append(codes)
    schema = "place int, itemset array<string>, gain bigint, covered bigint"
    return literal_rows(baskets.frame.sparkSession, rows, schema)


def _update_gains(
    index: BasketIndex,
    candidates: MeasuredFrame,
    selected: list[int],
    prior: Sequence[list[int]],
) -> DataFrame:
    """Subtract what ``selected`` newly covers from each gain, using only baskets containing it."""
    uncovered = lit(selected)
    for codes in prior:
        if set(codes) & set(selected):
            uncovered = array_except(
                uncovered, when(_contains_codes(codes), lit(codes)).otherwise(array())
            )
    matched = (
        index.lists()
        .where(_contains_codes(selected))
        .select(uncovered.alias("fresh"), "members")
    )
    matched_index = BasketIndex(["fresh"], index.items, matched, wide=None)
    overlapping = candidates.where(arrays_overlap("codes", lit(selected)))
    losses = match_codes(matched_index, overlapping, shortest=2)
    return (
        losses.selectExpr(
            "itemset", "codes", "-size(array_intersect(codes, fresh)) AS gain"
        )
        .unionByName(candidates.frame)
        .groupBy("itemset", "codes")
        .agg(expr("sum(gain) AS gain"))
        .where("gain > 0")
    )


def _contains_codes(codes: Sequence[int]) -> Column:
    return expr(" AND ".join(f"array_contains(members, {code}L)" for code in codes))
