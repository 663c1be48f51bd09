"""Exact support counting for frequent pairs.

Pairs are the most expensive level to mine: a basket of ``w`` items has ``w * (w - 1) / 2`` of
them, and nearly all are infrequent. Packed baskets have bounded width and are shuffled as
stripes: one row per item, with an array of the basket's more frequent items. Wide baskets are
checked only for the few candidate pairs that could be frequent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, greatest, least, lit, size, when

from pannier.operators.dictionary import (
    MAX_WIDE_DEGREE,
    support_upper_bound,
    wide_degree,
)
from pannier.operators.index import BasketIndex
from pannier.operators.threshold import Threshold
from pannier.operators.wide import add_wide_support

# Up to this support, an item's stripes are small enough to collect and sort in a single row.
RARE_SUPPORT = 2048


def frequent_pairs(index: BasketIndex, threshold: Threshold) -> DataFrame:
    """Return group keys, codes ``first < second``, ``support`` and ``threshold`` per frequent pair."""
    min_support = threshold.column
    if index.wide is None:
        counts = _count_packed(index, threshold.by, min_support)
    else:
        # Upper bound on the wide baskets containing both items, unless the degree is capped.
        max_wide_support = least(wide_degree("first"), wide_degree("second"))
        min_packed_support = when(
            max_wide_support < MAX_WIDE_DEGREE, min_support - max_wide_support
        )
        counts = _count_packed(
            index, threshold.by, greatest(min_packed_support, lit(1))
        )
        counts = add_wide_support(index, counts, threshold)
    return counts.withColumn("threshold", min_support).where("support >= threshold")


def count_pairs(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count pairs in sorted ``members`` arrays, weighting each row by its ``support``."""
    return _sum_stripes(explode_stripes(rows), by)


def explode_stripes(rows: DataFrame, shortest: int = 1) -> DataFrame:
    """Explode sorted ``members`` into each item (``first``) and the items after it (``stripe``).

    Stripes with fewer than ``shortest`` items are dropped.
    """
    stripe_expr = "slice(members, position + 2, size(members)) AS stripe"
    return (
        rows.selectExpr("*", "posexplode(members) AS (position, first)")
        .where(f"position + {shortest} < size(members)")
        .selectExpr("* EXCEPT (members, position)", stripe_expr)
    )


def _sum_stripes(stripes: DataFrame, by: Sequence[str]) -> DataFrame:
    pairs = stripes.selectExpr(*by, "first", "explode(stripe) AS second", "support")
    return pairs.groupBy(*by, "first", "second").agg(expr("sum(support) AS support"))


def _count_packed(
    index: BasketIndex, by: Sequence[str], min_support: Column
) -> DataFrame:
    """Return exact pair counts over packed baskets. Pairs below ``min_support`` may be omitted.

    Pairs of common items repeat, so they benefit from map-side aggregation. Pairs with a rare
    item mostly occur once and would only fill hash tables, so that item's stripes are sorted
    instead, and frequent pairs are detected by run length.
    """
    stripes = explode_stripes(index.packed.selectExpr(*by, "members", "1L AS support"))
    if index.items.is_small:
        return _sum_stripes(stripes, by)
    is_rare = support_upper_bound("first") <= RARE_SUPPORT
    rare_pair_counts = (
        stripes.where(is_rare)
        .repartition(*by, "first")
        .groupBy("first", *by)
        .agg(expr("sort_array(flatten(collect_list(stripe))) AS stripe"))
        .selectExpr("*", "posexplode(stripe) AS (position, second)")
        .withColumn("ahead", least(min_support - 1, size("stripe")).cast("int"))
        .where("get(stripe, position + ahead) = second")
        .groupBy(*by, "first", "second")
        .agg(expr("count(1) + max(ahead) AS support"))
    )
    return rare_pair_counts.unionByName(_sum_stripes(stripes.where(~is_rare), by))
