"""Generalized itemset mining over a category hierarchy (Srikant and Agrawal, 1995)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pannier.operators.baskets import Baskets, drop_null_rows
from pannier.operators.index import index_baskets
from pannier.operators.mining import mine_index
from pannier.operators.sets import k_subsets
from pannier.operators.threshold import Threshold
from pannier.runtime import MeasuredFrame, checkpoint, measure


def find_ancestors(categories: DataFrame) -> MeasuredFrame:
    """Compute the transitive closure of ``parent_category`` as (``category``, ``ancestor``) rows.

    Each iteration doubles the path length covered. Terminates even if the hierarchy has cycles.
    """
    edges = drop_null_rows(
        categories.selectExpr("category", "parent_category AS ancestor")
    )
    closure = measure(edges.distinct())
    while True:
        next_hops = closure.renamed("via", "ancestor")
        transitive_edges = (
            closure.frame.toDF("category", "via")
            .join(next_hops.for_join(), "via")
            .drop("via")
        )
        extended = measure(closure.frame.unionByName(transitive_edges).distinct())
        if extended.rows == closure.rows:
            return closure
        closure = extended


def generalized_itemsets(
    baskets: Baskets,
    item_categories: DataFrame,
    categories: DataFrame,
    min_support: int,
) -> DataFrame:
    """Mine frequent category itemsets, rolling each ``item`` up to its ``category`` and ancestors.

    Itemsets containing both a category and one of its ancestors are redundant and are excluded.
    """
    ancestors = find_ancestors(categories)
    direct = drop_null_rows(item_categories.select("item", "category"))
    inherited = direct.join(ancestors.for_join(), "category").selectExpr(
        "item", "ancestor AS category"
    )
    lineage = expr("sort_array(collect_set(category)) AS lineage")
    lineages = measure(direct.unionByName(inherited).groupBy("item").agg(lineage))
    category_baskets = (
        baskets.entries()
        .join(lineages.for_join(), "item")
        .groupBy(*baskets.keys)
        .agg(expr("array_distinct(flatten(collect_set(lineage))) AS members"))
    )
    index = index_baskets(Baskets(checkpoint(category_baskets)), min_support)

    ancestor_pairs = ancestors.frame.selectExpr("array(category, ancestor) AS itemset")
    ancestor_codes = measure(
        index.items.encode(ancestor_pairs).selectExpr("codes AS related")
    )

    def drop_ancestor_pairs(pairs: DataFrame) -> DataFrame:
        return pairs.join(
            ancestor_codes.for_join(),
            expr("related = array(first, second)"),
            "left_anti",
        )

    itemsets = checkpoint(
        mine_index(index, Threshold(min_support), keep=drop_ancestor_pairs)
    )
    subset_pairs = k_subsets(itemsets.selectExpr("codes", "codes AS itemset"), 2)
    redundant = subset_pairs.join(
        ancestor_codes.for_join(), expr("related = itemset"), "left_semi"
    )
    return itemsets.join(redundant.hint("merge"), "codes", "left_anti").drop("codes")
