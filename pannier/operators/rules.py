"""Generate and backtest association rules, and use them to recommend items."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_except, col, desc, every, expr, try_divide

from pannier.functions.arithmetic import decimal_product, ratio_at_least
from pannier.functions.itemsets import select_members_by_mask
from pannier.operators.baskets import Baskets
from pannier.operators.containment import itemset_support, match_codes
from pannier.operators.index import index_baskets
from pannier.operators.mining import mine_index
from pannier.operators.ranking import top_per_group
from pannier.operators.threshold import Threshold
from pannier.runtime import MeasuredFrame, measure, spread


def association_rules(
    frequent_itemsets: DataFrame, n_baskets: int, min_confidence: Fraction
) -> DataFrame:
    """Generate all rules from ``antecedent`` to ``consequent`` that meet ``min_confidence``.

    ``frequent_itemsets`` must contain every frequent itemset. Each rule has the full itemset's
    ``support``, its ``confidence`` and its ``lift``.
    """
    itemsets = measure(frequent_itemsets.select("itemset", "support"))
    mask_expr = "explode(sequence(1L, shiftleft(1L, size(itemset)) - 2)) AS mask"
    return (
        spread(itemsets.frame.where("size(itemset) > 1"), "itemset")
        .selectExpr("*", mask_expr)
        .withColumn("antecedent", select_members_by_mask("itemset", "mask"))
        .join(_as_rule_side(itemsets, "antecedent"), "antecedent")
        .where(ratio_at_least("support", "antecedent_support", min_confidence))
        .withColumn("consequent", array_except("itemset", "antecedent"))
        .join(_as_rule_side(itemsets, "consequent"), "consequent")
        .selectExpr(
            "antecedent",
            "consequent",
            "support",
            "support / antecedent_support AS confidence",
            f"support / antecedent_support * {n_baskets} / consequent_support AS lift",
        )
    )


def backtest_rules(rules: DataFrame, baskets: Baskets) -> DataFrame:
    """Evaluate each rule on holdout baskets.

    Adds ``n_applied`` (baskets containing the ``antecedent``), ``n_right`` (those also containing
    the ``consequent``) and their ratio ``later_confidence``, which is null if the rule never applies.
    """
    rules_with_union = rules.withColumn(
        "whole", expr("sort_array(concat(antecedent, consequent))")
    )
    itemsets = rules_with_union.selectExpr(
        "explode(array(antecedent, whole)) AS itemset"
    )
    counts = measure(itemset_support(baskets, itemsets).drop("k"))
    return (
        rules_with_union.join(
            counts.renamed("antecedent", "n_applied").for_join(), "antecedent"
        )
        .join(counts.renamed("whole", "n_right").for_join(), "whole")
        .select(*rules.columns, "n_applied", "n_right")
        .withColumn("later_confidence", try_divide("n_right", "n_applied"))
    )


def productive_rules(
    frequent_itemsets: DataFrame,
    n_baskets: int,
    min_confidence: Fraction,
    min_improvement: Fraction,
) -> DataFrame:
    """Return rules predicting one ``item`` that meet ``min_confidence`` and ``min_improvement``.

    A rule's ``improvement`` is its ``confidence`` minus the highest confidence for any proper subset
    of its ``antecedent``, including the empty set (Bayardo, Agrawal and Gunopulos, 1999).
    """
    itemsets = measure(frequent_itemsets.select("itemset", "support"))
    rules = measure(
        itemsets.frame.selectExpr("*", "explode(itemset) AS item")
        .selectExpr("array_remove(itemset, item) AS antecedent", "item", "support")
        .join(_as_rule_side(itemsets, "antecedent"), "antecedent", "left")
        .fillna(n_baskets, "antecedent_support")
    )
    subrules = rules.renamed("part", "item", "hits", "part_support")
    mask_expr = "explode(sequence(0L, shiftleft(1L, size(antecedent)) - 2)) AS mask"
    gain = decimal_product("support", "part_support") - decimal_product(
        "hits", "antecedent_support"
    )
    improves = ratio_at_least(
        gain, decimal_product("antecedent_support", "part_support"), min_improvement
    )
    return (
        spread(rules.frame.where("size(antecedent) > 0"), "antecedent", "item")
        .where(ratio_at_least("support", "antecedent_support", min_confidence))
        .selectExpr("*", mask_expr, "support / antecedent_support AS confidence")
        .withColumn("part", select_members_by_mask("antecedent", "mask"))
        .join(subrules.for_join(), ["part", "item"])
        .groupBy("antecedent", "item", "support", "confidence")
        .agg(
            expr("confidence - max(hits / part_support) AS improvement"),
            every(improves).alias("productive"),
        )
        .where("productive")
        .drop("productive")
    )


def recommend_by_rules(
    baskets: Baskets, min_support: int, min_confidence: Fraction, limit: int
) -> DataFrame:
    """Recommend up to ``limit`` items not already in each basket, ranked by rule confidence.

    Returns the basket's keys, ``place``, ``item`` and ``confidence``. Ties go to the smaller item.
    """
    keys = baskets.keys
    index = index_baskets(baskets, min_support)
    itemsets = measure(
        mine_index(index, Threshold(min_support)).select("codes", "support")
    )
    rules = (
        itemsets.frame.where("size(codes) > 1")
        .selectExpr("*", "explode(codes) AS item")
        .selectExpr("array_remove(codes, item) AS antecedent", "item", "support")
        .join(_as_rule_side(itemsets, "antecedent"), "antecedent")
        .where(ratio_at_least("support", "antecedent_support", min_confidence))
        # Skip rules with 100% confidence: every matching basket already contains the item.
        .where("support < antecedent_support")
        .selectExpr(
            "antecedent AS codes", "item", "support / antecedent_support AS confidence"
        )
    )
    existing_items = index.entries().withColumnRenamed("code", "item")
    recommendations = (
        match_codes(index, measure(rules))
        .groupBy(*keys, "item")
        .agg(expr("max(confidence) AS confidence"))
        .join(existing_items.hint("merge"), [*keys, "item"], "left_anti")
    )
    decoded = index.items.describe(recommendations, "item").withColumn(
        "item", col("item.item")
    )
    top_recommendations = top_per_group(
        decoded, keys, [desc("confidence"), "item"], limit
    )
    return top_recommendations.select(*keys, "place", "item", "confidence")


def _as_rule_side(itemsets: MeasuredFrame, side: str) -> DataFrame:
    """Rename the itemset and support columns for a join on a rule's antecedent or consequent."""
    return itemsets.renamed(side, f"{side}_support").for_join()
