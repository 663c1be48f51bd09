"""Statistical significance testing for frequent itemsets.

*Null model.* Each item occurs in each basket independently, with a probability proportional to
the basket's size, capped at 1, and scaled to preserve the item's support. This accounts for
co-occurrence caused by large baskets and popular items.

*Test.* The Chernoff bound gives a conservative p-value for each itemset from its expected
support.

*Multiple testing.* Itemsets are selected for being frequent, so every possible itemset counts as
tested. Half of the error budget goes to the pairs, a quarter to the triples and so on. A
step-up procedure that is valid under arbitrary dependence then controls the false discovery
rate (Benjamini and Yekutieli, 2001; Blanchard and Roquain, 2008).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, log

from pannier.operators.baskets import Baskets
from pannier.operators.index import index_baskets
from pannier.operators.mining import mine_index
from pannier.operators.ranking import number_rows
from pannier.operators.threshold import Threshold
from pannier.runtime import checkpoint

# Basket sizes are bucketed on a log2 scale, so there are at most a few hundred size classes.
SIZE_CLASSES_PER_DOUBLING = 8
# Correction for arbitrary dependence: bounds the harmonic sum for up to a trillion discoveries.
_DEPENDENCE_FACTOR = math.log(10**12) + 1


def significant_itemsets(
    baskets: Baskets, min_support: int, false_discovery_rate: float
) -> DataFrame:
    """Find frequent itemsets of two or more items with significantly higher support than expected.

    Returns ``itemset``, ``k``, ``support``, the ``expected`` support and ``log10_p``.
    """
    n_items = baskets.entries().select("item").distinct().count()
    index = index_baskets(baskets, min_support)
    itemsets = mine_index(index, Threshold(min_support)).where("k > 1")
    log_p = "if(support > expected, support - expected + support * ln(expected / support), 0D)"
    # log(number of possible itemsets of size k / that size's share of the error budget)
    log_correction = f"""aggregate(
        sequence(1, k), -ln(2), (total, i) -> total + ln(2 * ({n_items}L - i + 1) / i))"""
    scored = checkpoint(
        index.items.with_item_supports(itemsets)
        .select("itemset", "k", "support", _expected_support(baskets).alias("expected"))
        .selectExpr("*", f"{log_p} AS log_p")
        .selectExpr("*", f"log_p + {log_correction} AS score")
    )
    log_critical_value = log(col("place") * (false_discovery_rate / _DEPENDENCE_FACTOR))
    passing_scores = number_rows(scored.select("score"), ["score"]).where(
        col("score") <= log_critical_value
    )
    cutoff = passing_scores.agg(F.max("score")).first()[0]
    significant = scored.where(col("score") <= lit(cutoff))
    return significant.selectExpr(
        "itemset", "k", "support", "expected", "log_p / ln(10) AS log10_p"
    )


def _expected_support(baskets: Baskets) -> Column:
    """Build an expression over ``item_supports`` for the expected support under the null model."""
    size_classes = (
        baskets.sizes()
        .groupBy(
            expr(f"floor({SIZE_CLASSES_PER_DOUBLING} * log2(n_members)) AS size_class")
        )
        .agg(expr("count(1) AS baskets"), expr("sum(n_members) AS members"))
        .collect()
    )
    if not size_classes:
        return lit(1.0)
    # An item's rate depends on how many of the largest size classes saturate at probability 1.
    # Any incorrect count underestimates the rate, so try each count and take the maximum.
    candidate_rates = []
    n_saturated = 0
    remaining_members = sum(row.members for row in size_classes)
    for row in sorted(size_classes, reverse=True):
        candidate_rates.append(f"(support - {n_saturated}) / {remaining_members}")
        n_saturated = n_saturated + row.baskets
        remaining_members = remaining_members - row.members
    rates_expr = f"transform(item_supports, support -> array_max(array({', '.join(candidate_rates)})))"
    class_structs = ", ".join(
        f"named_struct('baskets', {row.baskets}L, 'size', {row.members / row.baskets}D)"
        for row in sorted(size_classes)
    )
    return expr(f"""
        transform(array({rates_expr}), rates -> aggregate(
            array({class_structs}), 1E-300D,
            (total, class) -> total + aggregate(
                rates, double(class.baskets), (n, rate) -> n * least(1D, class.size * rate))))[0]
    """)
