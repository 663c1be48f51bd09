"""Exact set similarity join of baskets using prefix filtering (Xiao, Wang, Lin and Yu, 2008)."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, least

from pannier.functions.arithmetic import ceil_fraction
from pannier.operators.baskets import Baskets
from pannier.operators.dictionary import support_upper_bound
from pannier.operators.index import BasketIndex, index_baskets
from pannier.operators.ranking import number_rows
from pannier.runtime import join_in_slices


def similar_baskets(
    baskets: Baskets, min_jaccard: Fraction, min_size: int = 1
) -> DataFrame:
    """Find all pairs of baskets with at least ``min_size`` items each that meet ``min_jaccard``.

    Similar baskets must share an item in their prefixes of rarest items, so popular items generate
    very few candidates. The baskets must have a single key column. Returns the keys as
    ``first < second``, ``n_shared`` and ``jaccard``.
    """
    (key,) = baskets.keys
    index = index_baskets(baskets)
    members = _ranked_members(index, key).where(f"size >= {min_size}")
    # Minimum overlap as a fraction of the two baskets' combined size.
    overlap_ratio = min_jaccard / (1 + min_jaccard)
    min_overlap = ceil_fraction("small_size + large_size", overlap_ratio)

    def select_prefix(side: str, min_shared_ratio: Fraction) -> DataFrame:
        prefix = members.where(col("left") >= ceil_fraction("size", min_shared_ratio))
        renamed = prefix.toDF(side, f"{side}_size", f"{side}_left", "code")
        return renamed.withColumn("holders", support_upper_bound("code"))

    small_prefix = select_prefix("small", 2 * overlap_ratio)
    large_prefix = select_prefix("large", min_jaccard)
    candidates = (
        join_in_slices(small_prefix, large_prefix, ["code"], "holders")
        .where("small_size < large_size OR (small_size = large_size AND small < large)")
        .where(least("small_left", "large_left") >= min_overlap)
        .select("small", "small_size", "large", "large_size")
        .distinct()
    )
    entries = index.entries().hint("merge")
    return (
        candidates.join(entries.withColumnRenamed(key, "small"), "small")
        .join(entries.withColumnRenamed(key, "large"), ["large", "code"], "left_semi")
        .groupBy(*candidates.columns)
        .agg(expr("count(1) AS n_shared"))
        .where(col("n_shared") >= min_overlap)
        .selectExpr(
            "least(small, large) AS first",
            "greatest(small, large) AS second",
            "n_shared",
            "n_shared / (small_size + large_size - n_shared) AS jaccard",
        )
    )


def _ranked_members(index: BasketIndex, key: str) -> DataFrame:
    """Return each item's ``code``, basket ``size`` and suffix length including itself (``left``)."""
    members = index.packed.selectExpr(
        key, "size(members) AS size", "posexplode(members) AS (position, code)"
    ).selectExpr(key, "size", "size - position AS left", "code")
    if index.wide is None:
        return members
    wide_members = number_rows(index.wide.frame, [desc("code")], [key], "left")
    return members.unionByName(wide_members.withColumnRenamed("width", "size"))
