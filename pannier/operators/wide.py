"""Count pair support in wide baskets without enumerating all of their pairs.

A pair is looked up in the wide baskets only if it can reach its support threshold ``s``. Two
filters prune most candidates without introducing false negatives:

* Bitmap filter: each item has a bit signature of its wide baskets. Two signatures give an upper
  bound on the number of wide baskets the items share (Sandes, Teodoro and Melo, 2020).
* Prefix filter: a pair that occurs in no regular basket must occur in ``s`` wide baskets, and the
  narrowest of these cannot be among either item's ``s - 1`` widest. Each item is therefore removed
  from its ``s - 1`` widest baskets before the self-join, which empties the widest baskets overall.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, expr, pmod, row_number, when

from pannier.operators.index import BasketIndex
from pannier.operators.threshold import Threshold
from pannier.runtime import (
    MeasuredFrame,
    checkpoint,
    join_with_key_counts,
    join_in_slices,
    measure,
)

# Signature length in 64-bit words.
SIGNATURE_WORDS = 4
# Items in more wide baskets than this skip the prefix filter, to avoid a large single-task sort.
MAX_SORTED_DEGREE = 100_000


def add_wide_support(
    index: BasketIndex, counts: DataFrame, threshold: Threshold
) -> DataFrame:
    """Add wide-basket occurrences to the regular-basket pair counts to get exact support.

    ``counts`` has the group keys, ``first``, ``second`` and ``support``. The result has the same
    columns. It includes every pair that meets the threshold, and may include pairs that do not.
    """
    group_keys = list(threshold.by)
    min_support = threshold.column
    pair_keys = [*group_keys, "first", "second"]
    profiles = _build_item_profiles(index, threshold)
    upper_bound = _wide_support_upper_bound()

    for side in ("first", "second"):
        profile = profiles.select(*group_keys, *_profile_exprs_for_side(side))
        counts = index.items.join(counts, profile, [side, *group_keys], "left")
    candidates = counts.where(col("support") + upper_bound >= min_support).select(
        *pair_keys, "support", (upper_bound > 0).alias("look_up")
    )
    # A pair missing from counts can be frequent only if both items are frequent in wide baskets.
    if profiles.metrics["n_frequent"]:
        wide_pairs = _filter_cooccurring_profiles(index, profiles, threshold).where(
            upper_bound >= min_support
        )
        candidates = (
            candidates.unionByName(
                wide_pairs.selectExpr(*pair_keys, "0L AS support", "true AS look_up")
            )
            .groupBy(*pair_keys, "look_up")
            .agg(expr("sum(support) AS support"))
        )
    candidates = checkpoint(candidates)

    lookups = index.items.join(
        candidates.where("look_up"), index.wide_members("first"), ["first", *group_keys]
    )
    matches = index.held_by_wide(lookups, "second").selectExpr(
        *pair_keys, "1L AS support"
    )
    partial_counts = candidates.drop("look_up").unionByName(matches)
    return partial_counts.groupBy(*pair_keys).agg(expr("sum(support) AS support"))


def _words() -> list[str]:
    return [f"word{n}" for n in range(SIGNATURE_WORDS)]


def _build_item_profiles(index: BasketIndex, threshold: Threshold) -> MeasuredFrame:
    """Compute the wide-basket count (``degree``) and bit signature per group and ``code``."""
    signature = [
        expr(f"bit_or(if(_bit div 64 = {n}, shiftleft(1L, _bit % 64), 0L)) AS {word}")
        for n, word in enumerate(_words())
    ]
    profiles = (
        index.wide.frame.withColumn(
            "_bit", pmod(F.hash(*index.keys), 64 * SIGNATURE_WORDS)
        )
        .groupBy(*threshold.by, "code")
        .agg(expr("count(1) AS degree"), *signature)
    )
    return measure(profiles, n_frequent=count_if(col("degree") >= threshold.column))


def _profile_exprs_for_side(side: str) -> list[str]:
    """Return SQL expressions that alias the profile columns for one side of a pair.

    ``<side>_hidden`` counts hash collisions: baskets whose signature bit was already set by
    another basket containing the same item.
    """
    popcount = " + ".join(f"bit_count({word})" for word in _words())
    signature = [f"{word} AS {side}_{word}" for word in _words()]
    return [f"code AS {side}", f"degree - ({popcount}) AS {side}_hidden", *signature]


def _wide_support_upper_bound() -> Column:
    """Return an upper bound on a pair's wide-basket support, or 0 if either item has no profile."""
    common_bits = " + ".join(
        f"bit_count(first_{word} & second_{word})" for word in _words()
    )
    return expr(f"coalesce({common_bits} + least(first_hidden, second_hidden), 0)")


def _filter_cooccurring_profiles(
    index: BasketIndex, profiles: MeasuredFrame, threshold: Threshold
) -> DataFrame:
    """Return the profiles of item pairs that co-occur in a wide basket after prefix filtering."""
    keys, min_support = index.keys, threshold.column
    frequent_items = profiles.where(col("degree") >= min_support)
    is_hot_key = col("degree") > MAX_SORTED_DEGREE
    salt = when(is_hot_key, F.hash(*keys))
    width_window = Window.partitionBy(*threshold.by, "code", salt).orderBy(
        desc("width"), *keys
    )
    prefixes = checkpoint(
        join_with_key_counts(
            index.wide.frame, frequent_items, [*threshold.by, "code"], "degree"
        )
        .withColumn("place", row_number().over(width_window))
        .where(is_hot_key | (col("place") >= min_support))
    )
    basket_sizes = measure(prefixes.groupBy(*keys).agg(expr("count(1) AS width")))
    prefixes = join_with_key_counts(prefixes.drop("width"), basket_sizes, keys, "width")
    left = prefixes.selectExpr(*keys, "width", *_profile_exprs_for_side("first"))
    right = prefixes.selectExpr(*keys, "width", *_profile_exprs_for_side("second"))
    return join_in_slices(left, right, keys, "width").where("first < second")
