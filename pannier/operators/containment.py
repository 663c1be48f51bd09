"""Match itemsets to the baskets that contain them, using only equi-joins.

Each itemset uses its rarest item (the anchor) as the join key, so it is only compared with baskets
containing that item. Neither side has to be small: itemsets are broadcast only if their measured
size allows it. Otherwise, skewed anchors are salted to spread their baskets across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, least

from pannier.functions.arithmetic import require_positive_int
from pannier.functions.itemsets import contains_all
from pannier.operators.baskets import Baskets
from pannier.operators.dictionary import support_upper_bound, wide_degree
from pannier.operators.index import BasketIndex, index_baskets
from pannier.operators.pairs import explode_stripes
from pannier.operators.sets import distinct_itemsets, distinct_items
from pannier.runtime import (
    MeasuredFrame,
    checkpoint,
    checkpoint_with,
    join_salted,
    measure,
    split_by_bloom_filter,
)


def containment_join(baskets: Baskets, itemsets: DataFrame) -> DataFrame:
    """Return one row per distinct ``itemset`` and basket containing it, with the basket keys."""
    itemsets = checkpoint(distinct_itemsets(itemsets))
    index = index_baskets(baskets, only=distinct_items(itemsets))
    return match_codes(index, measure(index.items.encode(itemsets))).drop("codes")


def itemset_support(
    baskets: Baskets,
    itemsets: DataFrame,
    *,
    tidy: bool = False,
    index: BasketIndex | None = None,
) -> DataFrame:
    """Return each distinct ``itemset`` with its size ``k`` and exact ``support``, which may be 0.

    With ``tidy``, the input must already be distinct, canonical itemsets with a ``k`` column, and
    extra columns are preserved. An existing ``index`` of these baskets is reused if it covers
    every item in the itemsets; otherwise a new one is built.
    """
    itemsets = itemsets if tidy else distinct_itemsets(itemsets)
    with_ids = itemsets.selectExpr("*", "monotonically_increasing_id() AS set_no")
    with_ids, metrics = checkpoint_with(with_ids, n_sets=count("*"))
    encoded = None if index is None else _encode_numbered_itemsets(index, with_ids)
    if encoded is None or encoded.rows < metrics["n_sets"]:
        index = index_baskets(baskets, only=distinct_items(with_ids))
        encoded = _encode_numbered_itemsets(index, with_ids)
    multi_item_sets = encoded.where("size(codes) > 1").select("set_no", "codes")
    counts = match_codes(index, multi_item_sets, shortest=2).groupBy("set_no").count()
    singletons = encoded.frame.where("size(codes) = 1").selectExpr(
        "set_no", "rarest AS count"
    )
    # The counts have fewer, narrower rows than the encoded itemsets, whose size is an upper bound.
    counts = replace(encoded, frame=counts.unionByName(singletons))
    return with_ids.join(counts.as_peer().for_join(), "set_no", "left").selectExpr(
        *itemsets.columns, "coalesce(count, 0) AS support"
    )


def support_by_group(
    baskets: Baskets, itemsets: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count the ``support`` of distinct canonical itemsets in each basket group they occur in."""
    index = index_baskets(baskets, only=distinct_items(itemsets))
    return count_codes(index, index.items.encode(itemsets), by).drop("codes")


def filter_support(counts: DataFrame, min_support: int) -> DataFrame:
    """Return the rows whose ``support`` is at least ``min_support``."""
    return counts.where(
        f"support >= {require_positive_int('min_support', min_support)}"
    )


def fill_zero_support(counts: DataFrame, expected: DataFrame) -> DataFrame:
    """Add each row of ``expected`` that is missing from ``counts``, with a ``support`` of 0."""
    combined = counts.unionByName(expected.selectExpr("*", "0L AS support"))
    return combined.groupBy(*expected.columns).agg(expr("sum(support) AS support"))


def count_codes(
    index: BasketIndex, itemsets: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count the ``support`` of each encoded itemset in every basket group it occurs in."""
    with_ids = measure(
        itemsets.selectExpr("*", "monotonically_increasing_id() AS set_no")
    )
    # Without grouping, single-item supports are already available in the dictionary.
    min_size = 1 if by else 2
    to_count = with_ids.where(f"size(codes) >= {min_size}").select("set_no", "codes")
    counts = match_codes(index, to_count, min_size).groupBy(*by, "set_no").count()
    with_support = counts.join(with_ids.for_join(), "set_no").selectExpr(
        *by, *itemsets.columns, "count AS support"
    )
    if by:
        return with_support
    items = index.items.table.select("code", "support").for_join()
    singletons = with_ids.frame.where("size(codes) = 1").join(
        items, expr("code = codes[0]")
    )
    return with_support.unionByName(singletons.drop("set_no", "code"))


def match_codes(
    index: BasketIndex, itemsets: MeasuredFrame, shortest: int = 1
) -> DataFrame:
    """Join distinct itemsets with sorted ``codes`` to the keys of the baskets containing them.

    ``shortest`` is a minimum itemset size guaranteed by the caller. It rules out a basket's most
    frequent items as anchors, which keeps the hottest keys out of the join. Any basket key
    columns present in ``itemsets`` are used as additional join keys.
    """
    keys = index.keys
    join_keys = ["first", *(key for key in keys if key in itemsets.frame.columns)]
    columns = [name for name in itemsets.frame.columns if name not in keys]
    anchored = itemsets.select("*", "codes[0] AS first")
    fanout = (
        None
        if itemsets.fits_broadcast
        else _estimate_anchor_fanout(anchored.frame, join_keys)
    )
    stripes = explode_stripes(index.packed, shortest - 1)
    if not itemsets.fits_broadcast:
        stripes, _ = split_by_bloom_filter(stripes, fanout.frame.select(*join_keys))
    matches = (
        join_salted(stripes, anchored, join_keys, keys, counts=fanout)
        .where(contains_all("stripe", "codes", skip=1))
        .select(*columns, *keys)
    )
    if index.wide is None:
        return matches
    wide_members = index.wide.frame.selectExpr(*keys, "code AS first")
    # Codes show which items are absent from all wide baskets. This is most likely for the rarest.
    in_wide = least(wide_degree("first"), wide_degree("get(codes, 1)")) > 0
    candidates = join_salted(
        wide_members, anchored.where(in_wide), join_keys, keys, counts=fanout
    )
    wide_matches = (
        index.held_by_wide(
            candidates.selectExpr(*columns, *keys, "explode(codes) AS code")
        )
        .groupBy(*columns, *keys)
        .agg(expr("count(1) = size(codes) AS complete"))
    )
    return matches.unionByName(wide_matches.where("complete").drop("complete"))


def _encode_numbered_itemsets(index: BasketIndex, itemsets: DataFrame) -> MeasuredFrame:
    """Return ``codes`` and the lowest item support (``rarest``) per fully encoded ``set_no``."""
    members = itemsets.selectExpr("set_no", "k", "explode(itemset) AS item")
    return measure(
        index.items.join(members, index.items.table, ["item"], key="item")
        .repartition("set_no")
        .groupBy("set_no", "k")
        .agg(
            expr("sort_array(collect_list(code)) AS codes"),
            expr("min(support) AS rarest"),
        )
        .where("size(codes) = k")
        .drop("k")
    )


def _estimate_anchor_fanout(
    anchored: DataFrame, join_keys: Sequence[str]
) -> MeasuredFrame:
    """Estimate the join fan-out per anchor (itemsets times baskets), which AQE cannot detect."""
    fanout = count("*") * support_upper_bound("first")
    return measure(anchored.groupBy(*join_keys).agg(fanout.alias("n_rows")))
