"""Dictionary-encoded basket index for mining and support counting."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pannier.operators.baskets import Baskets
from pannier.operators.dictionary import ItemDictionary
from pannier.runtime import (
    MeasuredFrame,
    checkpoint,
    join_with_key_counts,
    measure,
    measure_with_subset,
)

# Baskets above this size are wide: they are not collected into one row or expanded into all pairs.
WIDE_BASKET = 128
# Wide baskets are not worth handling separately if their total pair count is within this limit.
AFFORDABLE_PAIRS = 2_000_000
# Above this mean number of wide baskets per item, wide baskets are common and filtering them prunes
# little. Only baskets with more than ALWAYS_WIDE_BASKET items are then handled separately.
CROWDED_DEGREE = 8
ALWAYS_WIDE_BASKET = 2048


@dataclass(frozen=True)
class BasketIndex:
    """Checkpointed baskets of item codes, split by width.

    Attributes:
        keys: The columns that identify a basket.
        items: The item dictionary. Items not in it have been removed from the baskets.
        packed: One row per regular basket: the keys and its ``members``, rarest first.
        wide: One row per item of a wide basket: the keys, ``width`` and ``code``. Even a basket
            containing a third of the data is distributed across the cluster like any other rows.
            ``None`` if there are no wide baskets.
    """

    keys: list[str]
    items: ItemDictionary
    packed: DataFrame
    wide: MeasuredFrame | None

    def entries(self) -> DataFrame:
        """Return one row per basket and ``code``, including wide baskets."""
        rows = self.packed.selectExpr(*self.keys, "explode(members) AS code")
        return (
            rows
            if self.wide is None
            else rows.unionByName(self.wide.frame.drop("width"))
        )

    def wide_members(self, name: str = "code") -> MeasuredFrame:
        """Return the keys and item codes of wide baskets, with the code aliased to ``name``."""
        return self.wide.select(*self.keys, f"code AS {name}")

    def held_by_wide(self, rows: DataFrame, name: str = "code") -> DataFrame:
        """Semi-join ``rows`` to wide baskets on the basket keys and the code column ``name``."""
        return self.items.join(
            rows, self.wide_members(name), [name, *self.keys], "left_semi"
        )

    def lists(self) -> DataFrame:
        """Return one row per basket with its ``members``, including wide baskets.

        Intended for an index of items with relative support of at least ``1 / n``. There are at
        most ``n`` times the mean basket size of those items, which bounds row size at any scale.
        """
        if self.wide is None:
            return self.packed
        return self.packed.unionByName(_group_codes(self.wide.frame, self.keys))


def index_baskets(
    baskets: Baskets,
    min_support: int = 1,
    only: DataFrame | None = None,
    repeatable: bool = False,
) -> BasketIndex:
    """Index the items in at least ``min_support`` baskets, restricted to ``only.item`` if given.

    Items of similar frequency are encoded in arbitrary order, which does not affect exact results.
    With ``repeatable``, they are sorted so that the order is deterministic across runs.
    """
    keys = baskets.keys
    entries = _entries_with_width(baskets)
    items = ItemDictionary.build(entries, min_support, only, repeatable)
    # A small dictionary bounds the width of every basket.
    if items.is_small and baskets.are_lists:
        packed = baskets.frame.withColumn("members", items.codes_of("members"))
        return BasketIndex(keys, items, checkpoint(packed), None)

    encoded = items.encode_entries(entries)
    if items.is_small or not items.mean_wide_degree:
        return BasketIndex(keys, items, checkpoint(_group_codes(encoded, keys)), None)

    if items.mean_wide_degree > CROWDED_DEGREE:
        encoded = encoded.withColumn(
            "width", expr(f"if(width > {ALWAYS_WIDE_BASKET}, width, NULL)")
        )
    # Give each item of a wide basket its own group, so one shuffle handles both basket types.
    with_split_key = encoded.selectExpr("*", "if(width IS NULL, NULL, code) AS apart")
    grouped = _group_codes(with_split_key, [*keys, "width", "apart"]).withColumnRenamed(
        "apart", "code"
    )
    stored, wide = measure_with_subset(grouped, "width IS NOT NULL")
    packed = stored.frame.where("width IS NULL").select(*keys, "members")
    wide = wide.select(*keys, "width", "code")
    return BasketIndex(keys, items, packed, wide if wide.rows else None)


def _group_codes(encoded: DataFrame, keys: list[str]) -> DataFrame:
    """Collect each group's codes into a sorted ``members`` array.

    Groups are bounded in size and scattered across partitions, so partial aggregation before the
    shuffle would add a sort with no benefit.
    """
    members = expr("sort_array(collect_list(code)) AS members")
    return encoded.repartition(*keys).groupBy(*keys).agg(members)


def _entries_with_width(baskets: Baskets) -> DataFrame:
    """Return one row per basket and ``item``, with ``width`` set only for wide baskets."""
    if baskets.are_lists:
        width = f"if(size(members) > {WIDE_BASKET}, CAST(size(members) AS bigint), NULL) AS width"
        rows = baskets.frame.selectExpr("*", width)
        return rows.selectExpr(*baskets.keys, "width", "explode(members) AS item")
    widths = baskets.sizes().withColumnRenamed("n_members", "width")
    wide = measure(
        widths.where(f"width > {WIDE_BASKET}"),
        pairs=expr("coalesce(sum(pow(width, 2) / 2), 0)"),
    )
    if wide.metrics["pairs"] <= AFFORDABLE_PAIRS:
        return baskets.frame.selectExpr("*", "CAST(NULL AS bigint) AS width")
    return join_with_key_counts(baskets.frame, wide, baskets.keys, "width", "left")
