"""High-utility itemset mining: select itemsets by total item value rather than support."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pannier.functions.arithmetic import min_support_from_divisor
from pannier.runtime import checkpoint, checkpoint_with, measure, union_all

# Recomputing a few broadcast joins for the next level is cheaper than checkpointing their output.
LEVELS_PER_CHECKPOINT = 3

# For each position in a basket, the total value of all subsequent items.
_REMAINING_VALUE_SQL = """
    transform(lines, (line, position) -> aggregate(
        slice(lines, position + 2, size(lines)), 0L, (total, later) -> total + later.value))
"""


def high_value_itemsets(line_items: DataFrame, divisor: int) -> DataFrame:
    """Return itemsets whose value is at least ``1 / divisor`` of the total value.

    An itemset's value is the sum of its item values over all baskets containing the whole itemset.
    ``line_items`` has basket keys, an ``item`` and a positive integer ``value``. Each basket's
    distinct items are collected into one row, so items should have low cardinality (e.g. brands).
    The output columns are ``itemset``, ``k``, ``support`` and ``value``.

    Value is not anti-monotone: an itemset can be worth more than its subsets. The search is
    therefore pruned on an upper bound for all extensions: the itemset's value plus the value of
    all subsequent items in its baskets (Liu and Qu, 2012).
    """
    basket_keys = [name for name in line_items.columns if name not in ("item", "value")]
    baskets, metrics = checkpoint_with(
        line_items.groupBy(*basket_keys, "item")
        .agg(expr("sum(value) AS value"))
        .groupBy(*basket_keys)
        .agg(expr("sort_array(collect_list(struct(item, value))) AS lines"))
        .selectExpr(
            "lines.item AS items",
            "lines.value AS values",
            f"{_REMAINING_VALUE_SQL} AS remaining",
        ),
        total=expr("coalesce(sum(values[0] + remaining[0]), 0)"),
    )
    min_value = min_support_from_divisor(metrics["total"], divisor)

    occurrences = baskets.selectExpr(
        "*",
        "CAST(array() AS array<string>) AS itemset",
        "0L AS value",
        "-1 AS position",
    )
    levels = []
    while True:
        occurrences = _extend_itemsets(occurrences)
        level = measure(
            occurrences.groupBy("itemset")
            .agg(
                expr("count(1) AS support"),
                expr("sum(value) AS value"),
                expr("sum(remaining[position]) AS remaining"),
            )
            .where(f"value + remaining >= {min_value}")
        )
        levels.append(level.frame)
        if not level.rows:
            itemsets = union_all(levels).where(f"value >= {min_value}")
            return itemsets.selectExpr(
                "itemset", "size(itemset) AS k", "support", "value"
            )
        occurrences = occurrences.join(level.for_join(), "itemset", "left_semi")
        if not level.fits_broadcast or len(levels) % LEVELS_PER_CHECKPOINT == 0:
            occurrences = checkpoint(occurrences)


def _extend_itemsets(occurrences: DataFrame) -> DataFrame:
    """Extend each itemset occurrence by one item, emitting a row per subsequent basket item."""
    return (
        occurrences.where("position + 1 < size(items)")
        .selectExpr("*", "explode(sequence(position + 1, size(items) - 1)) AS next")
        .selectExpr(
            "items",
            "values",
            "remaining",
            "concat(itemset, array(items[next])) AS itemset",
            "value + values[next] AS value",
            "next AS position",
        )
    )
