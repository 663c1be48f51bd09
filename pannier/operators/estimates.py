"""Cheap, deterministic estimates to check before running an expensive exact job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from pannier.functions.arithmetic import min_support_from_divisor
from pannier.functions.itemsets import has_members
from pannier.functions.keys import hash_to_uniform
from pannier.operators.baskets import Baskets
from pannier.operators.growth import SMALL_BRANCH_CELLS, split_branches
from pannier.operators.index import index_baskets
from pannier.operators.mining import mine
from pannier.operators.pairs import frequent_pairs
from pannier.operators.threshold import Threshold
from pannier.runtime import union_all

# A sketch has 2**SKETCH_BITS registers: at most 8 KB, with a standard error of about 1%.
SKETCH_BITS = 13
# Each branch gets one random walk per 16 candidate itemsets, up to this limit.
MAX_WALKS = 64

_LARGEST_COUNT = 2**63 - 1

# Walk from a branch's prefix to a maximal itemset, adding a random frequent extension at each step.
# The product of the branching factors, divided by depth!, estimates the itemset count at a depth.
_RANDOM_WALK_SQL = """
    aggregate(
        sequence(2, least(size(options), {room})),
        named_struct(
            'options', options, 'tails', tails, 'sets', double(size(options)), 'total', 0D),
        (at, depth) -> if(size(at.options) = 0, at, transform(
            transform(
                transform(
                    array(at.options[int(pmod(xxhash64(seed, walk, depth), size(at.options)))]),
                    pick -> named_struct(
                        'options', array_remove(at.options, pick),
                        'tails', filter(at.tails, tail -> array_contains(tail.members, pick)))),
                next -> named_struct(
                    'options', filter(next.options, code -> min_support <= aggregate(
                        next.tails, 0L,
                        (total, tail) -> total
                            + if(array_contains(tail.members, code), tail.support, 0))),
                    'tails', next.tails)),
            next -> named_struct(
                'options', next.options,
                'tails', next.tails,
                'sets', at.sets * size(next.options) / depth,
                'total', at.total + at.sets * size(next.options) / depth))[0]),
        at -> at.total)
"""


def sampled_itemsets(df: DataFrame, sample_size: int, divisor: int) -> DataFrame:
    """Mine about ``sample_size`` baskets for itemsets with ``est_share >= 1 / divisor``.

    ``df`` has the schema expected by ``Baskets.from_lists``. Baskets are sampled by key hash before
    any shuffle, so duplicate rows are sampled together and the full table is only scanned.
    """
    keys = [name for name in df.columns if name != "members"]
    df = df.where(has_members("members"))
    n_baskets = df.agg(approx_count_distinct(xxhash64(*keys))).first()[0]
    sample = Baskets.from_lists(
        df.where(hash_to_uniform(*keys) * n_baskets < sample_size)
    )
    itemsets = mine(sample, min_support_from_divisor(sample.count(), divisor))
    return itemsets.selectExpr(
        "itemset", "k", f"support / {sample.count()} AS est_share"
    )


def support_sketches(entries: DataFrame, id_col: str, by: Sequence[str]) -> DataFrame:
    """Build a bounded-size HyperLogLog ``sketch`` of the distinct ``id_col`` values per group."""
    # Hash the IDs first because the sketch ignores empty strings, which are valid IDs here.
    sketch = hll_sketch_agg(xxhash64(id_col), SKETCH_BITS)
    return entries.groupBy(*by).agg(sketch.alias("sketch"))


def estimate_support(sketches: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge each group's sketches and return the estimated distinct count as ``est_support``."""
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return sketches.groupBy(*by).agg(estimate.alias("est_support"))


def forecast_itemset_counts(
    baskets: Baskets, supports: Sequence[int], max_size: int | None = None
) -> DataFrame:
    """Estimate the number of frequent itemsets of up to ``max_size`` items per ``min_support``.

    Items and pairs are counted exactly. Every longer itemset belongs to the branch of its rarest
    item. All branches are evaluated, since one can contain half the itemsets of a dense group.
    Longer itemsets may be too numerous to enumerate, so they are estimated per branch by random
    walks (Knuth, 1975), at a cost independent of their count. The result is ``est_itemsets``.
    """
    min_threshold = Threshold(min(supports))
    supports_expr = (
        f"explode(array({', '.join(map(str, sorted(set(supports))))})) AS min_support"
    )
    index = index_baskets(baskets, min_threshold.lowest, repeatable=True)

    def flag_frequent(itemsets: DataFrame) -> DataFrame:
        return itemsets.selectExpr(supports_expr, "support").selectExpr(
            "min_support", "if(support >= min_support, 1D, 0D) AS sets"
        )

    zero_support = baskets.frame.sparkSession.range(1).selectExpr("0 AS support")
    counts = [flag_frequent(zero_support), flag_frequent(index.items.table.frame)]
    if max_size != 1:
        pairs = frequent_pairs(index, min_threshold)
        for step in split_branches(
            index, pairs, max_size=max_size, max_partners=SMALL_BRANCH_CELLS
        ):
            counts.append(flag_frequent(step.itemsets))
            if step.small_branches is not None:
                max_depth = (
                    step.most_partners if max_size is None else max_size - step.size + 1
                )
                counts.append(
                    _estimate_by_random_walk(
                        step.small_branches.selectExpr("*", supports_expr), max_depth
                    )
                )

    # Sum as decimals so that the result does not depend on row order.
    decimal_count = f"CAST(least(sets, {_LARGEST_COUNT}) AS decimal(28, 4))"
    totals = (
        union_all(counts)
        .groupBy("min_support")
        .agg(expr(f"sum({decimal_count}) AS sets"))
    )
    # One row per threshold. Sampling noise must not give a higher threshold a larger estimate.
    non_increasing = totals.withColumn(
        "sets", F.min("sets").over(Window.orderBy("min_support"))
    )
    estimate = f"bigint(least(sets + 0.5, {_LARGEST_COUNT})) AS est_itemsets"
    return non_increasing.selectExpr("min_support", estimate)


def _estimate_by_random_walk(branches: DataFrame, max_depth: int) -> DataFrame:
    """Estimate how many itemsets extend each branch's prefix by two to ``max_depth`` items."""
    candidates = (
        "filter(partner_codes, (code, at) -> supports[at] >= min_support) AS options"
    )
    n_walks = f"int(least(ceil(pow(2, size(options)) / 16), {MAX_WALKS})) AS n_walks"
    return (
        branches.selectExpr("*", candidates, "xxhash64(prefix.item) AS seed")
        .where("size(options) > 1")
        .selectExpr("*", n_walks)
        .selectExpr("*", "explode(sequence(1, n_walks)) AS walk")
        .selectExpr(
            "min_support",
            f"{_RANDOM_WALK_SQL.format(room=max_depth)} / n_walks AS sets",
        )
    )
