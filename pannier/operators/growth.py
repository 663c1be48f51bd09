"""Mine all frequent itemsets from frequent pairs by pattern growth.

A *branch* is a frequent itemset (its ``prefix``) with its frequent extensions (its ``partners``):
the more frequent items that each keep it frequent. Every longer frequent itemset starting with the
prefix adds only these extensions. A basket containing the prefix can therefore be projected to its
*tail*, the extensions it contains, and duplicate tails are merged into one row before any shuffle.

A branch whose tails are guaranteed to fit in one row is mined within that row, to any depth. All
other branches are split by another distributed step, which counts the pairs in their tails. The
number of steps thus depends on the data size, not on the length of the longest itemset.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, concat, expr, lead, row_number

from pannier.functions.itemsets import select_members_by_mask
from pannier.operators.index import BasketIndex
from pannier.operators.pairs import count_pairs, explode_stripes
from pannier.runtime import (
    MeasuredFrame,
    join_salted,
    measure,
    split_by_bloom_filter,
    spread,
    union_all,
    checkpoint_to_parquet,
)

# A branch is small if its extension count times its possible distinct tails is within this limit.
SMALL_BRANCH_CELLS = 500_000
# Maximum extensions in a small branch, which bounds the itemsets that one task has to enumerate.
SMALL_BRANCH_PARTNERS = 24
# A row yields at most 2**PARTNERS_PER_FOLD itemsets per fold, regardless of branch size.
PARTNERS_PER_FOLD = 8
# Maximum number of a branch's extensions stored in one row.
PARTNERS_PER_ROW = 16_384

PairFilter = Callable[[DataFrame], DataFrame]

# Within a branch, a set of extensions is encoded as a bigint bitmask.
_TAILS_AS_MASKS = """
    transform(tails, tail -> named_struct(
        'mask', aggregate(
            tail.members, 0L,
            (mask, code) -> mask | shiftleft(1L, int(array_position(partner_codes, code)) - 1)),
        'support', tail.support)) AS tails
"""

# Try each extension in a batch on every itemset found so far. Each keeps the tails containing it.
_FOLD = """
    inline(aggregate(
        filter(sequence(size(partners) - {far}, size(partners) - {near}), bit -> bit >= 0),
        array(struct(chosen, support, tails)),
        (sets, bit) -> concat(sets, filter(
            transform(
                transform(filter(sets, s -> bit_count(s.chosen) < {room}), s -> named_struct(
                    'chosen', s.chosen | shiftleft(1L, bit),
                    'tails', filter(s.tails, tail -> bit_get(tail.mask, bit) = 1))),
                s -> named_struct(
                    'chosen', s.chosen,
                    'support', aggregate(s.tails, 0L, (total, tail) -> total + tail.support),
                    'tails', s.tails)),
            s -> s.support >= threshold))))
"""


@dataclass(frozen=True)
class GrowthStep:
    """The result of one distributed pattern-growth step.

    Attributes:
        size: The size of the itemsets counted in this step.
        itemsets: Those itemsets, with the group keys, dictionary ``entries`` and ``support``.
        small_branches: One row per branch that needs no further splitting: the group keys,
            ``prefix``, ``partners``, ``partner_codes``, ``supports``, ``threshold`` and ``tails``.
            ``None`` if there is no such branch.
        most_partners: The maximum number of extensions in any small branch.
    """

    size: int
    itemsets: DataFrame
    small_branches: DataFrame | None = None
    most_partners: int = 0


def grow_itemsets(
    index: BasketIndex,
    pairs: DataFrame,
    by: Sequence[str] = (),
    max_size: int | None = None,
    keep: PairFilter | None = None,
) -> DataFrame:
    """Return all frequent itemsets of two or more items, in the ``decode_itemsets`` schema.

    ``pairs`` comes from ``frequent_pairs``. ``keep`` may filter out ``first``, ``second`` pairs
    that occur in no itemset of interest. This prunes the search, but does not remove every
    itemset containing such a pair.
    """
    results = []
    for step in split_branches(index, pairs, by, max_size, keep):
        results.append(step.itemsets)
        if step.small_branches is not None:
            results.append(_finish(step, by, max_size))
    return decode_itemsets(union_all(results), by)


def decode_itemsets(itemsets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Convert dictionary ``entries`` arrays to ``itemset``, ``k``, ``codes`` and ``support``."""
    return itemsets.selectExpr(
        *by,
        "sort_array(entries.item) AS itemset",
        "size(entries) AS k",
        "entries.code AS codes",
        "support",
    )


def split_branches(
    index: BasketIndex,
    pairs: DataFrame,
    by: Sequence[str] = (),
    max_size: int | None = None,
    keep: PairFilter | None = None,
    max_partners: int = SMALL_BRANCH_PARTNERS,
) -> Iterator[GrowthStep]:
    """Split branches until all are small, with at most ``max_partners`` extensions each."""
    rows = index.packed.selectExpr(*by, "members", "1L AS support")
    parent_keys = list(by)
    pairs = pairs.selectExpr("*", "array() AS prefix")
    for size in count(2):
        pairs = index.items.describe(
            pairs if keep is None else keep(pairs), "first", "second"
        )
        if size == max_size:
            entries = "concat(prefix, array(first, second)) AS entries"
            yield GrowthStep(size, pairs.selectExpr(*by, entries, "support"))
            return

        branches = _build_branches(pairs, max_partners)
        most_partners = branches.metrics["most_partners"]
        n_large = branches.metrics["n_large"]
        expandable = branches.where("size(partners) > 1 OR NOT whole")
        tails = _project_tails(rows, expandable, parent_keys)
        if size == 2 and index.wide is not None:
            tails = tails.unionByName(_project_wide_tails(index, expandable, by))
        tails = _merge_duplicate_tails(tails)
        if n_large:
            tails = checkpoint_to_parquet(tails)

        small_branches = (
            _group_small_branch_tails(tails, expandable, by)
            if most_partners > 1
            else None
        )
        yield GrowthStep(
            size,
            _branches_to_itemsets(branches.frame, by),
            small_branches,
            most_partners,
        )
        if not n_large:
            return
        rows = tails.where("NOT small").selectExpr(
            "branch AS parent", "members", "support"
        )
        parent_keys = ["parent"]
        pairs = _frequent_pairs_in_tails(rows, expandable, by)


def _build_branches(pairs: DataFrame, max_partners: int) -> MeasuredFrame:
    """Group pairs into branches by all but their last item, using supports to flag small ones.

    A branch with more than ``PARTNERS_PER_ROW`` extensions spans several rows. ``opens`` is true
    only for the first of them, and ``whole`` is false for all.
    """
    keys = [
        name
        for name in pairs.columns
        if name not in ("prefix", "first", "second", "support")
    ]
    # Sorting is faster when the leading column has few ties, so put the code before the group keys.
    pairs = pairs.withColumn("code", col("first.code"))
    branch_window = Window.partitionBy("code", *keys, "prefix").orderBy("second.code")
    # A branch's rows are contiguous, so the generated ID minus the row offset is constant for it.
    ranked = pairs.select(
        "*",
        (row_number().over(branch_window) - 1).alias("place"),
        lead("support").over(branch_window).isNull().alias("complete"),
    ).selectExpr("*", "monotonically_increasing_id() - place AS branch")
    # Only tails with two or more extensions are kept, so there are at most cells / 2 of them.
    max_tails = "least(pow(2, size(found)), cells / 2)"
    fits_in_row = f"size(found) <= {max_partners} AND size(found) * {max_tails} <= {SMALL_BRANCH_CELLS}"
    chunk_index = expr(f"place div {PARTNERS_PER_ROW} AS position")
    branches = (
        ranked.groupBy("branch", chunk_index, "code", *keys, "prefix", "first")
        .agg(
            expr("sort_array(collect_list(struct(second, support))) AS found"),
            expr("sum(support) AS cells"),
            expr("position = 0 AND any(complete) AS whole"),
        )
        .selectExpr(
            *keys,
            "branch",
            "concat(prefix, array(first)) AS prefix",
            "first.code AS first",
            "found.second AS partners",
            "found.second.code AS partner_codes",
            "found.support AS supports",
            "cells AS n_rows",
            "position = 0 AS opens",
            "whole",
            f"whole AND (size(found) = 1 OR ({fits_in_row})) AS small",
        )
    )
    return measure(
        branches,
        n_large=expr("count_if(NOT small)"),
        most_partners=expr("coalesce(max(if(small, size(partners), 0)), 0)"),
    )


def _branches_to_itemsets(branches: DataFrame, by: Sequence[str]) -> DataFrame:
    extensions_expr = "inline(arrays_zip(partners, supports)) AS (partner, support)"
    return branches.selectExpr(*by, "prefix", extensions_expr).selectExpr(
        *by, "concat(prefix, array(partner)) AS entries", "support"
    )


def _project_tails(
    rows: DataFrame, branches: MeasuredFrame, parent: Sequence[str]
) -> DataFrame:
    """Project each row to its tail in every branch whose prefix ends in one of the row's items.

    For branches spanning several rows, the tail also keeps non-extension items until the next
    pair count.
    """
    # Explode a one-element array so that a later filter does not recompute the intersection.
    tail = "explode(array(if(whole, array_intersect(partner_codes, stripe), stripe))) AS members"
    stripes = explode_stripes(rows, shortest=2)
    if not branches.fits_broadcast:
        stripes, _ = split_by_bloom_filter(
            stripes, branches.frame.select("first", *parent)
        )
    joined = join_salted(stripes, branches.where("opens"), ["first", *parent], "stripe")
    return joined.selectExpr("branch", "small", tail, "support")


def _project_wide_tails(
    index: BasketIndex, branches: MeasuredFrame, by: Sequence[str]
) -> DataFrame:
    """Build the tails of wide baskets by looking up each extension among their items."""
    keys = index.keys
    members = index.wide.frame.selectExpr(*keys, "code AS first")
    joined = join_salted(members, branches, ["first", *by], keys)
    candidates = joined.selectExpr(
        *keys, "branch", "small", "explode(partner_codes) AS code"
    )
    return (
        index.held_by_wide(candidates)
        .groupBy(*keys, "branch", "small")
        .agg(expr("sort_array(collect_list(code)) AS members"))
        .selectExpr("branch", "small", "members", "1L AS support")
    )


def _merge_duplicate_tails(tails: DataFrame) -> DataFrame:
    return (
        tails.where("size(members) > 1")
        .groupBy("branch", "small", "members")
        .agg(expr("sum(support) AS support"))
    )


def _frequent_pairs_in_tails(
    rows: DataFrame, branches: MeasuredFrame, by: Sequence[str]
) -> DataFrame:
    """Return the extension pairs that are frequent together with a large branch's prefix."""
    large_branches = branches.where("opens AND NOT small")
    parents = large_branches.select("branch AS parent", *by, "prefix", "threshold")
    counts = count_pairs(rows, ["parent"])
    return counts.join(parents.for_join(), "parent").where("support >= threshold")


def _group_small_branch_tails(
    tails: DataFrame, branches: MeasuredFrame, by: Sequence[str]
) -> DataFrame:
    return (
        spread(tails.where("small"), "branch")
        .groupBy("branch")
        .agg(expr("collect_list(struct(members, support)) AS tails"))
        .join(branches.as_peer().for_join(), "branch")
        .select(
            *by, "prefix", "partners", "partner_codes", "supports", "threshold", "tails"
        )
    )


def _finish(step: GrowthStep, by: Sequence[str], max_size: int | None) -> DataFrame:
    """Enumerate the frequent itemsets that extend a small branch's prefix by two or more items."""
    max_depth = SMALL_BRANCH_PARTNERS if max_size is None else max_size - step.size + 1
    branch_cols = [*by, "prefix", "partners", "threshold"]
    itemsets = step.small_branches.selectExpr(
        *branch_cols, "0L AS chosen", "0L AS support", _TAILS_AS_MASKS
    )
    # Offsets count from the end, so a branch with few extensions stays one row until the last fold.
    for offset in reversed(range(0, step.most_partners, PARTNERS_PER_FOLD)):
        fold_expr = _FOLD.format(
            far=offset + PARTNERS_PER_FOLD, near=offset + 1, room=max_depth
        )
        itemsets = itemsets.selectExpr(*branch_cols, fold_expr)
    entries = concat("prefix", select_members_by_mask("partners", "chosen")).alias(
        "entries"
    )
    return itemsets.where("bit_count(chosen) > 1").select(*by, entries, "support")
