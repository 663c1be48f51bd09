"""Column expressions for itemsets, represented as sorted arrays without nulls or duplicates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_max,
    col,
    concat,
    expr,
    lit,
    sort_array,
)

# Itemset delimiters in the text report, e.g. ('a', 'b').
ENTRY_OPEN = "('"
ENTRY_SEPARATOR = "', '"
ENTRY_CLOSE = "')"

# Number of items a containment check looks up individually before building a hash set.
_DIRECT_LOOKUPS = 4


def distinct_members(items: Column | str) -> Column:
    """Return an array's distinct non-null elements as strings, in order of first appearance."""
    items = col(items) if isinstance(items, str) else items
    return array_except(
        items.cast("array<string>"), expr("array(CAST(NULL AS string))")
    )


def to_canonical_itemset(items: Column | str) -> Column:
    """Normalize an array to an itemset. Items sort lexicographically, so '11' precedes '2'."""
    return sort_array(distinct_members(items))


def has_members(items: Column | str) -> Column:
    """Check whether an array contains at least one non-null element."""
    return array_max(items).isNotNull()


def render_itemset(itemset: Column | str) -> Column:
    """Format an itemset for the report as ``('a', 'b')`` or ``('a')``, without escaping."""
    return concat(
        lit(ENTRY_OPEN), array_join(itemset, ENTRY_SEPARATOR), lit(ENTRY_CLOSE)
    )


def contains_all(basket: str, itemset: str, skip: int = 0) -> Column:
    """Check whether the array ``basket`` contains all of ``itemset`` after its first ``skip`` items.

    Most checks fail on one of the first few items, so those are looked up without allocating.
    """
    direct_end = skip + _DIRECT_LOOKUPS
    predicates = [
        f"(size({itemset}) <= {i} OR array_contains({basket}, get({itemset}, {i})))"
        for i in range(skip, direct_end)
    ]
    missing = (
        f"array_except(slice({itemset}, {direct_end + 1}, size({itemset})), {basket})"
    )
    return expr(
        " AND ".join(
            [*predicates, f"(size({itemset}) <= {direct_end} OR size({missing}) = 0)"]
        )
    )


def immediate_subsets(itemset: str) -> Column:
    """Return an array of all subsets of ``itemset`` with exactly one item removed."""
    return expr(f"transform({itemset}, _member -> array_remove({itemset}, _member))")


def select_members_by_mask(itemset: str, mask: str) -> Column:
    """Select the items of ``itemset`` whose positions are set in the bitmask ``mask``."""
    return expr(f"filter({itemset}, (_member, _bit) -> bit_get({mask}, _bit) = 1)")
