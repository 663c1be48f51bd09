"""Itemset transformations: canonicalization, ordering, grouping by size and subset enumeration."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, explode, expr

from pannier.functions.arithmetic import require_positive_int
from pannier.functions.itemsets import to_canonical_itemset, has_members, render_itemset
from pannier.operators.ranking import number_rows
from pannier.runtime import join_with_key_counts, measure, spread


def canonical_itemsets(df: DataFrame, column: str = "itemset") -> DataFrame:
    """Normalize an array column into ``itemset`` and ``k``, dropping rows with no items."""
    other_cols = [name for name in df.columns if name not in (column, "k")]
    normalized = df.where(has_members(column)).select(
        *other_cols, to_canonical_itemset(column).alias("itemset")
    )
    return normalized.selectExpr("*", "size(itemset) AS k")


def distinct_itemsets(df: DataFrame, column: str = "itemset") -> DataFrame:
    """Normalize and deduplicate an array column, returning ``itemset`` and ``k``."""
    return canonical_itemsets(df.select(column), column).distinct()


def with_min_key_per_itemset(itemsets: DataFrame, key: str) -> DataFrame:
    """Add ``first_<key>``, the smallest key among the rows with the same ``itemset``."""
    groups = itemsets.groupBy("itemset").agg(
        F.min(key).alias("_first"), expr("count(1) AS _n")
    )
    joined = join_with_key_counts(
        itemsets, measure(groups.where("_n > 1")), ["itemset"], "_n", "left"
    )
    return joined.select(
        *itemsets.columns, coalesce("_first", key).alias(f"first_{key}")
    )


def format_itemsets(itemsets: DataFrame) -> DataFrame:
    """Add ``entry``, the itemset formatted for the text report."""
    return itemsets.withColumn("entry", render_itemset("itemset"))


def order_itemsets(itemsets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add each itemset's rank in its group as ``place``, ordering by size, then lexicographically.

    Compares arrays rather than formatted strings, which sort differently when IDs contain spaces.
    """
    return number_rows(
        itemsets, [name for name in ("k", "itemset") if name not in by], by
    )


def group_by_size(itemsets: DataFrame, page_size: int | None = None) -> DataFrame:
    """Return one row per size ``k`` with ``n_itemsets`` and the sorted ``itemsets``.

    Each row must fit in one task's memory. For levels with millions of itemsets, set ``page_size``
    to paginate each level into rows of up to that many itemsets, with a 1-based ``page_no``.
    """
    keys = ["k"]
    if page_size is not None:
        page_no = expr(
            f"(place - 1) div {require_positive_int('page_size', page_size)} + 1"
        )
        itemsets = order_itemsets(itemsets, keys).withColumn("page_no", page_no)
        keys = ["k", "page_no"]
    return itemsets.groupBy(*keys).agg(
        expr("count(1) AS n_itemsets"),
        expr("sort_array(collect_list(itemset)) AS itemsets"),
    )


def flatten_levels(levels: DataFrame) -> DataFrame:
    """Explode ``itemsets`` into one row per ``itemset``, with actual size ``k`` and ``declared_k``."""
    exploded = levels.withColumnRenamed("k", "declared_k").withColumn(
        "itemset", explode("itemsets")
    )
    return canonical_itemsets(exploded.drop("itemsets"))


def distinct_items(
    df: DataFrame, column: str = "itemset", by: Sequence[str] = ()
) -> DataFrame:
    """Return each distinct ``item`` in an array column, per group."""
    return df.select(*by, explode(column).alias("item")).distinct()


def k_subsets(itemsets: DataFrame, k: int) -> DataFrame:
    """Explode each canonical ``itemset`` into all its subsets of size ``k``, one per row.

    Positions are exploded one at a time and streamed. Rows are repartitioned after the first
    explode, so the subsets of one large itemset are enumerated across many tasks.
    """
    require_positive_int("k", k)
    other_cols = [name for name in itemsets.columns if name not in ("itemset", "k")]
    df = itemsets.where(f"size(itemset) >= {k}").selectExpr(
        *other_cols, "itemset", "-1 AS _at0"
    )
    for i in range(1, k + 1):
        positions_expr = f"sequence(_at{i - 1} + 1, size(itemset) - {k - i + 1})"
        df = df.selectExpr("*", f"explode({positions_expr}) AS _at{i}")
        if i == 1 < k:
            df = spread(df, *other_cols, "itemset", "_at1")
    item_exprs = ", ".join(f"itemset[_at{i}]" for i in range(1, k + 1))
    return df.selectExpr(*other_cols, f"array({item_exprs}) AS itemset")


def compare_itemsets(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two results, returning itemsets that were added, removed or changed in ``support``.

    Returns ``itemset``, ``k``, ``old_support``, ``new_support`` and the ``outcome``: 'appeared',
    'vanished', 'rose' or 'fell'.
    """
    before = old.selectExpr("itemset", "k", "support AS old_support")
    after = new.selectExpr("itemset", "k", "support AS new_support")
    outcome_expr = """CASE
        WHEN old_support IS NULL THEN 'appeared' WHEN new_support IS NULL THEN 'vanished'
        WHEN new_support > old_support THEN 'rose' ELSE 'fell' END AS outcome"""
    joined = before.join(after, ["itemset", "k"], "full")
    return joined.where("old_support IS DISTINCT FROM new_support").selectExpr(
        "*", outcome_expr
    )


def fingerprint(itemsets: DataFrame) -> int:
    """Compute an order-independent hash of a collection of distinct itemsets."""
    return itemsets.agg(expr("coalesce(bit_xor(xxhash64(itemset)), 0)")).first()[0]
