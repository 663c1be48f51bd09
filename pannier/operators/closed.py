"""Mine closed and maximal frequent itemsets without enumerating all frequent itemsets.

An itemset is closed if adding any item lowers its support. Items that preserve the support are
added at once, so sixty items that always co-occur take one step instead of 2^60 itemsets. Each
closed itemset is generated exactly once, by prefix-preserving closure extension (Uno, Kiyomi and
Arimura, 2004): an itemset is extended only by items ordered after its last extension item, and is
pruned if its closure then adds an earlier one.

A *node* is such an extension, its *partners* are the other items that keep it frequent, and its
*links* record which basket contains which partner. All three are tables of narrow rows, so neither
a large basket nor a popular item's baskets are ever collected into a single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, count_if, expr, sort_array

from pannier.operators.baskets import Baskets
from pannier.operators.containment import match_codes
from pannier.operators.index import BasketIndex, index_baskets
from pannier.operators.pairs import frequent_pairs
from pannier.operators.threshold import Threshold
from pannier.runtime import (
    MeasuredFrame,
    join_with_key_counts,
    measure,
    row_count,
    union_all,
    workspace,
)


def closed_itemsets(baskets: Baskets, min_support: int) -> DataFrame:
    """Mine frequent itemsets with no superset of equal support: ``itemset``, ``k``, ``support``."""
    index = index_baskets(baskets, min_support)
    return index.items.decode(_mine_closed_codes(index, min_support).drop("maximal"))


def maximal_itemsets(baskets: Baskets, min_support: int) -> DataFrame:
    """Mine frequent itemsets with no frequent superset: ``itemset``, ``k`` and ``support``."""
    index = index_baskets(baskets, min_support)
    return index.items.decode(
        _mine_closed_codes(index, min_support).where("maximal").drop("maximal")
    )


def complete_groups(baskets: Baskets, min_support: int) -> DataFrame:
    """Mine closed frequent itemsets of two or more items, with their ``baskets`` as sorted keys.

    Each result is a maximal biclique: neither list can grow without the other shrinking. The
    baskets must have a single key column.
    """
    (key,) = baskets.keys
    index = index_baskets(baskets, min_support)
    closed = (
        _mine_closed_codes(index, min_support).where("size(codes) > 1").drop("maximal")
    )
    matches = match_codes(index, measure(index.items.spell_out(closed)), shortest=2)
    return matches.groupBy("itemset", "k", "support").agg(
        sort_array(collect_list(key)).alias("baskets")
    )


def _mine_closed_codes(index: BasketIndex, min_support: int) -> DataFrame:
    """Mine all closed frequent itemsets as sorted ``codes``, ``support`` and a ``maximal`` flag."""
    pairs = frequent_pairs(index, Threshold(min_support))
    pairs = measure(pairs.selectExpr("array(first, second) AS codes", "support"))
    both_directions = "stack(2, codes[0], codes[1], codes[1], codes[0]) AS (node, code)"
    items = index.items.table
    nodes = items.select(
        "code AS node", "array(code) AS codes", "code AS last", "support"
    )
    partners = pairs.frame.selectExpr(both_directions, "support AS n_rows")
    links = match_codes(index, pairs.select("codes"), shortest=2).selectExpr(
        f"struct({', '.join(index.keys)}) AS basket", both_directions
    )
    results = []
    with workspace(links.sparkSession) as scratch:
        while True:
            closed = measure(
                _compute_closure(nodes, partners), growing=count_if("growing")
            )
            results.append(closed.frame.select("codes", "support", "maximal"))
            if not closed.metrics["growing"]:
                return union_all(results).withColumn("codes", sort_array("codes"))
            extensions = scratch.store(
                _find_extensions(closed.where("growing"), partners)
            )
            nodes = extensions.where("child IS NOT NULL").select(
                "child AS node", "codes", "code AS last", "n_rows AS support"
            )
            active_partners = extensions.select("node", "code", "n_rows", "child")
            active_links = join_with_key_counts(
                links, active_partners, ["node", "code"], "n_rows"
            ).drop("n_rows")
            links = _build_child_links(scratch.store(active_links).frame)
            counts = links.groupBy("node", "code").agg(row_count())
            partners = scratch.store(counts.where(f"n_rows >= {min_support}")).frame


def _compute_closure(nodes: MeasuredFrame, partners: DataFrame) -> DataFrame:
    """Add the partners found in all of a node's baskets; prune it if any precedes ``last``."""
    summaries = (
        partners.join(nodes.select("node", "last", "support").for_join(), "node")
        .groupBy("node")
        .agg(
            expr("collect_list(if(n_rows = support, code, NULL)) AS implied"),
            expr("every(n_rows = support) AS maximal"),
            expr("any(n_rows < support AND code > last) AS growing"),
        )
    )
    return (
        nodes.frame.join(summaries.hint("merge"), "node", "left")
        .where("coalesce(array_min(implied) > last, true)")
        .withColumn("codes", expr("concat(codes, coalesce(implied, array()))"))
        .fillna({"maximal": True, "growing": False})
        .drop("implied")
    )


def _find_extensions(closed: MeasuredFrame, partners: DataFrame) -> DataFrame:
    """Return partners outside each closure. Those after ``last`` get a ``child`` and ``codes``."""
    return (
        partners.join(closed.for_join(), "node")
        .where("n_rows < support")
        .selectExpr(
            "node",
            "code",
            "n_rows",
            "if(code > last, monotonically_increasing_id(), NULL) AS child",
            "if(code > last, array_append(codes, code), NULL) AS codes",
        )
    )


def _build_child_links(links: DataFrame) -> DataFrame:
    """Give each child its parent's other links in the baskets that contain its extension item."""
    extension_links = links.where("child IS NOT NULL").withColumnRenamed("code", "last")
    inherited = extension_links.join(
        links.drop("child").hint("merge"), ["node", "basket"]
    )
    return inherited.where("code != last").selectExpr("basket", "child AS node", "code")
