"""Incrementally maintain basket and frequent-itemset tables as pairs are added or deleted.

Each change is a single idempotent commit to a ``TableStore``. Its cost scales with the affected
baskets rather than the size of the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from pannier.functions.arithmetic import require_positive_int
from pannier.operators.baskets import Baskets, group_members, orient_pairs
from pannier.operators.containment import count_codes, match_codes
from pannier.operators.index import index_baskets
from pannier.operators.mining import mine
from pannier.runtime import checkpoint, join_with_key_counts, join_skewed, measure
from pannier.sources.store import Table, TableStore


class BasketTable:
    """A table with one sorted array of businesses per user."""

    TABLES = {
        "baskets": Table("user_id string, members array<string>", key=("user_id",))
    }

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.store = TableStore(spark, folder, self.TABLES)

    def baskets(self) -> DataFrame:
        """Return the current baskets as ``user_id`` and ``members``."""
        return self.store.read("baskets")

    def rebuild(self, pairs: DataFrame) -> None:
        """Rebuild the table from ``pairs``, overwriting any existing data."""
        self.store.commit(replace={"baskets": group_members(orient_pairs(pairs))})

    def merge(self, pairs: DataFrame) -> DataFrame:
        """Merge a batch of pairs, upserting and returning only the baskets that change.

        Each returned row has ``members``, ``n_added`` and an ``outcome`` of 'inserted' or 'updated'.
        """
        incoming_df = checkpoint(group_members(orient_pairs(pairs)))
        existing_df = self.store.lookup("baskets", incoming_df.select("user_id"))
        changed_df = checkpoint(
            incoming_df.join(
                existing_df.toDF("user_id", "stored").hint("merge"), "user_id", "left"
            )
            .selectExpr(
                "user_id",
                "sort_array(array_union(members, coalesce(stored, array()))) AS members",
                "bigint(size(array_except(members, coalesce(stored, array())))) AS n_added",
                "if(stored IS NULL, 'inserted', 'updated') AS outcome",
            )
            .where("n_added > 0")
        )
        self.store.commit(upsert={"baskets": changed_df})
        return changed_df


class FrequentSetTable:
    """Incrementally maintained user baskets and their frequent itemsets of businesses.

    Baskets are stored as one row per item, so large baskets do not create oversized rows and
    deleting the last item removes the basket. ``visitors`` is an inverted index of the same rows,
    keyed by business.
    """

    TABLES = {
        "baskets": Table("user_id string, item string", key=("user_id", "item")),
        "visitors": Table("user_id string, item string", key=("item", "user_id")),
        "itemsets": Table(
            "itemset array<string>, k int, support bigint", key=("itemset",)
        ),
    }

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_support: int,
        max_size: int | None = None,
    ) -> None:
        self.min_support = require_positive_int("min_support", min_support)
        self.max_size = max_size
        self.store = TableStore(
            spark, folder, self.TABLES, min_support=min_support, max_size=max_size
        )

    def baskets(self) -> Baskets:
        """Return the current baskets."""
        return Baskets(self.store.read("baskets"))

    def itemsets(self) -> DataFrame:
        """Return the current frequent itemsets as ``itemset``, ``k`` and ``support``."""
        return self.store.read("itemsets")

    def rebuild(self, pairs: DataFrame, batch_id: int | None = None) -> None:
        """Rebuild all tables from ``pairs``, overwriting any existing data."""
        baskets = Baskets.from_pairs(orient_pairs(pairs))
        frequent_df = mine(baskets, self.min_support, self.max_size)
        self.store.commit(
            batch_id,
            replace=_entries_by_table(baskets.frame) | {"itemsets": frequent_df},
        )

    def add(self, pairs: DataFrame, batch_id: int | None = None) -> None:
        """Add pairs, inserting newly frequent itemsets and updating changed support counts.

        An itemset can only gain support in a basket with new items. Existing itemsets are
        incremented by those deltas. Only the remaining itemsets need historical baskets, and only
        those containing a few rare anchor items (see ``_find_anchor_items``). A bulk load would
        read nearly all history that way, so it triggers a full recompute instead.
        """
        if self.store.version < 0:
            self.rebuild(pairs, batch_id)
            return
        incoming_df = orient_pairs(pairs)
        if self.store.is_bulk("baskets", incoming_df):
            self._add_bulk(incoming_df, batch_id)
            return
        changed_baskets_df = self._grown_baskets(incoming_df)
        new_entries_df = changed_baskets_df.where("new").drop("new")
        index = index_baskets(Baskets(changed_baskets_df.drop("new")))
        existing_itemsets = measure(index.items.encode(self.itemsets()))
        item_counts = existing_itemsets.where("k = 1").select(
            "itemset[0] AS item", "support AS visitors"
        )
        members = join_with_key_counts(
            changed_baskets_df, item_counts, ["item"], "visitors", "left"
        )
        members = members.fillna({"visitors": self.min_support - 1})
        matches_df = checkpoint(
            match_codes(index, existing_itemsets)
            .selectExpr("user_id", "itemset", "support", "explode(itemset) AS item")
            .join(members.hint("merge"), ["user_id", "item"])
            .groupBy("user_id", "itemset", "support")
            .agg(expr("any(new) AS new"), expr("sum(visitors) AS visitors"))
        )
        deltas_df = matches_df.where("new").groupBy("itemset", "support").count()
        updates_df = deltas_df.selectExpr(
            "itemset", "size(itemset) AS k", "support + count AS support"
        )

        users_df = self.store.lookup(
            "visitors", _find_anchor_items(members, matches_df)
        ).unionByName(new_entries_df)
        history_df = self.store.lookup("baskets", users_df.select("user_id"))
        indexed_items = index.items.table.select("item")
        history_df = join_skewed(
            history_df, indexed_items, "item", "user_id", "left_semi"
        )
        # Every newly frequent itemset contains an anchor item, so this subset has all its baskets.
        frequent_df = mine(
            Baskets(checkpoint(history_df.unionByName(new_entries_df))),
            self.min_support,
            self.max_size,
        )
        inserts_df = frequent_df.join(
            existing_itemsets.select("itemset").for_join(), "itemset", "left_anti"
        )
        upserts = {"itemsets": updates_df.unionByName(inserts_df)}
        self.store.commit(
            batch_id, insert=_entries_by_table(new_entries_df), upsert=upserts
        )

    def erase(self, erasures: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Hard-delete ``(user_id, business_id)`` pairs; a null business deletes the whole basket.

        The pairs are purged from every basket data file. Support cannot increase, so no mining is
        needed: existing itemsets are counted in the affected baskets before and after deletion.
        Returns the itemsets that lost support, with their new ``support``.
        """
        entries_df = checkpoint(self._affected_entries(erasures))
        before_after_expr = (
            "explode(if(erased, array(false), array(false, true))) AS after"
        )
        index = index_baskets(
            Baskets(entries_df.selectExpr("user_id", before_after_expr, "item"))
        )
        encoded_itemsets = index.items.encode(
            self.itemsets().withColumnRenamed("support", "stored")
        )
        changed_df = checkpoint(
            count_codes(index, encoded_itemsets, ["after"])
            .groupBy("itemset", "k", "stored")
            .agg(expr("stored + sum(if(after, support, -support)) AS support"))
            .where("support < stored")
            .drop("stored")
        )
        updates_df = changed_df.selectExpr(
            "*", f"support < {self.min_support} AS deleted"
        )
        deletes = _entries_by_table(entries_df.where("erased").drop("erased"))
        self.store.commit(batch_id, erase=deletes, upsert={"itemsets": updates_df})
        return changed_df

    def _add_bulk(self, incoming_df: DataFrame, batch_id: int | None) -> None:
        """Mine all baskets, then insert the new pairs and upsert new or changed itemsets."""
        entries_df = _merge_entries(self.store.read("baskets"), incoming_df)
        frequent_df = mine(
            Baskets(entries_df.drop("new")), self.min_support, self.max_size
        )
        existing_df = (
            self.itemsets().selectExpr("itemset", "support AS stored").hint("merge")
        )
        changed_df = frequent_df.join(existing_df, "itemset", "left").where(
            "stored IS DISTINCT FROM support"
        )
        new_entries_df = entries_df.where("new").drop("new")
        self.store.commit(
            batch_id,
            insert=_entries_by_table(new_entries_df),
            upsert={"itemsets": changed_df},
        )

    def _grown_baskets(self, incoming_df: DataFrame) -> DataFrame:
        """Return all entries of baskets that gain an item, flagging added entries as ``new``."""
        merged_df = _merge_entries(
            self.store.lookup("baskets", incoming_df.select("user_id")), incoming_df
        )
        changed_users = measure(merged_df.where("new").select("user_id").distinct())
        return merged_df.join(changed_users.for_join(), "user_id", "left_semi")

    def _affected_entries(self, erasures: DataFrame) -> DataFrame:
        """Return all stored entries for users in ``erasures``, flagging deletions as ``erased``."""
        erase_all = expr("any(business_id IS NULL) AS whole")
        affected_users = measure(erasures.groupBy("user_id").agg(erase_all))
        pairs_to_erase = measure(
            orient_pairs(erasures).distinct().selectExpr("*", "true AS named")
        )
        return (
            self.store.lookup("baskets", affected_users.frame.select("user_id"))
            .join(affected_users.for_join(), "user_id")
            .join(pairs_to_erase.for_join(), ["user_id", "item"], "left")
            .selectExpr("user_id", "item", "whole OR named IS NOT NULL AS erased")
        )


def _merge_entries(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Union and deduplicate entries, flagging those not in ``existing_df`` as ``new``."""
    return checkpoint(
        existing_df.selectExpr("*", "false AS new")
        .unionByName(incoming_df.selectExpr("*", "true AS new"))
        .groupBy("user_id", "item")
        .agg(expr("every(new) AS new"))
    )


def _entries_by_table(entries_df: DataFrame) -> dict[str, DataFrame]:
    return {"baskets": entries_df, "visitors": entries_df}


def _find_anchor_items(members: DataFrame, matches_df: DataFrame) -> DataFrame:
    """Return anchor items such that every unstored itemset that gains support contains one.

    In the basket where it gains support, such an itemset contains a new item. It also contains an
    item outside any given stored itemset, since all subsets of a stored itemset are stored too.
    Each basket uses whichever group of items has fewer visitors, so a new visit to the most
    popular business does not trigger a read of that business's history.
    """
    costs_df = members.groupBy("user_id").agg(
        expr("sum(visitors) AS all_visitors"),
        expr("sum(if(new, visitors, 0)) AS new_visitors"),
    )
    costliest_matches_df = matches_df.groupBy("user_id").agg(
        expr("max_by(itemset, visitors) AS spared"),
        expr("max(visitors) AS spared_visitors"),
    )
    excluded_itemsets = measure(
        costs_df.join(costliest_matches_df.hint("merge"), "user_id")
        .where("all_visitors - spared_visitors < new_visitors")
        .select("user_id", "spared")
    )
    candidates_df = members.join(excluded_itemsets.for_join(), "user_id", "left")
    return candidates_df.where(
        "coalesce(NOT array_contains(spared, item), new)"
    ).select("item")
