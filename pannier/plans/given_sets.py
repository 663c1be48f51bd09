"""Normalize, sort and count the business itemsets submitted by analysts and other teams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from pannier.operators import sets
from pannier.operators.chunks import son_verify
from pannier.operators.containment import containment_join, itemset_support
from pannier.plans.inputs import MIN_SUPPORT, read_input_itemsets, user_baskets
from pannier.runtime import checkpoint
from pannier.sources.tables import read_table

SUBSET_SIZE = 3


def baskets_containing_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each watchlist itemset, return the users who have visited all of its businesses."""
    watchlist = read_input_itemsets(spark, data_dir, "watch_sets")
    return containment_join(user_baskets(spark, data_dir), watchlist)


def watched_set_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watchlist itemset's support, including zero, and whether it is frequent."""
    watchlist = read_input_itemsets(spark, data_dir, "watch_sets")
    counts = itemset_support(user_baskets(spark, data_dir), watchlist)
    return counts.selectExpr("*", f"support >= {MIN_SUPPORT} AS frequent")


def candidate_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the second SON pass, keeping submitted candidates shared by at least five users."""
    candidates = sets.flatten_levels(read_table(spark, data_dir, "level_lists"))
    return son_verify(user_baskets(spark, data_dir), candidates, MIN_SUPPORT)


def canonical_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each watchlist itemset and add its report text and lowest ID among duplicates."""
    normalized = checkpoint(
        sets.canonical_itemsets(read_input_itemsets(spark, data_dir, "watch_sets"))
    )
    return sets.with_min_key_per_itemset(sets.format_itemsets(normalized), "set_id")


def ordered_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct watchlist itemsets and submitted candidates, numbered in report order."""
    watchlist = read_input_itemsets(spark, data_dir, "watch_sets").select("itemset")
    levels = read_table(spark, data_dir, "level_lists")
    candidates = levels.selectExpr("explode(itemsets) AS itemset")
    merged = sets.distinct_itemsets(watchlist.unionByName(candidates))
    return sets.order_itemsets(merged).select("place", "itemset", "k")


def flatten_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each candidate list to one row per itemset, flagging incorrect declared sizes."""
    entries = sets.flatten_levels(read_table(spark, data_dir, "level_lists"))
    return entries.groupBy("list_id", "itemset", "k").agg(
        expr("count(1) AS n_entries"), expr("any(declared_k != k) AS misfiled")
    )


def subsets_of_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all three-item subsets of each watchlist itemset."""
    normalized = sets.canonical_itemsets(
        read_input_itemsets(spark, data_dir, "watch_sets")
    )
    return sets.k_subsets(normalized, SUBSET_SIZE)
