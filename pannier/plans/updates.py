"""Build result tables, apply incremental updates and report the changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from pannier.jobs.upkeep import BasketTable, FrequentSetTable
from pannier.plans.inputs import MIN_SUPPORT, RECENT_FROM
from pannier.runtime import output_folder
from pannier.sources.tables import read_table


def basket_table_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store earlier visits as baskets, upsert recent visits, and return each basket's outcome."""
    earlier, recent = _split_visits_by_recency(spark, data_dir)
    table = BasketTable(spark, output_folder(spark, output))
    table.rebuild(earlier)
    changed = table.merge(recent).drop("members")
    merged = table.baskets().join(changed.hint("merge"), "user_id", "left")
    return merged.fillna({"n_added": 0, "outcome": "unchanged"})


def frequent_sets_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store frequent itemsets from earlier visits, add recent ones, return old and new support."""
    earlier, recent = _split_visits_by_recency(spark, data_dir)
    table = FrequentSetTable(spark, output_folder(spark, output), MIN_SUPPORT)
    table.rebuild(earlier)
    old_itemsets = table.itemsets().selectExpr("itemset", "support AS old_support")
    table.add(recent)
    return table.itemsets().join(old_itemsets.hint("merge"), "itemset", "left")


def erasure_update(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store baskets and frequent itemsets, apply erasures, and flag itemsets that stay frequent."""
    table = FrequentSetTable(spark, output_folder(spark, output), MIN_SUPPORT)
    table.rebuild(read_table(spark, data_dir, "visits"))
    old_itemsets = table.itemsets().withColumnRenamed("support", "old_support")
    changed = table.erase(read_table(spark, data_dir, "erasures"))
    return (
        old_itemsets.join(changed.hint("merge"), ["itemset", "k"], "left")
        .withColumn("support", coalesce("support", "old_support"))
        .selectExpr("*", f"support >= {MIN_SUPPORT} AS kept")
    )


def _split_visits_by_recency(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    visits = read_table(spark, data_dir, "visits")
    is_recent = col("received_at") >= RECENT_FROM
    return visits.where(~is_recent), visits.where(is_recent)
