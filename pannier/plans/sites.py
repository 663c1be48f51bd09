"""Stages of two-pass SON mining over card statements, with one chunk per issuing site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pannier.operators import chunks
from pannier.plans.inputs import (
    read_input_itemsets,
    statement_baskets,
    statement_chunks,
    statement_support,
)

CHUNK_COUNTS = (1, 2, 4)


def chunk_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chunk's basket count, maximum basket size and local support threshold."""
    return chunks.chunk_thresholds(statement_chunks(spark, data_dir))


def bundle_support_by_chunk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each proposed bundle's support per chunk and whether it meets the local threshold."""
    bundles = read_input_itemsets(spark, data_dir, "bundles")
    return chunks.chunk_support(statement_chunks(spark, data_dir), bundles)


def local_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine the frequent itemsets in each chunk using its scaled-down support threshold."""
    return chunks.local_frequent_itemsets(statement_chunks(spark, data_dir))


def merged_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first-pass SON candidates and the number of chunks where each is frequent."""
    return chunks.son_candidates(statement_chunks(spark, data_dir))


def false_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return locally frequent itemsets rejected by the second pass, with the support shortfall."""
    site_chunks = statement_chunks(spark, data_dir)
    shortfall_expr = f"{site_chunks.min_support} - support AS shortfall"
    return (
        chunks.counted_candidates(site_chunks)
        .selectExpr("*", shortfall_expr)
        .where("shortfall > 0")
    )


def surviving_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chains that remain after pruning, per chunk and itemset size."""
    remaining_items = chunks.surviving_items(statement_chunks(spark, data_dir))
    return remaining_items.withColumnRenamed("item", "member_id")


def chunk_count_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count false-positive candidates for one, two and four chunks to help tune the chunk count."""
    baskets = statement_baskets(spark, data_dir)
    min_support = statement_support(baskets)
    return chunks.compare_chunk_counts(baskets, min_support, CHUNK_COUNTS, "basket_id")
