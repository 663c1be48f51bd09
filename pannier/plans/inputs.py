"""Input loaders and support thresholds shared by the analyses."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from pannier.functions.arithmetic import min_support_from_divisor
from pannier.operators.baskets import Baskets, orient_pairs
from pannier.operators.chunks import Chunks, split_into_chunks
from pannier.sources.tables import read_table

# Minimum support for itemsets mined from visits, as a basket count.
MIN_SUPPORT = 5
# Minimum relative support for card statements is 1 / STATEMENT_DIVISOR.
STATEMENT_DIVISOR = 100
# Number of sites that issue statement IDs round-robin. Each site's statements form one chunk.
SITES = 4
# Inclusive start of the recent-visits period, used for updates and forecasts.
RECENT_FROM = datetime(2024, 10, 1, tzinfo=UTC)


def user_baskets(spark: SparkSession, data_dir: str) -> Baskets:
    """Build one basket of visited businesses per user (case 1)."""
    return Baskets.from_pairs(
        orient_pairs(read_table(spark, data_dir, "visits"), case=1)
    )


def business_baskets(spark: SparkSession, data_dir: str) -> Baskets:
    """Build one basket of visitors per business (case 2)."""
    return Baskets.from_pairs(
        orient_pairs(read_table(spark, data_dir, "visits"), case=2)
    )


def statement_baskets(spark: SparkSession, data_dir: str) -> Baskets:
    """Build one basket of merchant chains per card statement."""
    return Baskets.from_lists(
        read_table(spark, data_dir, "baskets").select("basket_id", "members")
    )


def statement_support(baskets: Baskets) -> int:
    """Return the minimum support count for the card statements."""
    return min_support_from_divisor(baskets.count(), STATEMENT_DIVISOR)


def statement_chunks(spark: SparkSession, data_dir: str) -> Chunks:
    """Split the card statements into one chunk per site."""
    baskets = statement_baskets(spark, data_dir)
    return split_into_chunks(baskets, statement_support(baskets), SITES, "basket_id")


def read_input_itemsets(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read submitted itemsets, renaming ``members`` to ``itemset`` without normalizing it."""
    return read_table(spark, data_dir, table_name).withColumnRenamed(
        "members", "itemset"
    )
