"""Market-basket analysis of order line items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pannier.functions.arithmetic import min_support_from_divisor
from pannier.jobs.mining import frequent_itemsets
from pannier.operators.baskets import Baskets, drop_null_rows
from pannier.operators.mining import mine
from pannier.operators.value import high_value_itemsets
from pannier.runtime import join_skewed, measure
from pannier.sources.tables import read_table

# A brand itemset must account for at least 1 / BRAND_DIVISOR of all orders or of total revenue.
BRAND_DIVISOR = 250
# Parts have such high cardinality that any repeated itemset is of interest.
PART_SUPPORT = 2
# Line item prices outside this range are invalid.
LOWEST_PRICE, HIGHEST_PRICE = 0.01, 1e9


def brands_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return brand itemsets that occur in at least 1/250 of all orders."""
    baskets = Baskets.from_labels(
        _branded_lines(spark, data_dir).select("l_orderkey", "item")
    )
    return mine(baskets, min_support_from_divisor(baskets.count(), BRAND_DIVISOR))


def parts_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return part itemsets that occur in at least two orders."""
    line_items = read_table(spark, data_dir, "lineitem")
    return frequent_itemsets(
        line_items, PART_SUPPORT, case=1, left="l_orderkey", right="l_partkey"
    )


def orders_sharing_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sets of orders that have at least two parts in common."""
    line_items = read_table(spark, data_dir, "lineitem")
    return frequent_itemsets(
        line_items, PART_SUPPORT, case=2, left="l_orderkey", right="l_partkey"
    )


def high_revenue_brand_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return brand itemsets that generate at least 1/250 of total revenue when bought together."""
    line_items = (
        _branded_lines(spark, data_dir)
        .where(f"l_extendedprice BETWEEN {LOWEST_PRICE}D AND {HIGHEST_PRICE}D")
        .selectExpr(
            "l_orderkey", "item", "floor(l_extendedprice * 100 + 0.5D) AS value"
        )
    )
    return high_value_itemsets(line_items, BRAND_DIVISOR).withColumnRenamed(
        "value", "revenue_cents"
    )


def _branded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = read_table(spark, data_dir, "part")
    brands = measure(
        drop_null_rows(parts.selectExpr("p_partkey AS l_partkey", "p_brand AS item"))
    )
    return join_skewed(
        read_table(spark, data_dir, "lineitem"), brands, "l_partkey", "l_orderkey"
    )
