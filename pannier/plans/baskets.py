"""Build baskets from visits, grouped by user or by business."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from pannier.operators.baskets import (
    paginate_baskets,
    group_members,
    orient_pairs,
    size_profile,
)
from pannier.plans.inputs import business_baskets
from pannier.sources.tables import read_table

PAGE_SIZE = 1000


def baskets_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sorted list of distinct businesses for each user."""
    baskets = group_members(orient_pairs(read_table(spark, data_dir, "visits")))
    return baskets.selectExpr("*", "bigint(size(members)) AS n_members")


def baskets_by_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's sorted, distinct users in pages of 1,000 to limit row size."""
    return paginate_baskets(business_baskets(spark, data_dir), PAGE_SIZE)


def basket_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the basket size distribution for cases 1 and 2, as an indicator of mining cost."""
    basket_sizes = (
        orient_pairs(read_table(spark, data_dir, "visits"))
        .distinct()
        .selectExpr("stack(2, 1, user_id, 2, item) AS (case_no, owner)")
        .groupBy("case_no", "owner")
        .agg(expr("count(1) AS n_members"))
    )
    return size_profile(basket_sizes, ["case_no"])
