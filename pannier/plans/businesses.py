"""Co-occurrence analyses of businesses visited by the same users."""

from __future__ import annotations

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, lit

from pannier.functions.dates import utc_date
from pannier.operators import significance
from pannier.operators.affinity import cohesive_itemsets, related_items
from pannier.operators.baskets import Baskets, drop_null_rows
from pannier.operators.closed import closed_itemsets, maximal_itemsets
from pannier.operators.estimates import (
    estimate_support,
    forecast_itemset_counts,
    support_sketches,
)
from pannier.operators.mining import mine_groups
from pannier.operators.rules import recommend_by_rules
from pannier.operators.temporal import frequent_sequences, session_itemsets
from pannier.plans.inputs import MIN_SUPPORT, user_baskets
from pannier.runtime import join_skewed, measure, output_folder
from pannier.sources.storage import replace_table
from pannier.sources.tables import read_table

TOWN_DIVISOR = 100
OUTING_GAP = timedelta(hours=4)
FORECAST_SUPPORTS = (3, 5, 10)


def maximal_business_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets with no frequent superset, the most compact summary."""
    return maximal_itemsets(user_baskets(spark, data_dir), MIN_SUPPORT)


def closed_business_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets with no superset of equal support, a lossless summary."""
    return closed_itemsets(user_baskets(spark, data_dir), MIN_SUPPORT)


def cohesive_business_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return itemsets, including rare ones, shared by at least half of each business's users."""
    return cohesive_itemsets(
        user_baskets(spark, data_dir), 3, min_cohesion=Fraction(1, 2)
    )


def significant_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets not explained by user activity and item popularity, at 5% FDR."""
    baskets = user_baskets(spark, data_dir)
    return significance.significant_itemsets(
        baskets, MIN_SUPPORT, false_discovery_rate=0.05
    )


def related_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten related businesses per business, by Jaccard similarity of visitors."""
    related = related_items(user_baskets(spark, data_dir), MIN_SUPPORT, limit=10)
    return related.withColumnsRenamed({"item": "business_id", "other": "other_id"})


def rule_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to three unvisited businesses per user, by association rule confidence."""
    baskets = user_baskets(spark, data_dir)
    recommendations = recommend_by_rules(
        baskets, MIN_SUPPORT, min_confidence=Fraction(1, 2), limit=3
    )
    return recommendations.withColumnRenamed("item", "business_id")


def category_sets_by_town(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine business category itemsets per town, with a minimum support of 1% of its visitors."""
    businesses = measure(drop_null_rows(read_table(spark, data_dir, "businesses")))
    visits = join_skewed(
        read_table(spark, data_dir, "visits"), businesses, "business_id", "user_id"
    )
    baskets = Baskets.from_labels(
        visits.selectExpr("town", "user_id", "category AS item")
    )
    return mine_groups(baskets, ["town"], TOWN_DIVISOR, at_least=MIN_SUPPORT)


def outing_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine business itemsets from user sessions, split on inactivity gaps of over four hours."""
    itemsets = session_itemsets(_visit_events(spark, data_dir), OUTING_GAP, MIN_SUPPORT)
    return itemsets.withColumnRenamed("n_owners", "n_users")


def visit_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine business sequences, ordered by first visit, shared by at least five users."""
    return frequent_sequences(_visit_events(spark, data_dir), MIN_SUPPORT)


def _visit_events(spark: SparkSession, data_dir: str) -> DataFrame:
    visits = read_table(spark, data_dir, "visits")
    return visits.selectExpr(
        "user_id AS owner", "business_id AS item", "visited_at AS at"
    )


def approx_business_support(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct users per business, by UTC quarter and overall, from stored sketches."""
    visits = (
        drop_null_rows(
            read_table(spark, data_dir, "visits").drop("visit_id", "received_at")
        )
        .withColumn("day", utc_date("visited_at"))
        .selectExpr(
            "user_id",
            "business_id",
            "concat(year(day), '-Q', quarter(day)) AS time_span",
        )
    )
    sketches = support_sketches(visits, "user_id", ["business_id", "time_span"])
    sketches_path = f"{output_folder(spark, output)}/sketches"
    replace_table(sketches, sketches_path)
    stored_sketches = spark.read.schema(sketches.schema).parquet(sketches_path)
    period_sketches = stored_sketches.withColumn(
        "time_span", explode(array("time_span", lit("all")))
    )
    return estimate_support(period_sketches, ["business_id", "time_span"])


def itemset_count_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of frequent itemsets at minimum supports of 3, 5 and 10."""
    return forecast_itemset_counts(user_baskets(spark, data_dir), FORECAST_SUPPORTS)
