"""User similarity and clustering based on the businesses each user visits."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from pannier.operators.closed import complete_groups
from pannier.operators.graph import connected_components, dense_core
from pannier.operators.mining import mine_pairs
from pannier.operators.similarity import similar_baskets
from pannier.plans.inputs import MIN_SUPPORT, business_baskets, user_baskets
from pannier.sources.tables import read_table


def user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed itemsets of users sharing at least five businesses, with those businesses."""
    groups = complete_groups(business_baskets(spark, data_dir), MIN_SUPPORT)
    return groups.selectExpr(
        "itemset AS user_ids", "baskets AS business_ids", "k", "support"
    )


def user_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components in the graph linking users who share at least five businesses."""
    edges = mine_pairs(business_baskets(spark, data_dir), MIN_SUPPORT)
    return connected_components(edges).toDF("user_id", "cluster_id", "cluster_size")


def similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of active users, such as duplicates, with Jaccard similarity of at least 0.6."""
    pairs = similar_baskets(user_baskets(spark, data_dir), Fraction(3, 5), min_size=5)
    return pairs.withColumnsRenamed({"first": "user_a", "second": "user_b"})


def pair_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges in the k-core (k = 5) of the bipartite user-business graph."""
    visits = read_table(spark, data_dir, "visits")
    core = dense_core(
        visits.selectExpr("user_id AS left", "business_id AS right"), MIN_SUPPORT
    )
    return core.toDF("user_id", "business_id", "user_degree", "business_degree")
