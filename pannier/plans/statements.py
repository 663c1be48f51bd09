"""Itemset and association rule analyses of chains that appear on the same card statement."""

from __future__ import annotations

from datetime import UTC, datetime
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pannier.functions.arithmetic import min_support_from_divisor
from pannier.operators import affinity, coverage, lattice, rules, selection
from pannier.operators.baskets import Baskets
from pannier.operators.estimates import sampled_itemsets
from pannier.operators.mining import mine
from pannier.operators.sets import group_by_size
from pannier.operators.taxonomy import generalized_itemsets
from pannier.plans.inputs import (
    MIN_SUPPORT,
    STATEMENT_DIVISOR,
    statement_baskets,
    statement_support,
)
from pannier.runtime import output_folder
from pannier.sources.storage import replace_table
from pannier.sources.tables import read_table

SWEEP_DIVISORS = (10, 20, 50, 100, 250)
CATEGORY_DIVISOR = 20
SECOND_HALF_FROM = datetime(2024, 7, 1, tzinfo=UTC)


def itemset_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted frequent itemsets, grouped into one row per size."""
    baskets = statement_baskets(spark, data_dir)
    return group_by_size(mine(baskets, statement_support(baskets)))


def support_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count frequent itemsets at several thresholds to help choose a minimum support."""
    baskets = statement_baskets(spark, data_dir)
    thresholds = {
        d: min_support_from_divisor(baskets.count(), d, at_least=MIN_SUPPORT)
        for d in SWEEP_DIVISORS
    }
    return selection.support_sweep(baskets, thresholds, label="divisor")


def top_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1,000 most frequent multi-item itemsets, without requiring a support threshold."""
    return selection.top_itemsets(statement_baskets(spark, data_dir), limit=1000)


def sampled_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate frequent itemsets at about 1% support from a sample of about 50,000 statements."""
    baskets_df = read_table(spark, data_dir, "baskets").select("basket_id", "members")
    return sampled_itemsets(baskets_df, sample_size=50_000, divisor=STATEMENT_DIVISOR)


def taxonomy_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine category itemsets with at least 5% support across all taxonomy levels."""
    baskets = statement_baskets(spark, data_dir)
    chains = read_table(spark, data_dir, "chains").withColumnRenamed("chain_id", "item")
    taxonomy = read_table(spark, data_dir, "categories")
    return generalized_itemsets(
        baskets,
        chains,
        taxonomy,
        min_support_from_divisor(baskets.count(), CATEGORY_DIVISOR),
    )


def emerging_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find itemsets whose relative support at least doubled or halved from mid-2024 onward."""
    baskets = _statements_by_half_year(spark, data_dir)
    return selection.emerging_itemsets(
        baskets, STATEMENT_DIVISOR, at_least=MIN_SUPPORT, factor=2
    )


def negative_border(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimal infrequent itemsets, which could become frequent next."""
    baskets = statement_baskets(spark, data_dir)
    return lattice.negative_border(baskets, statement_support(baskets))


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate association rules with at least 50% confidence from the frequent itemsets."""
    baskets = statement_baskets(spark, data_dir)
    frequent = mine(baskets, statement_support(baskets))
    return rules.association_rules(
        frequent, baskets.count(), min_confidence=Fraction(1, 2)
    )


def rule_backtest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store rules mined from the first half of 2024 and backtest them on later statements."""
    baskets = _statements_by_half_year(spark, data_dir)
    rules_path = f"{output_folder(spark, output)}/rules"
    train_baskets = baskets.where("NOT later")
    frequent = mine(
        train_baskets,
        min_support_from_divisor(
            train_baskets.count(), STATEMENT_DIVISOR, at_least=MIN_SUPPORT
        ),
    )
    rules_df = rules.association_rules(
        frequent, train_baskets.count(), min_confidence=Fraction(1, 2)
    )
    replace_table(rules_df, rules_path)
    stored_rules = (
        spark.read.schema(rules_df.schema).parquet(rules_path).drop("support", "lift")
    )
    return rules.backtest_rules(stored_rules, baskets.where("later"))


def productive_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rules with confidence of at least 0.5 and at least 0.05 above every generalization."""
    baskets = statement_baskets(spark, data_dir)
    rules_df = rules.productive_rules(
        mine(baskets, statement_support(baskets)),
        baskets.count(),
        min_confidence=Fraction(1, 2),
        min_improvement=Fraction(5, 100),
    )
    return rules_df.withColumnRenamed("item", "consequent")


def rival_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of frequent chains with a lift of at most 0.5, which suggests they compete."""
    baskets = statement_baskets(spark, data_dir)
    min_support = statement_support(baskets)
    return affinity.negatively_correlated_pairs(
        baskets, min_support, min_expected=10, max_lift=Fraction(1, 2)
    )


def basket_typicality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each statement by the frequent itemsets it contains, to help detect outliers."""
    baskets = statement_baskets(spark, data_dir)
    return coverage.typicality_scores(baskets, statement_support(baskets))


def covering_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select ten frequent itemsets with high coverage of the statements and little overlap."""
    baskets = statement_baskets(spark, data_dir)
    selected_itemsets = coverage.covering_itemsets(
        baskets, statement_support(baskets), limit=10
    )
    return selected_itemsets.withColumnRenamed("place", "round_no")


def _statements_by_half_year(spark: SparkSession, data_dir: str) -> Baskets:
    """Return dated statements with an extra key, ``later``, true if closed from mid-2024 onward."""
    is_later = (col("closed_at") >= SECOND_HALF_FROM).alias("later")
    baskets_df = read_table(spark, data_dir, "baskets").select(
        "basket_id", is_later, "members"
    )
    return Baskets.from_lists(baskets_df)
