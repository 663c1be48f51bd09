"""ML pipelines that train and save a model, then reload it for inference."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit

from pannier.functions.keys import last_code_point
from pannier.models.code_table import learn_code_table
from pannier.models.fake_accounts import FakeAccountModel, account_features
from pannier.models.neighbors import NeighborModel
from pannier.models.segments import SegmentModel
from pannier.operators.baskets import Baskets, orient_pairs
from pannier.operators.mining import mine_groups
from pannier.plans.inputs import MIN_SUPPORT, RECENT_FROM, statement_baskets
from pannier.runtime import checkpoint, output_folder
from pannier.sources.tables import read_table

TEST_STATEMENTS_FROM = datetime(2024, 11, 1, tzinfo=UTC)


def basket_completion_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on earlier statements and make top-5 predictions for a chain held out of later ones."""
    is_test = coalesce(col("closed_at") >= TEST_STATEMENTS_FROM, lit(False)).alias(
        "is_test"
    )
    statements = read_table(spark, data_dir, "baskets").select(
        "basket_id", is_test, "members"
    )
    baskets = Baskets.from_lists(statements)
    model_dir = _model_folder(spark, output)
    NeighborModel.train(baskets.where("NOT is_test"), sharpness=2).save(model_dir)

    test_baskets = checkpoint(
        baskets.lists()
        .where("is_test AND size(members) > 1")
        .selectExpr("*", "members[int(pmod(basket_id, size(members)))] AS hidden")
        .selectExpr("basket_id", "hidden", "array_remove(members, hidden) AS members")
    )
    predictions = (
        NeighborModel.load(spark, model_dir)
        .suggest(Baskets(test_baskets.drop("hidden")), limit=5)
        .groupBy("basket_id")
        .agg(expr("sort_array(collect_list(struct(place, item))).item AS suggestions"))
    )
    return test_baskets.join(predictions.hint("merge"), "basket_id", "left").selectExpr(
        "basket_id", "hidden", "coalesce(suggestions, array()) AS suggestions"
    )


def next_business_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on historical visits and predict the top ten new businesses for each user."""
    train_visits = read_table(spark, data_dir, "visits").where(
        col("visited_at") < RECENT_FROM
    )
    baskets = Baskets.from_pairs(orient_pairs(train_visits))
    model_dir = _model_folder(spark, output)
    NeighborModel.train(baskets).save(model_dir)
    suggestions = NeighborModel.load(spark, model_dir).suggest(baskets, limit=10)
    return suggestions.withColumnRenamed("item", "business_id")


def fake_account_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute a fake-account score for every user, holding out half the labels for evaluation."""
    is_holdout = last_code_point("user_id") % 2 == 1
    labels = read_table(spark, data_dir, "user_labels").where(~is_holdout)
    features = account_features(read_table(spark, data_dir, "visits"), labels)
    model_dir = _model_folder(spark, output)
    FakeAccountModel.train(features, labels).save(model_dir)
    scores = FakeAccountModel.load(model_dir).score(features)
    return scores.select("user_id", is_holdout.alias("held_out"), "score")


def basket_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster the statements into six segments based on their items."""
    basket_sizes = _segmented_statements(spark, data_dir, output).sizes()
    return basket_sizes.selectExpr(
        "basket_id", "int(n_members) AS n_members", "segment"
    )


def segment_itemsets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Mine frequent itemsets in each of the six segments at 10% minimum support."""
    segmented_baskets = _segmented_statements(spark, data_dir, output)
    return mine_groups(segmented_baskets, ["segment"], divisor=10, at_least=MIN_SUPPORT)


def _segmented_statements(
    spark: SparkSession, data_dir: str, output: str | None
) -> Baskets:
    baskets = statement_baskets(spark, data_dir)
    model_dir = _model_folder(spark, output)
    SegmentModel.train(baskets, n_segments=6).save(model_dir)
    return SegmentModel.load(model_dir).assign(baskets)


def compressing_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a code table for all statements: singletons plus itemsets that improve compression."""
    return learn_code_table(statement_baskets(spark, data_dir))


def _model_folder(spark: SparkSession, output: str | None) -> str:
    return f"{output_folder(spark, output)}/model"
