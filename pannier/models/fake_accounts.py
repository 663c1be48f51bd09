"""Score how likely accounts are to be fake. Fake accounts visit the same businesses in groups."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from pannier.models.pipelines import UNLIMITED_ITERATIONS, StagedModel
from pannier.operators.baskets import Baskets, orient_pairs, drop_null_rows
from pannier.operators.mining import mine_pairs
from pannier.runtime import checkpoint, checkpoint_with, measure

# Two users are peers if they have at least this many businesses in common.
PEER_SUPPORT = 5
REGULARIZATION = 0.01
# Round scores to this many decimal places; further digits only reflect summation order.
SCORE_DECIMALS = 6

FEATURES = (
    "log1p(n_businesses)",
    "log1p(n_peers)",
    "log1p(most_shared)",
    "most_shared / n_businesses",
    "log1p(n_fake_peers)",
    "log1p(n_genuine_peers)",
    "n_fake_peers / (n_fake_peers + n_genuine_peers + 1)",
)


def account_features(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """Build ``features`` from activity, peers and peer labels for each ``user_id`` with visits.

    A user's own label never leaks into their features.
    """
    by_user = Baskets.from_pairs(orient_pairs(pairs))
    by_business = Baskets(
        by_user.frame.selectExpr("item AS business_id", "user_id AS item")
    )
    peer_labels = measure(labels.selectExpr("user_id AS peer", "fake"))
    peers = (
        mine_pairs(by_business, PEER_SUPPORT)
        .selectExpr(
            "stack(2, first, second, second, first) AS (user_id, peer)", "support"
        )
        .join(peer_labels.for_join(), "peer", "left")
    )
    user_stats = (
        peers.unionByName(by_user.sizes(), allowMissingColumns=True)
        .groupBy("user_id")
        .agg(
            expr("max(n_members) AS n_businesses"),
            expr("count(peer) AS n_peers"),
            expr("coalesce(max(support), 0) AS most_shared"),
            expr("count_if(fake) AS n_fake_peers"),
            expr("count_if(NOT fake) AS n_genuine_peers"),
        )
    )
    features = array_to_vector(expr(f"array({', '.join(FEATURES)})"))
    return checkpoint(user_stats.select("user_id", features.alias("features")))


class FakeAccountModel(StagedModel):
    """A logistic regression over ``account_features``."""

    @classmethod
    def train(cls, features: DataFrame, labels: DataFrame) -> FakeAccountModel:
        """Train to convergence on the users with a non-null ``fake`` value in ``labels``.

        Unless both classes are present, every user gets the same probability of being fake,
        estimated with Laplace's rule of succession.
        """
        valid_labels = measure(
            drop_null_rows(labels.selectExpr("user_id", "double(fake) AS label"))
        )
        train_df, counts = checkpoint_with(
            features.join(valid_labels.for_join(), "user_id").drop("user_id"),
            n_all=count("*"),
            n_fake=expr("count_if(label = 1)"),
        )
        if counts["n_fake"] in (0, counts["n_all"]):
            return cls.constant(
                f"{counts['n_fake'] + 1} / {counts['n_all'] + 2} AS chance"
            )
        estimator = LogisticRegression(
            regParam=REGULARIZATION, maxIter=UNLIMITED_ITERATIONS
        )
        return cls(PipelineModel([estimator.fit(train_df)]))

    def score(self, features: DataFrame) -> DataFrame:
        """Return a ``score`` from 0 to 1 for each ``user_id``; higher means more likely fake."""
        scored = self.stages.transform(features)
        if "probability" in scored.columns:
            scored = scored.withColumn("chance", vector_to_array("probability")[1])
        score = col("chance").cast(f"decimal(9, {SCORE_DECIMALS})").cast("double")
        return scored.select("user_id", score.alias("score"))
