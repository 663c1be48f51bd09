"""Cluster baskets into segments of similar content, which can then be mined separately."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from pannier.functions.arithmetic import ceil_div
from pannier.models.pipelines import UNLIMITED_ITERATIONS, StagedModel
from pannier.operators.baskets import Baskets
from pannier.runtime import checkpoint, shuffle_partitions

SEED = 7
# Target partition size in bytes. K-means caches the vectors and reads them in every iteration.
TASK_BYTES = 64 << 20

_VECTOR_BYTES = 280
_MEMBER_BYTES = 12


class SegmentModel(StagedModel):
    """K-means clustering of baskets encoded as binary item vectors."""

    @classmethod
    def train(cls, baskets: Baskets, n_segments: int) -> SegmentModel:
        """Fit up to ``n_segments`` clusters to convergence, using all items as features.

        For empty input, the model assigns every basket to segment 0.
        """
        if not baskets.count():
            return cls.constant("0 AS segment")
        supports = baskets.entries().groupBy("item").count()
        n_items, n_members = supports.agg(count("*"), F.sum("count")).first()
        vectorizer = CountVectorizer(
            inputCol="members", outputCol="features", binary=True, vocabSize=n_items
        )
        vectorizer_model = vectorizer.fit(baskets.lists())
        n_bytes = _VECTOR_BYTES * baskets.count() + _MEMBER_BYTES * n_members
        n_partitions = max(
            shuffle_partitions(baskets.frame.sparkSession),
            ceil_div(n_bytes, TASK_BYTES),
        )
        # Initial centroids are sampled by row position, so a fixed order keeps fits reproducible.
        lists = baskets.lists().repartition(n_partitions, *baskets.keys)
        lists = lists.sortWithinPartitions(*baskets.keys)
        vectors = checkpoint(vectorizer_model.transform(lists).select("features"))
        kmeans = KMeans(
            k=n_segments,
            predictionCol="segment",
            maxIter=UNLIMITED_ITERATIONS,
            seed=SEED,
        )
        return cls(PipelineModel([vectorizer_model, kmeans.fit(vectors)]))

    def assign(self, baskets: Baskets) -> Baskets:
        """Add a ``segment`` key holding the zero-based index of each basket's nearest cluster."""
        assigned = self.stages.transform(baskets.lists())
        return Baskets(checkpoint(assigned.select(*baskets.keys, "segment", "members")))
