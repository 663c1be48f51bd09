"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The features are word n-grams and word-shape n-grams. A shape encodes how a word begins and ends and
whether it repeats the previous word, which generalises to words not seen in training. Feature
values are the square roots of their relative frequencies in the text, so the vectors are
L2-normalised. The update rule follows McMahan et al. (2013).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, coalesce, col, expr, lit, pmod

from pannier.functions.keys import hash_to_uniform
from pannier.llm.arrays import (
    TokenizedWords,
    chunk_bounds,
    count_values,
    mix64,
    span_hashes,
)
from pannier.llm.execution import MeasuredTable, Workspace, workspace
from pannier.llm.tables import with_text_key, text_or_empty
from pannier.runtime import spread

# Target size of the training text per task.
SHARD_BYTES = 8 << 20
# Byte lookup table for word shapes: letters and digits map to their class, the rest to themselves.
_BYTE_KINDS = np.arange(256, dtype=np.uint64)
_BYTE_KINDS[ord("0") : ord("9") + 1] = ord("0")
_BYTE_KINDS[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_KINDS[ord("a") : ord("z") + 1] = _BYTE_KINDS[0x80:] = ord("a")


@dataclass(frozen=True)
class Featurizer:
    """Hashes n-grams of up to ``max_order`` words into ``2 ** bits`` features; 0 is the bias."""

    bits: int = 18
    max_order: int = 2

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a sparse COO matrix with one row per text, as ``(rows, features, values)``."""
        words = TokenizedWords.of(texts)
        hashes = words.hashes()
        token_streams = (hashes, _hash_word_shapes(words, hashes))
        keys = [np.arange(len(texts)) << self.bits]
        for order in range(1, self.max_order + 1):
            starts, rows = words.windows(order)
            for tokens in token_streams:
                features = (
                    span_hashes(tokens, starts, order) >> 64 - self.bits
                ).astype(np.int64)
                keys.append(rows << self.bits | np.maximum(features, 1))
        keys, counts = count_values(np.concatenate(keys))
        rows = keys >> self.bits
        features = keys & (1 << self.bits) - 1
        values = np.sqrt(counts / np.bincount(rows, counts)[rows])
        return rows, features, np.where(features == 0, 1.0, values)


def _hash_word_shapes(words: TokenizedWords, hashes: np.ndarray) -> np.ndarray:
    shapes = np.zeros_like(hashes)
    shapes[1:] = hashes[1:] == hashes[:-1]
    for positions in (
        words.starts,
        np.minimum(words.starts + 1, words.ends - 1),
        words.ends - 1,
    ):
        shapes = shapes << 8 | _BYTE_KINDS[words.data[positions]]
    return mix64(shapes)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-Proximal with elastic net and per-feature learning rate ``alpha / (beta + sqrt(n))``.

    The state has two rows: each feature's adjusted gradient sum z and squared gradient sum n.
    In each of the ``epochs``, every shard makes ``local_passes`` over its examples and the shard
    states are then averaged.
    """

    alpha: float = 3.0
    beta: float = 0.3
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 2
    local_passes: int = 3

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative regularised loss."""
        z, n = state
        thresholded_z = z - np.clip(z, -self.l1, self.l1)
        return -thresholded_z / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update ``state`` in place with one training example."""
        z, n = active_state = state[:, features]
        weights = self.weights(active_state)
        gradient = (_sigmoid(weights @ values) - label) * values
        new_n = n + gradient**2
        state[0, features] = (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
        )
        state[1, features] = new_n


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A logistic regression model with one weight per hashed feature."""

    featurizer: Featurizer
    weights: np.ndarray

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability of label 1. Null texts and texts without words use only the bias."""
        featurizer = self.featurizer
        weights = spark.sparkContext.broadcast(self.weights)

        def predict_proba(texts: pa.Array) -> pa.Array:
            margins = np.zeros(len(texts))
            for start, end in chunk_bounds(texts):
                rows, features, values = featurizer.vectors(texts[start:end])
                margins[start:end] = np.bincount(rows, weights.value[features] * values)
            return pa.array(_sigmoid(margins))

        return arrow_udf(predict_proba, "double")(coalesce(text, lit("")))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a new single-row Parquet table."""
        row = {"max_order": [self.featurizer.max_order], "weights": [self.weights]}
        spark.createDataFrame(pa.table(row)).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        """Load a model written by ``save``."""
        row = spark.read.parquet(path).first()
        featurizer = Featurizer(len(row.weights).bit_length() - 1, row.max_order)
        return cls(featurizer, np.array(row.weights))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    featurizer: Featurizer = Featurizer(),
    optimizer: FtrlOptimizer = FtrlOptimizer(),
) -> QualityModel:
    """Train on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``label``).

    If there are more than ``max_examples`` of them, that many are sampled by a hash of their IDs.
    Other labels, null IDs and documents with conflicting labels are ignored, and duplicate rows
    count once. With no training examples, every text scores 0.5.
    """
    spark = docs.sparkSession
    state = np.zeros((2, 1 << featurizer.bits))
    with workspace(spark) as ws:
        examples = _sample_training_examples(ws, docs, labels, max_examples)
        n_shards = max(-(-examples.size // SHARD_BYTES), 1)
        sharded = examples.frame.withColumn("shard", pmod("place", lit(n_shards)))
        shards = spread(sharded, "shard").groupBy("shard")
        for _ in range(optimizer.epochs if examples.rows else 0):
            broadcast_state = spark.sparkContext.broadcast(state)
            deltas = _ShardLearner(featurizer, optimizer, broadcast_state).run(shards)
            # Decimal sums are exact, so the model does not depend on task order.
            sums = (
                F.sum(col(c).cast("decimal(28, 12)")).cast("double").alias(c)
                for c in "zn"
            )
            totals = deltas.groupBy("feature").agg(*sums).toArrow()
            mean_delta = (
                np.array([totals["z"].to_numpy(), totals["n"].to_numpy()]) / n_shards
            )
            state[:, totals["feature"].to_numpy()] += mean_delta
            broadcast_state.destroy()
    return QualityModel(featurizer, optimizer.weights(state))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for every row, based only on its full text.

    Identical texts get the same score, and null text is treated as empty. Duplicate rows and null
    IDs are preserved, other columns are ignored, and empty input returns no rows.
    """
    return docs.select(
        "doc_id", model.score(docs.sparkSession, text_or_empty()).alias("score")
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Return the rows that score at least ``min_score``, unchanged."""
    return docs.where(model.score(docs.sparkSession, text_or_empty()) >= min_score)


def _sample_training_examples(
    ws: Workspace, docs: DataFrame, labels: DataFrame, limit: int
) -> MeasuredTable:
    """Return each sampled document's ``text``, ``label`` and pseudorandom sort key ``place``."""
    texts = with_text_key(docs)
    valid_labels = ws.store(
        labels.selectExpr("bigint(doc_id) AS doc_id", "int(label) AS label")
        .where("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(expr("if(min(label) = max(label), min(label), null) AS label"))
        .where("label IS NOT NULL")
        .join(texts.select("doc_id").distinct().hint("merge"), "doc_id", "left_semi")
    )
    # Downsample first so that only about twice the limit reaches the final sort.
    sample_key = hash_to_uniform("doc_id")
    sampled = (
        valid_labels.frame.where(sample_key * valid_labels.rows < 2 * limit + 100)
        .orderBy(sample_key)
        .limit(limit)
    )
    examples = texts.join(broadcast(sampled), "doc_id")
    return ws.store(
        examples.selectExpr("xxhash64(text_key, doc_id) AS place", "text", "label")
    )


@dataclass(frozen=True)
class _ShardLearner:
    featurizer: Featurizer
    optimizer: FtrlOptimizer
    start: Broadcast[np.ndarray]

    def run(self, shards: GroupedData) -> DataFrame:
        """Train on each shard and return its per-feature deltas from the broadcast state."""
        schema = "feature bigint, z double, n double"
        return shards.applyInArrow(lambda shard: self._steps(shard), schema)

    def _steps(self, shard: pa.Table) -> pa.Table:
        _, unique_indices = np.unique(shard["place"].to_numpy(), return_index=True)
        examples = list(self._vectorized(shard.take(unique_indices).to_batches()))
        state = self.start.value.copy()
        for _ in range(self.optimizer.local_passes):
            for example in examples:
                self.optimizer.learn(state, *example)
        z, n = state - self.start.value
        updated = np.flatnonzero(n)
        return pa.table({"feature": updated, "z": z[updated], "n": n[updated]})

    def _vectorized(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        for batch in batches:
            for start, end in chunk_bounds(batch["text"]):
                rows, features, values = self.featurizer.vectors(
                    batch["text"][start:end]
                )
                row_bounds = pairwise(rows.searchsorted(np.arange(end - start + 1)))
                labels = batch["label"][start:end].to_pylist()
                for (lo, hi), label in zip(row_bounds, labels, strict=True):
                    yield features[lo:hi], values[lo:hi], label
