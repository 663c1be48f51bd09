"""Test that the classifier follows the published FTRL updates, generalises and is deterministic."""

import math

import numpy as np
import pytest

from pannier.llm import quality
from pannier.llm.quality import (
    FtrlOptimizer,
    QualityModel,
    drop_low_quality,
    score_quality,
    train_quality_model,
)
from pannier.runtime import literal_rows
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text


def make_synthetic_text(seed):
    """Return synthetic prose for even seeds and one of three low-quality patterns for odd seeds."""
    words = random_text(seed, 30 + seed % 40).split()
    low_quality_texts = [
        " | ".join(words),
        "!! ".join(words).upper(),
        f"{words[0]} " * len(words),
    ]
    return low_quality_texts[seed % 3] if seed % 2 else " ".join(words)


def make_labels_df(spark, rows):
    return literal_rows(spark, rows, "doc_id bigint, label int")


def test_ftrl_updates_match_scalar_reference():
    optimizer = FtrlOptimizer(alpha=0.5, beta=1, l1=0.2, l2=0.1)
    rng = np.random.default_rng(0)
    state = np.zeros((2, 6))
    z = [0.0] * 6
    n = [0.0] * 6

    def get_weight(i):
        shrunk = 0 if abs(z[i]) <= 0.2 else math.copysign(0.2, z[i]) - z[i]
        return shrunk / ((1 + math.sqrt(n[i])) / 0.5 + 0.1)

    for step in range(200):
        features, values = rng.choice(6, 3, replace=False), rng.random(3)
        optimizer.learn(state, features, values, step % 2)
        margin = sum(get_weight(i) * x for i, x in zip(features, values, strict=True))
        for i, x in zip(features, values, strict=True):
            gradient = (1 / (1 + math.exp(-margin)) - step % 2) * x
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / 0.5 * get_weight(i)
            n[i] += gradient**2
    assert optimizer.weights(state) == pytest.approx([get_weight(i) for i in range(6)])


def test_model_generalises_regardless_of_row_order_and_partitioning(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(quality, "SHARD_BYTES", 20_000)
    rows = [(doc_id, make_synthetic_text(doc_id)) for doc_id in range(400)]
    labels = make_labels_df(spark, [(doc_id, 1 - doc_id % 2) for doc_id in range(200)])
    model = train_quality_model(documents(spark, rows), labels, max_examples=150)
    retrained_model = train_quality_model(
        documents(spark, rows[::-1], 1), labels, max_examples=150
    )
    assert np.array_equal(model.weights, retrained_model.weights)

    model.save(spark, str(tmp_path / "model"))
    test_df = documents(spark, rows[200:])
    filtered_df = drop_low_quality(
        test_df, QualityModel.load(spark, str(tmp_path / "model")), 0.3
    )
    assert filtered_df.columns == test_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(200, 400, 2)
    )

    text_with_spam = random_text(0, 1000) + " spam" * 500_000
    scores = dict(
        score_quality(
            documents(spark, [*EDGE_CASE_TEXTS, text_with_spam]), model
        ).collect()
    )
    assert scores[0] == scores[1] == scores[2]
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[len(EDGE_CASE_TEXTS)] < 0.3


def test_all_rows_score_one_half_without_valid_labels(spark):
    docs = documents(spark, [(0, "a"), (1, "b"), (1, "b"), (2, None), (None, "c")])
    labels = make_labels_df(
        spark, [(0, None), (1, 0), (1, 1), (2, 7), (None, 1), (99, 1)]
    )
    scores = score_quality(docs, train_quality_model(docs, labels))
    assert [row.score for row in scores.collect()] == [0.5] * 5


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert (
        score_quality(
            docs, train_quality_model(docs, make_labels_df(spark, []))
        ).collect()
        == []
    )
