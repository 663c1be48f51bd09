"""Tests for language identification on unseen texts, including with overloaded Bloom filters."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from pannier.llm.language import (
    BloomFilterLayout,
    LanguageModel,
    identify_languages,
    train_language_model,
)
from tests.llm.support import documents

N_LANGUAGES = 11


def made_up_text(seed, n_words=40):
    """Generate synthetic text. Each language draws its own syllables from a shared alphabet."""
    language_rng = random.Random(seed % N_LANGUAGES)
    text_rng = random.Random(seed)
    syllables = [
        "".join(language_rng.choices("aeioubdklmnrstéñßж", k=2)) for _ in range(12)
    ]
    return " ".join("".join(text_rng.choices(syllables, k=3)) for _ in range(n_words))


def training_docs(spark):
    docs = documents(spark, [*map(made_up_text, range(330)), None, ""])
    return docs.withColumn(
        "lang", expr(f"if(doc_id = 5, null, 'l' || doc_id % {N_LANGUAGES})")
    )


@pytest.mark.parametrize("bits", [22, 12])
def test_identifies_language_of_unseen_texts(spark, tmp_path, bits):
    path = str(tmp_path / "model")
    train_language_model(training_docs(spark), BloomFilterLayout(bits=bits)).save(
        spark, path
    )
    model = LanguageModel.load(spark, path)
    assert (model.false_positive_rates.min() > 0.1) == (bits == 12)
    rows = [(seed, made_up_text(seed).title()) for seed in range(1000, 1100)]
    rows += [rows[0], (2002, f"{made_up_text(1, 500)} {made_up_text(2002, 300_000)}")]
    predictions = identify_languages(documents(spark, rows), model).collect()
    assert [row.lang_pred for row in predictions] == [
        f"l{s % N_LANGUAGES}" for s, _ in rows
    ]
    assert all(0 < row.score <= 1 for row in predictions)


def test_evidence_corrects_for_bloom_filter_false_positives(spark):
    model = train_language_model(
        training_docs(spark), BloomFilterLayout(orders=(5,), bits=12)
    )
    out_of_vocab_text = "".join(random.Random(0).choices("cfghjpqvwxyz", k=50_000))
    assert model.false_positive_rates.min() > 0.05
    assert np.all(
        model.evidence(pa.array([out_of_vocab_text])) < 0.015 * len(out_of_vocab_text)
    )


def test_texts_without_letters_are_undetermined_and_ties_prefer_majority_language(
    spark,
):
    docs = documents(spark, ["aaa aaa aaa", "bbb"]).withColumn(
        "lang", expr("left(text, 1)")
    )
    texts = documents(
        spark, [(0, None), (1, ""), (2, "12 ?! € ²"), (3, "語"), (None, "BBB")]
    )
    assert identify_languages(texts, train_language_model(docs)).collect() == [
        *((doc_id, "und", 0.0) for doc_id in range(3)),
        (3, "a", 0.0),
        (None, "b", 1.0),
    ]


def test_model_trained_on_empty_table_predicts_undetermined(spark):
    empty_docs = documents(spark, []).withColumn("lang", lit("a"))
    model = train_language_model(empty_docs)
    assert identify_languages(empty_docs, model).collect() == []
    assert identify_languages(documents(spark, ["abc"]), model).collect() == [
        (0, "und", 0.0)
    ]
