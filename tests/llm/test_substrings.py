"""Test seed-and-extend substring deduplication against a brute-force n-gram reference."""

import random

import pytest

from pannier.llm.substrings import find_repeats, remove_repeats
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    deduplicate_words,
    split_words,
)
from tests.support import collect_stage_metrics


def assert_exact_deduplication(spark, rows, min_words):
    result = remove_repeats(documents(spark, rows), min_words).collect()
    assert sorted((row.doc_id, split_words(row.text)) for row in result) == sorted(
        deduplicate_words(rows, min_words)
    )
    for row in result:
        assert row.n_words == len(split_words(row.row.text))
        assert row.n_removed == row.n_words - len(split_words(row.text))
        assert row.n_removed or row.text == row.row.text
        assert row.row.n_words == "n_words"


@pytest.mark.parametrize(("min_words", "vocabulary"), [(1, 2000), (4, 7), (13, 2)])
def test_small_vocabularies_with_many_partial_matches(
    spark, shuffled_joins, min_words, vocabulary
):
    rows = [
        (seed * 37 % 101 - 50, random_text(seed, seed * 3, vocabulary))
        for seed in range(60)
    ]
    assert_exact_deduplication(spark, rows, min_words)


@pytest.mark.parametrize("min_words", [13, 50])
def test_deduplicates_spliced_passages_and_edge_case_rows(spark, min_words):
    rng = random.Random(1)
    source = random_text(0, 400).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "la " * 300,
        "la " * 70,
        random_text(1, 400_000),
    ]
    texts.append(texts[-1][1_000_000:1_100_000])
    for seed in range(60):
        starts = [rng.randrange(350) for _ in range(3)]
        spans = [
            source[start : start + rng.randrange(2 * min_words)] for start in starts
        ]
        texts.append(
            f"\n{random_text(seed + 2, seed % 3)}\t ".join(map(" ".join, spans))
        )
    rows = list(enumerate(texts))
    assert_exact_deduplication(
        spark, [*rows, rows[-1], rows[20], (30, texts[40])], min_words
    )


def test_deduplicates_periodic_texts_with_varying_run_lengths(spark):
    rng = random.Random(2)
    patterns = ["a ", "a b ", "a a b ", "a b a c ", "a a a a a a a b "]
    texts = [
        "".join(rng.choice(patterns) * rng.randrange(2 + n // 3) for _ in range(4))
        for n in range(90)
    ]
    assert_exact_deduplication(spark, list(enumerate(texts)), 13)


def test_duplicate_spans_are_maximal_and_include_source_id(spark):
    passage = random_text(0, 40)
    texts = [
        f"a b {passage} c",
        f"d\n\n{passage}\ne  f",
        f"{random_text(1, 20)} " * 2,
        passage,
    ]
    docs = documents(spark, [*enumerate(texts[:3]), (None, passage)])
    spans = (
        find_repeats(docs, 13).select("doc_id", "start", "end", "source_id").collect()
    )
    assert spans == [(1, 1, 41, 0)]
    deduped_texts = {row.doc_id: row.text for row in remove_repeats(docs, 13).collect()}
    assert deduped_texts == {0: texts[0], 1: "d\n\ne  f", 2: texts[2], None: passage}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_texts_without_duplicate_spans_are_not_shuffled(spark, shuffled_joins):
    rows = [(seed, random_text(seed, 500)) for seed in range(200)]
    rng = random.Random(3)
    rows += [(200 + n, rng.randbytes(20_000).hex()) for n in range(100)]
    rows.append((300, rows[0][1]))
    docs, deduped_rows = documents(spark, rows), []

    def run():
        deduped_rows.extend(remove_repeats(docs).select("doc_id", "text").collect())

    shuffle_bytes = sum(
        stage.shuffleWriteBytes() for stage in collect_stage_metrics(spark, run)
    )
    assert sorted(deduped_rows) == [*rows[:-1], (300, "")]
    assert shuffle_bytes < sum(len(text) for _, text in rows) / 5
