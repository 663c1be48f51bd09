"""Test signatures, union-find and near-duplicate grouping against reference implementations."""

import random

import numpy as np
import pytest

from pannier.llm.arrays import GOLDEN_GAMMA, mix64
from pannier.llm.execution import workspace
from pannier.llm.near_duplicates import (
    min_band_count,
    drop_near_duplicates,
    find_near_duplicates,
)
from pannier.llm.superminhash import superminhash
from pannier.llm.union_find import find_roots
from pannier.runtime import literal_rows
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    find_components,
    documents,
    near_duplicate_components,
    random_text,
    make_shingles,
)


def signature_without_early_stopping(elements, width):
    signature = [2**64 - 1] * width
    for element in elements.tolist():
        permutation = list(range(width))
        for rank in range(width):
            bits = int(
                mix64(
                    np.array([(element + (rank + 1) * GOLDEN_GAMMA) % 2**64], np.uint64)
                )[0]
            )
            swap_index = rank + ((bits >> 40) * (width - rank) >> 24)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            value = rank << 40 | bits % 2**40
            signature[permutation[rank]] = min(signature[permutation[rank]], value)
    return signature


def test_early_stopping_does_not_change_signatures():
    sizes = np.array([1, 0, 2, 7, 40, 300])
    elements = np.random.default_rng(0).integers(
        2**64, size=sizes.sum(), dtype=np.uint64
    )
    sets = np.split(elements, np.cumsum(sizes)[:-1])
    expected = [signature_without_early_stopping(members, 16) for members in sets]
    assert superminhash(elements, sizes, 16).tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(1).integers(2**64, size=(3000, 40), dtype=np.uint64)
    sides = unions[:, :30], unions[:, 10:]
    left, right = (superminhash(side.ravel(), np.full(3000, 30), 64) for side in sides)
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * (0.5 * 0.5 / 64)


def test_band_count_depends_on_threshold():
    assert [min_band_count(threshold, 1e-6) for threshold in (0.8, 0.85, 1)] == [
        35,
        24,
        1,
    ]
    with pytest.raises(ValueError):
        min_band_count(0, 1e-6)


def test_union_find_across_many_partitions(spark, shuffled_joins):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 160)),
        (7, 7),
        (900, 901),
    ]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        with workspace(spark) as ws:
            roots = find_roots(ws, literal_rows(spark, edges, "a bigint, b bigint"))
            actual = dict(roots.frame.collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected = find_components({node for edge in edges for node in edge}, edges)
    assert actual == {node: root for node, root in expected.items() if node != root}


def make_text_variants(seed, count, n_words):
    """Return a base text and variants of varying similarity, made by editing random earlier ones."""
    rng = random.Random(seed)
    variants = [random_text(seed, n_words).split()]
    for i in range(count):
        words = list(rng.choice(variants))
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = f"edit{i}"
        variants.append(words[rng.randrange(3) :])
    return [" ".join(words) for words in variants]


def test_groups_match_all_pairs_comparison(spark, shuffled_joins):
    texts = [
        *make_text_variants(0, 150, 120),
        *make_text_variants(1, 60, 60),
        *make_text_variants(2, 20, 400),
        *EDGE_CASE_TEXTS * 2,
    ]
    texts += [
        f"{random_text(3, 40)} {random_text(seed, seed % 9)}"
        for seed in range(100, 160)
    ]
    texts += [texts[0].upper()] * 40 + ["É a", "é A", "é\na"]
    texts += [long_text := random_text(4, 300_000), long_text[:-50_000]]
    random.Random(5).shuffle(texts)
    expected = near_duplicate_components(dict(enumerate(texts)), 85)
    assert sorted(find_near_duplicates(documents(spark, texts), 0.85).collect()) == [
        (doc_id, len(make_shingles(text)), expected[doc_id], expected[doc_id] == doc_id)
        for doc_id, text in enumerate(texts)
    ]


def test_threshold_is_inclusive_and_one_row_per_group_is_kept(spark):
    first = random_text(0, 24).split()
    second = random_text(1, 24).split()
    texts = [first, first[:20], second, second[:19]]
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    docs = documents(
        spark, [*rows, *rows[:2], (None, rows[0][1]), (8, None), (9, None)]
    )
    deduped_df = drop_near_duplicates(docs, 0.8)
    assert deduped_df.columns == docs.columns
    assert [row.doc_id for row in deduped_df.orderBy("doc_id").collect()] == [
        None,
        0,
        2,
        3,
        8,
        9,
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
