"""Test tiled top-k search against a brute-force ranking by inner product."""

import random

import pytest

from pannier.llm import search
from pannier.llm.search import top_k_search


def table(spark, rows, element_type="bigint"):
    vectors = spark.createDataFrame(
        rows, f"vec_id bigint, embedding array<{element_type}>"
    )
    return vectors.selectExpr("*", "'x' AS block", "'x' AS shard", "'x' AS score")


def brute_force_top_k(queries, vectors, k):
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, v)), i)
            for i, v in vectors
            if i != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


@pytest.mark.parametrize("scale", [1, 2**28 + 1])
def test_tie_breaking_is_consistent_across_tiles_shards_and_merges(
    spark, monkeypatch, scale
):
    limits = {
        "GROUP_BYTES": 2000,
        "TILE_QUERIES": 3,
        "TILE_VECTORS": 8,
        "MERGE_FAN_IN": 3,
    }
    for name, value in limits.items():
        monkeypatch.setattr(search, name, value)
    rng = random.Random(0)
    lengths = rng.choices([0, 2, 4, 4, 4], k=200)
    embeddings = [[scale * rng.randint(-2, 2) for _ in range(n)] for n in lengths]
    vectors = list(
        zip(rng.sample(range(-150, 150), 300), embeddings + [[2 * scale] * 4] * 100)
    )
    queries = vectors[::5]
    result_df = top_k_search(
        table(spark, queries), table(spark, vectors), 5, exclude_own_id=True
    )
    assert sorted(result_df.collect()) == sorted(brute_force_top_k(queries, vectors, 5))


def test_multi_wave_search_matches_single_pass(spark, monkeypatch):
    rng = random.Random(1)
    vectors = [(n, [rng.randint(-3, 3) for _ in range(4)]) for n in range(60)]
    # Each query ID has several vectors, which run in different task waves but share one top-k list.
    queries = table(spark, [(n % 7, vector) for n, vector in vectors])
    single_pass_rows = top_k_search(queries, table(spark, vectors), 5).collect()
    for name, value in {
        "GROUP_BYTES": 1500,
        "WAVE_TASKS_PER_CORE": 0,
        "MERGE_FAN_IN": 2,
    }.items():
        monkeypatch.setattr(search, name, value)
    multi_wave_rows = top_k_search(queries, table(spark, vectors), 5).collect()
    assert len(multi_wave_rows) == 7 * 5
    assert sorted(multi_wave_rows) == sorted(single_pass_rows)


def test_handles_invalid_rows_duplicates_and_fewer_than_k_vectors(spark):
    rows = [(0, [1.0, 0.5]), (0, [1.0, 0.5]), (1, [-2.0]), (2, None), (3, [None, 1.0])]
    rows += [(4, [float("nan")]), (5, [float("-inf")]), (None, [9.0])]
    vectors = table(spark, rows, "float")
    expected = [(0, 1, 0, 1.25), (0, 2, 1, -2.0), (1, 1, 1, 4.0), (1, 2, 0, -2.0)]
    assert sorted(top_k_search(vectors, vectors, 5).collect()) == expected


def test_clamps_scores_on_int64_overflow(spark):
    vectors = table(spark, [(0, [2**62, 2**62]), (1, [3, -3]), (2, [-(2**62), 0])])
    rows = (
        top_k_search(vectors.where("vec_id = 0"), vectors, 3).orderBy("rank").collect()
    )
    assert [row.score for row in rows] == [2**63 - 1, 0, 1 - 2**63]


def test_returns_no_rows_without_queries_or_candidates(spark):
    empty_df = table(spark, [])
    one_row_df = table(spark, [(0, [1])])
    for queries, vectors in (
        (empty_df, one_row_df),
        (one_row_df, empty_df),
        (one_row_df, one_row_df),
    ):
        assert top_k_search(queries, vectors, 5, exclude_own_id=True).collect() == []
