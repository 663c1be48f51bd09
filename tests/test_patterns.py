"""Check the top-k, coverage, graph and similarity operators against brute-force references."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise, repeat

import pytest

from pannier.operators import selection
from pannier.operators.coverage import covering_itemsets
from pannier.operators.graph import connected_components, dense_core
from pannier.operators.similarity import similar_baskets
from tests.support import (
    as_baskets,
    as_list_baskets,
    frame,
    frequent_sets,
    random_sets,
    collect_rows,
)


def rank_itemsets(supports, limit):
    ranked = sorted(
        (-n, len(items), items) for items, n in supports.items() if len(items) > 1
    )
    return [
        (rank, itemset, k, -n) for rank, (n, k, itemset) in enumerate(ranked[:limit], 1)
    ]


@pytest.mark.parametrize("limit", [1, 150, 100_000])
def test_top_itemsets_match_brute_force(spark, monkeypatch, limit):
    monkeypatch.setattr(selection, "_FIRST_GUESS", 4)
    sets = random_sets(seed=12) + [set("uvwxyz")] * 9
    result_df = selection.top_itemsets(as_list_baskets(spark, sets), limit)
    assert sorted(collect_rows(result_df)) == rank_itemsets(
        frequent_sets(sets, 1), limit
    )


def test_top_itemsets_do_not_enumerate_all_subsets_of_repeated_wide_basket(spark):
    sets = [{f"i{n}" for n in range(36)}] * 3
    result_df = selection.top_itemsets(as_list_baskets(spark, sets), 700)
    assert sorted(collect_rows(result_df)) == rank_itemsets(
        frequent_sets(sets, 1, max_size=3), 700
    )


@pytest.mark.parametrize(("min_support", "limit"), [(4, 6), (13, 10), (22, 10)])
def test_covering_itemsets_match_greedy_reference(
    spark, either_scale, min_support, limit
):
    sets = random_sets(seed=13, widest=11)
    cells = {
        items: {
            (n, item)
            for n, basket in enumerate(sets)
            if set(items) <= basket
            for item in items
        }
        for items in frequent_sets(sets, min_support)
        if len(items) > 1
    }
    covered, expected = set(), []
    for rank in range(1, min(limit, len(cells)) + 1):
        best = min(
            cells, key=lambda items: (-len(cells[items] - covered), len(items), items)
        )
        if gain := len(cells[best] - covered):
            covered |= cells[best]
            expected.append((rank, best, gain, len(covered)))
    result_df = covering_itemsets(as_baskets(spark, sets), min_support, limit)
    assert sorted(collect_rows(result_df)) == expected


@pytest.mark.parametrize("min_degree", [3, 9])
def test_dense_core_matches_k_core_reference(spark, either_scale, min_degree):
    sets = random_sets(seed=14, count=60, n_items=70, widest=6)
    core = edges = {
        (str(basket_id), item)
        for basket_id, members in enumerate(sets)
        for item in members
    }
    for _ in edges:
        left_degree, right_degree = Counter(a for a, _ in core), Counter(
            b for _, b in core
        )
        core = {
            (a, b)
            for a, b in core
            if min(left_degree[a], right_degree[b]) >= min_degree
        }
    edges_df = frame(
        spark, [*edges, *edges, (None, "1"), ("1", None)], "left string, right string"
    )
    assert collect_rows(dense_core(edges_df, min_degree)) == {
        (a, b, left_degree[a], right_degree[b]): 1 for a, b in core
    }
    assert bool(core) == (min_degree == 3)


def test_long_chains_stars_and_cliques_are_each_one_component(spark):
    shuffled_chain = [f"s{n}" for n in range(1000)]
    sorted_chain = [f"r{n:05}" for n in range(20_000)]
    random.Random(15).shuffle(shuffled_chain)
    star = ["z", *"mnop"]
    clique = ["", "a", "A", "é"]
    edges = [
        *pairwise(shuffled_chain),
        *pairwise(sorted_chain),
        *combinations(clique, 2),
    ]
    edges += [("a", ""), ("a", "a"), *((star[0], leaf) for leaf in star[1:])]
    expected = []
    for nodes in (shuffled_chain, sorted_chain, star, clique):
        expected += zip(nodes, repeat(min(nodes)), repeat(len(nodes)))
    result_df = connected_components(frame(spark, edges, "first string, second string"))
    assert collect_rows(result_df) == dict.fromkeys(expected, 1)


@pytest.mark.parametrize("bound", [Fraction(1, 3), Fraction(3, 5), Fraction(1)])
def test_similar_baskets_match_brute_force_jaccard(spark, at_scale, bound):
    sets = random_sets(seed=16, n_items=12, widest=14)
    sets += sets[:5]
    assert collect_rows(
        similar_baskets(as_baskets(spark, sets), bound, min_size=3)
    ) == {
        (i, j, len(a & b), len(a & b) / len(a | b)): 1
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if min(len(a), len(b)) >= 3 and Fraction(len(a & b), len(a | b)) >= bound
    }
