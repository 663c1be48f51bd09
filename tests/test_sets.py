"""Tests for itemset transformations and support counting."""

from itertools import combinations

import pytest

from pannier import containment_join, itemset_support
from pannier.operators import sets as ops
from tests.support import (
    EDGE_CASE_IDS,
    as_baskets,
    make_itemsets_df,
    random_sets,
    collect_rows,
    support,
    collect_supports,
)


def test_canonicalizes_and_formats_itemsets(spark):
    itemsets_df = make_itemsets_df(
        spark, [["2", "11", None, "1", "100", "2"], ["o'hara"], [], [None], None]
    )
    assert set(
        collect_rows(ops.format_itemsets(ops.canonical_itemsets(itemsets_df)))
    ) == {
        (("1", "100", "11", "2"), 4, "('1', '100', '11', '2')"),
        (("o'hara",), 1, "('o'hara')"),
    }


def test_itemsets_are_sorted_by_size_and_items_not_formatted_text(spark):
    expected = [(item,) for item in sorted(EDGE_CASE_IDS)] + [
        *combinations(sorted(EDGE_CASE_IDS), 2)
    ]
    ordered_df = ops.order_itemsets(
        ops.distinct_itemsets(make_itemsets_df(spark, expected[::-1]))
    )
    assert sorted(collect_rows(ordered_df.select("place", "itemset"))) == list(
        enumerate(expected, 1)
    )


def test_group_by_size_sorts_itemsets_and_round_trips(spark):
    itemsets_df = ops.distinct_itemsets(
        make_itemsets_df(spark, [["c"], ["a"], ["b"], ["b", "a"]])
    )
    levels_df = ops.group_by_size(itemsets_df)
    assert set(collect_rows(levels_df)) == {
        (1, 3, (("a",), ("b",), ("c",))),
        (2, 1, (("a", "b"),)),
    }
    assert collect_rows(
        ops.flatten_levels(levels_df).select("itemset", "k")
    ) == collect_rows(itemsets_df)
    assert set(collect_rows(ops.group_by_size(itemsets_df, page_size=2))) == {
        (1, 1, 2, (("a",), ("b",))),
        (1, 2, 1, (("c",),)),
        (2, 1, 1, (("a", "b"),)),
    }


@pytest.mark.parametrize("k", [1, 2, 4, 5])
def test_k_subsets_returns_all_combinations(spark, k):
    actual = collect_rows(ops.k_subsets(make_itemsets_df(spark, [list("1234")]), k))
    assert actual == {(subset,): 1 for subset in combinations("1234", k)}


def test_distinct_items_returns_each_item_once(spark):
    itemsets_df = make_itemsets_df(spark, [["1", "2"], ["2", "3"], ["3", "4"]])
    assert collect_rows(ops.distinct_items(itemsets_df)) == {
        (item,): 1 for item in "1234"
    }


def test_containment_and_support_match_brute_force(spark, either_scale):
    transactions = random_sets(seed=7, widest=14)
    itemsets = [
        sorted(items)
        for items in random_sets(seed=8, count=40, widest=3) + transactions[:15]
    ]
    itemsets += [["1", "unknown"], ["unknown"]]
    itemsets_df = make_itemsets_df(
        spark, itemsets + [[None, *items[::-1]] for items in itemsets] + [None, []]
    )
    baskets = as_baskets(spark, transactions)
    assert collect_rows(containment_join(baskets, itemsets_df)) == {
        (tuple(itemset), len(itemset), basket_id): 1
        for itemset in itemsets
        for basket_id, items in enumerate(transactions)
        if set(itemset) <= items
    }
    expected = {tuple(itemset): support(transactions, itemset) for itemset in itemsets}
    assert collect_supports(itemset_support(baskets, itemsets_df)) == expected
