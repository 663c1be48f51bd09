"""Tests for closed itemsets and sequences on inputs with too many frequent itemsets to list."""

import random
from collections import Counter
from datetime import UTC, datetime, timedelta

from pannier import closed_itemsets, maximal_itemsets
from pannier.operators.closed import complete_groups
from pannier.operators.temporal import frequent_sequences
from tests import definitions
from tests.support import (
    as_baskets,
    frame,
    frequent_sets,
    random_sets,
    collect_rows,
    collect_supports,
)


def test_large_biclique_yields_one_row_in_either_orientation(spark):
    many_items = tuple(f"u{n:02}" for n in range(60))
    few_items = tuple("abcde")
    assert collect_supports(
        closed_itemsets(as_baskets(spark, [many_items] * 5), 5)
    ) == {many_items: 5}
    assert collect_supports(
        maximal_itemsets(as_baskets(spark, [few_items] * 60), 5)
    ) == {few_items: 60}
    groups_df = complete_groups(as_baskets(spark, [many_items] * 5), 5)
    assert collect_rows(groups_df) == {(many_items, 60, 5, tuple(range(5))): 1}


def test_closed_and_maximal_itemsets_match_brute_force(spark, either_scale):
    sets = random_sets(seed=21, count=60) + [set("uvwxyz")] * 3 + [set("uvw1")] * 2
    sets = [basket | {"everywhere"} for basket in sets]
    frequent = frequent_sets(sets, 3)
    max_superset_support = Counter()
    for items, support in frequent.items():
        for i in range(len(items)):
            subset = items[:i] + items[i + 1 :]
            max_superset_support[subset] = max(max_superset_support[subset], support)
    baskets = as_baskets(spark, sets)
    closed = {
        items: n for items, n in frequent.items() if max_superset_support[items] < n
    }
    assert collect_supports(closed_itemsets(baskets, 3)) == closed
    maximal = {
        items: n for items, n in frequent.items() if not max_superset_support[items]
    }
    assert collect_supports(maximal_itemsets(baskets, 3)) == maximal


def test_frequent_sequences_with_many_shared_items_and_tied_timestamps(spark):
    rng = random.Random(22)
    start = datetime(2024, 1, 1, tzinfo=UTC)
    visits = [
        (
            0,
            f"u{user}",
            f"b{n}",
            start + timedelta(days=rng.randrange(20) + n // 3),
            start,
        )
        for user in range(5)
        for n in [*range(40), *range(5)]
    ]
    events_df = frame(
        spark, [row[1:4] for row in visits], "owner string, item string, at timestamp"
    )
    expected = Counter(definitions.visit_sequences({"visits": visits}))
    assert collect_rows(frequent_sequences(events_df, 5)) == expected
    assert max(k for _, k, _ in expected) > 2
