"""Tests for basket construction, pagination and size statistics."""

import pytest

from pannier import Baskets, orient_pairs
from pannier.operators.baskets import paginate_baskets, basket_stats
from tests.support import EDGE_CASE_IDS, as_baskets, frame, collect_rows


def test_from_pairs_groups_by_either_column(spark):
    rows = [("u", "2"), ("u", "11"), ("u", "11"), ("", "2"), (None, "2"), ("v", None)]
    pairs = frame(spark, rows, "user_id string, business_id string")
    by_user, by_business = (
        Baskets.from_pairs(orient_pairs(pairs, case)) for case in (1, 2)
    )
    assert set(collect_rows(by_user.lists())) == {("u", ("11", "2")), ("", ("2",))}
    assert set(collect_rows(by_business.lists())) == {("2", ("", "u")), ("11", ("u",))}
    assert by_user.count() == 2


def test_from_lists_drops_nulls_duplicates_and_empty_baskets(spark):
    rows = [(1, ["b", None, "a", "b"])] * 2 + [
        (2, []),
        (3, None),
        (4, [None]),
        (None, ["a"]),
    ]
    baskets = Baskets.from_lists(
        frame(spark, rows, "basket_id int, members array<string>")
    )
    assert collect_rows(baskets.lists()) == {(1, ("a", "b")): 1}
    assert baskets.count() == 1


def test_stats_report_basket_count_and_max_size(spark):
    assert collect_rows(basket_stats(as_baskets(spark, ["123", "45", "6789"]))) == {
        (3, 4): 1
    }


def test_paginates_baskets_in_sorted_order(spark, either_scale):
    sets = [EDGE_CASE_IDS[:size] for size in (1, 4, 5, 8, len(EDGE_CASE_IDS))]
    assert set(
        collect_rows(paginate_baskets(as_baskets(spark, sets), page_size=4))
    ) == {
        (
            basket_id,
            start // 4 + 1,
            tuple(sorted(members)[start : start + 4]),
            len(members),
        )
        for basket_id, members in enumerate(sets)
        for start in range(0, len(members), 4)
    }


@pytest.mark.parametrize("key", ["support", "`two words`"])
def test_rejects_reserved_or_invalid_key_names(spark, key):
    with pytest.raises(ValueError, match="other names"):
        Baskets(frame(spark, [], f"{key} int, item string"))
