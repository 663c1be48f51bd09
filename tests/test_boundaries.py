"""Boundary tests using hand-computed data at and just beyond each analysis threshold."""

from datetime import UTC, datetime, timedelta

from pannier.plans.businesses import (
    cohesive_business_sets,
    outing_sets,
    rule_recommendations,
)
from pannier.plans.statements import association_rules, emerging_itemsets, rival_pairs
from pannier.sources.tables import SCHEMAS, table_path
from tests.support import frame, collect_rows

MIDYEAR = datetime(2024, 7, 1, tzinfo=UTC)
ONE_MICROSECOND = timedelta(microseconds=1)


def run_on_statements(spark, data_dir, analysis, later, earlier=()):
    baskets = [(MIDYEAR, items) for items in later] + [
        (MIDYEAR - ONE_MICROSECOND, items) for items in earlier
    ]
    rows = [
        (basket_id, closed_at, list(items))
        for basket_id, (closed_at, items) in enumerate(baskets)
    ]
    frame(spark, rows, SCHEMAS["baskets"]).write.parquet(
        table_path(data_dir, "baskets")
    )
    return set(collect_rows(analysis(spark, str(data_dir))))


def run_on_visits(spark, data_dir, analysis, baskets, visit_times=None):
    pairs = [
        (f"u{user}", business)
        for user, items in enumerate(baskets)
        for business in items
    ]
    rows = [
        (n, *pair, (visit_times or {}).get(pair[1]), MIDYEAR)
        for n, pair in enumerate(pairs)
    ]
    frame(spark, rows, SCHEMAS["visits"]).write.parquet(table_path(data_dir, "visits"))
    return set(collect_rows(analysis(spark, str(data_dir))))


def test_association_rule_confidence_threshold_is_inclusive(spark, tmp_path):
    actual = run_on_statements(
        spark, tmp_path, association_rules, ["ab"] * 5 + ["a"] * 5 + ["b"] * 6
    )
    assert actual == {(("a",), ("b",), 5, 0.5, 0.5 * 16 / 11)}


def test_emerging_itemset_growth_threshold_is_inclusive(spark, tmp_path):
    later = ["ab"] * 5 + ["a"] + list("cdef")
    earlier = ["ab"] * 6 + list("ghijklmnopqrst")
    actual = run_on_statements(spark, tmp_path, emerging_itemsets, later, earlier)
    assert actual == {(("a",), 1, 6, 6, "rising")}


def test_rival_pairs_expected_support_and_lift_thresholds_are_inclusive(
    spark, tmp_path
):
    baskets = ["ab"] * 5 + ["a"] * 15 + ["bc"] * 15 + ["c"] * 4 + ["d"]
    assert run_on_statements(spark, tmp_path, rival_pairs, baskets) == {
        ("a", "b", 5, 10.0, 0.5)
    }


def test_gap_of_exactly_four_hours_does_not_split_outing(spark, tmp_path):
    max_gap = timedelta(hours=4)
    visit_times = {
        "a": MIDYEAR - max_gap,
        "b": MIDYEAR,
        "c": MIDYEAR + max_gap + ONE_MICROSECOND,
    }
    assert run_on_visits(spark, tmp_path, outing_sets, ["abc"] * 5, visit_times) == {
        (("a", "b"), 2, 5, 5)
    }


def test_cohesion_threshold_is_inclusive(spark, tmp_path):
    baskets = ["ab", "a", "cd", "c"] * 3 + ["c"]
    assert run_on_visits(spark, tmp_path, cohesive_business_sets, baskets) == {
        (("a", "b"), 2, 3, 0.5)
    }


def test_recommendation_confidence_threshold_is_inclusive(spark, tmp_path):
    actual = run_on_visits(
        spark, tmp_path, rule_recommendations, ["a"] * 5 + ["ab"] * 5 + ["b"] * 6
    )
    assert actual == {(f"u{user}", 1, "b", 0.5) for user in range(5)}
