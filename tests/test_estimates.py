"""Check estimates against exact results, and significance testing against planted itemsets."""

import random
from collections import Counter
from datetime import UTC

import pytest

from pannier import Baskets, MiningRequest, mine
from pannier.operators.estimates import forecast_itemset_counts, sampled_itemsets
from pannier.operators.significance import significant_itemsets
from pannier.plans.businesses import approx_business_support, itemset_count_forecast
from pannier.plans.inputs import user_baskets
from pannier.sources.tables import read_table
from tests.awkward_tables import make_edge_case_tables, write_tables
from tests.support import (
    as_baskets,
    as_list_baskets,
    collect_rows,
    session_settings,
    subsets,
    collect_supports,
)


def test_sampling_finds_frequent_itemsets_and_is_deterministic(spark, supplied_tables):
    baskets_df = read_table(spark, str(supplied_tables / "sf0.1"), "baskets").drop(
        "closed_at"
    )
    baskets = Baskets.from_lists(baskets_df)
    exact = collect_supports(mine(baskets, int(0.007 * baskets.count()) + 1))
    shares = {itemset: count / baskets.count() for itemset, count in exact.items()}
    actual = collect_rows(sampled_itemsets(baskets_df, sample_size=50_000, divisor=100))
    estimates = {itemset: share for itemset, _, share in actual}
    assert (
        {s for s, share in shares.items() if share >= 0.013}
        <= set(estimates)
        <= set(shares)
    )
    assert all(
        share == pytest.approx(shares[s], rel=0.3) for s, share in estimates.items()
    )
    assert (
        collect_rows(sampled_itemsets(baskets_df.repartition(3), 50_000, 100)) == actual
    )


@pytest.mark.parametrize("tables", ["supplied", "awkward"])
def test_approximate_supports_are_within_tolerance(
    spark, supplied_tables, tmp_path, tables
):
    data_dir = str(supplied_tables / "sf0.01")
    if tables == "awkward":
        data_dir = write_tables(
            spark, tmp_path, {"visits": make_edge_case_tables()["visits"]}
        )
    seen = set()
    for visit in read_table(spark, data_dir, "visits").dropna().collect():
        visited_at = visit.visited_at.astimezone(UTC)
        for period in ("all", f"{visited_at.year}-Q{(visited_at.month + 2) // 3}"):
            seen.add((visit.business_id, period, visit.user_id))
    expected = Counter(key[:2] for key in seen)
    estimates = {
        (b, period): n
        for b, period, n in collect_rows(approx_business_support(spark, data_dir))
    }
    assert estimates == pytest.approx(expected, rel=0.05)


def test_forecast_is_within_tolerance_and_deterministic(spark, supplied_tables):
    data_dir = str(supplied_tables / "sf0.01")
    supports = collect_supports(mine(user_baskets(spark, data_dir), 3)).values()
    expected = {
        min_support: sum(count >= min_support for count in supports)
        for min_support in (3, 5, 10)
    }
    forecast = dict(itemset_count_forecast(spark, data_dir).collect())
    assert forecast == pytest.approx(expected, rel=0.2)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "7"}):
        assert dict(itemset_count_forecast(spark, data_dir).collect()) == forecast


def test_forecast_handles_results_too_large_to_enumerate(spark):
    sets = [{f"a{n}" for n in range(40)}] * 3 + [{f"b{n}" for n in range(70)}] * 2
    forecast = dict(
        forecast_itemset_counts(as_baskets(spark, sets), [2, 3, 4]).collect()
    )
    assert forecast == pytest.approx({2: 2**63 - 1, 3: 2**40 - 1, 4: 0})


def test_forecast_detects_biclique_among_many_items(spark):
    biclique = [{f"a{n}" for n in range(40)}] * 3
    pairs = [{f"left{n}", f"right{n}"} for n in range(10_500)] * 3
    forecast = dict(
        forecast_itemset_counts(as_baskets(spark, biclique + pairs), [3, 4]).collect()
    )
    assert forecast == pytest.approx({3: 2**40 - 1 + 3 * 10_500, 4: 0}, abs=10)


def test_forecast_with_many_items_is_within_factor_of_two(spark, supplied_tables):
    data_dir = str(supplied_tables / "sf0.1")
    by_support = (
        mine(user_baskets(spark, data_dir), 3).groupBy("support").count().collect()
    )
    for min_support, estimate in itemset_count_forecast(spark, data_dir).collect():
        assert (
            1 / 2
            < estimate / sum(n for support, n in by_support if support >= min_support)
            < 2
        )


@pytest.mark.parametrize(
    ("max_size", "n_sets"), [(1, 10), (2, 55), (3, 175), (None, 1023)]
)
def test_budget_counts_only_itemsets_up_to_max_size(spark, max_size, n_sets):
    baskets = as_list_baskets(spark, ["abcdefghij"] * 2)
    MiningRequest(1, 2, max_size, budget=n_sets).check_budget(baskets)
    with pytest.raises(ValueError, match="over the budget"):
        MiningRequest(1, 2, max_size, budget=n_sets - 1).check_budget(baskets)


def test_only_planted_itemsets_are_significant(spark):
    rng = random.Random(17)
    popularity = {f"i{n}": 0.3 / (n + 1) ** 0.7 for n in range(150)}
    activity_levels = [rng.choice([0.5, 1, 2.5]) for _ in range(1500)]
    sets = [
        {i for i, p in popularity.items() if rng.random() < p * a}
        for a in activity_levels
    ]
    planted = {"", "i140", "o'hara"}
    for members in sets[:14]:
        members |= planted
    baskets = as_list_baskets(spark, sets)
    actual = significant_itemsets(
        baskets, min_support=8, false_discovery_rate=0.05
    ).collect()
    assert mine(baskets, 8).where("k > 1").count() > 100 * len(actual)
    assert {s for s in subsets(planted) if len(s) > 1} <= {
        tuple(row.itemset) for row in actual
    }
    assert all(len(planted & set(row.itemset)) > 1 for row in actual)
    assert all(row.expected < row.support and row.log10_p < -5 for row in actual)
