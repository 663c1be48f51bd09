"""Check every frequent itemset mining code path against a brute-force reference."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, size

from pannier import Baskets, frequent_itemsets, mine, mine_groups, mine_pairs
from pannier.operators import growth, wide
from pannier.operators.index import index_baskets
from tests.support import (
    EDGE_CASE_IDS,
    as_baskets,
    as_list_baskets,
    frame,
    frequent_sets,
    random_sets,
    collect_rows,
    stop,
    collect_supports,
)

PAIRS_SCHEMA = "user_id string, business_id string"


@pytest.mark.parametrize("build", [as_baskets, as_list_baskets])
def test_mining_matches_brute_force(spark, either_scale, build):
    sets = random_sets(seed=1)
    assert collect_supports(mine(build(spark, sets), 3)) == frequent_sets(sets, 3)


@pytest.mark.parametrize("min_support", [1, 2, 16, 17, 40])
def test_pair_supports_are_exact_when_most_baskets_are_wide(
    spark, at_scale, min_support
):
    sets = random_sets(seed=2, count=200, n_items=40, widest=16)
    expected = frequent_sets(sets, min_support, max_size=2)
    actual = mine_pairs(as_baskets(spark, sets), min_support).collect()
    assert sorted(
        (*sorted([row.first, row.second]), row.support) for row in actual
    ) == sorted((*pair, count) for pair, count in expected.items() if len(pair) == 2)
    assert actual and all(row.first_support == expected[(row.first,)] for row in actual)


@pytest.mark.parametrize("max_size", [1, 3, 4])
def test_max_size_applies_to_split_and_locally_mined_branches(
    spark, monkeypatch, max_size
):
    monkeypatch.setattr(growth, "SMALL_BRANCH_CELLS", 60)
    sets = random_sets(seed=3, widest=12)
    assert max(map(len, frequent_sets(sets, 3))) > max_size
    result_df = mine(as_baskets(spark, sets), 3, max_size)
    assert collect_supports(result_df) == frequent_sets(sets, 3, max_size)


def test_branches_can_be_split_to_full_depth(spark, monkeypatch):
    monkeypatch.setattr(growth, "SMALL_BRANCH_CELLS", 0)
    sets = random_sets(seed=4) + [set("uvwxyz")] * 3
    assert collect_supports(mine(as_baskets(spark, sets), 3)) == frequent_sets(sets, 3)


def test_repeated_large_basket_yields_all_subsets(spark):
    result_df = mine(as_baskets(spark, [{f"i{n}" for n in range(18)}] * 2), 2)
    totals_df = result_df.agg(
        F.count("*"), count_distinct("itemset"), F.sum("support"), F.max("k")
    )
    assert tuple(totals_df.first()) == (2**18 - 1, 2**18 - 1, 2 * (2**18 - 1), 18)


def test_branch_with_many_cooccurring_items_is_split(spark):
    common_items = [f"c{n}" for n in range(70)]
    sets = [{"hub", *common_items[start : start + 5]} for start in range(0, 70, 5)] * 2
    sets += [{item} for item in common_items] * 40
    assert collect_supports(mine(as_list_baskets(spark, sets), 2)) == frequent_sets(
        sets, 2
    )


def test_heavily_skewed_basket_is_not_expanded_into_pairs(spark, monkeypatch):
    n_items = 30_000
    pairs_df = spark.range(n_items).selectExpr(
        "explode(array(-1L, id div 2, (id + 1) div 2 + 1000000)) AS basket_id",
        "id AS item",
    )
    baskets = Baskets.from_pairs(pairs_df)
    index = index_baskets(baskets, 2)
    assert index.packed.agg(F.max(size("members"))).first()[0] == 2
    assert index.wide.rows == n_items
    monkeypatch.setattr(wide, "join_in_slices", stop)
    sizes = collect_rows(mine(baskets, 2).groupBy("k", "support").count())
    assert set(sizes) == {(1, 3, n_items), (2, 2, n_items - 1)}


def test_groups_are_mined_independently_with_per_group_thresholds(spark, either_scale):
    groups = {"big": random_sets(seed=5, count=95), "": random_sets(seed=6, count=12)}
    rows = [
        (g, n, item)
        for g, sets in groups.items()
        for n, s in enumerate(sets)
        for item in s
    ]
    baskets = Baskets.from_pairs(
        frame(spark, rows, "town string, basket_id int, item string")
    )
    assert set(
        collect_rows(mine_groups(baskets, ["town"], divisor=10, at_least=3))
    ) == {
        (town, itemset, len(itemset), count, len(groups[town]))
        for town, min_support in {"big": 10, "": 3}.items()
        for itemset, count in frequent_sets(groups[town], min_support).items()
    }


def test_mining_matches_mllib_on_supplied_statements(spark, supplied_tables):
    baskets_df = spark.read.parquet(str(supplied_tables / "sf0.01" / "baskets.parquet"))
    baskets = Baskets.from_lists(baskets_df.select("basket_id", "members"))
    model = FPGrowth(itemsCol="members", minSupport=39.5 / baskets.count()).fit(
        baskets.frame
    )
    expected = {
        tuple(sorted(row.items)): row.freq for row in model.freqItemsets.collect()
    }
    assert collect_supports(mine(baskets, 40)) == expected


@settings(
    max_examples=12,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    rows=st.lists(
        st.tuples(*[st.sampled_from([*EDGE_CASE_IDS[:6], None])] * 2), min_size=15
    ),
    min_support=st.integers(1, 3),
    case=st.sampled_from([1, 2]),
    method=st.sampled_from(["growth", "son"]),
    n_chunks=st.integers(1, 9),
)
@pytest.mark.filterwarnings("ignore:a chunk has a threshold of 1")
def test_every_case_and_method_matches_brute_force(
    spark, rows, min_support, case, method, n_chunks
):
    sets = {}
    for row in rows:
        if None not in row:
            sets.setdefault(row[case - 1], set()).add(row[2 - case])
    pairs_df = frame(spark, rows, PAIRS_SCHEMA)
    result_df = frequent_itemsets(
        pairs_df, min_support, case, method=method, n_chunks=n_chunks
    )
    assert collect_supports(result_df) == frequent_sets(sets.values(), min_support)


def test_items_sort_as_strings_regardless_of_column_type_or_name(spark):
    pairs_df = frame(spark, [(1, 2), (1, 11), (1, 11)], "support int, `part no` bigint")
    result_df = frequent_itemsets(pairs_df, 1, left="support", right="part no")
    assert collect_supports(result_df) == {("11",): 1, ("2",): 1, ("11", "2"): 1}


def test_raises_over_budget_and_returns_all_itemsets_within_budget(spark):
    pairs_df = frame(
        spark, [(user, str(n)) for user in "uv" for n in range(10)], PAIRS_SCHEMA
    )
    with pytest.raises(ValueError, match="about 1,023 sets"):
        frequent_itemsets(pairs_df, 2, budget=1000)
    assert frequent_itemsets(pairs_df, 2, budget=2000).count() == 1023


def test_empty_result_has_expected_schema(spark):
    result_df = frequent_itemsets(frame(spark, [("u", "b")], PAIRS_SCHEMA), 10**12)
    assert result_df.dtypes == [
        ("itemset", "array<string>"),
        ("k", "int"),
        ("support", "bigint"),
    ]
    assert result_df.isEmpty()


@pytest.mark.parametrize(
    "bad",
    [
        {"case": 3},
        {"case": True},
        {"min_support": 0},
        {"min_support": 2.5},
        {"max_size": 0},
        {"n_chunks": 0},
        {"method": "guess"},
        {"budget": 0},
    ],
)
def test_invalid_arguments_are_rejected_before_reading_data(bad):
    with pytest.raises(ValueError, match="must be"):
        frequent_itemsets(None, **{"min_support": 1, **bad})
