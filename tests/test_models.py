"""Test models against simple baselines on held-out data and on small edge-case inputs."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.ml.clustering import KMeans
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from pannier import Baskets, runtime
from pannier.functions.keys import last_code_point
from pannier.kernels import blocks
from pannier.models import neighbors
from pannier.models.code_table import learn_code_table
from pannier.models.fake_accounts import FakeAccountModel, account_features
from pannier.models.neighbors import NeighborModel
from pannier.models.segments import SegmentModel
from pannier.plans import learning
from pannier.plans.inputs import RECENT_FROM, statement_baskets
from pannier.sources.tables import read_table, table_path
from tests.support import (
    as_baskets,
    as_list_baskets,
    frame,
    frequent_sets,
    random_sets,
    collect_rows,
    count_shuffled_rows,
    support,
)


@pytest.fixture(scope="module")
def data_dir(supplied_tables):
    return str(supplied_tables / "sf0.01")


@pytest.fixture(scope="module")
def statements(spark, data_dir):
    """Return the train and test splits as dicts mapping each statement ID to its members."""
    is_test = col("closed_at") >= learning.TEST_STATEMENTS_FROM
    splits = ({}, {})
    for row in (
        read_table(spark, data_dir, "baskets").withColumn("is_test", is_test).collect()
    ):
        if members := set(row.members or []) - {None}:
            splits[bool(row.is_test)][row.basket_id] = members
    return splits


def rank_by_popularity(sets):
    counts = Counter(item for members in sets for item in members)
    return sorted(counts, key=lambda item: (-counts[item], item))


def top_missing_items(ranking, members, limit):
    return [item for item in ranking[: limit + len(members)] if item not in members][
        :limit
    ]


def test_basket_completion_beats_popularity_baseline(spark, data_dir, statements):
    train_baskets, test_baskets = statements
    ranking = rank_by_popularity(train_baskets.values())
    rows = learning.basket_completion_model(spark, data_dir).collect()
    assert {row.basket_id for row in rows} == {
        key for key, basket in test_baskets.items() if len(basket) > 1
    }
    hits = baseline_hits = 0
    for basket_id, held_out_item, suggestions in rows:
        members = test_baskets[basket_id]
        assert held_out_item == sorted(members)[basket_id % len(members)]
        assert (
            len(set(suggestions) - (members - {held_out_item})) == len(suggestions) == 5
        )
        hits += held_out_item in suggestions
        baseline_hits += held_out_item in top_missing_items(
            ranking, members - {held_out_item}, 5
        )
    assert hits > 2 * baseline_hits


def test_next_business_model_beats_popularity_baseline(spark, data_dir):
    visits_df = read_table(spark, data_dir, "visits").dropna()
    earlier = defaultdict(set)
    later = defaultdict(set)
    for row in visits_df.withColumn(
        "recent", col("visited_at") >= RECENT_FROM
    ).collect():
        (later if row.recent else earlier)[row.user_id].add(row.business_id)
    suggested = defaultdict(set)
    for user, _, business in learning.next_business_model(spark, data_dir).collect():
        suggested[user].add(business)
    assert suggested.keys() == earlier.keys()
    assert all(
        len(suggested[user] - visited) == 10 for user, visited in earlier.items()
    )
    ranking = rank_by_popularity(earlier.values())
    hits = sum(len(later[user] & suggested[user]) for user in earlier)
    baseline_hits = sum(
        len(later[u] & set(top_missing_items(ranking, earlier[u], 10))) for u in earlier
    )
    assert hits > 2 * baseline_hits


def test_suggest_returns_fewer_than_limit_only_when_candidates_are_exhausted(
    spark, tmp_path
):
    NeighborModel.train(as_baskets(spark, ["ab", "ab", "ab", "c", "c", "d"])).save(
        str(tmp_path)
    )
    model = NeighborModel.load(spark, str(tmp_path))
    actual = collect_rows(model.suggest(as_baskets(spark, ["b", "abc", "z"]), limit=2))
    assert sorted(actual) == [
        (0, 1, "a"),
        (0, 2, "c"),
        (1, 1, "d"),
        (2, 1, "a"),
        (2, 2, "b"),
    ]


@pytest.mark.parametrize(("sharpness", "floor"), [(1, 1), (2, 2)])
def test_suggestions_match_brute_force_scoring(
    spark, monkeypatch, request, sharpness, floor
):
    if floor == 2:
        request.getfixturevalue("at_scale")
    monkeypatch.setattr(neighbors, "FIRST_DEPTH", 1)
    monkeypatch.setattr(neighbors, "DEPTH_FACTOR", 4)
    sets = random_sets(seed=23, count=150, n_items=60, widest=7)
    counts = frequent_sets(sets, 1, max_size=2)
    scale = neighbors.SCORE_UNITS

    def score_item(basket, item):
        pair_counts = [
            (counts.get(tuple(sorted((member, item))), 0), member) for member in basket
        ]
        weights = (n / (counts[member,] + 5) for n, member in pair_counts if n >= floor)
        popularity_score = int(scale / 2 * (counts[item,] / len(sets)) ** sharpness)
        return popularity_score + sum(
            int(scale * weight**sharpness) for weight in weights
        )

    expected = []
    for basket_id, basket in enumerate(sets):
        ranked = sorted(
            (-score_item(basket, item), popularity_rank, item)
            for popularity_rank, item in enumerate(rank_by_popularity(sets))
            if item not in basket
        )
        expected += [
            (basket_id, rank, item) for rank, (_, _, item) in enumerate(ranked[:5], 1)
        ]
    baskets = as_baskets(spark, sets)
    model = NeighborModel.train(baskets, sharpness, min_pair_support=floor)
    assert collect_rows(model.suggest(baskets, limit=5)) == Counter(expected)


def test_single_class_labels_give_all_accounts_same_score(spark):
    labels_df = frame(
        spark, [("u", False), ("v", False), ("w", None)], "user_id string, fake boolean"
    )
    pairs_df = frame(
        spark, [(user, "b") for user in "uvw"], "user_id string, business_id string"
    )
    features_df = account_features(pairs_df, labels_df)
    scores_df = FakeAccountModel.train(features_df, labels_df).score(features_df)
    assert dict(scores_df.collect()) == dict.fromkeys("uvw", 0.25)


def test_segment_vocabulary_includes_all_items(spark):
    members_expr = "transform(sequence(0, 2999), n -> string(id * 3000 + n)) AS members"
    baskets = Baskets.from_lists(
        spark.range(90).selectExpr("id AS basket_id", members_expr)
    )
    vectors_df = SegmentModel.train(baskets, 2).stages.transform(baskets.lists())
    assert vectors_df.first().features.size == 270_000


def test_fake_accounts_score_higher_without_label_leakage(spark, data_dir, tmp_path):
    labels_df = read_table(spark, data_dir, "user_labels")
    labels = dict(labels_df.collect())
    scores = collect_rows(learning.fake_account_scores(spark, data_dir))
    fake_scores, genuine_scores = (
        [
            score
            for user, held_out, score in scores
            if held_out and labels.get(user) is label
        ]
        for label in (True, False)
    )
    u_statistic = sum(
        (a > b) + (a == b) / 2 for a in fake_scores for b in genuine_scores
    )
    assert u_statistic / (len(fake_scores) * len(genuine_scores)) > 0.85

    flipped_label = col("fake") != (last_code_point("user_id") % 2 == 1)
    labels_df.withColumn("fake", flipped_label).write.parquet(
        table_path(tmp_path, "user_labels")
    )
    read_table(spark, data_dir, "visits").write.parquet(table_path(tmp_path, "visits"))
    assert collect_rows(learning.fake_account_scores(spark, str(tmp_path))) == scores


def squared_spread(sets):
    counts = Counter(item for members in sets for item in members)
    return sum(count - count**2 / len(sets) for count in counts.values())


def test_segment_model_reduces_variance_and_assigns_new_baskets(
    spark, data_dir, statements, tmp_path
):
    members = statements[0] | statements[1]
    segments = defaultdict(list)
    for row in learning.basket_segments(spark, data_dir, str(tmp_path)).collect():
        assert row.n_members == len(members[row.basket_id])
        segments[row.segment].append(members[row.basket_id])
    assert sorted(segments) == list(range(6))
    assert sum(map(squared_spread, segments.values())) < 0.94 * squared_spread(
        members.values()
    )

    new_baskets = as_baskets(
        spark, [segments[segment][0] | {"never seen"} for segment in range(6)]
    )
    assigned = SegmentModel.load(str(tmp_path / "model")).assign(new_baskets)
    assert all(row.segment == row.basket_id for row in assigned.frame.collect())


def test_segments_are_mined_independently(spark, supplied_tables, tmp_path):
    small_data_dir = str(supplied_tables / "sf0.001")
    actual = collect_rows(
        learning.segment_itemsets(spark, small_data_dir, str(tmp_path))
    )
    model = SegmentModel.load(str(tmp_path / "model"))
    segments = defaultdict(list)
    for row in model.assign(statement_baskets(spark, small_data_dir)).frame.collect():
        segments[row.segment].append(set(row.members))
    expected = set()
    for segment, sets in segments.items():
        min_support = max(5, math.ceil(len(sets) / 10))
        level = singletons = frequent_sets(sets, min_support, max_size=1)
        while level:
            expected |= {
                (segment, items, len(items), n, len(sets)) for items, n in level.items()
            }
            candidates = [
                items + suffix
                for items in level
                for suffix in singletons
                if suffix[0] > items[-1]
            ]
            level = {
                items: n
                for items in candidates
                if (n := support(sets, items)) >= min_support
            }
    assert actual == dict.fromkeys(expected, 1)


def test_code_table_compresses_losslessly_and_finds_planted_itemsets(
    spark, either_scale
):
    planted = [("p", "q", "r", "s"), ("x", "y"), (), ()]
    noise = random_sets(seed=18, count=400, n_items=300, widest=3)
    sets = [basket | set(planted[n % 4]) for n, basket in enumerate(noise)]
    code_table = learn_code_table(as_list_baskets(spark, sets)).collect()
    counts = Counter(item for members in sets for item in members)
    covered_counts = Counter()
    for row in code_table:
        covered_counts.update(dict.fromkeys(row.itemset, row.usage))
    assert covered_counts == counts
    learned = {tuple(row.itemset): row.usage for row in code_table if row.k > 1}
    assert learned == dict.fromkeys(planted[:2], 100)

    baseline_bits = sum(
        count * math.log2(counts.total() / count) for count in counts.values()
    )
    encoded_bits = sum(row.usage * row.code_bits for row in code_table)
    assert sum(2**-row.code_bits for row in code_table) == pytest.approx(1)
    assert sum(row.bits_saved for row in code_table) == pytest.approx(
        baseline_bits - encoded_bits
    )
    assert encoded_bits < 0.85 * baseline_bits


def test_code_table_learns_all_itemsets_that_improve_compression(spark):
    planted = [tuple(f"{letter}{n}" for letter in "abc") for n in range(150)]
    sets = [{*planted[n % 150], f"once{n}"} for n in range(900)]
    code_table_df = learn_code_table(as_list_baskets(spark, sets)).where("k > 1")
    assert collect_rows(code_table_df.select("itemset", "usage")) == {
        (items, 6): 1 for items in planted
    }


def test_packed_baskets_give_same_code_table_with_less_shuffle(spark, monkeypatch):
    planted = ["pqr", "pq", "qr", "rs", ""]
    noise = random_sets(seed=5, count=400, n_items=300, widest=3)
    baskets = as_list_baskets(
        spark, [{*basket, *planted[n % 5]} for n, basket in enumerate(noise)]
    )
    code_tables = []

    def collect_code_table():
        code_tables.append(
            collect_rows(learn_code_table(baskets).select("itemset", "usage"))
        )

    monkeypatch.setattr(blocks, "PAIRS_AT_ONCE", 500)
    packed_shuffle_rows = count_shuffled_rows(spark, collect_code_table)
    # The singletons fit within this broadcast limit, but the entries after the first pass do not.
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 12_000)
    collect_code_table()
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 2000)
    join_shuffle_rows = count_shuffled_rows(spark, collect_code_table)
    assert code_tables[0] == code_tables[1] == code_tables[2]
    assert packed_shuffle_rows < join_shuffle_rows / 2


def test_suggest_bounds_shuffle_and_slicing_wide_baskets_preserves_results(
    spark, monkeypatch
):
    sets = random_sets(seed=29, count=1500, n_items=300, widest=9)
    baskets, results = as_baskets(spark, sets), []
    model = NeighborModel.train(baskets)

    def collect_suggestions():
        results.append(collect_rows(model.suggest(baskets, limit=2)))

    assert count_shuffled_rows(spark, collect_suggestions) < 35 * len(sets)
    monkeypatch.setattr(neighbors, "VOTES_PER_SLICE", 40)
    collect_suggestions()
    assert results[0] == results[1]
    assert results[0].total() == 2 * len(sets)


@pytest.fixture
def largest_tasks(monkeypatch):
    """Record the largest partition's row count for each k-means fit, with a low task size limit."""

    def record_and_fit(estimator, vectors_df, original_fit=KMeans.fit):
        partition_sizes_df = vectors_df.groupBy(spark_partition_id()).count()
        max_partition_sizes.append(partition_sizes_df.agg(F.max("count")).first()[0])
        return original_fit(estimator, vectors_df)

    max_partition_sizes = []
    monkeypatch.setattr("pannier.models.segments.TASK_BYTES", 50_000, raising=False)
    monkeypatch.setattr(KMeans, "fit", record_and_fit)
    return max_partition_sizes


def test_partition_size_stays_bounded_as_basket_count_grows(spark, largest_tasks):
    for count in (600, 2400):
        SegmentModel.train(as_list_baskets(spark, ["ab", "cd"] * (count // 2)), 2)
    assert largest_tasks[1] < 1.5 * largest_tasks[0]


def test_segment_itemsets_fits_kmeans_on_bounded_partitions(
    spark, tmp_path, largest_tasks
):
    rows = [(n, [f"a{n % 6}", f"b{n % 6}"]) for n in range(1800)]
    statements_df = frame(spark, rows, "basket_id bigint, members array<string>")
    statements_df.write.parquet(table_path(tmp_path, "baskets"))
    result_df = learning.segment_itemsets(spark, str(tmp_path)).where("k = 2")
    assert collect_rows(result_df.select("itemset", "support")) == {
        ((f"a{n}", f"b{n}"), 300): 1 for n in range(6)
    }
    assert max(largest_tasks) < 250
