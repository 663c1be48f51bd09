"""Tests for checkpointing, broadcast size checks and physical query plans."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from pannier import containment_join, mine, orient_pairs, runtime
from pannier.operators.containment import match_codes
from pannier.operators.growth import grow_itemsets
from pannier.operators.index import index_baskets
from pannier.operators.pairs import frequent_pairs
from pannier.operators.ranking import number_rows, top_per_group
from pannier.operators.threshold import Threshold
from pannier.runtime import checkpoint, join_with_key_counts, measure, shared_folder
from pannier.sources.tables import read_table
from tests.support import (
    as_baskets,
    make_itemsets_df,
    random_sets,
    collect_rows,
    session_settings,
    count_shuffled_rows,
    subsets,
)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_checkpoints_are_written_to_shared_folder(spark):
    checkpointed_df = checkpoint(spark.range(3))
    checkpoint_dir = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    assert checkpoint_dir.startswith(shared_folder(spark).removeprefix("file:"))
    assert any(Path(checkpoint_dir).glob("rdd-*/part-*"))
    assert "ReliableCheckpointRDD" in checkpointed_df.rdd.toDebugString().decode()


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_broadcast_depends_on_byte_size_not_row_count(spark, monkeypatch):
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 10_000)
    for length, expected_join in [(1, "BroadcastHashJoin"), (5000, "SortMergeJoin")]:
        payload = f"array(struct(repeat('x', {length}))) AS payload"
        table = measure(spark.range(3).selectExpr("id", payload))
        assert table.rows == 3
        assert expected_join in get_executed_plan(
            spark.range(10).join(table.for_join(), "id")
        )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_matches_regular_join(spark, at_scale, how):
    df = spark.range(300).selectExpr("if(id % 3 = 0, -1, id div 2) AS key", "id")
    key_counts = measure(df.groupBy("key").count().where("count > 1"))
    joined_df = join_with_key_counts(df, key_counts, ["key"], "count", how)
    assert "BroadcastHashJoin" in get_executed_plan(
        joined_df
    ) and "SortMergeJoin" in get_executed_plan(joined_df)
    assert collect_rows(joined_df) == collect_rows(
        df.join(key_counts.frame, "key", how)
    )


def test_containment_join_spreads_skewed_anchor_across_partitions(spark, at_scale):
    other_items = [f"i{n}" for n in range(4)]
    baskets = as_baskets(spark, [["anchor", *other_items]] * 50 + [other_items] * 50)
    itemsets_df = make_itemsets_df(
        spark, [["anchor", *subset] for subset in subsets(other_items)]
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        matches_df = containment_join(baskets, itemsets_df)
        rows = matches_df.withColumn("task", spark_partition_id()).collect()
    assert len(rows) == 50 * 15
    assert len({row.task for row in rows}) > 2


def test_item_lookup_spreads_skewed_item_across_partitions(spark, at_scale):
    index = index_baskets(as_baskets(spark, [["hot", f"i{n}"] for n in range(100)]))
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        enriched_df = index.items.describe(index.entries(), "code")
        rows = enriched_df.select(
            "code.*", spark_partition_id().alias("task")
        ).collect()
    assert sorted(row.support for row in rows) == [1] * 100 + [100] * 100
    assert len({row.task for row in rows if row.item == "hot"}) > 2


def test_row_numbers_are_ordered_when_group_spans_partitions(spark):
    df = spark.range(3000).selectExpr("if(id < 2000, 0, id) AS key", "id")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = number_rows(df, [desc("id")], ["key"])
        rows = numbered_df.withColumn("task", spark_partition_id()).collect()
    assert all(row.place == (1 if row.key else 2000 - row.id) for row in rows)
    assert len({row.task for row in rows if row.key == 0}) > 1


def test_top_per_group_applies_limit_before_shuffle(spark):
    top_df = top_per_group(
        spark.range(9).selectExpr("id % 2 AS key", "id"), ["key"], ["id"], 3
    )
    assert re.search(r"WindowGroupLimit .* Partial", get_executed_plan(top_df))


def test_scan_prunes_columns_and_pushes_down_null_filters(spark, supplied_tables):
    plan = get_executed_plan(
        orient_pairs(read_table(spark, str(supplied_tables / "sf0.001"), "visits"))
    )
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(business_id)]" in plan
    assert "ReadSchema: struct<user_id:string,business_id:string>" in plan


def test_mining_and_matching_avoid_python_udfs_and_cross_joins(
    spark, at_scale, monkeypatch
):
    plans, df_class = [], type(spark.range(0))

    def record_plan_and_checkpoint(df, original_checkpoint=df_class.checkpoint):
        plans.append(get_executed_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", record_plan_and_checkpoint)
    baskets = as_baskets(spark, random_sets(seed=19))
    checkpoint(mine(baskets, 5))
    checkpoint(containment_join(baskets, make_itemsets_df(spark, [["1", "2"]])))
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoopJoin|SinglePartition", str(plans)
    )


def test_millions_of_narrow_rows_are_not_broadcast(spark):
    assert not measure(spark.range(2_500_000)).fits_broadcast
    assert measure(spark.range(1000)).fits_broadcast


def test_growth_and_matching_prune_unrelated_baskets_before_shuffle(spark, at_scale):
    unrelated_baskets = [
        [f"a{n // 20}", f"b{n % 20}", f"c{(n // 20 + n) % 20}"] for n in range(400)
    ]
    index = index_baskets(as_baskets(spark, [*unrelated_baskets, "wxyz", "wxyz"]))
    pairs_df = checkpoint(frequent_pairs(index, Threshold(2)))
    results = []
    assert (
        count_shuffled_rows(
            spark, lambda: results.append(measure(grow_itemsets(index, pairs_df)))
        )
        < 300
    )
    assert (
        count_shuffled_rows(
            spark, lambda: results.append(measure(match_codes(index, results[0])))
        )
        < 300
    )
    assert [table.rows for table in results] == [11, 22]


def test_itemsets_that_cannot_match_wide_baskets_are_shuffled_once(spark, at_scale):
    narrow_baskets = [[f"a{n}", f"b{n}"] for n in range(100)]
    index = index_baskets(as_baskets(spark, [*narrow_baskets, "stuvwxyz"]))
    results = []
    encoded_df = index.items.encode(
        make_itemsets_df(spark, [*narrow_baskets, ["s", "t"], ["z"]])
    )
    itemsets = measure(
        encoded_df.selectExpr("codes", "explode(sequence(1, 100)) AS set_no")
    )
    assert index.wide.rows == 8
    assert (
        count_shuffled_rows(
            spark, lambda: results.append(measure(match_codes(index, itemsets)))
        )
        < 12_000
    )
    assert results[0].rows == 10_200


def test_temporary_settings_respect_session_overrides_and_revert_on_exit(spark):
    overridden_key, *default_keys = runtime.SMALL_GROUP_SETTINGS
    with session_settings(spark, {overridden_key: "7m"}):
        original_conf = spark.conf.getAll
        with pytest.raises(InterruptedError), runtime.many_small_groups(spark):
            assert spark.conf.get(overridden_key) == "7m"
            assert all(
                spark.conf.get(key) == runtime.SMALL_GROUP_SETTINGS[key]
                for key in default_keys
            )
            raise InterruptedError
        assert spark.conf.getAll == original_conf
