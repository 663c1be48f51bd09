"""Tests for table maintenance: upserts, failure recovery, incremental loads and deletes."""

import pyarrow.parquet as pq
import pytest

from pannier import runtime
from pannier.jobs import upkeep
from pannier.jobs.upkeep import BasketTable, FrequentSetTable
from pannier.plans.updates import frequent_sets_refresh
from pannier.sources.storage import Folder
from pannier.sources.tables import table_path
from pannier.streaming.pair_files import UserBaskets
from tests.support import (
    frame,
    frequent_sets,
    random_sets,
    collect_rows,
    session_settings,
    count_shuffled_rows,
    collect_stage_metrics,
    stop,
    collect_supports,
)

PAIRS_SCHEMA = "user_id string, business_id string"


def compute_expected_itemsets(pairs, min_support):
    baskets = {}
    for user, business in pairs:
        baskets.setdefault(user, set()).add(business)
    return frequent_sets(baskets.values(), min_support)


def test_merge_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    def open_table():
        return BasketTable(spark, str(tmp_path))

    open_table().merge(frame(spark, [("u", "b"), ("v", "b")], PAIRS_SCHEMA))
    updates_df = frame(
        spark, [("u", "a"), ("v", "b"), ("", "c"), (None, "c")], PAIRS_SCHEMA
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "publish_text", stop)
        open_table().merge(updates_df)
    assert set(collect_rows(open_table().baskets())) == {("u", ("b",)), ("v", ("b",))}

    changed_rows = collect_rows(open_table().merge(updates_df))
    assert set(changed_rows) == {
        ("u", ("a", "b"), 1, "updated"),
        ("", ("c",), 1, "inserted"),
    }
    assert open_table().merge(updates_df).isEmpty()
    assert set(collect_rows(open_table().baskets())) == {
        ("u", ("a", "b")),
        ("v", ("b",)),
        ("", ("c",)),
    }


def test_incremental_updates_are_idempotent_and_match_full_recompute(spark, tmp_path):
    pairs = [
        (f"u{n}", item)
        for n, items in enumerate(random_sets(10))
        for item in sorted(items)
    ]
    table = FrequentSetTable(spark, str(tmp_path), min_support=4)
    table.add(
        frame(spark, [pair for n, pair in enumerate(pairs) if n % 40], PAIRS_SCHEMA)
    )
    for _ in range(2):
        table.add(frame(spark, pairs[::20], PAIRS_SCHEMA))
        assert collect_supports(table.itemsets()) == compute_expected_itemsets(pairs, 4)

    deletes = [("u1", None), ("u1", None), (None, "1"), ("nobody", None), *pairs[::9]]
    remaining = [pair for pair in pairs if pair[0] != "u1" and pair not in deletes]
    for _ in range(2):
        table.erase(frame(spark, deletes, PAIRS_SCHEMA))
        assert collect_rows(table.baskets().entries()) == dict.fromkeys(remaining, 1)
        assert collect_supports(table.itemsets()) == compute_expected_itemsets(
            remaining, 4
        )


def read_pairs_from_parquet(root_dir):
    """Return the distinct pairs in all Parquet files under a directory, bypassing the store."""
    tables = (pq.ParquetFile(file).read() for file in root_dir.rglob("*.parquet"))
    rows = (row for table in tables for row in table.to_pylist())
    return {
        (row["user_id"], row["item"]) for row in rows if row.get("user_id") is not None
    }


@pytest.mark.parametrize("stopped_at", ["commit", "second_file"])
def test_erase_purges_pairs_from_all_files_even_after_failure(
    spark, tmp_path, monkeypatch, stopped_at
):
    def open_table():
        return FrequentSetTable(spark, str(tmp_path), min_support=2)

    def assert_table_matches(expected_pairs):
        assert collect_rows(open_table().baskets().entries()) == dict.fromkeys(
            expected_pairs, 1
        )
        assert collect_supports(open_table().itemsets()) == compute_expected_itemsets(
            expected_pairs, 2
        )

    def fail_on_second_parquet_move(folder, source, target, original_move=Folder.move):
        if target.endswith(".parquet") and moved_files:
            stop()
        moved_files.extend([target] if target.endswith(".parquet") else [])
        original_move(folder, source, target)

    pairs = [(user, business) for user in "uvw" for business in "abc"]
    moved_files = []
    open_table().rebuild(frame(spark, pairs[:1], PAIRS_SCHEMA))
    open_table().rebuild(frame(spark, pairs, PAIRS_SCHEMA))
    deletes_df = frame(spark, [("u", None), ("v", "a")], PAIRS_SCHEMA)
    remaining = pairs[4:]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        failure_points = {
            "commit": ("publish_text", stop),
            "second_file": ("move", fail_on_second_parquet_move),
        }
        patch.setattr(Folder, *failure_points[stopped_at])
        open_table().erase(deletes_df)
    if stopped_at == "commit":
        assert_table_matches(pairs)
        deletes_df = deletes_df.union(frame(spark, pairs[-1:], PAIRS_SCHEMA))
        remaining = remaining[:-1]
        open_table().erase(deletes_df)
    assert_table_matches(remaining)
    assert read_pairs_from_parquet(tmp_path) == set(remaining)


def test_hot_key_update_does_not_reprocess_history(spark, tmp_path, monkeypatch):
    pairs = [
        (f"u{n}", business)
        for n in range(6000)
        for business in ("busiest", f"shop{n // 6}")
    ]
    pairs += [(f"u{n}", "second") for n in range(0, 6000, 2)]
    updates_df = frame(spark, pairs[:1], PAIRS_SCHEMA)
    history_df = frame(spark, pairs[1:], PAIRS_SCHEMA)
    itemset_table = FrequentSetTable(spark, str(tmp_path / "sets"), min_support=3)
    basket_table = BasketTable(spark, str(tmp_path / "baskets"))
    stream = UserBaskets(spark, str(tmp_path / "stream"))
    line_exprs = "'' AS file", "user_id || ',' || business_id AS line"
    itemset_table.rebuild(history_df)
    basket_table.rebuild(history_df)
    stream.apply(history_df.selectExpr(*line_exprs), 0)

    def record_count_and_mine(baskets, *args, original_mine=upkeep.mine):
        mined_row_counts.append(baskets.frame.count())
        return original_mine(baskets, *args)

    mined_row_counts = []
    monkeypatch.setattr(upkeep, "mine", record_count_and_mine)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert count_shuffled_rows(spark, lambda: itemset_table.add(updates_df)) < 200
        assert count_shuffled_rows(spark, lambda: basket_table.merge(updates_df)) < 20
        assert (
            count_shuffled_rows(
                spark, lambda: stream.apply(updates_df.selectExpr(*line_exprs), 1)
            )
            < 20
        )
    assert mined_row_counts == [15]
    assert collect_supports(itemset_table.itemsets()) == compute_expected_itemsets(
        pairs, 3
    )


def test_refresh_broadcasts_item_names_only_for_encoding(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 8 << 20)
    n_items, name_bytes = 2000, 1024
    digest_exprs = ", ".join(
        f"sha2(concat(id div 10, '/', id % 2, '/{n}'), 512)" for n in range(8)
    )
    spark.range(5 * n_items).selectExpr(
        "string(id div 2) AS user_id",
        f"concat({digest_exprs}) AS business_id",
        "timestamp(if(id < 9000, '2024-01-15', '2024-12-15')) AS received_at",
    ).write.parquet(table_path(tmp_path, "visits"))
    results = []

    def refresh():
        results.append(runtime.checkpoint(frequent_sets_refresh(spark, str(tmp_path))))

    driver_result_bytes = sum(
        stage.resultSize() for stage in collect_stage_metrics(spark, refresh)
    )
    expected = {(1, 5, 5): 1800, (2, 5, 5): 900, (1, 5, None): 200, (2, 5, None): 100}
    assert collect_rows(results[0].drop("itemset")) == expected
    assert driver_result_bytes < 3 * n_items * name_bytes
