"""Tests for shard balance, co-location of identical texts and data movement on rebalancing."""

import zlib
from collections import Counter, defaultdict

import pytest

from pannier.llm.sharding import (
    SlotMap,
    describe_records,
    plan_shards,
    rebalance,
    shard_index,
    write_shards,
)
from tests.llm.support import EDGE_CASE_TEXTS, assert_native, documents, random_text

TEXTS = [
    *(random_text(n % 1900, 1 + n % 1900 % 60) for n in range(2000)),
    *EDGE_CASE_TEXTS,
]
TEXTS += [random_text(-1, 30)] * 1000


def get_shard_loads(index):
    bytes_by_shard = Counter()
    for row in index:
        bytes_by_shard[row.shard] += row.size
    return bytes_by_shard


def test_shards_are_balanced_despite_hot_key(spark):
    docs = documents(spark, [*enumerate(TEXTS), (0, TEXTS[0]), (None, TEXTS[0])])
    records = describe_records(docs)
    index_df = shard_index(records, plan_shards(records, 8))
    assert_native(index_df)
    index = index_df.collect()
    assert len(index) == len(TEXTS) + 2
    assert max(get_shard_loads(index).values()) < 1.01 * min(
        get_shard_loads(index).values()
    )
    positions_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for row in index:
        text_bytes = (TEXTS[row.doc_id or 0] or "").encode()
        assert (row.size, row.text_crc32) == (
            len(text_bytes) + 8,
            zlib.crc32(text_bytes),
        )
        positions_by_shard[row.shard].append(row.position)
        shards_by_text[text_bytes].add(row.shard)
    assert sorted(positions_by_shard) == list(range(8))
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        TEXTS[-1].encode()
    ]


@pytest.mark.parametrize("n_shards", [7, 9])
def test_resharding_moves_about_one_shard_of_data(spark, n_shards):
    records = describe_records(documents(spark, TEXTS))
    old_map = plan_shards(records, 8)
    assert rebalance(records, old_map).shards == old_map.shards
    index = shard_index(records, rebalance(records, old_map, n_shards)).collect()
    moved_bytes = sum(
        row.size for row in index if row.shard != old_map.shards[row.virtual_slot]
    )
    assert len(get_shard_loads(index)) == n_shards
    assert max(get_shard_loads(index).values()) < 1.02 * min(
        get_shard_loads(index).values()
    )
    assert moved_bytes < 1.05 * get_shard_loads(index).total() / 8


def test_slot_maps_are_versioned_and_match_written_shards(spark, tmp_path):
    docs = documents(spark, [*TEXTS[:300], "x" * 3_000_000])
    maps_dir = str(tmp_path / "maps")
    assert SlotMap.load(spark, maps_dir) is None
    records = describe_records(docs)
    old_map = plan_shards(records.limit(100), 3)
    new_map = rebalance(records, old_map)
    for slot_map in (old_map, new_map):
        slot_map.save(spark, maps_dir)
    assert (SlotMap.load(spark, maps_dir, 1), SlotMap.load(spark, maps_dir)) == (
        old_map,
        new_map,
    )
    with pytest.raises(FileExistsError):
        old_map.save(spark, maps_dir)

    write_shards(docs, new_map, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert set(written_df.columns) == {*docs.columns, "virtual_slot"}
    assert sorted(written_df.select("doc_id", "shard").collect()) == sorted(
        shard_index(records, new_map).select("doc_id", "shard").collect()
    )


def test_empty_input_produces_uniform_slot_map(spark):
    records = describe_records(documents(spark, []))
    slot_map = plan_shards(records, 4)
    assert Counter(slot_map.shards) == dict.fromkeys(range(4), 1024)
    assert shard_index(records, slot_map).collect() == []
