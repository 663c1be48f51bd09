"""Sharding with fixed virtual slots, implemented in pure Spark SQL.

Each record hashes permanently to one of a few thousand virtual slots. A small, versioned map
assigns slots to shards. Rebalancing or changing the shard count sums the bytes per slot and updates
the map; only records in reassigned slots have to move.

Records are hashed by text, so identical texts share a shard. Hot keys, texts whose duplicates would
skew a shard, are listed in the map's ``scattered`` field and salted with the document ID.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    crc32,
    expr,
    get,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from pannier.llm.execution import constant
from pannier.llm.tables import with_text_key, with_row_struct
from pannier.runtime import checkpoint
from pannier.sources.storage import Folder

# Bytes per record in addition to its text.
RECORD_OVERHEAD = 8
# A text is salted if its duplicates exceed this fraction of the mean shard size, in bytes or rows.
SCATTER_SHARE = 0.25
# Sub-buckets (lanes) per slot, used to further parallelise row numbering within a shard.
_LANES = 16
_MAP_FILE = "slots-{:08d}.json"


@dataclass(frozen=True)
class SlotMap:
    """Maps virtual slot s to shard ``shards[s]``; ``scattered`` holds the text hashes to salt."""

    version: int
    n_shards: int
    shards: tuple[int, ...]
    scattered: tuple[int, ...]

    def virtual_slot(self) -> Column:
        """Compute a row's virtual slot from its ``text_key`` and ``doc_id``."""
        salted = when(
            col("text_key").isin(*self.scattered), xxhash64("text_key", "doc_id")
        )
        return pmod(salted.otherwise(col("text_key")), lit(len(self.shards))).cast(
            "int"
        )

    def shard(self, virtual_slot: Column) -> Column:
        """Look up the shard that a virtual slot is assigned to."""
        return get(constant(self.shards, "array<int>"), virtual_slot)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Atomically publish this version of the map, keeping earlier versions."""
        target = Folder(spark, folder)
        name = _MAP_FILE.format(self.version)
        if target.holds(name):
            raise FileExistsError(f"{folder} already holds version {self.version}")
        target.publish_text(name, json.dumps(asdict(self)))

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, version: int | None = None
    ) -> SlotMap | None:
        """Load a saved version (the latest by default), or return None if it does not exist."""
        source = Folder(spark, folder)
        names = source.names(_MAP_FILE.format(version) if version else "slots-*.json")
        if not names:
            return None
        fields = json.loads(source.read_text(names[-1]))
        return cls(
            **{k: tuple(v) if isinstance(v, list) else v for k, v in fields.items()}
        )


def describe_records(docs: DataFrame) -> DataFrame:
    """Compute and checkpoint each row's ``doc_id``, ``text_key``, ``size`` and ``text_crc32``.

    Planning, rebalancing and indexing use this metadata, so the texts are read only once. ``size``
    is the text's UTF-8 byte length (0 for null) plus ``RECORD_OVERHEAD``. Other columns are ignored.
    """
    size = octet_length("text").cast("bigint") + RECORD_OVERHEAD
    records = with_text_key(docs).withColumns(
        {"size": size, "text_crc32": crc32("text")}
    )
    return checkpoint(records.drop("text"))


def plan_shards(records: DataFrame, n_shards: int, n_slots: int = 4096) -> SlotMap:
    """Build the initial slot map from ``describe_records`` output, balancing shards by bytes.

    Empty slots, which is all of them for an empty table, are distributed evenly.
    """
    _check_counts(n_shards, n_slots)
    total_rows, total_bytes = records.agg(count("*"), F.sum("size")).first()
    # Fewer than 2 * n_shards / SCATTER_SHARE texts can pass this filter.
    is_hot = (col("n") > total_rows * SCATTER_SHARE / n_shards) | (
        col("bytes") > (total_bytes or 0) * SCATTER_SHARE / n_shards
    )
    stats = records.groupBy("text_key").agg(
        count("*").alias("n"), F.sum("size").alias("bytes")
    )
    hot_keys = sorted(
        row.text_key for row in stats.where("n > 1").where(is_hot).collect()
    )
    unassigned_map = SlotMap(0, n_shards, (n_shards,) * n_slots, tuple(hot_keys))
    return rebalance(records, unassigned_map)


def rebalance(
    records: DataFrame,
    slot_map: SlotMap,
    n_shards: int | None = None,
    tolerance: float = 0.01,
) -> SlotMap:
    """Return the next map version, rebalanced for ``records`` and optionally a new shard count.

    Slots move from the largest shard to the smallest until they differ by at most ``tolerance``
    times the mean shard size, or no move improves the balance. Records never change slots.
    """
    n_shards = slot_map.n_shards if n_shards is None else n_shards
    _check_counts(n_shards, len(slot_map.shards))
    slot_totals = records.groupBy(slot_map.virtual_slot()).agg(F.sum("size"))
    size_by_slot = dict(slot_totals.collect())
    sizes = [size_by_slot.get(slot, 0) for slot in range(len(slot_map.shards))]
    shard_slots = _assign_orphan_slots(slot_map.shards, sizes, n_shards)
    _balance_shards(shard_slots, sizes, tolerance * sum(sizes) / n_shards)
    assignments = sorted(
        (slot, shard) for shard, slots in enumerate(shard_slots) for slot in slots
    )
    shards = tuple(shard for _, shard in assignments)
    return replace(
        slot_map, version=slot_map.version + 1, n_shards=n_shards, shards=shards
    )


def assign_shards(docs: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add ``virtual_slot`` and ``shard`` to every row, replacing any columns with those names.

    Null text is treated as empty. Duplicate rows go to the same shard, and null IDs are allowed.
    Records are never split, so one larger than the mean shard size produces an oversized shard.
    """
    slot = slot_map.virtual_slot()
    row = (
        col("row")
        .withField("virtual_slot", slot)
        .withField("shard", slot_map.shard(slot))
    )
    return with_row_struct(docs).select(row.alias("row")).select("row.*")


def shard_index(records: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add ``virtual_slot``, ``shard`` and ``position`` to the output of ``describe_records``.

    Positions are zero-based and contiguous within each shard, ordered by slot, then hash and ID. To
    avoid sending a whole shard through one task, rows are numbered within lanes and offset by the
    cumulative lane counts. Duplicate rows get adjacent positions, and empty input returns no rows.
    """
    records = records.withColumns(
        {
            "virtual_slot": slot_map.virtual_slot(),
            "lane": pmod(F.hash("doc_id"), lit(_LANES)),
        }
    )
    keys = ["virtual_slot", "lane"]
    counts = (
        records.groupBy(*keys).count().withColumn("shard", slot_map.shard(col(keys[0])))
    )
    cumsum = F.sum("count").over(Window.partitionBy("shard").orderBy(*keys))
    # Small enough to broadcast: at most one row per slot and lane.
    offsets = broadcast(
        counts.select(*keys, "shard", (cumsum - col("count")).alias("offset"))
    )
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy("doc_id", "text_key")
    )
    return (
        records.withColumn("in_lane", row_number)
        .join(offsets, keys)
        .withColumn("position", expr("offset + in_lane - 1"))
        .drop("lane", "in_lane", "offset")
    )


def write_shards(docs: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write a new Parquet table partitioned by shard, with each file covering a range of slots."""
    sort_cols = ["shard", "virtual_slot"]
    partitioned = assign_shards(docs, slot_map).repartitionByRange(
        *sort_cols, F.hash("doc_id")
    )
    partitioned.sortWithinPartitions(*sort_cols).write.partitionBy("shard").parquet(
        path
    )


def _check_counts(n_shards: int, n_slots: int) -> None:
    if not 1 <= n_shards <= n_slots:
        raise ValueError(
            f"n_shards must lie between 1 and the number of slots, {n_slots}"
        )


def _assign_orphan_slots(
    shards: Sequence[int], sizes: Sequence[int], n_shards: int
) -> list[list[int]]:
    """Return each shard's slots, after assigning the slots that have no valid shard.

    These are assigned largest first, each to the least-loaded shard.
    """
    shard_slots: list[list[int]] = [[] for _ in range(n_shards)]
    orphans = []
    for slot, shard in enumerate(shards):
        (shard_slots[shard] if shard < n_shards else orphans).append(slot)
    nonempty = sorted(
        (slot for slot in orphans if sizes[slot]), key=lambda slot: -sizes[slot]
    )
    empty = [slot for slot in orphans if not sizes[slot]]
    for slots, weights in ((nonempty, sizes), (empty, [1] * len(sizes))):
        loads = [
            (sum(weights[s] for s in owned), shard)
            for shard, owned in enumerate(shard_slots)
        ]
        heapq.heapify(loads)
        for slot in slots:
            load, shard = loads[0]
            shard_slots[shard].append(slot)
            heapq.heapreplace(loads, (load + weights[slot], shard))
    return shard_slots


def _balance_shards(
    shard_slots: list[list[int]], sizes: Sequence[int], max_gap: float
) -> None:
    """Greedily move slots to the smallest shard from the largest one that can narrow the gap."""
    loads = [sum(sizes[slot] for slot in slots) for slots in shard_slots]
    while True:
        target, *sources = sorted(range(len(loads)), key=loads.__getitem__)
        for source in reversed(sources):
            gap = loads[source] - loads[target]
            candidates = [slot for slot in shard_slots[source] if 0 < sizes[slot] < gap]
            if gap > max_gap and candidates:
                break
        else:
            return
        _, slot = min((abs(gap - 2 * sizes[slot]), slot) for slot in candidates)
        shard_slots[source].remove(slot)
        shard_slots[target].append(slot)
        loads[source] -= sizes[slot]
        loads[target] += sizes[slot]
