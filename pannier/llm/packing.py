"""Sequence packing with best-fit decreasing (Ding et al., 2024).

Only documents longer than a sequence are split, into full-length pieces and one remainder. The
remainders are then packed longest first, each into the open sequence with the smallest remaining
capacity that fits it.

Documents are hash-partitioned by ID, and each task packs them in pools of bounded size. The result
is therefore independent of the input partitioning and deterministic across task retries. Texts are
shuffled once; token IDs are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, concat, lit, octet_length, size

from pannier.llm.arrays import (
    chunks,
    list_array,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    run_starts,
)
from pannier.llm.tables import with_text_key
from pannier.llm.tokenization import Encoder, broadcast_tokenizer, worker_encoder

# Target text size per task. Reduced as far as the minimum when cores would otherwise be idle.
TASK_BYTES = 32 << 20
MIN_TASK_BYTES = 4 << 20
# Text size per packing pool: a few thousand documents, enough for good packing efficiency.
POOL_BYTES = 16 << 20
_TOKENS_PER_BATCH = 1 << 18
_PIECE_FIELDS = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, offset bigint"
)


def pack_sequences(
    docs: DataFrame,
    max_tokens: int = 1024,
    end_id: int = 0,
    tokenizer_path: str | None = None,
    as_bytes: bool = False,
) -> DataFrame:
    """Tokenize all documents and pack them into sequences of at most ``max_tokens`` IDs.

    ``end_id`` is appended to each document's token IDs, so a null or empty text yields only that
    ID. Every row is packed, including duplicates and rows with a null ID. Pieces of equal length
    are packed in document ID order.

    Returns one row per sequence: a unique ``sequence_id``, the unpadded ``ids``, and the ordered
    ``pieces``. Each piece has its ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, and its ``offset`` in the sequence. With ``as_bytes``, the IDs are a
    buffer of little-endian 32-bit integers, the format trainers memory-map, instead of an array.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be at least 1")
    spark = docs.sparkSession
    texts = with_text_key(docs)
    total_bytes = texts.agg(F.sum(octet_length("text") + 1)).first()[0] or 0
    usable_cores = min(
        spark.sparkContext.defaultParallelism, total_bytes // MIN_TASK_BYTES
    )
    n_partitions = max(-(-total_bytes // TASK_BYTES), usable_cores, 1)
    packer = _SequencePacker(
        broadcast_tokenizer(spark, tokenizer_path), max_tokens, end_id, as_bytes
    )
    ids_type = "binary" if as_bytes else "array<int>"
    schema = (
        f"sequence_id bigint, ids {ids_type}, pieces array<struct<{_PIECE_FIELDS}>>"
    )
    partitioned = texts.repartition(n_partitions, "doc_id", "text_key")
    return partitioned.sortWithinPartitions("doc_id", "text_key").mapInArrow(
        packer.pack, schema
    )


def pad_sequences(
    sequences: DataFrame, max_tokens: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Pad each sequence's ``ids`` to ``max_tokens`` and add ``n_tokens``, the unpadded length."""
    padding = array_repeat(lit(pad_id), max_tokens - size("ids"))
    return sequences.withColumns(
        {"n_tokens": size("ids"), "ids": concat("ids", padding)}
    )


class OpenWindows:
    """Open windows indexed by remaining capacity, with a segment tree for best-fit lookup."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        # Each node stores the largest remaining capacity of any window in its subtree, or 0.
        self._largest = [0] * (2 * self._leaves)
        self._by_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, window: int, room: int) -> None:
        """Add a window with remaining capacity ``room``. Full windows are ignored."""
        if room:
            self._by_room[room].append(window)
            self._update(room)

    def take(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit window for ``length`` and its remaining capacity, or return None."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        room = node - self._leaves
        window = self._by_room[room].pop()
        self._update(room)
        return window, room

    def _update(self, room: int) -> None:
        node = self._leaves + room
        largest = room if self._by_room[room] else 0
        while node and self._largest[node] != largest:
            self._largest[node] = largest
            node, largest = node // 2, max(largest, self._largest[node ^ 1])


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Bin-pack positive lengths and return each one's zero-based window index and offset."""
    windows, offsets = np.zeros((2, len(lengths)), np.int64)
    open_windows, n_windows = OpenWindows(capacity), 0
    order = np.argsort(-lengths, kind="stable")
    for piece, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        window, room = open_windows.take(length) or (n_windows, capacity)
        n_windows += window == n_windows
        windows[piece], offsets[piece] = window, capacity - room
        open_windows.add(window, room - length)
    return windows, offsets


@dataclass(frozen=True)
class _SequencePacker:
    tokenizer: Broadcast[str]
    max_tokens: int
    end_id: int
    as_bytes: bool

    def pack(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pack a partition pool by pool. A sequence ID's upper 32 bits are the partition ID."""
        encoder = worker_encoder(self.tokenizer.value)
        next_id = TaskContext.get().partitionId() << 32
        for pool in _rebatch_into_pools(batches):
            for sequences in self._pack_pool(pool, encoder):
                sequence_ids = pa.array(next_id + np.arange(len(sequences)))
                yield sequences.add_column(0, "sequence_id", sequence_ids)
                next_id += len(sequences)
            pa.default_memory_pool().release_unused()

    def _pack_pool(
        self, pool: Sequence[pa.RecordBatch], encoder: Encoder
    ) -> Iterator[pa.RecordBatch]:
        doc_ids = pa.concat_arrays([batch["doc_id"] for batch in pool])
        ids = encoder.encode_chunks([chunk["text"] for chunk in chunks(pool)])
        doc_tokens = ids.value_lengths().to_numpy().astype(np.int64) + 1
        ids = np.insert(ids.values.to_numpy(), ids.offsets.to_numpy()[1:], self.end_id)

        n_pieces = -(-doc_tokens // self.max_tokens)
        doc_indices = lengths_to_run_ids(n_pieces)
        starts = concat_ranges(np.zeros_like(n_pieces), n_pieces) * self.max_tokens
        lengths = np.minimum(doc_tokens[doc_indices] - starts, self.max_tokens)
        source_offsets = lengths_to_offsets(doc_tokens)[doc_indices] + starts
        windows, offsets = best_fit_decreasing(lengths, self.max_tokens)

        order = np.lexsort((offsets, windows))
        batch_ids = windows[order] * self.max_tokens // _TOKENS_PER_BATCH
        for indices in np.split(order, run_starts(batch_ids)[1:]):
            seq_starts = run_starts(windows[indices])
            pieces = {
                "doc_id": doc_ids.take(doc_indices[indices]),
                "start": starts[indices],
                "length": lengths[indices],
                "doc_tokens": doc_tokens[doc_indices[indices]],
                "offset": offsets[indices],
            }
            pieces = pa.record_batch(pieces).to_struct_array()
            packed_ids = ids[concat_ranges(source_offsets[indices], lengths[indices])]
            yield pa.record_batch(
                {
                    "ids": self._column(
                        packed_ids, np.add.reduceat(lengths[indices], seq_starts)
                    ),
                    "pieces": list_array(
                        pieces, np.diff(seq_starts, append=len(indices))
                    ),
                }
            )

    def _column(self, ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
        if not self.as_bytes:
            return list_array(ids, lengths)
        buffers = (4 * lengths_to_offsets(lengths)).astype(np.int32), ids.astype("<u4")
        return pa.Array.from_buffers(
            pa.binary(), len(lengths), [None, *map(pa.py_buffer, buffers)]
        )


def _rebatch_into_pools(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[list[pa.RecordBatch]]:
    """Group rows into pools by cumulative text size, independent of input batch boundaries."""
    pool, pool_id, bytes_seen = [], 0, 0
    for batch in batches:
        offsets = bytes_seen + lengths_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + 1
        )
        pool_ids = offsets[:-1] // POOL_BYTES
        bytes_seen = offsets[-1]
        starts = run_starts(pool_ids)
        for start, n_rows in zip(
            starts, np.diff(starts, append=len(batch)), strict=True
        ):
            if pool_ids[start] != pool_id:
                yield pool
                pool, pool_id = [], pool_ids[start]
            pool.append(batch.slice(start, n_rows))
    if pool:
        yield pool
