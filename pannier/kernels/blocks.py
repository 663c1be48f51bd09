"""Count and merge token pairs in blocks of baskets.

A block serializes a batch of baskets as one binary value, so Spark moves it without per-member
overhead. A member's ``code`` is the index of its token in the sorted ``tokens`` array. A basket's
``support`` is stored on its first member, and the other members store 0. A pair's key is
``first * len(tokens) + second``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pannier.kernels.runs import lengths_to_offsets, concat_ranges, run_starts

# Approximate number of pairs a task materializes at a time, regardless of basket size.
PAIRS_AT_ONCE = 1 << 21

Batches = Iterable[pa.RecordBatch]


def encode(tokens: np.ndarray, batches: Batches) -> Batches:
    """Encode rows of sorted ``members`` and ``support`` as blocks."""
    for batch in batches:
        codes = np.searchsorted(tokens, batch["members"].flatten().to_numpy())
        baskets = pc.list_parent_indices(batch["members"]).to_numpy()
        yield _encode_block(codes, baskets, batch["support"].to_numpy())


def decode(tokens: np.ndarray, batches: Batches) -> Batches:
    """Decode blocks into rows of ``members`` and ``support``, reversing ``encode``."""
    for codes, baskets, supports in _decode_blocks(batches):
        offsets = lengths_to_offsets(np.bincount(baskets)).astype(np.int32)
        members = pa.ListArray.from_arrays(offsets, tokens[codes])
        yield pa.record_batch({"members": members, "support": supports})


def count(n_tokens: int, n_buckets: int, batches: Batches) -> Batches:
    """Yield partial ``counts`` of all pairs, partitioned by their first member's ``bucket``."""
    for keys, supports in _iter_pair_supports(n_tokens, batches):
        unique_keys, sums = np.unique(keys, return_counts=True)
        weighted = supports > 1
        np.add.at(
            sums, np.searchsorted(unique_keys, keys[weighted]), supports[weighted] - 1
        )
        buckets = unique_keys // n_tokens * n_buckets // n_tokens
        starts = run_starts(buckets)
        counts = [
            _serialize_columns(
                gap=np.diff(unique_keys[lo:hi], prepend=0), support=sums[lo:hi]
            )
            for lo, hi in pairwise([*starts, len(unique_keys)])
        ]
        yield pa.record_batch(
            {"bucket": buckets[starts], "counts": pa.array(counts, pa.binary())}
        )


def add_up(tokens: np.ndarray, usages: np.ndarray, bucket: pa.Table) -> pa.Table:
    """Sum a bucket's pair supports, keeping pairs whose merge saves more than its code costs."""
    partials = [_deserialize_columns(counts) for counts in bucket["counts"]]
    keys = np.concatenate([np.cumsum(deltas) for deltas, _ in partials])
    order = np.argsort(keys, kind="stable")
    starts = run_starts(keys[order])
    supports = np.add.reduceat(
        np.concatenate([sums for _, sums in partials])[order], starts
    )
    first, second = np.divmod(keys[order[starts[supports > 1]]], len(tokens))
    supports, n_codes = supports[supports > 1], usages.sum()

    def bit_delta(n: np.ndarray) -> np.ndarray:
        return n * np.log2(n) - (n - supports) * np.log2(np.maximum(n - supports, 1))

    gain = (
        bit_delta(n_codes)
        + bit_delta(supports)
        - bit_delta(usages[first])
        - bit_delta(usages[second])
    )
    is_candidate = gain > np.log2(n_codes / supports)
    pairs = pa.table(
        {"first": tokens[first], "second": tokens[second], "support": supports}
    )
    return pairs.filter(is_candidate)


def count_takers(tokens: np.ndarray, offers: np.ndarray, batches: Batches) -> Batches:
    """Count the baskets that select each candidate merge in ``offers`` (pair keys, best first)."""
    sums = np.zeros(len(offers), np.int64)
    for codes, baskets, supports in _decode_blocks(batches):
        left, _, rank = _select_merges(codes, baskets, len(tokens), offers)
        np.add.at(sums, rank, supports[baskets[left]])
    first, second = np.divmod(offers, len(tokens))
    counts = pa.record_batch(
        {"first": tokens[first], "second": tokens[second], "support": sums}
    )
    yield counts.filter(sums > 0)


def merge(
    offers: np.ndarray, merged: np.ndarray, recoded: np.ndarray, batches: Batches
) -> Batches:
    """Apply the accepted merges and re-encode the blocks.

    ``recoded`` maps old codes to new codes. ``merged`` holds the new code for each candidate in
    ``offers``, or -1 if the candidate was rejected.
    """
    for codes, baskets, supports in _decode_blocks(batches):
        selected = _select_merges(codes, baskets, len(recoded), offers)
        left, right, rank = selected[:, merged[selected[2]] >= 0]
        codes = recoded[codes]
        codes[left] = merged[rank]
        members = np.sort(np.delete(baskets << 32 | codes, right))
        yield _encode_block(members & 0xFFFFFFFF, members >> 32, supports)


def _select_merges(
    codes: np.ndarray, baskets: np.ndarray, n_tokens: int, offers: np.ndarray
) -> np.ndarray:
    """Greedily select non-overlapping merges in each basket, best candidate first.

    Returns each merge's left member index, right member index and rank (index in ``offers``).
    """
    in_candidate = np.zeros(n_tokens, bool)
    in_candidate[np.concatenate(np.divmod(offers, n_tokens))] = True
    eligible = np.flatnonzero(in_candidate[codes])
    matches = [np.empty((3, 0), np.int64)]
    for left, right in _iter_pair_indices(baskets[eligible]):
        left, right = eligible[left], eligible[right]
        rank = pc.index_in(codes[left] * n_tokens + codes[right], pa.array(offers))
        hits = pc.indices_nonzero(rank.is_valid()).to_numpy()
        matches.append(np.stack([left[hits], right[hits], rank.drop_null().to_numpy()]))
    selected = matches[:1]
    pending = np.hstack(matches)
    unmerged = np.ones(len(codes), bool)
    # A candidate that is the best remaining for both members can be selected independently.
    while pending.size:
        (left, right, rank), best = pending, np.full(len(codes), len(offers))
        np.minimum.at(best, left, rank)
        np.minimum.at(best, right, rank)
        selected.append(
            pending.compress((best[left] == rank) & (best[right] == rank), axis=1)
        )
        unmerged[selected[-1][:2]] = False
        pending = pending.compress(unmerged[left] & unmerged[right], axis=1)
    return np.hstack(selected)


def _iter_pair_indices(baskets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the member indices of all pairs within each basket, in chunks."""
    indices = np.arange(len(baskets))
    n_after = np.cumsum(np.bincount(baskets))[baskets] - indices - 1
    for lo, hi in pairwise(
        [*run_starts(np.cumsum(n_after) // PAIRS_AT_ONCE), len(indices)]
    ):
        yield np.repeat(indices[lo:hi], n_after[lo:hi]), concat_ranges(
            indices[lo:hi] + 1, n_after[lo:hi]
        )


def _iter_pair_supports(n_tokens: int, batches: Batches) -> Iterator[np.ndarray]:
    """Yield the keys and supports of all pairs, in chunks that may span blocks."""
    buffer = []
    for codes, baskets, supports in _decode_blocks(batches):
        for left, right in _iter_pair_indices(baskets):
            buffer.append(
                (codes[left] * n_tokens + codes[right], supports[baskets][left])
            )
            if sum(len(keys) for keys, _ in buffer) >= PAIRS_AT_ONCE:
                yield np.hstack(buffer)
                buffer = []
    if buffer:
        yield np.hstack(buffer)


def _encode_block(
    codes: np.ndarray, baskets: np.ndarray, supports: np.ndarray
) -> pa.RecordBatch:
    """Encode baskets with at least two members as one row of ``block`` and ``n_pairs``."""
    sizes = np.bincount(baskets)
    member_supports = np.zeros(len(codes), np.int64)
    starts = run_starts(baskets)
    member_supports[starts] = supports[baskets[starts]]
    has_pair = sizes[baskets] > 1
    block = _serialize_columns(code=codes[has_pair], support=member_supports[has_pair])
    return pa.record_batch(
        {"block": [block], "n_pairs": [int(sizes @ (sizes - 1)) // 2]}
    )


def _decode_blocks(
    batches: Batches,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each block's per-member codes and basket indices, and its per-basket supports."""
    for batch in batches:
        for codes, member_supports in map(_deserialize_columns, batch["block"]):
            yield codes, np.cumsum(member_supports > 0) - 1, member_supports[
                member_supports > 0
            ]


def _serialize_columns(**columns: np.ndarray) -> bytes:
    """Serialize columns of non-negative integers as a compressed Arrow IPC stream."""
    downcast = {
        name: c.astype(np.min_scalar_type(c.max(initial=0)))
        for name, c in columns.items()
    }
    batch = pa.record_batch(downcast)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_columns(value: pa.BinaryScalar) -> list[np.ndarray]:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    batch = pa.ipc.open_stream(value.as_py(), options=options).read_next_batch()
    return [column.to_numpy().astype(np.int64) for column in batch.columns]
