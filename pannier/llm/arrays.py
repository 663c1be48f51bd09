"""Vectorised helpers for tasks that process Arrow batches of text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from pannier.kernels.runs import (
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    run_starts,
)

# Approximate bytes of text a task processes at a time. A longer text is never split.
CHUNK_BYTES = 2 << 20
# Words up to this length are hashed in vectorised eight-byte steps, longer words individually.
_SHORT_WORD_BYTES = 64
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
# SplitMix64 generator constants.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_FACTORS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_FACTORS[0]
    values = (values ^ (values >> 27)) * _MIX_FACTORS[1]
    return values ^ (values >> 31)


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    values = np.sort(values)
    starts = run_starts(values)
    return values[starts], np.diff(starts, append=len(values))


def list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and the length of each list."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), pa.array(values)
    )


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def text_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from UTF-8 bytes and offsets, reversing ``text_bytes``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)
    )


def eight_byte_view(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def chunk_bounds(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    """Return consecutive row ranges that each hold about ``chunk_bytes`` bytes of text."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    return pairwise([*run_starts(offsets // chunk_bytes).tolist(), len(texts)])


def chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their ``text`` column to bound task memory."""
    for batch in batches:
        for start, end in chunk_bounds(batch["text"], chunk_bytes):
            yield batch[start:end]


@dataclass(frozen=True)
class TokenizedWords:
    """Words split on ASCII whitespace and indexed consecutively across a batch of texts."""

    data: np.ndarray
    text_borders: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedWords:
        """Find each word's start and end byte offsets and the index of each text's first word."""
        data, offsets = text_bytes(texts)
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        word_offsets = np.searchsorted(starts, offsets)
        return cls(
            data, offsets, starts, ends, word_offsets[:-1], np.diff(word_offsets)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        view = eight_byte_view(self.data)
        lengths = self.ends - self.starts
        hashes = lengths.astype(np.uint64) * GOLDEN_GAMMA
        for offset in range(0, _SHORT_WORD_BYTES, 8):
            active = np.flatnonzero(lengths > offset)
            block = (
                view[self.starts[active] + offset]
                & _LOW_BYTES[np.minimum(lengths[active] - offset, 8)]
            )
            hashes[active] = mix64(hashes[active] ^ block)
        for word in np.flatnonzero(lengths > _SHORT_WORD_BYTES):
            hashes[word] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word] : self.ends[word]]
            )
        return hashes

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and text index of each ``length``-word n-gram in a text."""
        counts = np.maximum(self.counts - length + 1, 0)
        return concat_ranges(self.firsts, counts), lengths_to_run_ids(counts)


def span_hashes(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Return a position-independent 64-bit rolling hash of each span of ``hashes``."""
    powers, inverses = (
        np.cumprod(
            np.full(len(hashes), pow(GOLDEN_GAMMA, exponent, 1 << 64), np.uint64)
        )
        for exponent in (1, -1)
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    return mix64(
        (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverses[starts]
    )
