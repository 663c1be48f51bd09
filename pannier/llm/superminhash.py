"""Word shingle sets and their SuperMinHash signatures (Ertl, 2017)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from pannier.llm.arrays import (
    GOLDEN_GAMMA,
    TokenizedWords,
    chunks,
    list_array,
    mix64,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    run_starts,
    span_hashes,
)

SKETCH_SCHEMA = "doc_id bigint, text_key bigint, n_shingles bigint, digest binary, buckets array<bigint>"
SET_SCHEMA = "doc_id bigint, shingles array<bigint>"
# Each active element holds its own permutation in memory, so use smaller chunks than elsewhere.
_SKETCH_CHUNK_BYTES = 1 << 20
_FRACTION_BITS = 40


def superminhash(elements: np.ndarray, sizes: np.ndarray, width: int) -> np.ndarray:
    """Compute a signature of ``width`` values for each of the consecutive sets in ``elements``.

    Each element assigns the ranks 0, 1, 2, ... to the signature slots using its own random
    permutation and adds a random fraction to each. Each slot keeps its minimum value. An element
    that is the minimum in one slot is therefore less likely to be in another, giving lower variance
    than MinHash. A set stops early once all its slots are filled, as higher ranks cannot lower them.
    """
    empty_sentinel = np.iinfo(np.uint64).max
    signatures = np.full((len(sizes), width), empty_sentinel)
    set_ids = lengths_to_run_ids(sizes)

    def draw_shuffle_step(
        seeds: np.ndarray, rank: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Draw a Fisher-Yates swap index in ``[rank, width)`` and a candidate value per seed."""
        bits = mix64(seeds + (rank + 1) * GOLDEN_GAMMA % (1 << 64))
        indices = rank + (
            (bits >> _FRACTION_BITS) * (width - rank) >> 64 - _FRACTION_BITS
        )
        return (
            indices.astype(np.int64),
            rank << _FRACTION_BITS | bits & (1 << _FRACTION_BITS) - 1,
        )

    def update_signatures(
        target_sets: np.ndarray, slots: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        """Update the slot minima and return a mask of values whose set still has an empty slot."""
        np.minimum.at(signatures.reshape(-1), target_sets * width + slots, values)
        starts = run_starts(target_sets)
        has_empty_slot = signatures[target_sets[starts]].max(axis=1) == empty_sentinel
        return np.repeat(has_empty_slot, np.diff(starts, append=len(target_sets)))

    # Large sets finish at rank 0, so allocate permutations only for elements still active after it.
    slots, values = draw_shuffle_step(elements, 0)
    active = update_signatures(set_ids, slots, values)
    elements = elements[active]
    set_ids = set_ids[active]
    permutations = np.tile(
        np.arange(width, dtype=np.min_scalar_type(width)), len(elements)
    )
    row_offsets = np.arange(len(elements)) * width
    permutations[row_offsets + slots[active]] = 0
    for rank in range(1, width):
        if not len(elements):
            break
        indices, values = draw_shuffle_step(elements, rank)
        slots = permutations[row_offsets + indices]
        permutations[row_offsets + indices] = permutations[row_offsets + rank]
        active = update_signatures(set_ids, slots, values)
        elements = elements[active]
        set_ids = set_ids[active]
        row_offsets = row_offsets[active]
    return signatures


@dataclass(frozen=True)
class Sketcher:
    """Converts texts to shingle sets and hashes each signature band to an LSH bucket."""

    shingle_words: int
    bands: int
    band_rows: int

    def sketches(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each text's shingle set size, a 128-bit digest of the set, and its LSH buckets."""
        for batch in chunks(batches, _SKETCH_CHUNK_BYTES):
            shingles, sizes = self._shingle(batch["text"])
            signatures = superminhash(shingles, sizes, self.bands * self.band_rows)
            buckets = mix64(np.arange(self.bands, dtype=np.uint64))
            for row in range(self.band_rows):
                buckets = mix64(buckets ^ signatures[:, row :: self.band_rows])
            bounds = pairwise(lengths_to_offsets(sizes))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_key": batch["text_key"],
                    "n_shingles": sizes,
                    "digest": [
                        xxhash.xxh3_128_digest(shingles[a:b]) for a, b in bounds
                    ],
                    "buckets": list_array(
                        buckets[sizes > 0].ravel().view(np.int64),
                        (sizes > 0) * self.bands,
                    ),
                }
            )

    def sets(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each text's full shingle set as 64-bit hashes."""
        for batch in chunks(batches):
            shingles, sizes = self._shingle(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shingles": list_array(shingles.view(np.int64), sizes),
                }
            )

    def _shingle(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted distinct shingles, concatenated, and the count per text."""
        words = TokenizedWords.of(pc.ascii_lower(texts))
        lengths = np.minimum(words.counts, self.shingle_words)
        counts = np.where(words.counts > 0, words.counts - lengths + 1, 0)
        text_indices = lengths_to_run_ids(counts)
        shingles = span_hashes(
            words.hashes(), concat_ranges(words.firsts, counts), lengths[text_indices]
        )
        for start, end in pairwise(lengths_to_offsets(counts)):
            shingles[start:end].sort()
        distinct = run_starts(shingles, text_indices)
        return shingles[distinct], np.bincount(
            text_indices[distinct], minlength=len(texts)
        )
