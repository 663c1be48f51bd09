"""Aggregate votes per basket and keep the top-k candidate items."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from pannier.kernels.runs import (
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    run_starts,
)

# Sentinel vote that excludes an item already in the basket.
VETO = -1
# Approximate number of votes a task aggregates at a time.
_VOTES_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class VoteScorer:
    """Scores items, which are identified by popularity rank.

    Attributes:
        limit: Number of items to recommend per basket.
        ranks: Sorted ranks at which the base popularity score changes.
        bases: Base popularity score starting at each of those ranks.
    """

    limit: int
    ranks: np.ndarray
    bases: np.ndarray

    def __call__(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace ``_votes`` (interleaved ranks and scores) with summed scores in ``_proposals``.

        A row covers the ranks where ``rank % _slices == _slice``. Ranks up to ``_reach`` are
        candidates even without a vote. An item is pruned if ``limit`` others would still outrank
        it after adding the unread votes, whose total is bounded by ``_next``.
        """
        for batch in batches:
            sizes = batch["_votes"].value_lengths().to_numpy() // 2
            sizes = sizes + batch["_reach"].to_numpy() // batch["_slices"].to_numpy()
            for lo, hi in pairwise(
                [*run_starts(np.cumsum(sizes) // _VOTES_PER_BATCH), len(batch)]
            ):
                chunk = batch[lo:hi]
                yield chunk.drop_columns(["_votes"]).append_column(
                    "_proposals", self._best(chunk)
                )

    def _best(self, batch: pa.RecordBatch) -> pa.ListArray:
        rows, ranks, scores = self._sums(batch)
        order = np.lexsort((-scores, rows))
        ranks, scores = ranks[order], scores[order]
        indices = np.arange(len(rows))
        unread_bound = batch["_next"].to_numpy()[rows]
        kth_index = lengths_to_offsets(np.bincount(rows))[rows] + self.limit - 1
        cutoff_index = np.minimum(indices, kth_index)
        margin = scores + unread_bound - scores[cutoff_index]
        mask = (margin > 0) | ((margin == 0) & (ranks <= ranks[cutoff_index]))
        candidates = pa.StructArray.from_arrays(
            [ranks[mask], scores[mask]], ["rank", "score"]
        )
        offsets = lengths_to_offsets(np.bincount(rows[mask], minlength=len(batch)))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), candidates)

    def _sums(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row, rank and total score of each non-vetoed item, sorted by row and rank."""
        votes = batch["_votes"].flatten().to_numpy()
        vote_rows = lengths_to_run_ids(batch["_votes"].value_lengths().to_numpy() // 2)
        slice_id, step, max_rank = (
            batch[name].to_numpy() for name in ("_slice", "_slices", "_reach")
        )
        min_rank = np.where(slice_id > 0, slice_id, step)
        n_popular = (max_rank - min_rank) // step + 1
        rows = lengths_to_run_ids(n_popular)
        popular_ranks = min_rank[rows] + step[rows] * concat_ranges(
            np.zeros_like(step), n_popular
        )

        ranks = np.concatenate([votes[::2], popular_ranks])
        scores = np.concatenate([votes[1::2], np.zeros_like(popular_ranks)])
        rows = np.concatenate([vote_rows, rows])
        keys = rows * (ranks.max(initial=0) + 1) + ranks
        order = np.argsort(keys)
        starts = run_starts(keys[order])
        scores = scores[order]
        allowed = np.minimum.reduceat(scores, starts) != VETO
        indices = order[starts[allowed]]
        base_scores = self.bases[
            np.searchsorted(self.ranks, ranks[indices], side="right") - 1
        ]
        return (
            rows[indices],
            ranks[indices],
            np.add.reduceat(scores, starts)[allowed] + base_scores,
        )
