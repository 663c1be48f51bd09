"""Covers: baskets encoded as code table entries while the table is being learned.

Both implementations take rows of sorted tokens, ``members``, each representing ``support``
baskets, and both produce the same merges.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pannier.kernels import blocks
from pannier.operators.pairs import count_pairs, explode_stripes
from pannier.runtime import (
    MeasuredFrame,
    Workspace,
    join_with_key_counts,
    measure,
    shuffle_partitions,
    spread,
)

_BLOCK_SCHEMA = "block binary, n_pairs bigint"
_PAIR_SCHEMA = "first bigint, second bigint, support bigint"

# Greedily select a basket's merges by descending gain, skipping any that reuse an entry.
_SELECT_DISJOINT_SQL = """
    aggregate(offers, slice(offers, 1, 0), (taken, offer) -> if(
        arrays_overlap(concat(taken.first, taken.second), array(offer.first, offer.second)),
        taken, concat(taken, array(offer))))
"""


class PackedCover:
    """A cover for entries and candidate merges that are small enough to broadcast.

    Baskets stay in their partitions, and only pair counts are shuffled.
    """

    def __init__(self, ws: Workspace, rows: DataFrame, entries: MeasuredFrame) -> None:
        self.space = ws
        self._number(entries)
        self._store(rows.mapInArrow(partial(blocks.encode, self.tokens), _BLOCK_SCHEMA))

    def rows(self) -> DataFrame:
        """Decode the current cover into ``members`` and ``support`` columns."""
        decode = partial(blocks.decode, self.tokens)
        return self.blocks.mapInArrow(decode, "members array<bigint>, support bigint")

    def pairs(self) -> DataFrame:
        """Count ``support`` for at least the entry pairs whose merge has a positive gain."""
        n_partitions = shuffle_partitions(self.blocks.sparkSession)
        n_buckets = max(n_partitions, self.n_pairs // blocks.PAIRS_AT_ONCE)
        count = partial(blocks.count, len(self.tokens), n_buckets)
        counts = spread(
            self.blocks.mapInArrow(count, "bucket bigint, counts binary"), "bucket"
        )
        sum_counts = partial(blocks.add_up, self.tokens, self.usages)
        return counts.groupBy("bucket").applyInArrow(
            lambda bucket: sum_counts(bucket), _PAIR_SCHEMA
        )

    def offer(self, batch: MeasuredFrame) -> DataFrame:
        """Select disjoint merges for each basket and return each merge's ``support``."""
        gain, first, second = _collect_columns(batch, "gain", "first", "second")
        self.offers = self._keys(first, second)[np.lexsort((second, first, gain))[::-1]]
        count = partial(blocks.count_takers, self.tokens, self.offers)
        return _sum_merge_usage(self.blocks.mapInArrow(count, _PAIR_SCHEMA))

    def merge(self, merges: MeasuredFrame, entries: MeasuredFrame) -> None:
        """Apply the merges accepted from the last ``offer``; ``entries`` is the resulting table."""
        is_accepted = np.isin(
            self.offers, self._keys(*_collect_columns(merges, "first", "second"))
        )
        old_tokens = self.tokens
        first, second = np.divmod(self.offers, len(old_tokens))
        self._number(entries)
        merged = np.where(
            is_accepted,
            np.searchsorted(self.tokens, old_tokens[first] ^ old_tokens[second]),
            -1,
        )
        merge = partial(
            blocks.merge, self.offers, merged, np.searchsorted(self.tokens, old_tokens)
        )
        self._store(self.blocks.mapInArrow(merge, _BLOCK_SCHEMA))

    def _number(self, entries: MeasuredFrame) -> None:
        tokens, usages = _collect_columns(entries, "token", "usage")
        order = np.argsort(tokens)
        self.tokens, self.usages = tokens[order], usages[order]

    def _keys(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        first, second = np.searchsorted(self.tokens, [first, second])
        return first * len(self.tokens) + second

    def _store(self, df: DataFrame) -> None:
        stored = self.space.store(df, n_pairs=expr("coalesce(sum(n_pairs), 0)"))
        self.blocks, self.n_pairs = stored.frame, stored.metrics["n_pairs"]


class JoinedCover:
    """A join-based equivalent of ``PackedCover`` for any number of entries and candidate merges."""

    def __init__(self, ws: Workspace, rows: DataFrame) -> None:
        self.space = ws
        self._store(
            rows.selectExpr(
                "monotonically_increasing_id() AS row", "members", "support"
            )
        )

    def pairs(self) -> DataFrame:
        return count_pairs(self.frame, [])

    def offer(self, batch: MeasuredFrame) -> DataFrame:
        self.taken = measure(_select_disjoint_merges(self.frame, batch)).frame
        return _sum_merge_usage(self.taken)

    def merge(self, merges: MeasuredFrame, entries: MeasuredFrame) -> None:
        self._store(
            _apply_merges(self.frame, self.taken, merges).where("size(members) > 1")
        )

    def _store(self, df: DataFrame) -> None:
        self.frame = self.space.store(df).frame


def _collect_columns(table: MeasuredFrame, *names: str) -> list[np.ndarray]:
    """Collect columns as NumPy arrays. The table must be small enough to send to every task."""
    return [
        column.to_numpy() for column in table.frame.select(*names).toArrow().columns
    ]


def _sum_merge_usage(selected: DataFrame) -> DataFrame:
    return selected.groupBy("first", "second").agg(expr("sum(support) AS support"))


def _select_disjoint_merges(rows: DataFrame, batch: MeasuredFrame) -> DataFrame:
    """Select disjoint merges per ``row``. The highest-gain merge is selected wherever it applies."""
    pairs = explode_stripes(rows).selectExpr(
        "row", "support", "first", "explode(stripe) AS second"
    )
    candidates = batch.select("first", "second", "gain", "support AS count")
    return (
        join_with_key_counts(pairs, candidates, ["first", "second"], "count")
        .repartition("row")
        .groupBy("row", "support")
        .agg(
            expr(
                "sort_array(collect_list(struct(gain, first, second)), false) AS offers"
            )
        )
        .selectExpr("row", "support", f"inline({_SELECT_DISJOINT_SQL})")
        .drop("gain")
    )


def _apply_merges(
    rows: DataFrame, selected: DataFrame, merges: MeasuredFrame
) -> DataFrame:
    """Replace each merge's two tokens with the merged token in the rows that selected it."""
    accepted = merges.select("first", "second", "support AS count")
    applied = (
        join_with_key_counts(selected, accepted, ["first", "second"], "count")
        .transform(spread, "row")
        .groupBy("row")
        .agg(
            expr(
                "collect_list(struct(first, second, first ^ second AS token)) AS applied"
            )
        )
    )
    unmerged = "array_except(members, concat(applied.first, applied.second))"
    members = (
        f"coalesce(sort_array(concat({unmerged}, applied.token)), members) AS members"
    )
    return rows.join(applied.hint("merge"), "row", "left").selectExpr(
        "row", members, "support"
    )
