"""Seed-and-extend substring deduplication: remove passages that occur in an earlier document.

*Seed.* Winnowing (Schleimer et al., 2003) selects one short n-gram from every window of
``min_words`` words as its anchor. The selection depends only on the window, so identical windows
have identical anchors, and adjacent windows usually share one. Only anchors are compared at first.

*Extend.* When an anchor occurs in multiple documents, each occurrence is joined with the earliest
one and extended word by word in both directions. This takes one comparison per occurrence, however
common the passage. A window not covered by the extension may still match a later occurrence, so it
is reseeded with the full window as its anchor. No duplicate is missed.

Words are split on ASCII whitespace and compared by their 64-bit hashes, without normalization.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    inline,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from pannier.llm.arrays import (
    TokenizedWords,
    chunk_bounds,
    chunks,
    list_array,
    mix64,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    run_starts,
    span_hashes,
    text_array,
)
from pannier.llm.execution import Workspace, checkpoint_and_measure, once, workspace
from pannier.llm.tables import with_text_key, with_row_struct
from pannier.runtime import MeasuredFrame, join_salted, row_count, split_by_bloom_filter

# Longer anchors are barely more selective, and winnowing needs more of them.
MAX_ANCHOR_WORDS = 12
_DOCUMENT = ["doc_id", "text_key"]
_PLACE_BITS = 32
_SEED_SCHEMA = (
    "anchor bigint, doc_id bigint, text_key bigint, place int, spread int, leads boolean, "
    "before array<bigint>, after array<bigint>"
)


def find_repeats(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Find maximal runs of words that duplicate passages in documents with a smaller ``doc_id``.

    A word belongs to a run if it lies in a window of ``min_words`` words that also occurs in such a
    document. Returns ``doc_id``, ``text_key``, the run's ``start`` and exclusive ``end`` as
    zero-based word offsets, and ``source_id``, the earliest document containing part of the run.

    Null, empty and short texts have no runs, and repeats within a document do not count. Rows with
    a null ID are skipped. Rows that share an ID are not matched against each other, and the runs of
    duplicate rows are listed once. Texts are never truncated, other columns are ignored, and empty
    input returns no rows.
    """
    with workspace(docs.sparkSession) as ws:
        return checkpoint_and_measure(_find_repeated_runs(ws, docs, min_words)).frame


def remove_repeats(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove the runs found by ``find_repeats`` from every row.

    Returns ``doc_id``, the remaining ``text``, ``n_words`` before removal, ``n_removed``, and the
    input ``row`` as a struct. Words are removed along with their trailing whitespace, and all other
    text is preserved. A null text stays null.
    """
    with workspace(docs.sparkSession) as ws:
        by_document = _find_repeated_runs(ws, docs, min_words).groupBy(*_DOCUMENT)
        runs = checkpoint_and_measure(
            by_document.agg(collect_list(struct("start", "end")).alias("runs"))
        )
    df = _with_runs(with_row_struct(docs).drop("text"), runs)
    remove_runs_udf = arrow_udf(
        _cut_batch, "text string, n_words bigint, n_removed bigint"
    )
    result_col = once(
        remove_runs_udf(expr("coalesce(string(row.text), '')"), "runs")
    ).alias("cut")
    return df.select("doc_id", "row", result_col).selectExpr(
        "doc_id",
        "nvl2(row.text, cut.text, null) AS text",
        "cut.n_words",
        "cut.n_removed",
        "row",
    )


def _with_runs(df: DataFrame, runs: MeasuredFrame) -> DataFrame:
    """Left join each row's ``runs``. Most rows have none, so avoid shuffling their texts."""
    if runs.fits_broadcast:
        return df.join(runs.for_join(), _DOCUMENT, "left")
    candidates, unmatched = split_by_bloom_filter(df, runs.frame.select("doc_id"))
    joined = candidates.join(runs.for_join(), _DOCUMENT, "left")
    return joined.unionByName(unmatched, allowMissingColumns=True)


def _prefilter_by_key(df: DataFrame, table: MeasuredFrame, join_key: str) -> DataFrame:
    """Drop most unmatched rows with a Bloom filter before a shuffle join with ``table``."""
    return (
        df
        if table.fits_broadcast
        else split_by_bloom_filter(df, table.frame.select(join_key))[0]
    )


def _find_repeated_runs(ws: Workspace, docs: DataFrame, min_words: int) -> DataFrame:
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    winnower = Winnower(min_words, min((min_words + 1) // 2, MAX_ANCHOR_WORDS))
    texts = with_text_key(docs).where("doc_id IS NOT NULL")
    extended = ws.store(
        _extend_seeds(_pair_seeds_with_sources(ws, texts, winnower), winnower)
    ).frame
    matches = extended.where("source_id < doc_id AND end IS NOT NULL").drop("open")
    reseeded = extended.select(*_DOCUMENT, inline("open"))
    shared = ws.store(_find_shared_anchors(reseeded))
    reseeded_matches = join_salted(
        _prefilter_by_key(reseeded, shared, "anchor"), shared, "anchor", "doc_id"
    )
    return _merge_overlaps(
        matches.union(
            reseeded_matches.where("source_id < doc_id").select(matches.columns)
        )
    )


def _find_shared_anchors(anchors: DataFrame) -> DataFrame:
    """Find anchors that occur in multiple documents, with the earliest as ``source_id``."""
    id_bounds = (F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last_id"))
    anchor_stats = anchors.groupBy("anchor").agg(*id_bounds, row_count())
    return anchor_stats.where("source_id < last_id").drop("last_id")


def _pair_seeds_with_sources(
    ws: Workspace, texts: DataFrame, winnower: Winnower
) -> DataFrame:
    """Join each later occurrence of a shared anchor to the earliest one, its ``source``.

    An anchor's context words are fetched in a second pass, so unique text is never expanded.
    """
    anchors = texts.select("doc_id", "text").mapInArrow(
        winnower.anchors, "anchor bigint, doc_id bigint"
    )
    anchors = ws.store(anchors).frame
    shared = ws.store(_find_shared_anchors(anchors))
    anchors = _prefilter_by_key(anchors, shared, "anchor")
    target_struct = struct("anchor", expr("source_id = doc_id AS earliest"))
    targets = join_salted(anchors, shared, "anchor", "doc_id").groupBy("doc_id")
    targets = ws.store(targets.agg(collect_list(target_struct).alias("wanted")))
    texts = _prefilter_by_key(texts, targets, "doc_id")
    seeds = texts.join(targets.for_join(), "doc_id").mapInArrow(
        winnower.seeds, _SEED_SCHEMA
    )
    seeds = ws.store(seeds)
    sources = seeds.where("leads").select(
        "anchor", "struct(doc_id, before, after) AS source"
    )
    return join_salted(
        seeds.frame.where("NOT leads"), sources, "anchor", "doc_id", counts=shared
    )


def _extend_seeds(seeds: DataFrame, winnower: Winnower) -> DataFrame:
    """Extend each seed while it matches its source, and list uncovered windows in ``open``.

    A match shorter than a window has a null ``end``.
    """
    n_context = winnower.window_words - winnower.anchor_words
    extended = seeds.withColumns(
        {"left": _match_length("before"), "right": _match_length("after")}
    )
    # Each window of a seed is identified by its number of words before the anchor.
    windows = sequence(n_context - size("after"), size("before"))
    uncovered = F.filter(
        windows, lambda n: (n > col("left")) | (n_context - n > col("right"))
    )

    def build_window_anchor(n: Column) -> Column:
        anchor = xxhash64(
            "anchor", n, F.slice("before", 1, n), F.slice("after", 1, n_context - n)
        )
        start = col("place") - n
        end = start + winnower.window_words + col("spread")
        return struct(anchor.alias("anchor"), start.alias("start"), end.alias("end"))

    end_sql = f"place + spread + {winnower.anchor_words} + right"
    return extended.select(
        *_DOCUMENT,
        expr("place - left AS start"),
        expr(f"if(left + right >= {n_context}, {end_sql}, null) AS end"),
        col("source.doc_id").alias("source_id"),
        transform(uncovered, build_window_anchor).alias("open"),
    )


def _match_length(side: str) -> Column:
    """Count the consecutive words that match between a seed and its source on one side."""
    seed = col(side)
    source = col(f"source.{side}")
    first_mismatch = array_position(
        zip_with(seed, source, lambda a, b: a.eqNullSafe(b)), False
    )
    return when(seed == source, size(seed)).otherwise(first_mismatch.cast("int") - 1)


def _merge_overlaps(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent matches into maximal runs."""
    window_spec = Window.partitionBy(*_DOCUMENT).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_run_start = coalesce(col("start") > prev_max_end, lit(True))
    return (
        matches.withColumn("opens_run", is_run_start)
        .withColumn(
            "start", F.max(when(col("opens_run"), col("start"))).over(window_spec)
        )
        .groupBy(*_DOCUMENT, "start")
        .agg(F.max("end").alias("end"), F.min("source_id").alias("source_id"))
    )


@dataclass(frozen=True)
class _SelectedAnchors:
    """Anchors in position order, with their text indices and their windows' context word counts."""

    anchors: np.ndarray
    texts: np.ndarray
    places: np.ndarray
    n_before: np.ndarray
    n_after: np.ndarray


@dataclass(frozen=True)
class Winnower:
    """Selects each window's minimum-hash n-gram of ``anchor_words`` words, leftmost on ties."""

    window_words: int
    anchor_words: int

    def anchors(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the anchors of each document."""
        for batch in chunks(batches):
            words = TokenizedWords.of(batch["text"])
            selected = self._pick(words, words.hashes())
            first_indices = run_starts(selected.anchors, selected.texts)
            yield pa.record_batch(
                {
                    "anchor": selected.anchors[first_indices].view(np.int64),
                    "doc_id": batch["doc_id"].take(selected.texts[first_indices]),
                }
            )

    def seeds(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield occurrences of each document's ``wanted`` anchors, with context ordered outwards.

        Periodic text has an anchor in every period, so consecutive identical seeds are emitted
        once, with ``spread`` as the distance from first to last. Their matches would overlap anyway.
        """
        for batch in chunks(batches):
            words = TokenizedWords.of(batch["text"])
            hashes = words.hashes()
            selected = self._pick(words, hashes)
            matched, is_source = _look_up(selected, batch["wanted"])
            runs = self._runs_of_equals(selected, matched, hashes)
            last_positions = np.maximum.reduceat(selected.places[matched], runs)
            matched = matched[runs]
            text_indices = selected.texts[matched]
            positions = selected.places[matched]
            n_before = selected.n_before[matched]
            n_after = selected.n_after[matched]
            hashes = hashes.view(np.int64)
            yield pa.record_batch(
                {
                    "anchor": selected.anchors[matched].view(np.int64),
                    "doc_id": batch["doc_id"].take(text_indices),
                    "text_key": batch["text_key"].take(text_indices),
                    "place": (positions - words.firsts[text_indices]).astype(np.int32),
                    "spread": (last_positions - positions).astype(np.int32),
                    "leads": is_source[runs],
                    "before": list_array(
                        hashes[-concat_ranges(1 - positions, n_before)], n_before
                    ),
                    "after": list_array(
                        hashes[concat_ranges(positions + self.anchor_words, n_after)],
                        n_after,
                    ),
                }
            )

    def _runs_of_equals(
        self, selected: _SelectedAnchors, matched: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        """Return where in ``matched`` each run of adjacent anchors with identical words starts."""
        n_before = selected.n_before[matched]
        lengths = n_before + self.anchor_words + selected.n_after[matched]
        seed_hashes = span_hashes(hashes, selected.places[matched] - n_before, lengths)
        return run_starts(
            seed_hashes,
            n_before,
            selected.texts[matched],
            matched - np.arange(len(matched)),
        )

    def _pick(self, words: TokenizedWords, hashes: np.ndarray) -> _SelectedAnchors:
        n_context = self.window_words - self.anchor_words
        positions = np.arange(max(len(hashes) - self.anchor_words + 1, 0))
        anchors = span_hashes(hashes, positions, self.anchor_words)
        # Pack the position into the low bits. Each step doubles the width of the sliding minimum.
        minima = anchors << _PLACE_BITS | positions.astype(np.uint64)
        width = 1
        while width <= n_context:
            step = min(width, n_context + 1 - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        windows, text_indices = words.windows(self.window_words)
        min_positions = (minima[windows] & (1 << _PLACE_BITS) - 1).astype(np.int64)
        starts = run_starts(min_positions)
        n_windows = np.diff(starts, append=len(min_positions))
        positions = min_positions[starts]
        n_before = positions - windows[starts]
        n_after = n_context - n_before + n_windows - 1
        return _SelectedAnchors(
            anchors[positions], text_indices[starts], positions, n_before, n_after
        )


def _look_up(
    selected: _SelectedAnchors, target_lists: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of anchors in their text's target list, and first-occurrence flags."""
    targets = target_lists.flatten()
    text_indices = lengths_to_run_ids(target_lists.value_lengths().to_numpy())
    keys = targets.field("anchor").to_numpy().view(np.uint64) ^ mix64(
        text_indices.astype(np.uint64)
    )
    key_indices = pc.index_in(
        selected.anchors ^ mix64(selected.texts.astype(np.uint64)), pa.array(keys)
    )
    key_indices = key_indices.fill_null(-1).to_numpy()
    matched = np.flatnonzero(key_indices >= 0)
    unique_indices, first_matches = np.unique(key_indices[matched], return_index=True)
    is_source = np.zeros(len(matched), bool)
    is_source[first_matches] = targets.field("earliest").to_numpy(zero_copy_only=False)[
        unique_indices
    ]
    return matched, is_source


def _cut_batch(texts: pa.Array, runs: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [_cut(texts[a:b], runs[a:b]) for a, b in chunk_bounds(texts)]
    )


def _cut(texts: pa.Array, runs: pa.Array) -> pa.StructArray:
    """Remove disjoint runs of words from texts."""
    words = TokenizedWords.of(texts)
    text_indices = lengths_to_run_ids(runs.value_lengths().fill_null(0).to_numpy())
    starts, ends = (runs.flatten().field(name).to_numpy() for name in ("start", "end"))
    word_starts = np.append(words.starts, len(words.data))
    start_bytes = word_starts[words.firsts[text_indices] + starts]
    end_bytes = word_starts[words.firsts[text_indices] + ends]
    n_bytes = np.minimum(end_bytes, words.text_borders[text_indices + 1]) - start_bytes

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values, len(texts)).astype(np.int64)

    remaining_bytes = np.delete(words.data, concat_ranges(start_bytes, n_bytes))
    deduped_texts = text_array(
        remaining_bytes, words.text_borders - lengths_to_offsets(sum_per_text(n_bytes))
    )
    return pa.StructArray.from_arrays(
        [deduped_texts.cast(texts.type), words.counts, sum_per_text(ends - starts)],
        ["text", "n_words", "n_removed"],
    )
