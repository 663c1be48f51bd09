"""Chat formatting for turns made of typed content parts: text, images, audio and documents.

A visitor flattens the parts of each turn in order. Text is escaped and written inline. Every other
part produces a placeholder and an attachment record, which holds the content's location and the
number of tokens the placeholder will expand to.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import groupby
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, lit, struct
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from pannier.llm.arrays import lengths_to_offsets
from pannier.llm.chat_template import (
    BOS_TOKEN,
    CONTROL_STRINGS,
    PLACEHOLDERS,
    escape,
    get_turn_delimiters,
)
from pannier.llm.tables import text_or_empty
from pannier.llm.tokenization import Encoder, broadcast_tokenizer

PART_TYPE = "struct<type string, text string, uri string, width int, height int, seconds double, pages int>"
SEGMENT_SCHEMA = """
    conv_id bigint, block bigint, segment int, whole boolean, n_turns bigint, text string,
    n_tokens bigint, loss_spans array<struct<start bigint, end bigint>>,
    attachments array<
        struct<type string, uri string, start bigint, token_start bigint, tokens bigint>>
"""
# A conversation is formatted in blocks of this many turn numbers, which may run in different tasks.
BLOCK_TURNS = 1024
# A segment ends after the turn that pushes it over this many characters.
SEGMENT_CHARS = 1 << 20
_LAST_BLOCK = (1 << 63) - 1

Part = Mapping[str, Any]


@dataclass(frozen=True)
class MediaCosts:
    """Token costs of attachments. An unknown size counts as one unit."""

    tile_pixels: int = 448
    tokens_per_tile: int = 256
    tokens_per_second: int = 25
    tokens_per_page: int = 512


def format_chats(
    turns: DataFrame,
    parts: str | None = None,
    costs: MediaCosts = MediaCosts(),
    loss_on_closing: bool = False,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Format the rows (``conv_id``, ``turn``, ``role``) of each conversation as one text.

    Content is read from ``text``, or from the ``PART_TYPE`` array column named by ``parts``.
    Returns ``SEGMENT_SCHEMA``: the formatted ``text``; ``loss_spans`` over the assistant's text,
    including its closing delimiter if ``loss_on_closing``; the ``attachments`` in order; and
    ``n_tokens``, counting one per delimiter and expanding placeholders. Text offsets are
    zero-based code points. A conversation produces a single row with ``whole`` set, unless it
    exceeds ``BLOCK_TURNS`` or ``SEGMENT_CHARS`` or has rows with a null turn. In that case,
    (``block``, ``segment``) gives the order of its output rows.

    Input rows are sorted by turn (nulls last), role and content, and duplicates are kept. A null
    role or content is treated as empty, and a null ``conv_id`` as a regular key. Null parts are
    skipped, and parts of unknown type are treated as text. Turns are never split, other columns
    are ignored, and empty input returns no rows.
    """
    text_parts = array(struct(lit("text").alias("type"), text_or_empty().alias("text")))
    normalized_turns = turns.select(
        col("conv_id").cast("bigint"),
        expr(
            f"nvl2(turn, greatest(turn, 0) div {BLOCK_TURNS}, {_LAST_BLOCK}) AS block"
        ),
        "turn",
        coalesce(col("role").cast("string"), lit("")).alias("role"),
        (col(parts) if parts else text_parts).alias("parts"),
    )
    # A sentinel row with a null role signals to the task handling block 0 that later blocks exist.
    sentinels = (
        normalized_turns.where("block > 0")
        .selectExpr("conv_id", "0L AS block")
        .distinct()
    )
    schema = StructType.fromDDL(SEGMENT_SCHEMA)
    tokenizer = broadcast_tokenizer(turns.sparkSession, tokenizer_path)
    formatter = _ChatFormatter(
        tokenizer, costs, loss_on_closing, to_arrow_schema(schema)
    )
    return (
        normalized_turns.unionByName(sentinels, allowMissingColumns=True)
        .repartition("conv_id", "block")
        .sortWithinPartitions("conv_id", "block", "turn", "role", "parts")
        .mapInArrow(formatter.format, schema)
    )


@dataclass
class Segment:
    """A visitor that flattens turns and their parts into one text."""

    conv_id: int | None
    block: int
    number: int
    costs: MediaCosts
    strings: list[str] = field(default_factory=lambda: [BOS_TOKEN])
    n_chars: int = len(BOS_TOKEN)
    n_turns: int = 0
    continued: bool = False
    loss_spans: list[dict[str, int]] = field(default_factory=list)
    # Keyed by the index of the placeholder in ``strings``.
    attachments: dict[int, dict[str, Any]] = field(default_factory=dict)
    _pending_text: list[str] = field(default_factory=list)
    _learning: bool = False

    def visit_turn(
        self, role: str, parts: Sequence[Part | None], loss_on_closing: bool
    ) -> None:
        """Append one turn."""
        prefixes, suffix = get_turn_delimiters(role)
        self._learning = role == "assistant"
        for prefix in prefixes:
            self._write(prefix)
        visitors = {
            "image": self.visit_image,
            "audio": self.visit_audio,
            "document": self.visit_document,
        }
        for part in filter(None, parts):
            visitors.get(part.get("type"), self.visit_text)(part)
        self._flush_text()
        self._write(suffix, self._learning and loss_on_closing)
        self.n_turns += 1

    def visit_text(self, part: Part) -> None:
        """Buffer text before escaping, since a control string could span adjacent parts."""
        self._pending_text.append(part.get("text") or "")

    def visit_image(self, part: Part) -> None:
        """Attach an image, counting tokens by the number of tiles that cover it."""
        tiles = (
            _count_units(part.get(dim), self.costs.tile_pixels)
            for dim in ("width", "height")
        )
        self._attach(part, math.prod(tiles) * self.costs.tokens_per_tile)

    def visit_audio(self, part: Part) -> None:
        """Attach an audio clip, counting tokens by its duration rounded up to whole seconds."""
        self._attach(
            part, _count_units(part.get("seconds"), 1) * self.costs.tokens_per_second
        )

    def visit_document(self, part: Part) -> None:
        """Attach a document, counting tokens by its number of pages."""
        self._attach(
            part, _count_units(part.get("pages"), 1) * self.costs.tokens_per_page
        )

    def as_row(self, text_token_counts: np.ndarray) -> dict[str, Any]:
        """Build the output row, given the plain-text token count of each entry in ``strings``."""
        counts = np.where(
            [string in CONTROL_STRINGS for string in self.strings], 1, text_token_counts
        )
        for index, attachment in self.attachments.items():
            counts[index] = attachment["tokens"]
        offsets = lengths_to_offsets(counts).tolist()
        return {
            "conv_id": self.conv_id,
            "block": self.block,
            "segment": self.number,
            "whole": self.block == self.number == 0 and not self.continued,
            "n_turns": self.n_turns,
            "text": "".join(self.strings),
            "n_tokens": offsets[-1],
            "loss_spans": self.loss_spans,
            "attachments": [
                a | {"token_start": offsets[i]} for i, a in self.attachments.items()
            ],
        }

    def _attach(self, part: Part, tokens: int) -> None:
        self._flush_text()
        record = {"type": part["type"], "uri": part.get("uri"), "tokens": tokens}
        self.attachments[len(self.strings)] = record | {"start": self.n_chars}
        self._write(PLACEHOLDERS[part["type"]])

    def _flush_text(self) -> None:
        self._write(escape("".join(self._pending_text)), self._learning)
        self._pending_text.clear()

    def _write(self, string: str, include_in_loss: bool = False) -> None:
        if string and include_in_loss:
            self.loss_spans.append(
                {"start": self.n_chars, "end": self.n_chars + len(string)}
            )
        self.strings.append(string)
        self.n_chars += len(string)


def _count_units(size: float | None, unit_size: int) -> int:
    """Return ``ceil(size / unit_size)``, or 1 if ``size`` is missing or out of range."""
    return math.ceil(size / unit_size) if size and 0 < size < 1 << 31 else 1


@dataclass(frozen=True)
class _ChatFormatter:
    tokenizer: Broadcast[str]
    costs: MediaCosts
    loss_on_closing: bool
    schema: pa.Schema

    def format(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Format a partition of sorted turns."""
        encoder = Encoder(self.tokenizer.value)
        buffer = []
        n_chars = 0
        for segment in self._segments(
            row for batch in batches for row in batch.to_pylist()
        ):
            buffer.append(segment)
            n_chars += segment.n_chars
            if n_chars > 4 * SEGMENT_CHARS:
                yield self._finish(buffer, encoder)
                buffer, n_chars = [], 0
        if buffer:
            yield self._finish(buffer, encoder)

    def _segments(self, rows: Iterable[Mapping[str, Any]]) -> Iterator[Segment]:
        for key, turns in groupby(rows, itemgetter("conv_id", "block")):
            segment = Segment(*key, 0, self.costs)
            for turn in turns:
                if turn["role"] is None:
                    segment.continued = True
                    continue
                if segment.n_chars > SEGMENT_CHARS:
                    segment.continued = True
                    yield segment
                    segment = Segment(*key, segment.number + 1, self.costs)
                segment.visit_turn(
                    turn["role"], turn["parts"] or (), self.loss_on_closing
                )
            if segment.n_turns:
                yield segment

    def _finish(self, segments: Sequence[Segment], encoder: Encoder) -> pa.RecordBatch:
        strings = pa.array(
            [s for segment in segments for s in segment.strings], pa.large_string()
        )
        token_counts = (
            encoder.encode(strings).value_lengths().to_numpy().astype(np.int64)
        )
        splits = np.split(
            token_counts, np.cumsum([len(segment.strings) for segment in segments[:-1]])
        )
        rows = [
            segment.as_row(counts)
            for segment, counts in zip(segments, splits, strict=True)
        ]
        return pa.RecordBatch.from_pylist(rows, self.schema)
