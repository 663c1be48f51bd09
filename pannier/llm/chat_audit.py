"""Parse and checksum formatted conversations to verify that formatting is lossless."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import batched, chain, groupby, starmap
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from pannier.llm.chat import SEGMENT_SCHEMA
from pannier.llm.chat_template import parse_turns, unescape

AUDIT_SCHEMA = """
    conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,
    formatted_chars bigint, n_tokens bigint, n_attachments bigint
"""
_ROWS_PER_BATCH = 4096


def audit_chats(formatted: DataFrame) -> DataFrame:
    """Return one ``AUDIT_SCHEMA`` row per conversation in the output of ``format_chats``.

    ``turns_sha256`` hashes the role and content of each turn parsed from the text, each followed
    by a newline. ``loss_chars`` and ``loss_sha256`` cover the unescaped text in the loss spans.
    A conversation marked ``whole`` is hashed map-side, so its text is not shuffled. Hashing is
    order-dependent, so the segments of a longer conversation stream through a single task.
    """
    schema = StructType.fromDDL(AUDIT_SCHEMA)
    staging_schema = StructType.fromDDL(SEGMENT_SCHEMA).add("audit", schema)
    return (
        formatted.mapInArrow(
            partial(_audit_complete_chats, to_arrow_schema(staging_schema)),
            staging_schema,
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "block", "segment")
        .mapInArrow(partial(_audit_remaining_chats, to_arrow_schema(schema)), schema)
    )


def _audit_complete_chats(
    schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each ``whole`` conversation with its ``audit`` and pass other segments through."""
    for batch in batches:
        rows = [
            (
                {
                    "conv_id": row["conv_id"],
                    "audit": _audit_conversation(row["conv_id"], [row]),
                }
                if row["whole"]
                else row | {"audit": None}
            )
            for row in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(rows, schema)


def _audit_remaining_chats(
    schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Audit each conversation from its sorted segments, reusing any precomputed audit."""

    def resolve_audit(
        conv_id: int | None, rows: Iterator[Mapping[str, Any]]
    ) -> dict[str, Any]:
        first_row = next(rows)
        return first_row["audit"] or _audit_conversation(
            conv_id, chain([first_row], rows)
        )

    rows = (row for batch in batches for row in batch.to_pylist())
    for audits in batched(
        starmap(resolve_audit, groupby(rows, itemgetter("conv_id"))), _ROWS_PER_BATCH
    ):
        yield pa.RecordBatch.from_pylist(list(audits), schema)


def _audit_conversation(
    conv_id: int | None, segments: Iterable[Mapping[str, Any]]
) -> dict[str, Any]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    count_fields = (
        "n_turns",
        "loss_chars",
        "formatted_chars",
        "n_tokens",
        "n_attachments",
    )
    audit: dict[str, Any] = dict.fromkeys(count_fields, 0)
    for segment in segments:
        text = segment["text"]
        for role, content in parse_turns(text):
            turns_hash.update(f"{role}\n{content}\n".encode())
            audit["n_turns"] += 1
        for span in segment["loss_spans"]:
            loss_text = unescape(text[span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            audit["loss_chars"] += len(loss_text)
        audit["formatted_chars"] += len(text)
        audit["n_tokens"] += segment["n_tokens"]
        audit["n_attachments"] += len(segment["attachments"])
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id, **audit, **digests}
