"""Checkpointed two-pass SON mining that can be interrupted at any point and resumed."""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pannier.operators.chunks import Chunks, son_candidates, son_verify
from pannier.sources.storage import Folder


class RestartableRun:
    """A SON run that checkpoints each pass and recomputes only missing results.

    The checkpoint directory is named by a hash of the parameters and per-chunk basket checksums,
    so results from different parameters or data are never reused. A pass is committed once its
    manifest is published, which happens after its table is fully written.
    """

    def __init__(
        self, chunks: Chunks, folder: str, max_size: int | None = None
    ) -> None:
        self.chunks = chunks
        self.max_size = max_size
        self.parameters = {
            "min_support": chunks.min_support,
            "max_size": max_size,
            "chunk_checksums": _compute_chunk_checksums(chunks),
        }
        digest = hashlib.sha256(
            json.dumps(self.parameters, sort_keys=True).encode()
        ).hexdigest()
        self.folder = Folder(
            chunks.baskets.frame.sparkSession, f"{folder}/run-{digest[:32]}"
        )

    def candidates(self) -> DataFrame:
        """Return the checkpointed first-pass candidates, computing them if needed."""
        return self._stored(
            "candidates", lambda: son_candidates(self.chunks, self.max_size)
        )

    def frequent_itemsets(self) -> DataFrame:
        """Return the checkpointed second-pass itemsets, running either pass if needed."""
        baskets = self.chunks.baskets
        min_support = self.chunks.min_support
        return self._stored(
            "frequent", lambda: son_verify(baskets, self.candidates(), min_support)
        )

    def _stored(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        manifest_name = f"{name}.json"
        if not self.folder.holds(manifest_name):
            df = compute()
            table_name = f"{name}-{uuid.uuid4().hex}"
            df.write.parquet(self.folder.path(table_name))
            metadata = {
                "table": table_name,
                "schema": df.schema.toDDL(),
                **self.parameters,
            }
            self.folder.publish_text(manifest_name, json.dumps(metadata))
        manifest = json.loads(self.folder.read_text(manifest_name))
        reader = self.folder.spark.read.schema(manifest["schema"])
        return reader.parquet(self.folder.path(manifest["table"]))


def _compute_chunk_checksums(chunks: Chunks) -> dict[str, int]:
    checksum = expr("bit_xor(xxhash64(*))")
    rows = chunks.baskets.entries().groupBy("chunk").agg(checksum).collect()
    return {str(chunk): value for chunk, value in rows}
