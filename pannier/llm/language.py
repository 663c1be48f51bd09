"""Language identification using bit-sliced Bloom filters over byte n-grams.

Each language has a Bloom filter of its n-grams, and all filters use the same hash functions. The
filters are bit-sliced: a cell holds one bit per language, so ANDing an n-gram's cells gives a
bitmask of the languages that contain it. Hits are counted per language and corrected for each
filter's expected false positives, and the language with the highest count is predicted.

In a large corpus, nearly every n-gram occurs at least once in every language. An n-gram is therefore
added to a language's filter only if its frequency there is close to its maximum across languages.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    desc,
    expr,
    get,
    greatest,
    lit,
    struct,
    when,
)

from pannier.llm.arrays import (
    chunk_bounds,
    chunks,
    count_values,
    eight_byte_view,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    text_bytes,
)
from pannier.llm.execution import constant, workspace
from pannier.llm.tables import text_or_empty

UNDETERMINED = "und"
# More distinct labels than this suggests that the wrong column was supplied.
MAX_LANGUAGES = 1024
# A task flushes its buffered n-gram counts once they exceed this many rows.
_COUNTS_PER_FLUSH = 2 << 20
_MODEL_SCHEMA = """
    orders array<int>, bits int, probes int, languages array<string>, planes binary,
    rates array<double>
"""
# Lookup table for lowercased text that maps non-letter ASCII bytes to a space.
_LETTER_BYTES = np.arange(256, dtype=np.uint8)
_LETTER_BYTES[: ord("a")] = _LETTER_BYTES[ord("z") + 1 : 0x80] = ord(" ")


@dataclass(frozen=True)
class BloomFilterLayout:
    """Hashes each n-gram of ``orders`` bytes (at most 8) to ``probes`` of ``2 ** bits`` cells."""

    orders: tuple[int, ...] = (3, 5)
    bits: int = 22
    probes: int = 3

    def ngrams(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each order, yield the flattened n-grams of all texts and the count per text."""
        space = pa.scalar(" ", texts.type)
        separator = pa.scalar("", texts.type)
        padded = pc.binary_join_element_wise(
            space, pc.utf8_lower(texts), space, separator
        )
        data, offsets = text_bytes(padded)
        data = _LETTER_BYTES[data]
        is_space = data == ord(" ")
        is_extra_space = is_space & np.roll(is_space, 1)
        is_extra_space[offsets[:-1]] = False
        offsets = offsets - np.flatnonzero(is_extra_space).searchsorted(offsets)
        view = eight_byte_view(data[~is_extra_space])
        for order in self.orders:
            counts = np.maximum(np.diff(offsets) - order + 1, 0)
            yield view[concat_ranges(offsets[:-1], counts)] & (
                1 << 8 * order
            ) - 1, counts

    def cells(self, ngrams: np.ndarray) -> Iterator[np.ndarray]:
        """For each probe, yield the cell index of every n-gram, computed by double hashing."""
        hashes = mix64(ngrams).view(np.int64)
        stride = hashes >> 32 | 1
        for _ in range(self.probes):
            yield hashes & (1 << self.bits) - 1
            hashes += stride

    def count_ngrams(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Count n-grams per ``lang``, partially aggregating within the task."""
        buffer: list[pa.Table] = []
        for batch in chunks(batches):
            for lang in batch["lang"].unique():
                for ngrams, _ in self.ngrams(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                ):
                    ngrams, counts = count_values(ngrams.view(np.int64))
                    langs = pa.repeat(lang, len(ngrams))
                    buffer.append(
                        pa.table({"lang": langs, "ngram": ngrams, "n": counts})
                    )
            if sum(map(len, buffer)) > _COUNTS_PER_FLUSH:
                yield from _sum_counts(buffer)
                buffer = []
        if buffer:
            yield from _sum_counts(buffer)

    def set_bits(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Map each (``ngram``, ``language``) to the cells in which that language's bit is set."""
        for batch in batches:
            for cells in self.cells(batch["ngram"].to_numpy().view(np.uint64)):
                yield pa.record_batch({"cell": cells, "language": batch["language"]})


def _sum_counts(counts: list[pa.Table]) -> list[pa.RecordBatch]:
    groups = pa.concat_tables(counts).group_by(["lang", "ngram"], use_threads=False)
    return groups.aggregate([("n", "sum")]).rename_columns({"n_sum": "n"}).to_batches()


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Bit-sliced Bloom filters, one per language.

    ``planes`` has one byte per cell in each row. Language i uses bit ``i % 8`` of row ``i // 8``.
    """

    layout: BloomFilterLayout
    languages: tuple[str, ...]
    planes: np.ndarray
    false_positive_rates: np.ndarray

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Estimate the n-gram hits per text and language, corrected for false positives."""
        hits = np.zeros((len(texts), len(self.languages)))
        totals = np.zeros((len(texts), 1))
        for ngrams, counts in self.layout.ngrams(texts):
            masks = np.full((len(self.planes), len(ngrams)), 0xFF, np.uint8)
            for cells in self.layout.cells(ngrams):
                masks &= self.planes.take(cells, axis=1)
            offsets = lengths_to_offsets(counts)[:-1][counts > 0]
            for language in range(len(self.languages)):
                bits = masks[language // 8] >> language % 8 & 1
                hits[counts > 0, language] += np.add.reduceat(
                    bits, offsets, dtype=np.uint32
                )
            totals[:, 0] += counts
        false_hits = totals * self.false_positive_rates
        return np.maximum(hits - false_hits, 0) / np.maximum(
            1 - self.false_positive_rates, 1e-9
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's top language, scored by its fraction of the total evidence."""
        evidence = np.concatenate(
            [self.evidence(texts[a:b]) for a, b in chunk_bounds(texts)]
        )
        scores = evidence.max(axis=1) / np.maximum(evidence.sum(axis=1), 1e-9)
        predicted_langs = pa.array(self.languages).take(evidence.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [predicted_langs, scores], ["lang_pred", "score"]
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a new single-row Parquet table."""
        row = asdict(self.layout) | {
            "languages": self.languages,
            "planes": self.planes.tobytes(),
            "rates": self.false_positive_rates,
        }
        spark.createDataFrame(pa.Table.from_pylist([row]), _MODEL_SCHEMA).write.parquet(
            path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a model written by ``save``."""
        row = spark.read.parquet(path).first()
        layout = BloomFilterLayout(tuple(row.orders), row.bits, row.probes)
        planes = np.frombuffer(row.planes, np.uint8).reshape(-1, 1 << row.bits)
        return cls(layout, tuple(row.languages), planes, np.array(row.rates))


def train_language_model(
    docs: DataFrame,
    layout: BloomFilterLayout = BloomFilterLayout(),
    min_relative_rate: float = 0.25,
    min_rate: float = 1e-7,
) -> LanguageModel:
    """Build the Bloom filters from the n-grams of all rows with a non-null ``lang``.

    An n-gram is added to a language's filter if its relative frequency in that language is at least
    ``min_rate`` and at least ``min_relative_rate`` times its maximum across languages. Null and
    empty texts contribute nothing, and rows are not deduplicated. Languages are ordered by amount
    of training text, largest first.
    """
    labelled = docs.select(col("lang").cast("string"), text_or_empty().alias("text"))
    partial_counts = labelled.where("lang IS NOT NULL").mapInArrow(
        layout.count_ngrams, "lang string, ngram bigint, n bigint"
    )
    with workspace(docs.sparkSession) as ws:
        counts = ws.store(
            partial_counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
        ).frame
        totals_df = (
            counts.groupBy("lang").agg(F.sum("n").alias("n")).orderBy(desc("n"), "lang")
        )
        totals = totals_df.take(MAX_LANGUAGES + 1)
        if len(totals) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        languages = tuple(row.lang for row in totals)
        lang_index = (
            array_position(constant(languages, "array<string>"), col("lang")) - 1
        )
        lang_total = get(
            constant([row.n for row in totals], "array<bigint>"), col("language")
        )
        max_rate = F.max("rate").over(Window.partitionBy("ngram"))
        selected_ngrams = (
            counts.withColumn("language", lang_index.cast("int"))
            .withColumn("rate", col("n") / lang_total)
            .withColumn("floor", greatest(max_rate * min_relative_rate, lit(min_rate)))
            .where("rate >= floor")
            .select("ngram", "language")
        )
        planes = _build_bloom_filters(selected_ngrams, layout, len(languages))
    fill_ratios = [np.mean(planes[i // 8] >> i % 8 & 1) for i in range(len(languages))]
    return LanguageModel(
        layout, languages, planes, np.array(fill_ratios) ** layout.probes
    )


def _build_bloom_filters(
    ngrams: DataFrame, layout: BloomFilterLayout, n_languages: int
) -> np.ndarray:
    """Set the filter bits on the executors and collect the non-zero 8-cell words to the driver."""
    words = (
        ngrams.mapInArrow(layout.set_bits, "cell bigint, language int")
        .groupBy(expr(f"((language div 8) * {1 << layout.bits} + cell) div 8 AS word"))
        .agg(expr("bit_or(shiftleft(1L, int(cell % 8) * 8 + language % 8)) AS bits"))
        .toArrow()
    )
    planes = np.zeros((-(-n_languages // 8), 1 << layout.bits), np.uint8)
    planes.reshape(-1).view("<i8")[words["word"].to_numpy()] = words["bits"].to_numpy()
    return planes


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a ``score`` in [0, 1] for each row, using its full text.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model
    has no languages. Ties go to the language with more training text. Duplicate rows and null IDs
    are preserved, other columns are ignored, and empty input returns no rows.
    """
    undetermined = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    prediction = undetermined
    if model.languages:
        broadcast_planes = docs.sparkSession.sparkContext.broadcast(model.planes)
        model_without_planes = replace(model, planes=None)

        def predict(texts: pa.Array) -> pa.Array:
            return replace(model_without_planes, planes=broadcast_planes.value).predict(
                texts
            )

        udf_result = arrow_udf(predict, "lang_pred string, score double")(
            text_or_empty()
        )
        prediction = when(text_or_empty().rlike(r"\p{L}"), udf_result).otherwise(
            undetermined
        )
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )
