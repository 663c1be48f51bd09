"""Queries that run each operator on a full corpus table, as functions of ``(spark, data_dir)``.

To keep the reports compact, texts and token IDs returned by an operator are replaced with digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    concat,
    crc32,
    expr,
    regexp_replace,
    sha2,
    size,
    trim,
)

from pannier.llm.decontamination import flag_contamination
from pannier.llm.language import identify_languages, train_language_model
from pannier.llm.license_rules import BASE_RULES, RULES
from pannier.llm.licenses import scan_licenses
from pannier.llm.near_duplicates import find_near_duplicates
from pannier.llm.packing import pack_sequences
from pannier.llm.quality import QualityModel, score_quality, train_quality_model
from pannier.llm.search import top_k_search
from pannier.llm.sharding import (
    SlotMap,
    describe_records,
    plan_shards,
    rebalance,
    shard_index,
)
from pannier.llm.substrings import remove_repeats
from pannier.llm.tables import read_table, text_or_empty
from pannier.runtime import output_folder

# Below 0.5 because dropping a good document is worse than keeping a borderline one.
MIN_QUALITY = 0.3
N_SHARDS = 24


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license ``labels`` and a baseline from the three base phrases alone.

    ``n_base`` counts all matches of those phrases, including suppressed ones. ``first_word`` and
    ``last_word`` are their minimum and maximum start positions. Their labels are always included.
    """
    base_rule_ids = [RULES.index(rule) for rule in BASE_RULES]
    base_matches = F.filter("matches", lambda match: match.rule.isin(base_rule_ids))

    def format_labels(labels: Column) -> Column:
        return array_join(array_sort(array_distinct(labels)), ",")

    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.withColumn("base", base_matches).select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.start").cast("bigint").alias("first_word"),
        array_max("base.start").cast("bigint").alias("last_word"),
        format_labels(col("base.label")).alias("base_labels"),
        format_labels(concat("base.label", "detections.label")).alias("labels"),
        "score",
        format_labels(col("detections.label")).alias("resolved_labels"),
    )


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labels of an 80% split of ``docs``."""
    labels = read_table(spark, data_dir, "labels").where(~_in_fold(5, 0))
    return train_quality_model(docs, labels.selectExpr("doc_id", "quality AS label"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality ``score`` and prediction. Training skips ``held_out`` rows."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(docs, quality_model(spark, docs, data_dir)).select(
        "doc_id",
        _in_fold(5, 0).alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates by linking documents with five-word shingle similarity >= 0.85."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), threshold=0.85
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum."""
    sequences = pack_sequences(read_table(spark, data_dir, "documents"), as_bytes=True)
    return sequences.selectExpr("sequence_id", "ids", "inline(pieces)").selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(substring(ids, int(4 * offset + 1), int(4 * length))) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 13-word windows that occur in an earlier document.

    ``kept_sha256`` is the digest of the remaining words, joined by single spaces.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    clean_text = trim(
        regexp_replace(text_or_empty(), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeats(docs, min_words=13).select(
        "doc_id", "n_words", "n_removed", sha2(clean_text, 256).alias("kept_sha256")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the two thirds that are not ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    model = train_language_model(docs.where(~_in_fold(3, 1)))
    predictions = identify_languages(docs, model)
    return predictions.select(
        "doc_id", _in_fold(3, 1).alias("held_out"), "lang_pred", "score"
    )


def document_shards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign each document a ``shard`` (24, balanced by bytes) and a zero-based ``slot`` in it.

    The slot map is saved to ``output``. An existing map is rebalanced to create its next version.
    """
    records = describe_records(read_table(spark, data_dir, "documents"))
    folder = output_folder(spark, output)
    old_map = SlotMap.load(spark, folder)
    slot_map = (
        rebalance(records, old_map, N_SHARDS)
        if old_map
        else plan_shards(records, N_SHARDS)
    )
    slot_map.save(spark, folder)
    return shard_index(records, slot_map).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "int(null) AS grown_shard",
        "virtual_slot",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other vectors by quantised inner product for every fiftieth ID."""
    quantised = "transform(embedding, x -> if(abs(x) < float('inf'), floor(256 * double(x)), null))"
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", expr(quantised)
    )
    return top_k_search(
        vectors.where("vec_id % 50 = 0"), vectors, k=5, exclude_own_id=True
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents ``contaminated`` by the benchmark and list the matching benchmark items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    flagged = flag_contamination(docs, benchmark)
    items = array_join(col("item_ids").cast("array<string>"), ",")
    return flagged.withColumn("items", items).drop("item_ids")


def _in_fold(n_folds: int, fold: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds == fold
