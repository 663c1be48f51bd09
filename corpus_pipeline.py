"""Transform raw documents into packed training sequences in five stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables.
All stages except the last preserve their input columns, regardless of column names. Every stage
handles text of any length without truncation and returns an empty table for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from pannier.llm.decontamination import drop_contaminated
from pannier.llm.execution import workspace
from pannier.llm.near_duplicates import drop_near_duplicates
from pannier.llm.packing import pack_sequences
from pannier.llm.quality import drop_low_quality
from pannier.llm.queries import MIN_QUALITY, quality_model
from pannier.llm.substrings import remove_repeats
from pannier.llm.tables import read_table
from pannier.runtime import checkpoint_to_parquet
from pannier.session import get_session

NEAR_DUPLICATE_SIMILARITY = 0.8
# Shorter repeats are mostly common phrases. Removing them would also fragment quoted benchmark
# items before the decontamination stage can detect the documents that contain them.
MIN_REPEAT_WORDS = 50


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled ``docs`` and drop the documents it rejects.

    Null and blank texts are also dropped. If no document is labelled, all other rows are kept.
    """
    non_blank_docs = docs.where(r"text RLIKE '[^\\x20\\x09-\\x0D]'")
    return drop_low_quality(
        non_blank_docs, quality_model(spark, docs, sf_dir), MIN_QUALITY
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster and deduplicate repeated rows.

    Rows with null or blank text or a null ID are not clustered and are kept.
    """
    return drop_near_duplicates(docs, NEAR_DUPLICATE_SIMILARITY)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur in an earlier document, dropping documents that become empty.

    ``n_chars`` is recomputed for modified text. Rows with null or blank text or a null ID pass
    through unchanged.
    """
    deduped_df = remove_repeats(docs, MIN_REPEAT_WORDS).where(
        "n_removed = 0 OR n_removed < n_words"
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = when(col("n_removed") > 0, length("text")).otherwise(
            col("row.n_chars")
        )
        row = row.withField("n_chars", n_chars)
    return deduped_df.select(row.alias("row")).select("row.*")


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and short texts never match."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens, treating null text as empty.

    Returns one row per document segment, with its position in the document and in the sequence,
    and its token ``ids``.
    """
    segments_df = pack_sequences(docs).selectExpr(
        "inline(pieces)", "sequence_id", "ids"
    )
    return segments_df.selectExpr(
        "* EXCEPT (ids)", "slice(ids, int(offset) + 1, int(length)) AS ids"
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", remove_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, each reading the previous stage's Parquet output.

    Intermediate tables are written to the shared directory and deleted at the end. The final table
    is persisted to the new directory ``output``, which defaults to one under the shared directory.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with workspace(spark) as scratch:
        for _, stage in filter_stages:
            docs = scratch.store(stage(spark, docs, sf_dir)).frame
        return checkpoint_to_parquet(final_stage(spark, docs, sf_dir), output)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input", help="the folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    segments_df = run(get_session(), args.input, args.output)
    print(f"{segments_df.count()} pieces in {args.output}")


if __name__ == "__main__":
    main()
