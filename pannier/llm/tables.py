"""Corpus table schemas and the base projections shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from pannier.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def with_text_key(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, non-null ``text``, and a ``text_key`` hash to distinguish same-ID texts."""
    return docs.select(
        col("doc_id").cast("bigint"),
        xxhash64(text_or_empty()).alias("text_key"),
        text_or_empty().alias("text"),
        *extra_cols,
    )


def with_row_struct(docs: DataFrame) -> DataFrame:
    """Apply ``with_text_key``, nesting the input in a ``row`` struct to avoid name collisions."""
    return with_text_key(docs, struct("*").alias("row"))
