"""Tables of itemsets and their support, partitioned by itemset size. Suits results of any scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, to_json

from pannier.sources.storage import replace_table

FORMATS = ("parquet", "json", "csv")
COLUMNS = ("itemset", "k", "support")

# Escape quotes by doubling them, as other CSV readers expect, rather than with a backslash.
_CSV_OPTIONS = {"header": "true", "escape": '"'}


def write_itemsets(
    itemsets_df: DataFrame, uri: str, file_format: str = "parquet"
) -> None:
    """Write ``itemset``, ``k`` and ``support``, overwriting all partitions of any existing table.

    CSV has no array type, so itemsets are serialized as JSON arrays, which preserves IDs exactly.
    """
    df = itemsets_df.select(*COLUMNS)
    if file_format == "csv":
        df = df.withColumn("itemset", to_json("itemset"))
    replace_table(
        df, uri, file_format, partition_by="k", **_format_options(file_format)
    )


def read_itemsets(
    spark: SparkSession, uri: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a table written by ``write_itemsets``. An empty table has the same schema."""
    itemset_type = "string" if file_format == "csv" else "array<string>"
    schema = f"itemset {itemset_type}, support bigint, k int"
    df = spark.read.load(uri, file_format, schema, **_format_options(file_format))
    if file_format == "csv":
        df = df.withColumn("itemset", from_json("itemset", "array<string>"))
    return df.select(*COLUMNS)


def require_format(file_format: str) -> str:
    """Return ``file_format`` if it is supported, otherwise raise ``ValueError``."""
    if file_format not in FORMATS:
        raise ValueError(
            f"file_format must be one of {', '.join(FORMATS)}, not {file_format!r}"
        )
    return file_format


def _format_options(file_format: str) -> dict[str, str]:
    return _CSV_OPTIONS if require_format(file_format) == "csv" else {}
