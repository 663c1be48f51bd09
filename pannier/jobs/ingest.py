"""Ingest raw pair files into a deduplicated table of pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from pannier.runtime import row_count
from pannier.sources.pair_files import (
    malformed_lines,
    parse_pairs,
    read_lines,
    read_pairs,
)
from pannier.sources.storage import replace_table


def load_pairs(
    spark: SparkSession, source: str, folder: str, strict: bool
) -> tuple[DataFrame, int]:
    """Read the files at ``source`` and return the parsed pairs and the malformed line count.

    Malformed lines are written to ``<folder>/quarantine``. In ``strict`` mode, any malformed line
    raises ``MalformedLineError`` instead, and nothing is written.
    """
    if strict:
        return read_pairs(spark, source), 0
    lines_df = read_lines(spark.read, source)
    observation = Observation()
    replace_table(
        malformed_lines(lines_df).observe(observation, row_count()),
        f"{folder}/quarantine",
    )
    return parse_pairs(lines_df), observation.get["n_rows"]


def ingest_pair_files(
    spark: SparkSession, source: str, folder: str, strict: bool = False
) -> DataFrame:
    """Overwrite ``<folder>/pairs`` with the distinct pairs and their ``n_lines`` counts.

    Returns the written table. See ``load_pairs`` for malformed line handling.
    """
    pairs, _ = load_pairs(spark, source, folder, strict)
    pair_counts_df = pairs.groupBy("user_id", "business_id").agg(
        expr("count(1) AS n_lines")
    )
    replace_table(pair_counts_df, f"{folder}/pairs")
    return spark.read.schema(pair_counts_df.schema).parquet(f"{folder}/pairs")
