"""Publish text reports from pair files or prebuilt baskets, and import reports as tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from pannier.functions.keys import last_code_point
from pannier.jobs.ingest import load_pairs
from pannier.jobs.mining import MiningRequest
from pannier.operators.baskets import Baskets, orient_pairs
from pannier.operators.chunks import Chunks, counted_candidates, split_into_chunks
from pannier.operators.containment import itemset_support
from pannier.operators.index import BasketIndex
from pannier.runtime import many_small_groups
from pannier.sources.report import parse_report, write_sections
from pannier.sources.storage import replace_table

REPORT_NAME = "report"


@dataclass(frozen=True)
class ReportResult:
    """The baskets, published entries, malformed line count and basket index of a report run."""

    baskets: Baskets
    entries: DataFrame
    n_malformed: int
    index: BasketIndex


@dataclass(frozen=True)
class ImportResult:
    """The imported itemsets and how many the report misclassifies as frequent or infrequent."""

    itemsets: DataFrame
    n_contradictions: int


def publish_report(
    chunks: Chunks,
    folder: str,
    name: str = REPORT_NAME,
    max_size: int | None = None,
    one_file: bool = False,
) -> DataFrame:
    """Run both SON passes, publish the report as in ``write_report``, and return its entries."""
    section_flags = (
        "true AS candidate",
        f"support >= {chunks.min_support} AS frequent",
    )
    itemsets_df = counted_candidates(chunks, max_size).selectExpr(
        *section_flags, "k", "itemset"
    )
    return write_sections(itemsets_df, folder, name, one_file)


def report_on_pair_files(
    spark: SparkSession,
    source: str,
    folder: str,
    request: MiningRequest,
    name: str = REPORT_NAME,
    *,
    strict: bool = True,
    one_file: bool = False,
) -> ReportResult:
    """Publish a report for the pair files at ``source``. See ``load_pairs`` for malformed lines.

    Baskets are assigned to chunks by the last character of their ID, so the candidates are
    reproducible. With two chunks, numeric IDs are split into even and odd.
    """
    with many_small_groups(spark):
        pairs, n_malformed = load_pairs(spark, source, folder, strict)
        baskets = Baskets.from_pairs(orient_pairs(pairs, request.case))
        request.check_budget(baskets)
        chunk_key = last_code_point(*baskets.keys)
        chunks = split_into_chunks(
            baskets, request.support, request.n_chunks, chunk_key
        )
        entries_df = publish_report(chunks, folder, name, request.max_size, one_file)
    return ReportResult(baskets, entries_df, n_malformed, chunks.index)


def import_report(
    report_path: str,
    baskets: Baskets,
    min_support: int,
    table: str,
    index: BasketIndex | None = None,
) -> ImportResult:
    """Write a report's itemsets to ``table``, each with its ``support`` in ``baskets``.

    Passing an existing ``index`` of these baskets may avoid re-encoding them.
    """
    spark = baskets.frame.sparkSession
    observation = Observation()
    mismatch_count = expr(f"count_if(frequent != (support >= {min_support})) AS n")
    with many_small_groups(spark):
        report_df = parse_report(spark, report_path)
        support_df = itemset_support(baskets, report_df, tidy=True, index=index)
        replace_table(support_df.observe(observation, mismatch_count), table)
    return ImportResult(
        spark.read.schema(support_df.schema).parquet(table), observation.get["n"]
    )
