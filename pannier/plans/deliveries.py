"""End-to-end pipelines that write a table or file and return results read back from it."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pannier.jobs.mining import MiningRequest, mine_into, run_mining, run_requests
from pannier.jobs.reporting import publish_report
from pannier.jobs.restartable import RestartableRun
from pannier.operators.mining import mine
from pannier.operators.sets import compare_itemsets
from pannier.plans.inputs import (
    MIN_SUPPORT,
    RECENT_FROM,
    statement_baskets,
    statement_chunks,
    statement_support,
)
from pannier.runtime import checkpoint, run_concurrently, output_folder, union_all
from pannier.sources.itemset_tables import FORMATS, read_itemsets, write_itemsets
from pannier.sources.report import read_report
from pannier.sources.tables import read_table, table_path

# Start of the newer comparison period. The older period ends at RECENT_FROM.
NEW_RUN_FROM = datetime(2024, 4, 1, tzinfo=UTC)
# Sample requests covering every outcome: three non-empty results, one empty and three rejected.
REQUESTS = {
    1: {"case": 1, "support": 10},
    2: {"case": 2, "support": 6},
    3: {"case": 1, "support": 5, "max_size": 2},
    4: {"case": 1, "support": 10**12},
    5: {"case": 3, "support": 5},
    6: {"case": 1, "support": 0},
    7: {"case": 1, "support": 5, "max_size": 0},
}


def business_sets_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all business itemsets shared by at least five users, with exact support."""
    return _write_itemset_table(spark, data_dir, output, case=1)


def user_sets_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all user itemsets with at least five businesses in common, with exact support."""
    return _write_itemset_table(spark, data_dir, output, case=2)


def _write_itemset_table(
    spark: SparkSession, data_dir: str, output: str | None, case: int
) -> DataFrame:
    source_path = table_path(data_dir, "visits")
    request = MiningRequest(case, MIN_SUPPORT)
    return run_mining(
        spark, source_path, output_folder(spark, output), request
    ).itemsets


def mining_entry_point(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    requests: Mapping[int, Mapping[str, Any]] = REQUESTS,
) -> DataFrame:
    """Run a batch of mining requests against the visits table and summarize each outcome."""
    source_path = table_path(data_dir, "visits")
    return run_requests(spark, source_path, output_folder(spark, output), requests)


def mining_restart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Mine the card statements in two runs, with the second resuming from saved candidates."""
    chunks = statement_chunks(spark, data_dir)
    output_dir = output_folder(spark, output)
    RestartableRun(chunks, output_dir).candidates()
    return RestartableRun(chunks, output_dir).frequent_itemsets()


def report_publish(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    name: str = "report.txt",
) -> DataFrame:
    """Publish the text report for the card statements and return its lines."""
    output_dir = output_folder(spark, output)
    publish_report(statement_chunks(spark, data_dir), output_dir, name, one_file=True)
    return read_report(spark, f"{output_dir}/{name}")


def itemset_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the frequent itemsets from the card statements as Parquet, JSON and CSV."""
    baskets = statement_baskets(spark, data_dir)
    output_dir = output_folder(spark, output)
    itemsets = checkpoint(mine(baskets, statement_support(baskets)))

    def export_and_reload(file_format: str) -> DataFrame:
        write_itemsets(itemsets, f"{output_dir}/{file_format}", file_format)
        stored_itemsets = read_itemsets(
            spark, f"{output_dir}/{file_format}", file_format
        )
        return stored_itemsets.selectExpr(f"'{file_format}' AS file_format", "*")

    return union_all(
        run_concurrently(spark, *(partial(export_and_reload, fmt) for fmt in FORMATS))
    )


def report_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write itemset tables for two overlapping periods and return their differences."""
    visits = read_table(spark, data_dir, "visits")
    output_dir = output_folder(spark, output)
    received_at = col("received_at")
    request = MiningRequest(1, MIN_SUPPORT)
    old_run, new_run = run_concurrently(
        spark,
        partial(
            mine_into,
            visits.where(received_at < RECENT_FROM),
            f"{output_dir}/old",
            request,
        ),
        partial(
            mine_into,
            visits.where(received_at >= NEW_RUN_FROM),
            f"{output_dir}/new",
            request,
        ),
    )
    return compare_itemsets(old_run.itemsets, new_run.itemsets)
