"""Validate, ingest and mine the raw pair files archived line by line in ``pair_lines``."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from pannier.jobs.ingest import ingest_pair_files
from pannier.jobs.mining import MiningRequest, mine_pair_files
from pannier.jobs.reporting import (
    REPORT_NAME,
    ReportResult,
    import_report,
    report_on_pair_files,
)
from pannier.plans.inputs import MIN_SUPPORT
from pannier.runtime import (
    run_concurrently,
    join_with_key_counts,
    literal_rows,
    measure,
    output_folder,
    union_all,
    workspace,
)
from pannier.sources.pair_files import (
    MalformedLineError,
    validate_files,
    write_pair_files,
)
from pannier.sources.report import parse_report
from pannier.sources.tables import read_table

_RUN_SCHEMA = "run_no int, succeeded boolean, n_malformed bigint, n_candidates bigint, n_frequent bigint"
_log = logging.getLogger(__name__)


def pair_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count headers, pairs and malformed lines per file, and flag files a strict load accepts.

    ``ingest_pair_files(..., strict=True)`` fails on rejected files without writing any pairs.
    """
    return validate_files(read_table(spark, data_dir, "pair_lines"))


def pair_file_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the files into a table of deduplicated pairs, quarantining malformed lines."""
    with _temp_pair_files(read_table(spark, data_dir, "pair_lines")) as input_dir:
        return ingest_pair_files(spark, input_dir, output_folder(spark, output))


def business_sets_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the report on business sets shared by at least five users and return its entries."""
    return _run_report(spark, data_dir, output_folder(spark, output), case=1).entries


def user_sets_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the report on user sets sharing at least five businesses and return its entries."""
    return _run_report(spark, data_dir, output_folder(spark, output), case=2).entries


def pair_files_to_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Mine the files directly into a frequent itemset table for each of the two cases."""
    folder = output_folder(spark, output)

    def mine_case(input_dir: str, case: int) -> DataFrame:
        request = MiningRequest(case, MIN_SUPPORT)
        result = mine_pair_files(
            spark, input_dir, f"{folder}/case-{case}", request, strict=False
        )
        if result.n_malformed:
            _log.warning(
                "case %d: %d malformed lines were set aside", case, result.n_malformed
            )
        return result.itemsets.selectExpr(f"{case} AS case_no", "*")

    with _temp_pair_files(read_table(spark, data_dir, "pair_lines")) as input_dir:
        return union_all(
            run_concurrently(
                spark,
                partial(mine_case, input_dir, 1),
                partial(mine_case, input_dir, 2),
            )
        )


def strict_report_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare three report runs: lenient on all files, strict on all, and strict on valid files.

    All runs write to the same folder. Each row counts the itemsets in the report present after
    that run, so a failed run shows the counts from the previous report.
    """
    folder = output_folder(spark, output)
    lines = read_table(spark, data_dir, "pair_lines")

    def run(input_dir: str, strict: bool) -> tuple[bool, int, int, int]:
        try:
            result = report_on_pair_files(
                spark, input_dir, folder, _build_son_request(1), strict=strict
            )
            outcome = True, result.n_malformed
        except MalformedLineError as error:
            _log.warning("no report was delivered: %s", error)
            outcome = False, error.n_malformed
        report_df = parse_report(spark, f"{folder}/{REPORT_NAME}")
        return *outcome, *report_df.agg(count("*"), count_if("frequent")).first()

    with _temp_pair_files(lines) as input_dir:
        outcomes = [run(input_dir, strict=False), run(input_dir, strict=True)]
    accepted = measure(
        validate_files(lines).where("accepted").select("file_id", "n_lines")
    )
    with _temp_pair_files(
        join_with_key_counts(lines, accepted, ["file_id"], "n_lines")
    ) as input_dir:
        outcomes.append(run(input_dir, strict=True))
    rows = [(run_no, *outcome) for run_no, outcome in enumerate(outcomes, 1)]
    return literal_rows(spark, rows, _RUN_SCHEMA)


def report_import(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the business sets report, then import it with exact support counts."""
    folder = output_folder(spark, output)
    report = _run_report(spark, data_dir, folder, case=1)
    report_path = f"{folder}/{REPORT_NAME}"
    result = import_report(
        report_path, report.baskets, MIN_SUPPORT, f"{folder}/imported", report.index
    )
    level = logging.WARNING if result.n_contradictions else logging.INFO
    _log.log(
        level, "%d supports contradict the frequent section", result.n_contradictions
    )
    return result.itemsets


def _build_son_request(case: int) -> MiningRequest:
    return MiningRequest(case, MIN_SUPPORT, method="son", n_chunks=2)


def _run_report(
    spark: SparkSession, data_dir: str, folder: str, case: int
) -> ReportResult:
    with _temp_pair_files(read_table(spark, data_dir, "pair_lines")) as input_dir:
        return report_on_pair_files(
            spark, input_dir, folder, _build_son_request(case), strict=False
        )


@contextmanager
def _temp_pair_files(lines: DataFrame) -> Iterator[str]:
    """Restore archived lines to text files in a temporary folder and yield its path."""
    with workspace(lines.sparkSession) as temp_workspace:
        write_pair_files(lines, folder := temp_workspace.new_path())
        yield folder
