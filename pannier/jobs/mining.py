"""Mine frequent itemsets from a table of pairs and write them to an output table."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from pannier.functions.arithmetic import require_positive_int
from pannier.jobs.ingest import load_pairs
from pannier.operators.baskets import Baskets, orient_pairs, require_case
from pannier.operators.chunks import counted_candidates, split_into_chunks
from pannier.operators.containment import filter_support
from pannier.operators.estimates import forecast_itemset_counts
from pannier.operators.mining import mine
from pannier.runtime import run_concurrently, literal_rows, union_all
from pannier.sources.itemset_tables import read_itemsets, require_format, write_itemsets

PAIR_SCHEMA = "user_id string, business_id string"
METHODS = ("growth", "son")

_SUMMARY_SCHEMA = (
    "request_no int, accepted boolean, n_baskets bigint, "
    "n_itemsets bigint, largest_k int, support_sum bigint"
)
_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MiningRequest:
    """Parameters for a mining run. Invalid values raise ``ValueError`` on construction.

    Attributes:
        case: 1 to mine businesses grouped by user, 2 to mine users grouped by business.
        support: Minimum number of baskets that must contain an itemset.
        max_size: Maximum itemset size, or ``None`` for no limit.
        method: ``"growth"`` counts over all baskets at once. ``"son"`` generates candidates in
            ``n_chunks`` chunks and then counts their support. Both produce the same results.
        budget: If set, the run is rejected when the estimated itemset count exceeds this limit.
            Results are never truncated.
    """

    case: int
    support: int
    max_size: int | None = None
    method: str = "growth"
    n_chunks: int = 2
    budget: int | None = None

    def __post_init__(self) -> None:
        require_case(self.case)
        require_positive_int("support", self.support)
        require_positive_int("n_chunks", self.n_chunks)
        if self.max_size is not None:
            require_positive_int("max_size", self.max_size)
        if self.budget is not None:
            require_positive_int("budget", self.budget)
        if self.method not in METHODS:
            raise ValueError(
                f"method must be one of {', '.join(METHODS)}, not {self.method!r}"
            )

    def check_budget(self, baskets: Baskets) -> None:
        """Raise ``ValueError`` if the estimated number of frequent itemsets exceeds the budget."""
        if self.budget is None:
            return
        _, estimated_count = forecast_itemset_counts(
            baskets, [self.support], self.max_size
        ).first()
        if estimated_count > self.budget:
            raise ValueError(
                f"support {self.support} would give about {estimated_count:,} sets, "
                f"over the budget of {self.budget:,}"
            )

    def mine(self, baskets: Baskets) -> DataFrame:
        """Mine frequent itemsets from baskets that are already oriented for ``case``."""
        self.check_budget(baskets)
        if self.method == "growth":
            return mine(baskets, self.support, self.max_size)
        chunks = split_into_chunks(baskets, self.support, self.n_chunks)
        return filter_support(counted_candidates(chunks, self.max_size), self.support)


@dataclass(frozen=True)
class MiningResult:
    """The input baskets, output itemset table and malformed line count of a mining run."""

    baskets: Baskets
    itemsets: DataFrame
    n_malformed: int = 0


def frequent_itemsets(
    pairs: DataFrame,
    min_support: int,
    case: int = 1,
    *,
    left: str = "user_id",
    right: str = "business_id",
    **options: Any,
) -> DataFrame:
    """Return ``itemset``, ``k`` and ``support`` for itemsets in at least ``min_support`` baskets.

    Case 1 groups ``right`` values into one basket per ``left`` value; case 2 is the reverse.
    ``options`` are passed to ``MiningRequest``.
    """
    request = MiningRequest(case, min_support, **options)
    entries_df = orient_pairs(pairs, case, left, right).toDF("basket_id", "item")
    return request.mine(Baskets.from_pairs(entries_df))


def run_mining(
    spark: SparkSession,
    source: str,
    folder: str,
    request: MiningRequest,
    file_format: str = "parquet",
) -> MiningResult:
    """Mine the Parquet table of pairs at ``source`` and overwrite ``<folder>/itemsets``."""
    require_format(file_format)
    pairs = spark.read.schema(PAIR_SCHEMA).parquet(source)
    return mine_into(pairs, folder, request, file_format)


def mine_pair_files(
    spark: SparkSession,
    source: str,
    folder: str,
    request: MiningRequest,
    file_format: str = "parquet",
    *,
    strict: bool = True,
) -> MiningResult:
    """Mine pair files at ``source`` as in ``run_mining``. See ``load_pairs`` for ``strict``."""
    require_format(file_format)
    pairs, n_malformed = load_pairs(spark, source, folder, strict)
    return replace(
        mine_into(pairs, folder, request, file_format), n_malformed=n_malformed
    )


def mine_into(
    pairs: DataFrame, folder: str, request: MiningRequest, file_format: str = "parquet"
) -> MiningResult:
    """Mine a DataFrame of ``user_id`` and ``business_id`` and overwrite ``<folder>/itemsets``."""
    baskets = Baskets.from_pairs(orient_pairs(pairs, request.case))
    table_path = f"{folder}/itemsets"
    write_itemsets(request.mine(baskets), table_path, file_format)
    return MiningResult(
        baskets, read_itemsets(pairs.sparkSession, table_path, file_format)
    )


def run_requests(
    spark: SparkSession,
    source: str,
    folder: str,
    requests: Mapping[int, Mapping[str, Any]],
) -> DataFrame:
    """Run numbered requests concurrently, each with its own output directory, and summarize them.

    Each request is a mapping of ``MiningRequest`` fields. Invalid requests are logged with their
    validation error, access no data, and are reported with ``accepted`` set to false.
    """
    jobs = (
        partial(_run_and_summarize, spark, source, folder, *request)
        for request in requests.items()
    )
    return union_all(run_concurrently(spark, *jobs))


def _run_and_summarize(
    spark: SparkSession,
    source: str,
    folder: str,
    number: int,
    fields: Mapping[str, Any],
) -> DataFrame:
    try:
        request = MiningRequest(**fields)
    except ValueError as exc:
        _log.warning("request %d rejected: %s", number, exc)
        return literal_rows(
            spark, [(number, False, None, None, None, None)], _SUMMARY_SCHEMA
        )
    result = run_mining(spark, source, f"{folder}/request-{number}", request)
    return result.itemsets.select(
        lit(number).alias("request_no"),
        lit(True).alias("accepted"),
        lit(result.baskets.count()).cast("bigint").alias("n_baskets"),
        expr("count(1) AS n_itemsets"),
        expr("coalesce(max(k), 0) AS largest_k"),
        expr("coalesce(sum(support), 0) AS support_sum"),
    )
