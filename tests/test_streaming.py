"""Tests for streaming jobs with duplicate rows, late data and failures around commits."""

import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime, timedelta
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.errors import StreamingQueryException

from pannier.plans.catalog import analyses
from pannier.sources.storage import Folder
from pannier.sources.tables import SCHEMAS
from pannier.streaming.baskets import BundleWindows, HeavyPairs, MonthlyItemsets
from tests.support import make_itemsets_df, frame, collect_rows


def january_timestamp(day):
    return datetime(2024, 1, day, 23, tzinfo=UTC)


def ingest_and_run(job, table_name, rows=None):
    """Append any rows to the job's input, process all available data and return the result."""
    spark = job.store.spark
    input_dir = f"{job.store.folder}/inbox"
    if rows:
        frame(spark, rows, SCHEMAS[table_name]).coalesce(1).write.parquet(
            input_dir, mode="append"
        )
    job.start(
        spark.readStream.schema(SCHEMAS[table_name]).parquet(input_dir)
    ).awaitTermination()
    return collect_rows(job.result())


def test_all_streams_recover_from_failures_before_and_after_commit(
    spark, supplied_tables, tmp_path, monkeypatch
):
    streams = {
        name: run for name, run in analyses().items() if name.startswith("stream_")
    }
    data_dir = str(supplied_tables / "sf0.001")
    failure_counts = Counter()

    def publish_with_failure(folder, name, text, original_publish=Folder.publish_text):
        """Fail the second commit once just before it is published and once just after."""
        should_fail = "/stopped/" in folder.uri and name == f"{1:019d}.json"
        failure_counts[folder.uri] += should_fail
        if not should_fail or failure_counts[folder.uri] > 1:
            original_publish(folder, name, text)
        if should_fail:
            raise RuntimeError("stopped by the test")

    def run_with_restarts(name):
        folder = str(tmp_path / "stopped" / name)
        for _ in range(2):
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                streams[name](spark, data_dir, folder)
        return collect_rows(streams[name](spark, data_dir, folder))

    monkeypatch.setattr(Folder, "publish_text", publish_with_failure)
    with ThreadPoolExecutor(8) as pool:
        recovered_results = pool.map(run_with_restarts, streams)
        baseline_results = pool.map(
            lambda run: collect_rows(run(spark, data_dir)), streams.values()
        )
        for name, actual, expected in zip(
            streams, recovered_results, baseline_results, strict=True
        ):
            assert actual == expected, name


def test_late_baskets_update_only_their_own_month(spark, tmp_path):
    job = MonthlyItemsets(spark, str(tmp_path), divisor=2, at_least=1)
    initial_rows = [
        (1, january_timestamp(31), ["a", "b"]),
        (2, january_timestamp(31) + timedelta(hours=1), ["c"]),
    ]
    assert (date(2024, 1, 1), ("a", "b"), 2, 1, 1) in ingest_and_run(
        job, "baskets", initial_rows
    )
    late_rows = [
        initial_rows[0],
        (3, january_timestamp(2), ["a"]),
        (4, january_timestamp(3), ["a", None]),
        (5, None, ["b"]),
    ]
    assert set(ingest_and_run(job, "baskets", late_rows)) == {
        (date(2024, 1, 1), ("a",), 1, 3, 3),
        (date(2024, 2, 1), ("c",), 1, 1, 1),
    }


def test_basket_without_bundle_counts_toward_window_totals(spark, tmp_path):
    job = BundleWindows(make_itemsets_df(spark, [["a"]]), str(tmp_path), weeks=2)
    ingest_and_run(job, "baskets", [(1, january_timestamp(8), ["a"])])
    assert set(
        ingest_and_run(
            job,
            "baskets",
            [(1, january_timestamp(8), ["a"]), (2, january_timestamp(7), ["b"])],
        )
    ) == {
        (date(2024, 1, 1), ("a",), 1, 2),
        (date(2024, 1, 8), ("a",), 1, 1),
    }


def test_heavy_pairs_stay_within_error_bounds_with_few_counters(spark, tmp_path):
    rng = random.Random(11)
    items = [f"i{n}" for n in range(400)]
    weights = [1 / (n + 1) for n in range(400)]
    # Sorted baskets are an adversarial input: each batch has different heavy hitters.
    transactions = sorted(
        sorted(set(rng.choices(items, weights, k=5))) for _ in range(4000)
    )
    job = HeavyPairs(
        spark, str(tmp_path), share=Fraction(2, 100), error=Fraction(1, 100)
    )
    for start, end in [(0, 3), (3, 1500), (1500, 1700), (1700, 4000)]:
        rows = ingest_and_run(
            job, "baskets", [(0, None, basket) for basket in transactions[start:end]]
        )

    exact_counts = Counter(
        pair for basket in transactions for pair in combinations(basket, 2)
    )
    estimates = {(a, b): estimate for a, b, estimate in rows}
    assert (
        set()
        < {pair for pair, count in exact_counts.items() if count >= 80}
        <= set(estimates)
    )
    assert all(
        exact_counts[pair] >= 40 and abs(exact_counts[pair] - n) <= 20
        for pair, n in estimates.items()
    )
    assert job.store.read("counters").count() < len(exact_counts) / 20
