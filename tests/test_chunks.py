"""Tests for the two SON passes and for resuming an interrupted run."""

import pytest

from pannier import son_candidates, son_verify, split_into_chunks
from pannier.jobs import restartable
from pannier.jobs.restartable import RestartableRun
from pannier.operators.chunks import (
    Chunks,
    chunk_support,
    chunk_thresholds,
    counted_candidates,
    local_frequent_itemsets,
    qualifying_itemsets,
)
from tests.support import (
    as_baskets,
    make_itemsets_df,
    frequent_sets,
    random_sets,
    collect_rows,
    stop,
    collect_supports,
)

SETS = random_sets(seed=9, count=61)


@pytest.fixture
def chunks(spark):
    return split_into_chunks(as_baskets(spark, SETS), 9, 3, "basket_id")


def test_chunk_thresholds_are_proportional_to_chunk_size(chunks):
    thresholds_df = chunk_thresholds(chunks).select("chunk", "n_baskets", "threshold")
    assert set(collect_rows(thresholds_df)) == {(0, 21, 4), (1, 20, 3), (2, 20, 3)}


def test_chunk_thresholds_are_exact_beyond_double_precision(chunks):
    large_chunks = Chunks(chunks.baskets, 2 * 10**16, {0: 10**17 + 1, 1: 10**17})
    thresholds_df = (
        chunk_thresholds(large_chunks).where("chunk < 2").select("chunk", "threshold")
    )
    assert set(collect_rows(thresholds_df)) == {(0, 10**16 + 1), (1, 10**16)}


def test_son_finds_local_itemsets_then_drops_false_positives(chunks):
    local_supports = {
        c: frequent_sets(SETS[c::3], threshold) for c, threshold in enumerate([4, 3, 3])
    }
    assert set(collect_rows(local_frequent_itemsets(chunks))) == {
        (chunk, itemset, len(itemset), count)
        for chunk, supports in local_supports.items()
        for itemset, count in supports.items()
    }
    candidates_df = son_candidates(chunks)
    expected = frequent_sets(SETS, 9)
    assert (
        candidates_df.count()
        == len(set().union(*local_supports.values()))
        > len(expected)
    )
    assert collect_supports(son_verify(chunks.baskets, candidates_df, 9)) == expected


def test_candidates_are_counted_once_per_chunk_with_many_chunks(spark):
    sets = ["ab"] * 70 + ["cd"] * 62 + ["ab"] * 4 + ["bc"] * 4
    many_chunks = split_into_chunks(as_baskets(spark, sets), 71, 70, "basket_id")
    assert collect_supports(counted_candidates(many_chunks)) == {
        ("a",): 74,
        ("b",): 78,
        ("a", "b"): 74,
    }


def test_candidate_counts_include_zeros_before_threshold_filter(spark):
    one_chunk = split_into_chunks(as_baskets(spark, ["123", "45", "12", "12"]), 3, 1)
    candidates_df = make_itemsets_df(spark, [["1", "2"], ["1", "3"], ["1", "5"]])
    counts = {("1", "2"): 3, ("1", "3"): 1, ("1", "5"): 0}
    assert collect_supports(chunk_support(one_chunk, candidates_df)) == counts
    assert collect_supports(qualifying_itemsets(one_chunk, candidates_df)) == {
        ("1", "2"): 3
    }


def test_warns_on_too_many_chunks(spark):
    with pytest.warns(UserWarning, match="fewer chunks"):
        son_candidates(
            split_into_chunks(as_baskets(spark, ["ab", "ab"]), 2, 2, "basket_id")
        )


def test_restart_skips_completed_passes(chunks, tmp_path, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(restartable, "son_verify", stop)
        RestartableRun(chunks, str(tmp_path)).frequent_itemsets()

    monkeypatch.setattr(restartable, "son_candidates", stop)
    supports = collect_supports(
        RestartableRun(chunks, str(tmp_path)).frequent_itemsets()
    )
    assert supports == frequent_sets(SETS, 9)

    monkeypatch.setattr(restartable, "son_verify", stop)
    files = set(tmp_path.rglob("*"))
    assert (
        collect_supports(RestartableRun(chunks, str(tmp_path)).frequent_itemsets())
        == supports
    )
    assert set(tmp_path.rglob("*")) == files


def test_partially_written_candidates_are_not_reused(chunks, tmp_path, monkeypatch):
    run = RestartableRun(chunks, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            restartable, "son_candidates", lambda *args: son_candidates(*args).limit(1)
        )
        patch.setattr(run.folder, "publish_text", stop)
        run.candidates()
    restarted = RestartableRun(chunks, str(tmp_path))
    assert collect_supports(restarted.frequent_itemsets()) == frequent_sets(SETS, 9)


def test_different_parameters_or_baskets_use_separate_run_directories(
    spark, chunks, tmp_path
):
    baskets = as_baskets(spark, SETS)
    modified_baskets = as_baskets(spark, [{"new"}, *SETS[1:]])
    runs = [
        RestartableRun(chunks, str(tmp_path)),
        RestartableRun(chunks, str(tmp_path), max_size=2),
        RestartableRun(split_into_chunks(baskets, 8, 3, "basket_id"), str(tmp_path)),
        RestartableRun(split_into_chunks(baskets, 9, 2, "basket_id"), str(tmp_path)),
        RestartableRun(
            split_into_chunks(modified_baskets, 9, 3, "basket_id"), str(tmp_path)
        ),
    ]
    assert len({run.folder.uri for run in runs}) == len(runs)
