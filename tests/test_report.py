"""Tests for writing, parsing and importing text reports, including byte-exact output."""

import hashlib
import json

import pytest

from pannier import (
    BrokenReportError,
    MiningRequest,
    frequent_itemsets,
    import_report,
    parse_report,
    publish_report,
    read_pairs,
    report_on_pair_files,
    write_report,
)
from pannier.jobs import reporting
from pannier.operators.chunks import split_into_chunks
from pannier.operators.index import index_baskets
from pannier.operators.sets import distinct_itemsets
from pannier.sources.report import read_report
from pannier.sources.storage import Folder
from tests.support import (
    EDGE_CASE_IDS,
    as_baskets,
    make_itemsets_df,
    collect_rows,
    session_settings,
    count_shuffled_rows,
)

# Small dataset with known results, mapping each business ID to its user IDs.
EXAMPLE = {
    97: "2 3 4 5 7 8 9 10 11 14 15 17 18 19",
    98: "1 3 5 8 9 10 11 12 13 16 18 19",
    99: "2 3 4 7 8 9 11 13 15 16 17 18",
    100: "1 2 12 13 16",
    101: "1 2 4 6 7 12 13 15 16",
    102: "1 3 4 6 8 12 13 19",
    103: "3 4 8 13",
    104: "8",
    105: "3 12 13",
    106: "12 13",
    107: "12 13",
    108: "12 13",
}
# SHA-256 of the example report for case 2, minimum support 3 and two chunks.
EXAMPLE_REPORT_SHA256 = (
    "e509e3b90ec84bdede1c3ad710dc82173f67a710f145fdf99e7b3c8205b25d13"
)


@pytest.fixture
def example_file(tmp_path):
    lines = [
        f"{user},{business}"
        for business, users in EXAMPLE.items()
        for user in users.split()
    ]
    path = tmp_path / "pairs.csv"
    path.write_text("\n".join(["user_id,business_id", *lines]))
    return str(path)


def write_and_read_report(spark, output_dir, candidates, frequent):
    sections = (
        distinct_itemsets(make_itemsets_df(spark, itemsets))
        for itemsets in (candidates, frequent)
    )
    write_report(*sections, str(output_dir), "report.txt", one_file=True)
    return (output_dir / "report.txt").read_text(encoding="utf-8")


@pytest.mark.parametrize("one_part", ["true", "false"])
def test_example_report_matches_checksum_regardless_of_partitioning(
    spark, example_file, tmp_path, monkeypatch, one_part
):
    monkeypatch.delattr(Folder, "concatenate")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": one_part}
    ):
        result = report_on_pair_files(
            spark, example_file, str(tmp_path), MiningRequest(2, 3)
        )
    parts = sorted((tmp_path / "report").glob("part-*"))
    manifest = json.loads((tmp_path / "report" / "_manifest.json").read_text())
    assert manifest["parts"] == [part.name for part in parts]
    report = b"".join(part.read_bytes() for part in parts)
    assert (len(report), hashlib.sha256(report).hexdigest()) == (
        32_014,
        EXAMPLE_REPORT_SHA256,
    )
    section_counts = collect_rows(result.entries.groupBy("heading").count())
    assert set(section_counts) == {("Candidates", 1139), ("Frequent Itemsets", 80)}


@pytest.mark.parametrize(
    ("case", "min_support", "by_size", "support_sum"),
    [
        (1, 4, [7, 14, 4], 156),
        (1, 5, [6, 7, 1], 112),
        (1, 14, [1], 14),
        (1, 15, [], 0),
        (2, 3, [14, 32, 25, 8, 1], 282),
    ],
)
def test_example_produces_expected_itemsets(
    spark, example_file, case, min_support, by_size, support_sum
):
    rows = frequent_itemsets(
        read_pairs(spark, example_file), min_support, case
    ).collect()
    assert sorted(row.k for row in rows) == [
        k for k, n in enumerate(by_size, 1) for _ in range(n)
    ]
    assert sum(row.support for row in rows) == support_sum


@pytest.mark.parametrize(
    ("candidates", "frequent", "text"),
    [
        ([], [], "Candidates:\nFrequent Itemsets:\n"),
        ([["é')"], [""]], [], "Candidates:\n(''),('é')')\n\nFrequent Itemsets:\n"),
        ([], [["b", "a"]], "Candidates:\nFrequent Itemsets:\n('a', 'b')\n\n"),
        (
            [["a"], ["a", "b", "c"]],
            [["a"]],
            "Candidates:\n('a')\n\n('a', 'b', 'c')\n\nFrequent Itemsets:\n('a')\n\n",
        ),
    ],
)
def test_report_handles_empty_sections_missing_sizes_and_edge_case_ids(
    spark, tmp_path, candidates, frequent, text
):
    assert write_and_read_report(spark, tmp_path, candidates, frequent) == text


def test_read_report_preserves_line_order_across_splits(spark, tmp_path):
    lines = [f"line\r{i}" * (i % 3) for i in range(60)]
    (tmp_path / "report.txt").write_text(
        "".join(f"{line}\n" for line in lines), newline=""
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "50"}):
        rows = collect_rows(read_report(spark, str(tmp_path / "report.txt")))
    assert sorted(rows) == list(enumerate(lines, 1))


def test_report_overwrite_is_atomic(spark, tmp_path, monkeypatch):
    original_text = write_and_read_report(spark, tmp_path, [["a"]], [])

    def fail_after_partial_write(folder, parts, name):
        folder.write_text(name, "Cand")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "concatenate", fail_after_partial_write)
        write_and_read_report(spark, tmp_path, [["b"]], [])
    assert (tmp_path / "report.txt").read_text() == original_text
    assert write_and_read_report(spark, tmp_path, [["b"]], []) == original_text.replace(
        "'a'", "'b'"
    )
    assert [path.name for path in tmp_path.glob("[!.]*")] == ["report.txt"]


def test_part_files_are_merged_on_file_system_with_native_concat(spark, tmp_path):
    raw_fs_conf = {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }
    with session_settings(spark, raw_fs_conf):
        text = write_and_read_report(spark, tmp_path, [["a"], ["b"]], [["a"]])
    assert text == "Candidates:\n('a'),('b')\n\nFrequent Itemsets:\n('a')\n\n"


@pytest.mark.parametrize("one_file", [False, True])
def test_edge_case_ids_round_trip_and_are_validated(spark, tmp_path, one_file):
    ids = [*EDGE_CASE_IDS, "'", "')", "('", "(", "' '", " ", "Candidates:", "\r"]
    candidates = [(item,) for item in ids] + [
        tuple(sorted(pair)) for pair in zip(ids, ids[1:])
    ]
    sections = (
        distinct_itemsets(make_itemsets_df(spark, itemsets))
        for itemsets in (candidates, candidates[:3])
    )
    multi_partition_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "700",
    }
    with session_settings(spark, multi_partition_conf):
        write_report(*sections, str(tmp_path), "a report", one_file)
        baskets = as_baskets(spark, [ids, ids[:2]])
        result = import_report(
            str(tmp_path / "a report"), baskets, 2, str(tmp_path / "sets")
        )
    assert collect_rows(result.itemsets) == {
        (
            items,
            len(items),
            items in candidates[:3],
            1 + (set(items) <= set(ids[:2])),
        ): 1
        for items in candidates
    }
    assert result.n_contradictions == 2


# These reports are intentionally malformed.
@pytest.mark.parametrize(
    ("text", "reason"),
    [
        ("", "'Candidates' 0 times"),
        ("Candidates:\n('a')\n\n", "'Frequent Itemsets' 0 times"),
        ("Frequent Itemsets:\nCandidates:\n", "does not begin"),
        ("Candidates:\n('a'),('b\n\nFrequent Itemsets:\n", "broken entry"),
        ("Candidates:\n('a','b')\n\nFrequent Itemsets:\n", "broken entry"),
        ("Candidates:\n('a'),(,('b')\n\nFrequent Itemsets:\n", "broken entry"),
    ],
)
def test_malformed_report_raises_descriptive_error(spark, tmp_path, text, reason):
    (tmp_path / "report.txt").write_text(text)
    with pytest.raises(BrokenReportError, match=reason):
        parse_report(spark, str(tmp_path / "report.txt"))


def test_parsed_report_is_deduplicated_and_materialized_once(spark, tmp_path):
    report_path = tmp_path / "report.txt"
    text = (
        "Candidates:\n('a:'),('')\n\n('b', 'a')\n\nFrequent Itemsets:\n('a', 'b')\n\n"
    )
    report_path.write_text(text)
    parsed_df = parse_report(spark, str(report_path))
    assert count_shuffled_rows(spark, parsed_df.collect) == 0
    assert set(collect_rows(parsed_df)) == {
        (("a:",), 1, False),
        (("",), 1, False),
        (("a", "b"), 2, True),
    }

    # Overwrite with an intentionally malformed report.
    report_path.write_text("('a')\nCandidates:\nFrequent Itemsets:\n")
    with pytest.raises(BrokenReportError, match="does not begin"):
        parse_report(spark, str(report_path))


def test_import_does_not_shuffle_indexed_baskets(spark, tmp_path):
    report_path, results = tmp_path / "report.txt", []
    report_path.write_text(
        "Candidates:\n('a')\n\n('a', 'b'),('b', 'c')\n\nFrequent Itemsets:\n('a')\n"
    )
    baskets = as_baskets(spark, ["ab", "ac"] * 500)
    index = index_baskets(baskets, 2)

    def run_import():
        results.append(
            import_report(str(report_path), baskets, 2, str(tmp_path / "sets"), index)
        )

    assert count_shuffled_rows(spark, run_import) < 100
    assert collect_rows(results[0].itemsets) == {
        (("a",), 1, True, 1000): 1,
        (("a", "b"), 2, False, 500): 1,
        (("b", "c"), 2, False, 0): 1,
    }
    assert results[0].n_contradictions == 1


def test_import_counts_support_for_items_missing_from_index(
    spark, tmp_path, either_scale
):
    report_path = tmp_path / "report.txt"
    report_path.write_text(
        "Candidates:\n('c'),('z')\n\n('a', 'c')\n\nFrequent Itemsets:\n('a', 'b')\n"
    )
    baskets = as_baskets(spark, ["ab", "abc"])
    index = index_baskets(baskets, 2)
    result = import_report(str(report_path), baskets, 2, str(tmp_path / "sets"), index)
    assert collect_rows(result.itemsets) == {
        (("c",), 1, False, 1): 1,
        (("z",), 1, False, 0): 1,
        (("a", "c"), 2, False, 1): 1,
        (("a", "b"), 2, True, 2): 1,
    }


def test_itemset_in_both_sections_is_sorted_once(spark, tmp_path, monkeypatch):
    candidates_df = spark.range(600).selectExpr(
        "array(string(id)) AS itemset", "1 AS k", "id AS support"
    )
    monkeypatch.setattr(reporting, "counted_candidates", lambda *_: candidates_df)
    chunks = split_into_chunks(as_baskets(spark, ["a"]), 100, 1)
    results = []
    assert (
        count_shuffled_rows(
            spark, lambda: results.append(publish_report(chunks, str(tmp_path)))
        )
        < 700
    )
    assert collect_rows(results[0]) == {
        (heading, 1, position, f"('{item}')"): 1
        for heading, min_support in (("Candidates", 0), ("Frequent Itemsets", 100))
        for position, item in enumerate(sorted(map(str, range(min_support, 600))), 1)
    }


def test_large_itemsets_are_sorted_by_size_then_items(spark, tmp_path):
    sizes = {"z": 2, "y": 126, "w": 127, "x": 127, "v": 128, "u": 257}
    itemsets = [[f"{prefix}{n:03}" for n in range(k)] for prefix, k in sizes.items()]
    text = write_and_read_report(spark, tmp_path, itemsets, [])
    assert sorted(sizes, key=lambda prefix: text.index(f"('{prefix}000'")) == list(
        sizes
    )
