"""Tests for pair file ingestion, itemset table I/O and the CLI."""

import re
from contextlib import nullcontext

import pytest

from pannier import MalformedLineError, cli, read_itemsets, read_pairs, write_itemsets
from pannier.jobs.ingest import ingest_pair_files
from pannier.jobs.mining import run_requests
from pannier.sources.itemset_tables import FORMATS
from pannier.sources.pair_files import validate_files, write_pair_files
from pannier.sources.tables import SCHEMAS
from tests.support import EDGE_CASE_IDS, frame, collect_rows, collect_supports

ITEMSETS_SCHEMA = "itemset array<string>, k int, support bigint"


@pytest.fixture
def inbox(tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "good.csv").write_text(
        '1,a\r\n1,a\nuser_id,business_id\n2, a\n3,\n4,"a"\n5,a'
    )
    # Synthetic test data with deliberately malformed lines.
    (input_dir / "bad.csv").write_text('user_id,business_id\n\n1\n"1,a",x\n1,b\n5,b\n')
    return input_dir


def test_read_pairs_preserves_raw_ids_and_drops_headers_on_any_line(spark, inbox):
    assert collect_rows(read_pairs(spark, str(inbox / "good.csv"))) == {
        ("1", "a"): 2,
        ("2", " a"): 1,
        ("3", ""): 1,
        ("4", '"a"'): 1,
        ("5", "a"): 1,
    }
    valid_df = read_pairs(spark, str(inbox / "bad.csv"), on_malformed="drop")
    assert set(collect_rows(valid_df)) == {("1", "b"), ("5", "b")}


def test_strict_ingest_reports_malformed_file_and_writes_nothing(
    spark, inbox, tmp_path
):
    with pytest.raises(MalformedLineError, match="bad.csv"):
        ingest_pair_files(spark, str(inbox), str(tmp_path / "out"), strict=True)
    assert not (tmp_path / "out").exists()


def test_lenient_ingest_quarantines_malformed_lines_and_rerun_overwrites(
    spark, inbox, tmp_path
):
    output_dir = str(tmp_path / "out")
    assert ("1", "a", 2) in collect_rows(
        ingest_pair_files(spark, str(inbox), output_dir)
    )
    quarantined = collect_rows(spark.read.parquet(f"{output_dir}/quarantine"))
    assert {(file.rpartition("/")[2], line) for file, line in quarantined} == {
        ("bad.csv", line) for line in ("", "1", '"1,a",x')
    }
    rerun_df = ingest_pair_files(spark, str(inbox / "bad.csv"), output_dir)
    assert set(collect_rows(rerun_df)) == {("1", "b", 1), ("5", "b", 1)}


@pytest.mark.parametrize("file_format", FORMATS)
def test_ids_round_trip_and_overwrite_leaves_no_stale_partitions(
    spark, tmp_path, file_format
):
    ids = [
        *EDGE_CASE_IDS,
        "a,b",
        "line\nbreak\r",
        "tab\t",
        "trailing ",
        "\\",
        '\\"',
        "\0",
        "#",
        "[]",
    ]
    uri = str(tmp_path / "sets")
    edge_case_rows = [((item,), 1, 2**40) for item in ids] + [(tuple(ids), len(ids), 1)]
    for rows in (edge_case_rows, [(("a",), 1, 1)], []):
        write_itemsets(frame(spark, rows, ITEMSETS_SCHEMA), uri, file_format)
        stored_df = read_itemsets(spark, uri, file_format)
        assert collect_rows(stored_df) == dict.fromkeys(rows, 1)
        assert stored_df.dtypes == frame(spark, [], ITEMSETS_SCHEMA).dtypes


def test_directory_with_unrelated_files_is_not_overwritten(spark, inbox):
    with pytest.raises(FileExistsError):
        write_itemsets(frame(spark, [], ITEMSETS_SCHEMA), str(inbox))
    assert (inbox / "good.csv").exists()


def test_ingest_does_not_overwrite_its_input(spark, tmp_path):
    (tmp_path / "pairs").mkdir()
    (tmp_path / "pairs" / "a.csv").write_text("1,a")
    with pytest.raises(FileExistsError):
        ingest_pair_files(spark, str(tmp_path / "pairs"), str(tmp_path))
    assert (tmp_path / "pairs" / "a.csv").exists()


def test_invalid_request_performs_no_io(spark, tmp_path, caplog):
    requests = {7: {"case": 1, "support": 0}}
    summary_df = run_requests(spark, str(tmp_path / "missing"), str(tmp_path), requests)
    assert collect_rows(summary_df) == {(7, False, None, None, None, None): 1}
    assert "support must be" in caplog.text
    assert not list(tmp_path.iterdir())


def test_failed_overwrite_preserves_existing_table(spark, tmp_path):
    uri = str(tmp_path / "sets")
    original_df = frame(spark, [(("a",), 1, 1)], ITEMSETS_SCHEMA)
    write_itemsets(original_df, uri)
    with pytest.raises(Exception, match="stopped by the test"):
        write_itemsets(
            original_df.where("raise_error('stopped by the test') IS NULL"), uri
        )
    assert collect_rows(read_itemsets(spark, uri)) == collect_rows(original_df)
    assert [path.name for path in tmp_path.iterdir()] == ["sets"]


def test_strict_read_accepts_same_files_as_validation(spark, tmp_path):
    texts = ["user_id,business_id", "User_ID,x", ",", "", "a;b", '"a,b",c']
    lines_df = frame(
        spark, [(n, 1, text) for n, text in enumerate(texts)], SCHEMAS["pair_lines"]
    )
    write_pair_files(lines_df, str(tmp_path / "files"))
    for row in validate_files(lines_df).collect():
        partition_dir = f"file_id={row.file_id}"
        with (
            nullcontext()
            if row.accepted
            else pytest.raises(MalformedLineError, match=partition_dir)
        ):
            read_pairs(spark, str(tmp_path / "files" / partition_dir))
        assert row.accepted == (row.file_id < 3)


def test_cli_ingest_mine_and_report_end_to_end(spark, inbox, tmp_path, capsys):
    input_args = ["--input", str(inbox)]
    output_args = ["--output", str(tmp_path)]
    cli.main(["ingest", *input_args, *output_args])
    cli.main(
        [
            "mine",
            "--input",
            str(tmp_path / "pairs"),
            *output_args,
            "--support=2",
            "--format=csv",
        ]
    )
    stored_df = read_itemsets(spark, str(tmp_path / "itemsets"), "csv")
    assert collect_supports(stored_df) == {("a",): 2, ("b",): 2, ("a", "b"): 2}

    cli.main(
        [
            "mine",
            "--text",
            "--no-strict",
            *input_args,
            *output_args,
            "--support=2",
            "--case=2",
        ]
    )
    stored_df = read_itemsets(spark, str(tmp_path / "itemsets"))
    assert collect_supports(stored_df) == {("1",): 2, ("5",): 2, ("1", "5"): 2}

    report_args = [
        "report",
        *input_args,
        *output_args,
        "--case=2",
        "--chunks=1",
        "--one-file",
        "--name=report.txt",
    ]
    cli.main([*report_args, "--support=2", "--no-strict"])
    assert capsys.readouterr().out.count("3 malformed lines") == 2
    with pytest.raises(SystemExit, match="2"):
        cli.main([*report_args, "--support=1"])
    assert re.search("3 malformed .* in .*bad.csv", capsys.readouterr().err)
    levels = "('1'),('5')\n\n('1', '5')\n\n"
    text = (tmp_path / "report.txt").read_text()
    assert text == f"Candidates:\n{levels}Frequent Itemsets:\n{levels}"


def test_cli_lists_and_runs_analyses(spark, supplied_tables, tmp_path, capsys):
    cli.main(["list"])
    assert "chunk_thresholds" in capsys.readouterr().out
    data_dir = str(supplied_tables / "sf0.001")
    cli.main(
        ["analyze", "chunk_thresholds", "--input", data_dir, "--output", str(tmp_path)]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 4


def test_cli_rejects_invalid_arguments_without_spark_session(monkeypatch, capsys):
    monkeypatch.delattr(cli, "get_session")
    with pytest.raises(SystemExit, match="2"):
        cli.main(
            [
                "mine",
                "--input",
                "in",
                "--output",
                "out",
                "--support",
                "5",
                "--case",
                "3",
            ]
        )
    assert "case must be 1 or 2" in capsys.readouterr().err


@pytest.mark.parametrize("mark", ["", "\N{ZERO WIDTH NO-BREAK SPACE}"])
def test_write_pair_files_restores_line_order(spark, tmp_path, mark):
    rows = [(n % 7, n, f"{mark}{n},b") for n in reversed(range(70))]
    write_pair_files(frame(spark, rows, SCHEMAS["pair_lines"]), str(tmp_path / "files"))
    for file_id in range(7):
        [file] = (tmp_path / "files" / f"file_id={file_id}").rglob("part-*.txt")
        expected = [f"{mark}{n},b" for n in range(file_id, 70, 7)]
        assert file.read_text(encoding="utf-8-sig").splitlines() == expected
