"""Test queries on the supplied corpus against reference SQL, brute force and held-out labels."""

import os
import re
import struct
import zlib
from collections import Counter
from pathlib import Path
from statistics import mean

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from pannier.llm import queries, queries_sql
from pannier.llm.tokenization import DEFAULT_TOKENIZER
from tests.llm.support import (
    assert_matches_sql,
    assert_native,
    near_duplicate_components,
)


@pytest.fixture(scope="module")
def data_dir(supplied_tables):
    return str(supplied_tables / "sf0.01")


def column(data_dir, table_name, column_name):
    """Read a column into a dict keyed by the table's first column."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column_name].to_pylist(), strict=True))


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.license_scan, queries_sql.BASE_LICENSE_PHRASES),
        (queries.substring_dedup, queries_sql.SUBSTRING_DEDUP),
        (queries.nearest_vectors, queries_sql.NEAREST_VECTORS),
    ],
    ids=["licenses", "substrings", "vectors"],
)
def test_exact_queries_match_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


def test_predicts_quality_of_held_out_documents(spark, data_dir):
    labels = column(data_dir, "labels", "quality")
    rows = queries.quality_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    for label in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert mean(row.predicted == label for row in held_out_rows) >= 0.9


def test_predicts_language_of_held_out_documents(spark, data_dir):
    langs = column(data_dir, "documents", "lang")
    rows = queries.language_predictions(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert (
        mean(row.lang_pred == langs[row.doc_id] for row in rows if row.held_out) >= 0.98
    )


def test_near_duplicate_groups_match_all_pairs_comparison(spark, data_dir):
    expected = near_duplicate_components(column(data_dir, "documents", "text"), 85)
    groups = queries.near_duplicate_groups(spark, data_dir)
    assert dict(groups.select("doc_id", "component_id").collect()) == expected


def test_piece_checksums_match_token_ids(spark, data_dir):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )
    ids_by_doc = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for doc_id, text in column(data_dir, "documents", "text").items()
    }
    pieces = queries.packed_pieces(spark, data_dir).collect()
    for piece in pieces:
        token_ids = ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        assert piece.ids_crc32 == zlib.crc32(
            struct.pack(f"<{piece.length}I", *token_ids)
        )
    n_tokens = sum(piece.length for piece in pieces)
    assert n_tokens == sum(map(len, ids_by_doc.values()))
    assert n_tokens > 0.99 * 1024 * len({piece.sequence_id for piece in pieces})


def test_shards_are_balanced_and_stable_across_runs(spark, data_dir, tmp_path):
    first, second = (
        sorted(queries.document_shards(spark, data_dir, str(tmp_path)).collect())
        for _ in range(2)
    )
    loads = Counter()
    for row in first:
        loads[row.shard] += row.size
    assert first == second
    assert len(loads) == 24 and max(loads.values()) < 1.01 * min(loads.values())


def test_flags_only_documents_with_benchmark_ngram_overlap(spark, data_dir):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return {tuple(words[start : start + 10]) for start in range(len(words) - 9)}

    benchmark_ngrams = set().union(
        *map(extract_ngrams, column(data_dir, "benchmark", "text").values())
    )
    texts = column(data_dir, "documents", "text")
    flags = queries.benchmark_contamination(spark, data_dir)
    assert_native(flags)
    expected = {
        doc_id: bool(extract_ngrams(text) & benchmark_ngrams)
        for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert dict(flags.select("doc_id", "contaminated").collect()) == expected
