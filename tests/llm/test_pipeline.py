"""Test that each stage drops the documents it targets and clean ones are packed into sequences."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from pannier.llm.tables import read_table
from pannier.llm.tokenization import DEFAULT_TOKENIZER
from tests.llm.support import documents, random_text

# Synthetic test corpus.
QUESTION = random_text(-1, 20)
CLEAN_DOCS = {doc_id: random_text(doc_id + 2, 200) for doc_id in range(60)}
LOW_QUALITY_DOCS = {
    doc_id: "!! ".join(random_text(doc_id, 80).upper().split())
    for doc_id in range(100, 140)
}
BLANK_DOCS = {150: None, 151: " \n"}
DUPLICATE_DOCS = {200: CLEAN_DOCS[0], 201: f"{CLEAN_DOCS[1]} and more"}
PARTIAL_OVERLAP_DOCS = {
    300: f"{random_text(300, 100)}\n{' '.join(CLEAN_DOCS[2].split()[:50])}\n{random_text(301, 100)}"
}
CONCATENATED_DOCS = {301: f"{CLEAN_DOCS[3]} {CLEAN_DOCS[4]}"}
CONTAMINATED_DOCS = {400: f"{random_text(400, 100)} {QUESTION}"}
EXPECTED_DOCS = CLEAN_DOCS | {300: f"{random_text(300, 100)}\n{random_text(301, 100)}"}


@pytest.fixture
def data_dir(tmp_path):
    texts = (
        CLEAN_DOCS
        | LOW_QUALITY_DOCS
        | BLANK_DOCS
        | DUPLICATE_DOCS
        | PARTIAL_OVERLAP_DOCS
        | CONCATENATED_DOCS
        | CONTAMINATED_DOCS
    )
    tables = {
        "documents": {
            "doc_id": list(texts),
            "text": list(texts.values()),
            "n_chars": [len(text or "") for text in texts.values()],
        },
        "labels": {
            "doc_id": [*CLEAN_DOCS, *LOW_QUALITY_DOCS],
            "quality": pa.array(
                [1] * len(CLEAN_DOCS) + [0] * len(LOW_QUALITY_DOCS), pa.int32()
            ),
        },
        "benchmark": {"item_id": [0], "text": [QUESTION]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")
    return str(tmp_path)


def test_each_stage_drops_expected_documents_and_preserves_schema(
    spark, data_dir, tmp_path
):
    docs = read_table(spark, data_dir, "documents").selectExpr(
        "*", "1 AS row", "2 AS n_removed"
    )
    for (name, stage), dropped in zip(
        corpus_pipeline.STAGES,
        [
            LOW_QUALITY_DOCS | BLANK_DOCS,
            DUPLICATE_DOCS,
            CONCATENATED_DOCS,
            CONTAMINATED_DOCS,
        ],
    ):
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        input_df, docs = docs, spark.read.parquet(str(tmp_path / name))
        assert docs.dtypes == input_df.dtypes
        assert {
            row.doc_id for row in input_df.join(docs, "doc_id", "anti").collect()
        } == set(dropped)
    assert sorted(
        docs.select("doc_id", "text", "n_chars", "row", "n_removed").collect()
    ) == [(doc_id, text, len(text), 1, 2) for doc_id, text in EXPECTED_DOCS.items()]


def test_sequences_decode_to_retained_texts(spark, data_dir):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )
    ids_by_doc = {}
    for piece in corpus_pipeline.run(spark, data_dir).orderBy("start").collect():
        ids_by_doc.setdefault(piece.doc_id, []).extend(piece.ids)
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in ids_by_doc.items()
    } == EXPECTED_DOCS


def test_every_stage_handles_empty_input(spark, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, []), data_dir).collect() == []
