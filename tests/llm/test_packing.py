"""Test that token IDs match the reference tokenizer and packed documents can be reconstructed."""

import os
from collections import defaultdict
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pannier.llm import packing
from pannier.llm.packing import best_fit_decreasing, pack_sequences, pad_sequences
from pannier.llm.tokenization import DEFAULT_TOKENIZER, Encoder
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text

FRAGMENTS = [
    *"  \n\t\r\x00\x1c\x7f\x85\xa0  　ab1.<é語😀",
    "'s",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json)
    reference = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=8
        )
    )
    def assert_ids_match(texts):
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected

    assert_ids_match()


@pytest.mark.parametrize("added", [[], ["a.b", "1_", "!"], ["\nb"]])
def test_splitting_at_newlines_and_punctuation_preserves_token_ids(tokenizer, added):
    reference = Tokenizer.from_str(tokenizer.to_str())
    reference.add_tokens(added)
    encoder = Encoder(reference.to_str())
    fragments = [*FRAGMENTS, *"'_!,@[`{/:Zz09", "\n\n", "'ll", "...", "a.b"]
    texts = st.lists(
        st.lists(st.sampled_from(fragments), max_size=30).map("".join), max_size=4
    )

    @settings(max_examples=300, deadline=None, database=None)
    @given(st.lists(texts, min_size=1, max_size=3))
    def assert_ids_match(chunks):
        expected = [
            reference.encode(t, add_special_tokens=False).ids
            for chunk in chunks
            for t in chunk
        ]
        actual = encoder.encode_chunks(
            [pa.array(chunk, pa.string()) for chunk in chunks]
        )
        assert actual.to_pylist() == expected

    assert_ids_match()


def test_worker_tokenizes_each_word_once_regardless_of_context(tokenizer, monkeypatch):
    def spy_encode(encoder, texts, encode=Encoder._encode_whole):
        tokenized.extend(texts.to_pylist())
        return encode(encoder, texts)

    tokenized = []
    monkeypatch.setattr(Encoder, "_encode_whole", spy_encode)
    monkeypatch.setattr(
        packing.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0)
    )
    packer = packing._SequencePacker(
        SimpleNamespace(value=tokenizer.to_str()), 64, 0, False
    )
    for text in ("a saddle, a saddle. A saddle\nThe saddle!", "one saddle"):
        [batch] = packer.pack([pa.record_batch({"doc_id": [1], "text": [text]})])
        assert batch["ids"].to_pylist() == [[*tokenizer.encode(text).ids, 0]]
    assert "".join(tokenized).count("saddle") == 1


@settings(deadline=None, database=None)
@given(
    st.integers(1, 40).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
def test_best_fit_decreasing_matches_linear_scan(case):
    capacity, lengths = case
    free_space = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (space for space in free_space if space >= length), default=capacity
        )
        if best_fit < capacity:
            free_space.remove(best_fit)
        free_space.append(best_fit - length)
    bin_ids, _ = best_fit_decreasing(np.array(lengths, np.int64), capacity)
    assert sorted(capacity - np.bincount(bin_ids, lengths)) == sorted(free_space)


def test_documents_can_be_reconstructed_from_pieces(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "TASK_BYTES", 300_000)
    monkeypatch.setattr(packing, "POOL_BYTES", 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(0, 100_000),
        " a" * 63,
        *(random_text(n, n % 50) for n in range(600)),
    ]
    sequences = pack_sequences(documents(spark, texts), max_tokens=64).collect()
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    pieces = defaultdict(dict)
    for sequence in sequences:
        offset = 0
        for piece in sequence.pieces:
            assert piece.offset == offset and piece.start % 64 == 0
            assert piece.length == min(piece.doc_tokens - piece.start, 64)
            offset += piece.length
            pieces[piece.doc_id][piece.start] = sequence.ids[piece.offset : offset]
        assert offset == len(sequence.ids) <= 64
    for doc_id, text in enumerate(texts):
        reconstructed = [
            token for _, ids in sorted(pieces[doc_id].items()) for token in ids
        ]
        assert reconstructed == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            0,
        ]
    assert sum(len(sequence.ids) for sequence in sequences) > 0.99 * 64 * len(sequences)

    reordered_df = documents(spark, list(enumerate(texts))[::-1], partitions=1)
    assert sorted(pack_sequences(reordered_df, max_tokens=64).collect()) == sorted(
        sequences
    )


def test_packs_and_pads_duplicate_rows_and_null_ids(spark):
    docs = documents(spark, [(1, "a"), (1, "a"), (None, None)])
    [sequence] = pad_sequences(pack_sequences(docs, 8, end_id=9), 8, pad_id=7).collect()
    assert (sequence.ids, sequence.n_tokens) == ([64, 9, 64, 9, 9, 7, 7, 7], 5)
    assert [piece.doc_id for piece in sequence.pieces] == [1, 1, None]


def test_empty_input_returns_no_sequences(spark):
    assert pack_sequences(documents(spark, [])).collect() == []
