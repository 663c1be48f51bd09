"""Encode batches of texts as token IDs using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from pannier.llm.arrays import list_array, lengths_to_offsets, text_array, text_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# An encoder's word cache is cleared once it exceeds this size.
CACHE_BYTES = 32 << 20
_WORDS_PER_CALL = 256
_CALLS_PER_BATCH = 32
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast[str]:
    """Broadcast a tokenizer definition, defaulting to the one in ``$TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return spark.sparkContext.broadcast(file.read_text(encoding="utf-8"))


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> Encoder:
    """Return the per-process encoder, so its word cache is reused across tasks."""
    return Encoder(definition)


class Encoder:
    """Encodes whole texts to the same IDs as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level tokenizer never merges across the space or newline that starts a word, or with the
    punctuation that follows it. For such tokenizers, texts are split at these boundaries and each
    distinct word is encoded once, which is several times faster.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._by_word = _respects_word_boundaries(tokenizer)
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._opens_word = np.arange(256) > ord(" ")
        self._opens_word[list(_SPACE_LEAD_BYTES)] = False
        self._in_added_token = np.zeros((256, 256), bool)
        for token_id, token in tokenizer.get_added_tokens_decoder().items():
            content = list(token.content.encode())
            self._token_bytes[token_id] = len(content)
            self._opens_word[content[0]] = False
            self._in_added_token[content[:-1], content[1:]] = True
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each non-null text."""
        return self.encode_chunks([texts])

    def encode_chunks(self, chunks: Sequence[pa.Array]) -> pa.ListArray:
        """Like ``encode``, but for one or more consecutive arrays, with a single cache lookup."""
        if not self._by_word:
            return pa.concat_arrays([self._encode_whole(texts) for texts in chunks])
        words, offsets = zip(*map(self._split, chunks), strict=True)
        dict_array = pa.concat_arrays(words).dictionary_encode()
        ids_by_word = self._recall(dict_array.dictionary)
        starts = lengths_to_offsets(list(map(len, words)))
        encoded = []
        for start, end, text_offsets in zip(
            starts[:-1], starts[1:], offsets, strict=True
        ):
            ids = ids_by_word.take(dict_array.indices[start:end])
            encoded.append(
                pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)
            )
        return pa.concat_arrays(encoded)

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into a flat array of words, and return it with the texts' offsets into it."""
        data, offsets = text_bytes(texts)
        newlines = self._word_openings(data, offsets, "\n")
        is_boundary = self._word_openings(data, offsets) | newlines
        is_boundary[1:] |= newlines[:-1]
        is_boundary[self._word_ends(data)] = True
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return text_array(data, word_offsets), word_offsets.searchsorted(offsets)

    def _word_openings(
        self, data: np.ndarray, offsets: np.ndarray, sep: str = " "
    ) -> np.ndarray:
        """Flag for each byte offset, end included, whether ``sep`` starts a word in the same text."""
        is_start = np.zeros(len(data) + 1, bool)
        sep_positions = np.flatnonzero(data[:-1] == ord(sep))
        is_start[sep_positions] = self._opens_word[data[1:][sep_positions]]
        is_start[offsets - 1] = False
        return is_start

    def _word_ends(self, data: np.ndarray) -> np.ndarray:
        """Return the byte offsets where ASCII punctuation follows an ASCII letter or digit."""
        is_alnum = ((data | 0x20) - ord("a") < 26) | (data - ord("0") < 10)
        is_punctuation = ~is_alnum & (data > ord(" ")) & (data <= ord("~"))
        ends = np.flatnonzero(is_alnum[:-1] & is_punctuation[1:]) + 1
        return ends[~self._in_added_token[data[ends - 1], data[ends]]]

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Look up the token IDs of distinct words, encoding only the cache misses."""
        if self._words.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._forget()
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        if len(misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            ids = pa.concat_arrays(
                [self._ids, self._encode_words(new_words := words.take(misses))]
            )
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return self._ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode many words per call, then split the IDs by word using token byte lengths."""
        data, offsets = text_bytes(words)
        is_call_start = ~self._word_openings(data, offsets)[offsets]
        is_call_start[::_WORDS_PER_CALL] = True
        ids = self._encode_whole(
            text_array(data, offsets[is_call_start])
        ).values.to_numpy()
        token_offsets = lengths_to_offsets(self._token_bytes[ids]).searchsorted(offsets)
        return list_array(ids, np.diff(token_offsets))

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        ids, lengths = [np.zeros(0, np.int32)], []
        for start in range(0, len(texts), _CALLS_PER_BATCH):
            batch = texts[start : start + _CALLS_PER_BATCH].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            lengths += map(len, encodings)
            ids.append(
                np.fromiter(chain.from_iterable(e.ids for e in encodings), np.int32)
            )
        return list_array(np.concatenate(ids), np.array(lengths, np.int64))

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))


def _respects_word_boundaries(tokenizer: Tokenizer) -> bool:
    """Return whether tokens map directly to the input bytes and never cross the start of a word."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not getattr(tokenizer.model, "continuing_subword_prefix", None)
        and not getattr(tokenizer.model, "end_of_word_suffix", None)
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and not any(
            t.lstrip or t.rstrip or t.single_word or " " in t.content
            for t in added_tokens
        )
        and not any("\n" in t.content for t in added_tokens)
    )
