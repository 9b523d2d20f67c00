"""Tokenize whole documents using a tokenizer file from the `tokenizers` library.

Most tokenization time is spent on repeated words. If a tokenizer is insensitive to whitespace and case, each Python
worker encodes a word once and caches the result, which produces the same token ids much faster.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from stopboard.llm import arrays, corpus

MAX_CACHED_WORDS = 2_000_000

_BLOCK_BYTES = 6 * 2**20
_BYTES_PER_CALL = 2**14
# A tokenizer that is whitespace-sensitive or merges across words gives different ids when this is encoded word by word.
_PROBE_TEXT = "  One of the\tthings,\r\nit 's 1 2.5 \xa0%\x0b\x0c New YORK. Été!? \N{COMBINING ACUTE ACCENT}e ! ! \n\n end; "
_TRAILING_PUNCTUATION = ".,;:!?"

# The concatenated token ids of a batch of texts, and the token count of each text.
_Encoded = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition and its end-of-document token id."""

    definition: str
    end_id: int

    @classmethod
    def load(
        cls, filename: str, end_id: int, directory: str | None = None
    ) -> Vocabulary:
        """Load `filename` from `directory` (default: $TOKENIZER_DIR). Executors do not need access to the file."""
        return cls(
            Path(directory or os.environ["TOKENIZER_DIR"], filename).read_text("utf-8"),
            end_id,
        )

    def largest_id(self) -> int:
        return max(
            self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )


class Encoder:
    """Batch text encoder with a word cache that is cleared when it exceeds `remembered_words` entries."""

    def __init__(
        self, definition: str, remembered_words: int = MAX_CACHED_WORDS
    ) -> None:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._remembered_words = remembered_words
        self._forget()
        probe_words = " ".join(
            _normalize_words(pa.array(_PROBE_TEXT.split())).to_pylist()
        ).split()
        full_text_ids, per_word_ids = (
            self._encode_each(pa.array(texts))[0]
            for texts in ([_PROBE_TEXT], probe_words)
        )
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self.by_word = np.array_equal(full_text_ids, per_word_ids) and all(
            re.fullmatch(r"[<\[]\S+", token) for token in added_tokens
        )

    def encode(self, texts: pa.Array) -> _Encoded:
        if not self.by_word:
            return self._encode_each(texts)
        return _encode_by_word(
            texts, lambda words: _encode_by_word(_normalize_words(words), self._recall)
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._encoded = np.empty(0, np.uint32), np.empty(0, np.int64)

    def _recall(self, words: pa.Array) -> _Encoded:
        """Encode distinct words, calling the tokenizer only for cache misses."""
        if max(len(self._words), self._words.nbytes // 32) > self._remembered_words:
            self._forget()
        input_idx = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[input_idx[input_idx >= 0]] = np.flatnonzero(input_idx >= 0)
        uncached_words = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(uncached_words))
        self._encoded = tuple(
            map(np.concatenate, zip(self._encoded, self._encode_each(uncached_words)))
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        return _take(self._encoded, cache_idx)

    def _encode_each(self, texts: pa.Array) -> _Encoded:
        ids, lengths = [np.empty(0, np.uint32)], []
        for batch_slice in arrays.slice_by_size(
            pc.binary_length(texts).to_numpy(), _BYTES_PER_CALL
        ):
            encodings = self._tokenizer.encode_batch_fast(
                texts[batch_slice].to_pylist(), add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(id_lists), np.uint32))
            lengths.extend(map(len, id_lists))
        return np.concatenate(ids), np.array(lengths, np.int64)


def _take(encoded: _Encoded, indices: np.ndarray) -> _Encoded:
    ids, lengths = encoded
    selected_lengths = lengths[indices]
    return (
        ids[
            arrays.concat_ranges(
                arrays.lengths_to_offsets(lengths)[indices], selected_lengths
            )
        ],
        selected_lengths,
    )


def _encode_by_word(
    texts: pa.Array, encode_distinct: Callable[[pa.Array], _Encoded]
) -> _Encoded:
    words, text_idx = arrays.split_words(texts)
    words = words.dictionary_encode()
    ids, lengths = _take(encode_distinct(words.dictionary), words.indices.to_numpy())
    return ids, np.bincount(text_idx, lengths, len(texts)).astype(np.int64)


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase plain Latin words and insert a space before trailing punctuation, halving the distinct word count."""
    is_latin = pc.match_substring_regex(
        words, f"^[A-Za-zÀ-ÖØ-öø-ÿ]+[{_TRAILING_PUNCTUATION}]*$"
    )
    data, offsets = arrays.flatten_bytes(
        pc.if_else(is_latin, pc.utf8_lower(words), words)
    )
    split_points = pc.binary_length(
        pc.if_else(is_latin, pc.ascii_rtrim(words, _TRAILING_PUNCTUATION), words)
    ).to_numpy()
    spaced = np.insert(data, offsets[:-1] + split_points, ord(" "))
    return arrays.to_binary_array(spaced, offsets + np.arange(len(offsets))).view(
        pa.string()
    )


def tokenize(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_size: int | None = None,
    id_bytes: int = 4,
) -> DataFrame:
    """Tokenize each document, optionally splitting it into chunks of at most `chunk_size` tokens.

    The end-of-document id is appended, and no other special tokens are added. The output columns are `doc_id`, `piece`
    (zero-based chunk index), `start` (token offset within the document), `length`, and `ids` (little-endian unsigned
    integers of `id_bytes` bytes each). Null or empty text produces only the end-of-document id. Every row is treated
    as a document, including rows with null or duplicate ids.
    """
    # Python workers reuse broadcast values across tasks, so an encoder cached in this dict is reused too.
    worker_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": vocabulary.definition}
    )
    end_id = vocabulary.end_id
    max_tokens = chunk_size or 2**62

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in arrays.rebatch_by_text_size(batches, _BLOCK_BYTES):
            if "encoder" not in worker_state.value:
                worker_state.value["encoder"] = Encoder(
                    worker_state.value["definition"]
                )
            ids, lengths = worker_state.value["encoder"].encode(block["text"])
            ids = np.insert(
                ids.astype(f"<u{id_bytes}", copy=False), np.cumsum(lengths), end_id
            )
            n_chunks = lengths // max_tokens + 1
            text_idx = np.repeat(np.arange(len(n_chunks)), n_chunks)
            chunk_idx = arrays.concat_ranges(np.zeros_like(n_chunks), n_chunks)
            chunk_lengths = np.minimum(
                lengths[text_idx] + 1 - chunk_idx * max_tokens, max_tokens
            )
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].take(text_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": chunk_idx * max_tokens,
                    "length": chunk_lengths,
                    "ids": arrays.to_binary_array(
                        ids, arrays.lengths_to_offsets(chunk_lengths)
                    ),
                }
            )

    return corpus.texts(docs).mapInArrow(
        tokenize_partition,
        "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY",
    )
