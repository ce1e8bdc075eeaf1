"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from starmart.llm.arrays import iter_text_chunks, flatten_bytes, offsets, concat_ranges
from starmart.llm.corpus import text_or_empty

ID_TYPE = np.dtype("<u4")
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
CHUNK_BYTES = 2 << 20
WORD_CACHE_SIZE = 300_000
MAX_CACHED_WORD_LENGTH = 32

# Latin, Greek and Cyrillic letters are below this code point. No two of them compose into one.
ALPHABETIC_CODE_POINT_LIMIT = 0x530
TRAILING_PUNCTUATION = ".,;:!?"


def tokenize_documents(
    docs: DataFrame,
    tokenizer_file: str,
    max_length: int,
    eos_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each full text, append ``eos_id`` and split it into pieces of ``max_length`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (the token offset within the document),
    ``length`` and ``ids`` (little-endian unsigned 32-bit integers). Only a document's last piece
    can be shorter than ``max_length``.

    Set ``by_word`` if the tokenizer drops whitespace and tokenizes words independently. Each
    distinct word is then encoded once per task, which gives the same ids several times faster.

    A null or empty text yields only ``eos_id``. Each row is a separate document, even if its id is
    null or duplicated. Other columns are ignored, and empty input gives empty output.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(tokenizer_json.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encode = (
            _WordTokenCache(tokenizer).encode
            if by_word
            else partial(_encode_texts, tokenizer)
        )
        for batch in batches:
            row_offset = 0
            for texts in iter_text_chunks(batch["text"], CHUNK_BYTES):
                ids, doc_offsets = encode(texts)
                ids_with_eos = np.insert(ids, doc_offsets[1:], eos_id)
                doc_ids = batch["doc_id"].slice(row_offset, len(texts))
                yield _split_into_pieces(
                    doc_ids, ids_with_eos, np.diff(doc_offsets) + 1, max_length
                )
                row_offset += len(texts)

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(tokenize_batches, PIECE_SCHEMA)


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _encode(tokenizer: Tokenizer, text: str) -> bytes:
    return _pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)


def _encode_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the offset of each text."""
    encoded = [_encode(tokenizer, text) for text in texts.to_pylist()]
    data, byte_offsets = flatten_bytes(pa.array(encoded, pa.large_binary()))
    return data.view(ID_TYPE), byte_offsets // ID_TYPE.itemsize


class _WordTokenCache(dict):
    """Cache of packed token ids by word. Frequent words appear early, so nothing is evicted.

    Normalising and pre-tokenizing a word costs several times more than looking up its tokens. The
    cache therefore precomputes how each letter is normalised within a word and which punctuation
    is split off. Words made only of those characters go directly to the tokenizer's model.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._tokenize = tokenizer.model.tokenize
        self._spelling = {}
        for letter in filter(str.isalpha, map(chr, range(ALPHABETIC_CODE_POINT_LIMIT))):
            normalized = "".join(self._split(letter))
            if self._split(f"{letter}a{letter}{letter}") == [
                f"{normalized}a{normalized}{normalized}"
            ]:
                self._spelling[ord(letter)] = normalized
        self._is_plain = frozenset(map(chr, self._spelling)).issuperset
        self._marks = tuple(
            m for m in TRAILING_PUNCTUATION if self._split(f"a{m}") == ["a", m]
        )

    def _split(self, text: str) -> list[str]:
        if normalizer := self._tokenizer.normalizer:
            text = normalizer.normalize_str(text)
        return [
            part for part, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]

    def __missing__(self, word: str) -> bytes:
        if word and self._is_plain(word):
            ids = _pack_ids(
                [token.id for token in self._tokenize(word.translate(self._spelling))]
            )
        elif word[1:].endswith(self._marks) and self._is_plain(word[:-1]):
            return self[word[:-1]] + self[word[-1]]
        else:
            ids = _encode(self._tokenizer, word)
        if len(self) < WORD_CACHE_SIZE and len(word) <= MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the same result as ``_encode_texts``, using the word cache."""
        words = pc.ascii_split_whitespace(texts)
        dict_array = words.flatten().dictionary_encode()
        unique_words = dict_array.dictionary.to_numpy(zero_copy_only=False)
        encoded = pa.array(list(map(self.__getitem__, unique_words)), pa.large_binary())
        data, byte_offsets = flatten_bytes(encoded.take(dict_array.indices))
        return (
            data.view(ID_TYPE),
            byte_offsets[words.offsets.to_numpy()] // ID_TYPE.itemsize,
        )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // max_length)
    doc_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
    piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    piece_lengths = np.minimum(
        max_length, doc_lengths[doc_idx] - piece_idx * max_length
    )
    buffers = [
        None,
        pa.py_buffer(offsets(piece_lengths) * ID_TYPE.itemsize),
        pa.py_buffer(ids),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * max_length,
            "length": piece_lengths,
            "ids": pa.Array.from_buffers(
                pa.large_binary(), len(piece_idx), buffers
            ).cast(pa.binary()),
        }
    )
