"""A character n-gram language model with a separate count per bit-packed n-gram in a corpus."""

from __future__ import annotations

import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    HASH_MULTIPLIER,
    iter_text_chunks,
    to_code_points,
    run_start_mask,
)
from starmart.llm.corpus import text_or_empty

NGRAM_ORDER = 5
SYMBOL_BITS = 12
BACKOFF_WEIGHT = 10.0
ALPHABET_SIZE = 64
CHUNK_BYTES = 2 << 20
# A task flushes its partial counts once it has buffered this many distinct n-grams.
MAX_BUFFERED_NGRAMS = 1 << 20
CACHE_BITS = 20

GAP, DIGIT = " ", "0"


class Alphabet:
    """Normalizes text to the model's symbols: lowercase letters, ``DIGIT`` and ``GAP``."""

    def __init__(self) -> None:
        self._table = to_code_points(
            "".join(self.symbol(chr(code)) for code in range(1 << 16))
        )
        self._table = self._table.astype(np.uint16)

    @staticmethod
    def symbol(character: str) -> str:
        if (
            ord(character) >> 16
            or (category := unicodedata.category(character)[0]) not in "LMN"
        ):
            return GAP
        return DIGIT if category == "N" else character.lower()[0]

    def symbols(self, code_points: np.ndarray) -> np.ndarray:
        return self._table.take(code_points, mode="clip")


def encode_symbols(symbols):
    """Encode symbols in ``SYMBOL_BITS`` bits, never as 0, so packed lengths are recoverable."""
    return symbols % ((1 << SYMBOL_BITS) - 1) + 1


class CharModel:
    """A smoothed n-gram model. ``counts`` has two rows: all packed n-grams of 0 to ``NGRAM_ORDER``
    symbols in ascending order, and their frequencies.
    """

    def __init__(self, counts: np.ndarray) -> None:
        self.counts = counts
        ngrams, frequencies = counts
        self._grams = memoryview(ngrams)
        # Backoff penalty per context for an unseen next symbol. Unseen contexts (index -1) cost 0.
        self._backoffs = np.append(np.log1p(frequencies / BACKOFF_WEIGHT), 0.0)
        probs = np.full(len(ngrams), 1 / ALPHABET_SIZE)
        for context_len in range(NGRAM_ORDER):
            order_slice = slice(
                *np.searchsorted(
                    ngrams,
                    [_suffix_mask(context_len), _suffix_mask(context_len + 1)],
                    side="right",
                )
            )
            context_counts = frequencies[
                np.searchsorted(ngrams, ngrams[order_slice] >> SYMBOL_BITS)
            ]
            suffix_probs = probs[
                self._places(ngrams[order_slice] & _suffix_mask(context_len))
            ]
            probs[order_slice] = (
                frequencies[order_slice] + BACKOFF_WEIGHT * suffix_probs
            ) / (context_counts + BACKOFF_WEIGHT)
        self._costs = -np.log(probs)

    def cost(self, ngram: str) -> float:
        """Return the negative log probability of the last symbol given the preceding ones.

        Each n-gram order is interpolated with the next lower order.
        """
        packed = 0
        for symbol in ngram:
            packed = packed << SYMBOL_BITS | encode_symbols(ord(symbol))
        return self.packed_cost(packed)

    def packed_cost(self, ngram: int) -> float:
        """Return the ``cost`` of one packed n-gram."""
        if (index := self._place(ngram)) >= 0:
            return self._costs.item(index)
        suffix = ngram & _suffix_mask((ngram.bit_length() - 1) // SYMBOL_BITS)
        return self._backoffs.item(
            self._place(ngram >> SYMBOL_BITS)
        ) + self.packed_cost(suffix)

    def costs(self, ngrams: np.ndarray, max_order: int = NGRAM_ORDER) -> np.ndarray:
        """Return the ``cost`` of each packed n-gram, assuming at most ``max_order`` symbols."""
        indices = self._places(ngrams)
        costs = self._costs[indices]
        unseen = np.flatnonzero(indices < 0)
        if len(unseen):
            ngrams = ngrams[unseen]
            suffixes = ngrams & _suffix_mask(max_order - 1)
            backoffs = self._backoffs[self._places(ngrams >> SYMBOL_BITS)]
            costs[unseen] = backoffs * (suffixes < ngrams) + self.costs(
                suffixes, max_order - 1
            )
        return costs

    def _places(self, ngrams: np.ndarray) -> np.ndarray:
        indices = self.counts[0].searchsorted(ngrams, side="right") - 1
        return np.where(self.counts[0][indices] == ngrams, indices, -1)

    def _place(self, ngram: int) -> int:
        index = bisect_right(self._grams, ngram) - 1
        return index if self._grams[index] == ngram else -1


class CostCache:
    """A fixed-size, direct-mapped cache of a model's ``costs`` for recent n-grams.

    Most candidates a decoder tries are wrong, so their n-grams are unseen and need two binary
    searches per backoff step. Each slot stores the n-gram with its cost, so a hash collision only
    causes a cache miss.
    """

    def __init__(self, model: CharModel, bits: int = CACHE_BITS) -> None:
        self._model = model
        self._shift = np.uint64(64 - bits)
        self._slots = np.full((1 << bits, 2), -1, np.int64)

    def __call__(self, ngrams: np.ndarray) -> np.ndarray:
        entries = self._slots.take(self._places(ngrams), axis=0)
        costs = entries[:, 1].view(np.float64)
        misses = np.flatnonzero(entries[:, 0] != ngrams)
        if len(misses):
            ngrams, inverse_idx = np.unique(ngrams[misses], return_inverse=True)
            slot_idx = self._places(ngrams)
            new_costs = self._model.costs(ngrams)
            costs[misses] = new_costs[inverse_idx]
            self._slots[slot_idx, 0] = ngrams
            is_stored = self._slots[slot_idx, 0] == ngrams
            self._slots[slot_idx[is_stored], 1] = new_costs[is_stored].view(np.int64)
        return costs

    def _places(self, ngrams: np.ndarray) -> np.ndarray:
        return (ngrams.view(np.uint64) * HASH_MULTIPLIER >> self._shift).view(np.int64)


def _suffix_mask(length: int) -> int:
    """Return the bitmask for the last ``length`` symbols of a packed n-gram."""
    return (1 << SYMBOL_BITS * length) - 1


def train_char_model(docs_df: DataFrame) -> CharModel:
    """Train a model by counting all n-grams, pre-aggregating in each task before the global sum.

    Model size grows with the number of distinct n-grams, whose counts take 16 bytes each.
    """

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        alphabet = Alphabet()
        buffer = np.empty((2, 0), np.int64)
        for batch in batches:
            for texts in iter_text_chunks(
                batch["text"], CHUNK_BYTES, overhead=NGRAM_ORDER
            ):
                buffer = _sum_ngram_counts(
                    *np.hstack([buffer, _count_ngrams(alphabet, texts.to_pylist())])
                )
                if buffer.shape[1] >= MAX_BUFFERED_NGRAMS:
                    yield pa.record_batch(list(buffer), ["gram", "count"])
                    buffer = buffer[:, :0]
        yield pa.record_batch(list(buffer), ["gram", "count"])

    totals = (
        docs_df.select(text_or_empty().alias("text"))
        .mapInArrow(count_partition_ngrams, "gram long, count long")
        .groupBy("gram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    # Derive the lower-order counts: every shorter n-gram is a suffix of a longer one.
    counts_by_order = [
        _sum_ngram_counts(totals["gram"].to_numpy(), totals["count"].to_numpy())
    ]
    for length in range(NGRAM_ORDER - 1, 0, -1):
        counts_by_order.append(
            _sum_ngram_counts(
                counts_by_order[-1][0] & _suffix_mask(length), counts_by_order[-1][1]
            )
        )
    return CharModel(
        np.hstack([[[0], [counts_by_order[-1][1].sum()]], *reversed(counts_by_order)])
    )


def _sum_ngram_counts(ngrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return two rows: the distinct n-grams in ascending order, and their summed counts."""
    sort_idx = np.argsort(ngrams, kind="stable")
    starts = np.flatnonzero(run_start_mask(ngrams[sort_idx]))
    return np.array(
        [ngrams[sort_idx[starts]], np.add.reduceat(counts[sort_idx], starts)]
    )


def _count_ngrams(
    alphabet: Alphabet, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    padded = (GAP * (NGRAM_ORDER - 1)).join(["", *texts, ""])
    symbols = encode_symbols(alphabet.symbols(to_code_points(padded)))
    ngrams = np.zeros(len(symbols) - NGRAM_ORDER + 1, np.int64)
    for offset in range(NGRAM_ORDER):
        ngrams <<= SYMBOL_BITS
        ngrams |= symbols[offset : offset + len(ngrams)]
    ngrams.sort()
    starts = np.flatnonzero(run_start_mask(ngrams))
    return ngrams[starts], np.diff(starts, append=len(ngrams))
