"""Restore words obfuscated by leetspeak, spacing or repeated letters.

Obfuscation is modeled as a noisy channel. Each character has a few candidates: keep it, substitute
a letter that it resembles, or delete it if it is a repeat or a separator. The candidates form a
lattice, and Viterbi decoding finds the path with the lowest total channel and language model cost.

Texts are decoded in full. All paths converge wherever the model's context is unambiguous, so the
segments between those positions are independent and are decoded in vectorized batches.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

from starmart.llm.arrays import (
    to_code_points,
    offsets,
    concat_ranges,
    run_start_mask,
    find_true_runs,
)
from starmart.llm.char_model import (
    DIGIT,
    GAP,
    NGRAM_ORDER,
    SYMBOL_BITS,
    Alphabet,
    CharModel,
    CostCache,
    encode_symbols,
)

# The letters that a digit or symbol can stand for.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "il",
}

# Channel costs in nats, the same unit as the language model's costs.
HOMOGLYPH_COST = 2.0
DOUBLING_COST = 2.5
STRETCHING_COST = 0.1
SPACING_COST = 0.3
# Cost of deleting a separator outside a letter-spaced word. Nearly all are real word boundaries.
SPLITTING_COST = 4.0
# Penalty for keeping an obfuscation. The language model has seen common ones and would keep them.
OBFUSCATION_COST = 3.0

CONTEXT_BITS = SYMBOL_BITS * (NGRAM_ORDER - 1)
CONTEXT_MASK = (1 << CONTEXT_BITS) - 1
# Small enough to fit in the CPU cache, and to pack a segment index and a context into one int64.
DECODE_BATCH_SIZE = min(1 << 13, 1 << 63 - CONTEXT_BITS)
# Maximum segment length for batching. Longer segments are rare and decode faster one at a time.
LONGEST_SIDE_BY_SIDE = 96

# Lookup by code point of the first and second letter that a character resembles, or 0 if none.
_HOMOGLYPH_TABLE = np.array(
    [
        to_code_points(HOMOGLYPHS.get(chr(code), "").ljust(2, "\0"))
        for code in range(128)
    ],
    np.uint8,
).T.copy()


class Lattice:
    """Candidate lattice for a batch of texts, each terminated by a newline that is always kept.

    A *position* is a character, or a run of separators that is kept or deleted as a unit. Its
    candidates are indexed from ``first[position]``, and the first leaves it unchanged. A candidate
    has a cost, a symbol (0 for a deletion) and a letter (0 unless it is a substitution).
    """

    def __init__(self, alphabet: Alphabet, texts: Sequence[str]) -> None:
        self.codes = to_code_points("\n".join([*texts, ""]))
        self.text_bounds = offsets([len(text) + 1 for text in texts])
        symbols = alphabet.symbols(self.codes)
        in_word = (symbols != ord(GAP)) | (
            _HOMOGLYPH_TABLE[0].take(self.codes, mode="clip") > 0
        )
        start_mask = in_word | np.roll(in_word, 1)
        start_mask[self.text_bounds[:-1]] = True
        self.place_bounds = np.flatnonzero(np.append(start_mask, True))
        self.text_starts = np.searchsorted(self.place_bounds, self.text_bounds[:-1])
        self._list_readings(
            self.codes[start_mask], symbols[start_mask], in_word[start_mask]
        )

    def _list_readings(
        self, codes: np.ndarray, symbols: np.ndarray, in_word: np.ndarray
    ) -> None:
        is_letter = symbols > ord(DIGIT)
        is_digit = symbols == ord(DIGIT)
        is_homoglyph = _HOMOGLYPH_TABLE[0].take(codes, mode="clip") > 0
        starts, ends = find_true_runs(in_word)
        # A word with no letters and at least one non-homoglyph digit can only be a number.
        is_number = np.logical_or.reduceat(is_digit & ~is_homoglyph, starts)
        is_number &= ~np.logical_or.reduceat(is_letter, starts)
        editable = in_word.copy()
        editable[concat_ranges(starts[is_number], (ends - starts)[is_number])] = False

        lowered = np.where(is_letter, symbols, codes)
        doubled = editable & (is_letter | is_digit) & (lowered == np.roll(lowered, 1))
        elongated = doubled & np.roll(doubled, 1)
        repeats = np.flatnonzero(doubled)

        joinable = np.append(~is_number & ~np.roll(is_number, 1), False)
        joinable[np.searchsorted(starts, self.text_starts)] = False
        is_single_char = ends - starts == 1
        spaced = joinable & np.append(
            is_single_char & np.roll(is_single_char, 1), False
        )
        spaced &= np.roll(spaced, 1) | np.roll(spaced, -1)
        separators = starts[joinable[:-1]] - 1

        homoglyphs = np.flatnonzero(is_homoglyph & editable)
        substitutions = _HOMOGLYPH_TABLE[:, codes[homoglyphs]]
        self.sizes = np.ones(len(codes), np.int8)
        self.sizes[homoglyphs] += np.count_nonzero(substitutions, axis=0)
        self.sizes[repeats] += 1
        self.sizes[separators] += 1
        self.first = first = offsets(self.sizes)

        self.symbols, self.letters = np.zeros(first[-1], np.uint16), np.zeros(
            first[-1], np.uint8
        )
        self.symbols[first[:-1]] = encode_symbols(symbols)
        self.costs = costs = np.zeros(first[-1])
        costs[
            first[:-1][is_homoglyph & np.roll(is_letter, -1) | elongated & is_letter]
        ] = OBFUSCATION_COST
        costs[first[repeats + 1] - 1] = np.where(
            elongated[repeats], STRETCHING_COST, DOUBLING_COST
        )
        costs[first[separators] + 1] = np.where(
            spaced[joinable], SPACING_COST, SPLITTING_COST
        )
        for rank, letters in enumerate(substitutions.astype(np.uint16), 1):
            candidates = first[homoglyphs[letters > 0]] + rank
            letters = letters[letters > 0]
            self.letters[candidates], self.symbols[candidates] = (
                letters,
                encode_symbols(letters),
            )
            costs[candidates] = HOMOGLYPH_COST

    def stretches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and initial context of each independent segment."""
        is_text_start = np.zeros(len(self.sizes), bool)
        is_text_start[self.text_starts] = True
        branches = np.flatnonzero((self.sizes > 1) | is_text_start)
        is_segment_start = is_text_start[branches] | (
            np.diff(branches, prepend=0) >= NGRAM_ORDER
        )
        starts = branches[is_segment_start]
        next_starts = np.append(starts[1:], len(self.sizes))
        ends = np.minimum(
            branches[np.roll(is_segment_start, -1)] + NGRAM_ORDER, next_starts
        )
        contexts = np.zeros(len(starts), np.int64)
        for lag in range(NGRAM_ORDER - 1, 0, -1):
            contexts <<= SYMBOL_BITS
            contexts |= self.symbols[self.first.take(starts - lag, mode="clip")]
        return (
            starts,
            ends,
            np.where(is_text_start[starts], encode_symbols(ord(GAP)), contexts),
        )

    def read(self, candidates: np.ndarray) -> list[str]:
        """Return the texts with these candidates applied and all other positions unchanged."""
        codes = self.codes.copy()
        bounds = self.place_bounds
        substitutions = candidates[self.letters[candidates] > 0]
        codes[bounds[np.searchsorted(self.first, substitutions) - 1]] = self.letters[
            substitutions
        ]
        positions = (
            np.searchsorted(
                self.first, np.sort(candidates[self.symbols[candidates] == 0])
            )
            - 1
        )
        deleted = concat_ranges(
            bounds[positions], bounds[positions + 1] - bounds[positions]
        )
        joined = np.delete(codes, deleted).tobytes().decode("utf-32-le")
        text_offsets = (
            self.text_bounds - np.searchsorted(deleted, self.text_bounds)
        ).tolist()
        return [
            joined[start : end - 1]
            for start, end in zip(text_offsets, text_offsets[1:])
        ]


class Deobfuscator:
    """Viterbi decoder for obfuscated text, backed by a character language model."""

    def __init__(self, model: CharModel) -> None:
        self.alphabet = Alphabet()
        self._costs = CostCache(model)
        self._cost = lru_cache(maxsize=1 << 18)(model.packed_cost)

    def restore(self, texts: Sequence[str]) -> list[str]:
        """Return the lowest-cost decoding of each full text."""
        if not texts:
            return []
        lattice = Lattice(self.alphabet, texts)
        segments = np.array(lattice.stretches())
        lengths = segments[1] - segments[0]
        is_long = lengths > LONGEST_SIDE_BY_SIDE
        selected = [
            self._best_path(lattice, *segment)
            for segment in segments[:, is_long].T.tolist()
        ]
        short_ids = np.flatnonzero(~is_long)[
            np.argsort(lengths[~is_long].astype(np.int16), kind="stable")
        ]
        for offset in range(0, len(short_ids), DECODE_BATCH_SIZE):
            selected += self._best_paths(
                lattice,
                *segments.take(short_ids[offset : offset + DECODE_BATCH_SIZE], 1),
            )
        return lattice.read(np.concatenate(selected))

    def decode(self, observed: str) -> str:
        """Return the lowest-cost decoding of one text, in time linear in its length."""
        return self.restore([observed])[0]

    def _best_path(
        self, lattice: Lattice, start: int, end: int, context: int
    ) -> np.ndarray:
        """Return the candidates on the lowest-cost path through one segment.

        A state is a language model context. Its backpointer holds the last candidate and the
        previous backpointer, so paths share their common prefix. Ties between paths into a state
        are broken by lowest previous state, then by lowest candidate index.
        """
        paths, first = {context: (0.0, ())}, lattice.first[start : end + 1].tolist()
        for low, high in zip(first, first[1:]):
            candidates = [
                (n, lattice.symbols.item(n), lattice.costs.item(n))
                for n in range(low, high)
            ]
            next_paths: dict[int, tuple[float, tuple]] = {}
            for context, (prev_cost, backpointer) in sorted(paths.items()):
                for candidate, symbol, channel_cost in candidates:
                    ngram = context << SYMBOL_BITS | symbol if symbol else context
                    cost = (
                        prev_cost
                        + channel_cost
                        + (self._cost(ngram) if symbol else 0.0)
                    )
                    state = ngram & CONTEXT_MASK
                    if state not in next_paths or cost < next_paths[state][0]:
                        next_paths[state] = (cost, (candidate, backpointer))
            paths = next_paths
        reversed_path = []
        backpointer = paths[min(sorted(paths), key=lambda state: paths[state][0])][1]
        while backpointer:
            candidate, backpointer = backpointer
            reversed_path.append(candidate)
        return np.array(reversed_path)

    def _best_paths(
        self, lattice: Lattice, starts: np.ndarray, ends: np.ndarray, states: np.ndarray
    ) -> list[np.ndarray]:
        """Vectorized ``_best_path`` for a batch of segments, which must be sorted shortest first."""
        segment = np.arange(len(starts))
        cost = np.zeros(len(starts))
        lengths = ends - starts
        backpointers, n_finished = [], 0
        while len(segment):
            position = starts[segment] + len(backpointers)
            parent = np.arange(len(position))
            candidate = lattice.first[position]
            if (sizes := lattice.sizes[position]).max() > 1:
                parent = np.repeat(parent, sizes)
                candidate = (candidate - offsets(sizes)[:-1])[parent] + np.arange(
                    len(parent)
                )
                segment = segment[parent]
                states = states[parent]
                cost = cost[parent]
            symbol = lattice.symbols[candidate]
            emitting = slice(None) if symbol.all() else np.flatnonzero(symbol > 0)
            ngrams = states[emitting] << SYMBOL_BITS | symbol[emitting]
            states[emitting] = ngrams & CONTEXT_MASK
            cost += lattice.costs[candidate]
            cost[emitting] += self._costs(ngrams)

            keys = segment << CONTEXT_BITS | states
            order = np.argsort(keys, kind="stable")
            best = order[_argmin_per_run(keys[order], cost[order])]
            parent = parent[best] + n_finished
            candidate = candidate[best]
            segment = segment[best]
            n_finished = np.searchsorted(
                segment, np.searchsorted(lengths, len(backpointers) + 2)
            )
            backpointers.append(
                (
                    parent,
                    candidate,
                    _argmin_per_run(segment[:n_finished], cost[best[:n_finished]]),
                )
            )
            segment = segment[n_finished:]
            states = states[best[n_finished:]]
            cost = cost[best[n_finished:]]

        selected, paths = [], np.empty(0, np.int64)
        for parent, candidate, best_finished in reversed(backpointers):
            paths = np.concatenate([best_finished, paths])
            selected.append(candidate[paths])
            paths = parent[paths]
        return selected


def _argmin_per_run(keys: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the index of the first minimum cost in each run of equal keys."""
    is_run_start = run_start_mask(keys)
    if is_run_start.all():
        return np.arange(len(keys))
    best = np.flatnonzero(is_run_start)
    remaining = np.flatnonzero(~is_run_start)
    run_ids = remaining - np.arange(1, len(remaining) + 1)
    # Each pass replaces a run's current best with the first remaining entry that has a lower cost.
    while len(cheaper := np.flatnonzero(costs[remaining] < costs[best[run_ids]])):
        remaining = remaining[cheaper]
        run_ids = run_ids[cheaper]
        first = run_start_mask(run_ids)
        best[run_ids[first]] = remaining[first]
    return best


def iter_lattice_candidates(observed: str) -> Iterator[list[tuple[str, float]]]:
    """Yield the candidate strings and their channel costs for each position in a text."""
    lattice = Lattice(Alphabet(), [observed])
    for position, (start, end) in enumerate(
        zip(lattice.place_bounds, lattice.place_bounds[1:])
    ):
        low, high = lattice.first[position : position + 2]
        alternatives = [
            chr(letter) if letter else "" for letter in lattice.letters[low + 1 : high]
        ]
        if start < len(observed):
            yield list(
                zip(
                    [observed[start:end], *alternatives],
                    lattice.costs[low:high].tolist(),
                )
            )
