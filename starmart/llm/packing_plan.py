"""Plan sequence packing from a histogram of piece lengths.

Implements non-negative least-squares histogram packing (Krell et al., "Efficient Sequence Packing
without Cross-contamination", 2021). Running time and plan size are bounded in terms of the sequence
capacity, regardless of the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np

FITTING_STEPS = 300


class Slot(NamedTuple):
    """An allocation of ``abreast`` equal-length pieces in each of a range of sequences."""

    length: int
    abreast: int
    first_sequence: int
    sequences: int
    first_offset: int


def plan_slots(
    histogram: np.ndarray, max_depth: int, patterns_per_length: int
) -> list[Slot]:
    """Allocate slots for exactly the pieces in ``histogram`` (counts by length, 0 to capacity)."""
    patterns = enumerate_patterns(histogram, max_depth, patterns_per_length)
    repeats = fit_pattern_repeats(patterns, histogram)
    slots, remaining, num_sequences = _round_repeats(patterns, repeats, histogram)
    return slots + _pack_residuals(remaining, num_sequences)


def enumerate_patterns(
    histogram: np.ndarray, max_depth: int, patterns_per_length: int
) -> np.ndarray:
    """Return zero-padded rows of up to ``max_depth`` observed lengths that sum to the capacity.

    Exhaustive enumeration is infeasible, so each length is tried with its exact complement and with
    ``patterns_per_length`` random completions, sampled by length frequency with a fixed seed.
    """
    capacity = len(histogram) - 1
    lengths = np.flatnonzero(histogram)
    cum_counts = np.cumsum(histogram)
    rng = np.random.default_rng(0)

    patterns = np.zeros((len(lengths) * (patterns_per_length + 1), max_depth), np.int64)
    patterns[:, 0] = np.tile(lengths, patterns_per_length + 1)
    is_active = np.arange(len(patterns)) >= len(lengths)
    for depth in range(1, max_depth - 1):
        free_space = capacity - patterns.sum(axis=1)
        candidate = np.searchsorted(
            cum_counts, rng.random(len(free_space)) * cum_counts[-1], side="right"
        )
        # An oversized candidate ends the pattern only once free space is below the median length.
        is_active &= (candidate < free_space) | (
            2 * cum_counts[free_space] > cum_counts[-1]
        )
        patterns[:, depth] = np.where(
            is_active & (candidate < free_space), candidate, 0
        )
    patterns[:, -1] = capacity - patterns.sum(axis=1)

    is_valid = (patterns[:, -1] == 0) | (histogram[patterns[:, -1]] > 0)
    return np.unique(np.sort(patterns[is_valid], axis=1), axis=0)


def fit_pattern_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit the non-negative repeat count per pattern that best reproduces the histogram.

    Accelerated projected gradient descent minimises the squared error. Errors are weighted by
    length, since short residual pieces are easy to pack.
    """
    pattern_idx, position = np.nonzero(patterns)
    lengths = patterns[pattern_idx, position]
    weights = np.arange(len(histogram)) / np.maximum(
        np.bincount(lengths, None, len(histogram)), 1
    )

    def count_pieces(repeats: np.ndarray) -> np.ndarray:
        return np.bincount(lengths, repeats[pattern_idx], len(histogram))

    def gradient(error: np.ndarray) -> np.ndarray:
        return np.bincount(pattern_idx, (weights * error)[lengths], len(patterns))

    curvature = gradient(count_pieces(np.ones(len(patterns))))
    repeats = lookahead = np.zeros(len(patterns))
    for step in range(FITTING_STEPS):
        updated = np.maximum(
            0, lookahead - gradient(count_pieces(lookahead) - histogram) / curvature
        )
        repeats, lookahead = updated, updated + step / (step + 3) * (updated - repeats)
    return repeats


def _round_repeats(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> tuple[list[Slot], list[int], int]:
    """Allocate slots for each pattern's rounded repeat count, capped by the available pieces.

    Returns the slots, the histogram of residual pieces and the number of sequences used.
    """
    slots = []
    remaining = histogram.tolist()
    num_sequences = 0
    for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats > 0.5)]:
        required = Counter(
            length for length in patterns[index, ::-1].tolist() if length
        )
        num_repeats = min(
            round(repeats[index]),
            *(remaining[n] // count for n, count in required.items()),
        )
        if num_repeats == 0:
            continue
        offset = 0
        for length, per_sequence in required.items():
            slots.append(Slot(length, per_sequence, num_sequences, num_repeats, offset))
            remaining[length] -= per_sequence * num_repeats
            offset += per_sequence * length
        num_sequences += num_repeats
    return slots, remaining, num_sequences


def _pack_residuals(histogram: list[int], first_sequence: int) -> list[Slot]:
    """Pack by best-fit decreasing, batching consecutive sequences with equal free space."""
    capacity = len(histogram) - 1
    slots = []
    groups = [(capacity, first_sequence, sum(histogram))]
    for length in range(capacity, 0, -1):
        remaining = histogram[length]
        while remaining:
            free_space, start, count = groups.pop(bisect_left(groups, (length,)))
            per_sequence = min(free_space // length, remaining)
            num_filled = min(count, remaining // per_sequence)
            slots.append(
                Slot(length, per_sequence, start, num_filled, capacity - free_space)
            )
            remaining -= per_sequence * num_filled
            insort(groups, (free_space - per_sequence * length, start, num_filled))
            if num_filled < count:
                insort(groups, (free_space, start + num_filled, count - num_filled))
    return slots
