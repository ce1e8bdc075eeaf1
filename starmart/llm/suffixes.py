"""Sparse suffix arrays: sample, sort and encode suffixes, and use them to detect duplicates.

A *window* is a substring of the minimum duplicate length. Its *anchor* is its minimizer, the
position where the hash of the following bytes is lowest, and its *seed* is the quarter window that
starts there. Equal windows have their anchors at the same offset, and adjacent windows usually
share one. Sorting only the suffixes at anchors, about one in 38, therefore misses no duplicates.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from starmart.llm.arrays import HASH_MULTIPLIER, offsets, run_start_mask, find_true_runs
from starmart.llm.loser_tree import merge_runs

# An anchor covers the windows that start from ``near`` to ``far`` bytes before its ``position``.
ANCHOR_DTYPE = np.dtype(
    [
        ("doc", "<i8"),
        ("shard", "<i4"),
        ("position", "<u4"),
        ("near", "<i2"),
        ("far", "<i2"),
    ]
)
WORD_BYTES = 8
POSITION_BITS = 16


def seed_length(window: int) -> int:
    return max(1, window // 4)


class ShardText:
    """The concatenated bytes of a shard's documents, with their offsets in ``bounds``."""

    def __init__(
        self,
        shard: int,
        doc_ids: np.ndarray,
        data: np.ndarray,
        bounds: np.ndarray,
        window: int,
    ) -> None:
        self.shard = shard
        self.doc_ids = doc_ids
        self.bounds = bounds
        self.window = window
        self._padded = np.pad(data, (window, window + WORD_BYTES))
        self._words = np.ndarray(
            len(data) + 1, "<u8", self._padded, window, strides=(1,)
        )

    def anchors(self) -> np.ndarray:
        """Return the anchors of all windows that lie within a document, ordered by position."""
        num_windows = max(0, self.bounds[-1] - self.window + 1)
        step = (1 << POSITION_BITS) - self.window
        minimizers = [
            self._minima(start, min(step, num_windows - start))
            for start in range(0, num_windows, step)
        ]
        first_window, position = np.hstack([np.empty((2, 0), np.int64), *minimizers])
        first_window = first_window[run_start_mask(position)]
        position = position[run_start_mask(position)]

        doc_indices = np.searchsorted(self.bounds, position, side="right") - 1
        last_window = np.minimum(
            np.append(first_window, num_windows)[1:] - 1,
            self.bounds[doc_indices + 1] - self.window,
        )
        first_window = np.maximum(first_window, self.bounds[doc_indices])
        anchors = np.empty(len(position), ANCHOR_DTYPE)
        anchors["doc"], anchors["shard"] = self.doc_ids[doc_indices], self.shard
        anchors["position"] = position
        anchors["near"], anchors["far"] = (
            position - last_window,
            position - first_window,
        )
        return anchors[first_window <= last_window]

    def _minima(self, start: int, num_windows: int) -> np.ndarray:
        """Return the window starts at which the anchor changes, and the new anchor positions.

        Ties are broken by the leftmost position.
        """
        seed_bytes = seed_length(self.window)
        num_candidates = self.window - seed_bytes + 1
        hashes = self._hashed(
            slice(start, start + num_windows + num_candidates - 1), seed_bytes
        )
        minima = (hashes >> np.uint64(64 - POSITION_BITS)).astype(
            np.uint32
        ) << POSITION_BITS
        minima |= np.arange(len(minima), dtype=np.uint32)
        num_covered = 1
        while num_covered < num_candidates:
            shift = min(num_covered, num_candidates - num_covered)
            minima = np.minimum(minima[:-shift], minima[shift:])
            num_covered += shift
        changes = np.flatnonzero(run_start_mask(minima))
        return start + np.stack([changes, minima[changes] % (1 << POSITION_BITS)])

    def _hashed(self, positions, length: int) -> np.ndarray:
        return (
            self._words[positions] << np.uint64(8 * max(0, WORD_BYTES - length))
        ) * HASH_MULTIPLIER

    def hashes(self, anchors: np.ndarray, length: int) -> np.ndarray:
        """Return a non-negative hash of the ``length`` bytes at each anchor."""
        hashes = np.zeros(len(anchors), np.uint64)
        for offset in range(0, length, WORD_BYTES):
            hashes += self._hashed(anchors["position"] + offset, length - offset)
            hashes = (hashes ^ hashes >> np.uint64(32)) * HASH_MULTIPLIER
        return (hashes >> np.uint64(16)).astype(np.int64)

    def sorted_suffixes(self, anchors: np.ndarray) -> Suffixes:
        """Return the sorted suffixes at ``anchors``, each truncated at the end of its last window."""
        byte_offsets = np.arange(self.window, dtype=np.int16)
        windows = sliding_window_view(self._padded, self.window)
        after = windows[anchors["position"] + self.window]
        after *= byte_offsets < self.window - anchors["near"][:, None]
        order = np.argsort(_as_byte_strings(after), kind="stable")
        anchors = anchors[order]
        before = windows[anchors["position"]][:, ::-1] * (
            byte_offsets < anchors["far"][:, None]
        )
        return Suffixes(anchors, after[order], before)


@dataclass
class Suffixes:
    """Anchors with the bytes ``after`` them and the reversed bytes ``before`` them, zero-padded."""

    anchors: np.ndarray
    after: np.ndarray
    before: np.ndarray

    def __getitem__(self, rows) -> Suffixes:
        return Suffixes(self.anchors[rows], self.after[rows], self.before[rows])

    def coded_runs(self, buckets: np.ndarray) -> dict[str, list]:
        """Return one front-coded run per bucket, as columns. Suffixes must be in ascending order."""
        order = np.argsort(buckets, kind="stable")
        suffixes = self[order]
        is_run_start = run_start_mask(buckets[order])
        lcp = np.where(is_run_start, 0, common_prefix_lengths(suffixes.after)).astype(
            "<i2"
        )
        encoded_mask = _encoded_bytes_mask(suffixes.anchors, lcp, self.after.shape[1])
        body = np.hstack([suffixes.after, suffixes.before])[encoded_mask]
        run_starts = np.flatnonzero(is_run_start)
        compress = zstandard.ZstdCompressor(level=1).compress
        return {
            "bucket": buckets[order][is_run_start].tolist(),
            "anchors": [
                run.tobytes() for run in np.split(suffixes.anchors, run_starts)[1:]
            ],
            "shared": [run.tobytes() for run in np.split(lcp, run_starts)[1:]],
            "body": [
                compress(run)
                for run in np.split(
                    body, offsets(encoded_mask.sum(axis=1))[run_starts]
                )[1:]
            ],
        }


def merge_suffix_runs(
    runs: dict[str, list], window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge ``coded_runs`` output into anchors, LCP lengths and preceding bytes, in suffix order."""
    anchors = np.frombuffer(b"".join(runs["anchors"]), ANCHOR_DTYPE)
    run_lcp = np.frombuffer(b"".join(runs["shared"]), "<i2")
    body = b"".join(map(zstandard.ZstdDecompressor().decompress, runs["body"]))
    rows = np.zeros((len(anchors), 2 * window), np.uint8)
    rows[_encoded_bytes_mask(anchors, run_lcp, window)] = np.frombuffer(body, np.uint8)
    bounds = offsets(
        [len(run) // ANCHOR_DTYPE.itemsize for run in runs["anchors"]]
    ).tolist()
    merged = merge_runs(rows[:, :window].tobytes(), run_lcp.tolist(), bounds, window)
    order, lcp = map(np.asarray, merged)
    return anchors[order], lcp, rows[order, window:]


def _encoded_bytes_mask(
    anchors: np.ndarray, lcp: np.ndarray, window: int
) -> np.ndarray:
    byte_offsets = np.arange(window, dtype=np.int16)
    tail_mask = (byte_offsets >= lcp[:, None]) & (
        byte_offsets < window - anchors["near"][:, None]
    )
    return np.hstack([tail_mask, byte_offsets < anchors["far"][:, None]])


def common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the length of the longest common prefix (LCP) of each row and the previous row."""
    differs = np.ones((len(rows), rows.shape[1] + 1), bool)
    differs[1:, :-1] = rows[1:] != rows[:-1]
    return differs.argmax(axis=1)


def anchor_window_mask(anchors: np.ndarray, window: int) -> np.ndarray:
    """Return a mask that is true at ``[i, d]`` if anchor i covers the window d bytes before it."""
    distances = np.arange(window + 1, dtype=np.int16)
    return (anchors["near"][:, None] <= distances) & (
        distances <= anchors["far"][:, None]
    )


def duplicate_window_mask(
    anchors: np.ndarray, lcp: np.ndarray, before: np.ndarray
) -> np.ndarray:
    """Return a suffix array's ``anchor_window_mask``, restricted to duplicates of earlier windows.

    The windows starting d bytes before two anchors are equal if the suffixes lie in one interval
    of the array whose ``lcp`` values are all at least ``window - d``, and the d preceding bytes match.
    """
    window = before.shape[1]
    is_duplicate = np.zeros((len(anchors), window + 1), bool)
    shares_seed = lcp >= seed_length(window)
    rows = np.flatnonzero(shares_seed | np.append(shares_seed, False)[1:])
    rows = rows[
        np.lexsort([anchors[name][rows] for name in ("position", "shard", "doc")])
    ]
    near = anchors["near"][rows]
    far = anchors["far"][rows]
    before = before[rows]

    before_order = np.argsort(_as_byte_strings(before), kind="stable")
    before_lcp = common_prefix_lengths(before[before_order])
    before_rank = np.argsort(before_order)
    for distance in range(far.max(initial=-1) + 1):
        active = np.flatnonzero((near <= distance) & (distance <= far))
        after_group = np.cumsum(lcp < window - distance)[rows[active]]
        before_group = np.cumsum(before_lcp < distance)[before_rank[active]]
        seen = pd.Index(after_group << 32 | before_group).duplicated()
        is_duplicate[rows[active[seen]], distance] = True
    return is_duplicate


def covered_byte_ranges(
    anchors: np.ndarray, window_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shard ids and ``(start, end)`` byte ranges covered by the selected windows."""
    width = window_mask.shape[1]
    run_starts, run_ends = find_true_runs(window_mask.ravel())
    run_anchors = anchors[run_starts // width]
    position = run_anchors["position"].astype(np.int64)
    ends = position - run_starts % width + width - 1
    return run_anchors["shard"], np.column_stack(
        [position - run_ends % width + 1, ends]
    )


def _as_byte_strings(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()
