"""Arrow and NumPy helpers used inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int, overhead: int = 1
) -> Iterator[pa.Array]:
    """Yield consecutive chunks of whole texts, each exceeding ``chunk_bytes`` by at most one text.

    Spark sizes batches by row count, so this chunking is what bounds a task's working memory.
    ``overhead`` bytes are added to the size of each text. Nulls become empty strings.
    """
    texts = texts.fill_null("")
    starts = offsets(pc.binary_length(texts).to_numpy() + overhead)[:-1]
    boundaries = [*np.flatnonzero(run_start_mask(starts // chunk_bytes)), len(texts)]
    for start, end in zip(boundaries, boundaries[1:]):
        yield texts[start:end]


def offsets(lengths) -> np.ndarray:
    """Return the start offsets of consecutive items of these lengths, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    output_offsets = offsets(lengths)
    return np.repeat(starts - output_offsets[:-1], lengths) + np.arange(
        output_offsets[-1]
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and each value that differs from the previous one."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of True."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and ``offsets`` of a string or binary array with no nulls."""
    values = values.cast(pa.large_binary())
    _, bounds, data = values.buffers()
    bounds = np.frombuffer(bounds, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )
