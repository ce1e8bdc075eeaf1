"""Prune scans of a large table to the key ranges of a small batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright

BUCKET_BITS = 14
MAX_RANGES = 64


def prune_by_key_ranges(
    df: DataFrame, batch_df: DataFrame, key: str, ranges: int = MAX_RANGES
) -> DataFrame:
    """Filter ``df`` to at most ``ranges`` key ranges that cover every key in ``batch_df``.

    IDs increase over time, and a batch contains recent IDs plus a few old ones. Applied before a
    join with the batch, this filter lets a scan skip the files and pages between them, or a
    database use its index.
    """
    return df.filter(
        _range_predicate(col(key), compute_key_ranges(batch_df, key, ranges))
    )


def compute_key_ranges(
    batch_df: DataFrame, key: str, ranges: int = MAX_RANGES
) -> list[tuple[int, int]]:
    """Return sorted, inclusive ranges that cover the batch's keys and exclude its widest gaps.

    The key span is split into a fixed number of buckets, and only each bucket's min and max are
    collected.
    """
    min_key, max_key = batch_df.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return []
    bucket = shiftright(key, max(0, (max_key - min_key).bit_length() - BUCKET_BITS))
    bounds_df = batch_df.dropna(subset=key).groupBy(bucket).agg(F.min(key), F.max(key))
    _, mins, maxes = zip(*sorted(bounds_df.collect()))
    widest_gaps = sorted(range(1, len(mins)), key=lambda i: maxes[i - 1] - mins[i])[
        : ranges - 1
    ]
    splits = [
        0,
        *sorted(i for i in widest_gaps if mins[i] > maxes[i - 1] + 1),
        len(mins),
    ]
    return [(mins[start], maxes[end - 1]) for start, end in zip(splits, splits[1:])]


def _range_predicate(key: Column, ranges: Sequence[tuple[int, int]]) -> Column:
    if len(ranges) < 2:
        return key.between(*ranges[0]) if ranges else lit(False)
    return _range_predicate(key, ranges[: len(ranges) // 2]) | _range_predicate(
        key, ranges[len(ranges) // 2 :]
    )
