"""Grouping by high-cardinality keys in fixed-size tasks.

Spark sizes tasks by compressed bytes and never creates more tasks than shuffle partitions. Narrow
rows take many times that space in a sort or a hash table, so this module sizes tasks by row count.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_if, lit, pmod, xxhash64

from starmart.runtime import shuffle_partitions

ROWS_PER_TASK = 250_000
NUM_BUCKETS = 4096


class KeyDistribution:
    """The number of tasks a DataFrame needs, and which ``on`` keys are too large for one task.

    Rows are counted in a fixed number of hash buckets, and only those counts are collected. A key
    with a row that matches ``spread`` is treated as skewed regardless of its size.
    """

    def __init__(
        self, df: DataFrame, on: Sequence[str], spread: Column | None = None
    ) -> None:
        self._on = list(on)
        self._bucket = pmod(xxhash64(*on), lit(NUM_BUCKETS))
        flagged_count = count_if(lit(False) if spread is None else spread)
        bucket_stats = df.groupBy(self._bucket).agg(count("*"), flagged_count).collect()
        total_rows = sum(size for _, size, _ in bucket_stats)
        skew_threshold = total_rows / NUM_BUCKETS + ROWS_PER_TASK
        self._tasks = max(shuffle_partitions(df), ceil(total_rows / ROWS_PER_TASK))
        self._crowded = [
            bucket
            for bucket, size, flagged in bucket_stats
            if flagged or size > skew_threshold
        ]

    def parts(self, df: DataFrame) -> list[DataFrame]:
        """Split ``df`` into one or two DataFrames with disjoint keys.

        The first is partitioned by key, so joins, aggregations and windows on the key need no
        further shuffle. The second holds the skewed buckets, if there are any. It is not
        repartitioned, so each task can partially aggregate its own share of a hot key.
        """
        if not self._crowded:
            return [df.repartition(self._tasks, *self._on)]
        is_skewed = self._bucket.isin(self._crowded)
        return [
            df.filter(~is_skewed).repartition(self._tasks, *self._on),
            df.filter(is_skewed),
        ]


def split_by_key_skew(df: DataFrame, on: Sequence[str]) -> list[DataFrame]:
    """Split off any skewed keys of ``df`` using its own :class:`KeyDistribution`."""
    return KeyDistribution(df, on).parts(df)
