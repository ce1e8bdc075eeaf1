"""Joins that tolerate skewed join keys."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    from_json,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    when,
    xxhash64,
)

from starmart.functions.numbers import integer_divide
from starmart.runtime import shuffle_partitions

BLOCK_SIZE = 10_000
SALTS_PER_PARTITION = 16


def is_salted_line(line_number_col: str, block_size: int = BLOCK_SIZE) -> Column:
    """Return whether a line is outside the first block, and so salted by :func:`join_headers`."""
    return ~col(line_number_col).between(1 - block_size, block_size - 1)


def join_headers(
    lines_df: DataFrame,
    headers_df: DataFrame,
    join_key: str,
    line_number_col: str,
    how: str = "inner",
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Join lines to their headers, with a fixed bound on the number of lines per join key.

    Line numbers are unique within a header, so they serve as a salt. Lines with small numbers are
    joined on ``join_key`` alone. The rest are joined in blocks of consecutive numbers, with the
    header replicated per block. If there are no such lines, Parquet statistics or an index show
    that without a scan, and Spark prunes the branch. ``how`` may be any join type that does not
    return unmatched headers.
    """
    line_number = col(line_number_col)
    is_salted = is_salted_line(line_number_col, block_size)
    salted_df = lines_df.filter(is_salted).withColumn(
        "_block", integer_divide(line_number, block_size)
    )
    replicated_df = (
        salted_df.select(join_key, "_block").distinct().join(headers_df, join_key)
    )
    return (
        lines_df.filter(~is_salted | line_number.isNull())
        .join(headers_df, join_key, how)
        .unionByName(
            salted_df.join(replicated_df, [join_key, "_block"], how).drop("_block")
        )
    )


class HotKeys:
    """The ``on`` keys that hold more than one shuffle partition's share of a DataFrame's rows.

    There are always fewer hot keys than partitions. In a join, the rows of a hot key are salted,
    and the matching rows on the other side are replicated for each salt value.
    """

    def __init__(self, df: DataFrame, on: Sequence[str]) -> None:
        self._on = list(on)
        self._key = xxhash64(
            *[col(name).try_cast(df.schema[name].dataType) for name in on]
        )
        counts_df = df.groupBy(self._key.alias("key")).count()
        skew_ratio = (
            col("count")
            * shuffle_partitions(df)
            / counts_df.agg(F.sum("count")).scalar()
        )
        hot_keys = (
            counts_df.select("key", skew_ratio.alias("shares"))
            .filter("shares > 1")
            .collect()
        )
        self._lanes = {
            row.key: int(row.shares * SALTS_PER_PARTITION) for row in hot_keys
        }

    def join(
        self, df: DataFrame, lookup_df: DataFrame, how: str, by: Sequence[str]
    ) -> DataFrame:
        """Join ``df`` to ``lookup_df``, salting hot keys with a hash of the ``by`` columns.

        ``by`` should distinguish the rows within a key. ``how`` may be any join type that does not
        return unmatched lookup rows.
        """
        if not self._lanes:
            return df.join(lookup_df, self._on, how)
        keys = list(self._lanes)
        salt_counts = list(self._lanes.values())
        arrays = [
            from_json(lit(json.dumps(values)), "array<long>")
            for values in (keys, salt_counts)
        ]
        num_salts = when(
            self._key.isin(keys), map_from_arrays(*arrays)[self._key]
        ).otherwise(1)
        salted_df = df.withColumn("_lane", pmod(xxhash64(*by), num_salts))
        replicated_df = lookup_df.withColumn(
            "_lane", explode(sequence(lit(0), num_salts - 1))
        )
        return salted_df.join(replicated_df, [*self._on, "_lane"], how).drop("_lane")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    by: Sequence[str],
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, salting the :class:`HotKeys` detected in ``df``."""
    return HotKeys(df, on).join(df, lookup_df, how, by)


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Prepare a per-key aggregate for a join with a potentially skewed DataFrame.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a
    shuffle. An aggregate is already partitioned by its key, so the join would reuse that
    partitioning and send all rows of the hot key to one task. Rebalancing the small side discards
    that partitioning.
    """
    return aggregated_df.hint("rebalance")
