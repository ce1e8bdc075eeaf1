"""Permuted block tables for Hamming distance search over 64-bit fingerprints.

Split the bits into ``radius + 2`` blocks. Two fingerprints within the radius differ in at most
``radius`` blocks, so at least two blocks match exactly. With one table per pair of blocks, they
collide in at least one table (Manku et al., "Detecting Near-Duplicates for Web Crawling", 2007).
The other blocks are masked out instead of permuting the pair to the front.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    col,
    count,
    lit,
    lower,
    lpad,
    posexplode,
)

from starmart.llm.corpus import hash_partition_id
from starmart.operators.joins import prepare_for_skew_join

FINGERPRINT_BITS = 64


def lsh_table_masks(radius: int) -> list[int]:
    """Return the key bitmask of each LSH table as a signed 64-bit integer."""
    if not 0 <= radius <= FINGERPRINT_BITS - 2:
        raise ValueError(f"The radius must lie between 0 and {FINGERPRINT_BITS - 2}.")
    bounds = [FINGERPRINT_BITS * block // (radius + 2) for block in range(radius + 3)]
    block_masks = [(1 << end) - (1 << start) for start, end in zip(bounds, bounds[1:])]
    masks = [first | second for first, second in combinations(block_masks, 2)]
    return [
        mask - (mask >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS) for mask in masks
    ]


def explode_lsh_entries(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Explode each row into one per LSH ``table``, with its masked ``fingerprint`` as ``block``."""
    keys = [
        col("fingerprint").bitwiseAND(lit(mask)) for mask in lsh_table_masks(radius)
    ]
    return fingerprints.select("*", posexplode(array(*keys)).alias("table", "block"))


def split_large_groups(
    entries: DataFrame, group_cols: list[str], target_size: int
) -> DataFrame:
    """Hash each group's distinct fingerprints into ``parts`` of up to about ``target_size``."""
    large_groups_df = (
        entries.groupBy(*group_cols)
        .agg(ceil(count("*") / target_size).alias("parts"))
        .filter(col("parts") > 1)
    )
    return (
        entries.join(prepare_for_skew_join(large_groups_df), group_cols, "left")
        .fillna(1, ["parts"])
        .withColumn("part", hash_partition_id(col("parts"), "fingerprint"))
    )


def distance(left: Column, right: Column) -> Column:
    return bit_count(left.bitwiseXOR(right))


def to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as 16 lowercase hex digits."""
    return lower(lpad(F.hex(fingerprint), FINGERPRINT_BITS // 4, "0"))
