"""Weighted SimHash fingerprinting and near-duplicate search in pure Spark SQL."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    bit_count,
    call_function,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    length,
    lit,
    lower,
    sequence,
    shiftleft,
    shiftrightunsigned,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from starmart.llm.corpus import text_or_empty
from starmart.llm.hamming import (
    FINGERPRINT_BITS,
    distance,
    split_large_groups,
    explode_lsh_entries,
    lsh_table_masks,
)
from starmart.operators.joins import prepare_for_skew_join

# Whitespace and ASCII punctuation.
SEPARATOR_PATTERN = r"[\x00-/:-@\[-`{-\x7F]+"
HALF_BITS = FINGERPRINT_BITS // 2


def fingerprint_texts(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    weight: Callable[[Column], Column] = length,
) -> DataFrame:
    """Return the ``keys`` columns and the 64-bit SimHash ``fingerprint`` of each full text.

    For each bit, every distinct lowercased word adds its ``weight`` if its hash has a one there and
    subtracts it otherwise. A bit is set if its sum is positive. The default weight is word length,
    a proxy for rarity; unlike corpus frequencies, it keeps fingerprints comparable across runs.
    Weights must be non-negative integers that sum to less than 2**31 per text.

    A zero sum leaves the bit unset, so null texts and texts without words have fingerprint 0. Null
    keys are treated like any other key. Rows are deduplicated on keys and text, and other columns
    are ignored.
    """
    terms_df = docs.select(
        *[col(name).alias(f"key_{i}") for i, name in enumerate(keys)],
        xxhash64(text_or_empty()).alias("text_hash"),
        array_distinct(split(lower(text_or_empty()), SEPARATOR_PATTERN)).alias("terms"),
    )
    group_cols = terms_df.columns[:-1]
    term = col("term")
    weighted_hashes_df = terms_df.select(
        *group_cols, explode_outer("terms").alias("term")
    ).select(
        *group_cols,
        xxhash64(term).alias("hash"),
        when(term != "", weight(term)).otherwise(0).cast("long").alias("weight"),
    )

    # Each sum packs the weighted count of ones for two bit positions, one in each half of a long.
    lane_mask = lit(1 << HALF_BITS | 1)
    packed_sums = [
        F.sum(shiftrightunsigned("hash", bit).bitwiseAND(lane_mask) * col("weight"))
        for bit in range(HALF_BITS)
    ]
    return (
        weighted_hashes_df.groupBy(*group_cols)
        .agg(array(*packed_sums).alias("in_favour"), F.sum("weight").alias("total"))
        .select(
            *[col(f"key_{i}").alias(name) for i, name in enumerate(keys)],
            _majority_bits(col("in_favour"), col("total")).alias("fingerprint"),
        )
    )


def _majority_bits(packed_sums: Column, total: Column) -> Column:
    def compute_bit_pair(sums: Column, bit: Column) -> Column:
        low = sums.bitwiseAND((1 << HALF_BITS) - 1)
        high = shiftrightunsigned(sums, HALF_BITS)
        bits = (2 * low > total).cast("long") + shiftleft(
            (2 * high > total).cast("long"), HALF_BITS
        )
        return call_function("shiftleft", bits, bit)

    zero = lit(0).cast("long")
    return aggregate(
        transform(packed_sums, compute_bit_pair), zero, lambda acc, x: acc.bitwiseOR(x)
    )


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - distance(left, right) / FINGERPRINT_BITS


def find_pairs_within_radius(
    fingerprints: DataFrame, radius: int = 3, bucket_size: int = 1024
) -> DataFrame:
    """Return each pair of distinct fingerprints within ``radius`` once.

    The output columns are ``low``, ``high`` and ``distance``. Rows are grouped by fingerprint, so
    duplicates add no pairs. Null fingerprints match nothing. ``bucket_size`` limits the size of
    intermediate rows and does not affect the result.
    """
    return (
        _matches(_count_by_fingerprint(fingerprints), radius, bucket_size)
        .select(
            col("fingerprint").alias("low"), explode("close.fingerprint").alias("high")
        )
        .filter(col("low") < col("high"))
        .withColumn("distance", distance(col("low"), col("high")))
    )


def count_neighbours(
    fingerprints: DataFrame, radius: int = 3, bucket_size: int = 1024
) -> DataFrame:
    """Add or replace ``n_neighbours``, the number of other rows within ``radius`` of each row.

    All rows and columns are preserved. Duplicate rows count as neighbours, a null fingerprint has
    no neighbours, and empty input gives empty output.
    """
    match_count = aggregate(
        "close.members", lit(0).cast("long"), lambda acc, x: acc + x
    )
    counts_df = (
        _matches(_count_by_fingerprint(fingerprints), radius, bucket_size)
        .select("fingerprint", match_count.alias("found"))
        .filter(col("found") > 0)
        .groupBy("fingerprint")
        .agg((F.sum("found") - 1).alias("n_neighbours"))
    )
    joined_df = fingerprints.drop("n_neighbours").join(
        prepare_for_skew_join(counts_df), "fingerprint", "left"
    )
    return joined_df.fillna(0, ["n_neighbours"])


def _count_by_fingerprint(fingerprints: DataFrame) -> DataFrame:
    non_null_df = fingerprints.select("fingerprint").dropna()
    return non_null_df.groupBy("fingerprint").agg(count("*").alias("members"))


def _matches(fingerprint_counts: DataFrame, radius: int, bucket_size: int) -> DataFrame:
    """Probe every LSH table for each ``fingerprint``, one bounded sub-bucket at a time.

    ``close`` lists the matching fingerprints with their row counts, including the self-match. To
    avoid duplicates, a match is emitted only for the first table in which the pair collides.
    """
    bucket_cols = ["table", "block"]
    entries_df = split_large_groups(
        explode_lsh_entries(fingerprint_counts, radius), bucket_cols, bucket_size
    )
    buckets_df = entries_df.groupBy(*bucket_cols, "part").agg(
        collect_list(struct("fingerprint", "members")).alias("stored"),
        F.max("parts").alias("parts"),
    )
    probes_df = buckets_df.filter(col("parts") > 1).select(
        *bucket_cols,
        col("stored.fingerprint").alias("probes"),
        explode(array_remove(sequence(lit(0), col("parts") - 1), col("part"))).alias(
            "part"
        ),
    )
    same_part_df = buckets_df.select(
        "table", "stored", col("stored.fingerprint").alias("probes")
    )
    cross_part_df = buckets_df.join(probes_df, [*bucket_cols, "part"]).select(
        "table", "stored", "probes"
    )

    def is_match(candidate: Column) -> Column:
        diff_bits = candidate["fingerprint"].bitwiseXOR(col("fingerprint"))
        earlier_collisions = [
            (col("table") > table) & (diff_bits.bitwiseAND(lit(mask)) == 0)
            for table, mask in enumerate(lsh_table_masks(radius))
        ]
        return (bit_count(diff_bits) <= radius) & ~reduce(
            operator.or_, earlier_collisions
        )

    return (
        same_part_df.unionByName(cross_part_df)
        .select("table", "stored", explode("probes").alias("fingerprint"))
        .select("fingerprint", F.filter("stored", is_match).alias("close"))
    )
