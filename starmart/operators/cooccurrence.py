"""Exact counts of the item pairs that share enough baskets, without listing a huge basket's pairs.

A basket of bounded size is paired up where it is. For the larger ones, three things keep the work
down, and none of them loses a pair:

* An item in fewer than ``min_baskets`` baskets is in no frequent pair and is dropped first.
* Each item *sits out* its ``min_baskets - 1`` largest baskets. A frequent pair still meets in some
  basket that neither item sits out, by the prefix-filter principle (Chaudhuri, Ganti and Kaushik,
  ICDE 2006). The baskets sat out are then credited to the pairs found elsewhere by looking them up,
  so a wholesale order of the entire catalogue costs a lookup per pair found.
* What remains of a basket is cut into blocks, and each pair of blocks is a separate unit of work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from starmart.operators.joins import prepare_for_skew_join
from starmart.runtime import materialize, materialize_and_measure


def frequent_pairs(
    rows: DataFrame, min_baskets: int, block_size: int = 1000
) -> DataFrame:
    """Find the pairs of ``item`` that occur together in at least ``min_baskets`` of ``basket``.

    Returns ``item_a`` < ``item_b``; ``together``; ``baskets_a`` and ``baskets_b``, the baskets with
    each item; and ``baskets``, the number of all baskets. A basket with more than ``block_size``
    rows counts as large.
    """
    count = F.count("*")
    sizes = rows.groupBy("basket").agg(count.alias("size"))
    large, large_count = materialize_and_measure(
        sizes.filter(col("size") > block_size), count
    )
    members = rows.select("basket", "item").join(large, "basket", "left")
    if large_count:
        # Only a join whose layout the next step does not rely on can split a hot basket.
        members = materialize(members)
    in_large = members.filter(isnotnull("size")).distinct()
    small = members.filter(isnull("size")).groupBy("basket").agg(collect_set("item"))
    small, small_count = materialize_and_measure(
        small.drop("basket").toDF("items"), count
    )
    support = materialize(
        in_large.select("item")
        .union(small.select(explode("items")))
        .groupBy("item")
        .count()
        .filter(col("count") >= min_baskets)
    )

    blocks = small.select("items", "items", lit(True)).toDF(
        "left", "right", "same_block"
    )
    if large_count:
        in_large = materialize(in_large.join(support, "item", "left_semi"))
        sat_out = _largest_baskets(in_large, min_baskets - 1)
        playing = in_large.join(sat_out, ["basket", "item"], "left_anti")
        found = _count_pairs(
            blocks.unionByName(_build_block_pairs(playing, block_size))
        )
        pairs = _add_excluded_basket_counts(found, sat_out, in_large)
    else:
        pairs = _count_pairs(blocks)

    return (
        pairs.filter(col("together") >= min_baskets)
        .join(support.toDF("item_a", "baskets_a"), "item_a")
        .join(support.toDF("item_b", "baskets_b"), "item_b")
        .withColumn("baskets", lit(small_count + large_count).cast("bigint"))
    )


def _largest_baskets(in_large: DataFrame, per_item: int) -> DataFrame:
    largest_first = Window.partitionBy("item").orderBy(desc("size"), "basket")
    ranked = in_large.withColumn("rank", row_number().over(largest_first))
    return ranked.filter(col("rank") <= per_item)


def _build_block_pairs(members: DataFrame, block_size: int) -> DataFrame:
    """Hash a basket into blocks of about ``block_size`` items, and pair up its blocks."""
    block_counts = members.groupBy("basket").agg(
        ceil(F.count("*") / block_size).alias("blocks")
    )
    blocks = (
        materialize(members.join(prepare_for_skew_join(block_counts), "basket"))
        .groupBy("basket", "blocks", pmod(xxhash64("item"), "blocks").alias("block"))
        .agg(collect_list("item").alias("items"))
    )
    block = col("block")
    left = blocks.select(
        "basket",
        block.alias("row"),
        explode(sequence(block, col("blocks") - 1)).alias("column"),
        col("items").alias("left"),
    )
    right = blocks.select(
        "basket",
        explode(sequence(lit(0).cast("bigint"), block)).alias("row"),
        block.alias("column"),
        col("items").alias("right"),
    )
    return left.join(right, ["basket", "row", "column"]).select(
        "left", "right", (col("row") == col("column")).alias("same_block")
    )


def _count_pairs(blocks: DataFrame) -> DataFrame:
    return (
        blocks.select("same_block", "right", explode("left").alias("one"))
        .select("same_block", "one", explode("right").alias("other"))
        .filter(~col("same_block") | (col("one") < col("other")))
        .groupBy(least("one", "other"), greatest("one", "other"))
        .count()
        .toDF("item_a", "item_b", "together")
    )


def _add_excluded_basket_counts(
    pairs: DataFrame, sat_out: DataFrame, in_large: DataFrame
) -> DataFrame:
    """Add to each pair the baskets that hold both items and that either of them sat out."""

    def holding(members: DataFrame, item: str) -> DataFrame:
        return members.select("basket", col("item").alias(item))

    def shared(absent: str, other: str) -> DataFrame:
        return (
            pairs.join(holding(sat_out, absent), absent)
            .join(holding(in_large, other), ["basket", other], "left_semi")
            .select("item_a", "item_b", "basket")
        )

    credits = shared("item_a", "item_b").union(shared("item_b", "item_a")).distinct()
    return (
        pairs.unionByName(credits.select("item_a", "item_b", lit(1).alias("together")))
        .groupBy("item_a", "item_b")
        .agg(F.sum("together").alias("together"))
    )
