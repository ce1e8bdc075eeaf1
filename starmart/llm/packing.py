"""Pack document pieces into as few training sequences as possible.

Spark computes a histogram of piece lengths. A plan built from that histogram alone assigns the n-th
piece of each length to a slot. Spark then ranks the pieces and joins them to their slots.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    struct,
)

from starmart.llm.arrays import offsets
from starmart.llm.packing_plan import Slot, plan_slots
from starmart.operators.ordering import running_totals
from starmart.runtime import materialize


def pack_pieces(
    pieces: DataFrame, capacity: int, max_depth: int = 8, patterns_per_length: int = 3
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, contiguous from 0.

    ``pieces`` must have a ``length`` column. All columns are kept, but any existing ``sequence_id``
    and ``offset`` are overwritten. A packing pattern combines at most ``max_depth`` pieces; residual
    pieces are packed with no depth limit.

    Every row gets its own position, including duplicates and pieces of equal length. Pieces whose
    length is null, below 1 or above ``capacity`` get nulls. Empty input gives empty output.
    """
    if max_depth < 2:
        raise ValueError("A pattern needs room for two pieces at least.")
    indexed_pieces = materialize(
        pieces.drop("sequence_id", "offset").select(
            monotonically_increasing_id().alias("row_id"),
            col("length").cast("long").alias("length"),
            struct("*").alias("row"),
        )
    )
    lengths = indexed_pieces.select("row_id", "length").filter(
        col("length").between(1, capacity)
    )

    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in lengths.groupBy("length").count().collect():
        histogram[length] = count
    slots = plan_slots(histogram, max_depth, patterns_per_length)

    rank = col("number") - 1 - col("earlier")
    assignments = (
        running_totals(lengths, ["length"], ["row_id"], {"number": lit(1)})
        .join(
            broadcast(_build_slot_table(pieces.sparkSession, slots, histogram)),
            "length",
        )
        .filter((rank >= 0) & (rank < col("abreast") * col("sequences")))
        .select(
            "row_id",
            (col("first_sequence") + rank % col("sequences")).alias("sequence_id"),
            (
                col("first_offset")
                + call_function("div", rank, col("sequences")) * col("length")
            ).alias("offset"),
        )
    )
    return indexed_pieces.join(
        assignments.hint("shuffle_hash"), "row_id", "left"
    ).select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and piece ``lengths``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "length", "ids")))
    return (
        packed.filter(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.length").alias("lengths"),
        )
    )


def _build_slot_table(
    spark: SparkSession, slots: list[Slot], histogram: np.ndarray
) -> DataFrame:
    """Build the slot lookup table. ``earlier`` counts same-length pieces in preceding slots."""
    values = np.array(sorted(slots), np.int64).reshape(-1, len(Slot._fields))
    columns = dict(zip(Slot._fields, values.T))
    slot_starts = offsets(columns["abreast"] * columns["sequences"])[:-1]
    columns["earlier"] = slot_starts - offsets(histogram)[columns["length"]]
    return spark.createDataFrame(pa.table(columns))
