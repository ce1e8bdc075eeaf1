"""Order change counts per store and hour, counting duplicate and late events exactly once.

Streaming deduplication would keep unbounded state and shuffle all duplicates of a change to one
task. Instead, a bitmap table stores one bit per counted change ID. Each batch reads only the key
ranges it needs, and duplicates are removed within each task before the shuffle.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    count,
    count_if,
    lit,
    pmod,
    shiftright,
)
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.dates import hour_start
from starmart.model.operational import COMPLETED
from starmart.model.spec import COUNT, ID, TIMESTAMP, Field, TableSpec
from starmart.operators.pruning import prune_by_key_ranges
from starmart.runtime import run_concurrently, temporary_copy
from starmart.storage.statements import stage_increments
from starmart.storage.store import TableVersion
from starmart.streaming.sink import StoreSink

ORDER_ACTIVITY = TableSpec(
    "order_activity",
    (
        Field("store_id", ID, required=True),
        Field("hour_start", TIMESTAMP, required=True),
        Field("change_count", COUNT, required=True),
        Field("deleted_count", COUNT, required=True),
        Field("completed_count", COUNT, required=True),
        Field("late_count", COUNT, required=True),
    ),
    key=("store_id", "hour_start"),
)

# Each bitmap word covers 64 consecutive IDs. Each batch appends the bits that it has set.
COUNTED_CHANGES = TableSpec(
    "counted_changes",
    (Field("word", ID, required=True), Field("bits", ID, required=True)),
)


def track_order_activity(
    changes: DataFrame, sink: StoreSink, late_threshold: timedelta = timedelta(hours=1)
) -> StreamingQuery:
    """Start a stream that adds each batch's new changes to the stored counts."""
    store = sink.store
    flags = {
        "deleted": col("is_deleted"),
        "completed": ~col("is_deleted") & (col("order_status") == COMPLETED),
        "late": col("received_at") - col("changed_at") > late_threshold,
    }
    events = changes.withColumns(
        {**flags, "hour_start": hour_start(col("changed_at"))}
    ).select(*_word_and_bit(col("change_id")), *ORDER_ACTIVITY.key, *flags)

    def stage_batch(batch_df: DataFrame) -> list[TableVersion]:
        deduplicated_df = batch_df.distinct()
        if COUNTED_CHANGES.name in store:
            counted_bitmap = prune_by_key_ranges(
                store.read(COUNTED_CHANGES.name), batch_df, "word"
            )
            deduplicated_df = _drop_counted_events(deduplicated_df, counted_bitmap)
        with temporary_copy(deduplicated_df, store.spark) as new_events:
            counts = new_events.groupBy(*ORDER_ACTIVITY.key).agg(
                count("*").alias("change_count"),
                *[count_if(flag).alias(f"{flag}_count") for flag in flags],
            )
            bitmap_words = new_events.groupBy("word").agg(bit_or("bit").alias("bits"))
            writes = [
                partial(stage_increments, store, ORDER_ACTIVITY, counts),
                partial(store.stage_append, COUNTED_CHANGES, bitmap_words),
            ]
            return run_concurrently(store.spark, writes)

    return sink.start(ORDER_ACTIVITY.name, events, stage_batch)


def _word_and_bit(change_id: Column) -> list[Column]:
    bit_mask = call_function(
        "shiftleft", lit(1).cast(ID), pmod(change_id, lit(64)).cast("int")
    )
    return [shiftright(change_id, 6).alias("word"), bit_mask.alias("bit")]


def _drop_counted_events(events: DataFrame, counted_bitmap: DataFrame) -> DataFrame:
    is_counted = (events["word"] == counted_bitmap["word"]) & (
        col("bits").bitwiseAND(col("bit")) != 0
    )
    return events.join(counted_bitmap, is_counted, "left_anti")
