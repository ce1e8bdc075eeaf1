"""Tables maintained incrementally from the order change stream."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.dates import hours_between
from starmart.maintenance.facts import stage_changed_orders
from starmart.maintenance.orders import ORDER_STATES, get_latest_states
from starmart.maintenance.snapshot import shipment_assignments
from starmart.model.operational import PENDING
from starmart.model.spec import DOUBLE, ID, TIMESTAMP, Field, TableSpec
from starmart.model.star import FACT_ORDER_SNAPSHOT, FACT_SHIPMENT
from starmart.operators.changes import get_updated_rows
from starmart.operators.pruning import prune_by_key_ranges
from starmart.storage.store import TableVersion
from starmart.streaming.sink import StoreSink

TIME_TO_SHIP = TableSpec(
    "time_to_ship",
    (
        Field("order_id", ID, required=True),
        Field("placed_at", TIMESTAMP, required=True),
        Field("shipped_at", TIMESTAMP, required=True),
        Field("hours_to_ship", DOUBLE, required=True),
    ),
    key=("order_id",),
)


def start_order_states_stream(changes: DataFrame, sink: StoreSink) -> StreamingQuery:
    """Upsert each changed order's latest state. Deleted orders are kept as soft deletes."""
    return sink.upsert(ORDER_STATES, get_latest_states(changes))


def start_snapshot_shipments_stream(
    changes: DataFrame, sink: StoreSink, as_of: date | None = None
) -> StreamingQuery:
    """Update rows of the stored open-order snapshot as their orders ship.

    Only shipment events are applied, so a later retraction or deletion does not revert an update.
    """

    def stage_batch(shipped_orders: DataFrame) -> TableVersion:
        snapshot = prune_by_key_ranges(
            sink.store.read(FACT_ORDER_SNAPSHOT.name), shipped_orders, "order_id"
        )
        updates = get_updated_rows(
            snapshot, shipped_orders, ["order_id"], shipment_assignments(as_of)
        )
        return sink.store.stage_patch(FACT_ORDER_SNAPSHOT, updates, ["order_id"])

    shipments = changes.filter(~col("is_deleted") & isnotnull("shipped_date"))
    return sink.derive(
        FACT_ORDER_SNAPSHOT.name, get_latest_states(shipments), stage_batch
    )


def start_shipment_fact_stream(
    changes: DataFrame, order_items: DataFrame, sink: StoreSink
) -> StreamingQuery:
    """Maintain the shipment fact, upserting corrected orders and deleting retracted ones."""
    stage_batch = partial(stage_changed_orders, sink.store, FACT_SHIPMENT, order_items)
    return sink.derive(FACT_SHIPMENT.name, get_latest_states(changes), stage_batch)


def start_time_to_ship_stream(changes: DataFrame, sink: StoreSink) -> StreamingQuery:
    """Match each order's first placement with its first shipment, regardless of arrival order.

    Two running minimums per order replace a stream-stream join and avoid buffering rows.
    """
    changed_at = col("changed_at")
    shipping_times = (
        changes.filter(~col("is_deleted"))
        .groupBy("order_id")
        .agg(
            F.min(when(col("order_status") == PENDING, changed_at)).alias("placed_at"),
            F.min(when(isnotnull("shipped_date"), changed_at)).alias("shipped_at"),
        )
        .dropna()
        .withColumn("hours_to_ship", hours_between(col("placed_at"), col("shipped_at")))
    )
    return sink.upsert(TIME_TO_SHIP, shipping_times)
