"""Named streaming jobs and their input feeds and tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql.streaming import StreamingQuery

from starmart.sources.files import FileSource
from starmart.streaming import activity, lake, orders, stock
from starmart.streaming.sink import StoreSink
from starmart.warehouse.star_view import StarView

# Each stream is named after its output table, or its output folder in the case of lake ingestion.
STREAMS = (
    "order_states",
    "order_activity",
    "time_to_ship",
    "fact_order_snapshot",
    "fact_shipment",
    "stock_alerts",
    "lake_intake",
    "intake_ledger",
)


def start_stream(
    name: str, source: FileSource, sink: StoreSink, as_of: date | None = None
) -> StreamingQuery:
    """Start one of ``STREAMS``, or resume it from its checkpoint."""
    read_stream = source.stream
    match name:
        case "order_states":
            return orders.start_order_states_stream(read_stream("order_changes"), sink)
        case "order_activity":
            return activity.track_order_activity(read_stream("order_changes"), sink)
        case "time_to_ship":
            return orders.start_time_to_ship_stream(read_stream("order_changes"), sink)
        case "fact_order_snapshot":
            return orders.start_snapshot_shipments_stream(
                read_stream("order_changes"), sink, as_of
            )
        case "fact_shipment":
            order_items = source.read("order_items")
            return orders.start_shipment_fact_stream(
                read_stream("order_changes"), order_items, sink
            )
        case "stock_alerts":
            lines = StarView(source).order_lines
            return stock.start_stock_alerts_stream(
                read_stream("stock_counts"), lines, sink
            )
        case "lake_intake":
            return lake.start_line_ingestion(
                read_stream("lake_lines"), sink.store.root / name, sink.interval
            )
        case "intake_ledger":
            return lake.start_intake_ledger_stream(
                sink.store.root / "lake_intake", sink
            )
    raise ValueError(f"{name} is not one of {', '.join(STREAMS)}")
