"""Low-stock alerts from the stock count stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.streaming import StreamingQuery

from starmart.analytics.inventory import filter_open_order_lines
from starmart.maintenance.stock import STOCK_KEY, get_latest_counts
from starmart.model.spec import COUNT, ID, INT, TIMESTAMP, Field, TableSpec
from starmart.runtime import materialize
from starmart.storage.store import TableVersion
from starmart.streaming.sink import StoreSink

STOCK_ALERTS = TableSpec(
    "stock_alerts",
    (
        Field("store_id", ID, required=True),
        Field("product_id", ID, required=True),
        Field("counted_at", TIMESTAMP, required=True),
        Field("quantity", INT, required=True),
        Field("demand", COUNT, required=True),
    ),
    key=("store_id", "product_id"),
)


def start_stock_alerts_stream(
    counts: DataFrame, lines: DataFrame, sink: StoreSink
) -> StreamingQuery:
    """Maintain alerts for store-product pairs whose latest non-null count is below open-order demand.

    A newer count that covers the demand clears the alert. Demand is aggregated from the order
    ``lines`` once, when the stream starts.
    """
    demand = materialize(
        filter_open_order_lines(lines)
        .groupBy(*STOCK_KEY)
        .agg(F.sum("quantity").alias("demand"))
    )

    def stage_batch(updated_counts: DataFrame) -> TableVersion:
        alerts = (
            updated_counts.join(demand, STOCK_KEY, "left")
            .fillna(0, ["demand"])
            .filter(col("quantity") < col("demand"))
        )
        return sink.store.stage_patch(
            STOCK_ALERTS, alerts, STOCK_KEY, replaced=updated_counts
        )

    non_null_counts = counts.filter(isnotnull("quantity"))
    return sink.derive(
        STOCK_ALERTS.name, get_latest_counts(non_null_counts), stage_batch
    )
