"""Detect drift between the warehouse and its source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, struct, when

from starmart.model.star import ORDER_FACTS
from starmart.reports.order_summary import summarize_facts, summarize_source
from starmart.sources import Source

# Maps each source column used by the fact tables to its column in the order summary.
_COMPARED_COLUMNS = {
    "customer_id": "customer_id",
    "order_date": "order_date_id",
    "required_date": "requirement_date_id",
    "shipped_date": "shipment_date_id",
    "store_id": "store_id",
    "staff_id": "staff_id",
}


def detect_warehouse_drift(
    warehouse: Source, orders: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Return the orders whose stored facts differ from the operational tables."""
    warehouse_summary = summarize_facts(*map(warehouse.read, ORDER_FACTS))
    return detect_order_drift(warehouse_summary, summarize_source(orders, order_items))


def detect_order_drift(loaded: DataFrame, current: DataFrame) -> DataFrame:
    """Return the orders that differ between two order summaries.

    ``drift`` is ``new``, ``deleted`` or ``changed``. For changed orders, ``changed_columns`` lists
    the source columns that differ.
    """

    def pack_columns(summary: DataFrame, name: str) -> DataFrame:
        return summary.select(
            "order_id", struct(*_COMPARED_COLUMNS.values()).alias(name)
        )

    before, after = col("was"), col("now")
    changed_columns = [
        when(~before[column].eqNullSafe(after[column]), name)
        for name, column in _COMPARED_COLUMNS.items()
    ]
    drift = (
        when(before.isNull(), "new")
        .when(after.isNull(), "deleted")
        .otherwise("changed")
    )
    return (
        pack_columns(loaded, "was")
        .join(pack_columns(current, "now"), "order_id", "full")
        .filter(~before.eqNullSafe(after))
        .select(
            "order_id",
            drift.alias("drift"),
            when(drift == "changed", concat_ws(",", *changed_columns)).alias(
                "changed_columns"
            ),
        )
    )
