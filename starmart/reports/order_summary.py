"""Order-grain summary (one row per order) used by every standard report.

The reports are defined over order lines joined to the shipment lines of the same order, which fans
out to n^2 rows for an order of n lines. Pre-aggregating each side to sums and a line count gives
the same results in linear time, and lets tasks partially aggregate large orders before the shuffle.

Both builders return the same columns, so reports can run on either source or warehouse data:

* order_id, customer_id, staff_id, store_id, order_date_id, requirement_date_id
* order_lines, order_amount, discounted_order_amount
* shipment_date_id, shipment_lines, shipment_amount, discounted_shipment_amount; null if unshipped
* is_pending: whether the order is in the open-order snapshot
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from starmart.functions.dates import date_key
from starmart.functions.money import discounted_amount, line_amount, total


def orders_with_totals(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Add ``line_count``, ``units`` and both exact amounts, dropping orders without lines."""
    totals = order_items.groupBy("order_id").agg(
        count("*").alias("line_count"),
        F.sum("quantity").alias("units"),
        F.sum(line_amount()).alias("amount"),
        F.sum(discounted_amount()).alias("discounted_amount"),
    )
    return orders.join(totals, "order_id")


def summarize_source(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Build the order summary in one pass over the operational tables.

    The result matches a summary of freshly loaded fact tables.
    """
    is_shipped = col("shipped_date").isNotNull()
    return orders_with_totals(orders, order_items).select(
        "order_id",
        "customer_id",
        "staff_id",
        "store_id",
        date_key(col("order_date")).alias("order_date_id"),
        date_key(col("required_date")).alias("requirement_date_id"),
        col("line_count").alias("order_lines"),
        col("amount").alias("order_amount"),
        col("discounted_amount").alias("discounted_order_amount"),
        date_key(col("shipped_date")).alias("shipment_date_id"),
        when(is_shipped, col("line_count")).alias("shipment_lines"),
        when(is_shipped, col("amount")).alias("shipment_amount"),
        when(is_shipped, col("discounted_amount")).alias("discounted_shipment_amount"),
        (~is_shipped).alias("is_pending"),
    )


def summarize_facts(
    fact_order: DataFrame, fact_shipment: DataFrame, fact_order_snapshot: DataFrame
) -> DataFrame:
    """Build the order summary from the stored fact tables.

    Spark prunes any fact table whose columns the report does not use. All three are grouped by
    order_id alone, so the joins need no additional shuffle.
    """
    header_cols = [
        "customer_id",
        "staff_id",
        "store_id",
        "order_date_id",
        "requirement_date_id",
    ]
    order_totals = fact_order.groupBy("order_id").agg(
        *[F.max(column).alias(column) for column in header_cols], *_line_totals("order")
    )
    shipment_totals = fact_shipment.groupBy("order_id").agg(
        F.max("shipment_date_id").alias("shipment_date_id"), *_line_totals("shipment")
    )
    pending_orders = fact_order_snapshot.groupBy("order_id").agg(
        lit(True).alias("is_pending")
    )
    return (
        order_totals.join(shipment_totals, "order_id", "left")
        .join(pending_orders, "order_id", "left")
        .withColumn("is_pending", col("is_pending").isNotNull())
    )


def _line_totals(fact_type: str) -> list[Column]:
    return [
        count("*").alias(f"{fact_type}_lines"),
        *[
            total(name).alias(name)
            for name in (f"{fact_type}_amount", f"discounted_{fact_type}_amount")
        ],
    ]
