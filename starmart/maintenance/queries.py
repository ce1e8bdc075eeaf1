"""Maintenance queries: each loads a table as of the extract, applies a full feed and reads it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, to_date

from starmart.defaults import EXTRACT_DATE, FEED_END_DATE
from starmart.maintenance import (
    customers,
    drift,
    facts,
    orders,
    shipment_summary,
    snapshot,
    stock,
)
from starmart.maintenance.calendar import extend_calendar
from starmart.maintenance.lake_orders import (
    PENDING_LINES_TABLE,
    consolidate_lake_orders,
)
from starmart.model.star import (
    DIM_CUSTOMER,
    DIM_DATE,
    FACT_ORDER,
    FACT_ORDER_SNAPSHOT,
    FACT_STORE_STOCK,
    ORDER_FACTS,
)
from starmart.operators.frames import count_true, union_all
from starmart.plans.load import load_tables
from starmart.reports.order_summary import orders_with_totals
from starmart.sources.files import FileSource, read_tables
from starmart.storage.store import TableStore
from starmart.warehouse.queries import create_store_with_table
from starmart.warehouse.star_view import StarSettings

_ORDER_TABLES = ("store_orders", "order_items", "order_changes")


def orders_merge(
    spark: SparkSession, data_dir: str, cut_offs: Sequence[date] = (date(2021, 7, 12),)
) -> DataFrame:
    """Return the order replica after merging the change feed, batched by arrival date."""
    base_orders, changes = read_tables(spark, data_dir, "store_orders", "order_changes")
    store = TableStore.scratch(spark, "orders")
    orders.init_order_replica(store, base_orders)
    batch_index = count_true(to_date("received_at") >= day for day in cut_offs)
    for i in range(len(cut_offs) + 1):
        orders.merge_into_order_replica(store, changes.filter(batch_index == i))
    return orders.read_order_replica(store)


def sink_insert_select(
    spark: SparkSession, data_dir: str, submissions: int = 2
) -> DataFrame:
    """Return the order fact after appending new orders. Resubmitting the batch is idempotent."""
    store = create_store_with_table(spark, data_dir, FACT_ORDER.name)
    tables = read_tables(spark, data_dir, *_ORDER_TABLES)
    for _ in range(submissions):
        facts.append_new_orders(store, *tables, batch_id=f"placed-by-{FEED_END_DATE}")
    return store.read(FACT_ORDER.name)


def fact_order_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order fact after recomputing the rows of changed orders."""
    store = create_store_with_table(spark, data_dir, FACT_ORDER.name)
    order_items, changes = read_tables(spark, data_dir, "order_items", "order_changes")
    store.commit(*facts.stage_fact_update(store, FACT_ORDER, order_items, changes))
    return store.read(FACT_ORDER.name)


def fact_order_snapshot_refresh(
    spark: SparkSession, data_dir: str, as_of: date = FEED_END_DATE
) -> DataFrame:
    """Return the open-order snapshot after updating orders that shipped since the extract."""
    store = create_store_with_table(spark, data_dir, FACT_ORDER_SNAPSHOT.name)
    (changes,) = read_tables(spark, data_dir, "order_changes")
    snapshot.refresh_snapshot(
        store, orders.drop_deleted(orders.get_latest_states(changes)), as_of
    )
    return store.read(FACT_ORDER_SNAPSHOT.name)


def order_snapshot_merge(
    spark: SparkSession, data_dir: str, as_of: date = FEED_END_DATE
) -> DataFrame:
    """Return the open-order snapshot after merging new, deleted, shipped and ageing orders."""
    store = create_store_with_table(spark, data_dir, FACT_ORDER_SNAPSHOT.name)
    base_orders, order_items, changes = read_tables(spark, data_dir, *_ORDER_TABLES)
    shipped = base_orders.filter(isnotnull("shipped_date"))
    store.commit(
        *snapshot.stage_snapshot_merge(store, shipped, order_items, changes, as_of)
    )
    return store.read(FACT_ORDER_SNAPSHOT.name)


def shipment_summary_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipments per store and month after incrementally applying order changes."""
    base_orders, order_items, changes = read_tables(spark, data_dir, *_ORDER_TABLES)
    store = TableStore.scratch(spark, "shipment_summary")
    shipment_summary.load_shipment_summary(store, base_orders, order_items)
    shipment_summary.adjust_shipment_summary(store, base_orders, order_items, changes)
    return store.read(shipment_summary.SHIPMENT_SUMMARY.name)


def warehouse_source_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose facts, loaded from the extract, differ from the current source state."""
    base_orders, order_items, changes = read_tables(spark, data_dir, *_ORDER_TABLES)
    warehouse = TableStore.scratch(spark, "warehouse")
    load_tables(
        FileSource(spark, data_dir),
        warehouse,
        [*ORDER_FACTS],
        StarSettings(EXTRACT_DATE),
    )
    return drift.detect_warehouse_drift(
        warehouse, orders.get_current_orders(base_orders, changes), order_items
    )


def lake_order_consolidation(
    spark: SparkSession, data_dir: str, cut_offs: Sequence[date] = (date(2021, 7, 12),)
) -> DataFrame:
    """Return the order fact and pending lines after loading POS orders, batched by landing date."""
    store = create_store_with_table(spark, data_dir, FACT_ORDER.name)
    *tables, lines = read_tables(
        spark, data_dir, "store_orders", "order_items", "lake_lines"
    )
    batch_index = count_true(col("landed_on") >= day for day in cut_offs)
    for i in range(len(cut_offs) + 1):
        consolidate_lake_orders(store, *tables, lines.filter(batch_index == i))
    return union_all(
        store.read(name)
        .drop("item_id")
        .withColumn("held", lit(name == PENDING_LINES_TABLE))
        for name in (FACT_ORDER.name, PENDING_LINES_TABLE)
    )


def dim_date_extension(
    spark: SparkSession, data_dir: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Return the date dimension, extended to cover ``as_of`` and every date the facts reference."""
    store = create_store_with_table(spark, data_dir, DIM_DATE.name)
    extend_calendar(
        store, *read_tables(spark, data_dir, "store_orders", "order_items"), as_of
    )
    return store.read(DIM_DATE.name)


def dim_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension after upserting corrections from the data lake."""
    store = create_store_with_table(spark, data_dir, DIM_CUSTOMER.name)
    (lines,) = read_tables(spark, data_dir, "lake_lines")
    store.commit(*customers.stage_customer_corrections(store, lines))
    return store.read(DIM_CUSTOMER.name)


def dim_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each customer with its effective date range (SCD Type 2)."""
    return customers.build_customer_history(
        *read_tables(spark, data_dir, "customers", "lake_lines")
    )


def order_customer_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current orders with the customer's address as of the order date and as of now."""
    base_orders, order_items, changes = read_tables(spark, data_dir, *_ORDER_TABLES)
    current_orders = orders_with_totals(
        orders.get_current_orders(base_orders, changes), order_items
    )
    return customers.with_customer_versions(
        current_orders, dim_customer_history(spark, data_dir)
    )


def sink_update_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock table after updating each quantity from its latest stock count."""
    stocks, counts = read_tables(spark, data_dir, "stocks", "stock_counts")
    store = TableStore.scratch(spark, "stocks")
    store.commit(store.stage(stock.COUNTED_STOCKS, stocks))
    stock.apply_counts(store, counts)
    return store.read(stock.COUNTED_STOCKS.name).drop(*stock.COUNT_VERSION_COLUMNS)


def stock_snapshot_backfill(
    spark: SparkSession,
    data_dir: str,
    start_date: date = EXTRACT_DATE,
    end_date: date = FEED_END_DATE,
) -> DataFrame:
    """Return the stock fact with daily snapshots, forward-filling quantities between counts."""
    stocks, counts = read_tables(spark, data_dir, "stocks", "stock_counts")
    store = TableStore.scratch(spark, FACT_STORE_STOCK.name)
    store.commit(stock.stage_daily_stock(store, stocks, counts, start_date, end_date))
    return store.read(FACT_STORE_STOCK.name)
