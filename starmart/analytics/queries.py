"""Analytics queries that run against a directory of source extracts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.analytics import baskets, customers, estimates, fulfilment, inventory
from starmart.defaults import CALENDAR_START, EXTRACT_DATE, FEED_END_DATE
from starmart.maintenance.orders import get_current_orders
from starmart.maintenance.stock import compute_stock_levels
from starmart.reports.order_summary import orders_with_totals
from starmart.sources.files import read_tables
from starmart.storage.store import TableStore
from starmart.warehouse.facts import order_lines
from starmart.warehouse.star_view import StarView


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and sales by the month of a customer's first order."""
    return customers.compute_customer_cohorts(_read_orders_with_totals(spark, data_dir))


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that are frequently bought together, with their lift."""
    return baskets.compute_product_pairs(*read_tables(spark, data_dir, "order_items"))


def open_order_ageing(
    spark: SparkSession, data_dir: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Aggregate unshipped orders by store, status and age band."""
    return fulfilment.compute_open_order_ageing(
        _read_orders_with_totals(spark, data_dir), as_of
    )


def daily_backlog(
    spark: SparkSession,
    data_dir: str,
    first_day: date = CALENDAR_START,
    last_day: date = EXTRACT_DATE,
) -> DataFrame:
    """Count open and overdue orders per store at the end of each day."""
    (orders,) = read_tables(spark, data_dir, "store_orders")
    return fulfilment.compute_daily_backlog(orders, first_day, last_day)


def shipping_service_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and p95 days to ship, and the on-time rate, per store and year."""
    return fulfilment.compute_shipping_service_levels(
        _read_orders_with_totals(spark, data_dir)
    )


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each order's status history as validity intervals."""
    return fulfilment.build_order_status_history(
        *read_tables(spark, data_dir, "order_changes")
    )


def stock_cover(
    spark: SparkSession, data_dir: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Compute days of stock cover per store and product at the recent shipment rate."""
    (stocks,) = read_tables(spark, data_dir, "stocks")
    return inventory.compute_stock_cover(_lines(spark, data_dir), stocks, as_of)


def stock_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each store's stock to its open order lines and report any shortfall."""
    (stocks,) = read_tables(spark, data_dir, "stocks")
    return inventory.allocate_stock(_lines(spark, data_dir), stocks)


def stock_valuation(
    spark: SparkSession,
    data_dir: str,
    first_day: date = EXTRACT_DATE,
    last_day: date = FEED_END_DATE,
) -> DataFrame:
    """Compute average stock, closing stock and closing value per store, category and month."""
    stocks, counts = read_tables(spark, data_dir, "stocks", "stock_counts")
    products = StarView.of_extract(spark, data_dir).read("dim_product")
    levels = compute_stock_levels(stocks, counts, first_day, last_day)
    return inventory.stock_valuation(levels, products, last_day)


def stock_shipment_reconciliation(
    spark: SparkSession, data_dir: str, stock_date: date = EXTRACT_DATE
) -> DataFrame:
    """Compute the stock change between consecutive counts that shipments do not explain."""
    stocks, counts, orders, items, changes = read_tables(
        spark,
        data_dir,
        "stocks",
        "stock_counts",
        "store_orders",
        "order_items",
        "order_changes",
    )
    lines = order_lines(get_current_orders(orders, changes), items)
    return inventory.reconcile_stock_with_shipments(stocks, counts, lines, stock_date)


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-stock periods per store and product."""
    return inventory.find_stockout_periods(
        *read_tables(spark, data_dir, "stock_counts")
    )


def approx_customers_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per store and year, with totals, from persisted HLL sketches."""
    sketches = estimates.customer_sketches(
        *read_tables(spark, data_dir, "store_orders")
    )
    stored_sketches = TableStore.scratch(spark, "sketches").save(
        "customer_sketches", sketches
    )
    return estimates.estimate_distinct_customers(stored_sketches)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and upper percentiles of order value per year."""
    return estimates.estimate_order_value_quantiles(
        _read_orders_with_totals(spark, data_dir)
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product, customer, store and staff keys on at least 1% of all order lines."""
    return estimates.find_skewed_keys(
        *read_tables(spark, data_dir, "store_orders", "order_items")
    )


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_lines(*read_tables(spark, data_dir, "store_orders", "order_items"))


def _read_orders_with_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders_with_totals(
        *read_tables(spark, data_dir, "store_orders", "order_items")
    )
