"""Per-table queries that load a directory of extracts into a new store and read the table back."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.defaults import EXTRACT_DATE
from starmart.functions.money import Discount
from starmart.storage.store import TableStore
from starmart.warehouse import facts
from starmart.warehouse.star_view import StarView


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension, with brand and category names."""
    return _load(spark, data_dir, "dim_product")


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension, with placeholders for missing contact details."""
    return _load(spark, data_dir, "dim_customer")


def dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store dimension, with placeholders for missing phones and emails."""
    return _load(spark, data_dir, "dim_store")


def dim_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staff dimension, with each employee's direct manager."""
    return _load(spark, data_dir, "dim_staff")


def staff_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bridge table linking each employee to their direct and indirect reports."""
    return _load(spark, data_dir, "staff_hierarchy")


def fact_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order fact table: one row per order line, with date keys and amounts."""
    return _load(spark, data_dir, "fact_order")


def fact_shipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shipment fact table: one row per shipped order line."""
    return _load(spark, data_dir, "fact_shipment")


def fact_store_stock(
    spark: SparkSession, data_dir: str, snapshot_date: date = EXTRACT_DATE
) -> DataFrame:
    """Return the stock snapshot for all stores on ``snapshot_date``."""
    return _load(spark, data_dir, "fact_store_stock", snapshot_date)


def fact_order_snapshot(
    spark: SparkSession, data_dir: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Return the accumulating snapshot: one row per unshipped order line, with its age."""
    return _load(spark, data_dir, "fact_order_snapshot", as_of)


def fact_order_rate_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the order fact table with the discount as a rate instead of a per-unit amount."""
    return facts.fact_order(
        StarView.of_extract(spark, data_dir).order_lines, Discount.RATE
    )


def create_store_with_table(
    spark: SparkSession, data_dir: str, name: str, as_of: date = EXTRACT_DATE
) -> TableStore:
    """Create a scratch store and load only the named table into it."""
    store = TableStore.scratch(spark, name)
    store.commit(StarView.of_extract(spark, data_dir, as_of).stage(name, store))
    return store


def _load(
    spark: SparkSession, data_dir: str, name: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    return create_store_with_table(spark, data_dir, name, as_of).read(name)
