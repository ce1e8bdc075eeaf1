"""Queries that parse, validate and load the raw POS lines in a directory of extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.lake import checks, ingest
from starmart.lake.records import LAKE_TABLES, parse_table_records
from starmart.model.operational import ORDER_ITEMS, STORE_ORDERS
from starmart.sources import read_all
from starmart.sources.files import FileSource, read_tables
from starmart.storage.store import TableStore


def lake_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load lines into typed tables, quarantine invalid ones and return each line's outcome."""
    return ingest.ingest(_lines(spark, data_dir), TableStore.scratch(spark, "ingest"))


def source_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incoming order records, conformed to the order table's schema."""
    orders_df = parse_table_records(_lines(spark, data_dir), STORE_ORDERS)
    return orders_df.select(
        "line_id", "well_formed", *STORE_ORDERS.columns, "unfit_fields"
    )


def apply_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order item records, applying the default discount where an older layout omits it."""
    items_df = parse_table_records(_lines(spark, data_dir), ORDER_ITEMS)
    return items_df.filter("well_formed").select(
        "line_id", *ORDER_ITEMS.columns, "defaulted"
    )


def assign_serial_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential ids to new customers, starting after the highest existing id."""
    return ingest.assign_new_customer_ids(
        *read_tables(spark, data_dir, "lake_lines", "customers")
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in each required column of the incoming records."""
    return checks.count_missing_values(_lines(spark, data_dir))


def check_value_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incorrectly formatted and out-of-bounds values per column of the incoming records."""
    return checks.count_invalid_values(_lines(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that would be duplicated by appending the records to the operational tables."""
    tables = read_all(FileSource(spark, data_dir), LAKE_TABLES)
    return checks.find_key_collisions(_lines(spark, data_dir), tables)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return FileSource(spark, data_dir).read("lake_lines")
