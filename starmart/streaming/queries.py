"""Queries that stream all available files of a feed into a new store and return the result."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.defaults import FEED_END_DATE
from starmart.sources.files import FileSource
from starmart.storage.store import TableStore
from starmart.streaming.jobs import start_stream
from starmart.streaming.sink import StoreSink
from starmart.warehouse.queries import create_store_with_table


def stream_current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of every changed order."""
    return _run_streams_and_read(spark, data_dir, "order_states")


def stream_snapshot_refresh(
    spark: SparkSession, data_dir: str, as_of: date = FEED_END_DATE
) -> DataFrame:
    """Return the open-order snapshot updated with streamed shipments."""
    table = "fact_order_snapshot"
    store = create_store_with_table(spark, data_dir, table)
    start_stream(
        table, FileSource(spark, data_dir), StoreSink(store), as_of
    ).awaitTermination()
    return store.read(table)


def stream_fact_shipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a shipment fact built only from the change stream."""
    return _run_streams_and_read(spark, data_dir, "fact_shipment")


def stream_order_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order change counts per store and hour."""
    return _run_streams_and_read(spark, data_dir, "order_activity")


def stream_time_to_ship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours from each order's placement to its shipment."""
    return _run_streams_and_read(spark, data_dir, "time_to_ship")


def stream_stock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return store-product pairs whose latest stock count is below open-order demand."""
    return _run_streams_and_read(spark, data_dir, "stock_alerts")


def stream_lake_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted and rejected line counts per lake file."""
    return _run_streams_and_read(spark, data_dir, "lake_intake", "intake_ledger")


def _run_streams_and_read(
    spark: SparkSession, data_dir: str, *stream_names: str
) -> DataFrame:
    """Run the streams sequentially and read the last one's output table."""
    store = TableStore.scratch(spark, stream_names[-1])
    for name in stream_names:
        start_stream(
            name, FileSource(spark, data_dir), StoreSink(store)
        ).awaitTermination()
    return store.read(stream_names[-1])
