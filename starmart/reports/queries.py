"""Report queries over an extract directory. Individual reports read it directly, without a load."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmart.defaults import EXTRACT_DATE
from starmart.maintenance.orders import get_current_orders
from starmart.model.star import ORDER_FACTS
from starmart.plans.controls import fact_totals
from starmart.plans.load import load_tables
from starmart.reports import batch, standard
from starmart.reports.live import LiveWarehouse
from starmart.reports.order_summary import summarize_source
from starmart.sources import DataFrameSource
from starmart.sources.files import FileSource, read_tables
from starmart.storage.store import TableStore
from starmart.warehouse.dimensions import dim_date, get_subordinates
from starmart.warehouse.star_view import StarSettings, StarView


def report_revenue_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order and shipment revenue, including the standard report's join fan-out."""
    return standard.revenue_totals(_summary(spark, data_dir))


def report_revenue_totals_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order and shipment revenue, counting each line once."""
    return standard.revenue_totals_corrected(_summary(spark, data_dir))


def report_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total, shipped and pending order counts."""
    return standard.order_counts(_summary(spark, data_dir))


def report_staff_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and processing time per staff member, with legacy sign and weighting."""
    return standard.staff_performance(_summary(spark, data_dir))


def report_staff_performance_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and average days to ship per staff member."""
    return standard.staff_performance_corrected(_summary(spark, data_dir))


def report_on_time_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy on-time count: orders shipped on or *after* their required date."""
    return standard.on_time_shipments(_summary(spark, data_dir))


def report_on_time_shipments_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders shipped on or before their required date."""
    return standard.on_time_shipments_corrected(_summary(spark, data_dir))


def report_orders_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per calendar year."""
    return standard.orders_by_year(_summary(spark, data_dir), dim_date(spark))


def report_orders_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per calendar year and quarter."""
    return standard.orders_by_quarter(_summary(spark, data_dir), dim_date(spark))


def report_delayed_by_zip(
    spark: SparkSession, data_dir: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Return delayed and total order counts per customer zip code."""
    customers = StarView.of_extract(spark, data_dir).read("dim_customer")
    return standard.delayed_by_zip(
        _summary(spark, data_dir), customers, dim_date(spark), as_of
    )


def report_team_sales(
    spark: SparkSession, data_dir: str, team: standard.TeamPeriod | None = None
) -> DataFrame:
    """Return one quarter's sales for each member of the given manager's team."""
    team = team or standard.TeamPeriod()
    star = StarView.of_extract(spark, data_dir)
    orders, items, staffs = read_tables(
        spark, data_dir, "store_orders", "order_items", "staffs"
    )
    sales = summarize_source(
        orders.filter(col("order_date").between(*team.days)), items
    )
    bridge = get_subordinates(staffs, col("first_name") == team.manager)
    return standard.team_sales(
        sales, bridge, star.read("dim_staff"), star.read("dim_date"), team
    )


def report_batch(
    spark: SparkSession, data_dir: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Load the input tables, write all eight reports to files and return their control totals."""
    warehouse = TableStore.scratch(spark, "warehouse")
    load_tables(
        FileSource(spark, data_dir), warehouse, batch.INPUT_TABLES, StarSettings(as_of)
    )
    output = TableStore.scratch(spark, "reports")
    return batch.run_reports(warehouse, output, settings=batch.ReportSettings(as_of))


def live_fact_totals(
    spark: SparkSession, data_dir: str, since: date = EXTRACT_DATE
) -> DataFrame:
    """Return order fact control totals, using the current state of recent and changed orders."""
    warehouse = TableStore.scratch(spark, "warehouse")
    load_tables(
        FileSource(spark, data_dir),
        warehouse,
        [*ORDER_FACTS],
        StarSettings(EXTRACT_DATE),
    )
    base_orders, items, changes = read_tables(
        spark, data_dir, "store_orders", "order_items", "order_changes"
    )
    current_tables = {
        "store_orders": get_current_orders(base_orders, changes),
        "order_items": items,
    }
    live_warehouse = LiveWarehouse(
        warehouse, DataFrameSource(spark, current_tables), since, changes=changes
    )
    return fact_totals(live_warehouse, ORDER_FACTS)


def _summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summarize_source(
        *read_tables(spark, data_dir, "store_orders", "order_items")
    )
