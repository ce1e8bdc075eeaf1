"""End-to-end loads from an extract directory into a new store, each reporting on its output."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starmart.defaults import EXTRACT_DATE, FEED_END_DATE
from starmart.model.star import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIMENSIONS,
    FACTS,
    STAR_SCHEMA,
)
from starmart.operators.frames import union_all
from starmart.plans import controls, teardown
from starmart.plans.load import load_dimensions, load_facts, load_tables, load_warehouse
from starmart.plans.mart import export_sales_mart
from starmart.plans.quarantine import load_clean_fact_order
from starmart.plans.update import update_warehouse
from starmart.runtime import materialize
from starmart.sources.files import FileSource
from starmart.sources.namespace import NamespaceSource
from starmart.storage.catalog import generate_namespace_name
from starmart.storage.store import TableStore
from starmart.warehouse.star_view import StarSettings, StarView


def warehouse_full_load(
    spark: SparkSession, data_dir: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Build, audit and publish the star schema, and return row and null counts per table."""
    target = TableStore.scratch(spark, "warehouse")
    namespace = generate_namespace_name("warehouse")
    load_warehouse(
        FileSource(spark, data_dir), target, StarSettings(as_of), namespace=namespace
    )
    return controls.table_totals(NamespaceSource(spark, namespace), STAR_SCHEMA)


def dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the five dimensions, and count their rows, keys and unknown values."""
    target = TableStore.scratch(spark, "dimensions")
    namespace = generate_namespace_name("dimensions")
    load_dimensions(FileSource(spark, data_dir), target, namespace=namespace)
    return controls.dimension_totals(NamespaceSource(spark, namespace))


def fact_load(
    spark: SparkSession, data_dir: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Load the four fact tables from a single source read, and return their control totals."""
    target = TableStore.scratch(spark, "facts")
    load_facts(FileSource(spark, data_dir), target, StarSettings(as_of))
    return controls.fact_totals(target)


def warehouse_incremental_load(
    spark: SparkSession, data_dir: str, as_of: date = FEED_END_DATE
) -> DataFrame:
    """Load the extract, apply all three feeds in one commit, and return the fact control totals."""
    source = FileSource(spark, data_dir)
    target = TableStore.scratch(spark, "warehouse")
    load_tables(source, target, [DIM_CUSTOMER.name, *FACTS], StarSettings(EXTRACT_DATE))
    update_warehouse(source, target, as_of)
    return controls.fact_totals(target)


def warehouse_teardown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload a warehouse, then vacuum, drop one table and drop all dimensions and facts.

    Returns the row counts after each teardown phase.
    """
    source = FileSource(spark, data_dir)
    target = TableStore.scratch(spark, "warehouse")
    for _ in range(2):
        load_tables(source, target, list(STAR_SCHEMA), StarSettings(EXTRACT_DATE))
    phases = [
        partial(teardown.free_replaced_versions, target),
        partial(teardown.drop_tables, target, [DIM_PRODUCT.name]),
        partial(teardown.drop_tables, target, [*DIMENSIONS, *FACTS]),
    ]
    phase_totals = []
    for phase_number, phase in enumerate(phases, start=1):
        phase()
        totals = teardown.storage_totals(target, STAR_SCHEMA)
        phase_totals.append(
            materialize(totals.select(lit(phase_number).alias("phase"), "*"))
        )
    return union_all(phase_totals)


def fact_order_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid lines into the order fact, and return the quarantined lines with their reasons."""
    view = StarView.of_extract(spark, data_dir)
    target = TableStore.scratch(spark, "clean_orders")
    return load_clean_fact_order(view, target).select("order_id", "item_id", "reason")


def sales_mart_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the denormalised order lines partitioned by year and quarter, and read them back."""
    view = StarView.of_extract(spark, data_dir)
    lake = TableStore.scratch(spark, "mart")
    return export_sales_mart(view, lake)
