"""CLI command handlers. The first line of each handler's docstring is used as its help text."""

from __future__ import annotations

import json
from argparse import Namespace
from dataclasses import fields
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from starmart.errors import ConstraintError, StarmartError
from starmart.functions.money import Discount
from starmart.integrity import audit as constraints
from starmart.integrity import staff
from starmart.integrity.deletion import DeleteRequest
from starmart.integrity.inferred import add_inferred_members
from starmart.integrity.renumbering import KeyUpdateRequest, build_offset_id_mapping
from starmart.lake import ingest as lake
from starmart.maintenance.calendar import extend_calendar
from starmart.maintenance.drift import detect_warehouse_drift
from starmart.maintenance.facts import has_unknown_customer, get_discount_mode
from starmart.maintenance.lake_orders import consolidate_lake_orders
from starmart.maintenance.snapshot import refresh_snapshot
from starmart.maintenance.stock import stage_daily_stock
from starmart.model.operational import OPERATIONAL_TABLES
from starmart.model.star import STAR_SCHEMA
from starmart.plans.load import load_dimensions, load_facts, load_warehouse
from starmart.plans.mart import SALES_MART, export_sales_mart
from starmart.plans.rebuild import rebuild_operational_schema
from starmart.plans.staging import stage_live_orders
from starmart.plans.teardown import drop_tables
from starmart.plans.update import update_warehouse
from starmart.registry import named_queries
from starmart.reports.batch import STANDARD_REPORTS, ReportSettings, run_reports
from starmart.reports.live import LiveWarehouse
from starmart.reports.standard import TeamPeriod
from starmart.sources import DataFrameSource, Source, read_all
from starmart.sources.federation import federated_sql
from starmart.sources.files import FileSource, write_lake
from starmart.sources.jdbc import JdbcSource
from starmart.sources.namespace import NamespaceSource
from starmart.storage import catalog
from starmart.storage.store import TableStore
from starmart.streaming.jobs import start_stream
from starmart.streaming.sink import StoreSink
from starmart.warehouse.star_view import StarSettings, StarView

MAX_DISPLAY_ROWS = 50


def load(spark: SparkSession, args: Namespace) -> None:
    """Build, audit and publish the star schema. Resumes an interrupted load."""
    load_args = (
        _open_source(spark, args),
        TableStore(spark, args.target),
        _build_settings(args),
    )
    options = {"namespace": args.namespace, "resume": not args.afresh}
    if args.only == "dimensions":
        load_dimensions(*load_args, **options)
    elif args.only == "facts":
        load_facts(*load_args, **options)
    else:
        _show_result(load_warehouse(*load_args, strict=args.strict, **options))


def update(spark: SparkSession, args: Namespace) -> None:
    """Apply the order, stock and customer feeds to a loaded warehouse."""
    target = TableStore(spark, args.target)
    update_warehouse(_open_source(spark, args), target, args.as_of)
    if args.namespace:
        catalog.publish(target, args.namespace, STAR_SCHEMA)


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Mark the lines of the open-order snapshot whose orders have shipped since the load."""
    orders_df = _open_source(spark, args).read("store_orders")
    print(
        f"{refresh_snapshot(TableStore(spark, args.target), orders_df, args.as_of)} lines marked"
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill daily stock snapshots for a date range from the stock counts."""
    target = TableStore(spark, args.target)
    stocks_df, counts_df = map(
        _open_source(spark, args).read, ["stocks", "stock_counts"]
    )
    target.commit(
        stage_daily_stock(target, stocks_df, counts_df, args.first_day, args.last_day)
    )


def infer(spark: SparkSession, args: Namespace) -> None:
    """Add inferred members (placeholder rows) for fact keys missing from the dimensions."""
    _show_result(add_inferred_members(TableStore(spark, args.target)))


def calendar(spark: SparkSession, args: Namespace) -> None:
    """Extend the date dimension to cover the as-of date and all dates referenced by the facts."""
    tables = map(_open_source(spark, args).read, ["store_orders", "order_items"])
    print(
        f"{extend_calendar(TableStore(spark, args.target), *tables, args.as_of)} days added"
    )


def consolidate(spark: SparkSession, args: Namespace) -> None:
    """Merge POS orders into the order fact, deferring lines that arrived before their order."""
    tables = map(
        _open_source(spark, args).read, ["store_orders", "order_items", "lake_lines"]
    )
    consolidate_lake_orders(TableStore(spark, args.target), *tables)


def report(spark: SparkSession, args: Namespace) -> None:
    """Run the selected reports (default: all) on a loaded warehouse and write them to files."""
    names = args.name or list(STANDARD_REPORTS)
    output = TableStore(spark, args.target)
    settings = ReportSettings(args.as_of, TeamPeriod(args.manager, *args.quarter))
    _show_result(run_reports(_open_report_source(spark, args), output, names, settings))
    for name in names:
        print(name, *output.locations(name))


def export(spark: SparkSession, args: Namespace) -> None:
    """Export denormalized order lines for one quarter or all quarters."""
    target = TableStore(spark, args.target)
    export_sales_mart(StarView(_open_source(spark, args)), target, args.quarter)
    print(*target.locations(SALES_MART), sep="\n")


def audit(spark: SparkSession, args: Namespace) -> None:
    """Check the operational tables against their declared constraints."""
    tables = read_all(_open_source(spark, args), OPERATIONAL_TABLES)
    violations = constraints.audit(spark, tables, OPERATIONAL_TABLES)
    for table, rule, column, row_count in violations:
        print(f"{table}.{column}: {row_count} rows break the {rule} rule")
    if violations:
        raise ConstraintError(f"{len(violations)} constraints are broken")


def drift(spark: SparkSession, args: Namespace) -> None:
    """List the orders that differ between a loaded warehouse and the current source."""
    tables = map(_open_source(spark, args).read, ["store_orders", "order_items"])
    _write_or_show(
        detect_warehouse_drift(TableStore(spark, args.warehouse).snapshot(), *tables),
        args,
    )


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Load POS order lines into typed tables and quarantine invalid records."""
    outcomes_df = lake.ingest(
        _open_source(spark, args).read("lake_lines"), TableStore(spark, args.target)
    )
    _show_result(outcomes_df.groupBy("outcome").count())


def stage(spark: SparkSession, args: Namespace) -> None:
    """Copy the operational tables from a live database, with a consistent snapshot of orders."""
    database = _open_source(spark, args)
    if not isinstance(database, JdbcSource):
        raise StarmartError("staging needs a JDBC URL as its source")
    other_tables = [
        name
        for name in OPERATIONAL_TABLES
        if name not in ("store_orders", "order_items")
    ]
    stage_live_orders(database, TableStore(spark, args.target), also=other_tables)


def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Drop a namespace and recreate it with typed copies of the nine operational tables."""
    rebuild_operational_schema(
        _open_source(spark, args), TableStore(spark, args.target), args.namespace
    )


def delete(spark: SparkSession, args: Namespace) -> None:
    """Cascade-delete the matching rows and write the resulting operational tables."""
    tables = read_all(_open_source(spark, args), OPERATIONAL_TABLES)
    DeleteRequest(tables, OPERATIONAL_TABLES, _parse_conditions(args)).apply(
        TableStore(spark, args.target)
    )


def renumber(spark: SparkSession, args: Namespace) -> None:
    """Assign unused IDs to the matching rows and write every affected table."""
    tables = read_all(_open_source(spark, args), OPERATIONAL_TABLES)
    mappings = {
        name: build_offset_id_mapping(tables[name], OPERATIONAL_TABLES[name], condition)
        for name, condition in _parse_conditions(args).items()
    }
    KeyUpdateRequest(tables, OPERATIONAL_TABLES, mappings).apply(
        TableStore(spark, args.target)
    )


def offboard(spark: SparkSession, args: Namespace) -> None:
    """Remove former staff, reassign their orders to successors and write both tables."""
    tables = map(_open_source(spark, args).read, ["staffs", "store_orders"])
    staff.offboard(*tables, TableStore(spark, args.target))


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a table as new feed files arrive."""
    source = FileSource(spark, args.source, args.source_format)
    sink = StoreSink(TableStore(spark, args.target), args.interval)
    start_stream(args.name, source, sink).awaitTermination()


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact all patches into their tables and list the unused folders."""
    store = TableStore(spark, args.target)
    for name in store.names():
        store.compact(name)
    if args.namespace:
        catalog.publish(store, args.namespace)
    for folder in store.unused_folders():
        print(folder)


def drop(spark: SparkSession, args: Namespace) -> None:
    """Drop tables and list the unused folders."""
    for folder in drop_tables(
        TableStore(spark, args.target), args.tables, args.namespace
    ):
        print(folder)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL over the warehouse tables, a source's tables and any live databases."""
    tables = {}
    if args.source:
        source = _open_source(spark, args)
        names = source.names() if isinstance(source, TableStore) else OPERATIONAL_TABLES
        tables |= read_all(source, names)
    if args.warehouse:
        tables |= TableStore(spark, args.warehouse).snapshot().tables
    databases = {
        name: JdbcSource(spark, **json.loads(Path(config_path).read_text()))
        for name, config_path in args.database
    }
    _write_or_show(
        federated_sql(args.statement, databases, DataFrameSource(spark, tables)), args
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run one of the named queries on a folder of extracts."""
    _write_or_show(named_queries()[args.name](spark, args.source), args)


def _open_source(spark: SparkSession, args: Namespace) -> Source:
    if args.source.startswith("jdbc:"):
        config = (
            json.loads(Path(args.jdbc_config).read_text()) if args.jdbc_config else {}
        )
        return JdbcSource(spark, args.source, **config)
    if args.source.startswith("namespace:"):
        return NamespaceSource(spark, args.source.removeprefix("namespace:"))
    store = TableStore(spark, args.source)
    return (
        store if store.names() else FileSource(spark, args.source, args.source_format)
    )


def _open_report_source(spark: SparkSession, args: Namespace) -> Source:
    if bool(args.source) != bool(args.since):
        raise StarmartError("--source and --since go together")
    store = TableStore(spark, args.warehouse)
    if not args.source:
        return store.snapshot()
    source = _open_source(spark, args)
    settings = StarSettings(
        args.as_of,
        discount=get_discount_mode(store),
        unknown_customer=has_unknown_customer(store),
    )
    changes_df = None
    if args.change_log:
        changes_df = source.read("order_changes").filter(
            col("changed_at") >= args.since
        )
    return LiveWarehouse(store.snapshot(), source, args.since, settings, changes_df)


def _build_settings(args: Namespace) -> StarSettings:
    options = vars(args) | {"discount": Discount(args.discount)}
    return StarSettings(
        **{field.name: options[field.name] for field in fields(StarSettings)}
    )


def _parse_conditions(args: Namespace) -> dict[str, Column]:
    conditions: dict[str, Column] = {}
    for table, condition in args.where:
        if table not in OPERATIONAL_TABLES:
            raise StarmartError(
                f"{table} is not one of {', '.join(OPERATIONAL_TABLES)}"
            )
        conditions[table] = conditions.get(table, lit(False)) | expr(condition)
    return conditions


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        write_lake(df, args.output, args.output_format)
    else:
        _show_result(df)


def _show_result(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)
