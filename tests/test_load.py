"""Test end-to-end loads: reruns, audits, restarts, partial loads and partition layout."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.errors import ConstraintError, StarmartError
from starmart.functions.money import Discount
from starmart.model.operational import OPERATIONAL_TABLES
from starmart.model.star import DIMENSIONS, FACTS, ORDER_FACTS, STAR_SCHEMA
from starmart.plans.controls import table_totals
from starmart.plans.journal import get_completion_runs
from starmart.plans.load import (
    FINDINGS_TABLE,
    load_dimensions,
    load_facts,
    load_tables,
    load_warehouse,
)
from starmart.plans.mart import SALES_MART, export_sales_mart
from starmart.plans.quarantine import load_clean_fact_order
from starmart.plans.rebuild import rebuild_operational_schema
from starmart.plans.teardown import drop_tables, free_replaced_versions
from starmart.plans.update import update_warehouse
from starmart.reports.standard import TeamPeriod, team_sales
from starmart.sources.namespace import NamespaceSource
from starmart.storage import catalog
from starmart.storage.store import TableStore
from starmart.warehouse.star_view import StarSettings, StarView
from tests.samples import SHOP_TABLES, SHOP_DATE, make_order_change, override_order
from tests.support import (
    InjectedFailure,
    executed_plan,
    inject_failure,
    physical_plan,
    rows,
    settings,
)

SETTINGS = StarSettings(SHOP_DATE)

ROW_COUNTS = {
    "dim_product": 2,
    "dim_customer": 3,
    "dim_store": 2,
    "dim_staff": 5,
    "dim_date": 3000,
    "staff_hierarchy": 12,
    "fact_order": 10,
    "fact_shipment": 6,
    "fact_store_stock": 3,
    "fact_order_snapshot": 4,
}


def row_counts(store: TableStore) -> dict[str, int]:
    return dict(
        rows(table_totals(store, STAR_SCHEMA).select("table_name", "row_count"))
    )


def test_valid_source_loads_without_audit_findings(warehouse):
    assert row_counts(warehouse) == ROW_COUNTS
    assert warehouse.read(FINDINGS_TABLE).isEmpty()
    days_pending_df = warehouse.read("fact_order_snapshot").select(
        "order_id", "days_pending"
    )
    assert rows(days_pending_df) == [(103, 10), (103, 10), (104, 2), (105, 40)]


def test_rerun_overwrites_tables_and_registers_them_in_catalog(spark, shop, warehouse):
    namespace = catalog.generate_namespace_name("dwh")
    load_warehouse(shop, warehouse, SETTINGS, namespace=namespace)
    assert row_counts(warehouse) == ROW_COUNTS
    stock_by_brand_df = spark.sql(f"""SELECT brand_name, sum(quantity)
            FROM {namespace}.fact_store_stock JOIN {namespace}.dim_product USING (product_id)
            WHERE date_id = 20170410 GROUP BY 1""")
    assert rows(stock_by_brand_df) == [("Acme", 5), ("Bolt", 0)]


def test_audit_findings_are_stored_without_dropping_rows(shop_with, store):
    source = shop_with(
        store_orders=override_order(101, customer_id=None, order_date="2015-12-31")
    )
    assert rows(load_warehouse(source, store, SETTINGS)) == [
        ("fact_order", "reference", "order_date_id", 1),
        ("fact_order", "required", "customer_id", 1),
        ("fact_shipment", "required", "customer_id", 1),
    ]
    assert row_counts(store) == ROW_COUNTS


def test_strict_load_with_violations_publishes_only_audit_findings(
    shop_with, warehouse
):
    versions_before = list(map(warehouse.version, STAR_SCHEMA))
    with pytest.raises(ConstraintError):
        load_warehouse(
            shop_with(brands=SHOP_TABLES["brands"][:1]),
            warehouse,
            SETTINGS,
            strict=True,
        )
    assert list(map(warehouse.version, STAR_SCHEMA)) == versions_before
    assert ("fact_order", "reference", "product_id", 5) in rows(
        warehouse.read(FINDINGS_TABLE)
    )


def test_interrupted_load_resumes_with_original_date_and_orders(
    spark, shop, shop_with, store
):
    def is_order_fact(table, _) -> bool:
        return getattr(table, "name", table) in ORDER_FACTS

    with inject_failure(store, "stage", is_order_fact, after=True):
        with pytest.raises(InjectedFailure):
            load_warehouse(shop, store, SETTINGS)
    assert store.names() == []
    first_run_dirs = tuple(store.unused_folders())

    target = TableStore(spark, store.root.location)
    load_warehouse(
        shop_with(store_orders=override_order(103, shipped_date="2017-04-12")), target
    )
    assert get_completion_runs(target) == {
        name: 2 if name in ORDER_FACTS else 1 for name in STAR_SCHEMA
    }
    assert row_counts(target) == ROW_COUNTS
    assert (
        target.read("fact_order_snapshot").agg(F.max("days_pending")).first()[0] == 40
    )
    rewritten_tables = [
        name
        for name in STAR_SCHEMA
        if not target.locations(name)[0].startswith(first_run_dirs)
    ]
    assert rewritten_tables == list(ORDER_FACTS)


def test_amount_overflow_fails_load_until_source_is_fixed(shop, shop_with, store):
    invalid_source = shop_with(order_items=[(100, 1, 10, 2, "99999999.99", "0.00")])
    with pytest.raises(
        Exception, match="order_amount cannot hold the value 199999999.98"
    ):
        load_facts(invalid_source, store, SETTINGS)
    assert store.names() == []
    load_facts(shop, store, SETTINGS, resume=False)
    assert store.read("fact_order").count() == 10


def test_load_dimensions_leaves_facts_unchanged(shop_with, warehouse):
    fact_versions = list(map(warehouse.version, FACTS))
    load_dimensions(shop_with(customers=SHOP_TABLES["customers"][:1]), warehouse)
    assert list(map(warehouse.version, FACTS)) == fact_versions
    assert row_counts(warehouse) == ROW_COUNTS | {"dim_customer": 1}


def test_load_facts_preserves_dimensions_and_other_stock_partitions(shop, warehouse):
    dimension_versions = list(map(warehouse.version, DIMENSIONS))
    load_facts(shop, warehouse, StarSettings(date(2017, 4, 11), discount=Discount.RATE))
    assert list(map(warehouse.version, DIMENSIONS)) == dimension_versions
    daily_counts_df = warehouse.read("fact_store_stock").groupBy("date_id").count()
    assert rows(daily_counts_df) == [(20170410, 3), (20170411, 3)]
    net_amount_df = warehouse.read("fact_order").agg(F.sum("discounted_order_amount"))
    assert rows(net_amount_df) == [(Decimal("880.43"),)]


def test_reload_with_empty_stock_clears_date_partition(shop_with, warehouse):
    load_tables(shop_with(stocks=[]), warehouse, ["fact_store_stock"], SETTINGS)
    assert warehouse.read("fact_store_stock").isEmpty()


def test_daily_partitions_enable_dynamic_partition_pruning(shop, warehouse):
    baseline_rows = rows(warehouse.read("fact_order"))
    load_tables(shop, warehouse, ["fact_order"], replace(SETTINGS, folder_period="day"))
    assert len(warehouse.locations("fact_order")) == 7
    assert rows(warehouse.read("fact_order")) == baseline_rows

    tables = map(
        warehouse.read, ["fact_order", "staff_hierarchy", "dim_staff", "dim_date"]
    )
    assert "dynamicpruningexpression(order_date_id" in physical_plan(
        team_sales(*tables, TeamPeriod())
    )


def test_source_bucketed_by_order_id_joins_without_shuffle(spark, shop):
    source = NamespaceSource(spark, catalog.generate_namespace_name("bucketed"))
    spark.sql(f"CREATE NAMESPACE {source.namespace}")
    for name in ("store_orders", "order_items"):
        shop.read(name).write.bucketBy(4, "order_id").saveAsTable(
            f"{source.namespace}.{name}"
        )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            executed_plan(StarView(shop).read("fact_order")).count("hashpartitioning")
            == 2
        )
        assert "Exchange" not in executed_plan(StarView(source).read("fact_order"))


def test_overflowing_and_orphaned_lines_are_quarantined(shop_with, warehouse, store):
    invalid_lines = [
        (100, 3, 10, 2, "50000000.00", "0.00"),
        (100, 4, 10, 1, "-99999999.99", "0.01"),
        (999, 1, 10, 1, "1.00", "0.00"),
    ]
    view = StarView(
        shop_with(order_items=SHOP_TABLES["order_items"] + invalid_lines), SETTINGS
    )
    assert rows(
        load_clean_fact_order(view, store).select("order_id", "item_id", "reason")
    ) == [
        (100, 3, "amount_overflow"),
        (100, 4, "amount_overflow"),
        (999, 1, "no_order"),
    ]
    assert rows(store.read("fact_order")) == rows(warehouse.read("fact_order"))


def test_reexporting_quarter_overwrites_only_its_partition(shop_with, store):
    orders = override_order(101, order_date="2015-12-31")
    export_sales_mart(StarView(shop_with(store_orders=orders)), store)
    locations_before = set(store.locations(SALES_MART))

    filtered_source = shop_with(
        store_orders=[order for order in orders if order[0] not in (100, 102)]
    )
    mart_df = export_sales_mart(StarView(filtered_source), store, quarter=(2017, 1))
    (replaced_location,) = locations_before - set(store.locations(SALES_MART))
    assert replaced_location.endswith("year=2017/quarter=1")
    assert rows(mart_df.groupBy("year", "quarter").count()) == [
        (None, None, 1),
        (2016, 4, 2),
        (2017, 1, 4),
        (2017, 2, 1),
    ]


def test_namespace_rebuild_leaves_other_namespaces_unchanged(spark, shop, store):
    target_ns = catalog.generate_namespace_name("source")
    other_ns = catalog.generate_namespace_name("other")
    store.save("stray", shop.read("brands"))
    catalog.publish(store, target_ns)
    catalog.publish(store, other_ns)

    rebuild_operational_schema(shop, store, target_ns)
    assert sorted(catalog.list_table_names(spark, target_ns)) == sorted(
        OPERATIONAL_TABLES
    )
    assert (
        spark.table(f"{target_ns}.order_items").schema
        == OPERATIONAL_TABLES["order_items"].schema
    )
    assert rows(spark.table(f"{target_ns}.staffs")) == SHOP_TABLES["staffs"]
    assert rows(spark.table(f"{other_ns}.stray")) == SHOP_TABLES["brands"]


def test_strict_load_as_of_today_succeeds_with_extended_calendar(shop, store):
    assert load_warehouse(
        shop, store, StarSettings(extend_calendar=True), strict=True
    ).isEmpty()
    assert store.read("dim_date").agg(F.max("date")).first()[0] == date.today()
    assert store.unused_folders() == []


def test_null_customer_maps_to_unknown_member_in_loads_and_updates(shop_with, store):
    feed = [make_order_change(1, 104, customer_id=None)]
    source = shop_with(
        store_orders=override_order(101, customer_id=None), order_changes=feed
    )
    load_warehouse(source, store, replace(SETTINGS, unknown_customer=True), strict=True)
    update_warehouse(source, store, SHOP_DATE)
    unknown_member_df = store.read("dim_customer").filter("last_name = 'Unknown'")
    joined_dfs = [
        store.read(fact).join(unknown_member_df, "customer_id") for fact in ORDER_FACTS
    ]
    order_ids_by_fact = [rows(fact.select("order_id")) for fact in joined_dfs]
    assert order_ids_by_fact == [[(101,), (104,)], [(101,)], [(104,)]]


def test_drop_tables_deletes_own_files_and_lists_files_from_other_jobs(
    spark, shop, warehouse
):
    namespace = catalog.generate_namespace_name("dwh")
    previous_locations = warehouse.locations("dim_store")
    load_tables(shop, warehouse, ["dim_store"])
    catalog.publish(warehouse, namespace, ["dim_store", "dim_date", "fact_order"])
    for _ in range(2):
        assert (
            drop_tables(warehouse, ["dim_store", "absent"], namespace)
            == previous_locations
        )
    assert "dim_store" not in warehouse
    assert spark.read.parquet(*previous_locations).count() == 2
    drop_tables(warehouse, ["fact_order"], namespace)
    assert (
        spark.sql(f"SHOW TABLES IN {namespace}").filter("NOT isTemporary").count() == 1
    )


def test_cleanup_preserves_staged_files_of_interrupted_load(shop, store):
    with inject_failure(store, "stage", after=True), pytest.raises(InjectedFailure):
        load_tables(shop, store, ["dim_store"])
    with pytest.raises(StarmartError):
        free_replaced_versions(store)
    assert store.unused_folders()
