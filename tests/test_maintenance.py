"""Test that incremental results are unaffected by batching, ordering, replays or interruptions."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starmart.defaults import FEED_END_DATE
from starmart.definitions import load_definition
from starmart.functions.money import Discount
from starmart.maintenance import (
    customers,
    facts,
    orders,
    shipment_summary,
    snapshot,
    stock,
)
from starmart.maintenance.calendar import extend_calendar
from starmart.maintenance.drift import detect_warehouse_drift
from starmart.maintenance.lake_orders import (
    PENDING_LINES_TABLE,
    consolidate_lake_orders,
)
from starmart.model.operational import LAKE_LINES, ORDER_CHANGES, STOCK_COUNTS
from starmart.model.star import FACT_ORDER, FACTS, STAR_SCHEMA
from starmart.plans.controls import fact_totals
from starmart.plans.load import load_tables
from starmart.plans.update import update_warehouse
from starmart.warehouse.queries import create_store_with_table
from starmart.warehouse.star_view import StarSettings
from tests import samples
from tests.samples import SHOP_DATE, make_order_change, override_order
from tests.support import (
    InjectedFailure,
    assert_matches_sql,
    inject_failure,
    make_dataframe,
    rows,
)


@pytest.fixture(scope="module")
def batches(spark) -> list[DataFrame]:
    """Return the out-of-order change feed as two batches, followed by a replay of the first."""
    feed = samples.awkward(seed=1)["order_changes"]
    first_df, second_df = (
        make_dataframe(spark, ORDER_CHANGES, part) for part in (feed[:100], feed[100:])
    )
    return [first_df, second_df, first_df]


def test_order_replica_merge_is_independent_of_batching(awkward, store, batches):
    orders.init_order_replica(store, awkward.read("store_orders"))
    for batch in batches:
        orders.merge_into_order_replica(store, batch)
    assert_matches_sql(
        orders.read_order_replica(store),
        load_definition("orders_merge"),
        awkward.folder,
    )


def test_fact_order_update_is_independent_of_batching(spark, awkward, batches):
    store = create_store_with_table(spark, awkward.folder, "fact_order")
    items_df = awkward.read("order_items")
    initial_locations = store.locations("fact_order")
    for batch in batches:
        store.commit(*facts.stage_fact_update(store, FACT_ORDER, items_df, batch))
    expected_sql = load_definition("fact_order_incremental")
    assert_matches_sql(store.read("fact_order"), expected_sql, awkward.folder)
    assert store.locations("fact_order")[: len(initial_locations)] == initial_locations


def test_snapshot_merge_is_independent_of_batching(spark, awkward, batches):
    store = create_store_with_table(spark, awkward.folder, "fact_order_snapshot")
    shipped_df = awkward.read("store_orders").filter("shipped_date IS NOT NULL")
    tables = [shipped_df, awkward.read("order_items")]
    for batch, as_of in zip(
        batches, [date(2021, 7, 1), date(2021, 7, 9), FEED_END_DATE]
    ):
        store.commit(*snapshot.stage_snapshot_merge(store, *tables, batch, as_of))
    expected_sql = load_definition("order_snapshot_merge")
    assert_matches_sql(store.read("fact_order_snapshot"), expected_sql, awkward.folder)


def test_shipment_summary_applies_changes_exactly_once_despite_failures(
    awkward, store, batches
):
    tables = [awkward.read("store_orders"), awkward.read("order_items")]
    shipment_summary.load_shipment_summary(store, *tables)
    with inject_failure(store, "commit"), pytest.raises(InjectedFailure):
        shipment_summary.adjust_shipment_summary(store, *tables, batches[1])
    for batch in batches:
        shipment_summary.adjust_shipment_summary(store, *tables, batch)
    expected_sql = load_definition("shipment_summary_incremental")
    assert_matches_sql(store.read("shipment_summary"), expected_sql, awkward.folder)


def test_full_load_resets_applied_change_tracking(spark, shop, warehouse):
    deletes_df = make_dataframe(
        spark, ORDER_CHANGES, [make_order_change(1, 100, is_deleted=True)]
    )
    items_df = shop.read("order_items")
    warehouse.commit(
        *facts.stage_fact_update(warehouse, FACT_ORDER, items_df, deletes_df)
    )
    load_tables(shop, warehouse, ["fact_order"])
    assert warehouse.read("fact_order").count() == 10
    warehouse.commit(
        *facts.stage_fact_update(warehouse, FACT_ORDER, items_df, deletes_df)
    )
    assert warehouse.read("fact_order").count() == 8


def test_update_reuses_discount_mode_from_load(shop, shop_with, warehouse):
    load_tables(shop, warehouse, ["fact_order"], StarSettings(discount=Discount.RATE))
    rows_before = {
        name: rows(warehouse.read(name)) for name in ("fact_order", "fact_shipment")
    }
    update_warehouse(shop_with(order_changes=[make_order_change(1, 106)]), warehouse)
    assert {name: rows(warehouse.read(name)) for name in rows_before} == rows_before


def test_snapshot_refresh_updates_only_newly_shipped_orders(shop, shop_with, warehouse):
    assert snapshot.refresh_snapshot(warehouse, shop.read("store_orders")) == 0

    updated_source = shop_with(
        store_orders=override_order(103, order_status=4, shipped_date="2017-04-12")
    )
    for _ in range(2):
        snapshot.refresh_snapshot(
            warehouse, updated_source.read("store_orders"), date(2017, 4, 15)
        )
    milestone_columns = ["order_id", "shipment_date_id", "order_status", "days_pending"]
    assert rows(warehouse.read("fact_order_snapshot").select(*milestone_columns)) == [
        (103, 20170412, 4, 15),
        (103, 20170412, 4, 15),
        (104, None, 2, 2),
        (105, None, 3, 40),
    ]


def test_nightly_update_is_atomic(shop_with, warehouse):
    feed = [
        make_order_change(2, 103, shipped_date="2017-04-11"),
        make_order_change(1, 101, is_deleted=True),
    ]
    updated_orders = override_order(103, shipped_date="2017-04-11")
    source = shop_with(order_changes=feed, store_orders=updated_orders)
    as_of = date(2017, 4, 11)
    versions_before = list(map(warehouse.version, STAR_SCHEMA))
    with inject_failure(warehouse, "stage_partitions"), pytest.raises(InjectedFailure):
        update_warehouse(source, warehouse, as_of)
    assert list(map(warehouse.version, STAR_SCHEMA)) == versions_before

    for _ in range(2):
        update_warehouse(source, warehouse, as_of)
    counts = dict(rows(fact_totals(warehouse).select("table_name", "row_count")))
    assert [counts[name] for name in FACTS] == [9, 7, 6, 4]


def test_stock_backfill_overwrites_only_requested_dates(spark, shop, store):
    def backfill(start_day: int, end_day: int, *counts: tuple) -> None:
        counts_df = make_dataframe(spark, STOCK_COUNTS, counts)
        date_range = SHOP_DATE.replace(day=start_day), SHOP_DATE.replace(day=end_day)
        store.commit(
            stock.stage_daily_stock(store, shop.read("stocks"), counts_df, *date_range)
        )

    backfill(10, 14)
    before_midnight = (2, "2017-04-11 23:59:59", "2017-04-20", 1, 10, 7)
    at_midnight = (1, "2017-04-13 00:00:00", "2017-04-20", 1, 10, None)
    backfill(12, 13, before_midnight, at_midnight)
    stock_df = store.read("fact_store_stock").filter("store_id = 1 AND product_id = 10")
    assert [quantity for *_, quantity in rows(stock_df)] == [5, 5, 7, None, 5]


def test_current_customer_history_rows_match_corrected_dimension(
    spark, shop, warehouse
):
    # Synthetic corrections: an address change, a duplicate, a stale late arrival, a second change.
    address_changes = [
        (2, 11, "02002"),
        (3, 12, "02002"),
        (1, 13, "09999"),
        (4, 14, ""),
    ]
    raw_lines = [
        (
            line_id,
            "customers",
            date(2017, 4, day),
            "till.txt",
            f"1|Eve|Ito||e@x.example||||{zip_code}",
        )
        for line_id, day, zip_code in address_changes
    ]
    lines_df = make_dataframe(spark, LAKE_LINES, raw_lines)
    history_df = customers.build_customer_history(shop.read("customers"), lines_df)
    versions_df = history_df.filter("customer_id = 1")
    assert rows(
        versions_df.select("version", "zip_code", "valid_from", "valid_to")
    ) == [
        (1, "01001", None, date(2017, 4, 11)),
        (2, "02002", date(2017, 4, 11), date(2017, 4, 14)),
        (3, "Unknown", date(2017, 4, 14), None),
    ]

    for _ in range(2):
        warehouse.commit(*customers.stage_customer_corrections(warehouse, lines_df))
    dimension_df = warehouse.read("dim_customer")
    assert rows(
        history_df.filter("valid_to IS NULL").select(*dimension_df.columns)
    ) == rows(dimension_df)


def make_pos_line(line_id: int, table: str, text: str) -> tuple:
    return line_id, table, SHOP_DATE, "till.txt", text


# Synthetic feeds in two batches. The second restores a deleted order and re-ships an order
# whose shipment was reverted.
FIRST_BATCH = {
    "order_changes": [
        make_order_change(1, 100, is_deleted=True),
        make_order_change(2, 102, shipped_date=None),
    ],
    "stock_counts": [
        (n, "2017-04-11 08:00:00", "2017-04-12", 1, 9 + n, 70) for n in (1, 2)
    ],
    "lake_lines": [make_pos_line(1, "customers", "1|Eve|Ito||e@x.example||||11111")],
}
SECOND_BATCH = {
    "order_changes": [
        make_order_change(3, 100),
        make_order_change(4, 102),
        make_order_change(5, 103, shipped_date="2017-04-11"),
    ],
    "stock_counts": [(3, "2017-04-11 09:00:00", "2017-04-12", 1, 10, 80)],
    "lake_lines": [make_pos_line(2, "customers", "1|Eve|Ito||e@x.example||||22222")],
}
BATCH_SCENARIOS = {
    "whole": [{name: FIRST_BATCH[name] + SECOND_BATCH[name] for name in SECOND_BATCH}],
    "split and replayed": [FIRST_BATCH, SECOND_BATCH, FIRST_BATCH],
    "reversed": [SECOND_BATCH, FIRST_BATCH],
}


@pytest.mark.parametrize("delivery", BATCH_SCENARIOS)
def test_nightly_update_is_independent_of_batching(shop_with, warehouse, delivery):
    for feeds in BATCH_SCENARIOS[delivery]:
        update_warehouse(shop_with(**feeds), warehouse, date(2017, 4, 12))
    snapshot_df = warehouse.read("fact_order_snapshot").select(
        "order_id", "shipment_date_id"
    )
    assert rows(snapshot_df) == [
        (103, 20170411),
        (103, 20170411),
        (104, None),
        (105, None),
    ]
    assert [
        warehouse.read(fact).count() for fact in ("fact_order", "fact_shipment")
    ] == [10, 8]
    stock_df = (
        warehouse.read("fact_store_stock").filter("date_id = 20170412").drop("date_id")
    )
    assert rows(stock_df) == [(1, 10, 80), (1, 11, 70), (2, 10, None)]
    assert (
        warehouse.read("dim_customer").filter("customer_id = 1").first().zip_code
        == "22222"
    )


@pytest.mark.parametrize("delivery", BATCH_SCENARIOS)
def test_stale_stock_count_never_overwrites_newer_count(spark, shop, store, delivery):
    store.save(stock.COUNTED_STOCKS, shop.read("stocks"))
    for feeds in BATCH_SCENARIOS[delivery]:
        stock.apply_counts(
            store, make_dataframe(spark, STOCK_COUNTS, feeds["stock_counts"])
        )
    stock_df = store.read(stock.COUNTED_STOCKS.name).drop(*stock.COUNT_VERSION_COLUMNS)
    assert rows(stock_df) == [
        (1, 10, 80, True),
        (1, 11, 70, True),
        (2, 10, None, False),
    ]


def test_append_new_orders_deduplicates_across_batches(spark, shop, store):
    tables = [
        shop.read("store_orders").filter("order_id > 101"),
        shop.read("order_items"),
    ]
    feeds = {
        "one": [make_order_change(1, 100)],
        "two": [make_order_change(2, 100), make_order_change(3, 101)],
    }
    for batch_id, feed in feeds.items():
        assert facts.append_new_orders(
            store, *tables, make_dataframe(spark, ORDER_CHANGES, feed), batch_id
        )
    assert rows(store.read("fact_order").groupBy("order_id").count()) == [
        (100, 2),
        (101, 1),
    ]


def test_drift_detection_reports_changed_and_missing_orders(shop, warehouse):
    tables = [shop.read("store_orders"), shop.read("order_items")]
    assert detect_warehouse_drift(warehouse, *tables).isEmpty()
    incomplete_df = warehouse.read("fact_order").filter("order_id <> 104")
    warehouse.save(
        FACT_ORDER,
        incomplete_df.withColumn("staff_id", expr("if(order_id = 101, 9, staff_id)")),
    )
    drift_rows = rows(detect_warehouse_drift(warehouse, *tables))
    assert drift_rows == [(101, "changed", "staff_id"), (104, "new", None)]


def test_pos_line_stays_pending_until_its_order_arrives(spark, shop, warehouse):
    # Synthetic POS lines: one precedes its order and one has an amount that overflows.
    # The late batch contains the missing order and a correction to its line.
    early_batch = [
        make_pos_line(1, "order_items", "200|1|10|1|5.00"),
        make_pos_line(2, "order_items", "101|1|10|2|99999999.99"),
    ]
    late_batch = [
        make_pos_line(3, "store_orders", "200|1|1|2017-04-10|2017-04-12||1|2"),
        make_pos_line(4, "order_items", "200|1|10|3|5.00"),
    ]
    tables = [shop.read("store_orders"), shop.read("order_items")]
    pending_ids = []
    for batch in (early_batch, late_batch, early_batch):
        consolidate_lake_orders(
            warehouse, *tables, make_dataframe(spark, LAKE_LINES, batch)
        )
        pending_ids.append(
            [
                order_id
                for (order_id,) in rows(
                    warehouse.read(PENDING_LINES_TABLE).select("order_id")
                )
            ]
        )
    assert pending_ids == [[101, 200], [101], [101]]
    fact_df = warehouse.read("fact_order").filter("order_id IN (101, 200)")
    assert rows(fact_df.select("order_id", "quantity")) == [(200, 3)]


def test_extend_calendar_appends_only_missing_dates(shop_with, warehouse):
    source = shop_with(store_orders=override_order(101, order_date="2015-12-30"))
    initial_locations = warehouse.locations("dim_date")
    tables = [source.read("store_orders"), source.read("order_items")]
    assert [
        extend_calendar(warehouse, *tables, date(2024, 3, 21)) for _ in range(2)
    ] == [5, 0]
    assert warehouse.read("dim_date").select("date_id").distinct().count() == 3005
    assert warehouse.locations("dim_date")[:1] == initial_locations
