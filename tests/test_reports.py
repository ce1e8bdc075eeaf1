"""Tests comparing reports on a stored warehouse with hand-calculated sample shop results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from starmart.model.star import ORDER_FACTS
from starmart.recipes import queries as recipes
from starmart.reports import standard
from starmart.reports.batch import REPORTS, INPUT_TABLES, ReportSettings, run_reports
from starmart.reports.live import LiveWarehouse
from starmart.reports.order_summary import summarize_facts, summarize_source
from starmart.storage.store import TableStore
from starmart.warehouse.dimensions import staff_hierarchy
from starmart.warehouse.star_view import StarSettings, StarView
from tests.samples import SHOP_TABLES, SHOP_DATE, make_order_change, override_order
from tests.support import physical_plan, rows


def to_decimals(*amounts: str) -> tuple[Decimal, ...]:
    return tuple(map(Decimal, amounts))


EXPECTED_REPORT_ROWS = {
    "report_revenue_totals": [to_decimals("1149.91", "1147.77", "1149.91", "1147.77")],
    "report_revenue_totals_corrected": [
        to_decimals("999.92", "998.30", "649.95", "648.63")
    ],
    "report_order_counts": [(7, 4, 3)],
    "report_staff_performance": [
        (2, 2, -2.0),
        (3, 2, -4.2),
        (4, 1, None),
        (5, 2, None),
    ],
    "report_staff_performance_corrected": [
        (2, 2, 2.0),
        (3, 2, 3.0),
        (4, 1, None),
        (5, 2, None),
    ],
    "report_on_time_shipments": [(2,)],
    "report_on_time_shipments_corrected": [(3,)],
    "report_orders_by_year": [(2016, 1), (2017, 6)],
    "report_orders_by_quarter": [(2016, 4, 1), (2017, 1, 5), (2017, 2, 1)],
    "report_delayed_by_zip": [("01001", 2, 5), ("Unknown", 1, 2)],
    "report_team_sales": [
        ("Bo Park", Decimal("299.96")),
        ("Cy Diaz", Decimal("199.98")),
        ("Jannette Lee", Decimal("100.00")),
    ],
}


@pytest.fixture(scope="module")
def delivered(spark, loaded_shop_dir, tmp_path_factory) -> TableStore:
    output = TableStore(spark, str(tmp_path_factory.mktemp("reports")))
    run_reports(
        TableStore(spark, loaded_shop_dir),
        output,
        [*REPORTS],
        ReportSettings(SHOP_DATE),
    )
    return output


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_expected_rows(delivered, name):
    assert rows(delivered.read(name)) == EXPECTED_REPORT_ROWS[name]


def test_rerunning_a_report_overwrites_its_output(spark, warehouse, store):
    name = "report_delayed_by_zip"
    run_reports(warehouse, store, [name], ReportSettings(SHOP_DATE))
    totals = run_reports(warehouse, store, [name], ReportSettings(date(2017, 4, 11)))
    assert store.names() == [name]
    assert rows(totals) == [(name, 2, 4)]
    assert rows(spark.read.parquet(*store.locations(name))) == [
        ("01001", 2, 5),
        ("Unknown", 2, 2),
    ]


def test_team_sales_accepts_manager_and_quarter_parameters(warehouse, store):
    settings = ReportSettings(team=standard.TeamPeriod("Ada", 2017, 2))
    run_reports(warehouse, store, ["report_team_sales"], settings)
    assert rows(store.read("report_team_sales")) == [("Di Shah", Decimal("49.99"))]


def test_live_reports_merge_new_orders_and_shipments_with_history(
    shop_with, warehouse, store
):
    new_order = (108, 1, 1, "2017-04-11", "2017-04-13", None, 1, 2)
    source = shop_with(
        store_orders=[*override_order(103, shipped_date="2017-04-11")[3:], new_order],
        order_items=[*SHOP_TABLES["order_items"], (108, 1, 10, 1, "100.00", "0.00")],
    )
    live = LiveWarehouse(warehouse, source, since=SHOP_DATE)
    run_reports(live, store, ["report_order_counts", "report_orders_by_year"])
    assert rows(store.read("report_order_counts")) == [(8, 5, 3)]
    assert rows(store.read("report_orders_by_year")) == [(2016, 1), (2017, 7)]


def test_team_sales_excludes_manager_when_bridge_has_no_self_rows(shop, warehouse):
    bridge = staff_hierarchy(shop.read("staffs"), include_self=False)
    fact_order, dim_staff, dim_date = map(
        warehouse.read, ["fact_order", "dim_staff", "dim_date"]
    )
    sales = standard.team_sales(
        fact_order, bridge, dim_staff, dim_date, standard.TeamPeriod()
    )
    assert rows(sales) == EXPECTED_REPORT_ROWS["report_team_sales"][:2]


def test_orders_by_quarter_is_sorted_ascending(shop, warehouse):
    summary = summarize_source(shop.read("store_orders"), shop.read("order_items"))
    quarters = standard.orders_by_quarter(summary, warehouse.read("dim_date"))
    assert (
        list(map(tuple, quarters.collect()))
        == EXPECTED_REPORT_ROWS["report_orders_by_quarter"]
    )


def test_revenue_stays_exact_when_total_exceeds_line_precision(shop_with):
    price, units = Decimal("99999999.99"), 2**31 - 1
    source = shop_with(
        order_items=[(100, n, 10, units, str(price), "0.00") for n in range(3)]
    )
    summary = summarize_source(source.read("store_orders"), source.read("order_items"))
    assert standard.revenue_totals(summary).first()[0] == 9 * price * units


def test_report_prunes_unused_fact_tables_and_columns(warehouse):
    facts = map(warehouse.read, ["fact_order", "fact_shipment", "fact_order_snapshot"])
    years = standard.orders_by_year(summarize_facts(*facts), warehouse.read("dim_date"))
    plan = physical_plan(years)
    assert plan.count("ReadSchema") == 2
    assert "ReadSchema: struct<order_date_id:int,order_id:bigint>" in plan


def test_live_facts_match_full_load(shop_with, warehouse):
    orders = [
        order for order in override_order(100, store_id=2) if order[0] not in (101, 104)
    ]
    changes = [
        make_order_change(1, 100, store_id=2),
        make_order_change(2, 101, is_deleted=True),
    ]
    source = shop_with(store_orders=orders, order_changes=changes)
    settings = StarSettings(SHOP_DATE)
    live = LiveWarehouse(
        warehouse, source, date(2017, 4, 1), settings, source.read("order_changes")
    )
    for name in ORDER_FACTS:
        assert rows(live.read(name)) == rows(StarView(source, settings).read(name))


def test_orders_are_sorted_by_ship_date_with_nulls_last(spark, shop_dir):
    order_ids = [
        row.order_id for row in recipes.sort_ascending(spark, shop_dir).collect()
    ]
    assert order_ids == [100, 101, 102, 106, 103, 104, 105, 107]


def test_strings_are_cast_to_numbers_and_dates(spark, shop_dir):
    row = recipes.fn_cast(spark, shop_dir).filter("order_id = 101").first()
    assert (row.number_from_text, row.date_from_text) == (20170110, date(2017, 1, 1))
