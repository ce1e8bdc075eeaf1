"""Tests for job scan volume and data skew, measured from Spark task metrics."""

from __future__ import annotations

import re
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from starmart.maintenance.facts import stage_fact_update
from starmart.model.operational import ORDER_ITEMS
from starmart.model.star import FACT_ORDER
from starmart.plans.update import update_warehouse
from starmart.registry import named_queries
from starmart.reports.live import LiveWarehouse
from starmart.sources.files import FileSource
from starmart.streaming.jobs import start_stream
from starmart.streaming.sink import StoreSink
from tests.samples import SHOP_TABLES, SHOP_DATE, make_order_change
from tests.support import (
    make_arrow_table,
    executed_plan,
    physical_plan,
    settings,
    collect_task_input_counts,
    write_extract,
)

QUERIES = named_queries()
FILES, LINES_PER_FILE = 40, 5000

# Simulate Spark defaults on tables too large to broadcast or coalesce into a few partitions.
DEFAULT_CLUSTER_CONF = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "0",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module")
def long_history(spark, tmp_path_factory) -> FileSource:
    """Write order lines across many files, plus a change feed for an early order and the latest."""
    data_dir = tmp_path_factory.mktemp("history")
    max_id = FILES * LINES_PER_FILE - 1
    changes = [
        make_order_change(1, 100),
        (*make_order_change(2, 101)[:4], max_id, *make_order_change(2, 101)[5:]),
    ]
    write_extract(data_dir, SHOP_TABLES | {"order_changes": changes})
    (items_path := data_dir / "order_items.parquet").unlink()
    items_path.mkdir()
    for start in range(0, max_id, LINES_PER_FILE):
        items = [
            (order_id, 1, 10, 1, "1.00", "0.00")
            for order_id in range(start, start + LINES_PER_FILE)
        ]
        pq.write_table(
            make_arrow_table(ORDER_ITEMS.schema, items), items_path / f"{start}.parquet"
        )
    return FileSource(spark, str(data_dir))


@pytest.mark.parametrize("job", ["fact", "stream", "live", "nightly"])
def test_incremental_update_scans_only_affected_files_once(
    long_history, warehouse, job
):
    source, sink = long_history, StoreSink(warehouse)
    items = source.read("order_items")
    changes = source.read("order_changes")
    jobs = {
        "fact": lambda: stage_fact_update(warehouse, FACT_ORDER, items, changes),
        "stream": lambda: start_stream(
            "fact_shipment", source, sink
        ).awaitTermination(),
        "live": lambda: LiveWarehouse(warehouse, source, SHOP_DATE, changes=changes),
        "nightly": lambda: update_warehouse(source, warehouse, SHOP_DATE),
    }
    rows_read = sum(
        count
        for stage in collect_task_input_counts(source.spark, jobs[job])
        for count, _ in stage
    )
    assert 2 * LINES_PER_FILE <= rows_read < 3 * LINES_PER_FILE


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory) -> str:
    """Skew a third of the rows to one product, customer, store, seller, manager and phone number."""
    num_rows = 3000
    dates = [[date(2020, 1, 6) - timedelta(days=n)] * 3 for n in range(num_rows)]

    def skew_key(index: int, offset: int = 0) -> int:
        return index % num_rows if (index + offset) % 3 else 0

    tables = {
        "brands": [(n, "Brand") for n in range(num_rows)],
        "categories": [(n, "Category") for n in range(num_rows)],
        "products": [(n, "Bike", n, n, 2020, "1.00") for n in range(num_rows)],
        "customers": [
            (n, "A", "B", f"555{skew_key(n):07}", f"{n}@x.example", *[None] * 4)
            for n in range(num_rows)
        ],
        "staffs": [
            (n, "A", "B", f"{n}@x.example", None, 1, 1, skew_key(n) // 3 * 3)
            for n in range(num_rows)
        ],
        "store_orders": [
            (n, skew_key(n), 4, *dates[n], skew_key(n, 1), skew_key(n, 2))
            for n in range(num_rows)
        ],
        "order_items": [
            (n // 3, n % 3, skew_key(n), 1, "1.00", "0.00") for n in range(3 * num_rows)
        ],
    }
    return write_extract(tmp_path_factory.mktemp("skewed"), SHOP_TABLES | tables)


@pytest.mark.parametrize(
    "name",
    [
        "fact_order_quarantine",
        "product_recommendations",
        "staff_hierarchy",
        "check_staff_chains",
        "demand_forecast",
        "join_inner",
    ],
)
def test_hot_key_is_distributed_across_tasks(spark, skewed_dir, name):
    with settings(spark, DEFAULT_CLUSTER_CONF):
        stages = collect_task_input_counts(
            spark, lambda: QUERIES[name](spark, skewed_dir).collect()
        )
    shuffle_read_counts = [[count for _, count in stage] for stage in stages]
    assert (
        max(
            max(stage) / sum(stage)
            for stage in shuffle_read_counts
            if sum(stage) > 2500
        )
        < 0.25
    )


@pytest.mark.parametrize(
    "name",
    ["check_warehouse_references", "check_fact_constraints", "join_fact_to_fact"],
)
def test_order_facts_share_one_order_items_scan(spark, shop_dir, name):
    plan = executed_plan(QUERIES[name](spark, shop_dir))
    assert (
        len(re.findall(r"FileScan parquet \[order_id#\d+L,(?:item_id|quantity)", plan))
        == 1
    )


def test_stock_valuation_explodes_by_month_not_day(spark, shop_dir):
    plan = physical_plan(QUERIES["stock_valuation"](spark, shop_dir))
    (explode_args,) = re.findall(r"Arguments: explode.*", plan)
    assert "months_between" in explode_args


def test_team_sales_pushes_down_quarter_filter(spark, shop_dir):
    plan = physical_plan(QUERIES["report_team_sales"](spark, shop_dir))
    assert "LessThanOrEqual(order_date,2017-03-31)" in plan
