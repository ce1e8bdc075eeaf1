"""Test that per-order and per-key processing bounds task size and avoids shuffling wide rows."""

from __future__ import annotations

from pathlib import Path

import pytest
from starmart.definitions import load_definition
from starmart.model.operational import ORDER_ITEMS, STORE_ORDERS
from starmart.model.spec import conform
from starmart.operators import grouping
from starmart.plans.load import load_tables
from starmart.registry import named_queries
from starmart.sources.files import FileSource
from tests.samples import SHOP_TABLES
from tests.support import (
    assert_matches_sql,
    rows,
    settings,
    collect_task_input_counts,
    write_extract,
)

QUERIES = named_queries()
ORDERS, LINES = 200_000, 600_000

# Simulate a cluster with tables too large to broadcast and too few shuffle partitions.
SINGLE_PARTITION_NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "1",
}


@pytest.fixture(scope="module")
def large_dir(spark, tmp_path_factory) -> str:
    """Write a year of orders, each with three equal-value lines and shipped after three days."""
    data_dir = write_extract(
        tmp_path_factory.mktemp("large"), SHOP_TABLES | {"order_changes": []}
    )
    date_expr = "DATE'2016-01-01' + int(id % 360)"
    order_exprs = [
        "id",
        "1",
        "4",
        date_expr,
        f"{date_expr} + 5",
        f"{date_expr} + 3",
        "1",
        "1",
    ]
    line_exprs = ["id div 3", "id % 3", "10", "1", "1.00", "0.00"]
    for spec, num_rows, exprs in [
        (STORE_ORDERS, ORDERS, order_exprs),
        (ORDER_ITEMS, LINES, line_exprs),
    ]:
        (path := Path(data_dir, f"{spec.name}.parquet")).unlink()
        df = (
            spark.range(num_rows, numPartitions=4)
            .selectExpr(*exprs)
            .toDF(*spec.columns)
        )
        conform(df, spec).write.parquet(str(path))
    return data_dir


def collect_shuffle_read_counts(spark, action) -> list[int]:
    """Run ``action`` and return the number of shuffle records read by each task."""
    with settings(spark, SINGLE_PARTITION_NO_BROADCAST_CONF):
        return [
            count
            for stage in collect_task_input_counts(spark, action)
            for _, count in stage
        ]


@pytest.fixture
def check_with_a_long_order(spark, shop_with, monkeypatch):
    """Return a function that checks a query against its reference SQL on skewed data.

    One order's line count and one line's duplicate count both exceed ``ROWS_PER_TASK``.
    """
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 20)
    skewed_lines = [
        (100, 1000 * n, 10 + n % 3, 1, "1.00", "0.00") for n in range(1, 40)
    ]
    data_dir = shop_with(
        order_items=SHOP_TABLES["order_items"] + skewed_lines + skewed_lines[:1] * 30
    ).folder
    return lambda name: assert_matches_sql(
        QUERIES[name](spark, data_dir), load_definition(name), data_dir
    )


def test_split_by_key_skew_isolates_only_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 20)
    df = spark.range(300).selectExpr(
        "CASE WHEN id < 200 THEN id WHEN id < 250 THEN 7 END AS k"
    )
    colocated_df, skewed_df = grouping.split_by_key_skew(df, ["k"])
    assert colocated_df.rdd.getNumPartitions() == 15
    assert rows(skewed_df.distinct()) == [(None,), (7,)]
    assert rows(colocated_df.union(skewed_df)) == rows(df)


def test_fact_constraint_check_reuses_join_partitioning(spark, large_dir):
    counts = collect_shuffle_read_counts(
        spark, lambda: QUERIES["check_fact_constraints"](spark, large_dir).collect()
    )
    assert max(counts) < LINES / 2
    assert sum(counts) < 1.05 * (LINES + ORDERS)


def test_fact_constraint_check_finds_duplicate_lines_in_skewed_order(
    check_with_a_long_order,
):
    check_with_a_long_order("check_fact_constraints")


def test_transaction_facts_share_one_shuffle_and_limit_file_count(
    spark, large_dir, store
):
    source = FileSource(spark, large_dir)
    file_limits = {"fact_order": 1, "fact_shipment": 2}

    def load() -> None:
        with settings(spark, {"spark.sql.shuffle.partitions": "8"}):
            load_tables(source, store, list(file_limits))

    assert sum(collect_shuffle_read_counts(spark, load)) == ORDERS + 2 * LINES
    for name, files_per_month in file_limits.items():
        assert store.read(name).count() == LINES
        assert len(store.locations(name)) == 12
        assert len(store.read(name).inputFiles()) <= 12 * files_per_month


def test_shipment_summary_has_bounded_task_size(spark, large_dir):
    summarize = QUERIES["shipment_summary_incremental"]
    assert (
        max(collect_shuffle_read_counts(spark, lambda: summarize(spark, large_dir)))
        < LINES / 2
    )


def test_skewed_order_counts_as_one_shipment(check_with_a_long_order):
    check_with_a_long_order("shipment_summary_incremental")


def test_uniqueness_check_has_bounded_task_size(spark, large_dir):
    counts = collect_shuffle_read_counts(
        spark, lambda: QUERIES["check_unique"](spark, large_dir).collect()
    )
    assert max(counts) < LINES / 2


def test_uniqueness_check_counts_all_duplicates_of_hot_key(check_with_a_long_order):
    check_with_a_long_order("check_unique")
