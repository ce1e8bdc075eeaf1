"""Reporting hierarchy checks and successor assignment for inactive staff."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull, when

from starmart.model.operational import STAFFS, STORE_ORDERS
from starmart.operators import hierarchy
from starmart.operators.changes import replace_ids
from starmart.runtime import materialize
from starmart.storage.store import TableStore
from starmart.warehouse.dimensions import build_staff_edges


def find_broken_manager_chains(staff_df: DataFrame) -> DataFrame:
    """Return the staff whose manager chain never reaches a root of the hierarchy.

    ``problem`` is ``in_loop``, ``under_loop`` or ``missing_manager``. ``cause_id`` is the lowest id
    in the cycle or the missing manager's id, so rows with the same root cause share a value.
    """
    ending = col("ending")
    return (
        hierarchy.resolve_roots(build_staff_edges(staff_df))
        .filter(ending != hierarchy.ROOT)
        .select(
            col("node").alias("staff_id"),
            when(ending == hierarchy.MISSING_PARENT, "missing_manager")
            .otherwise(ending)
            .alias("problem"),
            col("end").alias("cause_id"),
        )
    )


def find_successors(staff_df: DataFrame) -> DataFrame:
    """Return each inactive employee's nearest active manager and the distance as ``steps_up``.

    Both are null if the chain ends, breaks or cycles before reaching an active manager.
    """
    is_inactive = col("active") == 0
    # With only inactive staff in the graph, each chain stops at the first id outside that set.
    chain_ends_df = hierarchy.resolve_roots(
        build_staff_edges(staff_df.filter(is_inactive))
    )
    active_df = staff_df.filter(~is_inactive).select(
        col("staff_id").alias("successor_id")
    )
    return chain_ends_df.join(
        active_df, col("end") == col("successor_id"), "left"
    ).select(
        col("node").alias("staff_id"),
        "successor_id",
        when(isnotnull("successor_id"), col("steps")).cast("int").alias("steps_up"),
    )


def plan_handover(staff_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Return :func:`find_successors` with counts of the orders and active reports to reassign."""
    order_counts_df = orders_df.groupBy("staff_id").agg(count("*").alias("order_count"))
    report_counts_df = staff_df.groupBy(col("manager_id").alias("staff_id")).agg(
        count_if(col("active") != 0).alias("active_reports")
    )
    return (
        find_successors(staff_df)
        .join(order_counts_df, "staff_id", "left")
        .join(report_counts_df, "staff_id", "left")
        .fillna(0, ["order_count", "active_reports"])
    )


def offboard(staff_df: DataFrame, orders_df: DataFrame, target: TableStore) -> None:
    """Drop inactive staff, reassign their orders and reports to successors, and write both tables.

    Inactive staff without a successor are retained to preserve referential integrity.
    """
    successors_df = materialize(
        find_successors(staff_df).select("staff_id", "successor_id").dropna()
    )
    mapping_df = successors_df.toDF("old_id", "new_id")
    remaining_staff_df = staff_df.join(successors_df, "staff_id", "left_anti")
    tables = {
        STAFFS: replace_ids(remaining_staff_df, "manager_id", mapping_df),
        STORE_ORDERS: replace_ids(orders_df, "staff_id", mapping_df),
    }
    target.commit(*target.stage_all(tables))
