"""Summary table of shipments per store and month, maintained incrementally from deltas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from starmart.functions.dates import month_start
from starmart.functions.money import TOTAL, line_amount, total
from starmart.maintenance.ledger import ledger_name
from starmart.maintenance.orders import (
    get_changed_lines,
    drop_deleted,
    apply_order_states,
    stage_changes,
)
from starmart.model.spec import COUNT, DATE, ID, Field, TableSpec
from starmart.operators.frames import union_all
from starmart.runtime import materialize
from starmart.storage.statements import stage_increments
from starmart.storage.store import TableStore, TableVersion
from starmart.warehouse.facts import split_lines_by_order

SHIPMENT_SUMMARY = TableSpec(
    "shipment_summary",
    (
        Field("store_id", ID, required=True),
        Field("ship_month", DATE, required=True),
        Field("order_count", COUNT, required=True),
        Field("units", COUNT, required=True),
        Field("amount", TOTAL, required=True),
    ),
    key=("store_id", "ship_month"),
)


def load_shipment_summary(
    store: TableStore, orders: DataFrame, order_items: DataFrame
) -> None:
    """Build the summary from all orders, overwriting any existing version."""
    splits = split_lines_by_order(orders, order_items)
    summary = _aggregate_deltas(*[lines.withColumn("sign", lit(1)) for lines in splits])
    store.commit(
        store.stage(SHIPMENT_SUMMARY, summary),
        drop=[ledger_name(SHIPMENT_SUMMARY.name)],
    )


def adjust_shipment_summary(
    store: TableStore,
    base_orders: DataFrame,
    order_items: DataFrame,
    changes: DataFrame,
) -> None:
    """Retract each changed order's previous contribution to the summary and add its current one.

    ``base_orders`` is the source state from which the summary was built. Rows whose order count
    drops to zero are deleted.
    """
    table_name = SHIPMENT_SUMMARY.name

    def stage_deltas(states: DataFrame) -> TableVersion:
        def filter_changed_orders(df: DataFrame) -> DataFrame:
            return df.join(states, "order_id", "left_semi")

        previous_states = filter_changed_orders(base_orders)
        if ledger_name(table_name) in store:
            previous_states = apply_order_states(
                previous_states,
                filter_changed_orders(store.read(ledger_name(table_name))),
            )
        signed_orders = previous_states.withColumn("sign", lit(-1)).unionByName(
            drop_deleted(states).withColumn("sign", lit(1))
        )
        # Materialize so Spark knows the changed orders are few and avoids shuffling all lines.
        lines = get_changed_lines(materialize(signed_orders), states, order_items)
        deltas = materialize(_aggregate_deltas(lines))
        return stage_increments(
            store, SHIPMENT_SUMMARY, deltas, keep=col("order_count") > 0
        )

    store.commit(*stage_changes(store, table_name, changes, stage_deltas))


def _aggregate_deltas(*signed_lines: DataFrame) -> DataFrame:
    """Aggregate signed lines into deltas per store and month. Inputs must not share any order."""
    sign = col("sign")
    order_totals = union_all(
        df.filter(isnotnull("shipped_date"))
        .groupBy("order_id", "sign", "store_id", "shipped_date")
        .agg(F.sum("quantity").alias("units"), F.sum(line_amount()).alias("amount"))
        for df in signed_lines
    )
    return order_totals.groupBy(
        "store_id", month_start("shipped_date").alias("ship_month")
    ).agg(
        F.sum(sign).alias("order_count"),
        F.sum(sign * col("units")).alias("units"),
        total(sign * col("amount")).alias("amount"),
    )
