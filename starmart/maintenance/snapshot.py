"""Maintenance of the accumulating snapshot of open orders."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit

from starmart.functions.dates import as_of_date, date_key, days_between, key_to_date
from starmart.maintenance.facts import has_unknown_customer
from starmart.maintenance.orders import (
    ORDER_STATES,
    get_changed_lines,
    drop_deleted,
    get_order_ledger,
)
from starmart.model.star import FACT_ORDER_SNAPSHOT
from starmart.runtime import materialize, run_concurrently
from starmart.storage.statements import update_from
from starmart.storage.store import TableStore, TableVersion
from starmart.warehouse.facts import build_snapshot_rows, fill_unknown_customer


def shipment_assignments(as_of: date | None = None) -> dict[str, Column]:
    """Return a shipped order's column updates. Age is measured to ``as_of``, not the ship date."""
    return {
        "shipment_date_id": date_key(col("shipped_date")),
        "order_status": col("order_status"),
        "days_pending": days_between("order_date", as_of_date(as_of)),
    }


def refresh_snapshot(
    store: TableStore, orders: DataFrame, as_of: date | None = None
) -> int:
    """Update the snapshot rows of shipped ``orders`` and return the number of rows updated.

    This is an update-only refresh: no rows are inserted or deleted, and open orders are not aged.
    """
    shipped = orders.filter(isnotnull("shipped_date"))
    return update_from(
        store,
        FACT_ORDER_SNAPSHOT.name,
        shipped,
        ["order_id"],
        shipment_assignments(as_of),
    )


def stage_snapshot_merge(
    store: TableStore,
    shipped_before: DataFrame,
    order_items: DataFrame,
    changes: DataFrame,
    as_of: date | None = None,
) -> list[TableVersion]:
    """Stage a merge of order changes into the snapshot.

    Inserts new and reopened orders, removes deleted ones, and advances ``days_pending`` for open
    orders while freezing it for shipped ones.

    ``shipped_before`` holds the orders that had already shipped at the initial load. These are
    excluded from the snapshot unless reopened. The ledger records this flag on an order's first
    change, so ``shipped_before`` only needs to be accurate for previously unchanged orders. Ageing
    updates every open row, so the snapshot, a small fraction of all lines, is fully rewritten.
    """
    ledger = get_order_ledger(store, FACT_ORDER_SNAPSHOT.name)
    shipped_flags = shipped_before.select(
        "order_id", lit(True).alias("shipped_at_load")
    )
    states = (
        ledger.unseen(changes.select(*ORDER_STATES.columns))
        .join(shipped_flags, "order_id", "left")
        .fillna(False, ["shipped_at_load"])
    )
    if ledger:
        ledger_flags = ledger.read().select(
            "order_id", col("shipped_at_load").alias("noted")
        )
        states = states.join(ledger_flags, "order_id", "left").select(
            *ORDER_STATES.columns,
            coalesce("noted", "shipped_at_load").alias("shipped_at_load"),
        )
    states = materialize(states)

    tracked_orders = drop_deleted(
        states.filter(isnull("shipped_date") | ~col("shipped_at_load"))
    )
    if has_unknown_customer(store, FACT_ORDER_SNAPSHOT):
        tracked_orders = fill_unknown_customer(tracked_orders)
    unchanged_rows = store.read(FACT_ORDER_SNAPSHOT.name).join(
        states, "order_id", "left_anti"
    )
    pending_until = coalesce(key_to_date(col("shipment_date_id")), as_of_date(as_of))
    aged_rows = unchanged_rows.withColumn(
        "days_pending", days_between(key_to_date(col("order_date_id")), pending_until)
    )
    merged_rows = aged_rows.unionByName(
        build_snapshot_rows(
            get_changed_lines(tracked_orders, states, order_items), as_of
        )
    )
    tasks = [
        partial(store.stage, FACT_ORDER_SNAPSHOT, merged_rows),
        partial(ledger.stage, states),
    ]
    return run_concurrently(store.spark, tasks)
