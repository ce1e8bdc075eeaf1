"""Apply order changes exactly once, even if they arrive late, duplicated or out of order.

Each change contains the full order row, and the highest change_id takes precedence. It is therefore
enough to track each order's last applied change, including deletes, and ignore anything older.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starmart.maintenance.ledger import Ledger, ledger_name
from starmart.model.operational import STORE_ORDERS
from starmart.model.spec import BOOLEAN, ID, Field, TableSpec
from starmart.operators.changes import latest_per_key, filter_newer
from starmart.operators.pruning import prune_by_key_ranges
from starmart.runtime import materialize, run_concurrently
from starmart.storage.store import TableStore, TableVersion
from starmart.warehouse.facts import order_lines

# An order that has never changed has a null change_id.
ORDER_STATES = TableSpec(
    "order_states",
    (
        *STORE_ORDERS.fields,
        Field("change_id", ID),
        Field("is_deleted", BOOLEAN, required=True, default=False),
    ),
    key=("order_id",),
)


def get_latest_states(changes: DataFrame) -> DataFrame:
    """Return the latest state of each changed order. Supports batch and streaming DataFrames."""
    return latest_per_key(
        changes.select(*ORDER_STATES.columns), ["order_id"], ["change_id"]
    )


def drop_deleted(states: DataFrame) -> DataFrame:
    """Filter out deleted orders and select only the order columns."""
    return states.filter(~col("is_deleted")).select(*STORE_ORDERS.columns)


def get_current_orders(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the orders after applying the inserts, updates and deletes in ``changes``."""
    return apply_order_states(orders, get_latest_states(changes))


def apply_order_states(orders: DataFrame, states: DataFrame) -> DataFrame:
    """Merge ``states`` (one row per order) into ``orders``, with ``states`` taking precedence."""
    return orders.join(states, "order_id", "left_anti").unionByName(
        drop_deleted(states)
    )


def get_order_items(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Return the line items for a batch of orders, pruning the scan by order_id range."""
    pruned_items = prune_by_key_ranges(order_items, orders, "order_id")
    return order_lines(orders.select("order_id"), pruned_items, "left_semi")


def get_changed_lines(
    orders: DataFrame, states: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Join ``orders`` to their line items. Every order must be in the batch's ``states``."""
    return order_lines(orders, prune_by_key_ranges(order_items, states, "order_id"))


def init_order_replica(store: TableStore, orders: DataFrame) -> None:
    """Store the orders as the initial snapshot for :func:`merge_into_order_replica`."""
    store.commit(store.stage(ORDER_STATES, orders))


def merge_into_order_replica(store: TableStore, changes: DataFrame) -> None:
    """Atomically apply one batch of inserts, updates and deletes to the order replica."""
    replica = store.read(ORDER_STATES.name)
    states = filter_newer(
        get_latest_states(changes), replica, ORDER_STATES.key, ["change_id"]
    )
    store.commit(store.stage_patch(ORDER_STATES, states, ORDER_STATES.key))


def read_order_replica(store: TableStore) -> DataFrame:
    return drop_deleted(store.read(ORDER_STATES.name))


def get_order_ledger(store: TableStore, table: str) -> Ledger:
    """Return the ledger of order states applied to ``table`` since its last full load."""
    return Ledger(store, ledger_name(table), ORDER_STATES.key, ["change_id"])


def stage_changes(
    store: TableStore,
    table: str,
    changes: DataFrame,
    stage_fn: Callable[[DataFrame], TableVersion],
) -> list[TableVersion]:
    """Stage the next versions of an order-derived table and its ledger.

    ``stage_fn`` receives the order states not yet applied to the table and stages the update. Once
    both versions are committed together, replaying the batch is a no-op.
    """
    ledger = get_order_ledger(store, table)
    states = materialize(ledger.unseen(changes.select(*ORDER_STATES.columns)))
    return run_concurrently(
        store.spark, [partial(stage_fn, states), partial(ledger.stage, states)]
    )
