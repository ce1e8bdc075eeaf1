"""Incremental loads of the order and shipment facts."""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame

from starmart.functions.money import Discount
from starmart.maintenance.orders import (
    get_changed_lines,
    get_latest_states,
    drop_deleted,
    stage_changes,
)
from starmart.model.spec import TableSpec
from starmart.model.star import FACT_ORDER, FACT_SHIPMENT, ORDER_FACTS
from starmart.operators.pruning import prune_by_key_ranges
from starmart.runtime import materialize
from starmart.storage.statements import append_once, was_appended
from starmart.storage.store import TableStore, TableVersion
from starmart.warehouse.facts import fact_order, fact_shipment, fill_unknown_customer
from starmart.warehouse.star_view import StarSettings

_BUILDERS: dict[TableSpec, Callable[[DataFrame, Discount], DataFrame]] = {
    FACT_ORDER: fact_order,
    FACT_SHIPMENT: fact_shipment,
}


def build_derivation_properties(
    tables: Collection[str], settings: StarSettings
) -> dict[str, str | bool]:
    """Build the properties committed with ``tables`` so incremental loads reuse the same settings."""
    properties = {}
    for name in ORDER_FACTS.keys() & tables:
        properties[f"discount/{name}"] = settings.discount.value
        properties[f"unknown_customer/{name}"] = settings.unknown_customer
    return properties


def get_discount_mode(store: TableStore, fact: TableSpec = FACT_ORDER) -> Discount:
    return Discount(store.mark(f"discount/{fact.name}", Discount.PER_UNIT.value))


def has_unknown_customer(store: TableStore, fact: TableSpec = FACT_ORDER) -> bool:
    return store.mark(f"unknown_customer/{fact.name}", False)


def build_fact_rows(store: TableStore, fact: TableSpec, lines: DataFrame) -> DataFrame:
    """Build order or shipment fact rows from ``lines`` using the settings of the last full load."""
    lines = fill_unknown_customer(lines) if has_unknown_customer(store, fact) else lines
    return _BUILDERS[fact](lines, get_discount_mode(store, fact))


def append_new_orders(
    store: TableStore,
    loaded_orders: DataFrame,
    order_items: DataFrame,
    changes: DataFrame,
    batch_id: str,
) -> bool:
    """Append the lines of orders that are in ``changes`` but not in ``loaded_orders``.

    Orders already in the fact table are skipped, regardless of which batch added them. Returns
    False and appends nothing if ``batch_id`` has already been processed.
    """
    if was_appended(store, FACT_ORDER, batch_id):
        return False
    new_orders = materialize(
        get_latest_states(changes).join(loaded_orders, "order_id", "left_anti")
    )
    if FACT_ORDER.name in store:
        existing_ids = prune_by_key_ranges(
            store.read(FACT_ORDER.name), new_orders, "order_id"
        ).select("order_id")
        new_orders = materialize(
            new_orders.join(existing_ids.distinct(), "order_id", "left_anti")
        )
    return append_once(
        store,
        FACT_ORDER,
        _derive_changed_rows(store, FACT_ORDER, order_items, new_orders),
        batch_id,
    )


def stage_fact_update(
    store: TableStore, fact: TableSpec, order_items: DataFrame, changes: DataFrame
) -> list[TableVersion]:
    """Stage a fact table update that matches a full load but recomputes only the changed orders."""
    stage_fn = partial(stage_changed_orders, store, fact, order_items)
    return stage_changes(store, fact.name, changes, stage_fn)


def stage_changed_orders(
    store: TableStore, fact: TableSpec, order_items: DataFrame, states: DataFrame
) -> TableVersion:
    """Stage a patch that replaces all fact rows of the orders in ``states`` with recomputed rows."""
    rows = _derive_changed_rows(store, fact, order_items, states)
    return store.stage_patch(fact, rows, ["order_id"], replaced=states)


def _derive_changed_rows(
    store: TableStore, fact: TableSpec, items: DataFrame, states: DataFrame
) -> DataFrame:
    return build_fact_rows(
        store, fact, get_changed_lines(drop_deleted(states), states, items)
    )
