"""Nightly incremental load: apply the change feeds to the whole warehouse atomically."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from starmart.maintenance.customers import stage_customer_corrections
from starmart.maintenance.facts import stage_fact_update
from starmart.maintenance.orders import (
    get_latest_states,
    get_order_items,
    get_order_ledger,
)
from starmart.maintenance.snapshot import stage_snapshot_merge
from starmart.maintenance.stock import stage_counted_day
from starmart.model.star import (
    FACT_ORDER,
    FACT_ORDER_SNAPSHOT,
    FACT_SHIPMENT,
    ORDER_FACTS,
)
from starmart.operators.frames import union_all
from starmart.operators.pruning import prune_by_key_ranges
from starmart.runtime import materialize, run_concurrently
from starmart.sources import Source
from starmart.storage.store import TableStore


def update_warehouse(
    source: Source, target: TableStore, as_of: date | None = None
) -> None:
    """Incrementally update the order facts and customers, and add the stock snapshot for ``as_of``.

    ``source`` provides the order lines, the baseline stocks and any subset of the three feeds.
    Already applied and stale records are skipped, so batching, ordering and replays do not affect
    the result. All facts use a single read of the changes and their lines and are published in one
    commit, so reports never see an order as shipped in one fact table and open in another.
    """
    as_of = as_of or date.today()
    latest_states = materialize(get_latest_states(source.read("order_changes")))
    unapplied = union_all(
        get_order_ledger(target, fact).unseen(latest_states) for fact in ORDER_FACTS
    )
    changes = materialize(unapplied.distinct())
    items = materialize(get_order_items(changes, source.read("order_items")))
    stocks, stock_counts = map(source.read, ["stocks", "stock_counts"])
    steps = [
        partial(stage_fact_update, target, FACT_ORDER, items, changes),
        partial(stage_fact_update, target, FACT_SHIPMENT, items, changes),
        partial(
            stage_snapshot_merge,
            target,
            _never_open(target, changes),
            items,
            changes,
            as_of,
        ),
        partial(stage_counted_day, target, stocks, stock_counts, as_of),
        partial(stage_customer_corrections, target, source.read("lake_lines")),
    ]
    target.commit(
        *[
            version
            for staged in run_concurrently(target.spark, steps)
            for version in staged
        ]
    )


def _never_open(warehouse: TableStore, changes: DataFrame) -> DataFrame:
    """Return shipped order IDs in the changed key ranges that never appeared in the snapshot."""
    shipped_ids, snapshot_ids = (
        prune_by_key_ranges(warehouse.read(fact.name), changes, "order_id")
        .select("order_id")
        .distinct()
        for fact in (FACT_SHIPMENT, FACT_ORDER_SNAPSHOT)
    )
    return shipped_ids.join(snapshot_ids, "order_id", "left_anti")
