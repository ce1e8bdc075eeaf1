"""Merge point-of-sale (POS) orders and order lines into the order fact table.

A POS record overrides the operational row with the same key, and the latest POS record takes
precedence. An order line stays in a pending table while its order is missing or its amounts are
too large to store.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, isnull

from starmart.lake.records import parse_table_records
from starmart.maintenance.facts import build_fact_rows, get_discount_mode
from starmart.maintenance.ledger import Ledger, ledger_name
from starmart.maintenance.orders import get_order_items
from starmart.model.operational import ORDER_ITEMS, STORE_ORDERS
from starmart.model.spec import TableSpec
from starmart.model.star import FACT_ORDER
from starmart.operators.changes import latest_per_key
from starmart.operators.frames import union_all
from starmart.operators.pruning import prune_by_key_ranges
from starmart.runtime import materialize, run_concurrently
from starmart.storage.store import TableStore, TableVersion
from starmart.warehouse.facts import amounts_in_range, order_lines

# Like the ledgers, this table is dropped when the fact table is reloaded.
PENDING_LINES_TABLE = f"{ledger_name(FACT_ORDER.name)}_held"


def consolidate_lake_orders(
    store: TableStore, orders: DataFrame, order_items: DataFrame, lines: DataFrame
) -> None:
    """Recompute the orders whose header or items appear in a batch of POS ``lines``, in one commit.

    ``orders`` and ``order_items`` are the operational tables that the fact table was derived from.
    """

    def ingest_table(spec: TableSpec) -> tuple[DataFrame, TableVersion]:
        ledger = Ledger(
            store, f"{ledger_name(FACT_ORDER.name)}_{spec.name}", spec.key, ["line_id"]
        )
        valid_records = (
            parse_table_records(lines, spec)
            .filter(isnull("fault"))
            .select(*spec.columns, "line_id")
        )
        new_records = materialize(ledger.unseen(valid_records))
        return new_records.select("order_id"), ledger.stage(new_records)

    incoming_ids, staged_ledgers = zip(
        *run_concurrently(
            store.spark,
            [partial(ingest_table, spec) for spec in (STORE_ORDERS, ORDER_ITEMS)],
        )
    )
    affected_ids = materialize(union_all(incoming_ids).distinct())
    pos_orders, pos_items = map(store.scan, staged_ledgers)
    headers = prune_by_key_ranges(
        union_all([orders, pos_orders]), affected_ids, "order_id"
    )
    headers = _deduplicate_by_key(
        headers.join(affected_ids, "order_id", "left_semi"), STORE_ORDERS
    )
    items = _deduplicate_by_key(
        get_order_items(affected_ids, union_all([order_items, pos_items])), ORDER_ITEMS
    )
    joined = materialize(order_lines(materialize(headers), materialize(items), "left"))

    is_loadable = isnotnull("order_date") & amounts_in_range(get_discount_mode(store))
    pending = joined.filter(~is_loadable).select(*ORDER_ITEMS.columns)
    if PENDING_LINES_TABLE not in store:
        # On the first run, also include orphaned operational lines whose order has not arrived.
        known_ids = orders.select("order_id").union(affected_ids)
        pending = pending.unionByName(order_lines(known_ids, order_items, "left_anti"))
    tables = {
        FACT_ORDER: build_fact_rows(store, FACT_ORDER, joined.filter(is_loadable)),
        PENDING_LINES_TABLE: pending,
    }
    patches = [
        partial(store.stage_patch, *table, ["order_id"], affected_ids)
        for table in tables.items()
    ]
    store.commit(*staged_ledgers, *run_concurrently(store.spark, patches))


def _deduplicate_by_key(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Keep the latest POS row per key, falling back to the operational row (null line_id)."""
    flagged = df.withColumn("from_till", isnotnull("line_id"))
    return latest_per_key(flagged, spec.key, ["from_till", "line_id"]).select(
        *spec.columns
    )
