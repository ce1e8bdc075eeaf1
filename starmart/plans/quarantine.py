"""Load the order fact table, quarantining rows that violate its declared constraints."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, isnull, lit, when

from starmart.integrity.audit import reconcile_row_counts
from starmart.maintenance.facts import build_derivation_properties
from starmart.maintenance.ledger import list_ledgers
from starmart.model.operational import ORDER_ITEMS
from starmart.model.star import FACT_ORDER
from starmart.operators.joins import HotKeys
from starmart.runtime import materialize, run_concurrently
from starmart.storage.store import TableStore
from starmart.warehouse.facts import amounts_in_range, order_lines, join_products
from starmart.warehouse.star_view import StarView

QUARANTINE_TABLE = "fact_order_quarantine"


def load_clean_fact_order(view: StarView, target: TableStore) -> DataFrame:
    """Publish valid order lines as the order fact and quarantine the rest with a rejection reason.

    Both tables are published atomically, and only if their combined row count matches the source.
    Returns the quarantine table.
    """
    validated_df = materialize(validate_order_lines(view))
    is_valid = col("reason").isNull()
    valid_view = StarView(
        view.source, view.settings, lines=validated_df.filter(is_valid)
    )
    rejected_df = validated_df.filter(~is_valid).select(*ORDER_ITEMS.columns, "reason")
    writes = [partial(valid_view.stage, FACT_ORDER.name, target)]
    writes += [partial(target.stage, QUARANTINE_TABLE, rejected_df)]
    versions = run_concurrently(target.spark, writes)

    reconcile_row_counts(
        "order lines",
        view.source.read(ORDER_ITEMS.name),
        list(map(target.scan, versions)),
    )
    properties = build_derivation_properties([FACT_ORDER.name], view.settings)
    target.commit(
        *versions, marks=properties, drop=list_ledgers(target, [FACT_ORDER.name])
    )
    return target.read(QUARANTINE_TABLE)


def validate_order_lines(view: StarView) -> DataFrame:
    """Return each order line with its header and its first failed check, if any, as ``reason``."""
    # Check header foreign keys once per order rather than once per line.
    orders = headers = view.source.read("store_orders").withColumn(
        "has_order", lit(True)
    )
    for dim_name in ("customer", "staff", "store"):
        hot_keys = HotKeys(headers, [f"{dim_name}_id"])
        orders = hot_keys.join(
            orders, _read_dimension_keys(view, dim_name), "left", by=["order_id"]
        )
    items = join_products(
        view.source.read("order_items"), _read_dimension_keys(view, "product")
    )

    start_date, num_days = view.settings.calendar
    first_day = lit(start_date)
    last_day = date_add(lit(start_date), num_days - 1)
    order_date_in_range = col("order_date").between(first_day, last_day)
    required_date_in_range = col("required_date").between(first_day, last_day)
    reason = (
        when(isnull("has_order"), "no_order")
        .when(isnull("customer_id"), "null_customer")
        .when(isnull("has_customer"), "unknown_customer")
        .when(isnull("has_staff"), "unknown_staff")
        .when(isnull("has_store"), "unknown_store")
        .when(isnull("has_product"), "unknown_product")
        .when(~(order_date_in_range & required_date_in_range), "date_outside_calendar")
        .when(~amounts_in_range(view.settings.discount), "amount_overflow")
    )
    validated_df = order_lines(orders, items, "left").withColumn("reason", reason)
    return validated_df.drop(
        *[column for column in validated_df.columns if column.startswith("has_")]
    )


def _read_dimension_keys(view: StarView, dim_name: str) -> DataFrame:
    return view.read(f"dim_{dim_name}").select(
        f"{dim_name}_id", lit(True).alias(f"has_{dim_name}")
    )
