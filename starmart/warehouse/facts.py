"""Fact tables.

The three order facts are projections of one join, :func:`order_lines`. They do not deduplicate
lines or look up dimensions: referential integrity is checked by the audit.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from starmart.defaults import UNKNOWN_CUSTOMER_ID
from starmart.functions.dates import as_of_date, date_key, days_between, key_of
from starmart.functions.money import Discount, discounted_amount, line_amount
from starmart.functions.numbers import checked_cast
from starmart.model.spec import MONEY
from starmart.operators.grouping import KeyDistribution
from starmart.operators.joins import is_salted_line, join_headers, salted_join

DIMENSION_KEYS = ["customer_id", "staff_id", "store_id", "product_id"]


def order_lines(
    orders: DataFrame, order_items: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each line to its order header, dropping empty orders and, by default, orphan lines.

    Very large orders are split across as many tasks as needed to avoid skew.
    """
    return join_headers(order_items, orders, "order_id", "item_id", how)


def split_lines_by_order(
    orders: DataFrame, order_items: DataFrame, products: DataFrame | None = None
) -> list[DataFrame]:
    """Split :func:`order_lines` into DataFrames with disjoint orders, for per-order processing.

    A normal order's lines are colocated in one fixed-size task, while salted orders stay distributed.
    If ``products`` is given, each line also includes its product's columns.
    """
    lines = order_items if products is None else join_products(order_items, products)
    distribution = KeyDistribution(
        order_items, ["order_id"], spread=is_salted_line("item_id")
    )
    return [order_lines(orders, part) for part in distribution.parts(lines)]


def join_products(
    order_items: DataFrame, products: DataFrame, how: str = "left"
) -> DataFrame:
    """Join each line to its product, salting the join key to avoid skew from best sellers."""
    return salted_join(
        order_items, products, ["product_id"], how, by=["order_id", "item_id"]
    )


def fill_unknown_customer(lines: DataFrame) -> DataFrame:
    return lines.fillna(UNKNOWN_CUSTOMER_ID, ["customer_id"])


def fact_order(lines: DataFrame, discount: Discount = Discount.PER_UNIT) -> DataFrame:
    """Return one row per order line, regardless of status. An amount overflow fails the job."""
    return lines.select(_order_columns(discount))


def fact_shipment(
    lines: DataFrame, discount: Discount = Discount.PER_UNIT
) -> DataFrame:
    """Return one row per shipped order line, keyed by ship date."""
    return lines.filter(isnotnull("shipped_date")).select(_shipment_columns(discount))


def fact_order_snapshot(lines: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return one row per unshipped order line, with its age on ``as_of`` (today by default)."""
    return build_snapshot_rows(lines.filter(isnull("shipped_date")), as_of)


def build_snapshot_rows(lines: DataFrame, as_of: date | None = None) -> DataFrame:
    """Project order lines to the snapshot schema. ``days_pending`` stops increasing at shipment.

    No source records deliveries yet, so ``delivery_date_id`` is always null.
    """
    return lines.select(_snapshot_columns(as_of))


def build_fact_structs(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Build a struct column for each of the three order facts, null where the line is not in that fact.

    ``extra_columns`` names input columns to keep alongside the structs.
    """
    is_shipped = isnotnull("shipped_date")
    discount = Discount.PER_UNIT
    return lines.select(
        *extra_columns,
        struct(_order_columns(discount)).alias("fact_order"),
        when(is_shipped, struct(_shipment_columns(discount))).alias("fact_shipment"),
        when(~is_shipped, struct(_snapshot_columns(None))).alias("fact_order_snapshot"),
    )


def amounts_in_range(discount: Discount = Discount.PER_UNIT) -> Column:
    """Return whether a line's gross and net amounts both fit the ``MONEY`` type."""
    gross, net = (
        amount.try_cast(MONEY)
        for amount in (line_amount(), discounted_amount(discount))
    )
    return gross.isNotNull() & net.isNotNull()


def fact_store_stock(stocks: DataFrame, snapshot_date: date) -> DataFrame:
    """Return current stock levels with the date key of ``snapshot_date``."""
    return stocks.select(
        lit(key_of(snapshot_date)).alias("date_id"),
        "store_id",
        "product_id",
        "quantity",
    )


def _order_columns(discount: Discount) -> list[Column | str]:
    return [
        *_order_date_keys(),
        *DIMENSION_KEYS,
        "order_id",
        *_measures("order_amount", discount),
    ]


def _shipment_columns(discount: Discount) -> list[Column | str]:
    return [
        _shipment_date_key(),
        *DIMENSION_KEYS,
        "order_id",
        *_measures("shipment_amount", discount),
    ]


def _snapshot_columns(as_of: date | None) -> list[Column | str]:
    pending_until = coalesce("shipped_date", as_of_date(as_of))
    return [
        "order_id",
        *_order_date_keys(),
        _shipment_date_key(),
        lit(None).cast("int").alias("delivery_date_id"),
        "order_status",
        *DIMENSION_KEYS,
        days_between("order_date", pending_until).alias("days_pending"),
    ]


def _order_date_keys() -> list[Column]:
    return [
        date_key(col("order_date")).alias("order_date_id"),
        date_key(col("required_date")).alias("requirement_date_id"),
    ]


def _shipment_date_key() -> Column:
    return date_key(col("shipped_date")).alias("shipment_date_id")


def _measures(amount_column: str, discount: Discount) -> list[Column]:
    amounts = {
        amount_column: line_amount(),
        f"discounted_{amount_column}": discounted_amount(discount),
    }
    return [
        col("quantity"),
        col("list_price"),
        col("discount").cast(MONEY),
        *[
            checked_cast(value, MONEY, name).alias(name)
            for name, value in amounts.items()
        ],
    ]
