"""The sales mart: denormalised order lines for tools that do not support joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from starmart.functions.money import TOTAL, line_amount
from starmart.functions.text import full_name
from starmart.model.spec import TableSpec
from starmart.operators.joins import HotKeys
from starmart.storage.store import TableStore
from starmart.warehouse.facts import order_lines, join_products
from starmart.warehouse.star_view import StarView

SALES_MART = "sales_mart"


def sales_mart(view: StarView) -> DataFrame:
    """Enrich order lines with attributes from all five dimensions. Unmatched keys yield nulls."""
    # Safe to broadcast: the date dimension has one row per day, regardless of order volume.
    dates = broadcast(
        view.read("dim_date").select(
            col("date").alias("order_date"), "year", "quarter", "is_weekend"
        )
    )
    stores = view.read("dim_store").select("store_id", "store_name")
    staff = view.read("dim_staff").select("staff_id", full_name().alias("staff_name"))
    customers = view.read("dim_customer").select(
        "customer_id", col("state").alias("customer_state")
    )
    products = view.read("dim_product").drop("list_price")

    # Join the four header-level dimensions before the join to order lines fans out the rows.
    headers = view.source.read("store_orders")
    orders = headers.join(dates, "order_date", "left")
    for join_key, dim in {
        "customer_id": customers,
        "staff_id": staff,
        "store_id": stores,
    }.items():
        orders = HotKeys(headers, [join_key]).join(orders, dim, "left", by=["order_id"])
    return order_lines(
        orders, join_products(view.source.read("order_items"), products)
    ).select(
        "order_id",
        "item_id",
        "year",
        "quarter",
        "is_weekend",
        "store_name",
        "staff_name",
        "customer_state",
        "product_name",
        "brand_name",
        "category_name",
        "quantity",
        line_amount().cast(TOTAL).alias("amount"),
    )


def export_sales_mart(
    view: StarView, lake: TableStore, quarter: tuple[int, int] | None = None
) -> DataFrame:
    """Write the mart partitioned by year and quarter, and return the full exported table.

    Lines dated outside the date dimension go to the null-year partition. If ``quarter`` is given as
    ``(year, quarter)``, only that partition is overwritten.
    """
    mart_df = sales_mart(view)
    spec = TableSpec.of(SALES_MART, mart_df).partitioned_by("year", "quarter")
    if quarter is None:
        version = lake.stage(spec, mart_df)
    else:
        in_quarter = (col("year") == quarter[0]) & (col("quarter") == quarter[1])
        version = lake.stage_partitions(spec, mart_df.filter(in_quarter), [quarter])
    lake.commit(version)
    return lake.read(SALES_MART)
