"""Inventory analytics: stock cover, allocation, valuation, reconciliation and stockouts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count_if,
    date_sub,
    explode,
    greatest,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    months_between,
    sequence,
    to_date,
    when,
)

from starmart.functions.dates import as_of_date, days_between, month_start
from starmart.functions.money import total
from starmart.functions.numbers import safe_divide, sum_or_zero
from starmart.maintenance.stock import COUNT_VERSION_COLUMNS, STOCK_KEY
from starmart.model.operational import PENDING, PROCESSING
from starmart.operators.changes import latest_per_key
from starmart.operators.frames import union_all
from starmart.operators.ordering import running_totals, collapse_runs


def filter_open_order_lines(lines: DataFrame) -> DataFrame:
    """Return the lines of unshipped orders that are pending or processing."""
    return lines.filter(
        isnull("shipped_date") & col("order_status").isin(PENDING, PROCESSING)
    )


def compute_stock_cover(
    lines: DataFrame,
    stocks: DataFrame,
    as_of: date | None = None,
    lookback_days: int = 90,
) -> DataFrame:
    """Compute days of cover per store and product from the shipment rate over ``lookback_days``."""
    end_date = as_of_date(as_of)
    shipments = lines.filter(
        col("shipped_date").between(date_sub(end_date, lookback_days - 1), end_date)
    )
    on_hand = col("stock_quantity")
    units = col("shipped_units")
    return (
        union_all(
            [
                shipments.select(*STOCK_KEY, col("quantity").alias("shipped_units")),
                stocks.select(*STOCK_KEY, col("quantity").alias("stock_quantity")),
            ]
        )
        .groupBy(*STOCK_KEY)
        .agg(
            F.max(on_hand).alias("stock_quantity"),
            sum_or_zero(units).alias("shipped_units"),
        )
        .withColumn(
            "days_of_cover",
            when(units > 0, safe_divide(on_hand.cast("bigint") * lookback_days, units)),
        )
    )


def allocate_stock(lines: DataFrame, stocks: DataFrame) -> DataFrame:
    """Allocate stock to open order lines per store and product, earliest required date first."""
    quantity = col("quantity")
    cumulative_demand = running_totals(
        filter_open_order_lines(lines)
        .filter(quantity > 0)
        .join(stocks.withColumnRenamed("quantity", "on_hand"), STOCK_KEY, "left")
        .select(
            "order_id", "item_id", *STOCK_KEY, quantity, "required_date", "on_hand"
        ),
        group=STOCK_KEY,
        order_by=["required_date", "order_id", "item_id"],
        totals={"demand_so_far": quantity},
    )
    available = col("on_hand") - (col("demand_so_far") - quantity)
    allocated = least(greatest(available, lit(0)), quantity).cast("int")
    return cumulative_demand.select(
        "order_id",
        "item_id",
        *STOCK_KEY,
        quantity,
        allocated.alias("allocated"),
        (quantity - allocated).alias("shortfall"),
    )


def stock_valuation(
    levels: DataFrame, dim_product: DataFrame, last_day: date
) -> DataFrame:
    """Compute average and closing stock per store, category and month through ``last_day``.

    Stock is semi-additive, so each level is weighted by the days it was in effect during the month.
    Closing units are valued at list price. ``unknown_shelves`` counts store-product pairs with a
    null closing quantity. Products missing from the dimension have no category and no value.
    """
    first_month = month_start("day")
    month = col("month_start")
    max_month_offset = months_between(month_start("until"), first_month).cast("int")
    month_end = least(F.last_day(month), lit(last_day))
    days = (
        days_between(greatest("day", month), least("until", month_end)).cast("bigint")
        + 1
    )
    is_closing_level = col("until") >= month_end
    monthly_stock = (
        levels.withColumn("months", explode(sequence(lit(0), max_month_offset)))
        .withColumn("month_start", add_months(first_month, col("months")))
        .groupBy(*STOCK_KEY, month)
        .agg(
            F.sum(days).alias("days"),
            sum_or_zero(col("quantity") * days).alias("unit_days"),
            sum_or_zero(when(is_closing_level, col("quantity"))).alias("closing"),
            count_if(is_closing_level & isnull("quantity")).alias("unknown"),
        )
    )
    days_with_stock = F.max(F.max("days")).over(Window.partitionBy(month))
    return (
        monthly_stock.join(dim_product, "product_id", "left")
        .groupBy("store_id", "category_name", month)
        .agg(
            (F.sum("unit_days") / days_with_stock).alias("average_units"),
            F.sum("closing").alias("closing_units"),
            total(col("closing") * col("list_price")).alias("closing_value"),
            F.sum("unknown").alias("unknown_shelves"),
        )
    )


def reconcile_stock_with_shipments(
    stocks: DataFrame, counts: DataFrame, lines: DataFrame, stock_date: date
) -> DataFrame:
    """Compute the stock change between consecutive snapshots that shipments do not explain.

    For each store and product, the snapshots are the non-null ``stocks`` quantity on ``stock_date``
    and the latest non-null count on each later day. Shipments are pre-aggregated by day, so each
    window partition has at most one row per day.
    """
    day = col("day")
    valid_counts = counts.dropna(subset="quantity").withColumn(
        "day", to_date("counted_at")
    )
    shipments = lines.select(*STOCK_KEY, "shipped_date", "quantity").toDF(
        *STOCK_KEY, "day", "units"
    )
    snapshots = [
        stocks.withColumn("day", lit(stock_date)),
        latest_per_key(
            valid_counts.filter(day > stock_date),
            [*STOCK_KEY, "day"],
            COUNT_VERSION_COLUMNS,
        ),
    ]
    stock_window = Window.partitionBy(*STOCK_KEY).orderBy(day)
    opening_quantity = lag("quantity").over(stock_window)
    shipped_units = col("units_so_far") - lag("units_so_far").over(stock_window)
    return (
        union_all([*snapshots, shipments.filter(day > stock_date)])
        .groupBy(*STOCK_KEY, day)
        .agg(F.max("quantity").alias("quantity"), sum_or_zero("units").alias("units"))
        .withColumn("units_so_far", F.sum("units").over(stock_window))
        .dropna(subset="quantity")
        .select(
            *STOCK_KEY,
            lag(day).over(stock_window).alias("from_date"),
            day.alias("to_date"),
            opening_quantity.alias("opening_quantity"),
            col("quantity").alias("closing_quantity"),
            shipped_units.alias("shipped_units"),
            (shipped_units + col("quantity") - opening_quantity).alias(
                "unexplained_units"
            ),
        )
        .dropna(subset="from_date")
    )


def find_stockout_periods(counts: DataFrame) -> DataFrame:
    """Find runs of consecutive out-of-stock counts per store and product, and when each ended."""
    valid_counts = counts.filter(isnotnull("quantity")).select(
        *STOCK_KEY, *COUNT_VERSION_COLUMNS, "quantity"
    )
    periods = collapse_runs(
        valid_counts.distinct(),
        STOCK_KEY,
        COUNT_VERSION_COLUMNS,
        col("quantity") <= 0,
        keep=COUNT_VERSION_COLUMNS,
    )
    return periods.filter("state").select(
        col("first.count_id").alias("first_count_id"),
        *STOCK_KEY,
        col("first.counted_at").alias("started_at"),
        col("next.counted_at").alias("ended_at"),
        col("length").alias("count_rows"),
    )
