"""Order fulfilment metrics: ageing, daily backlog and shipping times."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    year,
)

from starmart.functions.dates import as_of_date, days_between
from starmart.functions.money import total
from starmart.operators.ordering import forward_fill, collapse_runs

# Inclusive upper bound of each age band, in days. Higher ages fall into "older".
AGE_BANDS = {"week": 7, "month": 30, "quarter": 90}


def compute_open_order_ageing(
    orders: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Aggregate unshipped orders by store, status and age band.

    ``orders`` must include line totals.
    """
    report_date = as_of_date(as_of)
    age = days_between("order_date", report_date)
    age_band = coalesce(
        *[when(age <= max_days, name) for name, max_days in AGE_BANDS.items()],
        lit("older"),
    )
    return (
        orders.filter(isnull("shipped_date"))
        .groupBy("store_id", "order_status", age_band.alias("age_band"))
        .agg(
            count("*").alias("order_count"),
            count_if(col("required_date") < report_date).alias("overdue_count"),
            total("amount").alias("amount"),
            F.max(age).alias("max_days_pending"),
        )
    )


def compute_daily_backlog(
    orders: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count end-of-day open and overdue orders per store, including days with no activity.

    To avoid a range join against the calendar, each order emits +1 when it opens or becomes overdue
    and -1 when it ships. A store's backlog is the running sum of these deltas.
    """

    def make_delta(day: Column, open_delta: int, overdue_delta: int) -> Column:
        return struct(
            day.alias("day"),
            lit(open_delta).alias("opened"),
            lit(overdue_delta).alias("overdue"),
        )

    def clamp_shipped_date(min_date: Column) -> Column:
        return when(isnotnull("shipped_date"), greatest("shipped_date", min_date))

    order_date = col("order_date")
    overdue_date = greatest(order_date, date_add("required_date", 1))
    deltas = array(
        make_delta(order_date, 1, 0),
        make_delta(clamp_shipped_date(order_date), -1, 0),
        make_delta(overdue_date, 0, 1),
        make_delta(clamp_shipped_date(overdue_date), 0, -1),
        make_delta(lit(first_day), 0, 0),
    )
    running_window = Window.partitionBy("store_id").orderBy("backlog_date")
    backlog = (
        orders.select("store_id", inline(deltas))
        .filter(col("day") <= last_day)
        .groupBy("store_id", greatest("day", lit(first_day)).alias("backlog_date"))
        .agg(F.sum("opened").alias("opened"), F.sum("overdue").alias("overdue"))
        .select(
            "store_id",
            "backlog_date",
            F.sum("opened").over(running_window).alias("open_orders"),
            F.sum("overdue").over(running_window).alias("overdue_orders"),
        )
    )
    return forward_fill(backlog, ["store_id"], "backlog_date", lit(last_day))


def compute_shipping_service_levels(orders: DataFrame) -> DataFrame:
    """Compute the exact median and p95 days to ship, and the on-time rate, per store and year.

    Percentiles come from a small histogram of order counts by days to ship, which avoids sorting
    each store's orders.
    """
    group_cols = ["store_id", "year"]
    histogram = (
        orders.filter(isnotnull("shipped_date"))
        .groupBy(
            "store_id",
            year("order_date").alias("year"),
            days_between("order_date", "shipped_date").alias("days"),
        )
        .agg(
            count("*").alias("orders"),
            count_if(col("shipped_date") <= col("required_date")).alias("on_time"),
        )
        .withColumn(
            "up_to",
            F.sum("orders").over(Window.partitionBy(*group_cols).orderBy("days")),
        )
        .withColumn("of", F.sum("orders").over(Window.partitionBy(*group_cols)))
    )

    def percentile(percent: int) -> Column:
        return F.min(when(col("up_to") * 100 >= col("of") * percent, col("days")))

    return histogram.groupBy(*group_cols).agg(
        F.sum("orders").alias("shipped_orders"),
        percentile(50).alias("median_days"),
        percentile(95).alias("p95_days"),
        (F.sum("on_time") / F.sum("orders")).alias("on_time_share"),
    )


def build_order_status_history(changes: DataFrame) -> DataFrame:
    """Build each order's status history as validity intervals.

    A delete closes the current interval without opening a new one.
    """
    change_cols = ["change_id", "changed_at"]
    status = when(~col("is_deleted"), col("order_status")).alias("status")
    events = changes.select("order_id", *change_cols, status).distinct()
    periods = collapse_runs(
        events, ["order_id"], ["change_id"], col("status"), change_cols
    )
    return periods.filter(isnotnull("state")).select(
        col("first.change_id").alias("first_change_id"),
        "order_id",
        col("state").alias("order_status"),
        col("first.changed_at").alias("valid_from"),
        col("next.changed_at").alias("valid_to"),
    )
