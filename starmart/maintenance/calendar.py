"""Extend the date dimension to cover every date in the fact tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least

from starmart.model.star import DIM_DATE
from starmart.storage.store import TableStore
from starmart.warehouse.dimensions import calendar_days

ORDER_DATE_COLUMNS = ["order_date", "required_date", "shipped_date"]


def extend_calendar(
    store: TableStore,
    orders: DataFrame,
    order_items: DataFrame,
    as_of: date | None = None,
) -> int:
    """Extend the date dimension to cover ``as_of`` and all dates of orders that have line items.

    The date range stays contiguous and existing rows are unchanged. Returns the number of days added.
    """
    min_date, max_date = (
        store.read(DIM_DATE.name).agg(F.min("date"), F.max("date")).first()
    )
    earliest = least(*ORDER_DATE_COLUMNS)
    latest = greatest(*ORDER_DATE_COLUMNS)
    out_of_range_bounds = (
        orders.filter((earliest < min_date) | (latest > max_date))
        .join(order_items.select("order_id").distinct(), "order_id", "left_semi")
        .agg(F.min(earliest), F.max(latest))
    )
    dates_to_cover = [
        min_date,
        max_date,
        as_of or date.today(),
        *filter(None, out_of_range_bounds.first()),
    ]
    start = min(dates_to_cover)
    span = max(dates_to_cover) - min(dates_to_cover)
    if days_added := (span - (max_date - min_date)).days:
        days = calendar_days(store.spark, start, span.days + 1)
        store.commit(
            store.stage_append(
                DIM_DATE, days.filter(~col("date").between(min_date, max_date))
            )
        )
    return days_added
