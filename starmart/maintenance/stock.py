"""Stock levels derived from stock counts. A count holds the units on hand, or null if unknown."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit, to_date

from starmart.functions.dates import date_key, key_of
from starmart.maintenance.ledger import Ledger, ledger_name
from starmart.model.operational import STOCKS
from starmart.model.spec import BOOLEAN, ID, TIMESTAMP, Field, TableSpec
from starmart.model.star import FACT_STORE_STOCK
from starmart.operators.changes import latest_per_key, filter_newer
from starmart.operators.frames import union_all
from starmart.operators.ordering import with_end_date, explode_days
from starmart.storage.statements import update_from
from starmart.storage.store import TableStore, TableVersion

STOCK_KEY = ["store_id", "product_id"]
COUNT_VERSION_COLUMNS = ["counted_at", "count_id"]

# The stock table, plus the latest stock count applied to each row, if any.
COUNTED_STOCKS = TableSpec(
    "counted_stocks",
    (
        *STOCKS.fields,
        Field("matched", BOOLEAN, required=True, default=False),
        Field("counted_at", TIMESTAMP),
        Field("count_id", ID),
    ),
    key=STOCKS.key,
)


def get_latest_counts(counts: DataFrame) -> DataFrame:
    """Return the latest count per store and product. Supports batch and streaming input."""
    return latest_per_key(
        counts.select(*STOCK_KEY, *COUNT_VERSION_COLUMNS, "quantity"),
        STOCK_KEY,
        COUNT_VERSION_COLUMNS,
    )


def apply_counts(store: TableStore, counts: DataFrame) -> int:
    """Update stored quantities from their latest count, unless a newer one was already applied.

    Counts with no matching stock row are ignored.
    """
    table_name = COUNTED_STOCKS.name
    newer_counts = filter_newer(
        get_latest_counts(counts),
        store.read(table_name),
        STOCK_KEY,
        COUNT_VERSION_COLUMNS,
    )
    assignments = {
        column: col(column) for column in ("quantity", *COUNT_VERSION_COLUMNS)
    }
    return update_from(
        store, table_name, newer_counts, STOCK_KEY, assignments | {"matched": lit(True)}
    )


def compute_stock_levels(
    stocks: DataFrame, counts: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the end-of-day ``quantity`` per store and product, valid from ``day`` to ``until``.

    The quantity is the latest count to date, falling back to the opening ``stocks``. Readings are
    first deduplicated to one per store, product and day, so the work is bounded by the date range
    regardless of count frequency.
    """
    readings = (
        union_all([stocks, counts.select(*stocks.columns, *COUNT_VERSION_COLUMNS)])
        .withColumn("day", greatest(to_date("counted_at"), lit(start_date)))
        .filter(col("day") <= end_date)
    )
    # The opening stock has a null counted_at, so it sorts before any count.
    closing_stock = latest_per_key(
        readings, [*STOCK_KEY, "day"], COUNT_VERSION_COLUMNS
    ).drop(*COUNT_VERSION_COLUMNS)
    return with_end_date(closing_stock, STOCK_KEY, "day", lit(end_date))


def compute_daily_stock(
    stocks: DataFrame, counts: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Explode the date ranges from :func:`compute_stock_levels` into one row per day."""
    daily_stock = explode_days(
        compute_stock_levels(stocks, counts, start_date, end_date), "day"
    )
    return daily_stock.select(
        date_key(col("day")).alias("date_id"), *STOCK_KEY, "quantity"
    )


def stage_daily_stock(
    store: TableStore,
    stocks: DataFrame,
    counts: DataFrame,
    start_date: date,
    end_date: date,
) -> TableVersion:
    """Stage :func:`compute_daily_stock` in the stock fact, overwriting only partitions in range."""
    days = [
        start_date + timedelta(days=n) for n in range((end_date - start_date).days + 1)
    ]
    daily_stock = compute_daily_stock(stocks, counts, start_date, end_date)
    return store.stage_partitions(
        FACT_STORE_STOCK, daily_stock, [[key_of(day)] for day in days]
    )


def stage_counted_day(
    store: TableStore, stocks: DataFrame, counts: DataFrame, day: date
) -> list[TableVersion]:
    """Stage one day of the stock fact using the counts from this and all previous batches."""
    ledger = Ledger(
        store,
        ledger_name(FACT_STORE_STOCK.name),
        [*STOCK_KEY, "day"],
        COUNT_VERSION_COLUMNS,
    )
    dated_counts = counts.select(
        *STOCK_KEY,
        to_date("counted_at").alias("day"),
        *COUNT_VERSION_COLUMNS,
        "quantity",
    )
    ledger_version = ledger.stage(ledger.unseen(dated_counts))
    return [
        ledger_version,
        stage_daily_stock(store, stocks, store.scan(ledger_version), day, day),
    ]
