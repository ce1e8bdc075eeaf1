"""One recipe per SQL construct: tables, filters, joins, aggregates, ordering and functions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    date_add,
    dayofmonth,
    desc,
    isnotnull,
    isnull,
    left,
    lit,
    month,
    quarter,
    translate,
    weekofyear,
    when,
    year,
)

from starmart.defaults import EXTRACT_DATE
from starmart.functions import dates, money, numbers, text
from starmart.model.operational import COMPLETED, PENDING, PROCESSING, REJECTED, STOCKS
from starmart.model.spec import BOOLEAN, DATE, INT, MONEY, TEXT
from starmart.operators.ordering import number_rows
from starmart.reports.order_summary import summarize_source
from starmart.reports.standard import role_playing_date_dim
from starmart.sources.files import FileSource, read_tables
from starmart.sources.namespace import NamespaceSource
from starmart.storage import catalog
from starmart.storage.store import TableStore
from starmart.warehouse.dimensions import dim_date
from starmart.warehouse.facts import order_lines, join_products
from starmart.warehouse.queries import create_store_with_table
from starmart.warehouse.star_view import StarView

STATUS_NAMES = {
    PENDING: "pending",
    PROCESSING: "processing",
    REJECTED: "rejected",
    COMPLETED: "completed",
}


def _read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return FileSource(spark, data_dir).read("store_orders")


def _read_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return FileSource(spark, data_dir).read("order_items")


def _project_orders(spark: SparkSession, data_dir: str, **columns: Column) -> DataFrame:
    return (
        _read_orders(spark, data_dir).withColumns(columns).select("order_id", *columns)
    )


def _project_items(spark: SparkSession, data_dir: str, **columns: Column) -> DataFrame:
    return (
        _read_items(spark, data_dir)
        .withColumns(columns)
        .select("order_id", "item_id", *columns)
    )


# Tables


def sink_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Atomic DROP, CREATE and INSERT: rebuild the stocks table with a ``stock_value`` column.

    The old table stays readable throughout, so the new one can be derived from it.
    """
    stocks, products = read_tables(spark, data_dir, STOCKS.name, "products")
    store = TableStore.scratch(spark, STOCKS.name)
    priced_stocks = store.save(STOCKS, stocks).join(products, "product_id", "left")
    stock_value = money.line_amount().cast(money.TOTAL).alias("stock_value")
    return store.save(STOCKS.name, priced_stocks.select(*STOCKS.columns, stock_value))


def source_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """SELECT * FROM namespace.table, for a dimension that has been loaded and published."""
    namespace = catalog.generate_namespace_name("warehouse")
    catalog.publish(create_store_with_table(spark, data_dir, "dim_customer"), namespace)
    return NamespaceSource(spark, namespace).read("dim_customer")


# Projections and filters


def project_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a price list with aliased columns. Aliases preserve case without quoting."""
    (products,) = read_tables(spark, data_dir, "products")
    return products.select(
        "product_id",
        col("product_name").alias("productName"),
        col("list_price").alias("unitPrice"),
    )


def project_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add literal columns for a blank stock count sheet. Parquet cannot store an untyped NULL."""
    (stocks,) = read_tables(spark, data_dir, "stocks")
    return stocks.withColumns({"unit": lit("each"), "counted": lit(None).cast(INT)})


def filter_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """IS NULL and IS NOT NULL: return unshipped orders that have a customer ID."""
    return _read_orders(spark, data_dir).filter(
        isnull("shipped_date") & isnotnull("customer_id")
    )


def filter_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comparisons with AND: return completed orders shipped after a valid required date.

    Rows where the predicate evaluates to NULL are filtered out.
    """
    return _read_orders(spark, data_dir).filter(
        (col("order_status") == COMPLETED)
        & (col("order_date") <= col("required_date"))
        & (col("required_date") < col("shipped_date"))
    )


def filter_in_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """IN with a list of values: return pending and processing orders."""
    return _read_orders(spark, data_dir).filter(
        col("order_status").isin(PENDING, PROCESSING)
    )


def derived_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subquery in FROM: count orders by their number of lines."""
    line_counts = (
        _read_items(spark, data_dir)
        .groupBy("order_id")
        .agg(count("*").alias("line_count"))
    )
    return line_counts.groupBy("line_count").agg(count("*").alias("order_count"))


# Joins


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join lines to orders and products to get the order date and product name."""
    (products,) = read_tables(spark, data_dir, "products")
    items = join_products(
        _read_items(spark, data_dir), products.drop("list_price"), "inner"
    )
    return order_lines(_read_orders(spark, data_dir), items).select(
        "order_id", "item_id", "order_date", "product_name"
    )


def join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chained left joins: return every order, with customer and store names where matched."""
    customers, stores = read_tables(spark, data_dir, "customers", "stores")
    orders = _read_orders(spark, data_dir).join(customers, "customer_id", "left")
    return orders.join(stores, "store_id", "left").select(
        "order_id", "last_name", "store_name"
    )


def join_self(spark: SparkSession, data_dir: str) -> DataFrame:
    """Self-join staff to add the manager's store. Renaming one side avoids ambiguous columns."""
    (staffs,) = read_tables(spark, data_dir, "staffs")
    managers = staffs.select("staff_id", "store_id").toDF(
        "manager_id", "manager_store_id"
    )
    return staffs.join(managers, "manager_id", "left").select(
        "staff_id", "store_id", "manager_store_id"
    )


def join_fact_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-order totals of joining order lines to shipment lines, without the fan-out."""
    summary = summarize_source(
        _read_orders(spark, data_dir), _read_items(spark, data_dir)
    )
    shipment_line_count = col("shipment_lines")
    return summary.filter(shipment_line_count.isNotNull()).select(
        "order_id",
        (col("order_lines") * shipment_line_count).alias("line_pairs"),
        (col("order_amount") * shipment_line_count).alias("paired_order_amount"),
    )


def join_role_playing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the date dimension twice to get the weekdays on which each order was due and shipped."""
    orders = _read_orders(spark, data_dir)
    for role in ("required", "shipped"):
        date_dim = role_playing_date_dim(
            dim_date(spark), role, col("day_name").alias(f"{role}_day")
        )
        orders = orders.withColumn(role, dates.date_key(col(f"{role}_date")))
        orders = orders.join(date_dim, role, "left")
    return orders.select("order_id", "required_day", "shipped_day")


def join_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per team via the staff bridge table. Pre-aggregating keeps the join small."""
    bridge = StarView.of_extract(spark, data_dir).read("staff_hierarchy")
    order_counts = (
        _read_orders(spark, data_dir)
        .groupBy(col("staff_id").alias("subordinate_id"))
        .count()
    )
    by_team = bridge.join(order_counts, "subordinate_id").groupBy("staff_id")
    return by_team.agg(F.sum("count").alias("team_orders"))


def subquery_scalar_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up seller names with a correlated subquery. Spark requires it outside the GROUP BY."""
    (staffs,) = read_tables(spark, data_dir, "staffs")
    name_subquery = staffs.filter(col("staff_id") == col("seller_id").outer()).select(
        text.full_name()
    )
    by_seller = _read_orders(spark, data_dir).groupBy(
        col("staff_id").alias("seller_id")
    )
    return by_seller.agg(count("*").alias("order_count")).withColumn(
        "name", name_subquery.scalar()
    )


def dim_date_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full date dimension with daily order counts, using 0 for days with no orders."""
    by_date = _read_orders(spark, data_dir).groupBy(col("order_date").alias("date"))
    date_dim = dim_date(spark)
    return date_dim.join(by_date.count(), "date", "left").select(
        *date_dim.columns, coalesce("count", lit(0)).alias("order_count")
    )


# Aggregates


def agg_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """SUM: total the sales per product using exact decimal arithmetic."""
    by_product = _read_items(spark, data_dir).groupBy("product_id")
    return by_product.agg(money.total(money.line_amount()).alias("amount"))


def agg_count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute several exact distinct counts in one aggregation. Nulls are not counted."""
    counts = [
        count_distinct(f"{dim_name}_id") for dim_name in ("customer", "staff", "store")
    ]
    return (
        _read_orders(spark, data_dir)
        .agg(*counts)
        .toDF("customers", "sellers", "stores")
    )


def agg_count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """COUNT(*): count orders per status."""
    return (
        _read_orders(spark, data_dir)
        .groupBy("order_status")
        .agg(count("*").alias("order_count"))
    )


def agg_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the days to ship per store. Nulls are ignored, and the result is not truncated."""
    days_to_ship = dates.days_between("order_date", "shipped_date")
    return (
        _read_orders(spark, data_dir)
        .groupBy("store_id")
        .agg(avg(days_to_ship).alias("mean_days"))
    )


def agg_conditional_sum(
    spark: SparkSession, data_dir: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Count delayed orders per store. ``count_if`` replaces a SUM over a 1/0 CASE expression."""
    is_delayed = col("required_date") < coalesce("shipped_date", lit(as_of))
    return (
        _read_orders(spark, data_dir)
        .groupBy("store_id")
        .agg(count_if(is_delayed).alias("delayed"))
    )


def agg_group_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """GROUP BY a column and an expression: count orders per store and year."""
    grouped = _read_orders(spark, data_dir).groupBy(
        "store_id", year("order_date").alias("year")
    )
    return grouped.agg(count("*").alias("order_count"))


def agg_distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """GROUP BY without an aggregate: return the distinct customer and store pairs."""
    return _read_orders(spark, data_dir).select("customer_id", "store_id").distinct()


# Ordering


def window_row_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROW_NUMBER over a whole table. An unpartitioned window would run in a single task."""
    orders = _read_orders(spark, data_dir).select("order_id", "order_date")
    return number_rows(orders, ["order_date", "order_id"], "order_number")


def sort_ascending(spark: SparkSession, data_dir: str) -> DataFrame:
    """ORDER BY two keys. Unlike most databases, Spark sorts nulls first by default."""
    orders = _read_orders(spark, data_dir).select("order_id", "shipped_date")
    return orders.orderBy(asc_nulls_last("shipped_date"), "order_id")


def limit_rows(spark: SparkSession, data_dir: str, top_n: int = 100) -> DataFrame:
    """ORDER BY with LIMIT: return the top N lines by amount. Each task keeps only a local top N."""
    lines = _project_items(
        spark, data_dir, amount=money.line_amount().cast(money.TOTAL)
    )
    return lines.orderBy(desc("amount"), "order_id", "item_id").limit(top_n)


# Functions


def fn_coalesce(spark: SparkSession, data_dir: str) -> DataFrame:
    """COALESCE with a default label. Empty strings are not null and are left unchanged."""
    (customers,) = read_tables(spark, data_dir, "customers")
    return customers.select("customer_id", text.or_unknown("phone"))


def fn_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simple and searched CASE: label each order with its status name and shipping punctuality."""
    labels = [
        when(col("order_status") == code, name) for code, name in STATUS_NAMES.items()
    ]
    punctuality = (
        when(isnull("shipped_date"), "unshipped")
        .when(col("shipped_date") > col("required_date"), "late")
        .otherwise("on time")
    )
    return _project_orders(
        spark, data_dir, status=coalesce(*labels), punctuality=punctuality
    )


def fn_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The || operator maps to ``concat``. ``concat_ws`` skips nulls instead of propagating them."""
    (customers,) = read_tables(spark, data_dir, "customers")
    return customers.select("customer_id", text.full_name().alias("name"))


def fn_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and fail on invalid values. Outside ANSI mode a plain cast wraps or returns null."""
    date_str = col("order_date").cast(TEXT)
    casts = {
        "product_code": (col("product_id"), TEXT),
        "has_units": (col("quantity"), BOOLEAN),
        "discount": (col("discount"), MONEY),
        "number_from_text": (translate(date_str, "-", ""), INT),
        "date_from_text": (concat(left(date_str, lit(8)), lit("01")), DATE),
    }
    columns = [
        numbers.checked_cast(*cast, name).alias(name) for name, cast in casts.items()
    ]
    return StarView.of_extract(spark, data_dir).order_lines.select(
        "order_id", "item_id", *columns
    )


def fn_int_arithmetic(
    spark: SparkSession, data_dir: str, carton_size: int = 6
) -> DataFrame:
    """Integer division: compute full cartons and loose units. Spark's / never truncates."""
    cartons = numbers.integer_divide(col("quantity"), carton_size)
    return _project_items(
        spark, data_dir, cartons=cartons, loose=col("quantity") - cartons * carton_size
    )


def fn_line_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply price by quantity using exact decimal arithmetic."""
    return _project_items(spark, data_dir, amount=money.line_amount().cast(money.TOTAL))


def fn_discounted_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the discounted amount under both discount modes."""
    amounts = {
        f"less_{mode.name.lower()}": money.discounted_amount(mode).cast(money.TOTAL)
        for mode in money.Discount
    }
    return _project_items(spark, data_dir, **amounts)


def fn_date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert a date to a yyyymmdd integer key. In Spark datetime patterns, mm means minutes."""
    return _project_orders(
        spark, data_dir, order_date_id=dates.date_key(col("order_date"))
    )


def fn_key_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert an integer date key back to a date using arithmetic rather than string parsing."""
    shipments = StarView.of_extract(spark, data_dir).read("fact_shipment")
    shipped_date = dates.key_to_date(col("shipment_date_id")).alias("shipped_date")
    return shipments.groupBy(shipped_date).agg(count("*").alias("line_count"))


def fn_date_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of days between two dates.

    Spark's ``datediff`` takes the end date first, and subtracting dates returns an interval.
    """
    days_to_ship = dates.days_between("order_date", "shipped_date")
    return _project_orders(spark, data_dir, days_to_ship=days_to_ship)


def fn_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """EXTRACT the year, quarter, month and day."""
    parts = {"year": year, "quarter": quarter, "month": month, "day": dayofmonth}
    return _project_orders(
        spark, data_dir, **{name: part("order_date") for name, part in parts.items()}
    )


def fn_day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day of the week with Sunday as 0. Spark's own numbering starts at 1."""
    return _project_orders(
        spark, data_dir, day_of_week=dates.day_of_week(col("order_date"))
    )


def fn_date_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full day and month names. Spark's ``dayname`` and ``monthname`` abbreviate them."""
    order_date = col("order_date")
    names = {
        "day_name": dates.day_name(order_date),
        "month_name": dates.month_name(order_date),
    }
    return _project_orders(spark, data_dir, **names)


def fn_week_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ISO week, which can belong to the adjacent year near a year boundary."""
    return _project_orders(spark, data_dir, week_of_year=weekofyear("order_date"))


def fn_week_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the week of the month, counted in seven-day periods from the first day."""
    return _project_orders(
        spark, data_dir, week_of_month=dates.week_of_month(col("order_date"))
    )


def fn_is_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag orders placed on a Saturday or Sunday."""
    return _project_orders(
        spark, data_dir, is_weekend=dates.is_weekend(col("order_date"))
    )


def fn_date_add(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Add days to get the payment due date. The offset must be an int, not a bigint."""
    return _project_orders(spark, data_dir, payment_due=date_add("order_date", days))


def fn_current_date(
    spark: SparkSession, data_dir: str, as_of: date | None = EXTRACT_DATE
) -> DataFrame:
    """Replace CURRENT_DATE with a parameter so runs are reproducible. None means today."""
    age = dates.days_between("order_date", dates.as_of_date(as_of))
    return _project_orders(spark, data_dir, age_in_days=age)
