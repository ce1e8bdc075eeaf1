"""Dimension tables. Each holds the current state by natural key, with no history (SCD Type 1)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    dayofmonth,
    lit,
    month,
    quarter,
    weekofyear,
    year,
)

from starmart.defaults import (
    CALENDAR_DAYS,
    CALENDAR_START,
    UNKNOWN,
    UNKNOWN_CUSTOMER_ID,
)
from starmart.functions import dates
from starmart.functions.text import or_unknown
from starmart.operators.hierarchy import transitive_closure
from starmart.operators.joins import salted_join

# Nearly three centuries. Reports broadcast the calendar, and this keeps it to a few megabytes.
MAX_CALENDAR_DAYS = 100_000


def dim_product(
    products: DataFrame, brands: DataFrame, categories: DataFrame
) -> DataFrame:
    """Build the product dimension, excluding products without a matching brand or category."""
    return (
        products.filter(col("product_id").isNotNull())
        .join(brands, "brand_id")
        .join(categories, "category_id")
        .select(
            "product_id",
            "product_name",
            "list_price",
            col("model_year").cast("int"),
            "brand_name",
            "category_name",
        )
    )


def dim_customer(customers: DataFrame, *extra_columns: str) -> DataFrame:
    """Build the customer dimension with any ``extra_columns``, labelling missing contact details unknown."""
    contact_columns = map(or_unknown, ["phone", "email", "street", "zip_code", "state"])
    return customers.filter(col("customer_id").isNotNull()).select(
        "customer_id", "first_name", "last_name", *contact_columns, *extra_columns
    )


def with_unknown_member(customers: DataFrame) -> DataFrame:
    """Append the unknown member row to the customer dimension."""
    unknown_values = [lit(UNKNOWN) for _ in customers.columns[1:]]
    single_row_df = customers.sparkSession.range(1, numPartitions=1)
    return customers.union(
        single_row_df.select(lit(UNKNOWN_CUSTOMER_ID), *unknown_values)
    )


def dim_store(stores: DataFrame) -> DataFrame:
    """Build the store dimension, labelling a missing phone or email unknown. Null addresses stay null."""
    contact_columns = map(or_unknown, ["phone", "email"])
    return stores.filter(col("store_id").isNotNull()).select(
        "store_id", "store_name", *contact_columns, "street", "zip_code", "city"
    )


def dim_staff(staffs: DataFrame) -> DataFrame:
    """Build the dimension of active and inactive staff, with their direct manager's name, if any."""
    managers = staffs.select(
        col("staff_id").alias("manager_id"),
        col("first_name").alias("manager_first_name"),
        col("last_name").alias("manager_last_name"),
    )
    valid_staff = staffs.filter(col("staff_id").isNotNull())
    return salted_join(
        valid_staff, managers, ["manager_id"], "left", by=["staff_id"]
    ).select(
        "staff_id",
        "first_name",
        "last_name",
        or_unknown("phone"),
        or_unknown("email"),
        (col("active") != 0).alias("active"),
        *managers.columns,
    )


def dim_date(
    spark: SparkSession, start: date = CALENDAR_START, days: int = CALENDAR_DAYS
) -> DataFrame:
    """Build the date dimension, checking that it is small enough to broadcast."""
    if not 0 < days <= MAX_CALENDAR_DAYS:
        raise ValueError(f"a calendar has 1 to {MAX_CALENDAR_DAYS} days, not {days}")
    return calendar_days(spark, start, days)


def calendar_days(spark: SparkSession, start: date, days: int) -> DataFrame:
    """Generate one row per day. Weeks are ISO weeks, so early January can be in week 52 or 53."""
    day = col("date")
    return (
        spark.range(days, numPartitions=1)
        .select(date_add(lit(start), col("id").cast("int")).alias("date"))
        .select(
            dates.date_key(day).alias("date_id"),
            day,
            dates.day_name(day).alias("day_name"),
            dayofmonth(day).alias("day_of_month"),
            dates.week_of_month(day).alias("week_of_month"),
            weekofyear(day).alias("week_of_year"),
            month(day).alias("month"),
            dates.month_name(day).alias("month_name"),
            quarter(day).alias("quarter"),
            year(day).alias("year"),
            dates.is_weekend(day).alias("is_weekend"),
        )
    )


def build_staff_edges(staffs: DataFrame) -> DataFrame:
    """Return reporting relationships as ``(node, parent)`` edges for the hierarchy operators."""
    return staffs.select(
        col("staff_id").alias("node"), col("manager_id").alias("parent")
    )


def staff_hierarchy(staffs: DataFrame, include_self: bool = True) -> DataFrame:
    """Build the bridge table from each employee to all direct and indirect reports, with their depth.

    ``include_self`` adds a self-referencing row at depth 0 for everyone, so that team totals include
    the manager's own figures. Members of a management cycle are all ancestors of one another.
    """
    bridge = transitive_closure(build_staff_edges(staffs)).select(
        col("ancestor").alias("staff_id"), col("node").alias("subordinate_id"), "depth"
    )
    if not include_self:
        return bridge
    return bridge.union(staffs.select("staff_id", "staff_id", lit(0)))


def get_subordinates(staffs: DataFrame, is_manager: Column) -> DataFrame:
    """Return the bridge's ``(staff_id, subordinate_id)`` pairs for staff matching ``is_manager``."""
    edges = staffs.withColumns({"node": col("staff_id"), "parent": col("manager_id")})
    bridge = (
        transitive_closure(edges, is_manager)
        .select("ancestor", "node")
        .toDF("staff_id", "subordinate_id")
    )
    return bridge.union(staffs.filter(is_manager).select("staff_id", "staff_id"))
