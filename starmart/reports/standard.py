"""The eight standard reports, computed from the order summary.

Three have legacy definitions that do not match their titles. These are preserved so that results
stay comparable with historical figures, and each has a ``_corrected`` variant.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, coalesce, col, count, count_if

from starmart.functions.dates import as_of_date, days_between, key_of, key_to_date
from starmart.functions.money import TOTAL, total
from starmart.functions.numbers import safe_divide
from starmart.functions.text import full_name


@dataclass(frozen=True)
class TeamPeriod:
    """Parameters for the team sales report: the manager's first name, the year and the quarter."""

    manager: str = "Jannette"
    year: int = 2017
    quarter: int = 1

    @property
    def days(self) -> tuple[date, date]:
        """The quarter's first and last day."""
        next_quarter_start = date(
            self.year + self.quarter // 4, self.quarter % 4 * 3 + 1, 1
        )
        return date(self.year, self.quarter * 3 - 2, 1), next_quarter_start - timedelta(
            days=1
        )


def revenue_totals(summary: DataFrame) -> DataFrame:
    """Sum revenue as if order lines were joined to shipment lines.

    Only shipped orders are included, and the join fan-out counts an order of n lines n times.
    """
    return summary.filter(col("shipment_lines").isNotNull()).agg(
        *_revenue("order", col("shipment_lines")),
        *_revenue("shipment", col("order_lines")),
    )


def revenue_totals_corrected(summary: DataFrame) -> DataFrame:
    """Sum revenue for all orders and for shipped orders, counting each line once."""
    return summary.agg(*_revenue("order"), *_revenue("shipment"))


def _revenue(fact_type: str, weight: Column | None = None) -> list[Column]:
    def sum_revenue(prefix: str) -> Column:
        amount = col(f"{prefix}_amount")
        return total(amount if weight is None else amount * weight).alias(
            f"total_{prefix}_revenue"
        )

    return [sum_revenue(fact_type), sum_revenue(f"discounted_{fact_type}")]


def order_counts(summary: DataFrame) -> DataFrame:
    """Count all orders, shipped orders and orders in the open-order snapshot."""
    return summary.agg(
        count("*").alias("total_orders"),
        count("shipment_date_id").alias("total_shipments"),
        count_if("is_pending").alias("total_pending_orders"),
    )


def staff_performance(summary: DataFrame) -> DataFrame:
    """Return order count and the average of order date minus ship date per staff member.

    The average is therefore usually negative. It is taken over pairs of order and shipment lines,
    so an order of n lines has weight n^2.
    """
    line_pair_count = col("order_lines").cast("double") * col("shipment_lines")
    return _aggregate_by_staff(
        summary,
        safe_divide(F.sum(-_days_to_ship() * line_pair_count), F.sum(line_pair_count)),
    )


def staff_performance_corrected(summary: DataFrame) -> DataFrame:
    """Return order count and average days to ship per staff member, counting each order once."""
    return _aggregate_by_staff(summary, avg(_days_to_ship()))


def _days_to_ship() -> Column:
    return days_between(
        key_to_date(col("order_date_id")), key_to_date(col("shipment_date_id"))
    )


def _aggregate_by_staff(summary: DataFrame, avg_expr: Column) -> DataFrame:
    return summary.groupBy("staff_id").agg(
        count("*").alias("total_orders_handled"),
        avg_expr.alias("avg_order_processing_time"),
    )


def on_time_shipments(summary: DataFrame) -> DataFrame:
    """Count orders shipped on or *after* the required date (includes late, despite the name)."""
    return _count_shipments(
        summary, col("shipment_date_id") >= col("requirement_date_id")
    )


def on_time_shipments_corrected(summary: DataFrame) -> DataFrame:
    """Count orders shipped on or before the required date."""
    return _count_shipments(
        summary, col("shipment_date_id") <= col("requirement_date_id")
    )


def _count_shipments(summary: DataFrame, condition: Column) -> DataFrame:
    return summary.filter(condition).agg(count("*").alias("total_on_time_shipments"))


def orders_by_year(summary: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Count orders per year, excluding those dated outside the date dimension."""
    return _count_orders_by_period(summary, dim_date, ["year"])


def orders_by_quarter(summary: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Count orders per year and quarter, excluding those dated outside the date dimension."""
    return _count_orders_by_period(summary, dim_date, ["year", "quarter"])


def _count_orders_by_period(
    summary: DataFrame, dim_date: DataFrame, period_cols: list[str]
) -> DataFrame:
    return (
        summary.join(
            role_playing_date_dim(dim_date, "order_date_id", *period_cols),
            "order_date_id",
        )
        .groupBy(*period_cols)
        .agg(count("*").alias("total_orders"))
        .orderBy(*period_cols)
    )


def role_playing_date_dim(
    dim_date: DataFrame, join_key: str, *attributes: Column | str
) -> DataFrame:
    """Return the date dimension with its key aliased to a fact table's ``join_key`` column.

    It has one row per day regardless of fact table size, so it is broadcast.
    """
    return broadcast(dim_date.select(col("date_id").alias(join_key), *attributes))


def delayed_by_zip(
    summary: DataFrame,
    dim_customer: DataFrame,
    dim_date: DataFrame,
    as_of: date | None = None,
) -> DataFrame:
    """Return delayed and total order counts per customer zip code, including unshipped orders.

    An order is delayed if it shipped after its required date, or is unshipped and was required
    before ``as_of`` (default: today). Dates outside the date dimension are treated as null.
    """
    required_dates = role_playing_date_dim(
        dim_date, "requirement_date_id", col("date").alias("required")
    )
    shipped_dates = role_playing_date_dim(
        dim_date, "shipment_date_id", col("date").alias("shipped")
    )
    is_delayed = col("required") < coalesce("shipped", as_of_date(as_of))
    counts_by_customer = (
        summary.join(required_dates, "requirement_date_id", "left")
        .join(shipped_dates, "shipment_date_id", "left")
        .groupBy("customer_id")
        .agg(count_if(is_delayed).alias("delayed"), count("*").alias("orders"))
    )
    return (
        counts_by_customer.join(dim_customer, "customer_id", "left")
        .groupBy(col("zip_code").alias("customerZipCode"))
        .agg(
            F.sum("delayed").alias("delayedShipmentsCount"),
            F.sum("orders").alias("shipmentsCount"),
        )
    )


def team_sales(
    sales: DataFrame,
    staff_hierarchy: DataFrame,
    dim_staff: DataFrame,
    dim_date: DataFrame,
    team: TeamPeriod,
) -> DataFrame:
    """Return one quarter's sales for each member of a manager's team, at any hierarchy depth.

    ``sales`` is the order summary or the order fact table; for the latter, only that quarter's
    files are read. Staff who report to two managers with the given name are counted twice.
    """
    quarter_dates = dim_date.filter(
        (col("year") == team.year) & (col("quarter") == team.quarter)
    )
    sales_by_staff = (
        sales.filter(col("order_date_id").between(*map(key_of, team.days)))
        .join(role_playing_date_dim(quarter_dates, "order_date_id"), "order_date_id")
        .groupBy("staff_id")
        .agg(F.sum("order_amount").alias("amount"))
    )
    managers = dim_staff.filter(col("first_name") == team.manager)
    memberships = (
        staff_hierarchy.join(managers, "staff_id", "left_semi")
        .groupBy(col("subordinate_id").alias("staff_id"))
        .agg(count("*").alias("teams"))
    )
    return (
        sales_by_staff.join(memberships, "staff_id")
        .join(dim_staff, "staff_id", "left")
        .select(
            full_name().alias("name"),
            (col("amount") * col("teams")).cast(TOTAL).alias("sales_amount"),
        )
    )
