"""Customer retention by cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, months_between

from starmart.functions.dates import month_start
from starmart.functions.money import total


def compute_customer_cohorts(orders: DataFrame) -> DataFrame:
    """Compute active customers, sales and retention by first-order month and months elapsed.

    ``orders`` must include line totals. Orders are aggregated per customer and month before finding
    the cohort month, so even the largest customer's window partition has at most one row per month.
    """
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    # Every customer is active in their cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        orders.filter(isnotnull("customer_id"))
        .groupBy("customer_id", month_start("order_date").alias("month"))
        .agg(F.sum("amount").alias("amount"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", months_since)
        .agg(count("*").alias("active_customers"), total("amount").alias("amount"))
        .withColumn("retention", col("active_customers") / cohort_size)
    )
