"""Approximate distinct counts, quantiles and heavy hitters without the cost of a full sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    when,
    year,
)

from starmart.functions.money import TOTAL
from starmart.functions.numbers import sum_or_zero
from starmart.runtime import materialize, materialize_and_measure
from starmart.warehouse.facts import order_lines

# HyperLogLog with 2^14 registers takes at most 16 KiB and has a standard error of 0.8%.
SKETCH_LOG_SIZE = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# A top-k sketch of this size overestimates a product's count by less than 0.03% of all lines.
MAX_TRACKED_PRODUCTS = 10_000

ORDER_HEADER_KEYS = ["customer_id", "store_id", "staff_id"]


def customer_sketches(orders: DataFrame) -> DataFrame:
    """Build a customer HLL sketch and order count per store and year, excluding null customers."""
    return (
        orders.filter(isnotnull("customer_id"))
        .groupBy("store_id", year("order_date").alias("year"))
        .agg(
            count("*").alias("order_count"),
            hll_sketch_agg("customer_id", SKETCH_LOG_SIZE).alias("customers"),
        )
    )


def estimate_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct customers per store-year, store, year and overall."""
    scope = lit(["store_year", "store", "year", "all"])[grouping_id()]
    return (
        sketches.cube("store_id", "year")
        .agg(
            scope.alias("scope"),
            F.sum("order_count").alias("order_count"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
        )
        .select("scope", "store_id", "year", "order_count", "approx_customers")
    )


def estimate_order_value_quantiles(
    orders: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate order value percentiles per year.

    ``orders`` must include line totals. Each task builds a bounded-size sketch, so a year's orders
    are never shuffled to one partition. The sketch stores doubles, so each estimate is then mapped
    back to the exact order amount it was cast from.
    """
    fractions = [percentile / 100 for percentile in percentiles]
    order_values = materialize(
        orders.select(year("order_date").alias("year"), "amount")
    )
    amount_double = col("amount").cast("double")
    estimates = (
        order_values.groupBy("year")
        .agg(
            count("*").alias("order_count"),
            percentile_approx(amount_double, fractions, QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        .select(
            "year", "order_count", posexplode("estimates").alias("place", "estimate")
        )
        .withColumn("percentile", lit(list(percentiles))[col("place")])
    )
    exact_amount = F.min(when(amount_double == col("estimate"), col("amount")))
    # Safe to broadcast: there are only a few estimates per year, regardless of order volume.
    return (
        order_values.join(broadcast(estimates), "year")
        .groupBy("year", "percentile", "order_count")
        .agg(exact_amount.cast(TOTAL).alias("approx_value"))
    )


def find_skewed_keys(
    orders: DataFrame, order_items: DataFrame, min_percent: int = 1
) -> DataFrame:
    """Find product, customer, store and staff keys on at least ``min_percent`` of all order lines.

    These keys cause join skew. Order header keys are counted exactly, from one row per order.
    Products use a bounded-size top-k sketch, which is exact until it reaches capacity. Its input
    lines are only anti-joined against order ids with no header, which avoids a shuffle unless
    there are many such ids.
    """
    line_counts = order_items.groupBy("order_id").agg(count("*").alias("lines"))
    has_header = isnotnull("order_date")
    per_order, total_lines = materialize_and_measure(
        line_counts.join(
            orders.select("order_id", "order_date", *ORDER_HEADER_KEYS),
            "order_id",
            "left",
        ),
        sum_or_zero(when(has_header, col("lines"))),
    )
    header_key_counts = (
        per_order.filter(has_header)
        .unpivot("lines", ORDER_HEADER_KEYS, "key_name", "key_value")
        .groupBy("key_name", "key_value")
        .agg(F.sum("lines").alias("approx_lines"))
    )
    orphan_order_ids = materialize(per_order.filter(~has_header).select("order_id"))
    sketch = expr(
        f"approx_top_k(product_id, {MAX_TRACKED_PRODUCTS}, {MAX_TRACKED_PRODUCTS})"
    )
    product_counts = (
        order_lines(orphan_order_ids, order_items, "left_anti")
        .agg(sketch.alias("products"))
        .select(lit("product_id"), inline("products"))
    )
    is_skewed = col("approx_lines") * 100 >= total_lines * min_percent
    return header_key_counts.union(product_counts).filter(
        isnotnull("key_value") & is_skewed
    )
