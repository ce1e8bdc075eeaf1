"""Market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starmart.operators.cooccurrence import frequent_pairs


def compute_product_pairs(order_items: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` orders.

    ``lift`` is the ratio of observed co-occurrences to those expected under independence.
    """
    basket_items = order_items.select(
        col("order_id").alias("basket"), col("product_id").alias("item")
    )
    observed = col("together").cast("double") * col("baskets")
    expected = col("baskets_a").cast("double") * col("baskets_b")
    return frequent_pairs(basket_items, min_orders).select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        "together",
        "baskets_a",
        "baskets_b",
        (observed / expected).alias("lift"),
    )
