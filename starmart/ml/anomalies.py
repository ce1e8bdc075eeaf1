"""Anomaly detection that ranks orders for review by the tail probabilities of their features.

Each feature is modelled by its empirical distribution. A value's *surprisal* (the ``surprise``
column) is -log10 of its two-sided tail probability: 3 means that one value in a thousand is as
extreme. See Li et al., "ECOD" (IEEE TKDE, 2022). The method is non-parametric, which matters
because quantities and discounts are concentrated on a single value, and its scores are explainable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    desc,
    floor,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    log10,
    log1p,
    sign,
    struct,
    when,
)

from starmart.functions.dates import days_between
from starmart.functions.numbers import safe_divide
from starmart.operators.frames import union_all
from starmart.operators.ordering import number_rows
from starmart.warehouse.facts import join_products

FEATURES = [
    "days_of_notice",
    "days_to_ship",
    "price_to_catalogue",
    "discount",
    "quantity",
]

# Adjacent bins differ by about 2%, so the widest possible value range needs under 3,000 bins.
_BINS_PER_LOG_UNIT = 50


def order_anomaly_scores(
    orders: DataFrame, order_items: DataFrame, products: DataFrame
) -> DataFrame:
    """Score and rank every order, most anomalous first.

    ``anomaly_score`` is the sum of the order's maximum surprisal per feature. ``oddest_feature``
    and ``oddest_value`` identify the top contributor, and ``oddest_item_id`` identifies its order
    line if it is a line-level feature.
    """
    binned_features = _bin_features(orders, order_items, products)
    feature = col("feature")
    surprisal = col("surprise")
    max_surprisals = [
        F.max(when(feature == i, surprisal).otherwise(0.0))
        for i in range(len(FEATURES))
    ]
    # The model is safe to broadcast: one row per feature and bin, regardless of order volume. Most
    # line values have zero surprisal and can be filtered out without affecting the score.
    scores = (
        binned_features.join(
            broadcast(_surprisal_per_bin(binned_features)), ["feature", "bin"]
        )
        .filter((surprisal > 0) | isnull("item_id"))
        .groupBy("order_id")
        .agg(
            sum(max_surprisals).alias("anomaly_score"),
            F.max(struct(surprisal, feature, "item_id", "value")).alias("oddest"),
            bool_or(isnull("item_id")).alias("has_header"),
        )
        .filter("has_header")
    )
    return number_rows(
        scores, [desc("anomaly_score"), "order_id"], "review_rank"
    ).select(
        "order_id",
        "review_rank",
        "anomaly_score",
        lit(FEATURES)[col("oddest.feature")].alias("oddest_feature"),
        col("oddest.value").alias("oddest_value"),
        col("oddest.item_id").alias("oddest_item_id"),
    )


def _bin_features(
    orders: DataFrame, order_items: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row per non-null feature value, with its ``FEATURES`` index and log-scale bin."""

    def unpivot_features(**features: Column) -> Column:
        return inline(
            array(
                *[
                    struct(
                        lit(FEATURES.index(name)).alias("feature"),
                        value.cast("double").alias("value"),
                    )
                    for name, value in features.items()
                ]
            )
        )

    header_features = orders.select(
        "order_id",
        unpivot_features(
            days_of_notice=days_between("order_date", "required_date"),
            days_to_ship=days_between("order_date", "shipped_date"),
        ),
    )
    catalogue = products.select(
        "product_id", col("list_price").alias("catalogue_price")
    )
    line_features = join_products(order_items, catalogue).select(
        "order_id",
        "item_id",
        unpivot_features(
            price_to_catalogue=safe_divide(col("list_price"), col("catalogue_price")),
            discount=col("discount"),
            quantity=col("quantity"),
        ),
    )
    return (
        union_all([header_features, line_features])
        .filter(isnotnull("value"))
        .withColumn(
            "bin", floor(sign("value") * log1p(F.abs("value")) * _BINS_PER_LOG_UNIT)
        )
    )


def _surprisal_per_bin(binned_features: DataFrame) -> DataFrame:
    feature_window = Window.partitionBy("feature")
    total_count = F.sum("count").over(feature_window)
    left_tail_count = F.sum("count").over(feature_window.orderBy("bin"))
    right_tail_count = total_count - left_tail_count + col("count")
    two_sided_count = least(2 * left_tail_count, 2 * right_tail_count, total_count)
    return (
        binned_features.groupBy("feature", "bin")
        .count()
        .select(
            "feature", "bin", log10(total_count / two_sided_count).alias("surprise")
        )
    )
