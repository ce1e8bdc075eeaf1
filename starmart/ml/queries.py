"""Queries that train and apply the models on a directory of extracts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmart.defaults import EXTRACT_DATE
from starmart.ml import anomalies, demand, late_shipments, recommendations, segments
from starmart.reports.order_summary import orders_with_totals
from starmart.sources.files import read_tables
from starmart.storage.store import TableStore
from starmart.warehouse.facts import order_lines

# Models train on orders before this date, leaving about a year as a holdout set.
TRAINING_CUT_OFF = date(2020, 7, 1)


def late_shipment_model(
    spark: SparkSession, data_dir: str, cut_off: date = TRAINING_CUT_OFF
) -> DataFrame:
    """Train and save the late-shipment model, then reload it to score the holdout orders."""
    (orders,) = read_tables(spark, data_dir, "store_orders")
    is_training = col("order_date") < cut_off
    model_store = TableStore.scratch(spark, "models")
    late_shipments.save(late_shipments.train(orders.filter(is_training)), model_store)
    return late_shipments.score(
        late_shipments.load(model_store), orders.filter(~is_training)
    )


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    first_week: date = date(2021, 1, 4),
    horizon_weeks: int = 24,
) -> DataFrame:
    """Return forecast and actual units per category and week."""
    products, categories = read_tables(spark, data_dir, "products", "categories")
    return demand.forecast_demand(
        _lines(spark, data_dir), products, categories, first_week, horizon_weeks
    )


def customer_segments(
    spark: SparkSession, data_dir: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Cluster customers by recency, frequency and monetary value (RFM)."""
    orders = orders_with_totals(
        *read_tables(spark, data_dir, "store_orders", "order_items")
    )
    return segments.customer_segments(orders, as_of)


def product_recommendations(
    spark: SparkSession, data_dir: str, cut_off: date = TRAINING_CUT_OFF
) -> DataFrame:
    """Return the top ten product recommendations for each customer."""
    return recommendations.recommend_products(_lines(spark, data_dir), cut_off)


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every order by how anomalous its prices, discounts, quantities and dates are."""
    tables = read_tables(spark, data_dir, "store_orders", "order_items", "products")
    return anomalies.order_anomaly_scores(*tables)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_lines(*read_tables(spark, data_dir, "store_orders", "order_items"))
