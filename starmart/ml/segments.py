"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, isnotnull, lit, ln, log1p

from starmart.functions.dates import as_of_date, days_between
from starmart.functions.money import total
from starmart.runtime import materialize_and_measure


def customer_segments(
    orders: DataFrame, as_of: date | None = None, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster customers with k-means. ``orders`` must include their line totals.

    Counts and amounts are log-transformed and all three features are scaled to unit variance, so
    that neither outliers such as trade accounts nor differences in scale dominate the clustering.
    """
    profiles, customer_count = materialize_and_measure(
        orders.filter(isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(
            days_between(F.max("order_date"), as_of_date(as_of)).alias("recency_days"),
            count("*").alias("order_count"),
            total("amount").alias("amount"),
        ),
        count("*"),
    )
    if customer_count == 0:
        return profiles.withColumn("segment", lit(0))

    features = profiles.withColumns(
        {"frequency": ln("order_count"), "value": log1p(greatest("amount", lit(0)))}
    )
    stages = [
        VectorAssembler(
            inputCols=["recency_days", "frequency", "value"], outputCol="point"
        ),
        StandardScaler(inputCol="point", outputCol="features", withMean=True),
        KMeans(k=num_segments, seed=seed, tol=1e-2, predictionCol="segment"),
    ]
    model = Pipeline(stages=stages).fit(features)
    return model.transform(features).select(*profiles.columns, "segment")
