"""Predict the probability that an order ships after its required date."""

from __future__ import annotations

from uuid import uuid4

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, dayofweek, greatest, isnotnull, least, lit, month

from starmart.functions.dates import days_between
from starmart.operators.frames import create_literal_df, union_all
from starmart.storage.store import TableStore

# Cap on lead time: longer values have no further effect that is measurable from the history.
MAX_LEAD_TIME_DAYS = 14

_CURRENT_MODEL_KEY = "model/late_shipments"


def _feature_columns() -> dict[str, Column]:
    """Return the features available at order time. All are treated as categorical."""
    lead_time_days = days_between("order_date", "required_date")
    return {
        "store": col("store_id"),
        "notice": least(greatest(lead_time_days, lit(-1)), lit(MAX_LEAD_TIME_DAYS)),
        "weekday": dayofweek("order_date"),
        "month": month("order_date"),
    }


def train(orders: DataFrame) -> PipelineModel:
    """Fit a logistic regression on shipped orders.

    Orders with identical features and label are aggregated into one weighted row, so the history
    is scanned once and the cost of a solver iteration does not grow with its size.
    """
    features = _feature_columns()
    weighted_samples = (
        orders.filter(isnotnull("shipped_date"))
        .withColumns(features)
        .groupBy(*features, (col("shipped_date") > col("required_date")).alias("late"))
        .count()
    )
    # One pseudo-observation per class keeps the fit well defined if the history lacks a class.
    prior = create_literal_df(
        orders.sparkSession,
        [{"late": is_late, "count": 1} for is_late in (False, True)],
        "late boolean, count bigint",
    )
    hasher = FeatureHasher(
        inputCols=list(features),
        categoricalCols=list(features),
        outputCol="features",
        numFeatures=1 << 14,
    )
    classifier = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-4)
    training_data = union_all([weighted_samples, prior]).withColumn(
        "label", col("late").cast("double")
    )
    return Pipeline(stages=[hasher, classifier]).fit(training_data)


def save(model: PipelineModel, store: TableStore) -> None:
    """Save the model to a new directory in the store, then commit it as the current model."""
    model_dir = f"_models/late_shipments-{uuid4().hex}"
    model.save(store.root / model_dir)
    store.commit(marks={_CURRENT_MODEL_KEY: model_dir})


def load(store: TableStore) -> PipelineModel:
    return PipelineModel.load(store.root / store.mark(_CURRENT_MODEL_KEY))


def score(model: PipelineModel, orders: DataFrame) -> DataFrame:
    """Predict each order's ``late_probability``. Order status and ship date are not used."""
    return model.transform(orders.withColumns(_feature_columns())).select(
        "order_id", vector_to_array("probability")[1].alias("late_probability")
    )
