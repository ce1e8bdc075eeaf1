"""Weekly demand forecasting per category, using classical multiplicative decomposition.

A category's forecast is the product of next year's total volume, the category's recent share and
the week's seasonal share. Trend and seasonality are estimated across all categories, because a
single category's weekly series is too noisy. Years are 52 weeks, counted back from the first
forecast week. All history is used, with weights that decay exponentially by year.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
)

from starmart.functions.dates import days_between
from starmart.functions.numbers import safe_divide
from starmart.runtime import materialize

WEEKS_PER_YEAR = 52

# A week's seasonal share is averaged with this many weeks on either side.
SMOOTHING_WEEKS = 2


def forecast_demand(
    lines: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    first_week: date,
    horizon_weeks: int,
    yearly_decay: float = 0.6,
) -> DataFrame:
    """Forecast units per category for up to 52 weeks, alongside actuals where available.

    Only order ``lines`` dated before ``first_week`` influence the forecast. Each year's weight is
    ``yearly_decay`` times that of the following year.
    """
    if not 0 < horizon_weeks <= WEEKS_PER_YEAR:
        raise ValueError(
            f"can forecast 1 to {WEEKS_PER_YEAR} weeks, not {horizon_weeks}"
        )
    week = col("week")
    demand = materialize(
        lines.withColumn("week", floor(days_between(lit(first_week), "order_date") / 7))
        .filter(week < horizon_weeks)
        .groupBy("product_id", week)
        .agg(F.sum("quantity").alias("units"))
        .join(products.select("product_id", "category_id"), "product_id")
        .groupBy("category_id", week)
        .agg(F.sum("units").alias("units"))
    )
    year = floor(week / WEEKS_PER_YEAR)
    history = demand.filter(week < 0).withColumns(
        {"year": year, "weight": F.pow(yearly_decay, -1 - year)}
    )

    forecast = (
        col("category_share") * col("week_share") * _forecast_annual_units(history)
    )
    return (
        categories.select(
            "category_id", explode(lit(list(range(horizon_weeks)))).alias("week")
        )
        .join(demand, ["category_id", "week"], "left")
        .join(
            _compute_shares(history, "category_id", "category_share"),
            "category_id",
            "left",
        )
        .join(_compute_weekly_shares(history), "week", "left")
        .select(
            "category_id",
            date_add(lit(first_week), week * 7).alias("week_start"),
            coalesce("units", lit(0)).alias("actual_units"),
            greatest(forecast, lit(0.0)).alias("forecast_units"),
        )
    )


def _forecast_annual_units(history: DataFrame) -> float:
    """Extrapolate a weighted linear trend of yearly totals; given one year, return its total.

    A partial first year is annualized and down-weighted according to its coverage.
    """
    weeks_observed = (col("year") + 1) * WEEKS_PER_YEAR - history.agg(
        F.min("week")
    ).scalar()
    coverage = least(weeks_observed / WEEKS_PER_YEAR, lit(1.0))
    # Collects only one row per year to the driver.
    yearly_totals = (
        history.groupBy("year", "weight")
        .agg(F.sum("units").alias("units"))
        .select("year", col("units") / coverage, sqrt("weight") * coverage)
        .collect()
    )
    if len(yearly_totals) < 2:
        return float(sum(units for _, units, _ in yearly_totals))
    years, units, weights = zip(*sorted(yearly_totals))
    return float(np.polyfit(years, units, 1, w=weights)[-1])


def _compute_weekly_shares(history: DataFrame) -> DataFrame:
    smoothing_window = sequence(
        col("week") - SMOOTHING_WEEKS, col("week") + SMOOTHING_WEEKS
    )
    exploded = history.select(
        "units", "weight", explode(smoothing_window).alias("nearby")
    ).withColumn("week", pmod("nearby", lit(WEEKS_PER_YEAR)))
    return _compute_shares(exploded, "week", "week_share")


def _compute_shares(demand: DataFrame, key: str, output_col: str) -> DataFrame:
    """Return each key's share of weighted units. Decimals keep sums independent of task order."""
    weighted_sum = F.sum(col("units") * col("weight").cast("decimal(16, 15)"))
    total_units = demand.agg(weighted_sum).scalar()
    units_per_key = demand.groupBy(key).agg(weighted_sum.alias("units"))
    return units_per_key.select(
        key, safe_divide(col("units"), total_units).alias(output_col)
    )
