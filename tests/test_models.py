"""Tests for the ML models: accuracy on held-out data and no leakage of future data."""

from __future__ import annotations

import shutil
from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from starmart.definitions import expand_definitions
from starmart.ml import queries
from starmart.ml.demand import forecast_demand
from tests import samples
from tests.support import database, get_extract_dir, rows, write_extract

SCALES = ["sf0.01", "sf0.1"]


def table(data_dir: str, query: str, **dataframes: pd.DataFrame) -> pd.DataFrame:
    connection = database(data_dir)
    for name, df in dataframes.items():
        connection.register(name, df)
    return connection.sql(expand_definitions(query)).df()


def copy_extract_with_orders(data_dir: str, output_dir: Path, orders_query: str) -> str:
    """Copy the extract, replacing its orders with the result of ``orders_query``."""
    shutil.copytree(
        data_dir, output_dir, ignore=shutil.ignore_patterns("store_orders.parquet")
    )
    # The copy inherits the extract's permissions, which may be read-only.
    output_dir.chmod(0o755)
    database(data_dir).sql(orders_query).write_parquet(
        str(output_dir / "store_orders.parquet")
    )
    return str(output_dir)


@pytest.mark.parametrize("scale", SCALES)
def test_late_shipment_model_auc_and_calibration_on_holdout(spark, scale):
    scored = table(
        get_extract_dir(scale),
        """SELECT late_probability AS p, shipped_date > required_date AS late
           FROM store_orders JOIN scores USING (order_id) WHERE shipped_date IS NOT NULL""",
        scores=queries.late_shipment_model(spark, get_extract_dir(scale)).toPandas(),
    )
    late_count = scored.late.sum()
    on_time_count = (~scored.late).sum()
    area_under_roc = (
        scored.p.rank()[scored.late].mean() - (late_count + 1) / 2
    ) / on_time_count
    assert area_under_roc >= 0.78
    assert abs(scored.p.mean() - scored.late.mean()) <= 0.05


def test_late_shipment_model_has_no_label_leakage(spark, awkward_dir, tmp_path):
    masked_dir = copy_extract_with_orders(
        awkward_dir,
        tmp_path / "blinded",
        """SELECT * REPLACE (if(order_date < '2020-07-01', shipped_date, NULL) AS shipped_date,
                             1::SMALLINT AS order_status) FROM store_orders""",
    )
    scores = dict(rows(queries.late_shipment_model(spark, awkward_dir)))
    holdout_orders = table(
        awkward_dir, "FROM store_orders WHERE order_date >= '2020-07-01'"
    )
    assert set(scores) == set(holdout_orders.order_id)
    assert all(0 <= probability <= 1 for probability in scores.values())
    masked_scores = dict(rows(queries.late_shipment_model(spark, masked_dir)))
    assert masked_scores == pytest.approx(scores, abs=1e-9)


def test_late_probability_is_one_half_without_training_data(spark, shop_dir):
    scores = queries.late_shipment_model(spark, shop_dir, cut_off=date(2000, 1, 1))
    assert [probability for _, probability in rows(scores)] == pytest.approx([0.5] * 8)


@pytest.mark.parametrize(("scale", "allowed"), [("sf0.01", 0.95), ("sf0.1", 0.7)])
def test_forecast_beats_prior_year_mean_baseline(spark, scale, allowed):
    comparison = table(
        get_extract_dir(scale),
        """WITH weekly AS (
               SELECT category_id, date_trunc('week', order_date)::DATE AS week_start,
                      sum(quantity) AS units
               FROM ${order_lines} JOIN products USING (product_id) GROUP BY ALL),
           naive AS (
               SELECT category_id, sum(units) / 52 AS mean FROM weekly
               WHERE week_start BETWEEN '2020-01-06' AND '2021-01-03' GROUP BY ALL)
           SELECT actual_units, forecast_units, ifnull(units, 0) AS units, mean
           FROM forecast LEFT JOIN weekly USING (category_id, week_start)
           JOIN naive USING (category_id)""",
        forecast=queries.demand_forecast(spark, get_extract_dir(scale)).toPandas(),
    )
    assert len(comparison) == 12 * 24
    assert (comparison.actual_units == comparison.units).all()
    absolute_error = (comparison.forecast_units - comparison.units).abs().sum()
    assert (
        absolute_error <= allowed * (comparison["mean"] - comparison.units).abs().sum()
    )


def test_forecast_ignores_orders_in_forecast_period(spark, awkward_dir, tmp_path):
    training_dir = copy_extract_with_orders(
        awkward_dir,
        tmp_path / "past",
        "FROM store_orders WHERE order_date < '2021-01-04'",
    )
    forecast, training_only_forecast = (
        rows(queries.demand_forecast(spark, data_dir).drop("actual_units"))
        for data_dir in (awkward_dir, training_dir)
    )
    assert forecast == training_only_forecast
    assert len(forecast) == 4 * 24
    assert all(0 <= units < float("inf") for *_, units in forecast)


def test_forecast_training_includes_oldest_years(spark, tmp_path):
    full_dir = get_extract_dir("sf0.001")
    query = "FROM store_orders WHERE year(order_date) <> 2016 OR order_id % 2 = 0"
    full_total, downsampled_total = (
        sum(
            row.forecast_units
            for row in queries.demand_forecast(spark, data_dir).collect()
        )
        for data_dir in (
            full_dir,
            copy_extract_with_orders(full_dir, tmp_path / "fewer", query),
        )
    )
    assert full_total != pytest.approx(downsampled_total, rel=1e-3)


def test_forecast_rejects_horizon_over_52_weeks(shop):
    with pytest.raises(ValueError, match="1 to 52 weeks"):
        forecast_demand(
            *map(shop.read, ["order_items", "products", "categories"]), date.min, 53
        )


@pytest.mark.parametrize("scale", ["sf0.001", *SCALES])
def test_segments_explain_most_of_the_variance(spark, scale):
    customers = queries.customer_segments(spark, get_extract_dir(scale)).toPandas()
    log_amount = np.log1p(customers.amount.astype(float).clip(lower=0))
    rfm = pd.concat(
        [customers.recency_days, np.log(customers.order_count), log_amount], axis=1
    )
    rfm = (rfm - rfm.mean()) / rfm.std()
    residuals = rfm - rfm.groupby(customers.segment).transform("mean")
    assert set(customers.segment) == set(range(5))
    assert (residuals**2).to_numpy().sum() <= 0.4 * (rfm**2).to_numpy().sum()


def test_segments_include_exact_rfm_metrics(spark, awkward_dir):
    expected = database(awkward_dir).sql(
        expand_definitions(
            """SELECT customer_id, DATE '2021-06-23' - max(order_date), count(DISTINCT order_id),
                      sum(amount)
               FROM ${order_lines} WHERE customer_id IS NOT NULL GROUP BY 1 ORDER BY 1"""
        )
    )
    rfm_df = queries.customer_segments(spark, awkward_dir).drop("segment")
    assert rows(rfm_df) == expected.fetchall()


def test_customers_with_identical_features_share_a_segment(spark, tmp_path):
    tables = {
        "store_orders": [
            (n, n, 4, "2021-01-01", "2021-01-02", None, 1, 1) for n in range(3)
        ],
        "order_items": [(n, 1, 10, -1, "5.00", "0.00") for n in range(3)],
    }
    segments = queries.customer_segments(spark, write_extract(tmp_path, tables))
    assert [row.segment for row in segments.collect()] == [0, 0, 0]


PURCHASES_SQL = """
WITH bought AS (FROM ${order_lines} WHERE customer_id IS NOT NULL),
past AS (SELECT DISTINCT customer_id, product_id FROM bought WHERE order_date < '2020-07-01'),
later AS (SELECT DISTINCT customer_id, product_id FROM bought WHERE order_date >= '2020-07-01'),
popular AS (SELECT product_id, count(*) AS buyers FROM past GROUP BY ALL),
owners AS (SELECT customer_id, count(*) AS owns FROM past GROUP BY ALL)
"""


@pytest.mark.parametrize("scale", SCALES)
def test_recommendations_beat_popularity_baseline(spark, scale):
    hits = table(
        get_extract_dir(scale),
        PURCHASES_SQL + """, ranked AS (
                 SELECT *, row_number() OVER (ORDER BY buyers DESC, product_id) AS place
                 FROM popular),
             baseline AS (
                 FROM owners JOIN ranked ON place <= owns + 10
                 ANTI JOIN past USING (customer_id, product_id)
                 QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY place) <= 10)
             SELECT (SELECT count(DISTINCT customer_id) FROM offers NATURAL JOIN later) AS model,
                    (SELECT count(DISTINCT customer_id) FROM baseline NATURAL JOIN later) AS naive
          """,
        offers=queries.product_recommendations(
            spark, get_extract_dir(scale)
        ).toPandas(),
    )
    assert hits.model[0] >= 1.1 * hits.naive[0]


@pytest.mark.parametrize("source", ["awkward", "sf0.001"])
def test_recommends_up_to_ten_unpurchased_products_per_customer(
    spark, awkward_dir, source
):
    data_dir = awkward_dir if source == "awkward" else get_extract_dir(source)
    per_customer = table(
        data_dir,
        PURCHASES_SQL
        + """SELECT least(10, (SELECT count(*) FROM popular) - owns) AS due,
                    count(offer_rank) AS offered, count(DISTINCT offer_rank) AS ranks,
                    ifnull(max(offer_rank), 0) AS last_rank,
                    count(DISTINCT product_id) FILTER (
                        product_id IN (SELECT product_id FROM popular)
                        AND (customer_id, product_id) NOT IN (FROM past)) AS eligible
             FROM owners FULL JOIN offers USING (customer_id) GROUP BY customer_id, owns""",
        offers=queries.product_recommendations(spark, data_dir).toPandas(),
    )
    if source == "awkward":
        assert (
            per_customer.due.min() < 10
        ), "the sample should have a customer who owns nearly all"
    assert per_customer.eq(per_customer.due, axis=0).all(axis=None)


def test_recommendations_ignore_purchases_after_cutoff(spark, awkward_dir, tmp_path):
    training_dir = copy_extract_with_orders(
        awkward_dir,
        tmp_path / "past",
        "FROM store_orders WHERE order_date < '2020-07-01'",
    )
    recommendations = rows(queries.product_recommendations(spark, awkward_dir))
    assert recommendations == rows(queries.product_recommendations(spark, training_dir))


def test_injected_anomalies_are_ranked_first(spark, tmp_path):
    orders = [
        [n, 1, 4, "2021-01-01", f"2021-01-0{2 + n % 4}", "2021-01-03", 1, 1]
        for n in range(300)
    ]
    items = [[n, 1, 10, 1 + n % 3, "100.00", f"0.{n % 2}0"] for n in range(299)]
    orders[10][4] = "2099-12-31"
    orders[20][5] = "2020-12-01"
    items[30][4] = "1.00"
    items[40][5] = "15.00"
    items += [[50, 2, 10, 500, "100.00", "0.00"], [999, 1, 10, 1, "100.00", "0.00"]]
    tables = {
        "store_orders": orders,
        "order_items": items,
        "products": samples.SHOP_TABLES["products"],
    }

    ranked = queries.order_anomaly_scores(spark, write_extract(tmp_path, tables))
    assert [rank for (rank,) in rows(ranked.select("review_rank"))] == list(
        range(1, 301)
    )
    top_df = ranked.where("review_rank <= 5").select(
        "order_id", "oddest_feature", "oddest_item_id"
    )
    assert rows(top_df) == [
        (10, "days_of_notice", None),
        (20, "days_to_ship", None),
        (30, "price_to_catalogue", 1),
        (40, "discount", 1),
        (50, "quantity", 2),
    ]
