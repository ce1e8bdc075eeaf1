"""Test that approximate queries stay within their stated error bounds."""

from __future__ import annotations

import pytest

from starmart.analytics import queries
from starmart.definitions import expand_definitions
from tests.support import database, get_extract_dir


@pytest.fixture(params=["awkward", "sf0.1"])
def data_dir(request, awkward_dir) -> str:
    return awkward_dir if request.param == "awkward" else get_extract_dir(request.param)


def test_approx_distinct_customers_are_within_five_percent(spark, data_dir):
    exact = database(data_dir).sql(
        """SELECT ['store_year', 'store', 'year', 'all'][grouping(store_id, year) + 1],
                  store_id, year, count(*), count(DISTINCT customer_id)
           FROM (SELECT *, year(order_date) AS year FROM store_orders WHERE customer_id IS NOT NULL)
           GROUP BY CUBE (store_id, year)"""
    )
    expected = {row[:4]: row[4] for row in exact.fetchall()}
    estimated = queries.approx_customers_by_period(spark, data_dir).collect()
    assert {row[:4]: row[4] for row in estimated} == pytest.approx(
        expected, rel=0.05, abs=2
    )


def test_approx_quantiles_are_observed_values_within_half_percent_rank_error(
    spark, data_dir
):
    connection = database(data_dir)
    connection.register(
        "found", queries.approx_order_value_quantiles(spark, data_dir).toArrow()
    )
    ranks = connection.sql(
        expand_definitions(
            """WITH orders AS (
                   SELECT order_id, year(order_date) AS year, sum(amount) AS value
                   FROM ${order_lines} GROUP BY ALL)
               SELECT percentile, order_count, count(*),
                      count_if(value < approx_value), count_if(value <= approx_value)
               FROM orders LEFT JOIN found USING (year) GROUP BY year, percentile, order_count"""
        )
    ).fetchall()
    assert {percentile for percentile, *_ in ranks} == {25, 50, 75, 90, 99}
    for (
        percentile,
        reported_count,
        exact_count,
        count_below,
        count_at_or_below,
    ) in ranks:
        assert reported_count == exact_count
        assert count_below < count_at_or_below
        assert count_below <= exact_count * (percentile + 0.5) / 100 + 1
        assert count_at_or_below >= exact_count * (percentile - 0.5) / 100 - 1


def test_approx_quantiles_preserve_decimal_precision(spark, shop_with):
    source = shop_with(order_items=[(100, 1, 10, 9_999_999, "99999999.99", "0.00")])
    quantiles = queries.approx_order_value_quantiles(spark, source.folder).collect()
    assert {str(row.approx_value) for row in quantiles} == {"999999899900000.01"}


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, shop_with):
    product_ids = [*range(100, 49_000), *[1] * 500, *[2] * 240, *[3] * 360]
    lines = [
        (100 + n % 7, n, product_id, 1, "1.00", "0.00")
        for n, product_id in enumerate(product_ids[::-1])
    ]
    heavy_keys_df = queries.approx_heavy_keys(
        spark, shop_with(order_items=lines).folder
    )
    ((_, product_id, estimate),) = heavy_keys_df.filter(
        "key_name = 'product_id'"
    ).collect()
    assert product_id == 1 and 500 <= estimate <= 515
