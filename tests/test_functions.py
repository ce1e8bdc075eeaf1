"""Test calendar, amount and conversion functions against results computed in Python."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, current_date, struct

from starmart.functions import dates, money, numbers, text
from starmart.functions.parsing import try_parse
from starmart.model.operational import ORDER_ITEMS
from starmart.model.spec import DATE, ID, SMALLINT, UNIT_DISCOUNT, conform
from starmart.warehouse.dimensions import dim_date
from tests.support import make_dataframe, rows, settings


def evaluate(spark, expression, schema: str, values: list[tuple]) -> list:
    return [
        value
        for (value,) in make_dataframe(spark, schema, values)
        .select(expression)
        .collect()
    ]


def test_dim_date_matches_python_datetime(spark):
    days = [date(2016, 1, 1) + timedelta(days=offset) for offset in range(3000)]
    assert days[-1] == date(2024, 3, 18)
    with settings(spark, {"spark.sql.session.timeZone": "America/Sao_Paulo"}):
        assert rows(dim_date(spark)) == [
            (
                int(f"{day:%Y%m%d}"),
                day,
                f"{day:%A}",
                day.day,
                (day.day + 6) // 7,
                day.isocalendar().week,
                day.month,
                f"{day:%B}",
                (day.month + 2) // 3,
                day.year,
                day.weekday() >= 5,
            )
            for day in days
        ]


def test_day_name_is_correct_for_date_skipped_by_time_zone(spark):
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Apia"}):
        assert dim_date(spark, date(2011, 12, 30), days=1).first().day_name == "Friday"


def test_dim_date_rejects_range_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="1 to 100000 days"):
        dim_date(spark, days=1_000_000)


def test_date_key_round_trips(spark):
    days = [date.min, date(1582, 10, 10), date(2016, 2, 29), date.max, None]
    round_trip = dates.key_to_date(dates.date_key(col("day")))
    assert evaluate(spark, round_trip, "day date", [(day,) for day in days]) == days


def test_as_of_date_defaults_to_today(spark):
    assert spark.range(1).select(dates.as_of_date(None) == current_date()).first()[0]


def test_wall_clock_hours_ignore_daylight_saving_time(spark):
    schema = "start timestamp_ntz, end timestamp_ntz"
    dst_interval = ("2021-03-14 02:30", "2021-03-14 04:00")
    start, end = col("start"), col("end")
    expression = struct(dates.hour_start(start), dates.hours_between(start, end))
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert evaluate(spark, expression, schema, [dst_interval]) == [
            (datetime(2021, 3, 14, 2), 1.5)
        ]


def test_rate_discount_rounds_once_half_away_from_zero(spark):
    schema = "list_price decimal(10,2), discount decimal(4,2), quantity int"
    lines = [
        ("49.99", "0.50", 1),
        ("49.99", "0.50", -1),
        ("49.99", "0.50", 2),
        ("1.00", "1.50", 1),
    ]
    amounts = evaluate(
        spark, money.discounted_amount(money.Discount.RATE), schema, lines
    )
    assert amounts == list(map(Decimal, ["25.00", "-25.00", "49.99", "-0.50"]))


def test_integer_division_truncates_towards_zero(spark):
    assert evaluate(
        spark, numbers.integer_divide(col("n"), 7), "n int", [(13,), (-13,)]
    ) == [1, -1]


def test_full_name_requires_first_and_last_name(spark):
    names = [("Bo", "Park"), ("Bo", None), ("", "")]
    schema = "first_name string, last_name string"
    assert evaluate(spark, text.full_name(), schema, names) == ["Bo Park", None, " "]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_checked_cast_raises_on_overflow_regardless_of_ansi_mode(spark, ansi):
    cast_expr = numbers.checked_cast(col("n"), SMALLINT, "status")
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, cast_expr, "n int", [(32767,), (None,)]) == [32767, None]
        with pytest.raises(Exception, match="status cannot hold the value 32768"):
            evaluate(spark, cast_expr, "n int", [(32768,)])


@pytest.mark.parametrize(
    ("target", "accepted", "refused"),
    [
        (
            ID,
            {"007": 7, "-0": 0, str(-(2**63)): -(2**63)},
            [" 3", "+3", "7.0", "3\n", str(2**63)],
        ),
        (
            UNIT_DISCOUNT,
            {"-099.9": Decimal("-99.90")},
            ["100", ".5", "5.", "1.234", "1e1", ""],
        ),
        (
            DATE,
            {"2020-02-29": date(2020, 2, 29)},
            ["2021-7-4", "2021-02-30", "0000-01-01"],
        ),
    ],
    ids=["integer", "decimal", "date"],
)
def test_try_parse_returns_null_for_malformed_or_out_of_range_values(
    spark, target, accepted, refused
):
    input_rows = [(raw_value,) for raw_value in [*accepted, *refused]]
    parsed = evaluate(spark, try_parse(col("text"), target), "text string", input_rows)
    assert parsed == [*accepted.values(), *[None] * len(refused)]


def test_conform_defaults_missing_columns_but_preserves_nulls(spark):
    items_df = make_dataframe(spark, ORDER_ITEMS, [(1, 1, 10, 1, "5.00", None)])
    assert conform(items_df, ORDER_ITEMS).first().discount is None
    assert conform(items_df.drop("discount"), ORDER_ITEMS).first().discount == Decimal(
        "0.00"
    )
