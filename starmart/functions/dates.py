"""Integer date keys and calendar attributes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    current_date,
    datediff,
    dayofmonth,
    dayofweek,
    hour,
    lit,
    make_date,
    make_dt_interval,
    month,
    trunc,
    year,
)

from starmart.functions.numbers import integer_divide

# English names are hardcoded because Spark's date_format depends on the session time zone.
DAY_NAMES = "Sunday Monday Tuesday Wednesday Thursday Friday Saturday".split()
MONTH_NAMES = "January February March April May June July August September October November December".split()


def date_key(day: Column) -> Column:
    """Convert a date to an integer yyyymmdd key, which sorts chronologically."""
    return year(day) * 10000 + month(day) * 100 + dayofmonth(day)


def key_of(day: date) -> int:
    """Convert a Python date to an integer yyyymmdd key."""
    return day.year * 10000 + day.month * 100 + day.day


def key_to_date(key: Column) -> Column:
    """Convert a yyyymmdd key to a date. Inverse of :func:`date_key`."""
    return make_date(
        integer_divide(key, 10000), integer_divide(key, 100) % 100, key % 100
    )


def as_of_date(as_of: date | None) -> Column:
    """Return ``as_of`` as a column, defaulting to the current date."""
    return current_date() if as_of is None else lit(as_of)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of days from ``start`` to ``end``, negative if ``end`` is earlier."""
    return datediff(end, start)


def month_start(day: Column | str) -> Column:
    return trunc(day, "month")


def day_of_week(day: Column) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(day) - 1


def is_weekend(day: Column) -> Column:
    return day_of_week(day).isin(0, 6)


def week_of_month(day: Column) -> Column:
    """Return 1 for days 1 to 7, 2 for days 8 to 14 and so on, regardless of weekday."""
    return ceil(dayofmonth(day) / 7).cast("int")


def day_name(day: Column) -> Column:
    """Return the full English weekday name."""
    return lit(DAY_NAMES)[day_of_week(day)]


def month_name(day: Column) -> Column:
    """Return the full English month name."""
    return lit(MONTH_NAMES)[month(day) - 1]


def hour_start(timestamp: Column) -> Column:
    """Truncate a ``timestamp_ntz`` value to the hour.

    ``date_trunc`` would convert through the session time zone and shift timestamps that fall in a
    daylight saving time gap.
    """
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(timestamp))


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours between two ``timestamp_ntz`` values."""
    return (end - start).cast("decimal(20,6)").cast("double") / 3600
