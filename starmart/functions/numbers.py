"""Arithmetic and casts that behave the same with ANSI mode on or off."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    lit,
    raise_error,
    try_divide,
    when,
)
from pyspark.sql.types import DataType


def checked_cast(value: Column, data_type: DataType, label: str) -> Column:
    """Cast ``value``, failing the job with an error naming ``label`` if it cannot be cast."""
    message = concat(lit(f"{label} cannot hold the value "), value.cast("string"))
    return coalesce(
        value.try_cast(data_type), when(value.isNotNull(), raise_error(message))
    )


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Return the integer quotient, truncated towards zero. Spark's ``/`` would return a double."""
    return call_function("div", dividend, lit(divisor))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles to avoid decimal rounding, returning null on division by zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def sum_or_zero(value: Column | str) -> Column:
    """Sum the values, returning 0 for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))
