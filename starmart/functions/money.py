"""Exact order line amounts, computed from the list_price, quantity and discount columns."""

from __future__ import annotations

from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import DecimalType

TOTAL = DecimalType(38, 2)


class Discount(Enum):
    """How to interpret the discount column."""

    PER_UNIT = "per-unit"
    RATE = "rate"


def line_amount() -> Column:
    return col("list_price") * col("quantity")


def discounted_amount(discount_mode: Discount = Discount.PER_UNIT) -> Column:
    """Return the discounted amount. Rate mode rounds once to cents, with ties away from zero."""
    if discount_mode is Discount.RATE:
        return F.round(line_amount() * (1 - col("discount")), 2)
    return (col("list_price") - col("discount")) * col("quantity")


def total(amount: Column | str) -> Column:
    """Return the exact sum of the amounts as a maximum-precision decimal."""
    return F.sum(amount).cast(TOTAL)
