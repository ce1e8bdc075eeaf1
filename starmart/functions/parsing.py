"""Strict parsing of strings to declared types.

Spark's casts accept padding, exponents and partial dates. Point-of-sale (POS) exports are validated
more strictly: each value must match its type's exact format and fit the column's range or length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import isnotnull, length, lit, when
from pyspark.sql.types import DataType, DateType, DecimalType, IntegralType, StringType

# Accepted formats. Anchor with \A and \z, because ^ and $ would allow a trailing newline.
INTEGER_PATTERN = r"\A-?[0-9]+\z"
DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]{1,2})?\z"
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def matches_type_format(text: Column, data_type: DataType) -> Column:
    """Check whether non-empty text matches the format of ``data_type``, ignoring size limits."""
    if isinstance(data_type, StringType):
        return lit(True)
    if isinstance(data_type, IntegralType):
        return text.rlike(INTEGER_PATTERN)
    if isinstance(data_type, DecimalType):
        return text.rlike(DECIMAL_PATTERN)
    if isinstance(data_type, DateType):
        return isnotnull(try_parse(text, data_type))
    raise ValueError(f"no text form is defined for {data_type.simpleString()}")


def try_parse(
    text: Column, data_type: DataType, width: Column | int | None = None
) -> Column:
    """Parse text, returning null instead of failing if it is empty, malformed or too large."""
    if isinstance(data_type, StringType):
        return when(
            text != "" if width is None else length(text).between(1, width), text
        )
    is_well_formed = (
        text.rlike(DATE_PATTERN)
        if isinstance(data_type, DateType)
        else matches_type_format(text, data_type)
    )
    return when(is_well_formed, text.try_cast(data_type))
