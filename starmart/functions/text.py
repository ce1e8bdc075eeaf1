"""String expressions for labels, names and normalized contact details."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_replace,
    translate,
    trim,
)

from starmart.defaults import UNKNOWN


def or_unknown(column: str) -> Column:
    """Replace nulls with the ``UNKNOWN`` label. Empty strings are preserved."""
    return coalesce(col(column), lit(UNKNOWN)).alias(column)


def full_name() -> Column:
    """Concatenate first_name and last_name with a space, returning null if either is null."""
    return concat("first_name", lit(" "), "last_name")


def normalize_email(email: Column) -> Column:
    """Trim spaces and lowercase ASCII letters. Non-ASCII letters are unchanged."""
    return translate(trim(email), ascii_uppercase, ascii_lowercase)


def normalize_phone(phone: Column) -> Column:
    """Strip all non-digit characters from a phone number."""
    return regexp_replace(phone, "[^0-9]+", "")
