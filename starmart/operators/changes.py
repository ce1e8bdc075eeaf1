"""Select the latest version of each record and apply updates from another table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, max_by, struct

from starmart.operators.joins import salted_join


def latest_per_key(
    df: DataFrame, key: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the highest-version row, including its null values.

    Rows that tie must be exact duplicates. This is an aggregate rather than a window, so each task
    reduces a hot key to one row before the shuffle, and it works on streams too.
    """
    version = col(version_cols[0]) if len(version_cols) == 1 else struct(*version_cols)
    latest_values = [
        max_by(name, version).alias(name) for name in df.columns if name not in key
    ]
    return df.groupBy(*key).agg(*latest_values).select(*df.columns)


def filter_newer(
    df: DataFrame,
    applied_df: DataFrame,
    key: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Return the rows whose key has an older version, or no version, in ``applied_df``.

    Both inputs must have one row per key.
    """
    versions_df = applied_df.dropna(subset=list(version_cols)).select(
        *key, struct(*version_cols).alias("_applied")
    )
    return (
        df.join(versions_df, list(key), "left")
        .filter(isnull("_applied") | (struct(*version_cols) > col("_applied")))
        .select(*df.columns)
    )


def get_updated_rows(
    target_df: DataFrame,
    source_df: DataFrame,
    on: Sequence[str],
    assignments: Mapping[str, Column],
) -> DataFrame:
    """Return the target rows that match a source row, with ``assignments`` applied.

    ``assignments`` are expressions over ``source_df``, which must have one row per join key. A null
    is assigned like any other value.
    """
    updates_df = source_df.select(
        *on, *[value.alias(name) for name, value in assignments.items()]
    )
    base_df = target_df.drop(*assignments)
    return salted_join(base_df, updates_df, on, by=base_df.columns).select(
        *target_df.columns
    )


def replace_ids(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    """Replace each ``old_id`` in ``column`` with its ``new_id``. Mappings are not chained."""
    lookup_df = mapping_df.withColumnRenamed("old_id", column)
    return (
        salted_join(df, lookup_df, [column], "left", by=df.columns)
        .withColumn(column, coalesce("new_id", column))
        .select(*df.columns)
    )
