"""Inferred members: placeholder rows for late-arriving dimension keys referenced by the facts.

Without them, any report that joins the dimension silently drops those fact rows. A placeholder is
replaced when a later load or correction supplies the real row.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from starmart.defaults import UNKNOWN
from starmart.integrity.references import Tables, missing_keys
from starmart.model.spec import TEXT, TableSpec, subset_schema, build_schema
from starmart.model.star import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_STAFF,
    DIM_STORE,
    FACTS,
    STAR_SCHEMA,
)
from starmart.runtime import materialize, run_concurrently
from starmart.sources import read_all
from starmart.storage.store import TableStore

# dim_date is excluded: a date outside the calendar is bad fact data, not a late-arriving member.
INFERABLE_DIMENSIONS = build_schema([DIM_CUSTOMER, DIM_STAFF, DIM_STORE, DIM_PRODUCT])


def add_inferred_members(warehouse: TableStore) -> DataFrame:
    """Append a placeholder row for every missing dimension key in a single commit.

    Returns ``dimension``, ``key_id`` and the number of ``fact_rows`` that reference each key.
    """
    missing_keys_df = materialize(
        find_missing_dimension_keys(
            read_all(warehouse, [*INFERABLE_DIMENSIONS, *FACTS])
        )
    )
    append_tasks = [
        partial(
            warehouse.stage_append, spec, _build_placeholder_rows(missing_keys_df, spec)
        )
        for spec in INFERABLE_DIMENSIONS.values()
    ]
    warehouse.commit(*run_concurrently(warehouse.spark, append_tasks))
    return missing_keys_df


def find_missing_dimension_keys(tables: Tables) -> DataFrame:
    """Find fact foreign keys with no matching dimension row, checking only the given tables."""
    return (
        missing_keys(tables, subset_schema(STAR_SCHEMA, tables))
        .filter(isnotnull("missing_key"))
        .groupBy(
            col("parent_table").alias("dimension"), col("missing_key").alias("key_id")
        )
        .agg(F.sum("row_count").alias("fact_rows"))
    )


def _build_placeholder_rows(
    missing_keys_df: DataFrame, dimension: TableSpec
) -> DataFrame:
    labels = {
        field.name: lit(UNKNOWN) for field in dimension.fields if field.type == TEXT
    }
    keys_df = missing_keys_df.filter(col("dimension") == dimension.name).select(
        "key_id"
    )
    return keys_df.toDF(*dimension.key).withColumns(labels)
