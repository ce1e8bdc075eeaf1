"""Data quality checks that profile raw lines before loading. Each check scans the lines once."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    get,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import DataType

from starmart.functions.parsing import matches_type_format, try_parse
from starmart.lake import records
from starmart.lake.records import LAKE_TABLES
from starmart.operators.frames import create_literal_df, union_all
from starmart.operators.grouping import split_by_key_skew
from starmart.runtime import materialize


def count_missing_values(lines_df: DataFrame) -> DataFrame:
    """For each required column, count its table's well-formed lines and those where it is empty."""
    required_df = _build_column_metadata(lines_df.sparkSession).filter("required")
    return _count_fields(
        lines_df, required_df, checked_rows=lit(True), null_rows=col("text") == ""
    )


def count_invalid_values(lines_df: DataFrame) -> DataFrame:
    """Count the non-empty, incorrectly formatted and out-of-bounds values in each column."""
    text = col("text")
    is_non_empty = text != ""
    has_valid_format = _dispatch_by_type(lambda dtype: matches_type_format(text, dtype))
    parse_failed = _dispatch_by_type(
        lambda dtype: isnull(try_parse(text, dtype, col("width")))
    )
    return _count_fields(
        lines_df,
        _build_column_metadata(lines_df.sparkSession),
        checked_values=is_non_empty,
        unreadable=is_non_empty & ~has_valid_format,
        out_of_bounds=is_non_empty & parse_failed & has_valid_format,
    )


def find_key_collisions(
    lines_df: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return keys that would be duplicated by appending to ``tables``, with row counts per side."""

    def select_keys(
        df: DataFrame, table_name: Column, key: Column, from_lake: bool
    ) -> DataFrame:
        return df.select(
            table_name.alias("table_name"),
            get(key, 0).alias("key_id"),
            get(key, 1).alias("item_id"),
            lit(from_lake).alias("from_lake"),
        )

    # Materialize the keys so they can be filtered and counted without reparsing the lines.
    parsed_df = materialize(records.parse_lines(lines_df).select("table_name", "key"))
    incoming_df = select_keys(parsed_df, col("table_name"), col("key"), from_lake=True)
    existing_dfs = [
        select_keys(tables[name], lit(name), array(*spec.key), from_lake=False)
        for name, spec in LAKE_TABLES.items()
    ]
    key_columns = ["table_name", "key_id", "item_id"]
    counts_df = union_all(
        split_df.groupBy(*key_columns).agg(
            count_if(~col("from_lake")).alias("source_rows"),
            count_if("from_lake").alias("lake_rows"),
        )
        for split_df in split_by_key_skew(
            union_all([incoming_df, *existing_dfs]).dropna(subset="key_id"), key_columns
        )
    )
    return counts_df.filter(col("source_rows") + col("lake_rows") > 1)


def _build_column_metadata(spark: SparkSession) -> DataFrame:
    return create_literal_df(
        spark,
        [
            {
                "table_name": spec.name,
                "column_name": field.name,
                "position": position,
                "data_type": field.type.simpleString(),
                "width": field.width,
                "required": field in records.required_fields(spec),
            }
            for spec in LAKE_TABLES.values()
            for position, field in enumerate(spec.fields)
        ],
        "table_name string, column_name string, position int, data_type string, width int, "
        "required boolean",
    )


def _dispatch_by_type(predicate: Callable[[DataType], Column]) -> Column:
    dtypes = dict.fromkeys(
        field.type for spec in LAKE_TABLES.values() for field in spec.fields
    )
    declared_type = col("data_type")
    return coalesce(
        *[
            when(declared_type == dtype.simpleString(), predicate(dtype))
            for dtype in dtypes
        ]
    )


def _count_fields(
    lines_df: DataFrame, metadata_df: DataFrame, **conditions: Column
) -> DataFrame:
    """For each declared column, count the well-formed lines whose ``text`` meets each condition."""
    group_columns = ["table_name", "column_name"]
    # Broadcast the column metadata, which is only a few rows regardless of input size.
    fields_df = (
        records.explode_fields(lines_df)
        .join(broadcast(metadata_df), ["table_name", "position"])
        .select(
            *group_columns,
            *[condition.alias(name) for name, condition in conditions.items()],
        )
    )
    return (
        union_all([fields_df, metadata_df.select(*group_columns)])
        .groupBy(*group_columns)
        .agg(*[count_if(name).alias(name) for name in conditions])
    )
