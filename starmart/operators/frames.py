"""Small helpers for combining and reshaping DataFrames."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, from_json, inline, lit, struct, when
from pyspark.sql.types import StructField


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    result_df, *remaining_dfs = dfs
    for df in remaining_dfs:
        result_df = result_df.unionByName(df, allowMissingColumns=True)
    return result_df


def unpivot_structs(df: DataFrame, name_col: str, *id_cols: str) -> DataFrame:
    """Unpivot struct columns into one row per non-null struct.

    The result has the fields of all structs, and the source column's name in ``name_col``.
    ``id_cols`` are top-level columns used in place of the struct fields of the same name, which
    lets Spark preserve any existing partitioning on them.
    """
    struct_cols = df.drop(*id_cols).schema
    field_types = {
        f.name: f.dataType
        for col in struct_cols
        for f in col.dataType
        if f.name not in id_cols
    }

    def widen_struct(column: StructField) -> Column:
        struct_col = F.col(column.name)
        fields = column.dataType.names
        values = [
            (struct_col[field] if field in fields else lit(None).cast(data_type)).alias(
                field
            )
            for field, data_type in field_types.items()
        ]
        return struct(
            when(struct_col.isNotNull(), column.name).alias(name_col), *values
        )

    unpivoted = inline(array(*map(widen_struct, struct_cols)))
    return df.select(*id_cols, unpivoted).dropna(subset=name_col)


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate ``key`` values with their ``count``, ignoring keys that contain a null."""
    return df.dropna(subset=list(key)).groupBy(*key).count().filter(F.col("count") > 1)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row, treating null as false."""
    return sum((when(condition, 1).otherwise(0) for condition in conditions), lit(0))


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema_ddl: str
) -> DataFrame:
    """Create a small metadata DataFrame from a JSON literal, so no Python worker is needed."""
    parsed = from_json(lit(json.dumps(rows)), f"array<struct<{schema_ddl}>>")
    return spark.range(1, numPartitions=1).select(inline(parsed))


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns that are evaluated once per row, regardless of downstream use.

    With ``withColumns``, Spark would inline the whole expression into every later filter condition
    that references it. It does not inline through a generator, even a single-row one.
    """
    values = struct(*[value.alias(name) for name, value in columns.items()])
    return df.select("*", inline(array(values)))
