"""Control totals: summary metrics per stored table, used to sign off a load."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    struct,
)

from starmart.defaults import UNKNOWN
from starmart.functions.money import TOTAL, total
from starmart.functions.numbers import sum_or_zero
from starmart.model.spec import TEXT
from starmart.model.star import DIMENSIONS, FACTS
from starmart.operators.frames import count_true, union_all
from starmart.sources import Source


def table_totals(source: Source, table_names: Iterable[str]) -> DataFrame:
    """Return each table's row count and its null count across all columns."""

    def compute_totals(table_name: str) -> DataFrame:
        df = source.read(table_name)
        null_count = count("*") * len(df.columns) - sum(map(count, df.columns))
        return _aggregate_totals(table_name, df, null_count.alias("null_cells"))

    return union_all(map(compute_totals, table_names))


def dimension_totals(warehouse: Source) -> DataFrame:
    """Return each dimension's counts of rows, distinct keys and ``UNKNOWN`` values."""

    def compute_totals(table_name: str) -> DataFrame:
        spec = DIMENSIONS[table_name]
        unknown_count = count_true(
            col(f.name) == UNKNOWN for f in spec.fields if f.type == TEXT
        )
        return _aggregate_totals(
            table_name,
            warehouse.read(table_name),
            count_distinct(*spec.key).alias("distinct_keys"),
            sum_or_zero(unknown_count).alias("unknown_cells"),
        )

    return union_all(map(compute_totals, DIMENSIONS))


def fact_totals(warehouse: Source, table_names: Iterable[str] = FACTS) -> DataFrame:
    """Return each fact table's row count, order count, total quantity and total amount.

    Measures that a table does not have are null.
    """

    def compute_totals(table_name: str) -> DataFrame:
        columns = FACTS[table_name].columns
        amount_cols = [
            column
            for column in ("order_amount", "shipment_amount")
            if column in columns
        ]
        null_bigint = lit(None).cast("bigint")
        return _aggregate_totals(
            table_name,
            warehouse.read(table_name),
            (
                count_distinct("order_id") if "order_id" in columns else null_bigint
            ).alias("order_count"),
            (F.sum("quantity") if "quantity" in columns else null_bigint).alias(
                "total_quantity"
            ),
            (total(*amount_cols) if amount_cols else lit(None).cast(TOTAL)).alias(
                "total_amount"
            ),
        )

    return union_all(map(compute_totals, table_names))


def column_totals(source: Source, table_names: Iterable[str]) -> DataFrame:
    """Return each column's position, stored data type, table row count and null count."""

    def compute_totals(table_name: str) -> DataFrame:
        df = source.read(table_name)
        column_stats = [
            struct(
                lit(column).alias("column_name"),
                lit(position).alias("position"),
                lit(data_type).alias("data_type"),
                count("*").alias("row_count"),
                count_if(isnull(column)).alias("null_count"),
            )
            for position, (column, data_type) in enumerate(df.dtypes, start=1)
        ]
        return df.agg(array(*column_stats).alias("columns")).select(
            lit(table_name).alias("table_name"), inline("columns")
        )

    return union_all(map(compute_totals, table_names))


def _aggregate_totals(table_name: str, df: DataFrame, *measures: Column) -> DataFrame:
    return df.agg(
        lit(table_name).alias("table_name"), count("*").alias("row_count"), *measures
    )
