"""Validation of tables against their declared constraints, which Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, isnull, length, lit, when

from starmart.errors import ReconciliationError
from starmart.functions.numbers import sum_or_zero
from starmart.integrity import references
from starmart.integrity.references import Tables
from starmart.model.spec import Schema, TableSpec
from starmart.operators.frames import (
    any_of,
    create_literal_df,
    find_duplicate_keys,
    union_all,
)
from starmart.runtime import run_concurrently


class ConstraintViolation(NamedTuple):
    """A violated constraint. The rule is ``required``, ``width``, ``unique`` or ``reference``."""

    table_name: str
    rule: str
    column_name: str
    offending_rows: int


def audit(
    spark: SparkSession, tables: Tables, schema: Schema
) -> list[ConstraintViolation]:
    """Run all checks concurrently and return at most one violation per declared constraint."""
    checks = []
    if any(spec.foreign_keys for spec in schema.values()):
        checks.append(partial(_check_foreign_keys, tables, schema))
    for name, spec in schema.items():
        keys = filter(None, [spec.key, *spec.unique])
        checks.append(partial(_check_values, tables[name], spec))
        checks += [partial(_check_unique_key, tables[name], spec, key) for key in keys]
    results = chain.from_iterable(run_concurrently(spark, checks))
    return sorted(result for result in results if result.offending_rows)


def violations_to_df(
    spark: SparkSession, violations: Sequence[ConstraintViolation]
) -> DataFrame:
    schema = "table_name string, rule string, column_name string, offending_rows bigint"
    return create_literal_df(
        spark, [violation._asdict() for violation in violations], schema
    )


def profile_keys(
    data: DataFrame | Sequence[DataFrame],
    specs: Sequence[TableSpec],
    key: Sequence[str],
) -> DataFrame:
    """Count duplicate keys and rows with nulls in required columns, per table.

    ``data`` holds the rows of all tables, tagged with ``table_name``, as one DataFrame or several
    with disjoint keys. ``surplus_rows`` is the number of rows that deduplicating on ``key`` would
    remove; ``identical_rows`` is how many of those are exact duplicates.
    """
    has_required_null = any_of(
        (col("table_name") == spec.name) & isnull(field.name)
        for spec in specs
        for field in spec.fields
        if field.required
    )
    key_stats_df = union_all(
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy("table_name", *key)
        .agg(
            F.sum("copies").alias("rows"),
            F.sum(col("copies") - 1).alias("identical"),
            F.sum(when(has_required_null, col("copies"))).alias("incomplete"),
        )
        for df in ([data] if isinstance(data, DataFrame) else data)
    )
    table_name_rows = [{"table_name": spec.name} for spec in specs]
    return (
        union_all(
            [
                key_stats_df,
                create_literal_df(
                    key_stats_df.sparkSession, table_name_rows, "table_name string"
                ),
            ]
        )
        .groupBy("table_name")
        .agg(
            sum_or_zero("rows").alias("row_count"),
            count_if(col("rows") > 1).alias("repeated_keys"),
            sum_or_zero(col("rows") - 1).alias("surplus_rows"),
            sum_or_zero("identical").alias("identical_rows"),
            sum_or_zero("incomplete").alias("null_required_rows"),
        )
    )


def reconcile_row_counts(
    label: str, source_df: DataFrame, outputs: Sequence[DataFrame]
) -> None:
    """Raise if the combined row count of ``outputs`` differs from that of ``source_df``."""
    tagged_outputs = [df.select(lit(False).alias("is_source")) for df in outputs]
    source_count, total_count = (
        union_all([source_df.select(lit(True).alias("is_source")), *tagged_outputs])
        .agg(count_if("is_source"), F.count("*"))
        .first()
    )
    if total_count - source_count != source_count:
        raise ReconciliationError(
            f"read {source_count} {label} but can account for {total_count - source_count}"
        )


def _check_values(rows: DataFrame, spec: TableSpec) -> list[ConstraintViolation]:
    """Check the NOT NULL and maximum length constraints.

    Null foreign keys are counted by the foreign key check, so a fact table is scanned only once.
    Its other required columns use null filters, which Parquet can evaluate from column statistics.
    """
    fk_columns = {fk.column for fk in spec.foreign_keys}
    required_columns = [
        f.name for f in spec.fields if f.required and f.name not in fk_columns
    ]
    predicates = {("required", name): isnull(name) for name in required_columns}
    predicates |= {
        ("width", f.name): length(f.name) > f.width for f in spec.fields if f.width
    }
    rows = rows.filter(any_of(predicates.values()))
    counts = rows.agg(*map(count_if, predicates.values())).first() if predicates else []
    return [
        ConstraintViolation(spec.name, *constraint, count)
        for constraint, count in zip(predicates, counts, strict=True)
    ]


def _check_unique_key(
    rows: DataFrame, spec: TableSpec, key: Sequence[str]
) -> list[ConstraintViolation]:
    (count,) = find_duplicate_keys(rows, key).agg(sum_or_zero("count")).first()
    return [ConstraintViolation(spec.name, "unique", ",".join(key), count)]


def _check_foreign_keys(tables: Tables, schema: Schema) -> list[ConstraintViolation]:
    orphan_count = sum_or_zero(when(isnotnull("missing_key"), col("row_count")))
    summary_df = (
        references.missing_keys(tables, schema)
        .groupBy("child_table", "child_column")
        .agg(orphan_count, F.sum("null_rows"))
    )
    violations = []
    for table, column, orphan_rows, null_rows in summary_df.collect():
        violations.append(ConstraintViolation(table, "reference", column, orphan_rows))
        if schema[table].field(column).required:
            violations.append(ConstraintViolation(table, "required", column, null_rows))
    return violations
