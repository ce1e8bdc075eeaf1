"""Foreign key integrity checks.

One anti join per reference would shuffle a fact table once per foreign key, including skewed
values. Instead, each child table is scanned once and aggregated to a row count per distinct value
of each key. Only those counts are joined to the parent tables.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    posexplode,
    when,
)

from starmart.functions.numbers import sum_or_zero
from starmart.model.spec import Schema, TableSpec
from starmart.operators.frames import any_of, union_all
from starmart.storage.store import TableStore

Tables = Mapping[str, DataFrame]


class ForeignKeyReference(NamedTuple):
    """A child table column that references the key of ``parent_table``."""

    child_table: str
    child_column: str
    parent_table: str


def count_foreign_key_values(
    tables: Tables,
    references: Sequence[ForeignKeyReference],
    together: DataFrame | None = None,
) -> DataFrame:
    """Return the ``row_count`` per reference and ``value``, including null, in one scan per table.

    Tables derived from the same source rows can share a single scan by being passed in
    ``together``, as one struct column each. Their null counts then include the source rows that
    are absent from that table.
    """
    combined_tables = [] if together is None else together.columns

    def unpivot_key_values(table: str | None) -> DataFrame:
        columns_by_position = {
            i: f"{child}.{column}" if child in combined_tables else column
            for i, (child, column, _) in enumerate(references)
            if child == table or (table is None and child in combined_tables)
        }
        df = together if table is None else tables[table]
        unpivoted_df = df.select(
            posexplode(array(*columns_by_position.values())).alias("pos", "value")
        )
        return unpivoted_df.select(
            lit(list(columns_by_position))[col("pos")].alias("position"), "value"
        )

    tables_to_scan = dict.fromkeys(
        None if child in combined_tables else child for child, _, _ in references
    )
    # Group by the reference's position, which is cheaper to hash than its name.
    return (
        union_all(map(unpivot_key_values, tables_to_scan))
        .groupBy("position", "value")
        .agg(count("*").alias("row_count"))
        .select(*_names(references, col("position")), "value", "row_count")
    )


def missing_keys(
    tables: Tables, schema: Schema, together: DataFrame | None = None
) -> DataFrame:
    """Return the ``row_count`` per declared :class:`ForeignKeyReference` and ``missing_key``.

    Every reference also has a row with a null ``missing_key``, which counts the rows that match a
    parent. Null foreign keys are not checked and are reported in that row as ``null_rows``.
    """
    references = [
        ForeignKeyReference(name, key.column, key.parent)
        for name, spec in schema.items()
        for key in spec.foreign_keys
    ]
    parent_keys_df = union_all(
        tables[name].select(lit(name), *schema[name].key).toDF("parent_table", "value")
        for name in dict.fromkeys(reference.parent_table for reference in references)
    )
    parent_lookup_df = parent_keys_df.distinct().withColumn("found", lit(True))
    counts_df = (
        count_foreign_key_values(tables, references, together)
        .join(parent_lookup_df, ["parent_table", "value"], "left")
        .withColumn("missing_key", when(isnull("found"), col("value")))
    )
    positions_df = counts_df.sparkSession.range(len(references), numPartitions=1)
    return (
        union_all([counts_df, positions_df.select(*_names(references, col("id")))])
        .groupBy(*ForeignKeyReference._fields, "missing_key")
        .agg(
            sum_or_zero(when(isnotnull("value"), col("row_count"))).alias("row_count"),
            sum_or_zero(when(isnull("value"), col("row_count"))).alias("null_rows"),
        )
    )


def summarize_missing_keys(missing_keys_df: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`missing_keys` to one row per reference."""
    return missing_keys_df.groupBy("child_table", "child_column").agg(
        F.sum("row_count").alias("checked_rows"),
        sum_or_zero(when(isnotnull("missing_key"), col("row_count"))).alias(
            "orphan_rows"
        ),
        count("missing_key").alias("missing_keys"),
    )


def orphan_rows(
    df: DataFrame, spec: TableSpec, missing_keys_df: DataFrame
) -> DataFrame:
    """Return a table's rows that match :func:`missing_keys`, once per ``broken_reference``."""
    flag_columns = {key.column: f"_lacks_{key.column}" for key in spec.foreign_keys}
    for column, flag_column in flag_columns.items():
        column_missing_df = missing_keys_df.filter(
            (col("child_table") == spec.name) & (col("child_column") == column)
        )
        flags_df = column_missing_df.select("missing_key", "child_column").toDF(
            column, flag_column
        )
        df = df.join(flags_df, column, "left")
    broken_reference = explode(array_compact(array(*flag_columns.values()))).alias(
        "broken_reference"
    )
    return df.filter(any_of(map(isnotnull, flag_columns.values()))).select(
        broken_reference, *spec.columns
    )


def write_orphan_rows(tables: Tables, schema: Schema, output: TableStore) -> DataFrame:
    """Write each child table's orphan rows to ``<table>_orphans`` and return the audit summary."""
    staged_version = output.stage("missing_keys", missing_keys(tables, schema))
    missing_keys_df = output.scan(staged_version)
    orphan_tables = {
        f"{name}_orphans": orphan_rows(tables[name], spec, missing_keys_df)
        for name, spec in schema.items()
        if spec.foreign_keys
    }
    output.commit(staged_version, *output.stage_all(orphan_tables))
    return summarize_missing_keys(missing_keys_df)


def _names(references: Sequence[ForeignKeyReference], position: Column) -> list[Column]:
    return [
        lit(list(names))[position].alias(field)
        for field, names in zip(ForeignKeyReference._fields, zip(*references))
    ]
