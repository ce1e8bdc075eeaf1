"""Primary key updates with ON UPDATE CASCADE and NO ACTION semantics for child tables."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, isnull, lit, when

from starmart.errors import ConstraintError
from starmart.integrity.references import (
    ForeignKeyReference,
    Tables,
    count_foreign_key_values,
)
from starmart.model.spec import Schema, TableSpec
from starmart.operators.changes import replace_ids
from starmart.operators.frames import union_all
from starmart.runtime import materialize, run_concurrently
from starmart.storage.store import TableStore


def build_offset_id_mapping(
    df: DataFrame, spec: TableSpec, condition: Column
) -> DataFrame:
    """Map matching rows to unused ids by offsetting each id by the size of the table's id range.

    Returns ``old_id`` and ``new_id``. ``new_id`` is null if it would overflow a bigint.
    """
    if len(spec.key) != 1:
        raise ConstraintError(f"{spec.name} has no id of its own to renumber")
    (key,) = spec.key
    id_offset = df.agg(F.max(key).cast("decimal(20,0)") - F.min(key) + 1).scalar()
    return df.filter(condition).select(
        col(key).alias("old_id"),
        (col(key) + id_offset).try_cast("bigint").alias("new_id"),
    )


class KeyUpdateRequest:
    """A key update, defined by one DataFrame of ``old_id`` and ``new_id`` per parent table.

    Each value is replaced at most once, so ids can be swapped. Input tables are never modified.
    The mappings are materialized up front, so the same data is validated and applied, and Spark
    knows whether a mapping is small enough to broadcast instead of shuffling the child tables.
    """

    def __init__(
        self, tables: Tables, schema: Schema, mappings: Mapping[str, DataFrame]
    ) -> None:
        self.tables, self.schema = tables, schema
        spark = next(iter(tables.values())).sparkSession
        materialized_dfs = run_concurrently(
            spark, [partial(materialize, df) for df in mappings.values()]
        )
        self.mappings = dict(zip(mappings, materialized_dfs, strict=True))

    def apply(self, target: TableStore) -> None:
        """Write all affected tables in one commit, or raise if the mappings are invalid."""
        if violation := self.faults().first():
            raise ConstraintError(
                f"cannot renumber {violation.table_name} {violation.id}: {violation.fault}"
            )
        affected_tables = [name for name in self.schema if self._mapped_columns(name)]
        target.commit(
            *target.stage_all(
                {
                    self.schema[table]: self.renumbered(table)
                    for table in affected_tables
                }
            )
        )

    def faults(self) -> DataFrame:
        """Return any constraint violations as ``table_name``, ``id`` and ``fault``."""
        (
            row_count,
            old_id_count,
            new_id_count,
            null_new_id_count,
            no_action_ref_count,
        ) = (
            count_if(col("role") == role)
            for role in ("row", "leaving", "arriving", "stranded", "named")
        )
        violation = (
            when(null_new_id_count > 0, "the new id is missing or too large")
            .when(old_id_count > 1, "it is mapped twice")
            .when(old_id_count > row_count, "no such row")
            .when(
                (new_id_count > 0) & (row_count - old_id_count + new_id_count > 1),
                "two rows would have this id",
            )
            .when(
                (old_id_count > 0) & (no_action_ref_count > 0),
                "a reference that does not cascade names it",
            )
        )
        return (
            union_all(self._ids_by_role())
            .groupBy("table_name", "id")
            .agg(violation.alias("fault"))
            .filter(isnotnull("fault"))
        )

    def renumbered(self, table_name: str) -> DataFrame:
        """Return the table with updated keys. Null and orphaned foreign keys are unchanged."""
        df = self.tables[table_name]
        for column, parent in self._mapped_columns(table_name).items():
            df = replace_ids(df, column, self.mappings[parent])
        return df

    def changes(self) -> DataFrame:
        """Return the new id and affected row count per table, column and old id."""
        references = [
            ForeignKeyReference(name, column, parent)
            for name in self.schema
            for column, parent in self._mapped_columns(name).items()
        ]
        mappings_df = union_all(
            df.withColumn("parent_table", lit(name))
            for name, df in self.mappings.items()
        )
        renames = {
            "child_table": "table_name",
            "child_column": "column_name",
            "value": "old_id",
        }
        return (
            count_foreign_key_values(self.tables, references)
            .withColumnsRenamed(renames)
            .join(mappings_df, ["parent_table", "old_id"])
            .select(*renames.values(), "new_id", "row_count")
        )

    def _mapped_columns(self, table_name: str) -> dict[str, str]:
        """Map each column to be updated to the table whose id mapping applies to it."""
        spec = self.schema[table_name]
        parents = {key.column: key.parent for key in spec.foreign_keys if key.cascades}
        if table_name in self.mappings:
            parents[spec.key[0]] = table_name
        return {
            column: parent
            for column, parent in parents.items()
            if parent in self.mappings
        }

    def _ids_by_role(self) -> Iterator[DataFrame]:
        for name, mapping_df in self.mappings.items():
            id_sources = [
                ("row", self.tables[name], *self.schema[name].key),
                ("leaving", mapping_df, "old_id"),
                ("arriving", mapping_df.filter(isnotnull("new_id")), "new_id"),
                ("stranded", mapping_df.filter(isnull("new_id")), "old_id"),
            ]
            id_sources += [
                ("named", self.tables[child], key.column)
                for child, spec in self.schema.items()
                for key in spec.foreign_keys
                if key.parent == name and not key.cascades
            ]
            for role, df, column in id_sources:
                yield df.select(lit(name), column, lit(role)).toDF(
                    "table_name", "id", "role"
                )
