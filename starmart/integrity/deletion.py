"""Bulk deletes with ON DELETE CASCADE and NO ACTION semantics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from starmart.errors import ConstraintError
from starmart.integrity.references import Tables
from starmart.model.spec import ForeignKey, Schema, TableSpec
from starmart.operators.frames import any_of, create_literal_df, union_all
from starmart.operators.joins import HotKeys
from starmart.runtime import materialize
from starmart.storage.store import TableStore


class DeleteRequest:
    """A request to delete the rows matching a per-table condition.

    The request can be inspected before it is applied, and the input tables are never modified. Keys
    stay in DataFrames throughout, so a request can be as large as the tables themselves.
    """

    def __init__(
        self, tables: Tables, schema: Schema, conditions: Mapping[str, Column]
    ) -> None:
        self.tables = tables
        self.schema = schema
        self.request = conditions
        self._ids: dict[str, DataFrame] = {}

    def removed_keys(self) -> DataFrame:
        """Return ``table_name``, ``key_id`` and a nullable ``second_id`` once per row to delete."""

        def select_keys(spec: TableSpec) -> DataFrame:
            second_id = (
                col(spec.key[1]) if len(spec.key) > 1 else lit(None).cast("bigint")
            )
            return self.removed(spec.name).select(
                lit(spec.name).alias("table_name"),
                col(spec.key[0]).alias("key_id"),
                second_id.alias("second_id"),
            )

        return union_all(
            select_keys(spec)
            for spec in self.schema.values()
            if self._reaches(spec.name)
        )

    def blockers(self) -> DataFrame:
        """Find remaining rows that reference a deleted row through a non-cascading foreign key.

        Returns their ``table_name`` and ``row_id``, and the ``blocked_id`` that they reference.
        """
        spark = next(iter(self.tables.values())).sparkSession
        blocker_dfs = [
            create_literal_df(
                spark, [], "table_name string, row_id bigint, blocked_id bigint"
            )
        ]
        for name, spec in self.schema.items():
            blocker_dfs += [
                self.surviving(name)
                .join(self._removed_ids(fk.parent, fk.column), fk.column, "left_semi")
                .select(
                    lit(name).alias("table_name"),
                    col(spec.key[0]).alias("row_id"),
                    col(fk.column).alias("blocked_id"),
                )
                for fk in spec.foreign_keys
                if not fk.cascades and self._reaches(fk.parent)
            ]
        return union_all(blocker_dfs)

    def apply(self, target: TableStore) -> None:
        """Write all remaining rows in one commit, or raise if a foreign key blocks the delete."""
        if blocker := self.blockers().first():
            raise ConstraintError(
                f"row {blocker.row_id} of {blocker.table_name} still names {blocker.blocked_id}"
            )
        remaining = {spec: self.surviving(name) for name, spec in self.schema.items()}
        target.commit(*target.stage_all(remaining))

    def removed(self, name: str) -> DataFrame:
        return self._flagged(name).filter("_removed").drop("_removed")

    def surviving(self, name: str) -> DataFrame:
        return self._flagged(name).filter(~col("_removed")).drop("_removed")

    def _reaches(self, name: str) -> bool:
        return name in self.request or bool(self._cascades_into(name))

    def _cascades_into(self, name: str) -> list[ForeignKey]:
        foreign_keys = self.schema[name].foreign_keys
        return [fk for fk in foreign_keys if fk.cascades and self._reaches(fk.parent)]

    def _removed_ids(self, name: str, alias: str) -> DataFrame:
        """Return the keys to delete from a parent table.

        Keys that require a join are materialized once and reused for all child tables. This gives
        Spark their size, so it can broadcast a small key set and avoid shuffling a large child.
        """
        if name not in self._ids:
            spec = self.schema[name]
            ids_df = self.removed(name).select(*spec.key)
            self._ids[name] = (
                materialize(ids_df) if self._cascades_into(name) else ids_df
            )
        return self._ids[name].toDF(alias)

    def _flagged(self, name: str) -> DataFrame:
        """Add a ``_removed`` flag, so that a row matched by multiple cascade paths counts once."""
        df = source_df = self.tables[name]
        conditions = (
            [coalesce(self.request[name], lit(False))] if name in self.request else []
        )
        for fk in self._cascades_into(name):
            flag_column = f"_lost_{fk.column}"
            parent_ids_df = self._removed_ids(fk.parent, fk.column).withColumn(
                flag_column, lit(True)
            )
            df = HotKeys(source_df, [fk.column]).join(
                df, parent_ids_df, "left", self.schema[name].key
            )
            conditions.append(isnotnull(flag_column))
        return df.select(
            *self.tables[name].columns, any_of(conditions).alias("_removed")
        )
