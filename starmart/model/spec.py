"""Table specifications and a helper to conform a DataFrame to one."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from starmart.errors import MissingColumnError
from starmart.functions.numbers import checked_cast

ID = LongType()
COUNT = LongType()
INT = IntegerType()
SMALLINT = ShortType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
BOOLEAN = BooleanType()
MONEY = DecimalType(10, 2)
UNIT_DISCOUNT = DecimalType(4, 2)


@dataclass(frozen=True)
class Field:
    """A column definition.

    ``width`` is the maximum text length in code points; ``default`` fills a missing column.
    """

    name: str
    type: DataType
    required: bool = False
    width: int | None = None
    default: object = None


@dataclass(frozen=True)
class ForeignKey:
    """A column that references the primary key of the ``parent`` table.

    If ``cascades`` is true, deletes and key updates on the parent row cascade to the child.
    Otherwise they are restricted while a child row exists.
    """

    column: str
    parent: str
    cascades: bool = False


class PeriodPartition(NamedTuple):
    """A partition column ``name``, derived by integer division of ``date_key`` by ``divisor``."""

    name: str
    date_key: str
    divisor: int


@dataclass(frozen=True)
class TableSpec:
    """A table's columns, constraints and partitioning.

    ``arrives_gathered`` means that each partition's incoming rows are already clustered in a few
    tasks, so the load is not shuffled again.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    unique: tuple[tuple[str, ...], ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    partition_by: tuple[str, ...] = ()
    periods: tuple[PeriodPartition, ...] = ()
    arrives_gathered: bool = False

    @classmethod
    def of(cls, name: str, df: DataFrame) -> TableSpec:
        """Create a spec with the columns of ``df`` and no constraints."""
        return cls(
            name, tuple(Field(column.name, column.dataType) for column in df.schema)
        )

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        """The read schema. Every column is nullable so that audits can detect invalid rows."""
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    def partitioned_by(self, *columns: str) -> TableSpec:
        return replace(self, partition_by=columns)


Schema = Mapping[str, TableSpec]


def build_schema(specs: Sequence[TableSpec]) -> Schema:
    """Index table specs by name, preserving their order."""
    return {spec.name: spec for spec in specs}


def subset_schema(schema: Schema, names: Collection[str]) -> Schema:
    """Return the named tables, keeping only the foreign keys between them."""
    return {
        name: replace(
            spec, foreign_keys=tuple(k for k in spec.foreign_keys if k.parent in names)
        )
        for name, spec in schema.items()
        if name in names
    }


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Conform ``df`` to the spec's columns, order and types, matching names case-insensitively.

    A missing column takes its default, or null if it is optional; an explicit null stays null.
    Undeclared columns are dropped. A value that does not fit its type fails the job.
    """
    input_columns = {column.name.lower(): column for column in df.schema}
    missing_columns = [
        field.name
        for field in spec.fields
        if field.required
        and field.default is None
        and field.name.lower() not in input_columns
    ]
    if missing_columns:
        raise MissingColumnError(
            f"{spec.name} requires the columns {', '.join(missing_columns)}"
        )

    def resolve_column(field: Field) -> Column:
        column = input_columns.get(field.name.lower())
        if column is None:
            return lit(field.default).cast(field.type)
        if column.dataType == field.type:
            return col(column.name)
        return checked_cast(col(column.name), field.type, f"{spec.name}.{field.name}")

    if df.dtypes == [(field.name, field.type.simpleString()) for field in spec.fields]:
        return df
    return df.select(
        *[resolve_column(field).alias(field.name) for field in spec.fields]
    )
