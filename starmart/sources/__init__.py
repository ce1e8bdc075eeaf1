"""Table sources: data lake files, a catalog namespace or a live database."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from starmart.errors import UnknownTableError


class Source(Protocol):
    """Interface for reading tables by name, so that jobs are independent of the source type."""

    @property
    def spark(self) -> SparkSession: ...

    def read(self, name: str) -> DataFrame: ...


@dataclass(frozen=True)
class DataFrameSource:
    """A source backed by caller-supplied DataFrames, keyed by table name."""

    spark: SparkSession
    tables: Mapping[str, DataFrame]

    def read(self, name: str) -> DataFrame:
        if name not in self.tables:
            raise UnknownTableError(f"there is no table named {name}")
        return self.tables[name]


def read_all(source: Source, names: Iterable[str]) -> dict[str, DataFrame]:
    return {name: source.read(name) for name in names}
