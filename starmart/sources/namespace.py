"""Read tables registered in a Spark catalog."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class NamespaceSource:
    """A source backed by a namespace, such as a published warehouse or an attached database."""

    spark: SparkSession
    namespace: str

    def read(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.namespace}.{name}")
