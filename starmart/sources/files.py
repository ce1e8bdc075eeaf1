"""File-based data lake tables, always read with their declared schema."""

from __future__ import annotations

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starmart.model.operational import SOURCE_TABLES
from starmart.model.spec import TableSpec

FORMATS = ("parquet", "orc", "csv", "json")

# Lossless CSV dialect: quotes are doubled, whitespace and line breaks are preserved, an empty
# string is written as "" and a null as an unquoted empty field.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# By default, Spark truncates timestamps to milliseconds in text formats.
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

# Multiline CSV files are not splittable across tasks, so cap the number of records per file.
_WRITE_OPTIONS = {
    "csv": {**_CSV_DIALECT, **_TIMESTAMP_OPTIONS, "maxRecordsPerFile": "1000000"},
    "json": _TIMESTAMP_OPTIONS,
}


def _read_options(file_format: str) -> dict[str, str]:
    if file_format == "csv":
        # Spark reads "" as null by default. A sentinel found in no file preserves empty strings.
        null_options = {"nullValue": uuid4().hex}
        strict_options = {"enforceSchema": "false", "mode": "FAILFAST"}
        return {**_CSV_DIALECT, **null_options, **strict_options, "multiLine": "true"}
    return {"mode": "FAILFAST"} if file_format == "json" else {}


def read_lake(
    spark: SparkSession, path: str, spec: TableSpec, file_format: str = "parquet"
) -> DataFrame:
    """Read a file or directory without schema inference.

    Fails on malformed records and on CSV headers that do not match the declared schema.
    """
    return spark.read.load(path, file_format, spec.schema, **_read_options(file_format))


def write_lake(df: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Write ``df`` to a new directory so that it round-trips exactly through :func:`read_lake`."""
    df.write.save(path, file_format, **_WRITE_OPTIONS.get(file_format, {}))


@dataclass(frozen=True)
class FileSource:
    """A source that reads each table from a file or subdirectory named ``<table>.<format>``.

    ``files_per_batch`` limits the number of files per streaming micro-batch.
    """

    spark: SparkSession
    folder: str
    file_format: str = "parquet"
    files_per_batch: int = 1000

    def read(self, name: str) -> DataFrame:
        path = f"{self.folder}/{name}.{self.file_format}"
        return read_lake(self.spark, path, SOURCE_TABLES[name], self.file_format)

    def stream(self, name: str) -> DataFrame:
        """Return a streaming DataFrame over the table's existing and newly arriving files."""
        # The streaming file source rejects a single file's path, but accepts a glob matching it.
        pattern = f"{self.folder}/{{{name}.{self.file_format}}}"
        return self.spark.readStream.load(
            pattern,
            self.file_format,
            SOURCE_TABLES[name].schema,
            maxFilesPerTrigger=self.files_per_batch,
            # By default, Spark skips files last modified over a week before the latest file.
            maxFileAge="36500d",
            **_read_options(self.file_format),
        )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named Parquet tables from a directory."""
    source = FileSource(spark, data_dir)
    return [source.read(name) for name in names]
