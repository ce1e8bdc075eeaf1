"""A Parquet table store that applies changes by writing new folders and committing their paths.

Parquet cannot be updated in place, and overwriting it deletes the old rows before the new ones are
durable. Every change therefore has two steps. A ``stage`` method writes to a new folder and
returns the resulting :class:`TableVersion`. ``commit`` then publishes any number of staged
versions by creating one small commit file. A job that fails in between leaves the tables unchanged::

    root/_commits/0000000007.json                     the folders that make up each table
    root/fact_order/revision=1/write_id=9f3c.../      a full load
    root/fact_order/revision=2/write_id=41be.../      an append or a patch

A store deletes only folders that it wrote itself. Unused folders from earlier jobs may still have
readers, so they are only listed. It supports one writing job at a time and any number of readers.
"""

from __future__ import annotations

import json
import logging
import threading
from collections import Counter
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from starmart.errors import CommitConflictError, UnknownTableError
from starmart.functions.numbers import integer_divide
from starmart.model.spec import TableSpec, conform
from starmart.operators.joins import prepare_for_skew_join
from starmart.runtime import run_concurrently, new_scratch_dir, create_writer
from starmart.sources import DataFrameSource
from starmart.storage.folder import Folder, ManagedFolders

log = logging.getLogger(__name__)

# Spark's folder name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableVersion:
    """The schema and folders of one version of a table.

    ``key_folders`` hold the ``patch_key`` values that patches have upserted or deleted. A row is
    visible unless its key appears there with a later revision than its own. ``periods`` is copied
    from the table spec.
    """

    name: str
    revision: int
    columns: dict[str, str]
    partition_by: list[str]
    row_folders: list[str] = field(default_factory=list)
    patch_key: list[str] = field(default_factory=list)
    key_folders: list[str] = field(default_factory=list)
    periods: list[list] = field(default_factory=list)

    @property
    def is_compact(self) -> bool:
        """Whether the table is plain Parquet, with one folder per partition and no patches."""
        partitions = set(map(partition_of, self.row_folders))
        return not self.key_folders and len(partitions) == len(self.row_folders)


def partition_of(row_folder: str) -> str:
    """Return the ``column=value/...`` suffix of a row folder, or an empty string if unpartitioned."""
    return "/".join(row_folder.split("/")[3:])


def write_of(row_folder: str) -> str:
    """Return the ``table/revision/write_id`` prefix of a row folder."""
    return "/".join(row_folder.split("/")[:3])


class TableStore:
    """Named tables under one root, with *marks*: small JSON metadata values committed with them."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = Folder(spark, root)
        self._lock = threading.RLock()
        self._own = ManagedFolders(self.root)
        self._state: dict[str, Any] = {"commit": 0, "tables": {}, "marks": {}}
        if latest_commit_file := self.root.last("_commits/*.json"):
            self._state = json.loads(self.root.read_text(latest_commit_file))

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> TableStore:
        """Create an empty store in the cluster's shared scratch folder."""
        return cls(spark, new_scratch_dir(spark, label))

    def __contains__(self, name: str) -> bool:
        return name in self._current()["tables"]

    def names(self) -> list[str]:
        return list(self._current()["tables"])

    def mark(self, name: str, default: Any = None) -> Any:
        return self._current()["marks"].get(name, default)

    def version(self, name: str) -> TableVersion:
        tables = self._current()["tables"]
        if name not in tables:
            raise UnknownTableError(f"{self.root.location} holds no table named {name}")
        return TableVersion(**tables[name])

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version. Later commits do not affect the returned DataFrame."""
        return self.scan(self.version(name))

    def snapshot(self) -> DataFrameSource:
        """Return a consistent snapshot of all tables as of a single commit."""
        versions = [
            TableVersion(**table) for table in self._current()["tables"].values()
        ]
        return DataFrameSource(
            self.spark, {version.name: self.scan(version) for version in versions}
        )

    def scan(self, version: TableVersion) -> DataFrame:
        """Read the rows of a committed or staged version."""
        df = self._read_folders(version, version.row_folders, version.columns)
        if version.key_folders:
            df = self._flag_replaced(version, df).filter("NOT _replaced")
        return df.select(*version.columns)

    def stage(self, table: TableSpec | str, df: DataFrame) -> TableVersion:
        """Stage a full overwrite of the table with ``df``."""
        spec = _resolve_spec(table, df)
        version = self._blank(spec)
        new_folders = self._write(
            version, conform(df, spec), gather=not spec.arrives_gathered
        )
        return replace(version, row_folders=new_folders)

    def stage_all(
        self, tables: Mapping[TableSpec | str, DataFrame]
    ) -> list[TableVersion]:
        """Stage full overwrites of several tables concurrently."""
        return run_concurrently(
            self.spark, [partial(self.stage, *table) for table in tables.items()]
        )

    def stage_append(self, table: TableSpec | str, df: DataFrame) -> TableVersion:
        """Stage an append of ``df`` without rewriting existing rows."""
        spec = _resolve_spec(table, df)
        version = self._successor(spec)
        new_folders = self._write(version, conform(df, spec))
        return replace(version, row_folders=version.row_folders + new_folders)

    def stage_partitions(
        self, spec: TableSpec, df: DataFrame, partitions: Iterable[Sequence[int | None]]
    ) -> TableVersion:
        """Stage an overwrite of the listed partitions and any others present in ``df``.

        The rows are not shuffled, so each task writes its own file per partition.
        """
        version = self._successor(spec)
        new_folders = self._write(version, conform(df, spec), gather=False)
        overwritten = {partition_of(folder) for folder in new_folders}
        overwritten.update(_partition_name(version, values) for values in partitions)
        retained_folders = [
            folder
            for folder in version.row_folders
            if partition_of(folder) not in overwritten
        ]
        return replace(version, row_folders=retained_folders + new_folders)

    def stage_patch(
        self,
        table: TableSpec | str,
        df: DataFrame,
        key_columns: Sequence[str],
        replaced: DataFrame | None = None,
    ) -> TableVersion:
        """Stage an upsert in which ``df`` replaces all existing rows with the same non-null key.

        To delete as well, pass ``replaced``: the keys of ``df`` plus those to delete. Only the
        patch is written, so the cost scales with the size of the change rather than the table.
        """
        spec = _resolve_spec(table, df)
        if spec.name not in self:
            return self.stage(spec, df)
        version = self._successor(spec)
        if version.patch_key not in ([], list(key_columns)):
            raise ValueError(
                f"{spec.name} is patched by {version.patch_key}; compact it first"
            )

        def write_rows() -> list[str]:
            return self._write(version, conform(df, spec))

        def write_keys(source_df: DataFrame) -> list[str]:
            keys_df = source_df.select(
                *[col(name).cast(version.columns[name]) for name in key_columns]
            )
            return self._write(replace(version, partition_by=[]), keys_df)

        if replaced is not None:
            new_folders, key_folders = run_concurrently(
                self.spark, [write_rows, lambda: write_keys(replaced)]
            )
        else:
            new_folders = key_folders = write_rows()
            if version.partition_by:
                key_folders = write_keys(
                    self._read_folders(version, new_folders, version.columns)
                )
        return replace(
            version,
            row_folders=version.row_folders + new_folders,
            patch_key=list(key_columns),
            key_folders=version.key_folders + key_folders,
        )

    def is_committable(self, version: TableVersion) -> bool:
        """Return whether the table is unchanged since ``version`` was staged."""
        return version.revision == self._revision(version.name) + 1

    def commit(
        self,
        *versions: TableVersion,
        marks: Mapping[str, Any] | None = None,
        drop: Iterable[str] = (),
    ) -> None:
        """Atomically publish staged versions, set marks and drop tables."""
        with self._lock:
            state = self._current()
            if conflicts := [
                version.name for version in versions if not self.is_committable(version)
            ]:
                raise CommitConflictError(
                    f"changed since staging: {', '.join(conflicts)}"
                )
            tables = {
                **state["tables"],
                **{version.name: asdict(version) for version in versions},
            }
            for name in drop:
                tables.pop(name, None)
            commit_id = state["commit"] + 1
            commit_json = json.dumps(
                {
                    "commit": commit_id,
                    "tables": tables,
                    "marks": {**state["marks"], **(marks or {})},
                }
            )
            try:
                self.root.create_text(_commit_file(commit_id), commit_json)
            except FileExistsError as error:
                raise CommitConflictError(
                    "another job is writing to this store"
                ) from error
            self._state = json.loads(commit_json)
        if versions:
            names = ", ".join(version.name for version in versions)
            log.info("Published %s in %s", names, self.root.location)

    def save(self, table: TableSpec | str, df: DataFrame) -> DataFrame:
        """Overwrite one table in its own commit and return the committed data."""
        version = self.stage(table, df)
        self.commit(version)
        return self.read(version.name)

    def compact(self, name: str) -> None:
        """Compact a table's patches and appends, rewriting only the affected partitions."""
        version = self.version(name)
        if version.is_compact:
            return
        affected = self._touched_partitions(version)
        stale_folders = [
            folder for folder in version.row_folders if partition_of(folder) in affected
        ]
        retained_folders = [
            folder
            for folder in version.row_folders
            if partition_of(folder) not in affected
        ]
        compacted = replace(
            version, revision=version.revision + 1, patch_key=[], key_folders=[]
        )
        new_folders = self._write(
            compacted, self.scan(replace(version, row_folders=stale_folders))
        )
        self.commit(replace(compacted, row_folders=retained_folders + new_folders))

    def locations(self, name: str) -> list[str]:
        """Return the data folder paths of a compacted table, for use by external tools."""
        return [self.root / folder for folder in self.version(name).row_folders]

    def unused_folders(self) -> list[str]:
        """List folders of superseded versions and uncommitted writes, for a retention job to expire."""
        return [self.root / folder for folder in self._unused("*")]

    def free_unused(self, names: Collection[str] | None = None) -> None:
        """Delete the unused folders that this store wrote for the named tables (all by default).

        This also deletes staged but uncommitted versions and breaks readers of superseded ones.
        """
        for name in ["*"] if names is None else names:
            for folder in self._unused(name):
                self._own.remove_if_own(folder)

    def _unused(self, name: str) -> list[str]:
        """List unreferenced write folders and the superseded partitions of partly used ones."""
        versions = {table: self.version(table) for table in self.names()}
        in_use = {f for v in versions.values() for f in v.row_folders + v.key_folders}
        partly_used, candidates = set(map(write_of, in_use)) - in_use, []
        for write_folder in self.root.glob(f"{name}/revision=*/write_id=*"):
            if write_folder in partly_used:
                partition_depth = len(versions[write_folder.split("/")[0]].partition_by)
                candidates += self.root.glob(write_folder + "/*=*" * partition_depth)
            else:
                candidates.append(write_folder)
        return [folder for folder in candidates if folder not in in_use]

    def _current(self) -> dict[str, Any]:
        with self._lock:
            while self.root.exists(
                next_commit_file := _commit_file(self._state["commit"] + 1)
            ):
                self._state = json.loads(self.root.read_text(next_commit_file))
            return self._state

    def _revision(self, name: str) -> int:
        return self._current()["tables"].get(name, {}).get("revision", 0)

    def _blank(self, spec: TableSpec) -> TableVersion:
        columns = {column.name: column.type.simpleString() for column in spec.fields}
        if any(columns[name] != "int" for name in spec.partition_by):
            raise ValueError(f"{spec.name} can only be partitioned by int columns")
        return TableVersion(
            spec.name,
            self._revision(spec.name) + 1,
            columns,
            [*spec.partition_by, *(period.name for period in spec.periods)],
            periods=list(map(list, spec.periods)),
        )

    def _successor(self, spec: TableSpec) -> TableVersion:
        """Return the next revision, inheriting the current folders and layout if the table exists."""
        empty_version = self._blank(spec)
        if spec.name not in self:
            return empty_version
        current_version = self.version(spec.name)
        if current_version.columns != empty_version.columns:
            raise ValueError(
                f"{spec.name} is stored as {current_version.columns}, not {empty_version.columns}"
            )
        return replace(current_version, revision=empty_version.revision)

    def _flag_replaced(self, version: TableVersion, df: DataFrame) -> DataFrame:
        patches = (
            self._read_folders(version, version.key_folders, version.patch_key)
            .groupBy(*version.patch_key)
            .agg(F.max("revision").alias("_patched_in"))
        )
        return df.join(
            prepare_for_skew_join(patches), version.patch_key, "left"
        ).withColumn("_replaced", col("revision") < coalesce("_patched_in", lit(0)))

    def _touched_partitions(self, version: TableVersion) -> set[str]:
        folder_counts = Counter(map(partition_of, version.row_folders))
        affected = {
            partition for partition, count in folder_counts.items() if count > 1
        }
        if version.partition_by and version.key_folders:
            df = self._read_folders(version, version.row_folders, version.columns)
            replaced_df = self._flag_replaced(version, df).filter("_replaced")
            # This collects at most one row per folder.
            for values in (
                replaced_df.select(*version.partition_by).distinct().collect()
            ):
                affected.add(_partition_name(version, values))
        return affected

    def _write(
        self, version: TableVersion, df: DataFrame, gather: bool = True
    ) -> list[str]:
        folder = self._own.reserve(
            f"{version.name}/revision={version.revision}/write_id="
        )
        if not version.partition_by:
            create_writer(df).parquet(self.root / folder)
            return [folder]
        df = df.withColumns(
            {
                name: integer_divide(col(source), divisor)
                for name, source, divisor in version.periods
            }
        )
        if gather:
            # Rebalance to write few files per partition while still splitting large ones across tasks.
            df = df.hint("rebalance", *version.partition_by)
        # Partitioned tables are large and long-lived, so stronger compression is worth the cost.
        writer = create_writer(df).partitionBy(*version.partition_by)
        writer.parquet(self.root / folder, compression="zstd")
        return self.root.glob(
            "/".join([folder, *[f"{name}=*" for name in version.partition_by]])
        )

    def _read_folders(
        self, version: TableVersion, folders: Sequence[str], columns: Iterable[str]
    ) -> DataFrame:
        types = {name: version.columns[name] for name in columns}
        types |= {"revision": "int", "write_id": "string"}
        types |= {name: "int" for name, _, _ in version.periods}
        reader = self.spark.read.schema(
            ", ".join(f"`{name}` {types[name]}" for name in types)
        )
        if folders:
            reader = reader.option("basePath", self.root / version.name)
        return reader.parquet(*[self.root / folder for folder in folders])


def _resolve_spec(table: TableSpec | str, df: DataFrame) -> TableSpec:
    return TableSpec.of(table, df) if isinstance(table, str) else table


def _commit_file(commit_id: int) -> str:
    return f"_commits/{commit_id:010d}.json"


def _partition_name(version: TableVersion, values: Sequence[int | None]) -> str:
    return "/".join(
        f"{column}={NULL_PARTITION if value is None else value}"
        for column, value in zip(version.partition_by, values, strict=True)
    )
