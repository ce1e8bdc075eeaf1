"""Register stored tables in the Spark catalog so they can be queried with SQL."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from functools import partial
from uuid import uuid4

from pyspark.sql import SparkSession

from starmart.runtime import run_concurrently
from starmart.storage.store import (
    NULL_PARTITION,
    TableStore,
    TableVersion,
    partition_of,
)

# Identifies a view's backing table. The text before the marker is the view name.
_BACKING_TABLE_MARKER = "__files_"


def publish(
    store: TableStore, namespace: str, names: Iterable[str] | None = None
) -> None:
    """Point ``namespace.name`` at each table's current version, creating the namespace if needed.

    The catalog tables are external, so dropping them does not delete data. A catalog supports only
    one location per partition, so tables with appends or patches are compacted first.

    All tables are prepared before any is repointed, and each is repointed by a single statement.
    Tables therefore stay available, unless an unpartitioned one changes schema or gets partitioned.
    """
    spark = store.spark
    location = _quote_literal(store.root / f"_namespaces/{namespace}")
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {_quote_identifier(namespace)} LOCATION {location}"
    )
    names, existing_tables = list(
        store.names() if names is None else names
    ), _list_catalog_tables(spark, namespace)

    def prepare_table(name: str) -> list[str]:
        store.compact(name)
        return _prepare_publish(
            store, namespace, store.version(name), exists=name in existing_tables
        )

    def execute_statements(statements: list[str]) -> None:
        for statement in statements:
            spark.sql(statement)

    statements_per_table = run_concurrently(
        spark, [partial(prepare_table, name) for name in names]
    )
    run_concurrently(
        spark,
        [
            partial(execute_statements, statements)
            for statements in statements_per_table
        ],
    )
    for table in existing_tables:
        if table.rpartition(_BACKING_TABLE_MARKER)[0] in names:
            spark.sql(f"DROP TABLE {_qualified_name(namespace, table)}")


def unregister_tables(
    spark: SparkSession, namespace: str, names: Collection[str]
) -> None:
    """Drop the named tables or views from a namespace if they exist, without deleting data."""
    for name in _list_catalog_tables(spark, namespace):
        if name.partition(_BACKING_TABLE_MARKER)[0] in names:
            table = _qualified_name(namespace, name)
            spark.sql(f"DROP {'VIEW' if _is_view(spark, table) else 'TABLE'} {table}")


def drop_namespace(spark: SparkSession, namespace: str) -> None:
    """Drop a namespace with all its tables, if it exists."""
    spark.sql(f"DROP NAMESPACE IF EXISTS {_quote_identifier(namespace)} CASCADE")


def list_table_names(spark: SparkSession, namespace: str) -> list[str]:
    return [
        name
        for name in _list_catalog_tables(spark, namespace)
        if _BACKING_TABLE_MARKER not in name
    ]


def generate_namespace_name(prefix: str) -> str:
    """Return a namespace name that is unique across runs."""
    return f"{prefix}_{uuid4().hex[:12]}"


def _list_catalog_tables(spark: SparkSession, namespace: str) -> list[str]:
    tables = spark.sql(f"SHOW TABLES IN {_quote_identifier(namespace)}").collect()
    return [table.tableName for table in tables if not table.isTemporary]


def _is_view(spark: SparkSession, table: str) -> bool:
    return spark.catalog.getTable(table).tableType == "VIEW"


def _prepare_publish(
    store: TableStore, namespace: str, version: TableVersion, exists: bool
) -> list[str]:
    """Return the DDL statements that point the catalog entry at this version.

    Partition locations cannot be updated atomically, so they are registered on a new backing table
    and exposed through a view.
    """
    spark = store.spark
    table = _qualified_name(namespace, version.name)
    is_view = exists and _is_view(spark, table)
    drop_statements = [f"DROP TABLE {table}"] if exists and not is_view else []
    if version.partition_by or is_view:
        backing_table = _qualified_name(
            namespace, f"{version.name}{_BACKING_TABLE_MARKER}{uuid4().hex}"
        )
        for statement in _build_table_ddl(store, backing_table, version):
            spark.sql(statement)
        query = f"SELECT {', '.join(map(_quote_identifier, version.columns))} FROM {backing_table}"
        return [
            *drop_statements,
            f"{'ALTER' if is_view else 'CREATE'} VIEW {table} AS {query}",
        ]
    if exists and spark.table(table).dtypes == list(version.columns.items()):
        return [
            f"ALTER TABLE {table} SET LOCATION {_quote_literal(store.root / version.row_folders[0])}"
        ]
    return [*drop_statements, *_build_table_ddl(store, table, version)]


def _build_table_ddl(store: TableStore, table: str, version: TableVersion) -> list[str]:
    column_types = version.columns | dict.fromkeys(version.partition_by, "int")
    column_defs = ", ".join(
        f"{_quote_identifier(name)} {data_type}"
        for name, data_type in column_types.items()
    )
    create_sql = f"CREATE TABLE {table} ({column_defs}) USING parquet"
    if not version.partition_by:
        return [
            f"{create_sql} LOCATION {_quote_literal(store.root / version.row_folders[0])}"
        ]
    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(_quote_identifier, version.partition_by))})"
    )
    partitions = " ".join(
        f"PARTITION ({_partition_spec(path)}) LOCATION {_quote_literal(store.root / path)}"
        for path in version.row_folders
    )
    alter_statements = [f"ALTER TABLE {table} ADD {partitions}"] if partitions else []
    return [
        f"{create_sql} {partition_clause} LOCATION {_quote_literal(store.root / version.name)}",
        *alter_statements,
    ]


def _partition_spec(path: str) -> str:
    pairs = (part.split("=", 1) for part in partition_of(path).split("/"))
    return ", ".join(
        f"{_quote_identifier(column)} = {'null' if value == NULL_PARTITION else value}"
        for column, value in pairs
    )


def _qualified_name(namespace: str, name: str) -> str:
    return f"{_quote_identifier(namespace)}.{_quote_identifier(name)}"


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
