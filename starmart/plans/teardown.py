"""Drop tables and vacuum unreferenced data files.

Files are deleted only after the commit that stops referencing them, so an interruption at any point
leaves every remaining table readable. A job deletes only the files it wrote. Directories written by
earlier jobs are returned instead, and left for the file system's retention policy to expire.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, when

from starmart.errors import StarmartError
from starmart.maintenance.ledger import list_ledgers
from starmart.operators.frames import union_all
from starmart.plans.journal import has_open_load
from starmart.storage import catalog
from starmart.storage.store import TableStore


def free_replaced_versions(store: TableStore) -> list[str]:
    """Vacuum old versions and staging data, and return earlier jobs' unreferenced directories."""
    _require_no_load(store)
    store.free_unused()
    return store.unused_folders()


def drop_tables(
    store: TableStore, names: Collection[str], namespace: str | None = None
) -> list[str]:
    """Drop the tables if they exist, unregister them from any ``namespace`` and vacuum their files.

    Returns the remaining unreferenced directories.
    """
    _require_no_load(store)
    if namespace is not None:
        catalog.unregister_tables(store.spark, namespace, names)
    tables_to_drop = [*names, *list_ledgers(store, list(names))]
    if any(name in store for name in tables_to_drop):
        store.commit(drop=tables_to_drop)
    store.free_unused(tables_to_drop)
    return store.unused_folders()


def storage_totals(store: TableStore, names: Collection[str]) -> DataFrame:
    """Count each table's live rows (null if dropped) and stored rows, referenced or not."""

    def count_rows(name: str) -> DataFrame:
        paths = [store.root / path for path in store.root.glob(f"{name}/revision=*/*")]
        reader = store.spark.read.schema("unread int").option(
            "recursiveFileLookup", "true"
        )
        stored_df = reader.parquet(*paths).select(lit(False).alias("in_use"))
        live_dfs = (
            [store.read(name).select(lit(True).alias("in_use"))]
            if name in store
            else []
        )
        return union_all([stored_df, *live_dfs]).agg(
            lit(name).alias("table_name"),
            when(lit(bool(live_dfs)), count_if("in_use")).alias("row_count"),
            count_if(~col("in_use")).alias("stored_rows"),
        )

    return union_all(map(count_rows, names))


def _require_no_load(store: TableStore) -> None:
    if has_open_load(store):
        raise StarmartError("A load is running or was stopped. Let it finish first.")
