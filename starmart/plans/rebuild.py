"""Rebuild the operational namespace from scratch."""

from __future__ import annotations

from starmart.model.operational import OPERATIONAL_TABLES
from starmart.sources import Source
from starmart.storage import catalog
from starmart.storage.store import TableStore


def rebuild_operational_schema(
    source: Source, target: TableStore, namespace: str
) -> None:
    """Drop ``namespace`` and its contents, and recreate it with the nine typed tables.

    Data is copied before anything is dropped, so a failed copy leaves the old namespace available.
    The tables are unavailable only while they are re-registered in the catalog.
    """
    source_tables = {
        spec: source.read(name) for name, spec in OPERATIONAL_TABLES.items()
    }
    target.commit(*target.stage_all(source_tables))
    catalog.drop_namespace(target.spark, namespace)
    catalog.publish(target, namespace, OPERATIONAL_TABLES)
