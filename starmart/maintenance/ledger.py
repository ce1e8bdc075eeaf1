"""Track the last change applied to each key of a table in a companion ledger table.

A ledger is committed atomically with its table and dropped when the table is reloaded. It ensures
that a change feed produces the same table however it is batched, reordered or replayed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starmart.operators.changes import latest_per_key, filter_newer
from starmart.storage.store import TableStore, TableVersion


def ledger_name(table: str) -> str:
    return f"{table}_applied_changes"


def list_ledgers(store: TableStore, tables: Sequence[str]) -> list[str]:
    """List the ledger tables that track changes applied to ``tables`` since their last full load."""
    return [
        name
        for name in store.names()
        if name.startswith(tuple(map(ledger_name, tables)))
    ]


@dataclass(frozen=True)
class Ledger:
    """Applied changes stored in table ``name``, keeping the highest ``version`` for each ``key``."""

    store: TableStore
    name: str
    key: Sequence[str]
    version: Sequence[str]

    def __bool__(self) -> bool:
        return self.name in self.store

    def read(self) -> DataFrame:
        return self.store.read(self.name)

    def unseen(self, changes: DataFrame) -> DataFrame:
        """Return the latest change per key, unless it or a newer one has already been applied."""
        latest = latest_per_key(changes, self.key, self.version)
        return (
            filter_newer(latest, self.read(), self.key, self.version)
            if self
            else latest
        )

    def stage(self, new_changes: DataFrame) -> TableVersion:
        return self.store.stage_patch(self.name, new_changes, self.key)
