"""Checkpoint journal, kept in the target store, for resuming interrupted loads."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date
from typing import Any

from starmart.functions.money import Discount
from starmart.storage.store import TableStore, TableVersion
from starmart.warehouse.star_view import StarSettings

log = logging.getLogger(__name__)

_JOURNAL_KEY = "load"
_DATE_SETTINGS = ("as_of", "stock_date", "calendar_start")


class LoadJournal:
    """Records a checkpoint for each completed table until the load is closed.

    With ``resume``, an unfinished load of the same tables in the target is resumed. Its saved
    settings override the given ones, so all tables share the same as-of date.
    """

    def __init__(
        self,
        store: TableStore,
        tables: Sequence[str],
        settings: StarSettings | None,
        resume: bool,
    ) -> None:
        self._store = store
        self._lock = threading.Lock()
        previous = store.mark(_JOURNAL_KEY)
        if (
            resume
            and previous
            and not previous["closed"]
            and previous["tables"] == sorted(tables)
        ):
            self._entry = {**previous, "run": previous["run"] + 1}
            log.warning(
                "Resuming the stopped load as of %s", previous["settings"]["as_of"]
            )
        else:
            self._entry = {
                "tables": sorted(tables),
                "settings": _to_json(settings or StarSettings()),
                "run": 1,
                "completed": {},
                "closed": False,
            }
        self.settings = _from_json(self._entry["settings"])
        store.commit(marks={_JOURNAL_KEY: self._entry})

    def once(self, name: str, stage_fn: Callable[[], TableVersion]) -> TableVersion:
        """Return the checkpointed version if committable, or stage and checkpoint a new one."""
        if checkpoint := self._entry["completed"].get(name):
            version = TableVersion(**checkpoint["version"])
            if self._store.is_committable(version):
                return version
        version = stage_fn()
        with self._lock:
            new_checkpoint = {"run": self._entry["run"], "version": asdict(version)}
            self._entry["completed"] = {
                **self._entry["completed"],
                name: new_checkpoint,
            }
            self._store.commit(marks={_JOURNAL_KEY: self._entry})
        return version

    def closing_marks(self) -> dict[str, Any]:
        """Return the metadata that closes the load, to be committed with the published tables."""
        return {_JOURNAL_KEY: {**self._entry, "closed": True}}


def has_open_load(store: TableStore) -> bool:
    return not store.mark(_JOURNAL_KEY, {"closed": True})["closed"]


def get_completion_runs(store: TableStore) -> dict[str, int]:
    """Map each table completed by the latest load to the 1-based run number that completed it."""
    entry = store.mark(_JOURNAL_KEY, {"tables": [], "completed": {}})
    completed = entry["completed"]
    return {
        name: completed[name]["run"] for name in entry["tables"] if name in completed
    }


def _to_json(settings: StarSettings) -> dict[str, Any]:
    return asdict(settings) | {
        "as_of": settings.as_of.isoformat(),
        "stock_date": (settings.stock_date or settings.as_of).isoformat(),
        "calendar_start": settings.calendar_start.isoformat(),
        "discount": settings.discount.value,
    }


def _from_json(payload: dict[str, Any]) -> StarSettings:
    dates = {key: date.fromisoformat(payload[key]) for key in _DATE_SETTINGS}
    return StarSettings(**payload | dates | {"discount": Discount(payload["discount"])})
