"""Warehouse loads using write-audit-publish, with all tables published atomically."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from starmart.errors import ConstraintError
from starmart.integrity.audit import audit, violations_to_df
from starmart.maintenance.facts import build_derivation_properties
from starmart.maintenance.ledger import list_ledgers
from starmart.maintenance.snapshot import refresh_snapshot
from starmart.model.star import DIMENSIONS, FACTS, ORDER_FACTS, STAR_SCHEMA
from starmart.plans.journal import LoadJournal
from starmart.runtime import run_concurrently
from starmart.sources import Source
from starmart.storage import catalog
from starmart.storage.store import TableStore, TableVersion
from starmart.warehouse.star_view import PARTITION_DATE_COLUMNS, StarSettings, StarView

FINDINGS_TABLE = "audit_findings"
_STAGED_LINES = "staged_order_lines"


def load_warehouse(
    source: Source,
    target: TableStore,
    settings: StarSettings | None = None,
    *,
    strict: bool = False,
    namespace: str | None = None,
    resume: bool = True,
) -> DataFrame:
    """Run a full refresh of all ten tables and return the audit findings.

    Violations are written to ``audit_findings``; the offending rows are not removed. If there are
    any, a ``strict`` load publishes only that table and raises :class:`ConstraintError`. If
    ``namespace`` is given, the tables are registered in the catalog as ``namespace.table``.

    Calling this again resumes an interrupted load from the order data it originally staged.
    Pass ``resume=False`` to start from scratch, for example after fixing the source data.
    """
    journal = LoadJournal(target, list(STAR_SCHEMA), settings, resume)
    staged = _stage_tables(source, target, list(STAR_SCHEMA), journal)
    tables = {name: target.scan(version) for name, version in staged.items()}
    violations = audit(target.spark, tables, STAR_SCHEMA)
    staged[FINDINGS_TABLE] = target.stage(
        FINDINGS_TABLE, violations_to_df(target.spark, violations)
    )
    if strict and violations:
        target.commit(staged[FINDINGS_TABLE], marks=journal.closing_marks())
        target.free_unused([_STAGED_LINES])
        raise ConstraintError(
            f"the load breaks declared constraints; see the table {FINDINGS_TABLE}"
        )
    _publish(target, journal, staged)
    _name(target, namespace, staged)
    return target.read(FINDINGS_TABLE)


def load_dimensions(
    source: Source,
    target: TableStore,
    settings: StarSettings | None = None,
    *,
    namespace: str | None = None,
    resume: bool = True,
) -> None:
    """Overwrite the five dimension tables, leaving the fact tables unchanged."""
    load_tables(source, target, list(DIMENSIONS), settings, resume)
    _name(target, namespace, DIMENSIONS)


def load_facts(
    source: Source,
    target: TableStore,
    settings: StarSettings | None = None,
    *,
    namespace: str | None = None,
    resume: bool = True,
) -> None:
    """Overwrite the four fact tables, then refresh the snapshot for orders shipped mid-load."""
    settings = load_tables(source, target, list(FACTS), settings, resume)
    refresh_snapshot(target, source.read("store_orders"), settings.as_of)
    _name(target, namespace, FACTS)


def load_tables(
    source: Source,
    target: TableStore,
    table_names: Sequence[str],
    settings: StarSettings | None = None,
    resume: bool = True,
) -> StarSettings:
    """Atomically overwrite the given tables without auditing, and return the settings applied."""
    journal = LoadJournal(target, table_names, settings, resume)
    _publish(target, journal, _stage_tables(source, target, table_names, journal))
    return journal.settings


def _stage_tables(
    source: Source, target: TableStore, table_names: Sequence[str], journal: LoadJournal
) -> dict[str, TableVersion]:
    """Stage the dimensions and then the facts, skipping tables completed by a previous run.

    Orders and lines are read, joined and clustered by period once, into a staging table shared by
    the order facts. This avoids a shuffle per fact table, and ensures that an order shipped during
    the load, or before a restart, is not missed by both the shipment fact and the snapshot. The run
    that wrote the staging table deletes it when the load ends.
    """
    view = StarView(source, journal.settings)
    should_cluster = not PARTITION_DATE_COLUMNS.keys().isdisjoint(table_names)

    def run_steps(
        steps: Mapping[str, Callable[[], TableVersion]],
    ) -> dict[str, TableVersion]:
        tasks = [partial(journal.once, name, step) for name, step in steps.items()]
        return dict(zip(steps, run_concurrently(target.spark, tasks), strict=True))

    def stage_lines() -> TableVersion:
        lines = (
            view.gathered_lines()
            if should_cluster
            else view.order_lines.drop("item_id")
        )
        return target.stage(_STAGED_LINES, lines)

    dim_steps = {
        name: partial(view.stage, name, target)
        for name in table_names
        if name not in FACTS
    }
    if ORDER_FACTS.keys().isdisjoint(table_names):
        staged = run_steps(dim_steps)
    else:
        staged = run_steps(dim_steps | {_STAGED_LINES: stage_lines})
        view = replace(
            view, lines=target.scan(staged.pop(_STAGED_LINES)), gathered=should_cluster
        )
    fact_steps = {
        name: partial(view.stage, name, target) for name in table_names if name in FACTS
    }
    return staged | run_steps(fact_steps)


def _publish(
    target: TableStore, journal: LoadJournal, staged: Mapping[str, TableVersion]
) -> None:
    """Publish the staged tables and drop their now-stale change ledgers in the same commit."""
    properties = journal.closing_marks() | build_derivation_properties(
        staged, journal.settings
    )
    target.commit(
        *staged.values(), marks=properties, drop=list_ledgers(target, list(staged))
    )
    target.free_unused([_STAGED_LINES])


def _name(
    target: TableStore, namespace: str | None, table_names: Iterable[str]
) -> None:
    if namespace is not None:
        catalog.publish(target, namespace, table_names)
