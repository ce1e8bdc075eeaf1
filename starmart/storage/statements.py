"""Equivalents of INSERT ... SELECT, UPDATE ... FROM and an additive MERGE for stored tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from starmart.errors import ConstraintError
from starmart.model.spec import TableSpec
from starmart.operators.changes import get_updated_rows
from starmart.operators.frames import create_literal_df, find_duplicate_keys
from starmart.storage.store import TableStore, TableVersion


def append_once(
    store: TableStore, spec: TableSpec, df: DataFrame, batch_id: str
) -> bool:
    """Append a batch idempotently, returning False if ``batch_id`` was already appended.

    Columns are resolved by name and cast to their declared types. The batch ID is committed
    atomically with the rows, so it is safe to retry after a failure at any point.
    """
    if was_appended(store, spec, batch_id):
        return False
    batch_log_df = create_literal_df(
        store.spark, [{"batch_id": batch_id}], "batch_id string"
    )
    store.commit(
        store.stage_append(spec, df),
        store.stage_append(_batch_log_name(spec), batch_log_df),
    )
    return True


def was_appended(store: TableStore, spec: TableSpec, batch_id: str) -> bool:
    log_table = _batch_log_name(spec)
    return (
        log_table in store
        and not store.read(log_table).filter(col("batch_id") == batch_id).isEmpty()
    )


def _batch_log_name(spec: TableSpec) -> str:
    return f"{spec.name}_appended_batches"


def update_from(
    store: TableStore,
    name: str,
    source_df: DataFrame,
    join_keys: Sequence[str],
    assignments: Mapping[str, Column],
) -> int:
    """Update the target rows that match a source row and return the number of matched rows.

    ``assignments`` are expressions over ``source_df``, which must be unique on ``join_keys``. No
    rows are inserted or deleted, and only the matched rows are written.
    """
    target_df = store.read(name)
    observation = Observation()
    updated_df = get_updated_rows(target_df, source_df, join_keys, assignments).observe(
        observation, count("*").alias("rows")
    )
    version = store.stage_patch(TableSpec.of(name, target_df), updated_df, join_keys)
    if matched_count := observation.get["rows"]:
        if (
            duplicate_key := find_duplicate_keys(source_df, join_keys)
            .select(*join_keys)
            .first()
        ):
            raise ConstraintError(
                f"several rows would update {name} at {duplicate_key.asDict()}"
            )
        store.commit(version)
    return matched_count


def stage_increments(
    store: TableStore,
    spec: TableSpec,
    increments: DataFrame,
    keep: Column | None = None,
    maxima: Sequence[str] = (),
) -> TableVersion:
    """Stage an additive upsert of ``increments`` (one row per key) into an aggregate table.

    Only rows for the affected keys are written. If ``keep`` is given, affected rows that do not
    satisfy it are deleted. Columns listed in ``maxima`` are aggregated with max instead of sum.
    """
    key_cols = list(spec.key)
    value_cols = [name for name in spec.columns if name not in key_cols]
    totals = increments
    if spec.name in store:
        totals = (
            store.read(spec.name)
            .join(increments, key_cols, "left_semi")
            .unionByName(increments)
            .groupBy(*key_cols)
            .agg(
                *[
                    (F.max if name in maxima else F.sum)(name).alias(name)
                    for name in value_cols
                ]
            )
        )
    if keep is None:
        return store.stage_patch(spec, totals, key_cols)
    return store.stage_patch(spec, totals.filter(keep), key_cols, replaced=increments)
