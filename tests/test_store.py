"""Tests for staging and committing tables and publishing them to the catalog."""

from __future__ import annotations

import random
from pathlib import Path
from unittest.mock import Mock, patch
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col

from starmart.errors import (
    CommitConflictError,
    ConstraintError,
    MissingColumnError,
    StarmartError,
    UnknownTableError,
)
from starmart.model.spec import ID, INT, TEXT, Field, TableSpec
from starmart.runtime import materialize, get_checkpoint_dir, temporary_copy
from starmart.storage import catalog
from starmart.storage.statements import append_once, update_from
from starmart.storage.store import TableStore
from tests.support import make_dataframe, sort_rows, rows, settings

NOTES = TableSpec(
    "notes", (Field("id", ID, required=True), Field("day", INT), Field("text", TEXT))
)
NOTES_BY_DAY = NOTES.partitioned_by("day")
INITIAL_ROWS = [(1, 1, "a"), (1, 1, "a"), (2, 1, "b"), (3, None, "c")]


@pytest.fixture
def notes(spark):
    return lambda *records: make_dataframe(spark, NOTES, records)


def test_staged_tables_become_visible_atomically_on_commit(spark, store, notes):
    versions = store.stage_all({NOTES: notes(*INITIAL_ROWS), "other": notes()})
    reader = TableStore(spark, store.root.location)
    with pytest.raises(UnknownTableError):
        reader.read("notes")

    store.commit(*versions, marks={"batch": 7})
    assert (reader.names(), reader.mark("batch")) == (["notes", "other"], 7)
    assert rows(reader.read("notes")) == INITIAL_ROWS


def test_existing_reader_is_isolated_from_overwrite(store, notes):
    original_df = store.save(NOTES, notes(*INITIAL_ROWS))
    original_paths = store.locations("notes")
    assert rows(store.save(NOTES, original_df.filter("id = 2"))) == [(2, 1, "b")]
    assert rows(original_df) == INITIAL_ROWS
    assert store.unused_folders() == original_paths


def test_snapshot_is_isolated_from_later_commits(store, notes):
    store.save(NOTES, notes(*INITIAL_ROWS))
    snapshot = store.snapshot()
    store.save(NOTES, notes())
    assert rows(snapshot.read("notes")) == INITIAL_ROWS


def test_failed_write_preserves_previous_version(store, notes):
    store.save(NOTES, notes(*INITIAL_ROWS))
    with pytest.raises(Exception, match="notes.day cannot hold the value x"):
        store.save(NOTES, notes((4, 1, "x")).withColumn("day", col("text")))
    assert rows(store.read("notes")) == INITIAL_ROWS


def test_concurrent_write_raises_commit_conflict(spark, store, notes):
    stale_version = store.stage(NOTES, notes((9, 9, "late")))
    TableStore(spark, store.root.location).save(NOTES, notes(*INITIAL_ROWS))
    with pytest.raises(CommitConflictError):
        store.commit(stale_version)
    assert rows(store.read("notes")) == INITIAL_ROWS


@pytest.mark.parametrize("spec", [NOTES, NOTES_BY_DAY], ids=["plain", "partitioned"])
def test_patches_upsert_delete_and_reinsert_rows(store, notes, spec):
    store.save(spec, notes(*INITIAL_ROWS))
    original_paths = store.locations("notes")
    store.commit(
        store.stage_patch(NOTES, notes((1, 2, "moved"), (4, 2, "new")), ["id"])
    )
    store.commit(
        store.stage_patch(
            NOTES, notes(), ["id"], replaced=notes((2, 0, ""), (4, 0, ""))
        )
    )
    store.commit(store.stage_patch(NOTES, notes((2, 1, "back")), ["id"]))

    expected = [(1, 2, "moved"), (2, 1, "back"), (3, None, "c")]
    assert rows(store.read("notes")) == expected
    assert set(original_paths) < set(store.locations("notes"))
    store.compact("notes")
    assert store.version("notes").is_compact
    assert rows(store.read("notes")) == expected


def test_compaction_rewrites_only_changed_partitions(store, notes):
    store.save(NOTES_BY_DAY, notes(*INITIAL_ROWS, (5, 5, "e"), (6, 6, "f")))
    (unchanged_path,) = [
        path for path in store.locations("notes") if path.endswith("day=1")
    ]
    store.commit(store.stage_patch(NOTES, notes((3, 7, "moved")), ["id"]))
    store.commit(store.stage_patch(NOTES, notes(), ["id"], replaced=notes((5, 0, ""))))
    store.commit(store.stage_append(NOTES, notes((8, 6, "h"))))
    rows_before = rows(store.read("notes"))

    store.compact("notes")
    assert rows(store.read("notes")) == rows_before
    assert unchanged_path in store.locations("notes")
    assert sorted(path[-5:] for path in store.locations("notes")) == [
        "day=1",
        "day=6",
        "day=7",
    ]


@pytest.mark.parametrize("seed", [1, 2])
def test_random_operations_match_in_memory_model(store, notes, seed):
    rng, expected = random.Random(seed), []
    for step, op in enumerate(
        rng.choices(["append", "patch", "delete", "day", "compact"], k=25)
    ):
        day = rng.choice([1, 2, -3, None])
        batch = [
            (rng.randrange(6), day, f"step {step}") for _ in range(rng.randrange(4))
        ]
        ids = {row[0] for row in batch}
        if op == "append":
            store.commit(store.stage_append(NOTES_BY_DAY, notes(*batch)))
            expected += batch
        elif op == "patch":
            store.commit(store.stage_patch(NOTES_BY_DAY, notes(*batch), ["id"]))
            expected = [row for row in expected if row[0] not in ids] + batch
        elif op == "delete":
            store.commit(
                store.stage_patch(NOTES_BY_DAY, notes(), ["id"], replaced=notes(*batch))
            )
            expected = [row for row in expected if row[0] not in ids]
        elif op == "day" or "notes" not in store:
            store.commit(store.stage_partitions(NOTES_BY_DAY, notes(*batch), [[day]]))
            expected = [row for row in expected if row[1] != day] + batch
        else:
            store.compact("notes")
        assert rows(store.read("notes")) == sort_rows(
            expected
        ), f"after {op} in step {step}"


def test_partition_overwrite_preserves_other_partitions(store, notes):
    store.save(NOTES_BY_DAY, notes(*INITIAL_ROWS, (5, 2, "e")))
    store.commit(
        store.stage_partitions(NOTES_BY_DAY, notes((6, 1, "f")), [[1], [None]])
    )
    assert rows(store.read("notes")) == [(5, 2, "e"), (6, 1, "f")]


def test_append_resolves_columns_by_name_and_is_idempotent(spark, store, notes):
    store.save(NOTES, notes(*INITIAL_ROWS))
    original_paths = store.locations("notes")
    batch = make_dataframe(spark, "TEXT string, extra int, id string", [("d", 0, "4")])
    assert [append_once(store, NOTES, batch, "monday") for _ in range(2)] == [
        True,
        False,
    ]
    assert rows(store.read("notes")) == [*INITIAL_ROWS, (4, None, "d")]
    assert store.locations("notes")[:1] == original_paths


def test_append_rejects_missing_required_column(store, notes):
    with pytest.raises(MissingColumnError, match="id"):
        append_once(store, NOTES, notes(*INITIAL_ROWS).drop("id"), "monday")
    assert append_once(store, NOTES, notes(*INITIAL_ROWS), "monday")


def test_update_assigns_nulls_preserves_duplicates_and_does_not_insert(store, notes):
    store.save(NOTES, notes(*INITIAL_ROWS))
    source = notes((1, 9, None), (8, 9, "unmatched"))
    for _ in range(2):
        assert update_from(store, "notes", source, ["id"], {"text": col("text")}) == 2
        assert rows(store.read("notes")) == [
            (1, 1, None),
            (1, 1, None),
            *INITIAL_ROWS[2:],
        ]


def test_update_rejects_duplicate_source_keys(store, notes):
    store.save(NOTES, notes(*INITIAL_ROWS))
    with pytest.raises(ConstraintError, match="'id': 2"):
        update_from(
            store, "notes", notes((2, 1, "x"), (2, 1, "y")), ["id"], {"day": col("day")}
        )
    assert rows(store.read("notes")) == INITIAL_ROWS


@pytest.mark.parametrize("spec", [NOTES, NOTES_BY_DAY], ids=["plain", "partitioned"])
def test_publish_updates_catalog_and_drop_namespace_preserves_files(
    spark, store, notes, spec
):
    namespace = catalog.generate_namespace_name("test")
    store.save(spec, notes(*INITIAL_ROWS))
    catalog.publish(store, namespace)
    store.commit(store.stage_patch(NOTES, notes((1, 2, "moved")), ["id"]))
    assert (
        rows(spark.table(f"{namespace}.notes").select(*NOTES.columns)) == INITIAL_ROWS
    )

    catalog.publish(store, namespace)
    patched = [(1, 2, "moved"), *INITIAL_ROWS[2:]]
    assert rows(spark.table(f"{namespace}.notes").select(*NOTES.columns)) == patched
    catalog.drop_namespace(spark, namespace)
    assert rows(store.read("notes")) == patched


def test_root_path_supports_spaces_and_quotes(spark, notes, tmp_path):
    store = TableStore(spark, f"{tmp_path}/Åsa's shop")
    namespace = catalog.generate_namespace_name("dwh")
    assert rows(store.save(NOTES_BY_DAY, notes(*INITIAL_ROWS))) == INITIAL_ROWS
    catalog.publish(store, namespace)
    assert spark.table(f"{namespace}.notes").count() == len(INITIAL_ROWS)


def test_intermediate_results_are_written_to_checkpoint_dir(spark, notes, tmp_path):
    allow_core_conf = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with settings(spark, allow_core_conf), settings(
        spark, {"spark.checkpoint.dir": str(tmp_path)}
    ):
        materialized_df = materialize(notes(*INITIAL_ROWS))
        with temporary_copy(materialized_df, spark) as temp_df:
            assert rows(temp_df) == INITIAL_ROWS
    files = {Path(urlparse(file).path) for file in materialized_df.inputFiles()}
    assert files and files == set(tmp_path.rglob("*.parquet"))


def test_missing_checkpoint_dir_raises_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = None
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(StarmartError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)


@pytest.mark.parametrize("spec", [NOTES, NOTES_BY_DAY])
def test_publish_switches_table_version_atomically(spark, store, notes, spec):
    namespace = catalog.generate_namespace_name("notes")
    new_rows = [(8, 1, "x"), (9, 2, "y")]
    observed = []
    store.save(spec, notes(*INITIAL_ROWS))
    catalog.publish(store, namespace)
    store.save(spec, notes(*new_rows))

    def run_and_capture_rows(statement: str, original_sql=spark.sql):
        result = original_sql(statement)
        observed.append(rows(spark.table(f"{namespace}.notes")))
        return result

    with patch.object(spark, "sql", run_and_capture_rows):
        catalog.publish(store, namespace)
    assert (
        all(version in (INITIAL_ROWS, new_rows) for version in observed)
        and observed[-1] == new_rows
    )
    assert catalog.list_table_names(spark, namespace) == ["notes"]


def test_existing_reader_is_isolated_from_overwrite_with_new_schema(store, notes):
    original_df = store.save(NOTES, notes(*INITIAL_ROWS))
    rebuilt_df = store.save(NOTES.name, original_df.select("text").distinct())
    assert rows(rebuilt_df) == [("a",), ("b",), ("c",)]
    assert rows(original_df) == INITIAL_ROWS
