"""Test that streams match their SQL definitions across micro-batches, failures and restarts."""

from __future__ import annotations

import os
import shutil
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starmart.defaults import EXTRACT_DATE, FEED_END_DATE
from starmart.definitions import load_definition
from starmart.model.operational import SOURCE_TABLES
from starmart.sources.files import FileSource
from starmart.streaming import lake, orders
from starmart.streaming.jobs import start_stream
from starmart.streaming.sink import StoreSink
from starmart.warehouse.star_view import StarSettings, StarView
from tests import samples
from tests.support import make_arrow_table, assert_matches_sql, inject_failure, rows

NUM_FEED_PARTS = 3

# SQL definition name -> (source feed, target table). Each stream is named after its target table.
STREAMS = {
    "stream_current_orders": ("order_changes", "order_states"),
    "stream_order_activity": ("order_changes", "order_activity"),
    "stream_time_to_ship": ("order_changes", "time_to_ship"),
    "stream_snapshot_refresh": ("order_changes", "fact_order_snapshot"),
    "stream_fact_shipment": ("order_changes", "fact_shipment"),
    "stream_stock_alerts": ("stock_counts", "stock_alerts"),
}


def write_feed_part(landing_dir: Path, feed: str, part: int) -> None:
    """Write part of the shuffled feed as one file, with an mtime 30 days before the last part's."""
    table = make_arrow_table(
        SOURCE_TABLES[feed].schema, samples.awkward(seed=1)[feed][part::NUM_FEED_PARTS]
    )
    file = landing_dir / f"{feed}.parquet" / f"{part}.parquet"
    file.parent.mkdir(exist_ok=True)
    pq.write_table(table, file)
    mtime = (datetime.now() - timedelta(days=30 * part)).timestamp()
    os.utime(file, (mtime, mtime))


@pytest.mark.parametrize("name", STREAMS)
def test_stream_recovers_from_failures_before_and_after_commit(
    awkward, store, tmp_path, name
):
    feed, table = STREAMS[name]
    source = FileSource(awkward.spark, str(tmp_path), files_per_batch=1)
    for static_table in ("store_orders", "order_items"):
        shutil.copy(f"{awkward.folder}/{static_table}.parquet", tmp_path)
    if table == "fact_order_snapshot":
        store.commit(StarView(awkward, StarSettings(EXTRACT_DATE)).stage(table, store))

    def run_stream() -> None:
        start_stream(table, source, StoreSink(store), FEED_END_DATE).awaitTermination()

    write_feed_part(tmp_path, feed, 0)
    with inject_failure(store, "commit", after=True), pytest.raises(
        StreamingQueryException
    ):
        run_stream()
    write_feed_part(tmp_path, feed, 1)
    with inject_failure(store, "commit"), pytest.raises(StreamingQueryException):
        run_stream()
    write_feed_part(tmp_path, feed, 2)
    run_stream()
    assert_matches_sql(store.read(table), load_definition(name), awkward.folder)


def test_running_stream_compacts_table_and_preserves_session_config(
    awkward, store, tmp_path
):
    spark = awkward.spark
    original_conf = spark.conf.getAll
    for part in range(NUM_FEED_PARTS):
        write_feed_part(tmp_path, "order_changes", part)
    changes = FileSource(spark, str(tmp_path), files_per_batch=2).stream(
        "order_changes"
    )
    query = orders.start_order_states_stream(
        changes, StoreSink(store, "1 second", compact_every=2)
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()

    assert store.version("order_states").is_compact
    assert spark.conf.getAll == original_conf
    expected_sql = load_definition("stream_current_orders")
    assert_matches_sql(store.read("order_states"), expected_sql, awkward.folder)


def test_order_activity_deduplicates_changes_using_bitmap(spark, store, tmp_path):
    change_ids = [*range(-128, 128), -(2**63), 2**63 - 1]
    (feed_dir := tmp_path / "order_changes.parquet").mkdir()
    for part, delivered_ids in enumerate([change_ids[::3], change_ids]):
        changes = [
            samples.make_order_change(change_id, 100) for change_id in delivered_ids
        ]
        table = make_arrow_table(SOURCE_TABLES["order_changes"].schema, changes)
        pq.write_table(table, feed_dir / f"{part}.parquet")
        source = FileSource(spark, str(tmp_path))
        start_stream("order_activity", source, StoreSink(store)).awaitTermination()

    assert store.read("order_activity").first().change_count == len(change_ids)
    assert store.read("counted_changes").count() == 4 + 6


def test_lake_lines_are_routed_exactly_once_on_batch_replay(awkward, store, tmp_path):
    spark = awkward.spark
    intake_dir = str(tmp_path / "intake")
    source = FileSource(spark, str(tmp_path), files_per_batch=1)
    write_feed_part(tmp_path, "lake_lines", 0)
    lake.start_line_ingestion(
        source.stream("lake_lines"), intake_dir
    ).awaitTermination()
    lake.start_intake_ledger_stream(intake_dir, StoreSink(store)).awaitTermination()

    # Delete the checkpoint commit log to simulate a crash right after the batch wrote its files.
    for commit_file in Path(intake_dir, "checkpoint", "commits").iterdir():
        commit_file.unlink()
    write_feed_part(tmp_path, "lake_lines", 1)
    write_feed_part(tmp_path, "lake_lines", 2)
    lake.start_line_ingestion(
        source.stream("lake_lines"), intake_dir
    ).awaitTermination()
    lake.start_intake_ledger_stream(intake_dir, StoreSink(store)).awaitTermination()

    assert rows(lake.read_ingested_lines(spark, intake_dir).drop("route")) == rows(
        awkward.read("lake_lines")
    )
    assert {
        partition_dir.name
        for partition_dir in Path(intake_dir, "lines").glob("route=*")
    } == {
        f"route={route}"
        for route in ("customers", "store_orders", "order_items", "quarantine")
    }
    ledger = store.read(lake.INTAKE_LEDGER.name)
    assert_matches_sql(ledger, load_definition("stream_lake_intake"), awkward.folder)
