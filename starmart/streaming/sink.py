"""A streaming sink that commits each micro-batch to a table store exactly once."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmart.model.spec import TableSpec
from starmart.runtime import temporary_copy
from starmart.storage.store import TableStore, TableVersion

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_STREAM_START_LOCK = threading.Lock()


def trigger(interval: str | None) -> dict[str, str | bool]:
    """Return trigger options. With an ``interval`` such as ``"1 minute"``, the stream keeps running.

    Without one, it processes the available data and stops. The next run resumes from the checkpoint.
    """
    return {"processingTime": interval} if interval else {"availableNow": True}


@dataclass(frozen=True)
class StoreSink:
    """A sink that writes streams to a table store at a given ``interval`` (see :func:`trigger`).

    Each stream compacts its tables every ``compact_every`` batches.
    """

    store: TableStore
    interval: str | None = None
    compact_every: int = 500

    def start(
        self,
        name: str,
        stream: DataFrame,
        stage_batch: Callable[[DataFrame], Sequence[TableVersion]],
    ) -> StreamingQuery:
        """Start a stream that commits the table versions returned by ``stage_batch`` for each batch.

        The batch ID is committed atomically with those versions, so replays after a failure are
        idempotent. The checkpoint is kept inside the store, so they share the same lifetime.
        """
        progress_key = f"stream/{name}"

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id <= self.store.mark(progress_key, -1):
                # A replayed batch must still run, or its rows would be missing from the state store.
                batch_df.write.format("noop").mode("append").save()
                return
            versions = stage_batch(batch_df)
            self.store.commit(*versions, marks={progress_key: batch_id})
            if (batch_id + 1) % self.compact_every == 0:
                for version in versions:
                    self.store.compact(version.name)

        with _use_rocksdb_state_store(stream.sparkSession):
            return (
                stream.writeStream.outputMode("update")
                .option("checkpointLocation", self.store.root / f"_streams/{name}")
                .trigger(**trigger(self.interval))
                .foreachBatch(commit_batch)
                .start()
            )

    def upsert(self, spec: TableSpec, updates: DataFrame) -> StreamingQuery:
        """Start a stream that upserts rows by the table's key."""
        return self.start(
            spec.name,
            updates,
            lambda batch_df: [self.store.stage_patch(spec, batch_df, spec.key)],
        )

    def derive(
        self,
        name: str,
        updates: DataFrame,
        stage_batch: Callable[[DataFrame], TableVersion],
    ) -> StreamingQuery:
        """Start a stream whose ``stage_batch`` joins each batch to other tables or reads it repeatedly.

        Each batch is materialized first. This runs the stateful step only once and moves the joins
        out of the streaming session, where adaptive query execution and skew handling are disabled.
        """

        def materialize_and_stage(batch_df: DataFrame) -> list[TableVersion]:
            with temporary_copy(batch_df, self.store.spark) as materialized_df:
                return [stage_batch(materialized_df)]

        return self.start(name, updates, materialize_and_stage)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any RocksDB state store settings that are not already configured.

    A stream copies the session config when it starts, so the config can be restored right after.
    """
    with _STREAM_START_LOCK:
        missing_keys = [
            key for key in _ROCKSDB_STATE_CONF if spark.conf.get(key, None) is None
        ]
        for key in missing_keys:
            spark.conf.set(key, _ROCKSDB_STATE_CONF[key])
        try:
            yield
        finally:
            for key in missing_keys:
                spark.conf.unset(key)
