"""Spark session setup, shared scratch storage and concurrent action execution."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession

from starmart.errors import StarmartError
from starmart.storage.folder import ProcessScratchDir

T = TypeVar("T")

STARTUP_SETTINGS = {
    # Beyond 2,000 shuffle partitions Spark reports only mean block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

SQL_DEFAULTS = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when every partition of one side fits this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    # Avoid launching a Spark job just to list a few years of monthly partitions.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session tuned for skewed joins, preserving SQL configs set by the cluster."""
    options = {**STARTUP_SETTINGS, **(settings or {})}
    spark = SparkSession.builder.appName("starmart").config(map=options).getOrCreate()
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise StarmartError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return (
        ProcessScratchDir(spark, get_checkpoint_dir(spark)) / f"{prefix}-{uuid4().hex}"
    )


def cleanup_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch output, invalidating any DataFrames that read from it."""
    ProcessScratchDir(spark, get_checkpoint_dir(spark)).remove()


def create_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that skips the _SUCCESS marker, for output read only after the write ends."""
    return rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared scratch storage and read them back.

    This truncates the lineage in a way that survives executor loss, freezes any values that depend
    on partitioning, and gives the planner accurate size statistics for downstream joins.
    """
    return _write_and_read_back(
        rows, new_scratch_dir(rows.sparkSession, "step"), rows.sparkSession
    )


def materialize_and_measure(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` and compute one aggregate over them in the same job."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, metric.alias("measure")))
    return materialized_df, observation.get["measure"]


@contextmanager
def temporary_copy(rows: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Materialize ``rows`` for another session to read, and delete the copy on exit."""
    scratch_dir = ProcessScratchDir(spark, get_checkpoint_dir(spark))
    name = f"copy-{uuid4().hex}"
    try:
        yield _write_and_read_back(rows, scratch_dir / name, spark)
    finally:
        scratch_dir.remove(name)


def _write_and_read_back(rows: DataFrame, path: str, spark: SparkSession) -> DataFrame:
    create_writer(rows).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
