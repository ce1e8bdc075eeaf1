"""Shared test helpers, including comparison of Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.model.operational import SOURCE_TABLES
from starmart.model.spec import TableSpec

SPARK_TYPE_NAMES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def get_extract_dir(scale: str) -> str:
    """Return the directory of the sample extract for the given scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each source table."""
    connection = duckdb.connect()
    for name in SOURCE_TABLES:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection


def sort_rows(records: Sequence[Sequence]) -> list[tuple]:
    def sort_key(row: Sequence) -> list:
        return [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]

    return sorted(map(tuple, records), key=sort_key)


def rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as sorted tuples, nulls first."""
    return sort_rows(df.collect())


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the SQL result.

    Row order is ignored, and doubles are compared with a small tolerance.
    """
    connection = database(data_dir)
    connection.sql(statement).create("expected")
    expected = connection.table("expected")
    types = [
        SPARK_TYPE_NAMES.get(str(dtype).lower(), str(dtype).lower())
        for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, types))

    connection.register("actual", df.toArrow())
    extra_rows = sort_rows(
        connection.sql("FROM actual EXCEPT ALL FROM expected").fetchall()
    )
    missing_rows = sort_rows(
        connection.sql("FROM expected EXCEPT ALL FROM actual").fetchall()
    )
    assert len(extra_rows) == len(
        missing_rows
    ), f"surplus {extra_rows[:3]}, lacking {missing_rows[:3]}"
    for actual_row, expected_row in zip(extra_rows, missing_rows):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _is_close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-12, abs_tol=1e-12)
    return one == other


def make_arrow_table(schema: StructType, records: Sequence[Sequence]) -> pa.Table:
    """Build an Arrow table from rows. Dates, timestamps and decimals may be given as strings."""
    arrow_schema = to_arrow_schema(schema)
    columns = [
        pa.array([row[n] for row in records]).cast(f.type)
        for n, f in enumerate(arrow_schema)
    ]
    return pa.table(columns, schema=arrow_schema)


def make_dataframe(
    spark: SparkSession, spec_or_ddl: TableSpec | str, records: Sequence[Sequence]
) -> DataFrame:
    schema = (
        StructType.fromDDL(spec_or_ddl)
        if isinstance(spec_or_ddl, str)
        else spec_or_ddl.schema
    )
    return spark.createDataFrame(make_arrow_table(schema, records), schema)


def write_extract(output_dir: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Write every source table as Parquet. Tables missing from ``tables`` are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, spec in SOURCE_TABLES.items():
        pq.write_table(
            make_arrow_table(spec.schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def physical_plan(df: DataFrame) -> str:
    """Return the output of ``explain("formatted")`` as a string."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def collect_task_input_counts(
    spark: SparkSession, action: Callable[[], object]
) -> list[list[tuple[int, int]]]:
    """Run ``action`` and return each task's input and shuffle read row counts, grouped by stage."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    first_job = context.dagScheduler().numTotalJobs()
    action()
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        tracker.getJobInfo, range(first_job, context.dagScheduler().numTotalJobs())
    )
    as_list = spark.sparkContext._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    stages = []
    for stage in {stage for job in jobs if job for stage in job.stageIds}:
        tasks = as_list(context.statusStore().taskList(stage, 0, 10_000))
        task_metrics = [
            metrics.get()
            for task in tasks
            if (metrics := task.taskMetrics()).isDefined()
        ]
        read_metrics = [
            (m.inputMetrics(), m.shuffleReadMetrics()) for m in task_metrics
        ]
        stages.append(
            [
                (files.recordsRead(), shuffles.recordsRead())
                for files, shuffles in read_metrics
            ]
        )
    return stages


class InjectedFailure(Exception):
    """Raised by tests to simulate a job failure."""


def inject_failure(
    target: object,
    method: str,
    when: Callable[..., bool] | None = None,
    after: bool = False,
) -> AbstractContextManager:
    """Patch a method to raise :class:`InjectedFailure`, before or ``after`` the original runs."""
    original = getattr(target, method)

    def wrapper(*args, **kwargs):
        if when and not when(*args, **kwargs):
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise InjectedFailure

    return patch.object(target, method, wrapper)


def run_checks_concurrently(
    request: pytest.FixtureRequest, spark: SparkSession, check: Callable[..., None]
) -> Iterator[Callable[..., None]]:
    """Run ``check`` concurrently for all selected tests that use the calling fixture.

    Jobs on small tables mostly wait, so this is several times faster than running sequentially.
    Yields a function that takes a test's parameters, waits for its check and re-raises any error.
    """
    selected_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    futures = {
        frozenset(item.callspec.params.items()): pool.submit(
            inheritable_thread_target(spark)(check), **item.callspec.params
        )
        for item in selected_tests
        if item.module is request.module
    }
    yield lambda **params: futures[frozenset(params.items())].result()
    pool.shutdown(cancel_futures=True)
