"""Streaming ingestion and routing of raw point-of-sale lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when
from pyspark.sql.streaming import StreamingQuery

from starmart.lake.records import split_fields
from starmart.model.operational import LAKE_LINES
from starmart.model.spec import COUNT, DATE, TEXT, Field, TableSpec
from starmart.storage.statements import stage_increments
from starmart.storage.store import TableVersion
from starmart.streaming.sink import StoreSink, trigger

QUARANTINE = "quarantine"

INTAKE_LEDGER = TableSpec(
    "intake_ledger",
    (
        Field("file_name", TEXT, required=True),
        Field("accepted_lines", COUNT, required=True),
        Field("rejected_lines", COUNT, required=True),
        Field("last_landed_on", DATE, required=True),
    ),
    key=("file_name",),
)


def start_line_ingestion(
    lines: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Append well-formed lines to one partition per table and quarantine malformed lines.

    Only the structure is validated here, not the values. No shuffle is needed, and Spark's file
    sink logs each batch's files, so readers see every line exactly once.
    """
    route = when(col("well_formed"), col("table_name")).otherwise(QUARANTINE)
    return (
        split_fields(lines)
        .select(*LAKE_LINES.columns, route.alias("route"))
        .writeStream.format("parquet")
        .partitionBy("route")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger(interval))
        .start(f"{folder}/lines")
    )


def read_ingested_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines ingested so far. ``route`` holds the table name or ``quarantine``."""
    return spark.read.schema(LAKE_LINES.schema.add("route", "string")).parquet(
        f"{folder}/lines"
    )


def start_intake_ledger_stream(folder: str, sink: StoreSink) -> StreamingQuery:
    """Maintain accepted and rejected line counts and the latest landing date for each file.

    The stream follows the file sink log of :func:`start_line_ingestion` and counts only new rows,
    without reading their text. The counts therefore match the output, and no line is read twice.
    """
    is_rejected = col("route") == QUARANTINE

    def stage_batch(batch_df: DataFrame) -> list[TableVersion]:
        counts = batch_df.groupBy("file_name").agg(
            count_if(~is_rejected).alias("accepted_lines"),
            count_if(is_rejected).alias("rejected_lines"),
            F.max("landed_on").alias("last_landed_on"),
        )
        return [
            stage_increments(
                sink.store, INTAKE_LEDGER, counts, maxima=["last_landed_on"]
            )
        ]

    spark = sink.store.spark
    if INTAKE_LEDGER.name not in sink.store:
        sink.store.commit(*stage_batch(read_ingested_lines(spark, folder).limit(0)))
    reader = spark.readStream.schema(LAKE_LINES.schema.add("route", "string"))
    return sink.start(
        INTAKE_LEDGER.name, reader.parquet(f"{folder}/lines"), stage_batch
    )
