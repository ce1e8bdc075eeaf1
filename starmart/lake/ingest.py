"""Load raw POS lines into typed tables, reconciling row counts against the input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    nullif,
    when,
)

from starmart.integrity.audit import reconcile_row_counts
from starmart.lake import records
from starmart.lake.records import LAKE_TABLES
from starmart.model.operational import CUSTOMERS
from starmart.operators.ordering import number_rows
from starmart.runtime import materialize
from starmart.storage.store import TableStore

QUARANTINE_TABLE = "lake_quarantine"
OUTCOMES_TABLE = "lake_outcomes"


def ingest(lines: DataFrame, target: TableStore) -> DataFrame:
    """Overwrite the three typed tables and the quarantine table, and return each line's outcome.

    All tables are published in one commit, and only if the loaded, superseded and quarantined row
    counts add up to the input row count.
    """
    validated_df = validate_lines(lines)
    outcome = col("outcome")
    typed_tables = {
        spec: validated_df.filter(
            records.belongs_to_table(spec) & (outcome == "loaded")
        ).select(f"{name}.*")
        for name, spec in LAKE_TABLES.items()
    }
    rejected_df = validated_df.filter(isnotnull("fault")).select(
        "line_id", "table_name", "file_name", "line_text", col("fault").alias("reason")
    )
    outcomes_df = validated_df.select("line_id", "table_name", outcome)
    versions = target.stage_all(
        {**typed_tables, QUARANTINE_TABLE: rejected_df, OUTCOMES_TABLE: outcomes_df}
    )

    *output_dfs, outcomes_df = map(target.scan, versions)
    reconcile_row_counts(
        "lines", lines, [*output_dfs, outcomes_df.filter(outcome == "superseded")]
    )
    target.commit(*versions)
    return outcomes_df


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Annotate each line with its typed record or validation error (``fault``) and ``outcome``.

    The outcome is the error if there is one, ``superseded`` if a later valid line has the same
    table and key, and ``loaded`` otherwise. Raw text is retained only for invalid lines.
    """
    text_if_invalid = when(isnotnull("fault"), col("line_text")).alias("line_text")
    parsed_df = materialize(
        records.parse_lines(lines_df).select(
            "line_id",
            "table_name",
            "file_name",
            text_if_invalid,
            "fault",
            "key",
            *LAKE_TABLES,
        )
    )
    # Join only against duplicate keys, which usually keeps this side of the join small.
    duplicate_keys_df = materialize(
        parsed_df.filter(isnull("fault") & isnotnull("key"))
        .groupBy("table_name", "key")
        .agg(F.max("line_id").alias("last_line_id"), count("*").alias("times_sent"))
        .filter(col("times_sent") > 1)
    )
    superseded = when(col("line_id") < col("last_line_id"), "superseded")
    return parsed_df.join(duplicate_keys_df, ["table_name", "key"], "left").select(
        *parsed_df.columns,
        coalesce("fault", superseded, lit("loaded")).alias("outcome"),
    )


def assign_new_customer_ids(lines_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Assign the next available ids to customer lines that have none, ordered by line_id.

    The ids are consecutive and deterministic. Returns line_id, customer_id and email.
    """
    needs_id = records.belongs_to_table(CUSTOMERS) & col("line_text").startswith("|")
    new_customers_df = (
        records.split_fields(lines_df.filter(needs_id), [CUSTOMERS])
        .filter("well_formed")
        .select(
            "line_id",
            nullif(records.get_raw_field(CUSTOMERS, "email"), lit("")).alias("email"),
        )
    )
    (max_id,) = customers_df.agg(F.max("customer_id")).first()
    numbered_df = number_rows(
        new_customers_df, ["line_id"], "customer_id", after=max_id or 0
    )
    return numbered_df.select("line_id", "customer_id", "email")
