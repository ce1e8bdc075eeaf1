"""Parse raw POS lines into records that match a declared table schema.

A line contains its table's columns in order, delimited by ``|``, with no quoting or padding. Empty
fields are read as null. Older layouts omit trailing columns that have a default. Parsing never
raises an error, regardless of the input text.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    array_size,
    coalesce,
    col,
    concat,
    exists,
    get,
    isnull,
    lit,
    posexplode,
    split,
    struct,
    when,
    zip_with,
)

from starmart.functions.parsing import try_parse
from starmart.model.operational import CUSTOMERS, ORDER_ITEMS, STORE_ORDERS
from starmart.model.spec import Field, TableSpec, build_schema
from starmart.operators.frames import any_of, with_columns_evaluated_once

LAKE_TABLES = build_schema([CUSTOMERS, STORE_ORDERS, ORDER_ITEMS])


def belongs_to_table(spec: TableSpec) -> Column:
    return col("table_name") == spec.name


def required_fields(spec: TableSpec) -> list[Field]:
    """Return the fields that must be non-empty. Excludes the customer id, as new ones lack it."""
    generated_columns = spec.key if spec is CUSTOMERS else ()
    return [
        field
        for field in spec.fields
        if field.required and field.name not in generated_columns
    ]


def split_fields(
    lines_df: DataFrame, specs: Collection[TableSpec] = tuple(LAKE_TABLES.values())
) -> DataFrame:
    """Add the ``fields`` array and a ``well_formed`` flag (known table and valid field count)."""
    has_valid_field_count = _dispatch_by_table(
        specs, lambda spec: array_size("fields").isin(*_valid_field_counts(spec))
    )
    split_df = lines_df.withColumn("fields", split("line_text", r"\|"))
    return split_df.withColumn(
        "well_formed", coalesce(has_valid_field_count, lit(False))
    )


def get_raw_field(spec: TableSpec, column_name: str) -> Column:
    """Return a column's raw text from ``fields``, or null if the layout omits it."""
    return get("fields", spec.columns.index(column_name))


def explode_fields(lines_df: DataFrame) -> DataFrame:
    """Explode well-formed lines into fields: ``table_name``, zero-based ``position`` and ``text``.

    Lines are padded with nulls so that columns omitted by a layout also get a row.
    """
    max_omitted = max(
        len(_valid_field_counts(spec)) - 1 for spec in LAKE_TABLES.values()
    )
    padded = concat("fields", array_repeat(lit(None).cast("string"), max_omitted))
    return split_fields(lines_df).select(
        "table_name",
        posexplode(when(col("well_formed"), padded)).alias("position", "text"),
    )


def parse_lines(
    lines_df: DataFrame, specs: Collection[TableSpec] = tuple(LAKE_TABLES.values())
) -> DataFrame:
    """Parse and validate lines for multiple tables in a single pass, parsing each field once.

    Adds these columns to the output of :func:`split_fields`:

    * one struct per table, named after it, with the typed values if the line is well-formed for
      that table. Empty or invalid fields are null, and omitted fields take their default;
    * ``unfit_fields``: the number of non-empty values that failed to parse;
    * ``key``: the record's key as a numeric array, if every key column was parsed;
    * ``fault``: the reason the line is rejected, or null if it is valid.
    """

    def build_null_flags(spec: TableSpec) -> Column:
        return array(*[isnull(f"{spec.name}.{name}") for name in spec.columns])

    def build_key(spec: TableSpec) -> Column:
        key_columns = [f"{spec.name}.{name}" for name in spec.key]
        return when(~any_of(map(isnull, key_columns)), array(*key_columns))

    def get_required_positions(spec: TableSpec) -> Column:
        return lit(list(map(spec.fields.index, required_fields(spec))))

    null_flags = _dispatch_by_table(specs, build_null_flags)
    required_positions = _dispatch_by_table(specs, get_required_positions)
    parse_failures = zip_with(
        "fields", null_flags, lambda text, is_null: (text != "") & is_null
    )
    failure_count = when(
        col("well_formed"), array_size(F.filter(parse_failures, lambda failed: failed))
    )
    has_missing_value = exists(
        required_positions, lambda position: get("fields", position) == ""
    )
    rejection_reason = (
        when(~col("table_name").isin(*LAKE_TABLES), "unknown_table")
        .when(~col("well_formed"), "malformed")
        .when(col("unfit_fields") > 0, "unfit_value")
        .when(has_missing_value, "missing_value")
    )
    record_structs = {spec.name: _build_record_struct(spec) for spec in specs}
    return (
        with_columns_evaluated_once(split_fields(lines_df, specs), record_structs)
        .withColumn("unfit_fields", failure_count)
        .withColumns(
            {"key": _dispatch_by_table(specs, build_key), "fault": rejection_reason}
        )
    )


def parse_table_records(lines_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse one table's lines into typed columns, with the validation result for each line.

    ``defaulted`` indicates whether the line's layout omits a column.
    """
    uses_defaults = when(col("well_formed"), array_size("fields") < len(spec.fields))
    return parse_lines(lines_df.filter(belongs_to_table(spec)), [spec]).select(
        "line_id",
        "landed_on",
        "well_formed",
        f"{spec.name}.*",
        "unfit_fields",
        uses_defaults.alias("defaulted"),
        "fault",
    )


def _build_record_struct(spec: TableSpec) -> Column:
    def parse_field(field: Field) -> Column:
        text = get_raw_field(spec, field.name)
        parsed = try_parse(text, field.type, field.width)
        if field.default is None:
            return parsed
        return when(isnull(text), lit(field.default).cast(field.type)).otherwise(parsed)

    record = struct(*[parse_field(field).alias(field.name) for field in spec.fields])
    return when(belongs_to_table(spec) & col("well_formed"), record)


def _valid_field_counts(spec: TableSpec) -> range:
    min_count = max(
        n for n, field in enumerate(spec.fields, start=1) if field.default is None
    )
    return range(min_count, len(spec.fields) + 1)


def _dispatch_by_table(
    specs: Collection[TableSpec], build_expr: Callable[[TableSpec], Column]
) -> Column:
    return coalesce(*[when(belongs_to_table(spec), build_expr(spec)) for spec in specs])
