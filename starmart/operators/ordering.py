"""Order-dependent calculations for groups of any size.

A window sorts each group in one task, which fails once a group holds a large share of a table. The
operators here first range-partition the rows into *slices*, contiguous ranges of the sort order of
about equal size. Windows then run within a slice, and only a row or two per slice is needed to
merge a group's results across slices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    date_sub,
    explode,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    unix_date,
    when,
)

from starmart.runtime import materialize, shuffle_partitions

SortOrder = Sequence[Column | str]


def _range_partition(
    df: DataFrame, group: Sequence[str], order_by: SortOrder
) -> DataFrame:
    return df.repartitionByRange(*group, *order_by).withColumn(
        "_slice", spark_partition_id()
    )


def running_totals(
    df: DataFrame,
    group: Sequence[str],
    order_by: SortOrder,
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each entry of ``totals``.

    ``order_by`` must be unique within a group. An empty ``group`` means the whole table.
    """
    group_key = struct(*group) if group else lit(True)
    sliced_df = materialize(
        _range_partition(df, group, order_by).withColumn("_group", group_key)
    )

    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        sliced_df.groupBy("_group", "_slice")
        .agg(*[F.sum(value).alias(name) for name, value in totals.items()])
        .select(
            "_group",
            "_slice",
            count("*").over(preceding_window).alias("_earlier"),
            *[
                F.sum(name).over(preceding_window).alias(f"_carried_{name}")
                for name in totals
            ],
        )
        .filter(col("_earlier") > 0)
    )

    running_window = (
        Window.partitionBy("_group", "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums = [
        (
            F.sum(value).over(running_window) + coalesce(f"_carried_{name}", lit(0))
        ).alias(name)
        for name, value in totals.items()
    ]
    # Hash partitioning would give some tasks several slices and others none.
    repartitioned_df = sliced_df.repartitionById(shuffle_partitions(df), "_slice")
    # Safe to broadcast: each slice boundary splits at most one group, so there are fewer offset
    # rows than shuffle partitions.
    return repartitioned_df.join(
        broadcast(offsets_df), ["_group", "_slice"], "left"
    ).select(*df.columns, *running_sums)


def number_rows(
    df: DataFrame, order_by: SortOrder, output_col: str, after: int = 0
) -> DataFrame:
    """Add sequential row numbers starting at ``after`` + 1, without a single-partition sort."""
    numbered_df = running_totals(df, [], order_by, {output_col: lit(1)})
    return numbered_df.withColumn(output_col, col(output_col) + after)


def collapse_runs(
    df: DataFrame,
    group: Sequence[str],
    order_by: SortOrder,
    state: Column,
    keep: Sequence[str],
) -> DataFrame:
    """Collapse each group's consecutive rows of equal ``state`` into one row per run.

    Returns the group columns and ``state``; ``length``, the number of rows; ``first``, a struct of
    the ``keep`` columns of the run's first row; and ``next``, the same struct for the row after the
    run, null at the group's end. State comparison is null-safe. ``order_by`` must be unique within
    a group.
    """
    return _merge_boundary_runs(
        _collapse_partition_runs(df, group, order_by, state, keep), group
    )


def _collapse_partition_runs(
    df: DataFrame,
    group: Sequence[str],
    order_by: SortOrder,
    state: Column,
    keep: Sequence[str],
) -> DataFrame:
    slice_window = Window.partitionBy(*group, "_slice").orderBy(*order_by)
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    position = col("_position")
    return (
        _range_partition(df, group, order_by)
        .withColumns({"state": state, "first": struct(*keep)})
        .withColumns(
            {
                "_position": row_number().over(slice_window),
                "_rows": count("*").over(full_window),
                "_previous_state": lag("state").over(slice_window),
            }
        )
        .filter((position == 1) | ~col("state").eqNullSafe(col("_previous_state")))
        .select(
            *group,
            "_slice",
            "_position",
            "state",
            "first",
            lead("first").over(slice_window).alias("next"),
            (
                coalesce(lead(position).over(slice_window), col("_rows") + 1) - position
            ).alias("length"),
        )
    )


def _merge_boundary_runs(runs_df: DataFrame, group: Sequence[str]) -> DataFrame:
    """Merge runs that span a slice boundary.

    Only the first and last run of a slice can span one, so only those share a group-wide window
    partition (null ``_lane``). All others stay partitioned by slice and pass through unchanged.
    """
    is_interior = (col("_position") > 1) & col("next").isNotNull()
    merge_window = Window.partitionBy(*group, "_lane")
    ordered_window = merge_window.orderBy("_slice", "_position")
    follows_boundary = lag(col("next").isNull(), default=False).over(ordered_window)
    continues_run = follows_boundary & col("state").eqNullSafe(
        lag("state").over(ordered_window)
    )
    return (
        runs_df.withColumn("_lane", when(is_interior, col("_slice")))
        .withColumn("_starts", ~continues_run)
        .withColumn("_run", count_if("_starts").over(ordered_window))
        .groupBy(*group, "_lane", "_run")
        .agg(
            any_value("state").alias("state"),
            F.sum("length").alias("length"),
            F.max(when(col("_starts"), col("first"))).alias("first"),
            F.max("next").alias("next"),
        )
        .select(
            *group,
            "state",
            "length",
            "first",
            coalesce("next", lead("first").over(merge_window.orderBy("_run"))).alias(
                "next"
            ),
        )
    )


def with_end_date(
    df: DataFrame, group: Sequence[str], date_col: str, end_date: Column
) -> DataFrame:
    """Add ``until``: the day before the group's next row, or ``end_date`` for its last row.

    A group must have at most one row per day and none after ``end_date``, so the date range bounds
    its window size.
    """
    next_date = lead(date_col).over(Window.partitionBy(*group).orderBy(date_col))
    return df.withColumn("until", coalesce(date_sub(next_date, 1), end_date))


def forward_fill(
    df: DataFrame, group: Sequence[str], date_col: str, end_date: Column
) -> DataFrame:
    """Repeat each row for every day of its validity period; see :func:`with_end_date`."""
    return explode_days(with_end_date(df, group, date_col, end_date), date_col)


def explode_days(df: DataFrame, date_col: str) -> DataFrame:
    """Explode each row into one row per day from ``date_col`` to ``until``, inclusive."""
    return (
        df.withColumn(
            date_col, explode(sequence(unix_date(date_col), unix_date("until")))
        )
        .withColumn(date_col, date_from_unix_date(date_col))
        .drop("until")
    )
