"""Traversal of parent-child hierarchies of any depth, including cycles.

Both operators take one row per ``node`` with its ``parent``, which may be null, unknown or part of
a cycle. They use pointer jumping: each pass takes several hops, each as long as all earlier passes
combined, so a chain of a thousand edges needs four passes. Completed paths are not extended by
later passes, and every pass is materialized to the shared directory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)

from starmart.operators.joins import HotKeys, salted_join
from starmart.runtime import materialize, materialize_and_measure

HOPS_PER_PASS = 5

# Values of the ``ending`` column: how a node's ancestor path terminates.
ROOT = "top"
MISSING_PARENT = "missing"
IN_CYCLE = "in_loop"
BELOW_CYCLE = "under_loop"


def transitive_closure(
    edges_df: DataFrame, ancestor_filter: Column | None = None
) -> DataFrame:
    """Return every ``ancestor`` of every ``node``, with ``depth`` as the shortest distance (>= 1).

    Unknown parents are excluded, and no node is its own ancestor, even in a cycle. If
    ``ancestor_filter`` is given, only matching rows count as ancestors and the other paths are
    never built: each pass then carries just one extra row per node.
    """
    is_not_self = col("node") != col("ancestor")
    parents_df = edges_df.select(
        "node", col("parent").alias("ancestor"), lit(1).alias("depth")
    )
    nodes_df = edges_df.select(
        "node", lit(True) if ancestor_filter is None else ancestor_filter
    )
    hot_keys = HotKeys(parents_df, ["ancestor"])
    paths_df = materialize(
        hot_keys.join(
            parents_df.filter(is_not_self),
            nodes_df.toDF("ancestor", "wanted"),
            "inner",
            by=["node"],
        )
    )
    frontier_depth = max_depth = 1
    while max_depth == frontier_depth:
        frontier_df = paths_df.filter(col("depth") == frontier_depth).select(
            "node", "ancestor"
        )
        hot_keys = (
            hot_keys if frontier_depth == 1 else HotKeys(frontier_df, ["ancestor"])
        )
        # Prepend each hop rather than appending it, so the join keys never converge on a root.
        extended_df = paths_df
        for _ in range(HOPS_PER_PASS):
            suffixes_df = extended_df.withColumnsRenamed(
                {"ancestor": "end", "node": "ancestor"}
            )
            extended_df = (
                hot_keys.join(frontier_df, suffixes_df, "inner", by=["node"])
                .selectExpr(
                    "node",
                    "`end` AS ancestor",
                    f"depth + {frontier_depth} AS depth",
                    "wanted",
                )
                .unionByName(paths_df.filter("wanted"))
            )
        shortest_paths_df = (
            extended_df.filter(is_not_self)
            .groupBy("node", "ancestor", "wanted")
            .agg(F.min("depth").alias("depth"))
        )
        max_matching_depth = F.max(when(col("wanted"), col("depth")))
        paths_df, max_depth = materialize_and_measure(
            shortest_paths_df, max_matching_depth
        )
        frontier_depth *= HOPS_PER_PASS + 1
    return paths_df.filter("wanted").select("node", "ancestor", "depth")


def resolve_roots(edges_df: DataFrame) -> DataFrame:
    """Follow each node's ancestor path to its end, keeping one row per node throughout.

    Returns ``node``, ``ending``, ``end`` and ``steps``. ``end`` is the root node (``ROOT``), the
    unknown parent (``MISSING_PARENT``) or the lowest node of the cycle that the node is in or leads
    to (``IN_CYCLE``, ``BELOW_CYCLE``). ``steps`` is the distance to it, or null for cycles.
    """
    is_root = isnull("parent")
    is_unresolved = isnull("ending")
    parents_df = edges_df.select(
        "node", "parent", coalesce("parent", "node").alias("end")
    )
    nodes_df = edges_df.select(col("node").alias("end"), lit(True).alias("known"))
    initial_paths_df = salted_join(
        parents_df, nodes_df, ["end"], "left", by=["node"]
    ).select(
        "node",
        "end",
        when(is_root, 0).otherwise(1).cast("bigint").alias("steps"),
        col("node").alias("lowest"),
        when(is_root, ROOT).when(isnull("known"), MISSING_PARENT).alias("ending"),
    )
    paths_df, unresolved_count = materialize_and_measure(
        initial_paths_df, count_if(is_unresolved)
    )
    # If a pass resolves no path, only paths into cycles remain. Once the depth reaches the number
    # of unresolved nodes, each of those paths has traversed its entire cycle.
    depth, previous_count = 1, None
    while unresolved_count and (
        unresolved_count != previous_count or depth < unresolved_count
    ):
        previous_count = unresolved_count
        paths_df, unresolved_count = materialize_and_measure(
            _extend_paths(paths_df), count_if(is_unresolved)
        )
        depth *= HOPS_PER_PASS + 1

    resolved_df = paths_df.filter(~is_unresolved).drop("lowest")
    return resolved_df.unionByName(
        _label_cycles(paths_df.filter(is_unresolved)), allowMissingColumns=True
    )


def _extend_paths(paths_df: DataFrame) -> DataFrame:
    """Extend the unresolved paths. Each hop prepends a path to the one starting at its end node.

    All hops therefore use the same join keys, so hot keys only need to be detected once.
    """
    unresolved_df = paths_df.filter(isnull("ending"))
    resolved_df = paths_df.filter(isnotnull("ending"))
    hot_keys = HotKeys(unresolved_df, ["end"])
    extended_cols = [
        "ahead.end",
        (col("steps") + col("ahead.steps")).alias("steps"),
        least("lowest", "ahead.lowest").alias("lowest"),
        "ahead.ending",
    ]
    for _ in range(HOPS_PER_PASS):
        suffixes_df = paths_df.select(
            col("node").alias("end"), struct("*").alias("ahead")
        )
        extended_df = hot_keys.join(
            unresolved_df, suffixes_df, "inner", by=["node"]
        ).select("node", *extended_cols)
        paths_df = resolved_df.unionByName(extended_df)
    return paths_df


def _label_cycles(paths_df: DataFrame) -> DataFrame:
    """Label each node as in or below a cycle, and set ``end`` to the cycle's lowest node.

    At this point every path ends on a cycle. Each cycle member is the end of some path, and its own
    path covers the whole cycle.
    """
    cycle_nodes_df = paths_df.select(
        col("end").alias("node"), lit(IN_CYCLE).alias("ending")
    ).distinct()
    cycle_ids_df = paths_df.select(col("node").alias("end"), "lowest")
    return (
        salted_join(paths_df.select("node", "end"), cycle_ids_df, ["end"], by=["node"])
        .join(cycle_nodes_df, "node", "left")
        .select(
            "node",
            col("lowest").alias("end"),
            coalesce("ending", lit(BELOW_CYCLE)).alias("ending"),
        )
    )
