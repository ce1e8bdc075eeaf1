"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of edges
never grows, and the number of iterations is logarithmic in the length of the longest path. Each
step is a min aggregation and a join, so adjacency lists are never collected, even for high-degree
nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least, lit

from starmart.operators.joins import prepare_for_skew_join
from starmart.runtime import materialize, materialize_and_measure


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each ``node`` of an edge list with its ``component``, the lowest node connected to it.

    The result omits isolated nodes and the lowest node of each component.
    """
    edges_df = materialize(
        df.filter(col(src_col) != col(dst_col))
        .select(
            greatest(src_col, dst_col).alias("high"),
            least(src_col, dst_col).alias("low"),
        )
        .distinct()
    )
    changed = True
    while changed:
        edges_df, changed = materialize_and_measure(
            _small_star(_large_star(edges_df)), count_if("moved")
        )
    return edges_df.select(col("high").alias("node"), col("low").alias("component"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's higher neighbours to the lowest node in its neighbourhood."""
    lowest_df = edges_df.groupBy(col("high").alias("node")).agg(
        F.min("low").alias("lowest")
    )
    return edges_df.join(
        prepare_for_skew_join(lowest_df), col("low") == col("node"), "left"
    ).select(
        "high",
        coalesce("lowest", "low").alias("low"),
        col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to its lowest neighbour."""
    lowest_df = edges_df.groupBy("high").agg(
        F.min("low").alias("lowest"), F.max("moved").alias("moved")
    )
    reconnected_df = (
        edges_df.select("high", "low")
        .join(prepare_for_skew_join(lowest_df), "high")
        .filter(col("low") != col("lowest"))
        .select(col("low").alias("high"), "lowest", lit(True).alias("moved"))
    )
    return lowest_df.unionByName(reconnected_df).withColumnRenamed("lowest", "low")
