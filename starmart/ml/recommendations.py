"""Recommend products that are popular within each customer's cluster.

Clusters (the ``taste`` column) are found by label propagation between customers and products. Each
best seller seeds one cluster. In each iteration, a product is assigned to the cluster that is most
over-represented among its buyers, then a customer is assigned by a weighted vote of their products.
Every step is a join and an aggregation over the purchases, so no pairwise comparison of products
or customers is needed.

Weights are fixed-point integers, so their sums, and therefore the recommendations, are
deterministic regardless of task completion order.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    row_number,
    sequence,
    struct,
)

from starmart.functions.dates import days_between
from starmart.functions.numbers import integer_divide
from starmart.operators.frames import union_all
from starmart.operators.joins import salted_join
from starmart.operators.ordering import number_rows, running_totals
from starmart.runtime import materialize

# Added to a product's buyer count to down-weight rare products, whose cluster is mostly noise.
SHRINKAGE = 10

# A sale's weight halves every year, because products are superseded by newer model years.
HALF_LIFE_DAYS = 365

NO_CLUSTER = 0
_FIXED_POINT_SCALE = 1_000_000
_RANKS_PER_PAGE = 8


def recommend_products(
    lines: DataFrame,
    cut_off: date,
    top_k: int = 10,
    max_clusters: int = 32,
    num_iterations: int = 2,
) -> DataFrame:
    """Recommend to each customer products that others have purchased and they have not.

    Trains on order ``lines`` dated before ``cut_off``. Returns customer_id, offer_rank and
    product_id, with fewer than ``top_k`` rows per customer only if there are too few candidates.

    ``max_clusters`` is an upper bound. Similar clusters merge during propagation, so it only needs
    to exceed the true number. Each iteration propagates labels one purchase further.
    """
    age_days = days_between(F.max("order_date"), lit(cut_off))
    purchases = materialize(
        lines.filter(isnotnull("customer_id") & (col("order_date") < cut_off))
        .groupBy("customer_id", "product_id")
        .agg(
            ceil(F.pow(0.5, age_days / HALF_LIFE_DAYS) * _FIXED_POINT_SCALE).alias(
                "freshness"
            )
        )
    )
    customers = cluster_customers(purchases, max_clusters, num_iterations)

    # This depth yields top_k candidates even if the customer's purchases fill the top ranks.
    required_depth = col("owns") + top_k
    rank = col("rank")
    pages = sequence(
        lit(0).cast("bigint"), integer_divide(required_depth, _RANKS_PER_PAGE)
    )
    rankings = _rank_products(purchases, customers, required_depth).select(
        "taste", "product_id", rank, integer_divide(rank, _RANKS_PER_PAGE).alias("page")
    )
    rank_window = Window.partitionBy("customer_id").orderBy(rank)
    customer_pages = customers.withColumn("page", explode(pages))
    return (
        salted_join(customer_pages, rankings, ["taste", "page"], by=["customer_id"])
        .filter(rank <= required_depth)
        .join(purchases, ["customer_id", "product_id"], "left_anti")
        .select(
            "customer_id",
            row_number().over(rank_window).alias("offer_rank"),
            "product_id",
        )
        .filter(col("offer_rank") <= top_k)
    )


def cluster_customers(
    purchases: DataFrame, max_clusters: int, num_iterations: int
) -> DataFrame:
    """Return each customer's cluster (``taste``) and number of products purchased (``owns``)."""
    buyer_counts = (
        purchases.groupBy("product_id").count().orderBy(desc("count"), "product_id")
    )
    seed_products = lit([row.product_id for row in buyer_counts.take(max_clusters)])
    # If a customer bought several seed products, the least popular is the most informative.
    initial_cluster = F.max(
        array_position(seed_products.cast("array<bigint>"), col("product_id"))
    )
    customers = materialize(
        purchases.groupBy("customer_id").agg(
            initial_cluster.alias("taste"), count("*").alias("owns")
        )
    )
    for _ in range(num_iterations):
        products = _assign_product_clusters(
            purchases, customers.filter(col("taste") != NO_CLUSTER)
        )
        customers = materialize(_assign_customer_clusters(purchases, products))
    return customers


def _assign_product_clusters(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Assign each product the cluster with the most buyers above expectation, and a vote weight."""
    purchase_counts = _purchases_per_cluster(customers)
    total_purchases = sum(purchase_counts.values()) or 1
    cluster_ids = range(max(purchase_counts, default=NO_CLUSTER) + 1)
    shares = lit(
        [
            purchase_counts.get(cluster_id, 0) / total_purchases
            for cluster_id in cluster_ids
        ]
    )
    excess_buyers = col("count") - col("buyers") * shares[col("taste")]
    weight = floor(
        excess_buyers / (col("buyers") + SHRINKAGE) * _FIXED_POINT_SCALE
    ).alias("weight")
    return (
        _join_customer_clusters(purchases, customers)
        .groupBy("product_id", "taste")
        .count()
        .withColumn("buyers", F.sum("count").over(Window.partitionBy("product_id")))
        .groupBy("product_id")
        .agg(F.max(struct(weight, "taste")).alias("best"))
        .select("product_id", "best.*")
    )


def _join_customer_clusters(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    return salted_join(purchases, customers, ["customer_id"], by=["product_id"])


def _assign_customer_clusters(purchases: DataFrame, products: DataFrame) -> DataFrame:
    top_cluster = F.max(struct("votes", "taste")).taste
    return (
        salted_join(purchases, products, ["product_id"], "left", by=["customer_id"])
        .groupBy("customer_id", coalesce("taste", lit(NO_CLUSTER)).alias("taste"))
        .agg(F.sum("weight").alias("votes"), count("*").alias("owns"))
        .groupBy("customer_id")
        .agg(top_cluster.alias("taste"), F.sum("owns").alias("owns"))
    )


def _rank_products(
    purchases: DataFrame, customers: DataFrame, required_depth: Column
) -> DataFrame:
    """Rank products per cluster by recency-weighted sales, breaking ties by overall rank.

    Each ranking is truncated to the maximum ``required_depth`` of the cluster's customers. A
    product with no sales in the cluster can rank within that depth only if it does so overall.
    """
    weighted_sales = F.sum("freshness")
    depth = col("depth")
    # Safe to broadcast: one row per cluster.
    cluster_depths = broadcast(
        customers.groupBy("taste").agg(F.max(required_depth).alias("depth"))
    )
    depths_array = cluster_depths.agg(collect_list(struct("taste", "depth"))).scalar()
    product_sales = purchases.groupBy("product_id").agg(weighted_sales.alias("sales"))
    overall_ranks = number_rows(product_sales, [desc("sales"), "product_id"], "overall")
    eligible_clusters = F.filter(
        "tastes", lambda cluster: cluster["depth"] >= col("overall")
    )["taste"]
    fallback = overall_ranks.withColumn("tastes", depths_array).select(
        "product_id", "overall", explode(eligible_clusters).alias("taste")
    )
    cluster_sales = (
        _join_customer_clusters(purchases, customers)
        .groupBy("product_id", "taste")
        .agg(weighted_sales.alias("within"))
        .join(overall_ranks, "product_id")
    )
    scored = (
        union_all([cluster_sales, fallback])
        .groupBy("taste", "product_id", "overall")
        .agg(F.max("within").alias("within"))
    )
    ranked = running_totals(
        scored, ["taste"], [desc("within"), "overall"], {"rank": lit(1)}
    )
    return ranked.join(cluster_depths, "taste").filter(col("rank") <= depth)


def _purchases_per_cluster(customers: DataFrame) -> dict[int, int]:
    """Return purchase counts by cluster. Collects only one row per cluster to the driver."""
    return dict(customers.groupBy("taste").sum("owns").collect())
