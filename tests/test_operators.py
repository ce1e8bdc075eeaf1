"""Tests comparing generic operators with brute-force results, on inputs that force partitioning."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations, groupby

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from starmart.operators import hierarchy
from starmart.operators.changes import latest_per_key
from starmart.operators.components import connected_components
from starmart.operators.cooccurrence import frequent_pairs
from starmart.operators.joins import join_headers, prepare_for_skew_join, salted_join
from starmart.operators.ordering import number_rows, running_totals, collapse_runs
from starmart.operators.pruning import compute_key_ranges, prune_by_key_ranges
from tests.support import (
    executed_plan,
    make_dataframe,
    sort_rows,
    physical_plan,
    rows,
    settings,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so small groups span partitions as large ones would."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def max_partition_fraction(df) -> float:
    row_counts = Counter(
        partition for (partition,) in df.select(spark_partition_id()).collect()
    )
    return max(row_counts.values()) / row_counts.total()


def make_edge_case_hierarchy() -> dict[int, int | None]:
    """Build a deep chain, a cycle with a tail, an orphan chain, a self-loop and random branches."""
    rng = random.Random(2)
    parents = {0: None} | {n: n - 1 for n in range(1, 230)}
    parents |= {n: n + 1 for n in range(300, 400)} | {400: 357}
    parents |= {n: n + 1 for n in range(500, 536)} | {600: 600, -1: 600}
    for node in range(700, 800):
        parents[node] = rng.choice(list(parents))
    return parents


def walk_ancestors(
    parents: dict[int, int | None], node: int
) -> tuple[list[int], int | None]:
    """Follow parent links and return the visited nodes and the node where traversal stopped."""
    path = []
    while node in parents and node not in path:
        path.append(node)
        node = parents[node]
    return path, node


def test_transitive_closure_lists_every_ancestor_once(spark):
    parents = make_edge_case_hierarchy()
    edges_df = make_dataframe(
        spark, "node bigint, parent bigint", list(parents.items())
    )
    assert rows(hierarchy.transitive_closure(edges_df)) == sorted(
        (node, ancestor, depth)
        for node in parents
        for depth, ancestor in enumerate(walk_ancestors(parents, node)[0])
        if depth
    )


def test_resolve_roots_distinguishes_roots_missing_parents_and_cycles(spark):
    parents = make_edge_case_hierarchy()

    def resolve(node: int) -> tuple:
        path, end = walk_ancestors(parents, node)
        if end is None:
            return node, hierarchy.ROOT, path[-1], len(path) - 1
        if end not in parents:
            return node, hierarchy.MISSING_PARENT, end, len(path)
        status = hierarchy.IN_CYCLE if end == node else hierarchy.BELOW_CYCLE
        return node, status, min(path[path.index(end) :]), None

    actual = hierarchy.resolve_roots(
        make_dataframe(spark, "node bigint, parent bigint", [*parents.items()])
    )
    assert rows(actual.select("node", "ending", "end", "steps")) == sorted(
        map(resolve, parents)
    )


def test_connected_components_handles_long_chains_and_hubs(spark):
    rng = random.Random(3)
    nodes = rng.sample(range(-500, 500), 600)
    chain = nodes[:200]
    hub = nodes[200:400]
    rest = nodes[400:]
    edges = [*zip(chain, chain[1:]), *[(max(hub), node) for node in hub]]
    edges += [(rng.choice(rest), rng.choice(rest)) for _ in range(120)] * 2

    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    actual = connected_components(
        make_dataframe(spark, "a bigint, b bigint", edges), "a", "b"
    )
    assert rows(actual) == sorted(
        (n, min(components[n])) for n in nodes if n != min(components[n])
    )


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_frequent_pairs_are_exact_for_multi_block_baskets(spark, min_baskets):
    rng = random.Random(4)
    baskets = [
        rng.choices(range(40), k=size)
        for size in [200, 60, 30, 30, 12] + [1, 3, 5] * 20
    ]
    support = Counter(item for basket in baskets for item in set(basket))
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(set(basket)), 2)
    )

    data = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    pairs = frequent_pairs(
        make_dataframe(spark, "basket bigint, item bigint", data), min_baskets, 4
    )
    columns = ["item_a", "item_b", "together", "baskets_a", "baskets_b", "baskets"]
    assert rows(pairs.select(*columns)) == sorted(
        (a, b, count, support[a], support[b], len(baskets))
        for (a, b), count in pair_counts.items()
        if count >= min_baskets
    )


def test_frequent_pairs_avoids_pair_explosion_on_two_large_baskets(spark):
    large_baskets = spark.range(400_000).selectExpr(
        "id % 2 AS basket", "id div 2 AS item"
    )
    small_baskets = spark.range(200_000).selectExpr(
        "2 + id div 2 AS basket", "id AS item"
    )
    pairs = frequent_pairs(large_baskets.union(small_baskets), min_baskets=3)
    assert rows(pairs.groupBy("together").count()) == [(3, 100_000)]


def make_skewed_rows() -> list[tuple]:
    """Build (group, position, value) rows that are heavily skewed towards one group."""
    rng = random.Random(5)
    values = [
        value
        for _ in range(40)
        for value in [rng.choice([0, 1, None])] * rng.randint(1, 9)
    ]
    values[100:300] = [1] * 200
    return [
        (rng.choice([1] * 9 + [0, 2, None]), n, value) for n, value in enumerate(values)
    ]


def test_running_totals_accumulate_across_partitions(spark, many_tasks):
    data = [
        (group, position, value or -1) for group, position, value in make_skewed_rows()
    ]
    group_totals, expected = defaultdict(int), []
    for group, position, value in data:
        group_totals[group] += value
        expected.append((group, position, value, group_totals[group]))

    df = make_dataframe(spark, "g int, position int, value int", data)
    totals = running_totals(df, ["g"], ["position"], {"total": col("value")})
    assert rows(totals) == sort_rows(expected)


def test_number_rows_avoids_single_partition(spark, many_tasks):
    numbered = number_rows(spark.range(1000), [desc("id")], "number", after=10)
    assert rows(numbered) == [(n, 1010 - n) for n in range(1000)]
    assert "SinglePartition" not in executed_plan(numbered)


def test_collapse_runs_merges_across_partitions(spark, many_tasks):
    expected = []
    for group, group_rows in groupby(
        sort_rows(make_skewed_rows()), key=lambda row: row[0]
    ):
        runs = [list(run) for _, run in groupby(group_rows, key=lambda row: row[2])]
        starts = [run[0][1] for run in runs] + [None]
        expected += [
            (group, starts[n], starts[n + 1], run[0][2], len(run))
            for n, run in enumerate(runs)
        ]

    df = make_dataframe(spark, "g int, position int, value int", make_skewed_rows())
    actual = collapse_runs(df, ["g"], ["position"], col("value"), keep=["position"])
    columns = ["g", "first.position", "next.position", "state", "length"]
    assert rows(actual.select(*columns)) == expected


def test_latest_per_key_preserves_nulls(spark):
    versions = [(1, 1, 9, "old"), (1, 2, 1, None), (1, 2, 1, None), (1, 2, 0, "tied")]
    df = make_dataframe(spark, "id int, day int, serial int, value string", versions)
    assert rows(latest_per_key(df, ["id"], ["day", "serial"])) == [(1, 2, 1, None)]


def test_join_headers_distributes_hot_key_across_partitions(spark, many_tasks):
    lines = [(1, line_number) for line_number in range(-500, 2500)]
    lines += [(key, 1) for key in range(2, 300)] + [
        (2, 2**63 - 1),
        (2, None),
        (400, 10**6),
    ]
    headers = [(key, f"header {key}") for key in range(1, 250)]
    with settings(spark, NO_BROADCAST_CONF):
        joined = join_headers(
            make_dataframe(spark, "key bigint, number bigint", lines),
            make_dataframe(spark, "key bigint, header string", headers),
            "key",
            "number",
            block_size=20,
        )
        assert rows(joined) == sort_rows(
            [(k, n, f"header {k}") for k, n in lines if k < 250]
        )
        assert max_partition_fraction(joined) < 0.25


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_join_headers_matches_plain_join(spark, how):
    lines = make_dataframe(
        spark, "key int, n int", [(k, n) for k in range(3) for n in (None, 1, -50, 99)]
    )
    headers = make_dataframe(spark, "key int, header string", [(1, "a"), (5, "b")])
    joined = join_headers(lines, headers, "key", "n", how, block_size=20)
    assert rows(joined) == rows(lines.join(headers, "key", how))


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_distributes_hot_and_null_keys_and_matches_plain_join(
    spark, many_tasks, how
):
    facts = spark.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key", "id"
    )
    lookup = spark.range(1500).selectExpr("id AS key", "-id AS value")
    with settings(spark, NO_BROADCAST_CONF):
        joined = salted_join(facts, lookup, ["key"], how, by=["id"])
        assert rows(joined) == rows(facts.join(lookup, "key", how))
        assert max_partition_fraction(joined) < 0.3


def test_batch_key_ranges_are_pushed_down_to_scan(spark, shop):
    batch = make_dataframe(spark, "order_id bigint", [(100,), (104,), (106,)])
    plan = physical_plan(
        prune_by_key_ranges(shop.read("order_items"), batch, "order_id", ranges=2)
    )
    assert "And(GreaterThanOrEqual(order_id,104),LessThanOrEqual(order_id,106))" in plan
    assert prune_by_key_ranges(
        shop.read("order_items"), batch.filter("false"), "order_id"
    ).isEmpty()


def test_key_ranges_cover_every_key_exactly_once(spark):
    keys = [-(2**63), 2**63 - 1, *random.Random(1).sample(range(-(2**61), 2**61), 500)]
    ranges = compute_key_ranges(
        make_dataframe(spark, "id bigint", [(key,) for key in [*keys, None]]), "id", 5
    )
    assert len(ranges) == 5
    assert all(sum(low <= key <= high for low, high in ranges) == 1 for key in keys)


def test_transitive_closure_supports_ancestor_filter(spark):
    edges = [(n, n - 1) for n in range(1, 40)] + [
        (0, 11),
        (50, 3),
        (51, 51),
        (52, None),
        (53, 52),
    ]
    df = make_dataframe(spark, "node int, parent int", edges)
    filtered = hierarchy.transitive_closure(df, col("node").isin(3, 30, 51))
    assert rows(filtered) == rows(
        hierarchy.transitive_closure(df).filter("ancestor IN (3, 30, 51)")
    )


def test_prepare_for_skew_join_enables_aqe_skew_handling_on_aggregate(spark):
    low_threshold_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    facts = spark.range(0, 20_000, numPartitions=8).selectExpr(
        "id", "if(id % 9 > 0, 0, id) AS key"
    )
    counts = facts.groupBy("key").count()
    with settings(spark, NO_BROADCAST_CONF | low_threshold_conf):
        assert "skew=true" not in executed_plan(facts.join(counts, "key"))
        assert "skew=true" in executed_plan(
            facts.join(prepare_for_skew_join(counts), "key")
        )
