"""Tests for MaxScore top-k search against a brute-force reference implementation."""

from __future__ import annotations

from random import Random
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from starmart.definitions import load_definition
from starmart.llm import queries
from starmart.llm.search import InvertedIndexShard, quantize, search_top_k
from tests.support import get_extract_dir, rows

VECTOR_SCHEMA = "id long, terms map<int, long>"


def reference_top_k(vectors, query_vectors, k: int) -> list[tuple]:
    scores_by_query = {}
    for query_id, query in query_vectors:
        for row_id, row in vectors:
            if None not in (query_id, query, row_id, row) and query_id != row_id:
                score = sum(
                    (weight or 0) * (row.get(term) or 0)
                    for term, weight in query.items()
                )
                score = max(-(1 << 63), min(score, (1 << 63) - 1))
                scores = scores_by_query.setdefault(query_id, {})
                scores[row_id] = max(score, scores.get(row_id, score))
    return [
        (query_id, rank, *entry)
        for query_id, scores in sorted(scores_by_query.items())
        for rank, entry in enumerate(
            sorted(scores.items(), key=lambda e: (-e[1], e[0]))[:k], 1
        )
    ]


@pytest.mark.parametrize(
    ("terms", "weights"), [(3, range(-2, 6)), (24, range(-90, 90)), (24, [1])]
)
def test_top_k_matches_brute_force(spark, terms, weights):
    rng = Random(terms)
    vectors = [
        (row_id, {term: rng.choice(weights) for term in rng.sample(range(24), terms)})
        for row_id in range(-20, 400)
    ]
    edge_cases = [
        (None, {1: 9}),
        (500, None),
        (501, {}),
        (502, {1: None, 2: -7}),
        (3, {5: 99}),
    ]
    edge_cases += [vectors[0], (503, {1: 1 << 62, 2: -(1 << 62)}), (504, {99: 4})]
    vectors, query_vectors = vectors + edge_cases, vectors[::15] + edge_cases
    dfs = [
        spark.createDataFrame(data, VECTOR_SCHEMA) for data in (vectors, query_vectors)
    ]
    dfs = [df.withColumns({"shard": lit("extra"), "score": lit(0)}) for df in dfs]
    result = search_top_k(*dfs, k=5, shard_rows=150, block_rows=20)
    assert rows(result) == reference_top_k(vectors, query_vectors, 5)


def test_frequent_low_weight_term_is_probed_only_for_top_candidates():
    terms = [[0, 1] if row_id % 100 == 0 else [0] for row_id in range(2000)]
    weights = [
        [1, 50 + row_id][: len(row_terms)] for row_id, row_terms in enumerate(terms)
    ]
    shard = InvertedIndexShard(
        pa.table({"id": range(2000), "terms": terms, "weights": weights})
    )
    with patch.object(shard, "_probe", wraps=shard._probe) as probe:
        ids, _ = shard.best(-1, [0, 1], [1, 1], k=3)
    assert ids.tolist() == [1900, 1800, 1700]
    assert [len(call.args[1]) for call in probe.call_args_list] == [3]


def test_top_k_handles_fewer_than_k_rows_and_empty_inputs(spark):
    two_row_df, empty_df = (
        spark.createDataFrame([(1, {0: 2}), (2, {0: -3})][:n], VECTOR_SCHEMA)
        for n in (2, 0)
    )
    assert rows(search_top_k(two_row_df, two_row_df, 10)) == [
        (1, 1, 2, -6),
        (2, 1, 1, -6),
    ]
    assert (
        search_top_k(empty_df, two_row_df, 10).isEmpty()
        and search_top_k(two_row_df, empty_df, 10).isEmpty()
    )


def test_quantize_drops_null_and_non_finite_vectors(spark):
    vectors = [[0.5, -0.001], [], None, [1.0, None], [float("nan")], [float("-inf")]]
    df = spark.createDataFrame(list(enumerate(vectors)), "terms long, id array<float>")
    assert rows(quantize(df, "terms", "id", 1024)) == [(0, {0: 512, 1: -2}), (1, {})]


def test_nearest_embeddings_matches_sql_definition(spark):
    data_dir = get_extract_dir("sf0.01")
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/embeddings.parquet").create_view("embeddings")
    expected = connection.sql(load_definition("nearest_embeddings")).fetchall()
    assert rows(queries.nearest_embeddings(spark, data_dir)) == sorted(expected)
