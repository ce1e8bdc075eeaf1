"""Exact top-k search by integer inner product, with MaxScore (Turtle and Flood, 1995).

Rows are hash-partitioned into shards and queries into blocks, both of bounded size. Each task
builds an inverted index for one shard and runs one query block against it. Spark then merges the
per-shard top-k results.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    map_from_entries,
    map_keys,
    map_values,
    row_number,
    sequence,
    struct,
    transform,
)

from starmart.llm.arrays import run_start_mask
from starmart.llm.corpus import hash_partition_id, num_partitions_for
from starmart.runtime import shuffle_partitions

INT64_INFO = np.iinfo(np.int64)
CELL_KEYS = ("shard", "block")
NUM_SEED_TERMS = 8
SEEDS_PER_RESULT = 8


def quantize(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """Quantize dense vectors to integer weights.

    Returns ``id`` and ``terms``, a map from position to ``floor(scale * component)``. Vectors that
    are null or contain a null, infinite or NaN component are dropped.
    """
    values = col(vector_col).cast("array<double>")
    is_finite = forall(values, lambda x: F.abs(x) < float("inf"))
    entries = transform(values, lambda x, position: struct(position, floor(x * scale)))
    return vectors.filter(is_finite).select(
        col(id_col).alias("id"), map_from_entries(entries).alias("terms")
    )


def search_top_k(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    shard_rows: int = 8192,
    block_rows: int = 8192,
) -> DataFrame:
    """Return the top ``k`` rows per query as ``query_id``, 1-based ``rank``, ``id`` and ``score``.

    Both inputs have an integer ``id`` and ``terms``, a map from integer terms to signed integer
    weights. Every row whose id differs from the query's is a candidate, even if its score is zero
    or negative. Ties are broken by ascending id, and scores are clamped to the range of a long.

    Rows with a null id or null terms are dropped, and a null or missing weight counts as 0. Rows
    with the same id are treated as one candidate, or one query, using their maximum score. Other
    columns are ignored. A query with fewer than ``k`` candidates returns all of them, if any.
    """
    rows = _to_term_arrays(rows)
    queries = _to_term_arrays(queries)
    num_shards = num_partitions_for(rows.count(), shard_rows)
    num_blocks = num_partitions_for(queries.count(), block_rows)

    def group_by_cell(
        df: DataFrame, key: str, num_parts: int, other_key: str, num_other_parts: int
    ):
        other_part_id = explode(sequence(lit(0).cast("long"), lit(num_other_parts - 1)))
        replicated = df.select(
            "*",
            hash_partition_id(num_parts, "id").alias(key),
            other_part_id.alias(other_key),
        )
        # Cells are CPU-heavy for their size, so Spark must not coalesce these partitions.
        return replicated.repartition(shuffle_partitions(df), *CELL_KEYS).groupBy(
            *CELL_KEYS
        )

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        results = [np.empty((3, 0), np.int64)]
        if shard.num_rows and block.num_rows:
            index = InvertedIndexShard(shard)
            for query in block.to_pylist():
                ids, scores = index.best(
                    query["id"], query["terms"], query["weights"], k
                )
                results.append(np.stack([np.full_like(ids, query["id"]), ids, scores]))
        return _max_score_per_pair(
            pa.table(list(np.hstack(results)), names=["query_id", "id", "score"])
        )

    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "id")
    return (
        group_by_cell(rows, "shard", num_shards, "block", num_blocks)
        .cogroup(group_by_cell(queries, "block", num_blocks, "shard", num_shards))
        .applyInArrow(search, "query_id long, id long, score long")
        .select("query_id", row_number().over(rank_window).alias("rank"), "id", "score")
        .filter(col("rank") <= k)
    )


def _to_term_arrays(vectors: DataFrame) -> DataFrame:
    return vectors.dropna(subset=["id", "terms"]).select(
        col("id").cast("long"),
        map_keys("terms").cast("array<long>").alias("terms"),
        map_values("terms").cast("array<long>").alias("weights"),
    )


def _max_score_per_pair(results: pa.Table) -> pa.Table:
    max_scores = results.group_by(["query_id", "id"], use_threads=False).aggregate(
        [("score", "max")]
    )
    return max_scores.rename_columns({"score_max": "score"})


class Postings(NamedTuple):
    """A term's posting list: sorted row indices, their weights, and weight bounds that include 0."""

    rows: np.ndarray
    weights: np.ndarray
    lowest: int
    highest: int


class QueryTerm(NamedTuple):
    """A term's postings, its query weight, and an upper bound on its score contribution."""

    postings: Postings
    weight: int
    bound: int


class InvertedIndexShard:
    """An in-memory inverted index over the rows of one shard."""

    def __init__(self, rows: pa.Table) -> None:
        self.ids = rows["id"].to_numpy()
        term_lists = rows["terms"].combine_chunks()
        terms = term_lists.flatten().to_numpy()
        order = np.argsort(terms, kind="stable")
        starts = np.flatnonzero(run_start_mask(terms[order]))
        row_indices = term_lists.value_parent_indices().to_numpy()[order]
        weights = (
            rows["weights"].combine_chunks().flatten().fill_null(0).to_numpy()[order]
        )
        self._postings = {
            term: Postings(
                term_rows,
                term_weights,
                min(0, int(term_weights.min())),
                max(0, int(term_weights.max())),
            )
            for term, term_rows, term_weights in zip(
                terms[order[starts]].tolist(),
                np.split(row_indices, starts[1:]),
                np.split(weights, starts[1:]),
            )
        }

    def best(
        self, query_id: int, terms: list[int], weights: list[int | None], k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` rows, excluding the query's own id."""
        query = self._by_bound(terms, weights)
        candidates = np.flatnonzero(self.ids != query_id)
        threshold = self._threshold(query, candidates, k)

        # The lowest-bound terms are non-essential: even combined, they cannot reach the threshold.
        cumulative_bounds = [0, *accumulate(term.bound for term in query)]
        num_nonessential = max(0, bisect_left(cumulative_bounds, threshold) - 1)
        rows = candidates
        scores = self._traverse(query, num_nonessential)[candidates]
        for num_remaining in range(num_nonessential, 0, -1):
            competitive = np.flatnonzero(
                scores >= threshold - cumulative_bounds[num_remaining]
            )
            rows = rows[competitive]
            scores = scores[competitive]
            self._probe(query[num_remaining - 1], rows, scores)
        return self._top(rows, scores, k)

    def _by_bound(self, terms: list[int], weights: list[int | None]) -> list[QueryTerm]:
        query = [
            QueryTerm(
                postings,
                weight,
                max(weight * postings.lowest, weight * postings.highest),
            )
            for term, weight in zip(terms, weights)
            if weight and (postings := self._postings.get(term))
        ]
        return sorted(query, key=lambda term: term.bound)

    def _threshold(self, query: list[QueryTerm], rows: np.ndarray, k: int) -> float:
        """Return a lower bound on the k-th best score, using the top rows for the seed terms."""
        first_seed_term = max(0, len(query) - NUM_SEED_TERMS)
        scores = self._traverse(query, first_seed_term)[rows]
        if len(rows) > (num_seeds := SEEDS_PER_RESULT * k):
            seed_indices = np.argpartition(scores, -num_seeds)[-num_seeds:]
            rows = rows[seed_indices]
            scores = scores[seed_indices]
        for term in query[:first_seed_term]:
            self._probe(term, rows, scores)
        _, scores = self._top(rows, scores, k)
        return int(scores[-1]) if len(scores) == k > 0 else -np.inf

    def _traverse(self, query: list[QueryTerm], first_term: int) -> np.ndarray:
        """Score every row by scanning the full posting lists of ``query[first_term:]``."""
        score_range = sum(
            abs(t.weight) * (t.postings.highest - t.postings.lowest) for t in query
        )
        scores = np.zeros(
            len(self.ids), np.int64 if score_range <= INT64_INFO.max else object
        )
        for (rows, weights, _, _), query_weight, _ in query[first_term:]:
            row_selector = slice(None) if len(rows) == len(scores) else rows
            scores[row_selector] += (
                weights.astype(scores.dtype, copy=False) * query_weight
            )
        return scores

    def _probe(self, term: QueryTerm, rows: np.ndarray, scores: np.ndarray) -> None:
        """Add one term's contribution to ``scores`` in place, looking up only the given ``rows``."""
        term_rows, weights, _, _ = term.postings
        if len(term_rows) == len(self.ids):
            row_weights = weights[rows]
        else:
            positions = np.minimum(np.searchsorted(term_rows, rows), len(term_rows) - 1)
            row_weights = np.where(term_rows[positions] == rows, weights[positions], 0)
        scores += row_weights.astype(scores.dtype, copy=False) * term.weight

    def _top(
        self, rows: np.ndarray, scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        ids = self.ids[rows]
        scores = np.clip(scores, INT64_INFO.min, INT64_INFO.max).astype(np.int64)
        order = np.lexsort((ids, ~scores))
        _, first_occurrences = np.unique(ids[order], return_index=True)
        top_indices = order[np.sort(first_occurrences)[:k]]
        return ids[top_indices], scores[top_indices]
