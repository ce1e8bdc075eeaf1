"""Test weighted SimHash against a Python reference, and block-table search against brute force."""

from __future__ import annotations

import re
from itertools import combinations
from random import Random

import pytest
import xxhash
from pyspark.sql.functions import col, lit

from starmart.llm.fingerprints import (
    find_pairs_within_radius,
    count_neighbours,
    fingerprint_texts,
    hamming_similarity,
)
from tests.llm.support import corpus, make_edge_case_rows, prose
from tests.support import make_dataframe, sort_rows, physical_plan, rows


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % (1 << 64)).bit_count()


def reference_fingerprint(text: str | None, weight=len) -> int:
    terms = set(re.findall(r"[a-z0-9\x80-\U0010ffff]+", (text or "").lower()))
    votes = [
        (xxhash.xxh64(term.encode(), seed=42).intdigest(), weight(term))
        for term in terms
    ]
    bit_sums = [
        sum(w if term_hash >> bit & 1 else -w for term_hash, w in votes)
        for bit in range(64)
    ]
    return to_signed_int64(
        sum(1 << bit for bit, total in enumerate(bit_sums) if total > 0)
    )


def make_clustered_fingerprints() -> list[int]:
    rng = Random(5)
    centres = [0, (1 << 64) - 1, rng.getrandbits(64)]
    return [
        to_signed_int64(
            rng.choice(centres) ^ sum(1 << b for b in rng.sample(range(64), i % 4))
        )
        for i in range(240)
    ]


def test_fingerprints_match_weighted_simhash_reference(spark):
    documents = [
        *make_edge_case_rows(),
        (1, "A tie: ab, CD; Él—él_x"),
        (2, "ab cd"),
        (3, "?!"),
    ]
    expected = [
        (doc_id, reference_fingerprint(text)) for doc_id, text in set(documents)
    ]
    assert rows(fingerprint_texts(corpus(spark, documents))) == sort_rows(expected)


def test_supports_custom_key_columns_and_weights(spark):
    text = prose(1, 50)
    result = fingerprint_texts(
        corpus(spark, [(1, text)]), ["term", "text_hash"], lambda _: lit(1)
    )
    assert rows(result) == [
        ("extra", "extra", reference_fingerprint(text, lambda _: 1))
    ]


def test_similarity_decreases_as_more_words_are_replaced(spark):
    texts = [
        f"{prose(1, 1000 - replaced)} {prose(2, replaced)}"
        for replaced in (0, 20, 400, 1000)
    ]
    df = fingerprint_texts(corpus(spark, list(enumerate(texts))))
    original = lit(reference_fingerprint(texts[0]))
    scores = [
        x
        for _, x in rows(
            df.select("doc_id", hamming_similarity(col("fingerprint"), original))
        )
    ]
    assert 1 == scores[0] >= scores[1] > scores[2] > scores[3]


@pytest.mark.parametrize(("radius", "bucket_size"), [(3, 1024), (3, 7), (1, 7), (0, 7)])
def test_pairs_and_neighbour_counts_match_brute_force(spark, radius, bucket_size):
    values = make_clustered_fingerprints()
    data = [(value, "old", "extra") for value in [*values, None, None]]
    df = make_dataframe(
        spark, "fingerprint long, n_neighbours string, members string", data
    )

    pairs = [
        (*pair, hamming_distance(*pair))
        for pair in combinations(sorted(set(values)), 2)
    ]
    assert rows(find_pairs_within_radius(df, radius, bucket_size)) == [
        p for p in pairs if p[2] <= radius
    ]
    counts = [
        (v, "extra", sum(hamming_distance(v, other) <= radius for other in values) - 1)
        for v in values
    ]
    expected = sort_rows([*counts, (None, "extra", 0), (None, "extra", 0)])
    assert rows(count_neighbours(df, radius, bucket_size)) == expected


def test_avoids_python_udfs_and_cross_joins_and_handles_empty_input(spark):
    plan = physical_plan(count_neighbours(fingerprint_texts(corpus(spark, [(1, "a")]))))
    assert not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", plan)
    assert count_neighbours(fingerprint_texts(corpus(spark, []))).isEmpty()
