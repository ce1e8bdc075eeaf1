"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

from __future__ import annotations

import re
from random import Random

import numpy as np
import pytest
import xxhash

from starmart.llm import queries
from starmart.llm.bk_tree import BKTree
from starmart.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.support import corpus, make_edge_case_rows, prose, read_sample_documents
from tests.support import get_extract_dir, sort_rows, physical_plan, rows, settings


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_duplicate_groups(documents, radius: int = 3) -> list[tuple]:
    hashes = [reference_simhash(text) for _, text in documents]
    groups = [{i} for i in range(len(hashes))]
    for i, left in enumerate(hashes):
        for j, right in enumerate(hashes[:i]):
            if (left ^ right).bit_count() <= radius and j not in groups[i]:
                for member in (merged := groups[i] | groups[j]):
                    groups[member] = merged
    member_ids = [
        {documents[member][0] for member in group} - {None} for group in groups
    ]
    return sort_rows(
        [
            (doc[0], h, min(ids, default=None))
            for doc, h, ids in zip(documents, hashes, member_ids)
        ]
    )


def make_near_duplicate_chain() -> list[tuple[int, str]]:
    """Build texts by successive one-word edits, so distant texts match only transitively."""
    rng = Random(1)
    words = prose(1, 300).split()
    texts = []
    for step in range(150):
        words[rng.randrange(len(words))] = f"Edit{step}"
        texts.append(" ".join(words))
    return list(zip(rng.sample(range(1000), len(texts)), texts))


@pytest.mark.parametrize("radius", [0, 3, 10])
def test_bk_tree_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    centres = rng.integers(0, 1 << 64, 20, np.uint64)
    bit_flips = np.uint64(1) << rng.integers(0, 8, (900, 3), np.uint64) * np.uint64(9)
    values = np.append(
        rng.choice(centres, 900) ^ np.bitwise_or.reduce(bit_flips, axis=1), ~centres
    )
    tree = BKTree.build(values[200:])
    probes = values[:300]
    matches = [pair for level in tree.search(probes, radius) for pair in zip(*level)]
    within_radius = np.bitwise_count(probes[:, None] ^ tree.nodes) <= radius
    assert sorted(matches) == list(zip(*np.nonzero(within_radius)))
    assert sorted(tree.nodes) == sorted(set(values[200:]))


@pytest.mark.parametrize("tree_size", [8, 2048])
def test_groups_match_brute_force(spark, tree_size):
    documents = make_near_duplicate_chain() + make_edge_case_rows()
    groups = find_near_duplicate_groups(
        corpus(spark, documents), tree_size=tree_size
    ).collect()
    unsigned = [
        (doc_id, simhash % (1 << 64), group) for doc_id, simhash, group in groups
    ]
    assert sort_rows(unsigned) == reference_duplicate_groups(documents)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = prose(7, 400)
    docs = corpus(
        spark, [(5, text + " x"), (8, text), (None, text), *make_edge_case_rows()]
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected_ids = [None, -9000, 5, 9000, 9003, 9004, 9005, 9006, 9050, 9051, 9051]
    assert [doc_id for (doc_id,) in rows(deduplicated.select("doc_id"))] == expected_ids


def test_texts_are_shuffled_once(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = physical_plan(drop_near_duplicates(corpus(spark, [(1, "a")])))
    assert len(re.findall(r"Exchange\nInput .* row#", plan)) == 1


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(corpus(spark, [])).isEmpty()


def test_near_duplicates_query_matches_reference(spark):
    expected = [
        (i, f"{simhash:016x}", group)
        for i, simhash, group in reference_duplicate_groups(read_sample_documents())
    ]
    assert rows(queries.near_duplicates(spark, get_extract_dir("sf0.001"))) == expected
