"""Tests for substring deduplication against a brute-force sliding-window reference."""

from __future__ import annotations

import os
import re
from hashlib import sha256
from itertools import accumulate
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import queries
from starmart.llm.loser_tree import merge_runs
from starmart.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm.support import corpus, make_edge_case_rows, prose, read_sample_documents
from tests.support import executed_plan, get_extract_dir, sort_rows, rows


def reference_suffix_dedup(documents, window: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(
        documents, key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        results.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(b for b, masked in zip(data, duplicate_mask) if not masked),
            )
        )
    return sort_rows(results)


def make_overlapping_texts(window: int) -> list[tuple[int, str]]:
    """Build documents from roughly window-sized fragments of shared passages and short fillers."""
    rng = Random(window)
    passages = [prose(seed, window + 3) for seed in range(3)]
    passages += ["\0" * 3 * window, "abc" * window]

    def make_fragment() -> str:
        start = rng.randrange(window)
        filler = "".join(rng.choices("ab\0é", k=rng.randrange(4)))
        return (
            rng.choice(passages)[start : start + rng.randrange(2 * window + 1)] + filler
        )

    ids = rng.sample(range(-50, 500), 120)
    return [
        (doc_id, "".join(make_fragment() for _ in range(rng.randrange(6))))
        for doc_id in ids
    ]


@given(
    st.lists(st.lists(st.text("ab\0", min_size=5, max_size=5), min_size=1), max_size=9)
)
@settings(deadline=None, database=None)
def test_loser_tree_merges_runs_and_computes_common_prefix_lengths(runs):
    def compute_lcps(strings: list[str]) -> list[int]:
        return [
            len(os.path.commonprefix(pair)) for pair in zip(["", *strings], strings)
        ]

    strings = [string for run in runs for string in sorted(run)]
    run_lcps = [length for run in runs for length in compute_lcps(sorted(run))]
    masked_strings = "".join(
        "?" * lcp + string[lcp:] for string, lcp in zip(strings, run_lcps)
    )
    order, merged_lcps = merge_runs(
        masked_strings.encode(), run_lcps, [0, *accumulate(map(len, runs))], 5
    )
    assert sorted(order) == list(range(len(strings)))
    assert [strings[index] for index in order] == sorted(strings)
    assert list(merged_lcps) == compute_lcps(sorted(strings))


@pytest.mark.parametrize(
    ("window", "shard_bytes", "hot_seed"),
    [
        (100, 3000, 8192),
        (100, 3000, 6),
        (100, 1 << 20, 8192),
        (13, 500, 20),
        (1, 100, 20),
    ],
)
def test_removes_exactly_the_duplicate_windows(spark, window, shard_bytes, hot_seed):
    documents = make_overlapping_texts(window)
    result = remove_duplicate_substrings(
        corpus(spark, documents), window, shard_bytes, hot_seed
    )
    assert rows(result) == reference_suffix_dedup(documents, window)


def test_handles_edge_case_rows_and_match_boundaries(spark):
    text = prose(1, 200).encode("ascii", "ignore").decode()
    boundary_texts = [
        text[:60],
        text[60:120],
        text[:120],
        text[200:400],
        text[200:299],
        text[201:301],
    ]
    documents = [*enumerate(boundary_texts), (7, "z" * 300_000), *make_edge_case_rows()]
    actual = rows(
        remove_duplicate_substrings(corpus(spark, documents), shard_bytes=200_000)
    )
    assert actual == reference_suffix_dedup(documents, 100)
    assert [row[2] for row in actual if row[0] in (2, 4, 5)] == [[], [], [(0, 100)]]


@pytest.mark.parametrize("documents", [[], [(1, None)], [(1, prose(1, 100))]])
def test_corpus_without_duplicates_is_unchanged(spark, documents):
    assert rows(
        remove_duplicate_substrings(corpus(spark, documents))
    ) == reference_suffix_dedup(documents, 100)


def test_repeated_passages_matches_reference_with_single_file_scan(spark):
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in reference_suffix_dedup(
            read_sample_documents(), 100
        )
    ]
    result = queries.repeated_passages(spark, get_extract_dir("sf0.001"))
    assert rows(result) == expected
    assert executed_plan(result).count("FileScan") == 1
