"""Tests for secret detection against reference regexes, and for ownership-based classification.

All credentials in this file are synthetic test data.
"""

from __future__ import annotations

import re
from hashlib import sha256
from random import Random

from pyspark.sql.functions import lit

from starmart.llm import queries
from starmart.llm.secrets import scan_secrets
from tests.llm.support import corpus, make_edge_case_rows, read_sample_documents
from tests.support import get_extract_dir, make_dataframe, sort_rows, rows

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = {
    "assign": (re.compile(ASSIGNMENT_PATTERN, re.I | re.A), 2, 6),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]+"), 0, 24),
}


def reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_spans_are_the_leftmost_matches_of_each_kind(spark):
    parts = [
        "ToKen",
        "api_key",
        "ſecret",
        "passwd",
        "=",
        ":",
        " ",
        "'",
        "AKIA",
        "𝒲",
        "\n",
        "abc",
    ]
    parts += ["0123456789ab", "ZZZZ1111", "token=", 'secret" : "']
    rng = Random(3)
    documents = [
        (n, "".join(rng.choices(parts, k=60))) for n in range(300)
    ] + make_edge_case_rows()
    docs = corpus(spark, documents).withColumn("source", lit(None))
    actual = [
        (doc_id, [(s.kind, s.start, s.end) for s in secrets if s.is_base])
        for doc_id, secrets in scan_secrets(docs, "doc_id", "source").collect()
    ]
    assert sort_rows(actual) == sort_rows(
        [(n, reference_spans(text)) for n, text in documents]
    )
    assert {span[0] for _, spans in actual for span in spans} == set(REFERENCE_RULES)


def test_ownership_distinguishes_example_from_live_credentials(spark):
    example_token = "ghp_madeUpForTheTutorial0123"
    live_token = "ghp_madeUpForOneOwner9876543"
    files = [
        *[
            (n, f"use {example_token} token=q7Rv92LmXw41", "docs", owner)
            for n, owner in enumerate("ab")
        ],
        (2, f"use {example_token} token=q7Rv92LmXw41", None, None),
        *[(n, f"key {live_token}.", f"service{n}", "c") for n in range(10, 22)],
        *[(30, "password=aaaaaa db://me:k9Qz27LmW4xv@host", "app", "d")] * 3,
    ]
    docs = make_dataframe(
        spark, "doc_id long, text string, repo string, team string", files
    )
    scanned = scan_secrets(docs, "repo", "team").collect()
    findings = {
        n: [(s.kind, s.status, s.repositories, s.owners) for s in secrets]
        for n, secrets in scanned
    }
    assert len(scanned) == len(files)
    assert findings[0] == findings[2] == [("assign", "example", 3, 3)]
    assert findings[10] == [("vendor", "live", 12, 1)]
    assert findings[30] == [("assign", "weak", 1, 1), ("url_password", "live", 1, 1)]
    assert live_token not in str(scanned)


def test_scan_secrets_handles_empty_corpus(spark):
    assert scan_secrets(corpus(spark, []), "doc_id", "owner").isEmpty()


def test_secret_spans_matches_reference_on_sample_data(spark):
    def summarize_spans(text: str) -> tuple:
        spans = reference_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        return *counts, sha256(serialized_spans.encode()).hexdigest(), serialized_spans

    actual = rows(
        queries.secret_spans(spark, get_extract_dir("sf0.01")).drop(
            "n_live", "n_examples"
        )
    )
    assert actual == [
        (doc_id, *summarize_spans(text))
        for doc_id, text in read_sample_documents("sf0.01")
    ]
