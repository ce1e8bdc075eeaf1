"""Test PII rules against reference regexes, and the tagger's gradients, decoding and accuracy.

All addresses and numbers in this file are synthetic test data.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import replace
from hashlib import sha256
from random import Random
from unittest.mock import patch

import numpy as np
import pytest

from starmart.llm import pii, queries, tagger_training
from starmart.llm.pii_examples import generate_synthetic_examples
from starmart.llm.tagger import WINDOW_CORE, WINDOW_MARGIN, Tagger, viterbi_decode
from starmart.llm.tagger_training import HIDDEN_SIZE, loss_and_gradients, init_tagger
from tests.llm.support import corpus, make_edge_case_rows, prose, read_sample_documents
from tests.support import get_extract_dir, sort_rows, rows


def passes_luhn(value: str) -> bool:
    digits = re.sub(r"\D", "", value)[::-1]
    doubled = "".join(str(int(digit) * (1 + i % 2)) for i, digit in enumerate(digits))
    return 12 <= len(digits) <= 19 and sum(map(int, doubled)) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(re.findall(r"\d", text)) <= 15,
    ),
}


def reference_spans(text: str | None) -> list[tuple[int, int, str]]:
    spans = [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[0])


@pytest.fixture(scope="module")
def tagger(spark) -> Tagger:
    return pii.train_pii_tagger(
        corpus(spark, [(n, prose(n, 100)) for n in range(200)] + make_edge_case_rows())
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial = init_tagger(["a", "b"], rng)
    weights = {name: value for name, value in vars(initial).items() if name != "kinds"}
    model = replace(
        initial, **{n: w + rng.normal(0, 0.1, w.shape) for n, w in weights.items()}
    )
    symbols = rng.integers(128, size=(7, 3))
    tags = rng.integers(5, size=(7, 3))

    def evaluate(**overrides: np.ndarray):
        state = np.full((2, 2, HIDDEN_SIZE, 3), 0.1)
        return loss_and_gradients(replace(model, **overrides), symbols, tags, state)

    for name, gradient in evaluate()[1].items():
        delta = rng.normal(0, 1e-6, gradient.shape)
        loss_plus, loss_minus = (
            evaluate(**{name: getattr(model, name) + d})[0] for d in (delta, -delta)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        )


def test_inference_scores_match_training_scores():
    rng = np.random.default_rng(1)
    model = init_tagger(["a", "b"], rng)
    symbols = rng.integers(128, size=(WINDOW_CORE + 2 * WINDOW_MARGIN, 3))
    with patch.object(tagger_training, "_crf", wraps=tagger_training._crf) as crf:
        loss_and_gradients(
            model, symbols, symbols % 5, np.zeros((2, 2, HIDDEN_SIZE, 3))
        )
    train_scores = crf.call_args.args[0][WINDOW_MARGIN:-WINDOW_MARGIN]
    model.score_cores(
        symbols, inference_scores := np.empty(train_scores.shape, np.float32)
    )
    assert inference_scores == pytest.approx(
        train_scores - train_scores[:, :1], abs=1e-5
    )


@pytest.mark.parametrize("level", [-1, -5, -8, -30])
def test_skipping_non_entity_regions_preserves_viterbi_path(level):
    rng = np.random.default_rng(-level)
    scores = rng.normal(level, 3, (50, 5, 12))
    transitions = rng.normal(0, 1, (5, 5))
    scores[:, 0] = 0
    paths = {0: (0.0, [])}
    for emissions in scores.transpose(2, 0, 1).reshape(-1, 5):
        paths = {
            tag: max(
                (s + transitions[t, tag] + emissions[tag], [*p, tag])
                for t, (s, p) in paths.items()
            )
            for tag in range(5)
        }
    _, best_path = max(
        (score + transitions[tag, 0], path) for tag, (score, path) in paths.items()
    )
    entity_tags = [(position, tag) for position, tag in enumerate(best_path) if tag]
    assert list(zip(*viterbi_decode(scores, transitions))) == entity_tags


def test_base_spans_equal_leftmost_regex_matches_per_kind(spark, tagger):
    parts = [
        "a@b.c",
        "_",
        "@",
        ".",
        "-",
        " ",
        "+1",
        "(",
        "0",
        "25",
        "256",
        "1.2.",
        "007.",
        "𝒲",
    ]
    parts += ["4111 1111 1111 1111", "5550100", "x"]
    rng = Random(9)
    documents = [
        (n, "".join(rng.choices(parts, k=50))) for n in range(500)
    ] + make_edge_case_rows()
    actual = [
        (doc_id, [span[:3] for span in spans if span.is_base])
        for doc_id, spans in pii.find_personal_data(
            corpus(spark, documents), tagger
        ).collect()
    ]
    assert sort_rows(actual) == sort_rows(
        [(n, reference_spans(text)) for n, text in documents]
    )
    assert {span[2] for _, spans in actual for span in spans} == set(REFERENCE_RULES)


def test_long_character_runs_do_not_take_quadratic_time(spark, tagger):
    text = "a" * 300_000 + " " + "1" * 300_000 + " @ 0.1.2.3 x@y.example"
    ((_, spans),) = pii.find_personal_data(corpus(spark, [(1, text)]), tagger).collect()
    assert [text[span.start : span.end] for span in spans] == ["0.1.2.3", "x@y.example"]


def test_tagger_detects_held_out_spans_and_ignores_hard_negatives(tagger):
    examples = list(generate_synthetic_examples([prose(-9, 2000)], 1000, seed=9))
    predicted = defaultdict(list)
    for row, *span in tagger.spans([example.text for example in examples]):
        predicted[row].append(tuple(span))
    for has_span in (True, False):
        expected = [
            (row, e.spans)
            for row, e in enumerate(examples)
            if bool(e.spans) == has_span
        ]
        assert np.mean([predicted[row] == spans for row, spans in expected]) > 0.95


def test_detects_spans_across_window_boundaries(tagger):
    email = "ada.moss [at] post [dot] org"
    starts = range(WINDOW_CORE - len(email) - 2, WINDOW_CORE + 2)
    texts = [f"{prose(1, 200)[1 - start :]} {email} {prose(2, 20)}" for start in starts]
    expected = [
        (row, start, start + len(email), "email") for row, start in enumerate(starts)
    ]
    assert list(tagger.spans(texts)) == expected


def test_redacts_plain_and_obfuscated_pii_and_preserves_other_text(spark, tagger):
    cases = {
        "é ada@post.example or bob(at)post.com now": "é [EMAIL] or [EMAIL] now",
        "call (202) 555-0143 from 192[.]0[.]2[.]17 today": "call [PHONE] from [IP] today",
        "192.0.2.1@post.example 4111-1111-1111-1111.": "[EMAIL] [CARD].",
        "on 2021-06-23 at noon, version 3.11.2": "on 2021-06-23 at noon, version 3.11.2",
    }
    docs, expected = (
        corpus(spark, [*enumerate(t), *make_edge_case_rows()])
        for t in (cases, cases.values())
    )
    assert rows(pii.redact_personal_data(docs, tagger)) == rows(expected)


def test_empty_input_returns_no_spans(spark):
    docs = corpus(spark, [])
    assert pii.find_personal_data(docs, pii.train_pii_tagger(docs, steps=2)).isEmpty()


def test_personal_data_spans_query_matches_reference_without_false_positives(spark):
    def summarize_spans(text: str) -> tuple:
        spans = reference_spans(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
        counts = [sum(span[2] == kind for span in spans) for kind in REFERENCE_RULES]
        return *counts, sha256(serialized.encode()).hexdigest(), serialized

    actual = rows(queries.personal_data_spans(spark, get_extract_dir("sf0.01")))
    assert actual == [
        (doc_id, *summarize_spans(text))
        for doc_id, text in read_sample_documents("sf0.01")
    ]
