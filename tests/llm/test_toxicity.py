"""Tests for n-gram counts, decoding against exhaustive search, and held-out toxicity accuracy.

The insults and their obfuscated spellings are synthetic test data.
"""

from __future__ import annotations

import math
import re
import zlib
from itertools import product

import numpy as np
import pytest

from starmart.llm import deobfuscation, queries, toxicity
from starmart.llm.char_model import (
    GAP,
    NGRAM_ORDER,
    Alphabet,
    CharModel,
    CostCache,
    train_char_model,
)
from starmart.llm.deobfuscation import Deobfuscator, iter_lattice_candidates
from tests.llm.support import corpus, make_edge_case_rows, prose, read_sample_table
from tests.support import get_extract_dir, make_dataframe, sort_rows, rows

INSULTS = ["dimwit", "goose", "blockhead"]
LABELS_SCHEMA = "doc_id long, toxic int"


def make_toxic_text(seed: int, insult: str) -> str:
    return f" {insult} ".join(prose(10 * seed + part, 25) for part in range(4))


@pytest.fixture(scope="module")
def model(spark) -> toxicity.ToxicityModel:
    texts = [
        make_toxic_text(n, INSULTS[n % 3]) if n % 4 == 0 else prose(n, 100)
        for n in range(400)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (None, 1),
        (1, None),
        (0, 0),
        (9000, 0),
    ]
    docs = corpus(spark, [*enumerate(texts), *make_edge_case_rows()])
    return toxicity.train_toxicity_model(
        docs, make_dataframe(spark, LABELS_SCHEMA, labels)
    )


@pytest.fixture(scope="module")
def language(model) -> CharModel:
    return CharModel(model.language.value)


def test_char_model_counts_ngrams_at_end_of_text(spark):
    texts = [f"{prose(n, 300)} {'Quick' if n % 4 else 'quiet'}" for n in range(400)]
    char_model = train_char_model(corpus(spark, list(enumerate(texts))))
    assert math.exp(-char_model.cost(" quic")) == pytest.approx(0.75, abs=0.01)
    assert math.exp(-char_model.cost(" quie")) == pytest.approx(0.25, abs=0.01)


def test_ngram_counts_do_not_collide_at_high_cardinality(spark):
    # Synthetic text of random Latin, Greek and Cyrillic letters.
    letters = [chr(base + n) for base in (0x61, 0x3B1, 0x430) for n in range(24)]
    rng = np.random.default_rng(0)
    texts = ["".join(rng.choice(letters, 100_000)) for _ in range(16)]
    char_model = train_char_model(corpus(spark, list(enumerate(texts))).coalesce(1))
    padded = "".join(text + GAP * (NGRAM_ORDER - 1) for text in texts)
    for ngram in [
        variant[:NGRAM_ORDER] for text in texts for variant in (text, text[::-1])
    ]:
        probability = (padded.count(ngram[-1]) + 10 / 64) / (len(padded) + 10)
        for suffix in (ngram[-length:] for length in range(2, NGRAM_ORDER + 1)):
            count, context_count = (
                len(re.findall(f"{g[0]}(?={g[1:]})", padded))
                for g in (suffix, suffix[:-1])
            )
            probability = (count + 10 * probability) / (context_count + 10)
        assert char_model.cost(ngram) == pytest.approx(-math.log(probability))


@pytest.mark.parametrize(
    "observed", ["d1mw17", "g.0.0.5.e", "b111aaa", "$$$e", "k e 1 1 x"]
)
def test_decoder_finds_minimum_cost_path(language, observed):
    def compute_path_cost(path) -> float:
        symbols = GAP + "".join(Alphabet.symbol(char) for char, _ in path if char) + GAP
        ngrams = (
            symbols[max(0, end - NGRAM_ORDER) : end]
            for end in range(2, len(symbols) + 1)
        )
        return sum(map(language.cost, ngrams)) + sum(edit_cost for _, edit_cost in path)

    best_path = min(product(*iter_lattice_candidates(observed)), key=compute_path_cost)
    assert Deobfuscator(language).decode(observed) == "".join(
        char for char, _ in best_path
    )


def test_restores_obfuscated_text_and_preserves_plain_text(language):
    expected_by_input = {
        "you d1mw!7, ba": "you dimwit, ba",
        "": "",
        "G O O S E": "GOOSE",
        "ke b.l.0.c.k.h.3.4.d\nmo": "ke blockhead\nmo",
        "diiiimwittt goooooose": "dimwit goose",
        "𝒲 In 2021, a goose!\n\n": "𝒲 In 2021, a goose!\n\n",
    }
    assert Deobfuscator(language).restore(list(expected_by_input)) == list(
        expected_by_input.values()
    )


def test_collapses_repeated_character_runs_of_any_length(language):
    elongated_words = [f"d{'i' * repeats}mw1t" for repeats in (61, 64, 200, 50_000)]
    assert Deobfuscator(language).restore(elongated_words) == ["dimwit"] * 4


def test_obfuscated_and_plain_insults_get_same_score(spark, model):
    spellings = ["dimwit", "d1mw1t", "d i m w i t", "DIIIMWIT", "d-1-m-w-1-7"]
    docs = corpus(
        spark, [(n, make_toxic_text(1000, word)) for n, word in enumerate(spellings)]
    )
    (score,) = {row.score for row in toxicity.score_toxicity(docs, model).collect()}
    assert score > 0.9


def test_removes_doubled_letter_and_inserted_separators(spark, model, language):
    # Synthetic obfuscations of a test insult.
    spellings = [
        "dimwit",
        "diimwit",
        "dimmwit",
        "d  i  m  w  i  t",
        "d. i. m. w. i. t",
        "dim wit",
    ]
    spellings += [
        "di.mwit",
        "dimwi t",
        "di - mw - it",
        f"dim{'.' * 500}wit",
        "\n".join("dimwit"),
    ]
    assert Deobfuscator(language).restore(spellings) == ["dimwit"] * len(spellings)
    docs = corpus(
        spark, [(n, make_toxic_text(1000, word)) for n, word in enumerate(spellings)]
    )
    assert toxicity.drop_toxic(docs, model).isEmpty()


def test_batched_segment_decoding_matches_full_lattice_decoding(language, monkeypatch):
    # Synthetic text with random noise inserted.
    rng = np.random.default_rng(0)
    noise = [""] * 40 + [*" .\n1!0o2", ", "]
    texts = [
        "".join(c + rng.choice(noise) for c in make_toxic_text(n, "goose")[:n])
        for n in range(200)
    ]
    deobfuscator = Deobfuscator(language)
    batched_results = deobfuscator.restore(texts)

    def get_single_segment(lattice):
        return [0], [len(lattice.sizes)], [deobfuscation.encode_symbols(ord(GAP))]

    monkeypatch.setattr(deobfuscation.Lattice, "stretches", get_single_segment)
    monkeypatch.setattr(deobfuscation, "LONGEST_SIDE_BY_SIDE", 0)
    assert batched_results == [deobfuscator.decode(text) for text in texts] != texts


def test_ngram_costs_are_cached_across_calls(language, monkeypatch):
    lookup_counts, original_costs = [], language.costs

    def record_lookups(ngrams, *args):
        lookup_counts.append(len(ngrams))
        return original_costs(ngrams, *args)

    monkeypatch.setattr(language, "costs", record_lookups)
    deobfuscator = Deobfuscator(language)
    texts = [prose(n, 8) for n in range(200)]
    first_result = deobfuscator.restore(texts)
    cold_lookups = sum(lookup_counts)
    assert deobfuscator.restore(texts) == first_result
    assert sum(lookup_counts) - cold_lookups < cold_lookups / 4


def test_cost_cache_handles_hash_collisions(language):
    known_ngrams = language.counts[0][1:]
    rng = np.random.default_rng(0)
    pool = np.concatenate(
        [rng.choice(known_ngrams, 20), rng.choice(known_ngrams, 20) + 200]
    )
    cache = CostCache(language, bits=3)
    for ngrams in rng.choice(pool, (50, 30)):
        assert cache(ngrams).tolist() == [
            language.packed_cost(ngram) for ngram in ngrams.tolist()
        ]


def test_detects_insults_at_end_of_long_text(spark, model):
    docs = corpus(spark, [(1, prose(1, 20_000) + " g00se" * 200)])
    assert toxicity.drop_toxic(docs, model).isEmpty()


def test_clean_and_edge_case_rows_are_scored_and_preserved(spark, model):
    documents = [
        *[(n, prose(5000 + n, 200)) for n in range(50)],
        *make_edge_case_rows(),
    ]
    docs = corpus(spark, documents)
    scores = toxicity.score_toxicity(docs, model).collect()
    assert sort_rows([row[:1] for row in scores]) == sort_rows(
        [row[:1] for row in documents]
    )
    assert all(0 <= row.score < 0.3 for row in scores)
    assert rows(toxicity.drop_toxic(docs, model)) == rows(docs)


@pytest.mark.parametrize(
    ("documents", "labels"),
    [([], []), ([(1, "a b")], []), ([(1, "goose"), (2, "goose")], [(1, 1), (2, 1)])],
)
def test_model_trained_without_both_classes_flags_nothing(spark, documents, labels):
    docs = corpus(spark, documents)
    model = toxicity.train_toxicity_model(
        docs, make_dataframe(spark, LABELS_SCHEMA, labels)
    )
    scores = [row.score for row in toxicity.score_toxicity(docs, model).collect()]
    assert len(scores) == len(documents) and all(score <= 0.5 for score in scores)


def test_toxicity_scores_predicts_held_out_labels(spark):
    scored = queries.toxicity_scores(spark, get_extract_dir("sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scored
    )
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_table("labels", "sf0.1")
    }
    positive_rates = {
        label: np.mean(
            [
                r.predicted
                for r in scored
                if r.held_out and true_labels.get(r.doc_id) == label
            ]
        )
        for label in (0, 1)
    }
    assert positive_rates[0] < 0.01 and positive_rates[1] > 0.85
