"""Test domain posteriors on held-out documents, and sampling rates against mixture targets."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from starmart.llm import mixing, queries
from tests.llm.support import corpus, make_edge_case_rows, prose, read_sample_table
from tests.support import get_extract_dir, make_dataframe, physical_plan, rows

LABELS_SCHEMA = "doc_id long, domain string"
MEMBERS_SCHEMA = "n_rows long, n_tokens long, posteriors array<double>"


def expected_totals(plan) -> np.ndarray:
    return sum(
        row.rate * row.n_rows * row.n_tokens * np.array(row.posteriors) for row in plan
    )


def code(seed: int, words: int) -> str:
    return prose(seed, words).upper()


@pytest.fixture(scope="module")
def docs(spark):
    documents = [(n, (code if n % 4 == 0 else prose)(n, 150)) for n in range(400)]
    edge_cases = [row for row in make_edge_case_rows() if len(row[1] or "") < 1000]
    return corpus(
        spark, [*documents, (400, f"{prose(1, 8)} {code(4, 8)}"), *edge_cases]
    )


@pytest.fixture(scope="module")
def model(spark, docs) -> mixing.DomainModel:
    labels = [(n, "code" if n % 4 == 0 else "prose") for n in range(100)]
    edge_cases = [(None, "code"), (1, None), (0, "code"), (777, "absent")]
    return mixing.train_domain_model(
        docs, make_dataframe(spark, LABELS_SCHEMA, labels + edge_cases)
    )


def test_classifies_unlabelled_documents_and_splits_posterior_for_mixed_text(
    docs, model
):
    assert model.domains == ("code", "prose")
    by_id = {
        row.doc_id: row
        for row in mixing.compute_domain_posteriors(docs, model).collect()
    }
    assert all(by_id[n].posteriors[n % 4 != 0] > 0.99 for n in range(100, 400))
    assert 0.02 < by_id[400].posteriors[0] < 0.98
    assert (by_id[9000].n_tokens, by_id[9000].posteriors) == (
        0,
        pytest.approx([0.25, 0.75]),
    )
    assert (by_id[9050].n_rows, by_id[9050].n_tokens) == (2, 60)


def test_counts_all_tokens_in_very_long_document(spark, model):
    (row,) = mixing.compute_domain_posteriors(
        corpus(spark, [(1, prose(1, 200_000))]), model
    ).collect()
    assert (row.n_tokens, row.posteriors) == (200_000, pytest.approx([0, 1]))


def test_sampled_mixture_matches_target_weights(docs, model):
    plan = mixing.plan_mixture(docs, model, {"code": 3, "unheard of": 5}, epochs=0.8)
    plan_rows = plan.collect()
    budget = 0.8 * sum(row.n_rows * row.n_tokens for row in plan_rows)
    assert expected_totals(plan_rows) == pytest.approx(
        [0.75 * budget, 0.25 * budget], rel=1e-3
    )

    mixture = mixing.sample_mixture(docs, plan)
    copies = Counter()
    for row in plan_rows:
        copies[row.doc_id] += row.n_copies * row.n_rows
    assert mixture.columns == docs.columns
    assert Counter(row.doc_id for row in mixture.collect()) == copies
    assert sum(150 * copies[n] for n in range(0, 400, 4)) == pytest.approx(
        0.75 * budget, rel=0.1
    )
    for df in (mixture, mixing.compute_domain_posteriors(docs, model)):
        assert not re.search("Python|Pandas|InArrow", physical_plan(df))


@pytest.mark.parametrize(("options", "highest"), [({"max_rate": 4}, 4), ({}, np.inf)])
def test_soft_assignments_meet_targets_within_rate_bounds(spark, options, highest):
    rng = np.random.default_rng(0)
    data = [
        (1, int(rng.integers(50)), p.tolist()) for p in rng.dirichlet([0.5] * 3, 300)
    ]
    df = spark.createDataFrame(data, MEMBERS_SCHEMA)
    rate_rows = mixing.fit_sampling_rates(df, [7, 2, 1], **options).collect()
    totals = expected_totals(rate_rows)
    assert totals / sum(row[1] for row in data) == pytest.approx(
        [0.7, 0.2, 0.1], abs=2e-3
    )
    assert all(0 <= row.rate <= highest for row in rate_rows)
    assert min(row.rate for row in rate_rows) == pytest.approx(0, abs=1e-3)


def test_unreachable_target_warns_and_caps_at_max_rate(spark):
    df = spark.createDataFrame(
        [(1, 10, [1.0, 0.0]), (1, 990, [0.0, 1.0])], MEMBERS_SCHEMA
    )
    with pytest.warns(mixing.MissedTargets, match="domain 0 gets 40.0 of 500.0 tokens"):
        rate_rows = rows(
            mixing.fit_sampling_rates(df, [1, 1], max_rate=4).select("n_tokens", "rate")
        )
    assert rate_rows == [(10, 4.0), (990, pytest.approx(500 / 990))]


@pytest.mark.filterwarnings("error::starmart.llm.mixing.MissedTargets")
def test_upsamples_rare_domain_to_meet_target(spark, model):
    docs = corpus(spark, [(n, (prose if n else code)(n, 150)) for n in range(100)])
    plan = mixing.plan_mixture(docs, model, {})
    assert expected_totals(plan.collect()) == pytest.approx([7500, 7500], rel=1e-3)
    assert mixing.sample_mixture(docs, plan).where("doc_id = 0").count() == 50


def test_warning_names_domain_with_no_documents(spark, model):
    with pytest.warns(
        mixing.MissedTargets, match="domain code gets 0.0 of 75.0 tokens"
    ):
        mixing.plan_mixture(corpus(spark, [(1, prose(1, 150))]), model, {})


@pytest.mark.parametrize("documents", [[], [(1, None)], [(1, "a b"), (2, "c")]])
def test_sampling_without_labels_returns_input_unchanged(spark, documents):
    docs = corpus(spark, documents)
    model = mixing.train_domain_model(docs, make_dataframe(spark, LABELS_SCHEMA, []))
    assert rows(
        mixing.sample_mixture(docs, mixing.plan_mixture(docs, model, {}))
    ) == rows(docs)


def test_mixture_rates_query_classifies_languages_and_matches_weights(spark):
    plan = queries.mixture_rates(spark, get_extract_dir("sf0.01")).collect()
    languages = {
        row["doc_id"]: row["lang"] for row in read_sample_table("documents", "sf0.01")
    }
    predicted = {
        row.doc_id: max(row.posteriors, key=row.posteriors.get) for row in plan
    }
    assert (
        np.mean(
            [predicted[doc_id] == language for doc_id, language in languages.items()]
        )
        > 0.8
    )

    weights = {
        domain: queries.DOMAIN_WEIGHTS.get(domain, 1) for domain in plan[0].posteriors
    }
    for domain, weight in weights.items():
        domain_tokens = sum(
            row.rate * row.n_tokens * row.posteriors[domain] for row in plan
        )
        share = domain_tokens / sum(row.n_tokens for row in plan)
        assert share == pytest.approx(weight / sum(weights.values()), abs=2e-3)
