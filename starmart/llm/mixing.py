"""Resample a corpus to target domain weights using soft domain assignments.

A naive Bayes classifier gives each document a posterior per domain. A document sampled at rate
r adds ``r * tokens * posterior`` expected tokens to each domain, and projected gradient descent
fits the rates so that these totals meet the targets. Everything runs in Spark SQL; only a few
aggregates per domain are collected to the driver. Tokens are whitespace-delimited words.
"""

from __future__ import annotations

import json
import math
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    from_json,
    greatest,
    least,
    lit,
    log,
    posexplode,
    sequence,
    split,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from starmart.llm.corpus import (
    hash_partition_id,
    document_key,
    wrap_rows_with_key,
    sample_labelled_docs,
    text_or_empty,
)
from starmart.runtime import materialize

MAX_DOMAINS = 256
WORD_BUCKETS = 1 << 15
SMOOTHING = 0.5
UNKNOWN_DOMAIN = "unknown"


class MissedTargets(UserWarning):
    """The fitted sampling rates miss the token target for one or more domains."""


@dataclass(frozen=True)
class DomainModel:
    """Naive Bayes model. ``likelihoods`` holds per-domain log probabilities by word ``bucket``."""

    domains: Sequence[str]
    log_priors: Sequence[float]
    likelihoods: DataFrame


def train_domain_model(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = 20_000
) -> DomainModel:
    """Train a ``domain`` classifier on at most ``max_training_rows`` labelled documents.

    Null domains are ignored. With no labels, the only domain is ``unknown``. The model has at most
    ``WORD_BUCKETS * MAX_DOMAINS`` likelihoods, so it is small enough to broadcast.
    """
    labels = labels.select("doc_id", col("domain").cast("string"))
    sample = sample_labelled_docs(docs, labels, "domain", max_training_rows)
    counts = materialize(
        _explode_word_buckets(sample)
        .groupBy("label", "bucket")
        .agg(count("bucket").alias("words"), count_if("opens_text").alias("texts"))
    )
    totals = (
        counts.groupBy("label")
        .sum("texts", "words")
        .orderBy("label")
        .take(MAX_DOMAINS + 1)
    )
    if len(totals) > MAX_DOMAINS:
        raise ValueError(f"There are more than {MAX_DOMAINS} domains.")
    domains, doc_counts, word_counts = zip(*(totals or [(UNKNOWN_DOMAIN, 1, 0)]))

    def log_likelihood(domain: str, total_words: int) -> Column:
        occurrences = F.sum(when(col("label") == domain, col("words")).otherwise(0))
        return log((occurrences + SMOOTHING) / (total_words + SMOOTHING * WORD_BUCKETS))

    likelihoods = counts.groupBy("bucket").agg(
        array(*map(log_likelihood, domains, word_counts)).alias("likelihoods")
    )
    return DomainModel(
        domains, np.log(np.divide(doc_counts, sum(doc_counts))).tolist(), likelihoods
    )


def compute_domain_posteriors(docs: DataFrame, model: DomainModel) -> DataFrame:
    """Return ``key``, ``doc_id``, ``n_rows``, ``n_tokens`` and ``posteriors`` per unique document.

    Words are far from independent, so the log-likelihood of n words is divided by sqrt(n). A null
    or empty text has no tokens, and its posteriors equal the priors.
    """
    domain_indices = range(len(model.domains))
    log_likelihoods = [
        coalesce(F.sum(col("likelihoods")[i]), lit(0.0)) for i in domain_indices
    ]
    n_rows = count_if("opens_text")
    n_tokens = call_function("div", count("bucket"), n_rows)
    damping = n_rows * sqrt(greatest(n_tokens, lit(1)))
    scores = [
        prior + total / damping
        for prior, total in zip(model.log_priors, log_likelihoods)
    ]
    return (
        _explode_word_buckets(
            docs.select(document_key().alias("key"), "text").select("key.*", "text")
        )
        .join(broadcast(model.likelihoods), "bucket", "left")
        .groupBy("anonymous", "id", "text_hash")
        .agg(
            n_rows.alias("n_rows"),
            n_tokens.alias("n_tokens"),
            array(*scores).alias("scores"),
        )
        .withColumn("odds", transform("scores", lambda x: exp(x - array_max("scores"))))
        .select(
            struct("anonymous", "id", "text_hash").alias("key"),
            when(~col("anonymous"), col("id")).alias("doc_id"),
            "n_rows",
            "n_tokens",
            transform("odds", lambda x: x / _array_sum(col("odds"))).alias(
                "posteriors"
            ),
        )
    )


def fit_sampling_rates(
    doc_posteriors: DataFrame,
    weights: Sequence[float],
    epochs: float = 1.0,
    max_rate: float = math.inf,
    tolerance: float = 1e-4,
    max_steps: int = 40,
    domains: Sequence[str] | None = None,
) -> DataFrame:
    """Add a non-negative sampling ``rate`` to the output of ``compute_domain_posteriors``.

    The token budget, ``epochs`` times the corpus size, bounds the mixture and is split into domain
    targets by ``weights``. If the posteriors or ``max_rate`` make the targets infeasible, the rates
    are a least-squares fit. A ``MissedTargets`` warning lists any ``domains`` (by index if unnamed)
    that miss their target by more than ``tolerance`` times the corpus size.

    Residuals are weighted by the inverse Gram matrix of the posteriors. This makes a step size of 1
    safe, and one step suffices unless rates hit a bound, in which case momentum speeds convergence.
    Each step is one aggregation. Rates are recomputed from the step history, so no data is rewritten.
    """
    if min(weights) < 0 or epochs < 0:
        raise ValueError("Weights and epochs cannot be negative.")
    doc_posteriors = materialize(doc_posteriors)
    posterior_cols = [col("posteriors")[i] for i in range(len(weights))]

    def sum_expected_tokens(factors: Column) -> np.ndarray:
        """Sum ``tokens * factor * posterior`` over all documents, for each factor and domain."""
        exploded = doc_posteriors.select(
            "*", posexplode(factors).alias("place", "factor")
        )
        tokens = col("n_rows") * col("n_tokens") * col("factor")
        sums = exploded.groupBy("place").agg(
            *[F.sum(tokens * posterior) for posterior in posterior_cols]
        )
        return np.array([row[1:] for row in sorted(sums.collect())]).reshape(
            -1, len(weights)
        )

    gram = sum_expected_tokens(col("posteriors"))
    corpus_totals = gram.sum(axis=0)
    initial_rate = float(min(epochs, max_rate))
    steps = []
    targets = epochs * corpus_totals.sum() * np.divide(weights, sum(weights) or 1)
    abs_tolerance = tolerance * corpus_totals.sum()
    totals = lookahead_totals = initial_rate * corpus_totals
    while len(steps) < max_steps and np.abs(targets - totals).max() > abs_tolerance:
        steps.append(
            (np.linalg.pinv(gram, 1e-9) @ (targets - lookahead_totals)).tolist()
        )
        new_totals, lookahead_totals = sum_expected_tokens(
            _rates_after_steps(initial_rate, steps, max_rate)
        )
        totals, max_change = new_totals, np.abs(new_totals - totals).max()
        if max_change * max_steps <= abs_tolerance:
            break
    missed_targets = [
        f"domain {name} gets {total:.1f} of {target:.1f} tokens ({total - target:+.1f})"
        for name, total, target in zip(domains or range(len(weights)), totals, targets)
        if abs(total - target) > abs_tolerance
    ]
    if missed_targets:
        warnings.warn(
            f"The mixture misses its targets: {'; '.join(missed_targets)}.",
            MissedTargets,
            2,
        )
    return doc_posteriors.withColumn(
        "rate", _rates_after_steps(initial_rate, steps, max_rate)[0]
    )


def plan_mixture(
    docs: DataFrame,
    model: DomainModel,
    weights: Mapping[str, float],
    default_weight: float = 1.0,
    epochs: float = 1.0,
    max_rate: float = math.inf,
    seed: int = 0,
) -> DataFrame:
    """Return domain posteriors with the fitted ``rate`` and its stochastic rounding, ``n_copies``.

    Domains missing from ``weights`` get ``default_weight``, and domains unknown to the model are
    ignored. Rows with the same id and text collapse to one row, weighted by ``n_rows``, and share
    one random draw. Null ids are treated like any other id. Other columns are ignored, and empty
    input gives empty output. Rates have no upper bound unless ``max_rate`` is set. Unmet targets
    are reported in a ``MissedTargets`` warning.
    """
    domain_weights = [weights.get(domain, default_weight) for domain in model.domains]
    uniform_draw = hash_partition_id(1 << 32, "key", lit(seed)) / (1 << 32)
    rates = fit_sampling_rates(
        compute_domain_posteriors(docs, model),
        domain_weights,
        epochs,
        max_rate,
        domains=model.domains,
    )
    return rates.withColumn("n_copies", floor(col("rate") + uniform_draw).cast("int"))


def sample_mixture(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Emit each row of ``docs`` ``n_copies`` times per ``plan_mixture``, keeping all columns."""
    copy_counts = plan.select("key", "n_copies").filter(col("n_copies") > 0)
    return (
        wrap_rows_with_key(docs)
        .join(copy_counts.hint("shuffle_hash"), "key")
        .select("row", explode(sequence(lit(1), "n_copies")))
        .select("row.*")
    )


def _explode_word_buckets(docs: DataFrame) -> DataFrame:
    """Explode ``text`` into word hash buckets, keeping other columns. Blank texts yield null."""
    other_cols = docs.drop("text").columns
    words = posexplode(split(text_or_empty(), r"\s+")).alias("place", "word")
    return docs.select(*other_cols, words).select(
        *other_cols,
        (col("place") == 0).alias("opens_text"),
        when(col("word") != "", hash_partition_id(WORD_BUCKETS, "word")).alias(
            "bucket"
        ),
    )


def _rates_after_steps(
    start: float, steps: list[list[float]], max_rate: float
) -> Column:
    """Replay the gradient steps and return a document's rate and its momentum lookahead point."""

    def apply_step(rates: Column, step: Column) -> Column:
        updates = zip_with(
            "posteriors", step["pushes"], lambda posterior, delta: posterior * delta
        )
        rate = least(
            greatest(rates[1] + _array_sum(updates), lit(0.0)), lit(float(max_rate))
        )
        return array(rate, rate + step["momentum"] * (rate - rates[0]))

    step_records = [
        {"pushes": deltas, "momentum": n / (n + 3)} for n, deltas in enumerate(steps)
    ]
    schema = "array<struct<pushes: array<double>, momentum: double>>"
    initial_rates = lit([start, start]).cast("array<double>")
    return aggregate(
        from_json(lit(json.dumps(step_records)), schema), initial_rates, apply_step
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
