"""Score the toxicity of deobfuscated text.

The features (``cues``) of a text are its words and their stems. Spark computes each feature's
document frequency in toxic and clean examples, and a sparse logistic regression is fitted on the
most discriminative ones. Weights are non-negative, so harmless words cannot offset an insult.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, count_if, desc, log, xxhash64

from starmart.llm.arrays import (
    HASH_MULTIPLIER,
    iter_text_chunks,
    to_code_points,
    offsets,
    find_true_runs,
)
from starmart.llm.char_model import DIGIT, Alphabet, CharModel, train_char_model
from starmart.llm.corpus import sample_labelled_docs, text_or_empty
from starmart.llm.deobfuscation import Deobfuscator
from starmart.runtime import materialize_and_measure

THRESHOLD = 0.7
STEM_LENGTHS = range(4, 8)
CHUNK_BYTES = 1 << 19
MIN_LIFT = 3.0
L1_PENALTY = 0.1
L2_PENALTY = 0.01
MAX_ITERATIONS = 1000


@dataclass(frozen=True)
class ToxicityModel:
    """Broadcast ``CharModel`` counts, sorted feature hashes (``cues``) and regression coefficients."""

    language: Broadcast
    cues: np.ndarray
    weights: np.ndarray
    bias: float


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 20_000,
    max_features: int = 4096,
) -> ToxicityModel:
    """Train the character language model on all ``docs`` and the classifier on ``labels.toxic``.

    The classifier uses only the texts of at most ``max_training_rows`` labelled documents, and at
    most ``max_features`` features. Null labels are ignored, and a document with conflicting labels
    counts as toxic. Without examples of both classes, no text scores above 0.5.
    """
    char_counts = docs.sparkSession.sparkContext.broadcast(
        train_char_model(docs).counts
    )
    examples = sample_labelled_docs(docs, labels, "toxic", max_training_rows).select(
        deobfuscate_text(char_counts).alias("text"),
        (col("label").cast("int") > 0).alias("toxic"),
    )
    examples, (num_toxic, num_clean) = materialize_and_measure(
        examples, array(count_if("toxic"), count_if(~col("toxic")))
    )
    features = _select_features(examples, num_toxic, num_clean, max_features)
    weights, bias = fit_regression(
        *_build_feature_matrix(examples, features), len(features)
    )
    return ToxicityModel(char_counts, features[weights > 0], weights[weights > 0], bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 that depends only on the document's full text.

    Null and empty texts get the minimum score, the same as a text with no matching features. Every
    row is returned regardless of its id. Other columns are ignored, and empty input gives empty output.
    """
    return docs.select("doc_id", _score(model).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns unchanged."""
    return docs.filter(_score(model) < threshold)


def deobfuscate_text(char_counts: Broadcast) -> Column:
    """Return the deobfuscated ``text`` column, using broadcast ``CharModel`` counts."""

    @arrow_udf("string")
    def deobfuscate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        deobfuscator = Deobfuscator(CharModel(char_counts.value))
        for texts in batches:
            parts = (
                deobfuscator.restore(chunk.to_pylist())
                for chunk in iter_text_chunks(texts, CHUNK_BYTES)
            )
            yield pa.chunked_array(parts, pa.string()).combine_chunks()

    return deobfuscate(text_or_empty())


def _score(model: ToxicityModel) -> Column:
    @arrow_udf("double")
    def predict_toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        deobfuscator = Deobfuscator(CharModel(model.language.value))
        for texts in batches:
            weighted_sums = [np.empty(0)]
            for chunk in iter_text_chunks(texts, CHUNK_BYTES):
                deobfuscated = deobfuscator.restore(chunk.to_pylist())
                rows, columns, values = _extract_features(
                    deobfuscator.alphabet, deobfuscated, model.cues
                )
                weighted_sums.append(
                    np.bincount(rows, model.weights[columns] * values, len(chunk))
                )
            yield pa.array(_sigmoid(model.bias + np.concatenate(weighted_sums)))

    return predict_toxicity(text_or_empty())


def _cues(
    alphabet: Alphabet, texts: Sequence[str]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and feature hashes, first for whole words and then for each stem length."""
    symbols = alphabet.symbols(to_code_points(" ".join(texts)))
    starts, ends = find_true_runs(symbols > ord(DIGIT))
    word_counts = np.diff(
        np.searchsorted(starts, offsets([len(text) + 1 for text in texts]))
    )
    rows = np.repeat(np.arange(len(texts)), word_counts)
    lengths = ends - starts

    # Pack four symbols per uint64. A word's hash covers its first eight symbols, last four and length.
    packed = np.ndarray(len(symbols) + 5, "<u8", np.pad(symbols, (0, 8)), strides=(2,))
    masks = np.array([(1 << 16 * count) - 1 for count in range(5)], np.uint64)
    head = packed[starts] & masks[np.minimum(lengths, 4)]
    head = _mix_hash(_mix_hash(head))
    body = packed[starts + 4] & masks[np.clip(lengths - 4, 0, 4)]
    tail = packed[np.maximum(ends - 4, 0)] * (lengths > 8) + lengths.view(np.uint64)
    yield rows, _mix_hash(_mix_hash(head + body) + tail).view(np.int64)
    for stem_length in STEM_LENGTHS:
        eligible = np.flatnonzero(lengths >= stem_length)
        rows = rows[eligible]
        lengths = lengths[eligible]
        head = head[eligible]
        body = body[eligible]
        yield rows, _mix_hash(head + (body & masks[stem_length - 4])).view(np.int64)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    return (values ^ values >> 31) * HASH_MULTIPLIER


def _extract_features(
    alphabet: Alphabet, texts: Sequence[str], features: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, index into ``features`` and value of each feature found in a text.

    The value is the term count, scaled so that one occurrence in a hundred words is 1. It is
    normalised by the square root of the text length, approaching the length itself for very long
    texts, where features also match by chance.
    """
    prefilter = np.zeros(1 << 18, bool)
    prefilter[features >> 46] = True
    word_counts, matches = None, []
    for rows, hashes in _cues(alphabet, texts):
        if word_counts is None:
            word_counts = np.bincount(rows, minlength=len(texts))
        candidates = np.flatnonzero(prefilter[hashes >> 46])
        positions = np.searchsorted(features, hashes[candidates])
        is_match = features.take(positions, mode="clip") == hashes[candidates]
        matches.append(rows[candidates[is_match]] * len(features) + positions[is_match])
    flat_idx, counts = np.unique(np.concatenate(matches), return_counts=True)
    row_idx, feature_idx = np.divmod(flat_idx, max(1, len(features)))
    return (
        row_idx,
        feature_idx,
        counts
        / np.sqrt(
            (word_counts[row_idx] + 50) / 150 * (1 + word_counts[row_idx] / 5000)
        ),
    )


def _select_features(
    examples: DataFrame, num_toxic: int, num_clean: int, max_features: int
) -> np.ndarray:
    """Return the sorted hashes of the features most strongly associated with toxic examples."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        alphabet = Alphabet()
        for batch in batches:
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
            for label in (False, True):
                for texts in iter_text_chunks(
                    batch["text"].filter(is_toxic == label), 4 * CHUNK_BYTES
                ):
                    for rows, hashes in _cues(alphabet, texts.to_pylist()):
                        dict_array = pa.array(hashes).dictionary_encode()
                        size = max(1, len(dict_array.dictionary))
                        unique_pairs = (
                            pa.array(rows * size + dict_array.indices.to_numpy())
                            .unique()
                            .to_numpy()
                        )
                        doc_freq = np.bincount(unique_pairs % size)
                        columns = [
                            dict_array.dictionary,
                            doc_freq * label,
                            doc_freq * (not label),
                        ]
                        yield pa.record_batch(columns, ["cue", "toxic", "clean"])

    lift = F.sum("toxic") / max(num_toxic, 1) / ((F.sum("clean") + 1) / (num_clean + 1))
    top_features = (
        examples.mapInArrow(count_doc_frequencies, "cue long, toxic long, clean long")
        .groupBy("cue")
        .agg(F.sum("toxic").alias("toxic"), lift.alias("lift"))
        .filter((col("toxic") > 1) & (col("lift") >= MIN_LIFT))
        .orderBy(desc(col("toxic") * log("lift")), "cue")
        .take(max_features)
    )
    return np.sort(np.array([row.cue for row in top_features], np.int64))


def _build_feature_matrix(
    examples: DataFrame, features: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the labels and a COO sparse matrix (rows, columns, values) in deterministic order."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alphabet = Alphabet()
        for batch in batches:
            row_offset = 0
            for texts in iter_text_chunks(batch["text"], CHUNK_BYTES):
                row_idx, *entries = _extract_features(
                    alphabet, texts.to_pylist(), features
                )
                list_offsets = np.searchsorted(row_idx, np.arange(len(texts) + 1))
                list_arrays = [
                    pa.ListArray.from_arrays(list_offsets, values) for values in entries
                ]
                label_batch = batch.select(["toxic", "draw"]).slice(
                    row_offset, len(texts)
                )
                yield label_batch.append_column("cues", list_arrays[0]).append_column(
                    "strengths", list_arrays[1]
                )
                row_offset += len(texts)

    table = (
        examples.withColumn("draw", xxhash64("text", "toxic"))
        .mapInArrow(
            featurize,
            "toxic boolean, draw long, cues array<long>, strengths array<double>",
        )
        .toArrow()
        .sort_by("draw")
    )
    columns = table["cues"].combine_chunks()
    values = table["strengths"].combine_chunks()
    rows = columns.value_parent_indices()
    return tuple(
        map(np.asarray, (table["toxic"], rows, columns.flatten(), values.flatten()))
    )


def fit_regression(
    labels: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    size: int,
) -> tuple[np.ndarray, float]:
    """Fit a non-negative, L1-penalised logistic regression on a sparse matrix, with bias at most 0.

    Uses greedy coordinate descent: each step updates the weight with the largest estimated gain.
    A stem that explains many examples is therefore selected before the incidental words in those
    examples, which then have no residual left to fit.
    """
    weights = np.zeros(size)
    weighted_sums = np.zeros(len(labels))
    bias = 0.0
    for _ in range(MAX_ITERATIONS):
        probs = _sigmoid(bias + weighted_sums)
        bias_grad = (labels - probs).sum() - L2_PENALTY * bias
        bias = min(
            0.0,
            bias
            + np.clip(bias_grad / ((probs * (1 - probs)).sum() + L2_PENALTY), -1, 1),
        )

        probs = _sigmoid(bias + weighted_sums)
        grad = np.bincount(columns, (labels - probs)[rows] * values, size)
        grad = grad - L1_PENALTY - L2_PENALTY * weights
        hessian_diag = (
            np.bincount(columns, (probs * (1 - probs))[rows] * values**2, size)
            + L2_PENALTY
        )
        delta = np.maximum(np.clip(grad / hessian_diag, -1, 1), -weights)
        gain = grad * delta - hessian_diag * delta**2 / 2
        if gain.max(initial=0) > 1e-3:
            best = gain.argmax()
            weights[best] += delta[best]
            weighted_sums[rows[columns == best]] += (
                delta[best] * values[columns == best]
            )
        elif abs(bias_grad) < 1e-2:
            break
    return weights, float(bias)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
