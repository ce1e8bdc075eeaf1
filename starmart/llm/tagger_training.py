"""Train the tagger on labelled spans using CRF likelihood, backpropagation and Adam."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

from starmart.llm.tagger import NUM_SYMBOLS, Tagger, text_to_symbols

EMBEDDING_SIZE = 7
HIDDEN_SIZE = 12
BATCH_WINDOWS = 48
WINDOW_CHARS = 64
LEARNING_RATE = 0.03


class TrainingExample(NamedTuple):
    """A text and its labelled spans as ``(start, end, kind)`` tuples."""

    text: str
    spans: Sequence[tuple[int, int, str]]


def train_tagger(
    examples: Iterable[TrainingExample],
    kinds: Sequence[str],
    steps: int = 500,
    seed: int = 0,
) -> Tagger:
    """Train a tagger on randomly sampled windows of the examples.

    Spans are rare, so half the windows are centred on one. The rest oversample rare character
    patterns outside any span, since those are the hard negatives.
    """
    rng = np.random.default_rng(seed)
    symbols, tags = _encode_examples(examples, kinds)
    tagger = init_tagger(kinds, rng)
    sample_weights = np.where(tags == 0, _symbol_rarity(symbols), 0)
    sample_weights[tags > 0] = sample_weights.sum() / max(1, np.count_nonzero(tags))
    batches = rng.choice(
        len(tags), (steps, BATCH_WINDOWS), p=sample_weights / sample_weights.sum()
    )
    # Carry the LSTM state across batches to simulate being in the middle of a long text.
    state = np.zeros((2, 2, HIDDEN_SIZE, BATCH_WINDOWS), np.float32)
    exp_avg, exp_avg_sq = {}, {}
    for step, centres in enumerate(batches, 1):
        indices = (
            centres + np.arange(WINDOW_CHARS)[:, None] - WINDOW_CHARS // 2
        ) % len(tags)
        lr = LEARNING_RATE * min(1.0, 3 * (1 - step / (steps + 1)))
        _, grads = loss_and_gradients(tagger, symbols[indices], tags[indices], state)
        for name, grad in grads.items():
            exp_avg[name] = 0.9 * exp_avg.get(name, 0) + 0.1 * grad
            exp_avg_sq[name] = 0.98 * exp_avg_sq.get(name, 0) + 0.02 * grad**2
            denom = np.sqrt(exp_avg_sq[name] / (1 - 0.98**step)) + 1e-6
            getattr(tagger, name)[:] -= lr * exp_avg[name] / (1 - 0.9**step) / denom
    return tagger


def _symbol_rarity(symbols: np.ndarray) -> np.ndarray:
    """Score each symbol by the rarity of the trigram centred on it, treating all letters as equal."""
    is_letter = (symbols >= ord("a")) & (symbols <= ord("z"))
    patterns = np.where(is_letter, NUM_SYMBOLS - 1, symbols.astype(int))
    patterns = (np.roll(patterns, 1) * NUM_SYMBOLS + patterns) * NUM_SYMBOLS + np.roll(
        patterns, -1
    )
    return np.bincount(patterns)[patterns] ** -0.7


def init_tagger(kinds: Sequence[str], rng: np.random.Generator) -> Tagger:
    def init_weights(std: float, *shape: int) -> np.ndarray:
        return rng.normal(0, std, shape).astype(np.float32)

    num_tags = 2 * len(kinds) + 1
    lstm = init_weights(0.2, 2, 4 * HIDDEN_SIZE, HIDDEN_SIZE + EMBEDDING_SIZE + 1)
    lstm[:, HIDDEN_SIZE : 2 * HIDDEN_SIZE, -1] += 0.5
    return Tagger(
        kinds,
        embedding=init_weights(0.3, EMBEDDING_SIZE, NUM_SYMBOLS),
        lstm=lstm,
        output=init_weights(0.2, 2, num_tags, HIDDEN_SIZE),
        output_bias=init_weights(0, num_tags, 1),
        transitions=init_weights(0, num_tags, num_tags),
    )


def _encode_examples(
    examples: Iterable[TrainingExample], kinds: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    symbols, tags = [], []
    for text, spans in [TrainingExample("", []), *examples]:
        symbols.append(text_to_symbols(text + "\n" * (1 + len(text) % 8)))
        tags.append(np.zeros(len(symbols[-1]), np.int8))
        for start, end, kind in spans:
            tags[-1][start:end] = 2 * kinds.index(kind) + 2
            tags[-1][start] = 2 * kinds.index(kind) + 1
    return np.concatenate(symbols), np.concatenate(tags)


def loss_and_gradients(
    tagger: Tagger, symbols: np.ndarray, tags: np.ndarray, state: np.ndarray
) -> tuple[float, dict[str, np.ndarray]]:
    """Return the negative log likelihood of ``tags`` and its gradients. Updates ``state`` in place."""
    hidden, cell = state
    size, (steps, batch_size) = cell.shape[1], symbols.shape
    input_ids = np.stack([symbols, symbols[::-1]], axis=1)
    inputs = np.ones((steps + 1, 2, tagger.lstm.shape[2], batch_size), cell.dtype)
    inputs[:-1, :, size:-1] = tagger.embedding[:, input_ids].transpose(1, 2, 0, 3)
    inputs[0, :, :size] = hidden
    gates, cell_states = [], [cell.copy()]
    for step in range(steps):
        gates.append(
            _lstm_step(tagger.lstm, inputs[step], cell, inputs[step + 1, :, :size])
        )
        cell_states.append(cell.copy())
    hidden_states = inputs[1:, :, :size]
    hidden[:] = hidden_states[-1]

    direction_scores = tagger.output @ hidden_states
    scores = direction_scores[:, 0] + direction_scores[::-1, 1] + tagger.output_bias
    loss, d_scores, d_transitions = _crf(scores, tagger.transitions, tags)
    d_direction_scores = np.stack([d_scores, d_scores[::-1]], axis=1)
    d_hidden_states = tagger.output.mT @ d_direction_scores
    d_gates = _backprop_through_time(
        tagger.lstm[:, :, :size],
        np.stack(gates),
        np.stack(cell_states),
        d_hidden_states,
    )
    d_embedded = np.moveaxis(tagger.lstm[:, :, size:-1].mT @ d_gates, 2, 0)
    return loss, {
        "embedding": np.stack(
            [np.bincount(input_ids.ravel(), d.ravel(), NUM_SYMBOLS) for d in d_embedded]
        ),
        "lstm": (d_gates @ inputs[:-1].mT).sum(axis=0),
        "output": (d_direction_scores @ hidden_states.mT).sum(axis=0),
        "output_bias": d_scores.sum(axis=(0, 2))[:, None],
        "transitions": d_transitions,
    }


def _lstm_step(
    weights: np.ndarray, inputs: np.ndarray, cell: np.ndarray, hidden: np.ndarray
):
    """Update ``cell`` and ``hidden`` in place. Returns the input, forget, output and candidate gates."""
    size = cell.shape[1]
    gates = weights @ inputs
    np.tanh(gates, out=gates)
    gates[:, : 3 * size] *= 0.5
    gates[:, : 3 * size] += 0.5
    cell *= gates[:, size : 2 * size]
    cell += gates[:, :size] * gates[:, 3 * size :]
    np.multiply(np.tanh(cell), gates[:, 2 * size : 3 * size], out=hidden)
    return gates


def _crf(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the CRF loss and gradients (expected minus observed counts) by scaled forward-backward."""
    scores = scores - scores.max(axis=1, keepdims=True)
    emissions = np.exp(scores)
    exp_transitions = np.exp(transitions)
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    scales = np.empty_like(emissions[:, :1])
    for step in range(len(scores)):
        if step:
            forward[step] *= exp_transitions.T @ forward[step - 1]
        scales[step] = forward[step].sum(axis=0)
        forward[step] /= scales[step]
    emissions /= scales
    for step in range(len(scores) - 1, 0, -1):
        backward[step - 1] = exp_transitions @ (emissions[step] * backward[step])

    observed = (tags[:, None] == np.arange(len(exp_transitions))[:, None]).astype(
        scores.dtype
    )
    observed_transitions = (observed[:-1] @ observed[1:].mT).sum(axis=0)
    expected_transitions = exp_transitions * (
        forward[:-1] @ (emissions * backward)[1:].mT
    ).sum(axis=0)
    loss = (
        np.log(scales).sum()
        - (observed * scores).sum()
        - (observed_transitions * transitions).sum()
    )
    return (
        float(loss),
        forward * backward - observed,
        expected_transitions - observed_transitions,
    )


def _backprop_through_time(
    recurrent_weights: np.ndarray,
    gates: np.ndarray,
    cell_states: np.ndarray,
    d_hidden_states: np.ndarray,
) -> np.ndarray:
    """Return the gradient with respect to the gate pre-activations at each time step."""
    input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
    tanh_cells = np.tanh(cell_states[1:])
    dh_dc = output_gate * (1 - tanh_cells**2)
    d_gates = np.concatenate(
        [
            2 * input_gate * (1 - input_gate) * candidate,
            2 * forget_gate * (1 - forget_gate) * cell_states[:-1],
            2 * output_gate * (1 - output_gate) * tanh_cells,
            (1 - candidate**2) * input_gate,
        ],
        axis=2,
    )
    transposed_weights = np.ascontiguousarray(recurrent_weights.mT)
    d_hidden = d_cell = np.zeros_like(cell_states[0])
    for step in reversed(range(len(gates))):
        d_hidden = d_hidden + d_hidden_states[step]
        d_cell = d_cell + d_hidden * dh_dc[step]
        d_gates[step] *= np.concatenate([d_cell, d_cell, d_hidden, d_cell], axis=1)
        d_hidden = transposed_weights @ d_gates[step]
        d_cell = d_cell * forget_gate[step]
    return d_gates
