"""A character-level bidirectional LSTM with CRF transitions (Lample et al., 2016), in NumPy.

Tags use BIO encoding: 0 is outside any span, ``2k + 1`` begins a span of kind k and ``2k + 2``
continues it. The batch is the last array axis, and the two directions are stacked on their own axis.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starmart.llm.arrays import (
    to_code_points,
    offsets,
    concat_ranges,
    run_start_mask,
    find_true_runs,
)

NUM_SYMBOLS = 128
WINDOW_CORE = 384
WINDOW_MARGIN = 24
WINDOW_BATCH_SIZE = 512
PIECE = 128
OPEN_END = -1


def text_to_symbols(text: str) -> np.ndarray:
    """Encode text as lowercase ASCII, with one symbol for all digits and one for all non-ASCII."""
    table = np.frombuffer(bytes(range(NUM_SYMBOLS)).lower(), np.uint8).copy()
    table[ord("0") : ord("9") + 1] = ord("0")
    return table.take(to_code_points(text), mode="clip")


@dataclass
class Tagger:
    """BiLSTM-CRF weights. Each LSTM takes its hidden state, the symbol embedding and a bias input."""

    kinds: Sequence[str]
    embedding: np.ndarray
    lstm: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    transitions: np.ndarray

    def spans(self, texts: Sequence[str]) -> Iterator[tuple[int, int, int, str]]:
        """Yield the row index, start, end and kind of every span in ``texts``.

        Each text is scored in overlapping windows. Every character takes its scores from the
        window that has context on both sides of it. A single best path is then decoded for the
        whole text, so spans can cross window boundaries.
        """
        lengths = np.array([len(text) for text in texts], np.int64)
        window_counts = (lengths + WINDOW_MARGIN - 1) // WINDOW_CORE + 1
        bounds = offsets(window_counts) * WINDOW_CORE
        margin = "\n" * WINDOW_MARGIN
        padded = (text.ljust(size, "\n") for text, size in zip(texts, np.diff(bounds)))
        windows = np.lib.stride_tricks.sliding_window_view(
            text_to_symbols("".join([margin, *padded, margin])),
            WINDOW_CORE + 2 * WINDOW_MARGIN,
        )[::WINDOW_CORE]

        # Arrow's memory pool reuses this large buffer across calls; NumPy would remap it each time.
        shape = WINDOW_CORE, len(self.transitions), len(windows)
        scores = np.ndarray(shape, np.float32, pa.allocate_buffer(4 * np.prod(shape)))
        for batch in np.array_split(
            np.arange(len(windows)), -(-len(windows) // WINDOW_BATCH_SIZE)
        ):
            self.score_cores(windows[batch].T, scores[:, :, batch[0] : batch[-1] + 1])

        positions, tags = viterbi_decode(scores, self.transitions)
        kinds = (tags - 1) // 2
        is_start = (
            (tags % 2 == 1)
            | (np.diff(positions, prepend=-2) > 1)
            | run_start_mask(kinds)
        )
        for start, last, kind in zip(
            positions[is_start], positions[np.roll(is_start, -1)], kinds[is_start]
        ):
            row = int(np.searchsorted(bounds, start, side="right")) - 1
            start = start - bounds[row]
            end = min(last + 1 - bounds[row], lengths[row])
            if start < end:
                yield row, int(start), int(end), self.kinds[kind]

    def score_cores(self, symbols: np.ndarray, scores: np.ndarray) -> None:
        """Fill ``scores`` with emission scores, relative to tag 0, for a batch of window cores.

        This loop runs for every character in the corpus, so it works in place on contiguous arrays.
        Each gate is ``(tanh(x) + 1) / 2``. The division by 2 is deferred, and for the hidden state
        it is folded into the weights.
        """
        hidden_size = self.output.shape[2]
        batch_size = symbols.shape[1]
        lstm = self.lstm * np.where(
            np.arange(self.lstm.shape[2]) < hidden_size, np.float32(0.5), 1
        )
        output = (self.output - self.output[:, :1]) / 2
        embedding = np.pad(self.embedding.T, [(0, 0), (0, 1)], constant_values=1).copy()

        inputs = np.zeros((lstm.shape[2], 2, batch_size), np.float32)
        gates = np.empty((4 * hidden_size, 2, batch_size), np.float32)
        hidden = inputs[:hidden_size]
        cell = np.zeros_like(inputs[:hidden_size])
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4)
        scores[:] = self.output_bias - self.output_bias[0]
        sequences = np.stack([symbols, symbols[::-1]], axis=1)[:-WINDOW_MARGIN].copy()
        for position, step_symbols in enumerate(sequences, -WINDOW_MARGIN):
            inputs[hidden_size:] = embedding.take(step_symbols, axis=0).transpose(
                2, 0, 1
            )
            np.matmul(lstm, inputs.swapaxes(0, 1), out=gates.swapaxes(0, 1))
            np.tanh(gates, out=gates)
            gates[: 3 * hidden_size] += 1
            candidate *= input_gate
            cell *= forget_gate
            cell += candidate
            cell *= 0.5
            np.tanh(cell, out=hidden)
            hidden *= output_gate
            if position >= 0:
                forward, backward = output @ hidden.swapaxes(0, 1)
                scores[position] += forward
                scores[~position] += backward


def viterbi_decode(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and values of the nonzero tags on the best path through all windows.

    ``scores`` is indexed by position, tag and window, and is 0 for tag 0. The best path leaves tag 0
    only for segments that improve its score. An upper bound on that gain prunes nearly all of the
    text, so running Viterbi on the remaining segments gives the same result as a full decode.
    """
    relative_transitions = transitions - transitions[0, 0]
    starts, ends = find_true_runs(_candidate_mask(scores, relative_transitions))
    chunk_counts = -(-(ends - starts) // PIECE)
    chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    chunk_starts = np.repeat(starts, chunk_counts) + chunk_indices * PIECE
    lengths = np.minimum(PIECE, np.repeat(ends, chunk_counts) - chunk_starts)

    last_tags = np.full(len(chunk_starts), OPEN_END)
    is_split = np.repeat(chunk_counts > 1, chunk_counts)
    last_tags[is_split] = _SegmentChunks(
        scores, relative_transitions, chunk_starts[is_split], lengths[is_split]
    ).last_tags(chunk_indices[is_split] == 0)
    prev_tags = np.where(chunk_indices == 0, 0, np.roll(last_tags, 1))
    tags = _SegmentChunks(scores, relative_transitions, chunk_starts, lengths).decode(
        prev_tags, last_tags
    )
    return concat_ranges(starts, ends - starts)[tags > 0], tags[tags > 0]


def _candidate_mask(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return a mask of the positions in any segment whose upper-bound gain over tag 0 is positive."""
    incoming = np.stack([transitions[0, 1:], transitions[1:, 1:].max(axis=0)])[
        :, :, None
    ]
    max_gains = np.empty((2, len(scores), scores.shape[2]), scores.dtype)
    for position, emissions in enumerate(scores):
        np.maximum.reduce(emissions[1:] + incoming, axis=1, out=max_gains[:, position])
    entry_gain, continuation_gain = max_gains.transpose(0, 2, 1).reshape(2, -1)
    cumulative_gain = np.cumsum(continuation_gain, dtype=np.float64)
    best_start = np.maximum.accumulate(entry_gain - cumulative_gain)
    best_end = np.maximum.accumulate(cumulative_gain[::-1])[::-1]
    return best_start + best_end > -transitions[1:, 0].max()


@dataclass(frozen=True)
class _SegmentChunks:
    """Segments split into chunks of bounded length, decoded together as one vectorized batch."""

    scores: np.ndarray
    moves: np.ndarray
    first: np.ndarray
    lengths: np.ndarray

    def _steps(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for step in range(self.lengths.max(initial=0)):
            active = np.flatnonzero(self.lengths > step)
            window, position = np.divmod(self.first[active] + step, len(self.scores))
            yield active, self.scores[position, :, window]

    def last_tags(self, is_segment_start: np.ndarray) -> np.ndarray:
        """Return each chunk's last tag on the best path, using its tag-to-tag path scores."""
        identity = np.where(np.eye(len(self.moves)), 0, -np.inf)
        path_scores = np.tile(identity, (len(self.first), 1, 1))
        for active, emissions in self._steps():
            candidate_scores = path_scores[active, :, :, None] + self.moves
            path_scores[active] = candidate_scores.max(axis=2) + emissions[:, None]

        end_scores = np.zeros(path_scores.shape[:2])
        for chunk, is_start in enumerate(is_segment_start):
            path_scores[chunk] += (identity[0] if is_start else end_scores[chunk - 1])[
                :, None
            ]
            end_scores[chunk] = path_scores[chunk].max(axis=0)
        last_tags = (end_scores + self.moves[:, 0]).argmax(axis=1)
        for chunk in np.flatnonzero(~is_segment_start)[::-1]:
            last_tags[chunk - 1] = path_scores[chunk, :, last_tags[chunk]].argmax()
        return last_tags

    def decode(self, prev_tags: np.ndarray, last_tags: np.ndarray) -> np.ndarray:
        """Return the concatenated tags of all chunks, given each chunk's preceding and last tag."""
        path_scores = np.where(np.eye(len(self.moves))[prev_tags], 0, -np.inf)
        backpointers = []
        for active, emissions in self._steps():
            candidate_scores = path_scores[active, :, None] + self.moves
            backpointers.append(
                (active, candidate_scores.argmax(axis=1).astype(np.int8))
            )
            path_scores[active] = candidate_scores.max(axis=1) + emissions

        tag = np.where(
            last_tags == OPEN_END,
            (path_scores + self.moves[:, 0]).argmax(axis=1),
            last_tags,
        )
        chunk_offsets = offsets(self.lengths)
        tags = np.zeros(chunk_offsets[-1], np.int8)
        for step, (active, predecessors) in reversed(list(enumerate(backpointers))):
            tags[chunk_offsets[active] + step] = tag[active]
            tag[active] = predecessors[np.arange(len(active)), tag[active]]
        return tags
