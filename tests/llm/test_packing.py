"""Test that chunks match the tokenizer output and packed sequences are valid and nearly full."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmart.llm import packing_plan, queries
from starmart.llm.packing import assemble_sequences, pack_pieces
from starmart.llm.tokens import tokenize_documents
from tests.llm.support import corpus, make_edge_case_rows, prose, read_sample_documents
from tests.support import get_extract_dir, make_dataframe, sort_rows, rows

TOKENIZER_PATH = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


def reference_chunks(
    documents, capacity: int, tokenizer_file: str = TOKENIZER_PATH
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    chunks = []
    for doc_id, text in documents:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = np.array(token_ids[start : start + capacity], "<u4")
            chunks.append((doc_id, chunk_index, start, len(chunk), chunk.tobytes()))
    return sort_rows(chunks)


def get_sequence_lengths(placements) -> list[int]:
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return list(sequence_lengths.values())


@pytest.mark.parametrize(
    ("file", "by_word"), [(queries.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_chunks_match_full_text_tokenization(spark, file, by_word):
    texts = ["It's 'S a<|endoftext|>b", "ΟΔΟΣ İ e ́ a b\x1cc d\x85e", "12 3.5!? \r\n"]
    rng = Random(1)
    characters = [*map(chr, range(0x600)), *"aeIs.,' " * 150]
    texts += ["".join(rng.choices(characters, k=3000)) for _ in range(20)]
    documents = [*make_edge_case_rows(), *enumerate(texts)]
    file = os.path.join(os.environ["TOKENIZER_DIR"], file)
    chunks = tokenize_documents(corpus(spark, documents), file, 64, 1, by_word)
    assert rows(chunks) == reference_chunks(documents, 64, file)


@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 300]), min_size=1, max_size=40))
@settings(deadline=None, max_examples=60, database=None)
def test_plan_assigns_each_chunk_exactly_once(counts):
    slots = packing_plan.plan_slots(
        np.array([0, *counts]), max_depth=4, patterns_per_length=3
    )
    placements = [
        (
            slot.first_sequence + sequence,
            slot.first_offset + position * slot.length,
            slot.length,
        )
        for slot in slots
        for sequence in range(slot.sequences)
        for position in range(slot.abreast)
    ]
    assert Counter(length for *_, length in placements) == Counter(
        dict(enumerate(counts, 1))
    )
    assert max(get_sequence_lengths(placements), default=0) <= len(counts)


def test_fitted_patterns_use_fewer_sequences_when_best_fit_is_suboptimal():
    histogram = np.bincount([4, 3, 3], minlength=11) * 6_000_000_000

    def count_sequences(slots) -> int:
        return max(slot.first_sequence + slot.sequences for slot in slots)

    assert (
        count_sequences(packing_plan._pack_residuals(histogram.tolist(), 0))
        == 7_000_000_000
    )
    assert count_sequences(packing_plan.plan_slots(histogram, 8, 3)) == 6_000_000_000


def test_assembled_sequences_contain_every_chunk(spark):
    documents = [(doc_id, prose(doc_id, doc_id % 30)) for doc_id in range(120)] * 2
    packed = pack_pieces(
        tokenize_documents(corpus(spark, documents), TOKENIZER_PATH, 32, 1, True), 32
    )
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    for chunk in packed.collect():
        assert (
            sequences[chunk.sequence_id].ids[4 * chunk.offset :].startswith(chunk.ids)
        )
    lengths = [length for row in sequences.values() for length in row.lengths]
    assert sorted(lengths) == sorted(
        chunk[3] for chunk in reference_chunks(documents, 32)
    )
    assert len(sequences) <= 1.02 * sum(lengths) / 32 + 1


def test_chunks_with_invalid_length_are_unassigned(spark):
    chunks = [(length, "kept", "old", "kept") for length in (None, 0, 9, 8)]
    schema = "length int, row_id string, offset string, number string"
    assert rows(pack_pieces(make_dataframe(spark, schema, chunks), 8)) == [
        (None, "kept", "kept", None, None),
        (0, "kept", "kept", None, None),
        (8, "kept", "kept", 0, 0),
        (9, "kept", "kept", None, None),
    ]


def test_empty_input_returns_no_chunks(spark):
    assert pack_pieces(
        tokenize_documents(corpus(spark, []), TOKENIZER_PATH, 8, 1), 8
    ).isEmpty()


def test_packed_pieces_query_uses_near_optimal_sequence_count(spark):
    packed = queries.packed_pieces(spark, get_extract_dir("sf0.001")).collect()
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in reference_chunks(read_sample_documents(), 4096)
    ]
    assert sort_rows([row[:5] for row in packed]) == expected
    lengths = get_sequence_lengths(
        (row.sequence_id, row.offset, row.length) for row in packed
    )
    assert max(lengths) <= 4096
    assert len(lengths) <= sum(lengths) // 4096 + 2
