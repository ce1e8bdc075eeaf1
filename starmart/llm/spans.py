"""Find, list and replace text spans. Offsets are in code points, and end offsets are exclusive."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, concat_ws, sha2, size, transform


class Rule(NamedTuple):
    """A rule selecting the leftmost non-overlapping matches of ``pattern`` that satisfy ``accept``.

    ``hint`` is an RE2 prefilter that must match every text containing an accepted match. Arrow
    evaluates it in one fast pass, so most texts skip the backtracking search.
    """

    kind: str
    pattern: str
    hint: str
    accept: Callable[[regex.Match], bool] = bool


def find_matches(
    texts: pa.Array, rules: Sequence[Rule]
) -> Iterator[tuple[int, Rule, regex.Match]]:
    """Yield the row index, rule and match for every span in ``texts``, skipping nulls."""
    for rule in rules:
        pattern = regex.compile(rule.pattern, regex.ASCII)
        for row in find_matching_rows(texts, rule.hint):
            for match in filter(rule.accept, pattern.finditer(texts[row].as_py())):
                yield row, rule, match


def find_matching_rows(texts: pa.Array, pattern: str) -> list[int]:
    has_match = pc.match_substring_regex(texts, pattern).fill_null(False)
    return np.flatnonzero(has_match.to_numpy(zero_copy_only=False)).tolist()


def span_summary_columns(spans: Column, base_kinds: Sequence[str]) -> list[Column]:
    """Summarize an ordered array of ``kind``, ``start``, ``end`` and ``is_base`` structs.

    Returns the columns ``n_<kind>`` and ``base_sha256`` for the base spans, and ``spans``, which
    lists all spans as comma-separated ``kind:start:end`` entries.
    """

    def format_spans(span_array: Column) -> Column:
        entries = transform(
            span_array, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    def count_base_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    base_spans = F.filter(spans, lambda span: span["is_base"])
    return [
        *[count_base_spans(kind).alias(f"n_{kind}") for kind in base_kinds],
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
