"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Regex rules match the standard formats. A character-level tagger also scans every text for variants,
such as ``name [at] host [dot] org`` or a phone number without a country code.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, greatest, length, lit, substring
from pyspark.sql.pandas.types import from_arrow_type

from starmart.llm.arrays import iter_text_chunks
from starmart.llm.corpus import hash_partition_id, sample_doc_ids, text_or_empty
from starmart.llm.pii_examples import generate_synthetic_examples
from starmart.llm.spans import Rule, find_matches
from starmart.llm.tagger import WINDOW_CORE, WINDOW_BATCH_SIZE, Tagger
from starmart.llm.tagger_training import TrainingExample, train_tagger

EXCERPT_CHARS = 1000
NUM_SYNTHETIC_EXAMPLES = 8000


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if "0" <= character <= "9"]


def _is_email(value: str) -> bool:
    return bool(
        re.search(
            r"\w ?(?:@|[(\[]at[)\]]) ?[\w-]+ ?(?:\.|[(\[]dot[)\]] ?)\w", value, re.I
        )
    )


def _is_ip(value: str) -> bool:
    octets = [part.lstrip("0") for part in re.split(r"[(\[]?\.[)\]]?", value) if part]
    is_octet = re.compile("1?[0-9]{0,2}|2[0-4][0-9]|25[0-5]").fullmatch
    return len(octets) == 4 and all(map(is_octet, octets))


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15 and bool(
        re.fullmatch(r"(?!\d+$)\+?[ ().0-9-]+", value)
    )


PII_VALIDATORS = {
    "email": _is_email,
    "ip": _is_ip,
    "card": _is_card,
    "phone": _is_phone,
}
PII_KINDS = tuple(PII_VALIDATORS)


def _make_match_validator(kind: str) -> Callable[[regex.Match], bool]:
    return lambda match: PII_VALIDATORS[kind](match[0])


def _char_run_pattern(char_class: str) -> str:
    """Build a ``char_class+`` regex tried once per run; retrying at each position is quadratic."""
    return rf"(?:\G|(?<!{char_class})){char_class}++"


RULES = (
    Rule(
        "email",
        _char_run_pattern("[A-Za-z0-9._%+-]") + r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        "@",
    ),
    Rule(
        "ip",
        _char_run_pattern("[0-9]") + r"(?:\.[0-9]+){3}",
        r"\.[0-9]+\.[0-9]+\.",
        _make_match_validator("ip"),
    ),
    Rule(
        "card",
        r"[0-9](?:[\x20-]?[0-9])+",
        r"[0-9](?:[ -]?[0-9]){11}",
        _make_match_validator("card"),
    ),
    Rule(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        r"\+[0-9]",
        _make_match_validator("phone"),
    ),
)


class Span(NamedTuple):
    start: int
    end: int
    kind: str
    is_base: bool


_SPANS_TYPE = pa.list_(
    pa.struct(zip(Span._fields, [pa.int32(), pa.int32(), pa.string(), pa.bool_()]))
)


def train_pii_tagger(
    docs: DataFrame, max_training_rows: int = 2000, steps: int = 500
) -> Tagger:
    """Train a PII tagger on an unannotated corpus using weak supervision.

    Labels come from rule matches in one excerpt each from at most ``max_training_rows`` documents,
    plus synthetic values in additional formats embedded in corpus text. If real annotations are
    available, call ``train_tagger`` instead.
    """
    text = text_or_empty()
    start = hash_partition_id(greatest(length(text) - EXCERPT_CHARS, lit(1)), text) + 1
    sampled_ids = sample_doc_ids(docs.select("doc_id").distinct(), max_training_rows)
    sample = (
        docs.select("doc_id", "text")
        .join(sampled_ids, "doc_id")
        .groupBy("doc_id")
        .agg(F.max(substring(text, start, EXCERPT_CHARS)))
    )
    excerpts = sorted({excerpt for _, excerpt in sample.collect()})
    labelled = [
        TrainingExample(excerpt, [span[:3] for span in spans])
        for excerpt, spans in zip(
            excerpts, _find_rule_spans(pa.array(excerpts, pa.string()))
        )
    ]
    clean_texts = (example.text for example in labelled if not example.spans)
    return train_tagger(
        [*labelled, *generate_synthetic_examples(clean_texts, NUM_SYNTHETIC_EXAMPLES)],
        PII_KINDS,
        steps,
    )


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` in each full text, ordered by start and then kind.

    A span has ``start``, ``end``, ``kind`` and ``is_base`` (true for rule matches, false for tagger
    predictions). Rule spans may overlap. A tagger span is added only if it overlaps no rule span,
    does not split a word and passes the same digit and range validation.

    Null and empty texts have no spans. Every row is returned regardless of its id. Other columns
    are ignored, and empty input gives empty output.
    """
    spans_col = _apply_span_udf(tagger, lambda _, spans: spans, _SPANS_TYPE)
    return docs.select("doc_id", spans_col.alias("spans"))


def redact_personal_data(
    docs: DataFrame, tagger: Tagger, length_column: str | None = None
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder like ``[EMAIL]``, keeping other columns.

    Overlapping spans merge into one placeholder with the first span's kind. Null texts stay null.
    For redacted rows, ``length_column`` is updated to the new length in code points.
    """
    redacted = _apply_span_udf(tagger, _redact_spans, pa.string())
    updates = {"text": redacted} | (
        {length_column: length(redacted)} if length_column else {}
    )
    return docs.withColumns(
        {name: coalesce(value, name) for name, value in updates.items()}
    )


def _redact_spans(text: str, spans: list[Span]) -> str | None:
    """Return the redacted text, or None if unchanged so most texts aren't sent back to the JVM."""
    parts, cursor = [], 0
    for start, end, kind, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]) if spans else None


def _apply_span_udf(
    tagger: Tagger,
    result_fn: Callable[[str, list[Span]], object],
    result_type: pa.DataType,
) -> Column:
    @arrow_udf(from_arrow_type(result_type))
    def scan_pii(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                result_fn(*text_and_spans)
                for text_and_spans in _find_all_spans(texts, tagger)
            ],
            result_type,
        )

    return scan_pii(text_or_empty())


def _find_rule_spans(texts: pa.Array) -> list[list[Span]]:
    spans_by_row = [[] for _ in range(len(texts))]
    for row, rule, match in find_matches(texts, RULES):
        spans_by_row[row].append(Span(*match.span(), rule.kind, True))
    return spans_by_row


def _find_all_spans(
    texts: pa.Array, tagger: Tagger
) -> Iterator[tuple[str, list[Span]]]:
    for chunk in iter_text_chunks(
        texts, WINDOW_BATCH_SIZE * WINDOW_CORE, overhead=WINDOW_CORE
    ):
        strings, spans_by_row = chunk.to_pylist(), _find_rule_spans(chunk)
        rule_positions = [
            {pos for span in spans for pos in range(span.start, span.end)}
            for spans in spans_by_row
        ]
        for row, start, end, kind in tagger.spans(strings):
            value = strings[row][start:end]
            start, end = end - len(value.lstrip()), start + len(value.rstrip())
            if rule_positions[row].isdisjoint(range(start, end)) and _is_valid_span(
                strings[row], start, end, kind
            ):
                spans_by_row[row].append(Span(start, end, kind, False))
        for text, spans in zip(strings, spans_by_row):
            yield text, sorted(spans, key=lambda span: span.start)


def _is_valid_span(text: str, start: int, end: int, kind: str) -> bool:
    splits_word = any(
        0 < pos < len(text) and text[pos - 1 : pos + 1].isalnum()
        for pos in (start, end)
    )
    return not splits_word and PII_VALIDATORS.get(kind, bool)(text[start:end])
