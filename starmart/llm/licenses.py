"""Detect licenses using conditional compression.

A block that contains a license's text compresses better with that text as the dictionary, even if
it is rewrapped or lightly edited. Templates are ranked by bytes saved. Compression cannot detect a
single significant word change, so candidate templates are then diffed against the block by word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, array_sort, arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from starmart.llm.corpus import text_or_empty
from starmart.llm.license_templates import TEMPLATES, Template
from starmart.llm.spans import find_matching_rows

# Keywords that mark the surrounding text as a candidate for scanning.
LICENSE_HINT_PATTERN = (
    r"(?i)licen[cs]e|copyright|rights\W+reserved|permission|redistribut|public\W+domain"
    r"|creative\W+commons|\bcc\W*(?:by|0)\b"
)
# Words whose presence or absence changes what a license allows, or which license is meant.
NEGATIONS = frozenset({"never", "no", "non", "not"})
SIGNIFICANT_WORDS = NEGATIONS | {
    "affero",
    "commercial",
    "except",
    "lesser",
    "noncommercial",
    "only",
}
# An edit with a net change of at least this many words is treated as a clause rather than a name.
CLAUSE_WORDS = 8

CONTEXT_CHARS = 300
WORD_PATTERN = r"\d+(?:\.\d+)*|[^\W\d_]+"
MIN_COMPRESSION_GAIN = 0.25
# Zstandard skips entropy coding below 64 literals, so a match can grow a block by this many bytes.
# Very short templates therefore cannot be ruled out by their compression savings.
NOISE_BYTES = 32


class LicenseMatch(NamedTuple):
    start: int
    end: int
    license: str
    family: str
    status: str
    saved_bytes: int
    differences: list[str]


_LICENSE_MATCHES_TYPE = pa.list_(
    pa.struct(
        zip(
            LicenseMatch._fields,
            [
                pa.int32(),
                pa.int32(),
                *[pa.string()] * 3,
                pa.int32(),
                pa.list_(pa.string()),
            ],
        )
    )
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    hint_pattern: str = LICENSE_HINT_PATTERN,
    max_edit_ratio: float = 0.15,
) -> DataFrame:
    """Return ``doc_id``, the confirmed ``licenses`` and the ``findings`` for each full text.

    A finding is a span that differs from a template in at most ``max_edit_ratio`` of the template's
    words. It holds code point offsets, the license and its family, the bytes saved by the template,
    the ``differences`` (``-missing`` and ``+added`` words) and a ``status``: ``exact``,
    ``variant``, ``altered`` if a significant word, a version or a whole clause differs, or
    ``partial`` if only the template's opening matches. Only exact and variant findings confirm a
    license.

    Overlapping findings are resolved by most matching words, then fewest differences, then most
    bytes saved, then template order. Null and empty texts have no findings. Every row is returned
    regardless of its id. Other columns are ignored, and empty input gives empty output.
    """

    @arrow_udf(from_arrow_type(_LICENSE_MATCHES_TYPE))
    def find_licenses(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _LicenseScanner(templates, hint_pattern, max_edit_ratio)
        for texts in batches:
            findings = [[] for _ in range(len(texts))]
            for row in find_matching_rows(texts, hint_pattern):
                findings[row] = scanner.scan(texts[row].as_py())
            yield pa.array(findings, _LICENSE_MATCHES_TYPE)

    confirmed = F.filter(
        "findings", lambda finding: finding["status"].isin("exact", "variant")
    )
    return docs.select(
        "doc_id", find_licenses(text_or_empty()).alias("findings")
    ).select(
        "doc_id",
        array_sort(array_distinct(confirmed["license"])).alias("licenses"),
        "findings",
    )


def _normalize_word(word: str) -> str:
    return word.lower().removesuffix(".0")


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    # Pad because Zstandard ignores a dictionary's last few bytes, and very short ones entirely.
    raw_dict = zstandard.ZstdCompressionDict(
        dictionary + bytes(16), zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(level=3, dict_data=raw_dict)


class _CompiledTemplate:
    """A tokenized template or opening, with a compressor that uses it as a raw dictionary."""

    def __init__(
        self, template: Template, wording: str, baseline: zstandard.ZstdCompressor
    ) -> None:
        self.template = template
        self.partial = wording != template.wording
        self.words = [
            _normalize_word(word) for word in re.findall(WORD_PATTERN, wording)
        ]
        text = f" {' '.join(self.words)} ".encode()
        self.compress = _build_compressor(text).compress
        exact_match_saving = len(baseline.compress(text)) - len(self.compress(text))
        self.least_saving = MIN_COMPRESSION_GAIN * exact_match_saving - NOISE_BYTES


class _LicenseScanner:
    def __init__(
        self, templates: Sequence[Template], hint_pattern: str, max_edit_ratio: float
    ) -> None:
        self._cues = re.compile(hint_pattern)
        self._max_changed = max_edit_ratio
        self._unaided = _build_compressor(b"")
        self._wordings = [
            _CompiledTemplate(template, wording, self._unaided)
            for template in templates
            for wording in filter(None, (template.wording, template.opening))
        ]
        self._step = 2 * max(
            (len(compiled.words) for compiled in self._wordings), default=1
        )
        # A template's only hint may be at its start, so extend ranges by the longest possible match.
        max_match_words = int((1 + max_edit_ratio) * self._step / 2)
        self._reach = re.compile(
            rf"(?:[\W_]*(?:{WORD_PATTERN})){{0,{max_match_words}}}"
        )
        self._findings = lru_cache(maxsize=4096)(self._examine)

    def scan(self, text: str) -> list[LicenseMatch]:
        findings = []
        for start, end in self._candidate_ranges(text):
            tokens = list(re.compile(WORD_PATTERN).finditer(text, start, end))
            words = tuple(_normalize_word(token[0]) for token in tokens)
            # Scan long ranges in blocks whose overlap is longer than any template.
            matches = [
                (
                    (-n_matched, len(finding.differences), -finding.saved_bytes),
                    offset,
                    finding,
                )
                for offset in range(0, max(1, len(words) - self._step), self._step)
                for n_matched, finding in self._findings(
                    words[offset : offset + 2 * self._step]
                )
            ]
            covered = bytearray(len(words))
            for _, offset, finding in sorted(matches, key=lambda match: match[0]):
                low = offset + finding.start
                high = offset + finding.end
                if not any(covered[low:high]):
                    covered[low:high] = b"\1" * (high - low)
                    span = {"start": tokens[low].start(), "end": tokens[high - 1].end()}
                    findings.append(finding._replace(**span))
        return sorted(findings)

    def _candidate_ranges(self, text: str) -> list[list[int]]:
        ranges = []
        for hint in self._cues.finditer(text):
            if not ranges or hint.start() - CONTEXT_CHARS > ranges[-1][1]:
                ranges.append([max(0, hint.start() - CONTEXT_CHARS), 0])
            ranges[-1][1] = max(
                hint.end() + CONTEXT_CHARS, self._reach.match(text, hint.end()).end()
            )
        return ranges

    def _examine(self, block: tuple[str, ...]) -> list[tuple[int, LicenseMatch]]:
        """Return (matched word count, finding) pairs for a block, with offsets in words."""
        text = f" {' '.join(block)} ".encode()
        baseline_size = len(self._unaided.compress(text))
        vocabulary = set(block)
        savings = [
            (baseline_size - len(compiled.compress(text)), compiled)
            for compiled in self._wordings
        ]
        findings = []
        for saved_bytes, compiled in sorted(savings, key=lambda entry: -entry[0]):
            max_edits = int(self._max_changed * len(compiled.words))
            if (
                saved_bytes < compiled.least_saving
                or len(set(compiled.words) - vocabulary) > max_edits
            ):
                continue
            words = list(block)
            while alignment := _align_to_template(compiled.words, words, max_edits):
                start, end, n_matched, differences, clause_differs = alignment
                preceding = block[max(0, start - 4) : start]
                status = _classify_match(
                    differences, preceding, clause_differs, compiled.partial
                )
                finding = LicenseMatch(
                    start, end, *compiled.template[:2], status, saved_bytes, differences
                )
                findings.append((n_matched, finding))
                words[start:end] = [""] * (end - start)
        return findings


def _align_to_template(
    template: list[str], block: list[str], max_edits: int
) -> tuple[int, int, int, list[str], bool] | None:
    """Return the start, end, matched word count and differences of the best-matching span, and
    whether it adds or omits a clause. Return None if there is no match within ``max_edits``.
    """
    template_pos, block_pos, _ = SequenceMatcher(
        None, template, block, autojunk=False
    ).find_longest_match()
    offset = max(0, block_pos - template_pos - max_edits)
    window = block[
        offset : max(0, block_pos - template_pos + len(template) + max_edits)
    ]
    opcodes = SequenceMatcher(None, template, window, autojunk=False).get_opcodes()
    equal_ops = [op for op in opcodes if op[0] == "equal"]
    if not equal_ops:
        return None
    start, end = equal_ops[0][3], equal_ops[-1][4]
    differences = []
    n_edits = 0
    clause_differs = False
    for tag, i1, i2, j1, j2 in opcodes:
        if tag != "equal":
            missing, added = template[i1:i2], window[max(j1, start) : min(j2, end)]
            differences += [f"-{word}" for word in missing] + [
                f"+{word}" for word in added
            ]
            n_edits += max(len(missing), len(added))
            clause_differs |= abs(len(added) - len(missing)) >= CLAUSE_WORDS
    if n_edits > max_edits:
        return None
    n_matched = sum(i2 - i1 for _, i1, i2, _, _ in equal_ops)
    return offset + start, offset + end, n_matched, differences, clause_differs


def _classify_match(
    differences: list[str],
    preceding: Sequence[str],
    clause_differs: bool,
    is_partial: bool,
) -> str:
    # Treat an added number as clause numbering and a missing number as a version change.
    is_significant = any(
        word[1:] in SIGNIFICANT_WORDS or re.match(r"-\d", word) for word in differences
    )
    if (
        is_significant
        or clause_differs
        or NEGATIONS.intersection(preceding) - {"no", "non"}
    ):
        return "altered"
    if is_partial:
        return "partial"
    return "variant" if differences else "exact"
