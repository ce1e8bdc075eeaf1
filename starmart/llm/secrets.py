"""Detect credentials and separate live ones from examples by how widely they are shared.

A value that appears under many unrelated owners is assumed to be copied from documentation. A
high-entropy value with a single owner is probably in use. Tasks emit only digests, never raw values.
"""

from __future__ import annotations

import math
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from starmart.llm.corpus import text_or_empty
from starmart.llm.spans import Rule, find_matches
from starmart.operators.joins import prepare_for_skew_join
from starmart.runtime import materialize


def _has_mixed_case_and_digits(match: regex.Match) -> bool:
    return all(
        any(map(predicate, match[0]))
        for predicate in (str.islower, str.isupper, str.isdigit)
    )


_KEYWORD = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]"""
# The documented prefixes of common access tokens.
_VENDOR_TOKEN = (
    r"\b(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza|eyJ)[\w.-]{19,}\w"
)
_URL_USER = r"://[^\s:/@]+:"
_PRIVATE_KEY_HEADER = r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
_LONG_TOKEN = r"[A-Za-z0-9+/_-]{24,}"

# Matches are always reported. The secret is the ``value`` group if present, else the whole match.
BASE_RULES = (
    Rule(
        "assign",
        _KEYWORD + r"""\x20*["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        _KEYWORD,
        lambda match: len(match["value"]) >= 6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}", r"AKIA"),
    Rule("hex", r"[0-9a-f]{24,}", r"[0-9a-f]{24}"),
)
# Matches are reported only if they are classified as live across the corpus.
EXTENDED_RULES = (
    Rule("vendor", _VENDOR_TOKEN, _VENDOR_TOKEN),
    Rule("url_password", _URL_USER + r"\K[^\s/@]{6,}(?=@)", _URL_USER),
    Rule(
        "private_key",
        _PRIVATE_KEY_HEADER + r"\s*(?P<value>[\w+/=\s]{39,}[\w+/=])",
        _PRIVATE_KEY_HEADER,
    ),
    Rule("random", _LONG_TOKEN + "={0,2}", _LONG_TOKEN, _has_mixed_case_and_digits),
)
BASE_KINDS = tuple(rule.kind for rule in BASE_RULES)

# Substrings that identify a value as a placeholder.
PLACEHOLDER_WORDS = (
    "changeme",
    "dummy",
    "example",
    "password",
    "placeholder",
    "sample",
    "xxxx",
)

_CANDIDATES_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int32(),
            "end": pa.int32(),
            "kind": pa.string(),
            "digest": pa.string(),
            "entropy": pa.float64(),
        }
    )
)


def scan_secrets(
    docs: DataFrame,
    repository: str,
    owner: str,
    min_example_owners: int = 3,
    min_example_repositories: int = 10,
    min_entropy: float = 30.0,
) -> DataFrame:
    """Scan each full text and return ``doc_id`` and ``secrets``, ordered by start and then rule.

    Each secret has ``kind``, ``start``, ``end``, ``is_base``, the ``digest`` of its value, counts
    of the distinct ``repositories`` and ``owners`` that contain the value, and a ``status``:

    * ``example`` if it has at least ``min_example_owners`` owners, or multiple owners and at least
      ``min_example_repositories`` repositories;
    * otherwise ``live`` if it has at least ``min_entropy`` bits of entropy (placeholders have 0);
    * otherwise ``weak``.

    ``repository`` and ``owner`` are column names in ``docs``; nulls count as a single unknown
    repository or owner. Null and empty texts have no secrets. Every input row is returned
    regardless of its id, but duplicate rows do not inflate the counts. Other columns are ignored,
    and empty input produces empty output.
    """
    scanned = materialize(
        docs.select(
            "doc_id",
            col(repository).cast("string").alias("repository"),
            col(owner).cast("string").alias("owner"),
            _find_candidates(text_or_empty()).alias("candidates"),
        ).withColumn("row_id", monotonically_increasing_id())
    )
    candidates = scanned.select(
        "row_id",
        "repository",
        "owner",
        posexplode("candidates").alias("place", "candidate"),
    ).select("*", "candidate.*")

    num_owners = col("owners")
    num_repos = col("repositories")
    is_example = (num_owners >= min_example_owners) | (
        (num_owners > 1) & (num_repos >= min_example_repositories)
    )
    status = (
        when(is_example, "example")
        .when(col("entropy") >= min_entropy, "live")
        .otherwise("weak")
    )
    secret = struct(
        "kind", "start", "end", "is_base", "digest", "repositories", "owners", "status"
    )
    sorted_secrets = array_sort(collect_list(struct("place", secret.alias("secret"))))
    secrets = (
        candidates.join(
            prepare_for_skew_join(_aggregate_ownership(candidates)), "digest"
        )
        .withColumns({"status": status, "is_base": col("kind").isin(*BASE_KINDS)})
        .where(col("is_base") | (col("status") == "live"))
        .groupBy("row_id")
        .agg(sorted_secrets["secret"].alias("secrets"))
    )
    return scanned.join(secrets, "row_id", "left").select(
        "doc_id", coalesce("secrets", array()).alias("secrets")
    )


def _aggregate_ownership(candidates: DataFrame) -> DataFrame:
    """Count the distinct repositories and owners of each digest.

    Every stage uses map-side partial aggregation, so a frequent value cannot skew a partition.
    """
    return (
        candidates.select("digest", "owner", "repository")
        .distinct()
        .groupBy("digest", "owner")
        .agg(F.count("*").alias("repositories"))
        .groupBy("digest")
        .agg(F.sum("repositories").alias("repositories"), F.count("*").alias("owners"))
    )


def _find_candidates(text: Column) -> Column:
    @arrow_udf(from_arrow_type(_CANDIDATES_TYPE))
    def secret_candidates(texts: pa.Array) -> pa.Array:
        candidates = [[] for _ in range(len(texts))]
        match_masks: dict[int, bytearray] = {}
        for row, rule, match in find_matches(texts, BASE_RULES + EXTENDED_RULES):
            start, end = match.span()
            if row not in match_masks:
                match_masks[row] = bytearray(len(match.string))
            # Skip extended-rule matches that overlap an earlier candidate.
            if rule.kind in BASE_KINDS or not any(match_masks[row][start:end]):
                match_masks[row][start:end] = b"\1" * (end - start)
                value = match.groupdict().get("value", match[0])
                digest = sha256(value.encode()).hexdigest()[:32]
                candidates[row].append((start, end, rule.kind, digest, _entropy(value)))
        return pa.array(
            [sorted(spans, key=lambda span: span[0]) for spans in candidates],
            _CANDIDATES_TYPE,
        )

    return secret_candidates(text)


def _entropy(value: str) -> float:
    """Return the total Shannon entropy of the characters in bits, or 0 for a placeholder."""
    if any(word in value.lower() for word in PLACEHOLDER_WORDS):
        return 0.0
    return sum(
        count * math.log2(len(value) / count) for count in Counter(value).values()
    )
