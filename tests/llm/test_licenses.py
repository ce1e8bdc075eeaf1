"""Test license detection on notices embedded in synthetic text."""

from __future__ import annotations

import textwrap

from starmart.llm import queries
from starmart.llm.license_templates import TEMPLATES, Template
from starmart.llm.licenses import scan_licenses
from tests.llm.support import corpus, make_edge_case_rows, prose, read_sample_documents
from tests.support import get_extract_dir, sort_rows, rows


def longest_wording(name: str) -> str:
    return " ".join(
        max((t.wording for t in TEMPLATES if t.license == name), key=len).split()
    )


def findings(spark, *texts: str, **options) -> list[list]:
    scanned = scan_licenses(corpus(spark, list(enumerate(texts))), **options)
    return [row.findings for row in sorted(scanned.collect())]


def test_detects_every_template_in_rewrapped_comment(spark):
    def embed_in_comment(seed: int, license_text: str) -> str:
        comment = textwrap.indent(textwrap.fill(license_text.upper(), 50), " * ")
        return f"{prose(seed, 200)}\n{comment}\n{prose(-seed, 200)}"

    texts = [
        embed_in_comment(i, template.wording) for i, template in enumerate(TEMPLATES)
    ]
    actual = [[(f.license, f.status) for f in row] for row in findings(spark, *texts)]
    assert actual == [[(template.license, "exact")] for template in TEMPLATES]


def test_text_diff_classifies_best_match_as_variant_or_altered(spark):
    renamed = longest_wording("BSD-3-Clause").replace("the copyright holder", "Acme")
    restricted = longest_wording("MIT").replace(
        "to deal in", "for non-commercial use to deal in"
    )
    (variant,), (altered,), (negated,), unknown = findings(
        spark,
        renamed,
        restricted,
        "This is not released under the MIT License.",
        "Apache License, Version 1.1, and a driving license",
    )
    assert (variant.license, variant.status) == ("BSD-3-Clause", "variant")
    assert variant.differences == ["-the", "-copyright", "-holder", "+acme"]
    assert (altered.license, altered.status) == ("MIT", "altered")
    assert altered.saved_bytes > 100
    assert negated.status == "altered"
    assert unknown == []


def test_compares_full_license_text_and_does_not_confirm_partial_matches(spark):
    mit = longest_wording("MIT")
    bsd = longest_wording("BSD-3-Clause")
    clause_end = "portions of the Software."
    # The company, the fee and the modified disclaimer are fictional test data.
    advertising_clause = (
        "3. All advertising materials mentioning features or use of this software must display the "
        "following acknowledgement: This product includes software developed by Acme. 4. Neither"
    )
    texts = [
        mit.replace(
            clause_end, f"{clause_end} The Software shall be used for Good, not Evil."
        ),
        mit.replace(
            clause_end, f"{clause_end} Every user must pay Acme ten coins each year."
        ),
        mit[: mit.index(clause_end)] + clause_end,
        bsd.replace("Neither", advertising_clause),
        bsd.replace("EVEN IF ADVISED", "EXCEPT IF ADVISED"),
    ]
    scanned = sorted(scan_licenses(corpus(spark, list(enumerate(texts)))).collect())
    assert [
        (row.licenses, [(f.license, f.status) for f in row.findings]) for row in scanned
    ] == [
        ([], [("MIT", "altered")]),
        ([], [("MIT", "altered")]),
        ([], [("MIT", "partial")]),
        (["BSD-4-Clause"], [("BSD-4-Clause", "variant")]),
        ([], [("BSD-3-Clause", "altered")]),
    ]
    assert {"+good", "+not", "+evil"} <= set(scanned[0].findings[0].differences)


def test_distinguishes_licenses_with_shared_disclaimer_in_one_document(spark):
    names = [
        "BSD-2-Clause",
        "BSD-3-Clause",
        "MIT",
        "BSD-4-Clause",
        "ISC",
        "BSD-2-Clause",
    ]
    (matches,) = findings(spark, "\n\n".join(map(longest_wording, names)))
    assert [(f.license, f.status) for f in matches] == [
        (name, "exact") for name in names
    ]


def test_reports_offsets_of_all_notices_in_long_document(spark):
    notices = "𝒲 MIT License or CC BY-NC-SA 4.0. " * 150
    text = f"{prose(1, 40_000)} {notices} {longest_wording('ISC')}"
    (matches,) = findings(spark, text)
    assert [text[f.start : f.end] for f in matches[:-1]] == [
        "MIT License",
        "CC BY-NC-SA 4.0",
    ] * 150
    assert matches[-1].license == "ISC"


def test_custom_templates_replace_defaults_and_ties_resolve_to_first(spark):
    custom = [
        Template(name, "house", "Shared under the house license")
        for name in ("One", "Two")
    ]
    (matches,) = findings(
        spark, "MIT License. Shared under the house license.", templates=custom
    )
    assert [finding.license for finding in matches] == ["One"]


def test_edge_case_rows_and_empty_input_have_no_findings(spark):
    assert rows(scan_licenses(corpus(spark, make_edge_case_rows()))) == sort_rows(
        [(doc_id, [], []) for doc_id, _ in make_edge_case_rows()]
    )
    assert scan_licenses(corpus(spark, [])).isEmpty()


def test_document_licenses_query_matches_substring_search(spark):
    expected = [
        (
            doc_id,
            sorted({t.license for t in TEMPLATES if t.wording.lower() in text.lower()}),
        )
        for doc_id, text in read_sample_documents("sf0.1")
    ]
    assert (
        rows(
            queries.document_licenses(spark, get_extract_dir("sf0.1")).drop("findings")
        )
        == expected
    )
    assert any(licenses for _, licenses in expected)
