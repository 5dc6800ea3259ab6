"""Tests for patience alignment and license scanning. The license notices in these texts are synthetic test data."""

from collections import Counter
from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from celltide.errors import ConfigError
from celltide.llm.license_templates import TEMPLATES, Template
from celltide.llm.licenses import LicenseScanner, scan_licenses
from celltide.llm.patience import align, longest_increasing_subsequence
from tests.llm.corpus import (
    document_row,
    create_documents_df,
    edge_case_documents,
    generate_text,
)

SCANNER = LicenseScanner()
MIT_GRANT = TEMPLATES[0].text


def find_licenses(text):
    return [match.license for match in SCANNER.matches(text)]


@settings(deadline=None, database=None)
@given(st.permutations(range(8)))
def test_longest_increasing_subsequence_has_maximum_length(permutation):
    subsequence = [
        value
        for _, value in longest_increasing_subsequence(list(enumerate(permutation)))
    ]
    assert subsequence == sorted(subsequence)
    assert not any(
        list(longer) == sorted(longer)
        for longer in combinations(permutation, len(subsequence) + 1)
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.text("abcdefg", max_size=20), st.text("abcdefg", max_size=20))
def test_align_pairs_equal_words_in_order(text, template):
    pairs = align(text, template)
    assert all(
        text[text_pos] == template[template_pos] for text_pos, template_pos in pairs
    )
    assert all(
        prev[0] < curr[0] and prev[1] < curr[1] for prev, curr in pairwise(pairs)
    )
    assert len(align(template, template)) == len(template)


def test_align_matches_repeated_word_when_unique_within_gap():
    assert align("x of y anchor z of w".split(), "p of q anchor r of s".split()) == [
        (1, 1),
        (3, 3),
        (5, 5),
    ]


def test_each_template_matches_only_its_own_license():
    for template in TEMPLATES:
        assert find_licenses(
            f"{generate_text(1, 30)}\n{template.text.upper()}\n{generate_text(2, 30)}"
        ) == [template.license]


def test_edited_grant_matches_with_partial_coverage_and_exact_span():
    edited = (
        MIT_GRANT.replace("free of charge, ", "")
        .replace("person", "man or woman", 1)
        .replace("\n", "\n * ")
    )
    text = f"İİ {generate_text(3, 200)} {edited} {generate_text(4, 200)}"
    (match,) = SCANNER.matches(text)
    assert (match.license, 0.9 < match.coverage < 1) == ("MIT", True)
    assert text[match.start : match.start + match.length] == edited.removesuffix(".")


def test_repeated_grant_matches_each_occurrence_in_full():
    assert [
        match.coverage for match in SCANNER.matches(f"{MIT_GRANT} {MIT_GRANT}")
    ] == [1, 1]
    assert len(SCANNER.matches("All rights reserved. " * 2000)) == 2000


@pytest.mark.parametrize(
    "text",
    [
        " ".join(reversed(MIT_GRANT.split())),
        MIT_GRANT[: len(MIT_GRANT) * 6 // 10],
        f"all {generate_text(5, 9)} rights {generate_text(6, 9)} reserved",
        "Released under the Acme License.",
        "GNU General Public License, version 9",
    ],
)
def test_reordered_truncated_scattered_and_unknown_notices_do_not_match(text):
    assert find_licenses(text) == []


def test_scan_reports_most_restrictive_license_even_at_end_of_long_text(spark):
    mixed_doc = document_row(
        99,
        f"Released under the MIT License.\n{generate_text(7, 30_000)}\nLicensed under CC BY-NC 4.0.",
    )
    rows = scan_licenses(
        create_documents_df(spark, [*edge_case_documents(), mixed_doc])
    ).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row["doc_id"] for row in [*edge_case_documents(), mixed_doc]
    )
    (matched_row,) = [row for row in rows if row.matches or row.license]
    assert matched_row[:4] == (99, "CC-BY-NC-4.0", "non_commercial", 1)
    assert [match.license for match in matched_row.matches] == ["MIT", "CC-BY-NC-4.0"]
    assert scan_licenses(create_documents_df(spark, [])).collect() == []


def test_rejects_template_missing_required_words():
    with pytest.raises(ConfigError, match="Own"):
        LicenseScanner([Template("Own", "permissive", "do as you like", "please")])
