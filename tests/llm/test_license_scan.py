import re
from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyfold.llm import queries
from tallyfold.llm.license_scan import (
    LicenseScanner,
    find_licenses,
    longest_increasing_subsequence,
    patience_align,
)
from tallyfold.llm.license_templates import TEMPLATES, LicenseTemplate
from tests.llm.corpus import (
    create_documents_df,
    replace_random_words,
    edge_case_rows,
    generate_text,
)
from tests.support import collect_sorted_rows

SCANNER = LicenseScanner(TEMPLATES, 0.8)
LONG_TEMPLATES = [template for template in TEMPLATES if len(template.text) > 100]


@given(st.lists(st.integers(0, 20), unique=True, max_size=9))
def test_longest_increasing_subsequence_matches_brute_force(values):
    result = longest_increasing_subsequence(list(enumerate(values)))
    increasing_subseqs = (
        subseq
        for n in range(len(values) + 1)
        for subseq in combinations(values, n)
        if list(subseq) == sorted(subseq)
    )
    assert len(result) == max(map(len, increasing_subseqs))
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(result))


@given(st.text("abcdef"), st.text("abcdef"))
def test_alignment_pairs_equal_words_in_order(left, right):
    pairs = patience_align(left, right)
    assert all(left[i] == right[j] for i, j in pairs)
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(pairs))
    assert len(patience_align(left, left)) == len(left)


def test_aligns_words_unique_only_within_gap():
    assert patience_align("1a2X3a4", "5a6X7a8") == [(1, 1), (3, 3), (5, 5)]


@pytest.mark.parametrize("template", TEMPLATES, ids=lambda template: template.license)
def test_distinguishes_each_template_from_similar_licenses(template):
    notice = "\n# ".join(template.text.upper().split())
    (match,) = SCANNER.matches(
        f"😀 {generate_text(1, 50)}\n{notice}\n{generate_text(2, 50)}"
    )
    assert match[:2] == template[:2] and match.coverage == 1
    assert (match.start, match.end - match.start) == (
        len(generate_text(1, 50)) + 3,
        len(notice.rstrip(".")),
    )


def test_coverage_decreases_with_edits():
    words = TEMPLATES[0].text.split()
    (match,) = SCANNER.matches(" ".join([*words[:10], "Ada", "Example", *words[14:]]))
    assert match.license == "MIT" and match.coverage == pytest.approx(
        1 - 4 / (len(words) + 1)
    )
    assert SCANNER.matches(replace_random_words(TEMPLATES[0].text, 0, 40)) == []
    assert SCANNER.matches(" ".join(sorted(words))) == []


@pytest.mark.parametrize("spelling", ["sub-license", "sub license"])
def test_detects_notice_with_spelling_variant(spark, spelling):
    # The modified notice is synthetic test data.
    licenses_df = find_licenses(
        create_documents_df(
            spark, [(1, TEMPLATES[0].text.replace("sublicense", spelling))]
        )
    )
    assert collect_sorted_rows(licenses_df, "doc_id", "matches.license") == [
        (1, ["MIT"])
    ]


@pytest.mark.parametrize(
    "template", LONG_TEMPLATES, ids=lambda template: template.license
)
def test_detects_long_notice_with_any_non_distinguishing_word_replaced(template):
    for word in re.finditer(r"\b(?!Apache|Lesser|Affero)[A-Za-z]+", template.text):
        # The corrupted notices are synthetic test data.
        text = f"{generate_text(1, 30)} {template.text[: word.start()]}xxx{template.text[word.end() :]} {generate_text(2, 30)}"
        assert re.search(SCANNER.cue_pattern, text, re.IGNORECASE)
        assert [match.license for match in SCANNER.matches(text)] == [
            template.license
        ], word[0]


@pytest.mark.parametrize(
    "text",
    ["komm mit mir", "an Apache helicopter 2", "a reserved seat", "GNU is not Unix 3"],
)
def test_cue_words_alone_do_not_match(text):
    assert SCANNER.matches(text) == []


def test_edge_case_rows_and_multiple_notices(spark):
    multi_license_text = (
        "Under the MIT licence. All rights reserved. All rights reserved."
    )
    rows = [
        *edge_case_rows(),
        (20, multi_license_text),
        (20, multi_license_text),
        (None, "All rights reserved. " * 5_000),
    ]
    licenses_df = find_licenses(create_documents_df(spark, rows))
    assert licenses_df.count() == len(rows)
    expected = [
        (None, ["All-Rights-Reserved"] * 5_000),
        *[(20, ["MIT", *["All-Rights-Reserved"] * 2])] * 2,
    ]
    assert (
        collect_sorted_rows(
            licenses_df.where("size(matches) > 0"), "doc_id", "matches.license"
        )
        == expected
    )


def test_query_finds_all_license_notices(spark, medium_folder, stored_texts):
    license_by_notice = {
        "MIT License": "MIT",
        "Apache License, Version 2.0": "Apache-2.0",
        "GNU General Public License, version 3": "GPL-3.0",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "All rights reserved": "All-Rights-Reserved",
    }
    license_by_doc = dict(
        collect_sorted_rows(
            queries.license_scan(spark, medium_folder), "doc_id", "license"
        )
    )
    for doc_id, text in stored_texts:
        assert license_by_doc[doc_id] in (
            [name for notice, name in license_by_notice.items() if notice in text]
            or [None]
        )
    assert set(license_by_doc.values()) == {None, *license_by_notice.values()}


def test_empty_table_and_invalid_template(no_documents):
    assert find_licenses(no_documents).count() == 0
    with pytest.raises(ValueError, match="occur once"):
        find_licenses(
            no_documents,
            [LicenseTemplate("Twice", "restricted", "free", "free as in free")],
        )
