"""Tests for license detection on synthetic documents containing exact and modified license texts."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from remitflow.llm import queries
from remitflow.llm.license_texts import TEMPLATES, Template
from remitflow.llm.licenses import (
    LicenseScanConfig,
    TemplateIndex,
    align,
    scan_licenses,
    winnow,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    add_conflicting_columns,
    doc,
    documents,
    ordered,
    get_executed_plan,
    prose,
    collect_sorted_tuples,
)

INDEX = TemplateIndex(TEMPLATES, LicenseScanConfig())
MIT = TEMPLATES[0].wording
SYMBOLS = st.lists(st.integers(1, 4), min_size=1, max_size=14)


def test_each_template_matches_itself_with_correct_span():
    prefix = "Ünïcödé 😀 " + prose(1) + "\n"
    texts = [
        f"{prefix}{template.wording.upper()}\n{prose(2)}" for template in TEMPLATES
    ]
    for template, [(name, kind, coverage, _, start, end)] in zip(
        TEMPLATES, INDEX.matches(texts), strict=True
    ):
        assert (name, kind, coverage) == (template.license, template.kind, 1.0)
        assert (start, end) == (
            len(prefix),
            len(prefix) + len(template.wording.rstrip("./")),
        )


def test_edits_reduce_coverage_and_fragments_do_not_match():
    [[(*_, word_count, _, _)]] = INDEX.matches([MIT])
    edited_text = (
        MIT.replace("free of charge", "")
        .replace("merge", "blend")
        .replace("subject", prose(3, 9) + " subject")
    )
    [match], fragment_matches = INDEX.matches(
        [edited_text.replace("\n", "\n * "), MIT[: len(MIT) // 2]]
    )
    assert match[:4] == ("MIT", "text", (word_count - 4) / word_count, word_count - 4)
    assert fragment_matches == []


def test_matches_every_occurrence_within_document_boundaries():
    texts = [
        "All rights reserved. " * 50,
        MIT + MIT,
        "all rights",
        "reserved",
        "under the ZPL License",
    ]
    assert [len(matches) for matches in INDEX.matches(texts)] == [50, 2, 0, 0, 0]


def test_ties_break_by_template_order():
    index = TemplateIndex(
        [Template(name, "mention", "один два три") for name in ("B", "A")],
        LicenseScanConfig(),
    )
    assert index.matches(["ОДИН, два три"]) == [[("B", "mention", 1.0, 3, 0, 13)]]
    assert TemplateIndex([], LicenseScanConfig()).matches(["any text at all"]) == [[]]
    with pytest.raises(ValueError, match="3 words"):
        TemplateIndex([Template("A", "mention", "too short")], LicenseScanConfig())


@given(SYMBOLS, SYMBOLS)
@settings(database=None, deadline=None)
def test_wide_band_alignment_matches_full_smith_waterman_score(template, text):
    scores = [[0] * (len(text) + 1) for _ in range(len(template) + 1)]
    for row, template_word in enumerate(template):
        for column, text_word in enumerate(text):
            diagonal_score = scores[row][column] + (
                2 if template_word == text_word else -1
            )
            scores[row + 1][column + 1] = max(
                0,
                diagonal_score,
                scores[row][column + 1] - 1,
                scores[row + 1][column] - 1,
            )
    assert align(template, text, -len(template), len(text)).score == max(
        map(max, scores)
    )


@given(SYMBOLS, st.integers(1, 5))
@settings(database=None, deadline=None)
def test_every_window_has_a_fingerprint(hashes, window):
    positions = [-1, *winnow(hashes, window), len(hashes)]
    assert len(positions) > 2 and all(
        right - left <= window for left, right in zip(positions, positions[1:])
    )


def test_scan_preserves_edge_case_rows_and_covers_end_of_long_text(spark):
    rows = EDGE_CASE_DOCS + 2 * [
        doc(1, f"{EDGE_CASE_DOCS[-1][1]} {MIT} CC BY-SA 4.0 {MIT}")
    ]
    scanned_df = scan_licenses(add_conflicting_columns(documents(spark, rows)))
    assert (
        "Exchange" not in get_executed_plan(scanned_df)
        and get_executed_plan(scanned_df).count("in_chunks") == 1
    )
    expected = [
        (row[0], ["CC-BY-SA-4.0", "MIT"] if row[0] == 1 else []) for row in rows
    ]
    assert collect_sorted_tuples(scanned_df, "doc_id", "licenses") == ordered(expected)


def test_scan_matches_substring_search_on_sample_corpus(spark, sample_data):
    mentions = [template for template in TEMPLATES if template.kind == "mention"]
    docs = collect_sorted_tuples(
        queries.table(spark, sample_data, "documents"), "doc_id", "text"
    )
    expected = {
        (doc_id, template.license)
        for doc_id, text in docs
        for template in mentions
        if template.wording in text
    }
    actual = collect_sorted_tuples(
        queries.license_matches(spark, sample_data), "doc_id", "license"
    )
    assert expected and {match for match in actual if match[1]} == expected
    assert {doc_id for doc_id, _ in actual} == {doc_id for doc_id, _ in docs}
