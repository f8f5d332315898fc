"""Tests for line deduplication against a pure-Python reference implementation."""

import random
from collections import defaultdict

import duckdb
import pytest

from remitflow.llm import queries, queries_sql
from remitflow.llm.lines import LineDedupConfig, drop_repeated_lines, build_keep_bitmaps
from tests.llm.corpus import (
    ASCII_LOWER,
    EDGE_CASE_DOCS,
    add_conflicting_columns,
    doc,
    documents,
    ordered,
    get_executed_plan,
    collect_sorted_tuples,
)


def make_docs_with_shared_lines():
    rng = random.Random(1)
    shared_lines = ["Menu", " menu\r", "\tMENU", "É", "é", "", " ", "ab"] + [
        f"line {i}" for i in range(40)
    ]
    return [
        doc(doc_id, "\n".join([*rng.choices(shared_lines, k=8), f"own {doc_id}"]))
        for doc_id in range(60)
    ]


def reference_clean_lines(rows, rule):
    def normalize(line):
        return line.strip(" \t\n\v\f\r").translate(ASCII_LOWER)

    docs_by_line = defaultdict(set)
    first_occurrence = {}
    for doc_id, text, *_ in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        for position, line in enumerate((text or "").split("\n")):
            docs_by_line[normalize(line)].add((doc_id, text))
            first_occurrence.setdefault(normalize(line), (doc_id, position))
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for position, line in enumerate(lines)
            if len(normalize(line)) < rule.min_length
            or len(docs_by_line[normalize(line)]) < rule.min_documents
            or (
                rule.keep_first
                and first_occurrence[normalize(line)] == (doc_id, position)
            )
        ]
        yield doc_id, None if text is None else "\n".join(retained_lines), len(
            lines
        ), len(lines) - len(retained_lines)


@pytest.mark.parametrize(
    "rule",
    [
        LineDedupConfig(),
        LineDedupConfig(min_documents=2, min_length=2, keep_first=True),
    ],
)
def test_line_keys_are_counted_across_partitions_and_batches(
    spark, many_tasks, configure, rule
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rows = (
        make_docs_with_shared_lines()
        + EDGE_CASE_DOCS[:-1]
        + 2 * make_docs_with_shared_lines()[:3]
    )
    cleaned_df = drop_repeated_lines(
        add_conflicting_columns(documents(spark, rows)), rule
    )
    assert collect_sorted_tuples(
        cleaned_df, "doc_id", "text", "n_lines", "n_dropped"
    ) == ordered(reference_clean_lines(rows, rule))


def test_bitmaps_are_run_length_encoded_and_exclude_text(spark):
    rows = [doc(doc_id, "ten\nnine" if doc_id else "ten") for doc_id in range(9)]
    rows += 3 * [doc(9, "nine\nnine\nten\nten\nown\nten")]
    bitmaps_df = build_keep_bitmaps(documents(spark, rows))
    actual = {
        row.document.doc_id: (row.n_dropped, [tuple(run) for run in row.keep])
        for row in bitmaps_df.collect()
    }
    assert (actual[0], actual[1], actual[9]) == (
        (1, []),
        (1, [(1, 1)]),
        (3, [(0, 2), (4, 1)]),
    )
    assert "text" not in get_executed_plan(bitmaps_df)


def test_query_matches_reference_sql(spark, sample_data, tmp_path):
    docs_df = queries.table(spark, sample_data, "documents").union(
        documents(spark, make_docs_with_shared_lines() + EDGE_CASE_DOCS)
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    connection = duckdb.connect()
    connection.read_parquet(
        str(tmp_path / "documents.parquet" / "*.parquet")
    ).create_view("documents")
    expected = connection.sql(queries_sql.REPEATED_LINES)
    assert collect_sorted_tuples(
        queries.repeated_lines(spark, str(tmp_path)), *expected.columns
    ) == ordered(expected.fetchall())
