"""Tests for each corpus pipeline stage and for every query on empty tables."""

from collections import Counter

import pytest

import corpus_pipeline
from remitflow.llm import queries
from remitflow.llm.__main__ import main
from remitflow.session import stored
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    SYLLABLES,
    add_conflicting_columns,
    doc,
    documents,
    prose,
    collect_sorted_tuples,
)

COLUMNS = {
    queries.nearest_neighbours: "query_id:bigint,rank:int,vec_id:bigint,score:double",
    queries.near_duplicates: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.repeated_lines: "doc_id:bigint,n_lines:bigint,n_dropped:bigint,kept_sha256:string",
    queries.main_text: "page_id:bigint,url:string,text:string,n_chars:bigint",
    queries.license_matches: "doc_id:bigint,license:string,kind:string,coverage:double",
    queries.packed_pieces: "doc_id:bigint,start:bigint,length:bigint,ids_crc32:bigint,doc_tokens:bigint,sequence_id",
    queries.languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.quality_verdicts: "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint",
    queries.token_totals: "source:string,lang:string,tokenizer:string,documents:bigint,tokens:bigint",
    queries.source_mix: "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
    corpus_pipeline.run: "doc_id:bigint,start:bigint,length:bigint,ids_crc32:bigint,doc_tokens:bigint,sequence_id",
}


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    schemas = {
        "documents": "doc_id long, text string, lang string, source string, n_chars long",
        "labels": "doc_id long, quality int",
        "pages": "page_id long, url string, html string",
        "embeddings": "vec_id long, embedding array<float>",
    }
    for name, schema in schemas.items():
        spark.createDataFrame([], schema).limit(0).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    return str(data_dir)


@pytest.mark.parametrize("query", COLUMNS, ids=lambda query: query.__name__)
def test_query_returns_empty_result_for_empty_tables(spark, empty_tables, query):
    result_df = query(spark, empty_tables)
    assert (
        result_df.schema.simpleString().startswith(f"struct<{COLUMNS[query]}")
        and result_df.collect() == []
    )


def test_query_runs_from_command_line(spark, sample_data, tmp_path):
    main(
        [
            "license_matches",
            "--data",
            sample_data,
            "--output",
            str(tmp_path / "matches"),
        ],
        spark,
    )
    assert ("MIT",) in collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "matches")), "license"
    )


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    clean_texts = {
        doc_id: prose(doc_id, 80, lang)
        for doc_id, lang in enumerate(30 * list(SYLLABLES))
    }
    banner = "kata mino kura"
    rows = [
        doc(n, f"{text}\n{banner}", list(SYLLABLES)[n % 3], f"site{n % 2}")
        for n, text in clean_texts.items()
    ]
    rows += [
        doc(100, "совсем другой язык " * 20, None),
        doc(101, clean_texts[0].upper()),
        *EDGE_CASE_DOCS,
    ]
    docs_df = add_conflicting_columns(documents(spark, rows))

    stage_outputs, input_dtypes = [], docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stored(stage(spark, docs_df, str(tmp_path)), name)
        assert docs_df.dtypes == input_dtypes
        stage_outputs.append(
            Counter(collect_sorted_tuples(docs_df, "doc_id", "text", "n_chars"))
        )
    lang_filtered, line_deduped, doc_deduped, mixed = stage_outputs

    def get_doc_ids(stage_output):
        return {row[0] for row in stage_output}

    assert get_doc_ids(lang_filtered) >= {*clean_texts, 101, -9008} and not get_doc_ids(
        lang_filtered
    ) & {100, 9001, 9002, 9003}
    assert line_deduped.total() == lang_filtered.total() and all(
        (n, text, len(text)) in line_deduped for n, text in clean_texts.items()
    )
    assert get_doc_ids(line_deduped - doc_deduped) == {101, 9006} and set(
        doc_deduped.values()
    ) == {1}
    assert set(mixed) <= set(doc_deduped) and all(
        mixed[n, text, len(text)] == 2 for n, text in clean_texts.items()
    )

    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path)).where(
        "start = 0"
    )
    assert Counter(row.doc_id for row in pieces_df.collect()) == Counter(
        row[0] for row in mixed.elements()
    )
