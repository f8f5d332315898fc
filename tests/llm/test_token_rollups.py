"""Tests that token totals maintained from signed deltas match a full recomputation."""

from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from remitflow.filesystem import StagingFolder
from remitflow.llm import queries
from remitflow.llm.token_rollups import (
    TOTALS_SCHEMA,
    InvalidTotalsError,
    TokenRollup,
    count_tokens,
    build_delete_deltas,
    build_insert_deltas,
    build_update_deltas,
)
from remitflow.llm.tokens import tokenizer_path, tokenizer_version
from remitflow.session import materialize
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    add_conflicting_columns,
    doc,
    documents,
    ordered,
    prose,
    collect_sorted_tuples,
)


def reference_token_counts(rows, path):
    tokenizer = Tokenizer.from_file(path)
    totals = defaultdict(lambda: np.zeros(3, int))
    for _, text, lang, source, _ in rows:
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        totals[source, lang] += (1, len(token_ids), len((text or "").encode()))
    return ordered(
        (*key, tokenizer_version(path), *sums.tolist()) for key, sums in totals.items()
    )


def make_token_counts_df(spark, tokens):
    return spark.sql(
        f"SELECT 'web' source, 'ka' lang, 'v1' tokenizer, 1L documents, {tokens}L tokens, 9L bytes"
    )


def test_totals_match_recomputation_after_inserts_deletes_and_updates(spark, tmp_path):
    old_path = tokenizer_path()
    new_path = tokenizer_path("byte_bpe_50k.json")
    deleted_doc = doc(1, prose(1), source="gone")
    original_doc = doc(2, prose(2), lang=None)
    updated_doc = doc(2, prose(3, 9), "or", "books")

    def compute_counts(rows, path=old_path):
        return materialize(
            count_tokens(
                add_conflicting_columns(documents(spark, rows)).coalesce(1), path
            )
        )

    rollup = TokenRollup(spark, str(tmp_path))
    edge_case_counts = compute_counts(EDGE_CASE_DOCS)
    updated_counts = compute_counts([updated_doc])
    assert rollup.totals().isEmpty()
    rollup.commit(
        build_insert_deltas(
            edge_case_counts.union(compute_counts([deleted_doc, original_doc]))
        ),
        "load/1",
    )
    rollup.commit(
        build_delete_deltas(compute_counts([deleted_doc])).union(
            build_update_deltas(compute_counts([original_doc]), updated_counts)
        ),
        2,
    )
    rollup.commit(
        build_update_deltas(updated_counts, compute_counts([updated_doc], new_path)),
        "new tokenizer",
    )

    assert rollup.batches() == ["load/1", "2", "new tokenizer"]
    assert collect_sorted_tuples(
        rollup.totals(as_of=2), *TOTALS_SCHEMA.names
    ) == reference_token_counts([*EDGE_CASE_DOCS, updated_doc], old_path)
    assert collect_sorted_tuples(rollup.totals(), *TOTALS_SCHEMA.names) == ordered(
        reference_token_counts(EDGE_CASE_DOCS, old_path)
        + reference_token_counts([updated_doc], new_path)
    )


def test_commit_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    rollup = TokenRollup(spark, str(tmp_path))
    assert rollup.commit(build_insert_deltas(make_token_counts_df(spark, 5)), "a")
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(StagingFolder, "publish", raise_interrupt)
        patch.setattr(StagingFolder, "discard", raise_interrupt)
        rollup.commit(build_insert_deltas(make_token_counts_df(spark, 7)), "b")
    assert collect_sorted_tuples(rollup.totals(), "documents", "tokens") == [(1, 5)]

    restarted_rollup = TokenRollup(spark, str(tmp_path))
    assert [
        restarted_rollup.commit(
            build_insert_deltas(make_token_counts_df(spark, 7)), batch_id
        )
        for batch_id in "bba"
    ] == [True, False, False]
    assert collect_sorted_tuples(restarted_rollup.totals(), "documents", "tokens") == [
        (2, 12)
    ]


@pytest.mark.parametrize("tokens", [4, 6])
def test_rejects_delete_that_does_not_match_committed_counts(spark, tmp_path, tokens):
    rollup = TokenRollup(spark, str(tmp_path))
    rollup.commit(build_insert_deltas(make_token_counts_df(spark, 5)), "a")
    with pytest.raises(InvalidTotalsError):
        rollup.commit(build_delete_deltas(make_token_counts_df(spark, tokens)), "b")
    assert rollup.batches() == ["a"]


def test_commit_works_as_foreach_batch_sink(spark, tmp_path):
    for tokens in (5, 7):
        build_insert_deltas(make_token_counts_df(spark, tokens)).write.parquet(
            str(tmp_path / "changes"), mode="append"
        )
    rollup = TokenRollup(spark, str(tmp_path / "totals"))
    deltas_df = (
        spark.readStream.schema(TOTALS_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .parquet(str(tmp_path / "changes"))
    )
    writer = deltas_df.writeStream.foreachBatch(rollup.commit).option(
        "checkpointLocation", str(tmp_path / "progress")
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    assert rollup.batches() == ["0", "1"] and collect_sorted_tuples(
        rollup.totals(), "documents", "tokens"
    ) == [(2, 12)]


def test_token_totals_match_reference_on_sample_corpus(spark, sample_data):
    expected = reference_token_counts(
        queries.table(spark, sample_data, "documents").collect(), tokenizer_path()
    )
    assert (
        collect_sorted_tuples(
            queries.token_totals(spark, sample_data), *TOTALS_SCHEMA.names
        )
        == expected
    )
