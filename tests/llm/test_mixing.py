"""Tests for source mixing against reference implementations of budget redistribution and quota apportionment."""

import heapq
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest

from remitflow.llm import queries
from remitflow.llm.mixing import MixConfig, mix_sources, build_mixed_documents
from remitflow.operators.ordered import MAX_GROUP_ROWS_CONF
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    WORD,
    add_conflicting_columns,
    doc,
    documents,
    ordered,
    get_executed_plan,
    prose,
    collect_sorted_tuples,
)


def reference_redistributed_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets, remaining_budget = (
        dict(zip(sources, cycle((5, 2, 1)))),
        {},
        Fraction(3, 2) * sum(sizes.values()),
    )
    while capped_sources := [
        name
        for name in weights
        if remaining_budget * weights[name] / sum(weights.values()) > 2 * sizes[name]
    ]:
        for name in capped_sources:
            targets[name] = 2 * sizes[name]
            remaining_budget -= targets[name]
            del weights[name]
    return targets | {
        name: float(remaining_budget * weight / sum(weights.values()))
        for name, weight in weights.items()
    }


def test_targets_are_redistributed_and_met(spark, many_tasks, tmp_path):
    sources = ["hot"] * 9 + ["Zed", "a", "b", "b", "é", "😀", "\uffff", None]
    rows = [
        doc(doc_id, prose(doc_id, doc_id % 90), source=source)
        for doc_id, source in enumerate(sources * 12)
    ]
    rows += [*EDGE_CASE_DOCS[:-1], doc(500, "", source="silent")]
    sizes = [len(WORD.findall(row[1] or "")) for row in rows]
    source_sizes = Counter()
    for row, size in zip(rows, sizes):
        source_sizes[row[3]] += size
    targets = reference_redistributed_targets(source_sizes)

    add_conflicting_columns(documents(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    mixed_df = queries.source_mix(spark, str(tmp_path))
    assert not any(
        operator in get_executed_plan(mixed_df)
        for operator in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )
    actual = mixed_df.collect()
    sampled_word_counts = Counter()
    assert ordered((row.doc_id, row.size) for row in actual) == ordered(
        (row[0], size) for row, size in zip(rows, sizes)
    )
    for row in actual:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        full_epochs = int(row.target // max(row.source_size, 1))
        assert full_epochs * row.size <= row.taken <= min(full_epochs + 1, 2) * row.size
        sampled_word_counts[row.source] += row.taken
    assert all(
        abs(sampled_word_counts[source] - target) <= 1
        for source, target in targets.items()
    )


def test_quotas_match_sainte_lague_apportionment_and_spans_fill_them(spark):
    weights = {"a": 53, "b": 24, "c": 23, None: 23, "unwanted": 0}
    rows = [
        doc(doc_id, prose(doc_id, 50), source=source)
        for doc_id, source in enumerate([*weights, "unlisted"] * 8)
    ]
    mix = mix_sources(
        documents(spark, rows),
        MixConfig(weights, budget=0.25, shards=3, shard_blocks=20),
    )

    quotients = [
        (-Fraction(weight, 2 * block_index + 1), source_index, source)
        for source_index, (source, weight) in enumerate(weights.items())
        for block_index in range(60)
    ]
    expected_quotas = Counter(
        (source, rank // 20)
        for rank, (*_, source) in enumerate(heapq.nsmallest(60, quotients))
    )
    assert mix.block_size == 10
    assert collect_sorted_tuples(mix.quotas, "source", "shard", "quota") == ordered(
        (*key, quota) for key, quota in expected_quotas.items()
    )

    words = [
        (span.shard, span.doc_id, span.first_word + offset)
        for span in mix.spans.collect()
        for offset in range(span.words)
    ]
    assert len({word[1:] for word in words}) == 600 and all(
        0 <= position < 50 for *_, position in words
    )
    assert Counter((rows[doc_id][3], shard) for shard, doc_id, _ in words) == {
        key: 10 * quota for key, quota in expected_quotas.items()
    }


def test_mix_is_unchanged_when_sources_exceed_max_group_rows(spark, configure):
    docs_df = documents(
        spark,
        [doc(n, prose(n, 5 + n % 40), source=f"site{n % 50}") for n in range(200)],
    )
    config = MixConfig((5, 2, 1), budget=1.5, max_epochs=2, shards=4, shard_blocks=100)

    def collect_spans():
        return collect_sorted_tuples(
            mix_sources(docs_df, config).spans,
            "doc_id",
            "shard",
            "epoch",
            "first_word",
            "words",
        )

    single_window_spans = collect_spans()
    configure({MAX_GROUP_ROWS_CONF: "10"})
    assert single_window_spans and collect_spans() == single_window_spans


def test_document_upsampling_depends_only_on_seed(spark):
    rows = [doc(doc_id, prose(doc_id, 20)) for doc_id in range(60)] + 2 * [
        doc(None, prose("twice", 20))
    ]
    docs_df = add_conflicting_columns(documents(spark, [*rows, doc(99, None)]))

    def count_copies(df, seed):
        mixed_df = build_mixed_documents(
            df, MixConfig((1,), budget=1.5, max_epochs=2, seed=seed)
        )
        assert mixed_df.dtypes == docs_df.dtypes
        return Counter(collect_sorted_tuples(mixed_df, "doc_id", "text"))

    input_counts = Counter(row[:2] for row in rows)
    mixed_counts = count_copies(docs_df, 1)
    assert (
        input_counts <= mixed_counts <= input_counts + input_counts
        and abs(mixed_counts.total() - 93) <= 1
    )
    assert (
        count_copies(docs_df.repartition(5), 1)
        == mixed_counts
        != count_copies(docs_df, 2)
    )


@pytest.mark.parametrize(
    "arguments",
    [{"weights": ()}, {"weights": {"a": -1}}, {"weights": (1,), "max_epochs": 0}],
)
def test_rejects_invalid_mix_config(arguments):
    with pytest.raises(ValueError):
        MixConfig(**arguments)
