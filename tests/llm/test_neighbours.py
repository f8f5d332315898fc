"""Tests for graph-based approximate nearest neighbour search against brute-force search."""

import numpy as np
import pyarrow as pa
import pytest

from remitflow.llm import queries
from remitflow.llm.neighbours import SearchConfig, build_graph, search
from tests.llm.corpus import add_conflicting_columns


def embeddings(spark, rows):
    ids = pa.array([row[0] for row in rows], pa.int64())
    vectors = [row[1] for row in rows]
    return spark.createDataFrame(
        pa.table(
            {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(pa.float32()))}
        )
    )


def collect_ranked(results_df):
    return [tuple(row) for row in results_df.orderBy("query_id", "rank").collect()]


def compute_recall(results, vectors, query_vectors, k):
    """Return recall@k for `results`, asserting that scores are exact. `query_vectors` maps query ids to vectors."""
    hits = 0
    for query_id, query in query_vectors.items():
        scores = vectors.astype(float) @ query.astype(float)
        query_results = [row for row in results if row[0] == query_id]
        assert [row[1] for row in query_results] == list(range(1, k + 1))
        exact_scores = sorted(scores[[row[2] for row in query_results]], reverse=True)
        assert [row[3] for row in query_results] == pytest.approx(
            exact_scores, rel=1e-12
        )
        true_neighbours = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[: k + 1]
            if vec_id != query_id
        ][:k]
        hits += len({row[2] for row in query_results}.intersection(true_neighbours))
    return hits / (k * len(query_vectors))


def test_recall_with_clusters_unequal_norms_and_many_duplicates(spark, many_tasks):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(30, 24))[rng.integers(30, size=3040)]
    samples = (
        (centres + rng.normal(size=centres.shape)) * rng.lognormal(0, 0.3, (3040, 1))
    ).astype(np.float32)
    vectors = samples[:3000]
    unindexed_vectors = samples[3000:]
    vectors[::3] = vectors[0]
    query_vectors = {vec_id: vectors[vec_id] for vec_id in range(0, 3000, 50)} | dict(
        enumerate(unindexed_vectors, 5000)
    )

    graph = build_graph(embeddings(spark, list(enumerate(vectors))), degree=16)
    assert graph.links.selectExpr("count(*)", "max(size(ids))").first() == (2001, 32)
    results = collect_ranked(
        search(
            graph,
            embeddings(spark, query_vectors.items()),
            10,
            SearchConfig(beam=64, max_beam=64),
        )
    )
    assert compute_recall(results, vectors, query_vectors, 10) >= 0.95


def test_beam_is_widened_when_measured_recall_is_too_low(spark, caplog):
    vectors = np.random.default_rng(1).normal(size=(2000, 48)).astype(np.float32)
    query_vectors = dict(enumerate(vectors[:100]))
    graph = build_graph(embeddings(spark, list(enumerate(vectors))), degree=8)
    queries_df = embeddings(spark, query_vectors.items())

    narrow_beam_recall = compute_recall(
        collect_ranked(
            search(graph, queries_df, 10, SearchConfig(beam=40, max_beam=40))
        ),
        vectors,
        query_vectors,
        10,
    )
    assert narrow_beam_recall < 0.9 and f"finds {narrow_beam_recall:.1%}" in caplog.text
    wide_beam_df = search(graph, queries_df, 10, SearchConfig(beam=40, min_recall=0.9))
    assert (
        compute_recall(collect_ranked(wide_beam_df), vectors, query_vectors, 10) >= 0.9
    )


def test_recall_on_sample_embeddings(spark, sample_data):
    vectors = np.array(
        [
            row.embedding
            for row in sorted(queries.table(spark, sample_data, "embeddings").collect())
        ]
    )
    query_vectors = {vec_id: vectors[vec_id] for vec_id in range(0, len(vectors), 20)}
    results = collect_ranked(queries.nearest_neighbours(spark, sample_data))
    assert (
        len(results) == 20 * len(query_vectors)
        and compute_recall(results, vectors, query_vectors, 20) >= 0.99
    )


def test_handles_invalid_vectors_ties_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [(20 * i, vector) for i, vector in enumerate(invalid_vectors, 1)] + [
        (None, [9.0, 9.0])
    ]
    rows += 2 * [(0, [1.0, 0.0]), (7, [1.0, 0.0])]
    rows += [
        (3, [1.0, 5.0]),
        (5, [2.0]),
        (5, [-4.0, 0.0]),
        (9, [-1.0, 0.0, 3.0]),
        (11, [2.0**100, 0.0]),
    ]
    embeddings_df = add_conflicting_columns(embeddings(spark, rows))
    results = collect_ranked(
        search(build_graph(embeddings_df), embeddings_df.where("vec_id % 20 = 0"))
    )
    assert results == [
        (0, 1, 11, 2.0**100),
        (0, 2, 5, 2.0),
        (0, 3, 3, 1.0),
        (0, 4, 7, 1.0),
        (0, 5, 9, -1.0),
    ]
