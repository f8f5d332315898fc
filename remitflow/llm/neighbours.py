"""Approximate nearest neighbours by inner product, using an NN-descent graph and greedy beam search.

Dong, Charikar and Li, "Efficient k-nearest neighbor graph construction for generic similarity measures", 2011.
Graph construction and search both run as iterative Spark joins. No task or broadcast holds more than one batch
of graph rows.

Input DataFrames have `vec_id` and `embedding` columns. Rows with a null id are ignored, as are vectors that are null,
all zero or contain a null or non-finite component. Shorter vectors are treated as zero-padded.
"""

import logging
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_max,
    array_min,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count_distinct,
    desc,
    exists,
    explode,
    forall,
    get,
    greatest,
    inline,
    lit,
    pmod,
    row_number,
    size,
    struct,
    xxhash64,
    zip_with,
)

from remitflow.llm import neighbour_lists as lists
from remitflow.llm.batches import map_batches
from remitflow.operators.keyed import skew_safe_join, union_by_name
from remitflow.session import SHUFFLE_CLEANUP_CONF, materialize, using_settings

log = logging.getLogger(__name__)

_RANDOM_GROUPS_PER_NODE = 3
_CANDIDATES_PER_MEMBER = 3
_ENTRY_POINTS = 1024
_ENTRIES_PER_QUERY = 4
# Quantized scores within this relative tolerance of each other may be ranked in the wrong order.
_QUANTIZATION_TOLERANCE = 1e-4


@dataclass(frozen=True)
class NeighbourGraph:
    """A k-NN graph index. Identical vectors share one `node`, so duplicates cannot fill a neighbour list.

    vectors: `vec_id`, `vector` and `node` for every valid row.
    codes: each `node` with its quantized vector in `code`.
    links: each node (`pivot`) with the `ids` and `codes` of its neighbourhood, so each search step needs one join.
    entries: a bounded random sample of nodes used as search entry points.
    """

    vectors: DataFrame
    codes: DataFrame
    links: DataFrame
    entries: list[int]
    dimensions: int


@dataclass(frozen=True)
class SearchConfig:
    """Beam search settings. Each query keeps its top `beam` nodes, and a wider beam improves recall.

    Up to `probes` queries are also run by brute force, only to measure recall. While recall is below
    `min_recall`, the search continues for all queries with the beam width doubled, up to `max_beam`.
    """

    beam: int = 256
    max_beam: int = 16_384
    probes: int = 200
    min_recall: float = 0.95


def build_graph(
    df: DataFrame,
    degree: int = 32,
    convergence_threshold: float = 0.3,
    max_iterations: int = 20,
) -> NeighbourGraph:
    """Build a graph that links each vector to approximately its `degree` nearest neighbours.

    Neighbour lists are initialized from random groups. Each iteration joins every node's forward and reverse
    neighbours with their vectors and compares them pairwise. Iteration stops once the fraction of links updated is
    at most `convergence_threshold`, since the search compensates for the remaining error.
    """
    with using_settings(df.sparkSession, SHUFFLE_CLEANUP_CONF):
        vectors = materialize(_select_valid_vectors(df))
        num_nodes, dimensions = (
            vectors.agg(count_distinct("node"), F.max(size("vector"))).fillna(1).first()
        )
        graph = materialize(_init_neighbour_lists(vectors, dimensions))
        entry_points = [
            row.node for row in graph.select("node").orderBy("node").take(_ENTRY_POINTS)
        ]

        graph = _merge_candidates(
            graph,
            _generate_candidates(
                _assign_random_groups(graph, num_nodes // (2 * degree)), degree, degree
            ),
            degree,
        )
        for _ in range(max_iterations):
            graph = _merge_candidates(
                graph,
                _generate_candidates(
                    _build_neighbourhoods(graph, degree), _CANDIDATES_PER_MEMBER, degree
                ),
                degree,
            )
            num_updates = (
                graph.agg(F.sum(size(array_remove("fresh", False)))).first()[0] or 0
            )
            if num_updates <= convergence_threshold * num_nodes * degree:
                break
        members = collect_list(struct("member", "code"))
        by_pivot = _build_neighbourhoods(graph, degree).groupBy("pivot")
        links = materialize(
            by_pivot.agg(members["member"].alias("ids"), members["code"].alias("codes"))
        )
    return NeighbourGraph(
        vectors, graph.select("node", "code"), links, entry_points, dimensions
    )


def search(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 20,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return up to `k` approximate nearest neighbours per query as `query_id`, `rank` (1-based), `vec_id`, `score`.

    Each query starts from its own vector, if indexed, and a few entry points. Each step expands the unvisited nodes
    in its beam, until none remain in the top quarter. Candidates are then rescored in double precision from the
    original vectors, with ties broken by the smaller `vec_id`. A query's own id is excluded, and duplicate ids keep
    their highest score. The measured recall is logged, as a warning if it stays below `config.min_recall`.
    """
    width = max(config.beam, 2 * k)
    spark = queries.sparkSession
    # Partition the links once to avoid shuffling them at every step. Lost partitions are rebuilt from their checkpoint.
    links = graph.links.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "pivot"
    )
    links = links.sortWithinPartitions("pivot").persist()
    try:
        links.count()
        with using_settings(spark, SHUFFLE_CLEANUP_CONF):
            query_vectors = materialize(_select_valid_vectors(queries))
            beams = materialize(_init_neighbour_lists(query_vectors, graph.dimensions))
            ground_truth = _find_exact_neighbours(graph.codes, beams, config.probes, k)
            beams = _beam_search(
                links, beams, _starting_points(graph.entries), width, k
            )
            while (
                recall := _recall(beams, ground_truth)
            ) < config.min_recall and 2 * width <= config.max_beam:
                width *= 2
                beams = _beam_search(links, beams, col("ids"), width, k)
    finally:
        links.unpersist()
    level = logging.INFO if recall >= config.min_recall else logging.WARNING
    log.log(
        level,
        "a beam of %d finds %.1f%% of the true neighbours of the probes",
        width,
        100 * recall,
    )
    return _rerank_exact(query_vectors, beams, graph.vectors, k)


def _beam_search(
    links: DataFrame, beams: DataFrame, start_nodes: Column, width: int, k: int
) -> DataFrame:
    """Run a greedy beam search from `start_nodes` and return the updated `beams`."""
    frontier = beams.withColumn("floor", lit(float("-inf"))).withColumn(
        "pivot", explode(start_nodes)
    )
    while not frontier.isEmpty():
        expanded = frontier.select("pivot", "node", "code", "floor").join(
            links, "pivot"
        )
        beams = _merge_candidates(
            beams,
            map_batches(
                expanded, partial(lists.look_around, width=width), lists.LIST_SCHEMA
            ),
            width,
        )
        active_beams = beams.where(
            array_contains(F.slice("fresh", 1, max(width // 4, k)), True)
        )
        frontier = active_beams.withColumn(
            "pivot", explode(F.filter("ids", lambda _, index: col("fresh")[index]))
        )
    return beams


def _find_exact_neighbours(
    codes: DataFrame, beams: DataFrame, num_probes: int, k: int
) -> list[Row]:
    """Find the top `k` neighbours of `num_probes` queries by batched brute force.

    Returns (`node`, `ids`, `scores`) rows, excluding self-matches.
    """
    probes = (
        beams.select("node", "code")
        .orderBy("node")
        .limit(num_probes)
        .toArrow()
        .combine_chunks()
    )
    if not probes.num_rows:
        return []
    candidates = map_batches(
        codes,
        partial(lists.compare_all, probes=probes.to_batches()[0], width=k + 1),
        lists.LIST_SCHEMA,
    )
    neighbours = candidates.select("node", inline(arrays_zip("ids", "scores"))).where(
        col("ids") != col("node")
    )
    return (
        _top_k_per_key(neighbours, "node", [desc("scores"), "ids"], k)
        .drop("rank")
        .collect()
    )


def _recall(beams: DataFrame, ground_truth: list[Row]) -> float:
    """Return the fraction of `ground_truth` neighbours found in their query's beam.

    A neighbour also counts as found if the beam is full and its lowest score is at least as high, within tolerance.
    """
    probe_beams = (
        beams.where(col("node").isin({row.node for row in ground_truth}))
        .select("node", "ids", "floor")
        .collect()
    )
    beam_by_node = {
        node: (set(ids), threshold + _QUANTIZATION_TOLERANCE * abs(threshold))
        for node, ids, threshold in probe_beams
    }
    hits = [
        neighbour in beam_by_node[node][0] or score <= beam_by_node[node][1]
        for node, neighbour, score in ground_truth
    ]
    return sum(hits) / len(hits) if hits else 1.0


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    is_valid = col("vec_id").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    return (
        df.where(is_valid)
        .select("vec_id", vector.alias("vector"), xxhash64(vector).alias("node"))
        .distinct()
    )


def _init_neighbour_lists(vectors: DataFrame, dimensions: int) -> DataFrame:
    nodes = vectors.select(
        "node", F.slice("vector", 1, dimensions).alias("vector")
    ).dropDuplicates(["node"])
    return map_batches(
        nodes, partial(lists.empty_lists, dimensions=dimensions), lists.LIST_SCHEMA
    )


def _top_k_per_key(
    df: DataFrame, key: str, order: list[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows per key with their `rank`. Each task applies the limit locally before the shuffle."""
    rank = row_number().over(Window.partitionBy(key).orderBy(*order))
    return df.withColumn("rank", rank).where(col("rank") <= k)


def _assign_random_groups(graph: DataFrame, num_groups: int) -> DataFrame:
    """Assign each node to a few random groups, in the output format of `_build_neighbourhoods`."""
    num_groups = max(num_groups, 1)
    group_ids = [
        pmod(xxhash64("node", lit(salt)), lit(num_groups)) + salt * num_groups
        for salt in range(_RANDOM_GROUPS_PER_NODE)
    ]
    member = col("node").alias("member")
    pivot = explode(array(*group_ids)).alias("pivot")
    members = graph.select(member, "code", "floor", pivot, lit(True).alias("fresh"))
    return members.repartition("pivot").sortWithinPartitions("pivot", "member")


def _build_neighbourhoods(graph: DataFrame, degree: int) -> DataFrame:
    """Pair each `pivot` with itself and its forward and reverse neighbours, one `member` per row, sorted by pivot.

    Hubs are capped at their `2 * degree` closest members, similar to reverse neighbour sampling in NN-descent.
    """
    edges = arrays_zip(col("ids").alias("other"), col("scores").alias("score"), "fresh")
    self_edge = struct(
        col("node").alias("other"),
        lit(float("inf")).alias("score"),
        lit(False).alias("fresh"),
    )
    member = col("node").alias("member")
    pivot = col("node").alias("pivot")

    reverse_edges = graph.select(
        member, "code", "floor", inline(array_append(edges, self_edge))
    )
    forward_edges = graph.select(pivot, inline(edges)).withColumnRenamed(
        "other", "member"
    )
    forward_with_codes = skew_safe_join(
        forward_edges, graph.select(member, "code", "floor", "ids"), ["member"], "inner"
    )
    forward_only = forward_with_codes.where(~array_contains("ids", col("pivot"))).drop(
        "ids"
    )
    members = union_by_name(
        reverse_edges.withColumnRenamed("other", "pivot"), forward_only
    )
    return _top_k_per_key(members, "pivot", [desc("score"), "member"], 2 * degree).drop(
        "rank", "score"
    )


def _generate_candidates(members: DataFrame, per_member: int, width: int) -> DataFrame:
    return map_batches(
        members,
        partial(lists.introduce, per_member=per_member, width=width),
        lists.LIST_SCHEMA,
    )


def _merge_candidates(
    current: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    combined = (
        union_by_name(current, candidates)
        .drop("floor", "fresh")
        .repartition("node")
        .sortWithinPartitions("node")
    )
    return materialize(
        map_batches(combined, partial(lists.accept, width=width), lists.LIST_SCHEMA)
    )


def _starting_points(entry_points: list[int]) -> Column:
    """Return the query's own node and a few `entry_points`, chosen by hash so that none becomes a hot key."""
    choices = lit(np.array(entry_points or [0], np.int64))
    indices = (
        pmod(F.hash("node", lit(salt)), size(choices))
        for salt in range(_ENTRIES_PER_QUERY)
    )
    return array("node", *(choices[index] for index in indices))


def _rerank_exact(
    query_vectors: DataFrame, beams: DataFrame, vectors: DataFrame, k: int
) -> DataFrame:
    """Rerank the original vectors of each beam's top `2 * k` nodes, plus any tied within the quantization tolerance."""
    scores = col("scores")
    tolerance = _QUANTIZATION_TOLERANCE * greatest(
        F.abs(array_max(scores)), F.abs(array_min(scores))
    )
    cutoff = coalesce(get(scores, 2 * k - 1) - tolerance, lit(float("-inf")))
    entries = beams.select(
        "node", cutoff.alias("cutoff"), inline(arrays_zip("ids", "scores"))
    )
    candidates = (
        entries.where(scores >= col("cutoff"))
        .groupBy("node")
        .agg(collect_list("ids").alias("all"))
    )

    queries = query_vectors.select(
        col("vec_id").alias("query_id"), col("vector").alias("query"), "node"
    )
    query_candidates = skew_safe_join(queries, candidates, ["node"], "inner").select(
        "query_id", "query", explode("all").alias("node")
    )
    # Duplicate vectors tie, so only their k smallest ids can rank. Keep one extra in case the query's id is among them.
    capped_vectors = _top_k_per_key(vectors, "node", ["vec_id"], k + 1).drop("rank")
    pairs = skew_safe_join(query_candidates, capped_vectors, ["node"], "inner").where(
        col("vec_id") != col("query_id")
    )

    products = zip_with(
        "query", "vector", lambda left, right: coalesce(left * right, lit(0.0))
    )
    score = aggregate(products, lit(0.0), lambda total, product: total + product)
    scored = pairs.groupBy("query_id", "vec_id").agg(F.max(score).alias("score"))
    return _top_k_per_key(scored, "query_id", [desc("score"), "vec_id"], k).select(
        "query_id", "rank", "vec_id", "score"
    )
