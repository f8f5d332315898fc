"""Distributed connected components for graphs of any size and topology."""

import math
from collections.abc import Iterator
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    lit,
    min_by,
    struct,
    transform,
    xxhash64,
)

from remitflow.operators.keyed import skew_safe_join
from remitflow.operators.ordered import group_limit
from remitflow.session import materialize, stored

# Number of Arrow batches a task merges at a time, which bounds its memory usage.
_BATCHES_PER_MERGE = 50


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in an edge list (`node`, `other`) with its connected `component`."""
    return components_of_lists(
        _to_adjacency_lists(edges.where(col("node") != col("other")))
    )


def components_of_lists(links: DataFrame) -> DataFrame:
    """Compute connected components from adjacency lists (`node`, `others`) without exploding the arrays.

    The graph is contracted iteratively. Each task finds the components within its partition, each node
    takes the lowest-ranked root assigned by any task, and the edges between different roots form the
    next, smaller graph. Ranks are rehashed on every iteration, so the graph shrinks by a constant
    factor regardless of topology (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Edges are partitioned on both endpoints to avoid skew from high-degree nodes. Each
    contracted graph is coalesced based on its edge count, since larger partitions merge more per iteration.
    Links and labels are never broadcast, because compressed size is a poor estimate of their in-memory size.
    """
    label_stack = []
    for seed in count():
        local_roots = stored(_merge_within_partitions(links, seed), "stars")
        best_root = min_by("root", struct(_rank(col("root"), seed), "root"))
        label_stack.append(
            local_roots.groupBy("node").agg(best_root.alias("component"))
        )
        edges = stored(_contract_edges(local_roots, label_stack[-1]), "edges")
        if not (edge_count := edges.count()):
            break
        links = _to_adjacency_lists(edges).coalesce(
            math.ceil(edge_count / group_limit(edges))
        )

    labels = label_stack.pop()
    while label_stack:
        parent_labels = labels.select(
            col("node").alias("component"), col("component").alias("merged_into")
        )
        resolved = skew_safe_join(
            label_stack.pop(), parent_labels.hint("merge"), ["component"]
        )
        labels = materialize(
            resolved.select(
                "node", coalesce("merged_into", "component").alias("component")
            )
        )
    return labels


def _rank(node: Column, seed: int) -> Column:
    return xxhash64(lit(seed), node)


def _to_adjacency_lists(edges: DataFrame) -> DataFrame:
    return (
        edges.select("node", "other")
        .distinct()
        .select("node", array("other").alias("others"))
    )


def _contract_edges(local_roots: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace both endpoints of each node-to-root edge with their component labels and drop self-loops."""
    labels = labels.hint("merge")
    source_labelled = skew_safe_join(local_roots, labels, ["node"]).select(
        col("root").alias("node"), col("component").alias("other")
    )
    contracted = skew_safe_join(source_labelled, labels, ["node"]).select(
        col("component").alias("node"), "other"
    )
    return contracted.where(col("node") != col("other"))


def _merge_within_partitions(links: DataFrame, seed: int) -> DataFrame:
    """Map each node to the `root` (lowest-ranked node) of its partition-local component."""

    def merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _BATCHES_PER_MERGE):
            groups, ranks = pa.concat_batches(chunk).columns
            encoded_nodes = groups.flatten().dictionary_encode()
            _, first_indices = np.unique(encoded_nodes.indices, return_index=True)
            rank_order = np.argsort(ranks.flatten().to_numpy()[first_indices])
            sizes = groups.value_lengths().to_numpy()
            dst = np.argsort(rank_order)[encoded_nodes.indices]
            src = np.repeat(dst[np.cumsum(sizes) - sizes], sizes)

            root = np.arange(len(rank_order))
            while (root[src] != root[dst]).any():
                np.minimum.at(
                    root,
                    np.maximum(root[src], root[dst]),
                    np.minimum(root[src], root[dst]),
                )
                while (root != root[root]).any():
                    root = root[root]
            node_ids = encoded_nodes.dictionary.take(rank_order)
            yield pa.record_batch({"node": node_ids, "root": node_ids.take(root)})

    node_type = links.schema["node"].dataType.simpleString()
    groups = links.select(array_prepend("others", col("node")).alias("group"))
    ranks = transform("group", lambda node: _rank(node, seed)).alias("ranks")
    return groups.select("group", ranks).mapInArrow(
        merge_batches, f"node {node_type}, root {node_type}"
    )
