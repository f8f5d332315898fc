"""Task-side batch functions for neighbour search: quantize vectors, score candidates and merge top-k lists.

A neighbour list is a row of `LIST_SCHEMA`: the `ids` and `scores` of the nearest vectors found for a `node`, by
descending score. Entries are `fresh` until they have been expanded. `floor` is the score a candidate must exceed.
A candidate list has the same schema, with a null `code`.
"""

import numpy as np
import pyarrow as pa

from remitflow.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    from_binary,
    from_lists,
    is_run_start,
    row_indices,
    positions_in_row,
    run_offsets,
    to_binary,
    to_lists,
)
from remitflow.llm.batches import Batches, rebatch_by_key

LIST_SCHEMA = "node long, code binary, floor double, ids array<long>, scores array<double>, fresh array<boolean>"

_MAX_QUANTIZED_VALUE = 2**15 - 1
_SCALE_BYTES = 8
_VISIT_BATCH_SIZE = 512


def _layout(dimensions: int) -> np.dtype:
    return np.dtype([("scale", "<f8"), ("units", "<i2", (dimensions,))])


def _decode(codes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    values, _ = from_binary(codes, _layout((len(codes[0].as_py()) - _SCALE_BYTES) // 2))
    return values["scale"], values["units"].astype(np.float32)


def _build_list_batch(
    nodes, offsets, ids, scores, fresh, codes=None, thresholds=None
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "node": nodes,
            "code": pa.nulls(len(nodes), pa.binary()) if codes is None else codes,
            "floor": np.full(len(nodes), -np.inf) if thresholds is None else thresholds,
            "ids": to_lists(pa.array(ids, pa.int64()), offsets),
            "scores": to_lists(pa.array(scores, pa.float64()), offsets),
            "fresh": to_lists(pa.array(fresh, pa.bool_()), offsets),
        }
    )


def _top_k_indices(
    nodes: np.ndarray,
    ids: np.ndarray,
    scores: np.ndarray,
    fresh: np.ndarray,
    width: int,
) -> np.ndarray:
    """Return the indices of each node's top `width` distinct ids, sorted by node and descending score.

    Deduplication prefers an existing entry to a fresh one.
    """
    pair_hashes = (
        nodes.view(np.uint64) * HASH_MULTIPLIER + ids.view(np.uint64)
    ) << np.uint64(1)
    order = np.argsort(pair_hashes + fresh)
    order = order[is_run_start(pair_hashes[order])]
    order = order[np.lexsort((-scores[order], nodes[order]))]
    return order[positions_in_row(run_offsets(nodes[order])) < width]


def _build_candidate_batch(
    nodes: np.ndarray, ids: np.ndarray, scores: np.ndarray, width: int
) -> pa.RecordBatch:
    """Build one candidate list per node, so that even a hot key produces at most one row per batch."""
    fresh = np.ones(len(nodes), bool)
    top_k = _top_k_indices(nodes, ids, scores, fresh, width)
    offsets = run_offsets(nodes[top_k])
    return _build_list_batch(
        nodes[top_k][offsets[:-1]], offsets, ids[top_k], scores[top_k], fresh[top_k]
    )


def empty_lists(batches: Batches, dimensions: int) -> Batches:
    """Yield an empty neighbour list for each (`node`, `vector`) row.

    Its `code` is the vector quantized to int16, scaled by its largest absolute component.
    """
    for batch in batches:
        values, offsets = from_lists(batch["vector"])
        vectors = np.zeros((len(batch), dimensions))
        vectors[row_indices(offsets), positions_in_row(offsets)] = values
        max_abs = np.abs(vectors).max(axis=1).clip(np.finfo(np.float64).tiny)
        codes = np.empty(len(batch), _layout(dimensions))
        codes["scale"], codes["units"] = max_abs / _MAX_QUANTIZED_VALUE, np.rint(
            vectors / max_abs[:, None] * _MAX_QUANTIZED_VALUE
        )
        packed = to_binary(
            codes.view(np.uint8), codes.itemsize * np.arange(len(batch) + 1)
        ).cast(pa.binary())
        yield _build_list_batch(
            batch["node"], np.zeros(len(batch) + 1, np.int64), [], [], [], packed
        )


def introduce(batches: Batches, per_member: int, width: int) -> Batches:
    """Run the NN-descent local join within each pivot's group.

    Yields each member's top `per_member` candidates that score above its `floor`. Pairs with no fresh member
    are skipped because they have already been compared.
    """
    for batch in rebatch_by_key(batches, "pivot"):
        offsets = run_offsets(batch["pivot"].to_numpy())
        rows = offsets[:-1, None] + np.arange(np.diff(offsets).max())
        is_valid = rows < offsets[1:, None]
        rows = rows * is_valid
        members = batch["member"].to_numpy()[rows]
        thresholds = np.where(is_valid, batch["floor"].to_numpy()[rows], np.inf)
        fresh = batch["fresh"].to_numpy(zero_copy_only=False)[rows]
        scales, quantized = (array[rows] for array in _decode(batch["code"]))

        scores = (quantized @ quantized.transpose(0, 2, 1)) * (
            scales[:, :, None] * scales[:, None, :]
        )
        pair_mask = (
            (fresh[:, :, None] | fresh[:, None, :])
            & is_valid[:, None, :]
            & ~np.eye(rows.shape[1], dtype=bool)
        )
        scores = np.where(pair_mask, scores, -np.inf)
        top_k = np.argpartition(scores, -min(per_member, rows.shape[1]), axis=2)[
            :, :, -per_member:
        ]
        scores = np.take_along_axis(scores, top_k, axis=2)
        selected = group, member, _ = np.nonzero(scores > thresholds[:, :, None])
        yield _build_candidate_batch(
            members[group, member],
            members[group, top_k[selected]],
            scores[selected],
            width,
        )


def look_around(batches: Batches, width: int) -> Batches:
    """Expand the nodes visited by each query `node`, yielding neighbours that score above its `floor` as candidates."""
    for input_batch in batches:
        for start in range(0, len(input_batch), _VISIT_BATCH_SIZE):
            batch = input_batch.slice(start, _VISIT_BATCH_SIZE)
            ids, offsets = from_lists(batch["ids"])
            rows = row_indices(offsets)
            (query_scales, query_quantized), (scales, quantized) = _decode(
                batch["code"]
            ), _decode(batch["codes"].flatten())
            scores = np.einsum("ij,ij->i", quantized, query_quantized[rows]) * (
                scales * query_scales[rows]
            )
            selected = scores > batch["floor"].to_numpy()[rows]
            yield _build_candidate_batch(
                batch["node"].to_numpy()[rows[selected]],
                ids[selected],
                scores[selected],
                width,
            )


def compare_all(batches: Batches, probes: pa.RecordBatch, width: int) -> Batches:
    """Score a small set of `probes` against every node by brute force, yielding each probe's top `width` per batch."""
    probe_scales, probe_quantized = _decode(probes["code"])
    for batch in batches:
        scales, quantized = _decode(batch["code"])
        scores = (probe_quantized @ quantized.T) * np.outer(probe_scales, scales)
        top_k = np.argpartition(scores, -min(width, len(batch)), axis=1)[:, -width:]
        probe_nodes = np.repeat(probes["node"].to_numpy(), top_k.shape[1])
        ids = batch["node"].to_numpy()[top_k.ravel()]
        yield _build_candidate_batch(
            probe_nodes, ids, np.take_along_axis(scores, top_k, axis=1).ravel(), width
        )


def accept(batches: Batches, width: int) -> Batches:
    """Merge candidates into each node's list, marking only new entries as fresh. Input must be sorted by node."""
    for batch in rebatch_by_key(batches, "node"):
        (ids, offsets), (scores, _) = from_lists(batch["ids"]), from_lists(
            batch["scores"]
        )
        rows = row_indices(offsets)
        is_candidate = batch["code"].is_null().to_numpy(zero_copy_only=False)
        nodes = batch["node"].to_numpy()
        top_k = _top_k_indices(nodes[rows], ids, scores, is_candidate[rows], width)

        top_k_nodes = nodes[rows[top_k]]
        list_nodes = nodes[~is_candidate]
        sizes = np.searchsorted(top_k_nodes, list_nodes, "right") - np.searchsorted(
            top_k_nodes, list_nodes
        )
        offsets = lengths_to_offsets(sizes)
        thresholds = np.full(len(list_nodes), -np.inf)
        thresholds[sizes == width] = scores[top_k][offsets[1:][sizes == width] - 1]
        codes = batch["code"].drop_null()
        yield _build_list_batch(
            list_nodes,
            offsets,
            ids[top_k],
            scores[top_k],
            is_candidate[rows[top_k]],
            codes,
            thresholds,
        )
