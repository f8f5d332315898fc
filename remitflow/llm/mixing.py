"""Weighted source mixing by Sainte-Lague (Webster) apportionment, using only DataFrame functions.

Each source's documents are concatenated in a seeded order and split into blocks with a fixed word count. Block
slots (the `seat` column) are allocated to sources by the highest quotients v / 1, v / 3, v / 5 and so on, where v is
the source's target in blocks (`votes`). Any contiguous range of slots approximates the weights and can serve as a shard.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    sequence,
    when,
    xxhash64,
)

from remitflow.llm.documents import document_key, replicate_documents
from remitflow.llm.text import WORD_PATTERN
from remitflow.operators.keyed import skew_safe_join
from remitflow.operators.ordered import with_running_totals
from remitflow.session import materialize

_CONTENT_COLUMNS = ("text", "source")


@dataclass(frozen=True)
class MixConfig:
    """Source weights, word budget and sharding settings for a data mix.

    `weights` maps sources (including None) to weights; unlisted sources get weight 0. A sequence of weights is
    instead assigned round-robin to the sources in code point order, nulls last. The total word budget is `budget`
    times the corpus word count, and no source is read more than `max_epochs` times. The block size is chosen so
    that each of the `shards` gets about `shard_blocks` blocks.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 1
    shards: int = 64
    shard_blocks: int = 1024
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or not all(
            0 <= value < math.inf for value in (*weights, self.budget)
        ):
            raise ValueError(
                "a recipe needs weights, and they and the budget must be finite and not negative"
            )
        if min(self.max_epochs, self.shards, self.shard_blocks) < 1:
            raise ValueError("max_epochs, shards and shard_blocks must be at least 1")


@dataclass(frozen=True)
class Mix:
    """A sampling plan, from per-source targets to per-document word spans. `serial` is a unique corpus row id.

    sizes: `serial`, `document`, `source` and `size` for every corpus row.
    targets: `source`, `source_size`, `weight` and the `target` word count.
    quotas: `source`, `shard` and the number of blocks (`quota`) the source contributes to the shard.
    spans: a row's `serial`, `doc_id`, `document` and `size`, with the number of `words` sampled for a `shard` in an
        `epoch`, starting at the zero-based offset `first_word`.
    """

    block_size: int
    sizes: DataFrame
    targets: DataFrame
    quotas: DataFrame
    spans: DataFrame

    def by_document(self) -> DataFrame:
        """Join `sizes` with `targets` and each row's sampled word count (`taken`), including repeats."""
        sampled_words = self.spans.groupBy("serial").agg(F.sum("words").alias("taken"))
        return skew_safe_join(
            self.sizes.join(sampled_words, "serial", "left").fillna({"taken": 0}),
            self.targets,
            ["source"],
        )


def mix_sources(docs: DataFrame, config: MixConfig) -> Mix:
    """Allocate blocks of words to the sources in `docs`, and select the blocks using the configured seed.

    Each source's sampled word count is within a few blocks of its target, and a source is read in full before any of
    it is repeated. Null is treated as its own source. Null and blank texts have size 0 and are never sampled. Rows
    with null or duplicate ids are included. Tied quotients go to the first source in code point order.
    The result depends on the rows and the seed, not on row order or partitioning. Texts are scanned once.
    """
    word_count = (
        coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
        .cast("long")
        .alias("size")
    )
    row_id = monotonically_increasing_id().alias("serial")
    sizes = materialize(
        docs.select(row_id, document_key(*_CONTENT_COLUMNS), "source", word_count)
    )
    targets = _allocate_targets(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")), config
    )

    target_words = round(targets.agg(F.sum("target")).first()[0] or 0)
    block_size = max(1, math.ceil(target_words / (config.shards * config.shard_blocks)))
    quotas = materialize(_allocate_shard_quotas(targets, block_size, config))
    spans = _compute_document_spans(
        sizes, _select_blocks(quotas, config.seed), block_size, config.seed
    )
    return Mix(
        block_size, sizes, targets, quotas.select("source", "shard", "quota"), spans
    )


def build_mixed_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mix as whole rows of `docs`, replicated as often as they are sampled. Partial copies round half up."""
    sampled_words = (
        mix_sources(docs, config)
        .spans.groupBy("serial", "document", "size")
        .agg(F.sum("words").alias("taken"))
    )
    copies = F.sum(F.round(col("taken") / col("size"))).cast("long").alias("copies")
    return replicate_documents(
        docs,
        document_key(*_CONTENT_COLUMNS),
        sampled_words.groupBy("document").agg(copies),
    )


def _source_order() -> list[Column]:
    return [col("source").isNull(), col("source")]


def _assign_weights(
    sources: DataFrame,
    n_sources: int,
    weights: Mapping[str | None, float] | Sequence[float],
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = [
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
    round_robin_weight = get(
        lit([float(weight) for weight in weights]),
        ((col("place") - 1) % len(weights)).cast("int"),
    )
    ranked_sources = with_running_totals(
        sources, [], _source_order(), {"place": lit(1)}, most_rows=n_sources
    )
    return ranked_sources.withColumn("weight", round_robin_weight).drop("place")


def _allocate_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the word budget by weight, redistributing whatever exceeds a source's capacity (water-filling).

    Sources reach capacity in order of size / weight. For each source, assuming all earlier ones are at capacity gives
    a lower bound on the words per unit weight. The bound is exact for one source, so the maximum is used.
    """
    n_sources = sources.count()
    sources = materialize(_assign_weights(sources, n_sources, config.weights))
    size = col("source_size")
    weight = col("weight")
    capacity = config.max_epochs * size
    has_weight = weight > 0
    total_words, total_capacity = (
        sources.agg(F.sum(size), F.sum(when(has_weight, capacity))).fillna(0).first()
    )

    sort_keys = [-size / weight, *_source_order()]
    sum_columns = {"weights": weight, "ceilings": capacity}
    running_totals = with_running_totals(
        sources.where(has_weight), [], sort_keys, sum_columns, most_rows=n_sources
    )
    remaining_budget = config.budget * total_words - (total_capacity - col("ceilings"))
    words_per_weight = (
        running_totals.agg(F.max(remaining_budget / col("weights"))).first()[0] or 0.0
    )
    return sources.withColumn(
        "target", least(weight * words_per_weight, capacity.cast("double"))
    )


def _allocate_shard_quotas(
    targets: DataFrame, block_size: int, config: MixConfig
) -> DataFrame:
    """Return the slot count (`quota`), first slot (`first_seat`) and `blocks` per epoch for each source and shard."""
    blocks_per_epoch = ceil(col("source_size") / block_size)
    # A source's last block may be partial, so express its target in terms of its own block count.
    target_blocks = col("target") / col("source_size") * blocks_per_epoch
    active_sources = targets.where(col("target") > 0).select(
        "source", blocks_per_epoch.alias("blocks"), target_blocks.alias("votes")
    )
    n_sources, total_target_blocks = (
        active_sources.agg(count("*"), F.round(F.sum("votes"), 6)).fillna(0).first()
    )
    n_slots = round(total_target_blocks)

    # At this scale the rounded allocations sum to at least `n_slots`, so no later candidate can be selected.
    max_scale = (n_slots + n_sources / 2) / max(total_target_blocks, 0.5)
    last_slot = least(
        ceil(col("votes") * max_scale), config.max_epochs * col("blocks") - 1
    )
    candidates = active_sources.withColumn("seat", explode(sequence(lit(0), last_slot)))
    quotient_order = [-col("votes") / (2 * col("seat") + 1), *_source_order()]
    ranked = with_running_totals(
        candidates,
        [],
        quotient_order,
        {"rank": lit(1)},
        most_rows=n_slots + 3 * n_sources,
    )
    slots = ranked.where(col("rank") <= n_slots)

    shard = (
        floor((col("rank") - 1) * config.shards / max(n_slots, 1))
        .cast("int")
        .alias("shard")
    )
    return slots.groupBy("source", "blocks", shard).agg(
        count("*").alias("quota"), F.min("seat").alias("first_seat")
    )


def _select_blocks(quotas: DataFrame, seed: int) -> DataFrame:
    """Assign a `block` to each slot. Each epoch starts at a seeded offset and cycles through the source once."""
    slots = quotas.withColumn(
        "seat", explode(sequence("first_seat", col("first_seat") + col("quota") - 1))
    )
    epoch = expr("seat DIV blocks")
    block = (
        pmod(xxhash64(lit(seed), "source", epoch), col("blocks")) + col("seat")
    ) % col("blocks")
    return slots.select("source", "shard", epoch.alias("epoch"), block.alias("block"))


def _compute_document_spans(
    sizes: DataFrame, selected_blocks: DataFrame, block_size: int, seed: int
) -> DataFrame:
    """Return each document's word span in each selected block. Skewed sources are summed in slices and joined by block."""
    seeded_order = [xxhash64(lit(seed), "document"), "serial"]
    doc_offsets = with_running_totals(
        sizes.where(col("size") > 0), ["source"], seeded_order, {"end": col("size")}
    )
    block_ids = expr(
        f"sequence((end - size) DIV {block_size}, (end - 1) DIV {block_size})"
    )
    doc_blocks = skew_safe_join(
        doc_offsets.withColumn("block", explode(block_ids)),
        selected_blocks,
        ["source", "block"],
        "inner",
    )

    doc_start = col("end") - col("size")
    span_start = greatest(doc_start, col("block") * block_size)
    span_length = least("end", (col("block") + 1) * block_size) - span_start
    doc_columns = ["serial", "document.doc_id", "document", "size"]
    return doc_blocks.select(
        *doc_columns,
        "shard",
        "epoch",
        (span_start - doc_start).alias("first_word"),
        span_length.alias("words"),
    )
