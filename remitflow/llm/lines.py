"""Line-level deduplication across documents. Detection shuffles line hashes and returns bitmaps, never text."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    lit,
    posexplode,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    transform,
    when,
    zip_with,
)
from xxhash import xxh3_128_digest

from remitflow.llm.arrays import is_run_start
from remitflow.llm.batches import Batches, map_batches, map_text_chunks
from remitflow.llm.documents import wrap_rows, document_key, unwrap_rows
from remitflow.llm.text import SPACES
from remitflow.session import materialize

_SORT_COLUMNS = ["key", "doc_id", "digest", "position"]


@dataclass(frozen=True)
class LineDedupConfig:
    """Line deduplication settings. A line's key is its text with whitespace trimmed and ASCII letters lowercased.

    A line is dropped if its key has at least `min_length` code points and occurs in at least `min_documents`
    documents. With `keep_first`, each key's first occurrence by document id and position is kept.
    """

    min_documents: int = 10
    min_length: int = 1
    keep_first: bool = False


def build_keep_bitmaps(
    docs: DataFrame, rule: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return `n_dropped` and a run-length encoded `keep` bitmap for each `document` with lines to drop.

    The bitmap is an array of (`start`, `length`) runs of lines to keep. Rows with the same id and text count as one
    document; null ids sort first. To avoid skew, lines are range-partitioned by 128-bit hash, document and
    position, so a hot key that makes up a third of the data is spread over a third of the tasks.
    """
    keys = map_text_chunks(
        docs, partial(_hash_line_keys, min_length=rule.min_length), "array<binary>"
    )
    hashed = docs.select(document_key("text"), keys.alias("keys")).distinct()
    lines = hashed.select(
        "document.*",
        size("keys").alias("n_lines"),
        posexplode("keys").alias("position", "key"),
    )
    sorted_lines = (
        lines.where(col("key").isNotNull())
        .repartitionByRange(*_SORT_COLUMNS)
        .sortWithinPartitions(*_SORT_COLUMNS)
    )
    # Range boundaries are sampled, so materialize once to give both reads below the same partitions.
    partitioned_lines = materialize(
        sorted_lines.withColumn("range", spark_partition_id())
    )

    find_duplicates = partial(
        _find_lines_to_drop,
        rule=rule,
        straddling=_find_frequent_boundary_keys(partitioned_lines, rule.min_documents),
    )
    id_type = docs.schema["doc_id"].dataType.simpleString()
    dropped_lines = map_batches(
        partitioned_lines,
        find_duplicates,
        f"doc_id {id_type}, digest long, n_lines int, position int",
    )
    by_document = dropped_lines.groupBy("doc_id", "digest", "n_lines")
    return by_document.agg(sort_array(collect_list("position")).alias("gaps")).select(
        struct("doc_id", "digest").alias("document"),
        size("gaps").cast("long").alias("n_dropped"),
        _runs_between(col("gaps"), col("n_lines")).alias("keep"),
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter each row's `text` to the lines its bitmap keeps, adding `n_lines` (the original count) and `n_dropped`.

    Text is split on line feeds. A null or empty text counts as one empty line, and nulls are preserved.
    If all of a document's lines are dropped, the row is retained with empty text.
    """
    text = col("row.text")
    lines = split(text, "\n")

    def join_kept_lines(line_array: Column) -> Column:
        runs = transform(
            "keep", lambda run: F.slice(line_array, run["start"] + 1, run["length"])
        )
        return array_join(flatten(runs), "\n")

    # A shuffle hash join avoids sorting the texts. Passing the lines as an argument splits each text only once.
    joined = wrap_rows(docs, document_key("text")).join(
        bitmaps.hint("shuffle_hash"), "document", "left"
    )
    output_columns = {
        "text": when(col("keep").isNull(), text).otherwise(
            transform(array(lines), join_kept_lines)[0]
        ),
        "n_lines": coalesce(array_size(lines), lit(1)).cast("long"),
        "n_dropped": coalesce("n_dropped", lit(0)),
    }
    return unwrap_rows(joined.withColumns(output_columns), list(output_columns))


def drop_repeated_lines(
    docs: DataFrame, rule: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Remove lines repeated across documents by applying the bitmaps from `build_keep_bitmaps`."""
    return apply_bitmaps(docs, build_keep_bitmaps(docs, rule))


def _hash_line_keys(texts: pa.Array, min_length: int) -> pa.Array:
    """Return the hash of each line's key, or null for keys shorter than `min_length`."""
    lines = pc.split_pattern(pc.ascii_lower(texts), "\n")
    keys = pc.ascii_trim(lines.flatten(), SPACES)
    hashes = list(
        map(xxh3_128_digest, keys.cast(pa.binary()).to_numpy(zero_copy_only=False))
    )
    too_short = pc.utf8_length(keys).to_numpy() < min_length
    return pa.ListArray.from_arrays(
        lines.offsets, pa.array(hashes, pa.binary(), mask=too_short)
    )


def _find_frequent_boundary_keys(
    partitioned_lines: DataFrame, min_documents: int
) -> dict[bytes, tuple[int, int]]:
    """Collect the first occurrence of each frequent key at a partition boundary (at most two keys per partition)."""
    boundary_keys = partitioned_lines.groupBy("range").agg(
        array(F.min("key"), F.max("key")).alias("ends")
    )
    boundary_lines = partitioned_lines.join(
        broadcast(boundary_keys.select(explode("ends").alias("key"))),
        "key",
        "left_semi",
    )
    first_positions = boundary_lines.groupBy("key", "doc_id", "digest").agg(
        F.min("position").alias("position")
    )
    key_stats = first_positions.groupBy("key").agg(
        count("*").alias("documents"), F.min(struct(*_SORT_COLUMNS[1:])).alias("first")
    )
    frequent_keys = key_stats.where(col("documents") >= min_documents).select(
        "key", "first.digest", "first.position"
    )
    return {
        bytes(key): (digest, position)
        for key, digest, position in frequent_keys.collect()
    }


def _find_lines_to_drop(
    batches: Batches, rule: LineDedupConfig, straddling: dict[bytes, tuple[int, int]]
) -> Batches:
    """Stream one sorted partition and yield the lines to drop, counting each key once per document.

    Only the lines of a batch's last key are buffered for the next batch, and only while it is below `min_documents`.
    """
    first_occurrences, buffered = dict(straddling), []
    for batch in batches:
        batch = pa.concat_batches([*buffered, batch])
        keys = batch["key"].to_numpy(zero_copy_only=False)
        digests = batch["digest"].to_numpy()
        positions = batch["position"].to_numpy()
        is_first = is_run_start(keys)
        run_ids = np.cumsum(is_first) - 1
        last_run_start = np.flatnonzero(is_first)[-1]
        is_frequent = (
            np.bincount(run_ids, is_first | is_run_start(digests)) >= rule.min_documents
        )
        for row in (0, last_run_start):
            if keys[row] in first_occurrences:
                is_frequent[run_ids[row]] = True
                is_first[row] = first_occurrences[keys[row]] == (
                    digests[row],
                    positions[row],
                )
        if is_frequent[-1]:
            first_occurrences.setdefault(
                keys[last_run_start],
                (digests[last_run_start], positions[last_run_start]),
            )
        buffered = [] if is_frequent[-1] else [batch[last_run_start:]]
        drop_mask = is_frequent[run_ids] & ~(is_first & rule.keep_first)
        yield batch.select(["doc_id", "digest", "n_lines", "position"]).filter(
            drop_mask
        )


def _runs_between(dropped_positions: Column, n_lines: Column) -> Column:
    def build_run(prev_dropped: Column, next_dropped: Column) -> Column:
        return struct(
            (prev_dropped + 1).alias("start"),
            (next_dropped - prev_dropped - 1).alias("length"),
        )

    runs = zip_with(
        array_prepend(dropped_positions, -1),
        array_append(dropped_positions, n_lines),
        build_run,
    )
    return F.filter(runs, lambda run: run["length"] > 0)
