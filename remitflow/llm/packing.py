"""Pack documents into fixed-length training sequences using the minimum bin slack heuristic.

Gupta and Ho, "A new heuristic algorithm for the one-dimensional bin-packing problem", 1999. The packing plan is
built from a histogram of piece lengths, so its size depends on the context window and not on the corpus size.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from remitflow.llm import tokens
from remitflow.llm.arrays import (
    lengths_to_offsets,
    row_indices,
    positions_in_row,
    to_binary,
)
from remitflow.llm.batches import Batches, chunks, map_batches, sanitize_utf8
from remitflow.llm.documents import wrap_rows, unwrap_rows
from remitflow.operators.ordered import with_running_totals
from remitflow.session import stored

WINDOW = 2048
END_ID = 1

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "last_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def pack_documents(
    docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = END_ID
) -> DataFrame:
    """Tokenize and split documents with `cut_pieces`, then assign the pieces to sequences with `place_pieces`."""
    return place_pieces(cut_pieces(docs, tokenizer, window, end_id), window)


def cut_pieces(
    docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = END_ID
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split the token ids into full windows and a remainder.

    Returns `doc_id`, `start` (the piece's token offset in the document), `length`, `ids` (little-endian uint32)
    and `doc_tokens`. `tokenizer` is the path to a vocabulary file. A document that fits in one window is never
    split. Null or empty text produces only `end_id`. Rows with a null or duplicate id are retained.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    split_batches = partial(
        _split_token_batches,
        encode=tokens.broadcast_encoder(docs.sparkSession, tokenizer),
        window=window,
        end_id=end_id,
    )
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long"
    return map_batches(
        docs.select("doc_id", sanitize_utf8("text").alias("text")),
        split_batches,
        schema,
    )


def _split_token_batches(
    batches: Batches, encode: Callable, window: int, end_id: int
) -> Batches:
    for batch in batches:
        for chunk in chunks(batch["text"], tokens.CHUNK_BYTES):
            ids, offsets = encode(batch["text"][chunk])
            ids = np.insert(ids, offsets[1:], end_id)
            doc_lengths = np.diff(offsets) + 1
            piece_offsets = lengths_to_offsets((doc_lengths + window - 1) // window)
            doc_indices = row_indices(piece_offsets)
            starts = positions_in_row(piece_offsets) * window
            lengths = np.minimum(doc_lengths[doc_indices] - starts, window)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk].take(doc_indices),
                    "start": starts,
                    "length": lengths,
                    "ids": to_binary(ids, lengths_to_offsets(lengths)).cast(
                        pa.binary()
                    ),
                    "doc_tokens": doc_lengths[doc_indices],
                }
            )


def place_pieces(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within that sequence. Both start at 0 and leave no gaps.

    Only `doc_id`, `start` and `length` are read. Pieces of equal length are assigned to slots in hash order of
    `doc_id` and `start`, so reruns are deterministic. They are ranked in slices because lengths may be skewed.
    """
    sort_hash = xxhash64("doc_id", "start").alias("draw")
    wrapped = stored(
        wrap_rows(
            pieces, "length", sort_hash, monotonically_increasing_id().alias("serial")
        ),
        "pieces",
    )
    length_counts = dict(wrapped.groupBy("length").count().take(window + 1))
    if not all(length in range(1, window + 1) for length in length_counts):
        raise ValueError(f"every piece must have 1 to {window} tokens")

    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(length_counts, window)
    )
    ranked = with_running_totals(
        wrapped.drop("row"), ["length"], ["draw", "serial"], {"rank": lit(1)}
    )
    assigned = ranked.join(broadcast(slots), "length").where(
        "rank BETWEEN first_rank AND last_rank"
    )
    positions = assigned.selectExpr(
        "serial",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )
    return unwrap_rows(
        wrapped.join(positions.hint("shuffle_hash"), "serial"),
        ["sequence_id", "offset"],
    )


def assemble_sequences(
    placed_pieces: DataFrame,
    window: int = WINDOW,
    pad_id: int = 0,
    pad_powers_of_two: bool = True,
) -> DataFrame:
    """Return one row per sequence with `ids` padded to `window`, `n_tokens` before padding, and its ordered `pieces`.

    If `pad_powers_of_two` is false, sequences whose length is a power of two are left unpadded, for trainers
    that batch by length.
    """
    parts = sort_array(
        collect_list(struct("offset", "doc_id", "start", "length", "ids"))
    )
    grouped = placed_pieces.groupBy("sequence_id").agg(
        parts.alias("parts"), F.sum("length").alias("n_tokens")
    )
    concatenated = aggregate(
        "parts", lit(b""), lambda ids, part: concat(ids, part["ids"])
    )
    padding = np.full(window, pad_id, tokens.ID_TYPE).tobytes()
    padded = substring(concat(concatenated, lit(padding)), 1, len(padding))
    needs_padding = lit(pad_powers_of_two) | (bit_count("n_tokens") > 1)
    return grouped.select(
        "sequence_id",
        when(needs_padding, padded).otherwise(concatenated).alias("ids"),
        "n_tokens",
        transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
    )


def find_best_fill(length_counts: Mapping[int, int], capacity: int) -> Counter:
    """Return the piece counts by length that best fill `capacity`, preferring lengths earlier in `length_counts`.

    Solves bounded subset sum with a bitset: bit s of `reachable` is set if some subset of the pieces seen so far
    sums to s. Each count is split into groups of 1, 2, 4 and so on, which can form any count up to the available one.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, count in length_counts.items():
        remaining = min(count, capacity // length)
        group_size = 1
        while remaining:
            group_size = min(group_size, remaining)
            steps.append((reachable, length, group_size))
            reachable |= (reachable << length * group_size) & capacity_mask
            remaining = remaining - group_size
            group_size = 2 * group_size
        if reachable >> capacity:
            break

    total = reachable.bit_length() - 1
    selected = Counter()
    for prev_reachable, length, group_size in reversed(steps):
        if not (prev_reachable >> total) & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected


def plan_windows(
    length_counts: Mapping[int, int], window: int
) -> Iterator[tuple[Counter, int]]:
    """Yield packing patterns (piece counts by length) that cover `length_counts`, each with its repeat count.

    Each pattern starts with the longest remaining piece, saving short pieces to fill gaps. It repeats until
    too few pieces of one of its lengths remain, which at least halves the remaining count for that length.
    """
    remaining = dict(sorted(length_counts.items(), reverse=True))
    while remaining:
        longest = next(iter(remaining))
        pattern = find_best_fill(
            remaining | {longest: remaining[longest] - 1}, window - longest
        ) + Counter([longest])
        repeats = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= count * repeats
            if not remaining[length]:
                del remaining[length]
        yield pattern, repeats


def _build_slot_table(length_counts: Mapping[int, int], window: int) -> pa.Table:
    """Build a lookup table with one row per packing pattern and length, giving the range of piece ranks it covers."""
    rows = []
    assigned_counts = Counter()
    sequence_id = 0
    for pattern, repeats in plan_windows(length_counts, window):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            rows.append(
                (
                    length,
                    assigned_counts[length] + 1,
                    assigned_counts[length] + count * repeats,
                    count,
                    sequence_id,
                    offset,
                )
            )
            assigned_counts[length] += count * repeats
            offset += count * length
        sequence_id += repeats
    return pa.table(
        dict(
            zip(
                _SLOT_COLUMNS,
                np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T,
            )
        )
    )
