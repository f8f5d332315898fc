"""Near-duplicate detection using SimHash and multi-index hashing.

Charikar, "Similarity estimation techniques from rounding algorithms", 2002; Norouzi, Punjani and Fleet,
"Fast search in Hamming space with multi-index hashing", 2012.

Tables with one row per fingerprint or group use sort-merge joins. Their rows are so narrow that Spark would otherwise
broadcast them for an entire corpus, building hash tables several times larger than its size estimate.
"""

from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bitwise_not,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    size,
    struct,
)
from xxhash import xxh64_intdigest

from remitflow.llm.batches import map_text_chunks
from remitflow.llm.documents import document_key, replicate_documents
from remitflow.operators.components import components_of_lists
from remitflow.operators.keyed import skew_safe_join, union_by_name
from remitflow.session import materialize, stored

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BUCKET_LIMIT = 256
_HASH_SEED = 42
_SEGMENT_WIDTHS = (32, 16, 8, 4, 2, 1)
_BUCKET = ["width", "free_at", "key"]


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash from the bits set in more than half of the text's word shingle hashes.

    ASCII letters are lowercased. A text shorter than a shingle counts as one shingle; a text with no words returns 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), ">u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "big", signed=True
    )


def _fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    return pa.array(
        [
            compute_simhash(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        ],
        pa.int64(),
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, the `document` key, `fingerprint` and `component_id` for each row of `docs`.

    Fingerprints within Hamming distance `max_distance` are linked, and `component_id` is the smallest id in the
    connected component, including the document's own. Null and blank texts have fingerprint 0, which is matched
    like any other. Rows with null ids are linked too; a group with only null ids has a null `component_id`.
    Duplicate rows get the same result. Fingerprints are deduplicated before the search.
    """
    fingerprints = materialize(_compute_fingerprints(docs, shingle_words))
    unique_fingerprints = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id")
    )
    labelled = materialize(_with_components(unique_fingerprints, max_distance))
    component_ids = labelled.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    groups = skew_safe_join(
        labelled.drop("doc_id"), component_ids.hint("merge"), ["component"]
    ).drop("component")
    return skew_safe_join(fingerprints, groups.hint("merge"), ["fingerprint"])


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the smallest id (nulls last) in each of the `near_duplicate_groups`.

    Ties between different texts with the same id are broken by the smallest hash.
    """
    representative = F.min(struct(col("document.doc_id").isNull(), "document"))[
        "document"
    ].alias("document")
    unique_fingerprints = (
        _compute_fingerprints(docs, shingle_words)
        .groupBy("fingerprint")
        .agg(representative)
    )
    selected_keys = (
        _with_components(unique_fingerprints, max_distance)
        .groupBy("component")
        .agg(representative)
    )
    return replicate_documents(
        docs,
        document_key("text"),
        selected_keys.select("document", lit(1).alias("copies")).hint("merge"),
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint = map_text_chunks(
        docs, partial(_fingerprints, shingle_words=shingle_words), "long"
    )
    return docs.select("doc_id", document_key("text"), fingerprint.alias("fingerprint"))


def _with_components(unique_fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add the connected `component` label of each fingerprint. Expects one row per `fingerprint`."""
    unique_fingerprints = stored(unique_fingerprints, "fingerprints")
    components = components_of_lists(
        find_similar_fingerprints(unique_fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    labelled = unique_fingerprints.join(components.hint("merge"), "fingerprint", "left")
    return labelled.withColumn("component", coalesce("component", "fingerprint"))


def find_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Return adjacency lists (`node`, `others`) of all distinct `fingerprint` pairs within `max_distance` bits.

    Two similar fingerprints differ by at most half the distance in one of their two segments. Each segment therefore
    keys a hash table, every fingerprint probes the Hamming ball around its own segment, and the candidates in
    each matching bucket are verified on all 64 bits.

    A bucket with more than `bucket_limit` members is never collected. It is reindexed recursively on the two
    halves of its free bits (those not yet in its key). No pairs are lost, and the recursion terminates because a
    bucket with n free bits has at most 2**n members. The tables of all levels are probed in one join.
    """
    if bucket_limit < 2:
        raise ValueError("bucket_limit must be at least 2")
    entries = fingerprints.select(
        "fingerprint", lit(0).alias("free_at"), lit(0).cast("long").alias("flipped")
    )
    probes, previous_probes, previous_entries = entries, [], []
    for width in _SEGMENT_WIDTHS:
        entries = _with_bucket_key(_split_free_bits(entries, width), width)
        probes = _with_bucket_key(
            _expand_probes(_split_free_bits(probes, width), width, max_distance), width
        )
        # Storing the table gives Spark its size, so the joins below avoid shuffling the probes when it is small.
        oversized_buckets = stored(
            entries.groupBy(*_BUCKET).count().where(col("count") > bucket_limit),
            "crowded-buckets",
        )
        if oversized_buckets.isEmpty():
            break
        previous_probes.append(probes)
        previous_entries.append(
            skew_safe_join(entries, oversized_buckets, _BUCKET, "left_anti")
        )
        entries, probes = (
            materialize(skew_safe_join(df, oversized_buckets, _BUCKET, "left_semi"))
            for df in (entries, probes)
        )
    return _verify_candidates(
        union_by_name(*previous_probes, probes),
        union_by_name(*previous_entries, entries),
        max_distance,
    )


def _shift_left(bits: Column, shift_col: str) -> Column:
    return call_function("shiftleft", bits.cast("long"), col(shift_col))


def _split_free_bits(df: DataFrame, width: int) -> DataFrame:
    """Explode each row into two, one per `side`. Each adds a different half of the free bits to the key."""
    side = col("side")
    free_offset = col("free_at")
    exploded = df.withColumn("side", explode(lit([0, 1])))
    return exploded.withColumns(
        {
            "free_at": free_offset + side * width,
            "segment_at": free_offset + (1 - side) * width,
        }
    )


def _expand_probes(probes: DataFrame, width: int, max_distance: int) -> DataFrame:
    """Explode each probe into one row per bit-flip mask needed for its new segment, accumulated in `flipped`."""
    radii = range(max_distance // 2 + 1)
    hamming_ball = [
        sum(1 << bit for bit in bits)
        for radius in radii
        for bits in combinations(range(width), radius)
    ]
    flip_mask = _shift_left(col("bits"), "segment_at")
    flipped = col("flipped")
    fingerprint = col("fingerprint")
    # If the first segment accounts for more than half of the remaining distance, the second has less than half.
    within_distance = (
        2 * bit_count(flip_mask) + col("side") + bit_count(flipped) <= max_distance
    )
    # Matching is symmetric, so each pair only needs to be probed in one direction.
    is_canonical_direction = (flipped != 0) | (
        fingerprint.bitwiseXOR(flip_mask) <= fingerprint
    )
    expanded = probes.withColumn("bits", explode(lit(hamming_ball))).where(
        within_distance & is_canonical_direction
    )
    return expanded.withColumn("flipped", flipped.bitwiseOR(flip_mask))


def _with_bucket_key(df: DataFrame, width: int) -> DataFrame:
    free_mask = _shift_left(lit(2**width - 1), "free_at")
    key = (
        col("fingerprint").bitwiseXOR(col("flipped")).bitwiseAND(bitwise_not(free_mask))
    )
    return df.select(
        "fingerprint", lit(width).alias("width"), "free_at", "flipped", key.alias("key")
    )


def _verify_candidates(
    probes: DataFrame, entries: DataFrame, max_distance: int
) -> DataFrame:
    buckets = entries.groupBy(*_BUCKET).agg(
        collect_list("fingerprint").alias("members")
    )
    fingerprint = col("fingerprint")
    matches = F.filter(
        "members",
        lambda member: bit_count(member.bitwiseXOR(fingerprint)).between(
            1, max_distance
        ),
    )
    # Force a sort-merge join: Spark's estimates ignore explode, so it would broadcast dozens of probes per fingerprint.
    candidates = skew_safe_join(probes, buckets.hint("merge"), _BUCKET, "inner")
    return candidates.select(fingerprint.alias("node"), matches.alias("others")).where(
        size("others") > 0
    )
