"""Tests that token ids match the reference tokenizer and that sequence packing is lossless."""

import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from remitflow.llm import packing, queries
from remitflow.llm.tokens import Encoder, tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    add_conflicting_columns,
    doc,
    documents,
    ordered,
    prose,
    collect_sorted_tuples,
)

EDGE_CASE_CHARS = [
    *"aZé'.,!|<1 \t\n\r\v\x1c\x85\xa0\u0301\u2003Σİ日😀\u1680\u205f\u3000р"
]
EDGE_CASE_CHARS += ["'s", "ll", "<|endoftext|>", "<|ENDOFTEXT|>"]
LENGTH_HISTOGRAMS = st.dictionaries(st.integers(1, 24), st.integers(1, 5), max_size=5)


@cache
def loaded(name):
    return Encoder(tokenizer_path(name)), Tokenizer.from_file(tokenizer_path(name))


def reference_token_ids(text):
    return loaded("word_bpe_49k.json")[1].encode(
        text or "", add_special_tokens=False
    ).ids + [1]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_CHARS)).map("".join) | st.text(), min_size=1
    )
)
@settings(database=None, deadline=None, max_examples=300)
def test_per_word_encoding_matches_tokenizer(name, texts):
    encoder, tokenizer = loaded(name)
    ids, offsets = encoder(pa.array(texts))
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def test_encodes_full_text_when_tokenizer_merges_across_words(tmp_path):
    vocabulary = {"s": 0, " ": 1, "s ": 2}
    Tokenizer(models.BPE(vocabulary, [("s", " ")])).save(str(tmp_path / "across.json"))
    assert Encoder(str(tmp_path / "across.json"))(pa.array(["s s"]))[0].tolist() == [
        2,
        0,
    ]


@given(LENGTH_HISTOGRAMS, st.integers(0, 40))
@settings(database=None, deadline=None)
def test_best_fill_matches_brute_force_optimum(length_counts, capacity):
    sums = (
        np.dot(list(length_counts), counts)
        for counts in product(*(range(count + 1) for count in length_counts.values()))
    )
    best_fill = packing.find_best_fill(length_counts, capacity)
    assert best_fill <= Counter(length_counts) and sum(best_fill.elements()) == max(
        total for total in sums if total <= capacity
    )


def test_plan_for_large_corpus_is_compact_and_uses_every_piece():
    length_counts = {length: 10**9 // (length + 100) for length in range(1, 513)}
    plan = list(packing.plan_windows(length_counts, 512))
    packed_counts = Counter()
    for pattern, repeats in plan:
        assert sum(pattern.elements()) <= 512
        packed_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    min_windows = sum(length * count for length, count in length_counts.items()) / 512
    assert (
        packed_counts == length_counts
        and len(plan) < 2000
        and sum(repeats for _, repeats in plan) < 1.001 * min_windows
    )


def test_assembled_sequences_round_trip_every_document(spark, many_tasks):
    rows = (
        [doc(i, prose(i, i)) for i in range(80)] + EDGE_CASE_DOCS + 40 * [doc(7, "hot")]
    )
    rows += [doc(100, "a " * 63), doc(101, "a " * 64)]
    packed_df = packing.pack_documents(
        add_conflicting_columns(documents(spark, rows)), tokenizer_path(), window=64
    )

    actual = []
    for sequence in packing.assemble_sequences(
        packed_df, window=64, pad_id=7
    ).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert (
            ids[sequence.n_tokens :] == [7] * (64 - sequence.n_tokens)
            and len(ids) == 64
        )
        actual += [
            (piece.doc_id, piece.start, ids[piece.offset :][: piece.length])
            for piece in sequence.pieces
        ]
    tokenized_docs = [(row[0], reference_token_ids(row[1])) for row in rows]
    expected = [
        (doc_id, start, ids[start : start + 64])
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 64)
    ]
    assert ordered(actual) == ordered(expected)


def test_padding_can_be_skipped_for_power_of_two_lengths(spark):
    pieces = [
        (length, 0, length, 0, length, bytes(4 * length)) for length in (1, 3, 4, 6, 8)
    ]
    packed_df = spark.createDataFrame(
        pieces,
        "sequence_id int, offset int, doc_id int, start int, length int, ids binary",
    )
    sequences = packing.assemble_sequences(
        packed_df, window=8, pad_powers_of_two=False
    ).collect()
    assert {sequence.n_tokens: len(sequence.ids) // 4 for sequence in sequences} == {
        1: 1,
        3: 8,
        4: 4,
        6: 8,
        8: 8,
    }


def test_packing_is_efficient_and_deterministic_on_sample_corpus(spark, sample_data):
    packed_df = queries.packed_pieces(spark, sample_data)
    docs_df = queries.table(spark, sample_data, "documents")
    token_ids_by_doc = {
        doc_id: np.array(reference_token_ids(text), "<u4")
        for doc_id, text in collect_sorted_tuples(docs_df, "doc_id", "text")
    }

    sequences = defaultdict(list)
    for piece in packed_df.orderBy("offset").collect():
        assert piece.ids_crc32 == zlib.crc32(
            token_ids_by_doc[piece.doc_id][piece.start :][: piece.length].tobytes()
        )
        assert piece.doc_tokens == len(token_ids_by_doc[piece.doc_id])
        sequences[piece.sequence_id].append(piece)
    for pieces in sequences.values():
        *offsets, length = accumulate((piece.length for piece in pieces), initial=0)
        assert [piece.offset for piece in pieces] == offsets and length <= 2048
    assert sorted(sequences) == list(range(len(sequences)))
    assert sum(map(len, token_ids_by_doc.values())) > 0.99 * 2048 * len(sequences)

    columns = ("doc_id", "start", "sequence_id", "offset")
    assert collect_sorted_tuples(
        packing.pack_documents(docs_df.repartition(3), tokenizer_path()), *columns
    ) == collect_sorted_tuples(packed_df, *columns)


def test_rejects_piece_longer_than_window(spark):
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        packing.place_pieces(
            spark.sql("SELECT 1 AS doc_id, 0 AS start, 9 AS length"), window=8
        )
