"""SimHash groups against a bit-by-bit, pair-by-pair version."""

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import explode, lit
from xxhash import xxh64_intdigest

from remitflow import session
from remitflow.llm import queries, simhash
from tests.llm.corpus import (
    ASCII_LOWER,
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


def reference_fingerprint(text):
    words = WORD.findall((text or "").translate(ASCII_LOWER))
    shingles = (
        [" ".join(words[first : first + 3]) for first in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    bits = zip(
        *(f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles)
    )
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(shingles)] for column in bits), 2
    )


def is_within_hamming_distance(one, other, distance=3):
    return ((one ^ other) % 2**64).bit_count() <= distance


def apply_random_edits(text, seed, edits):
    words = text.split(" ")
    chance = random.Random(seed)
    for place in chance.sample(range(len(words)), edits):
        words[place] = f"edit{seed}"
    return " ".join(words)


def test_groups_equal_those_of_all_pairs(spark, tmp_path):
    rows = [
        doc(number, apply_random_edits(prose(number % 5, 400), number, number % 7))
        for number in range(120)
    ] + EDGE_CASE_DOCS
    prints = [reference_fingerprint(row[1]) for row in rows]
    groups = [{place} for place in range(len(rows))]
    for one, other in combinations(range(len(rows)), 2):
        if is_within_hamming_distance(prints[one], prints[other]):
            for place in (merged := groups[one] | groups[other]):
                groups[place] = merged
    smallest = [
        min({rows[place][0] for place in group} - {None}, default=None)
        for group in groups
    ]
    assert any(
        not is_within_hamming_distance(prints[one], prints[other])
        for group in groups
        for one, other in combinations(group, 2)
    )

    add_conflicting_columns(documents(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    found = collect_sorted_tuples(
        queries.near_duplicates(spark, str(tmp_path)),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert found == ordered(
        (row[0], f"{bits:016x}", first)
        for row, bits, first in zip(rows, prints, smallest)
    )


@pytest.mark.parametrize(
    ("distance", "bucket_limit"), [(0, 256), (3, 256), (3, 12), (4, 40)]
)
def test_no_pair_is_lost_however_crowded_the_buckets(spark, distance, bucket_limit):
    chance = random.Random(distance)
    centres = [0, -1, chance.getrandbits(63)]
    flips = (
        sum(1 << bit for bit in chance.sample(range(64), chance.randint(0, 4)))
        for _ in range(600)
    )
    prints = {
        ((chance.choice(centres) ^ flip) + 2**63) % 2**64 - 2**63 for flip in flips
    }
    table = spark.range(1).select(
        explode(lit(sorted(prints)).cast("array<long>")).alias("fingerprint")
    )

    links = simhash.find_similar_fingerprints(table, distance, bucket_limit).collect()
    assert all(len(others) <= bucket_limit for _, others in links)
    found = {frozenset((node, other)) for node, others in links for other in others}
    assert found == {
        frozenset(pair)
        for pair in combinations(prints, 2)
        if is_within_hamming_distance(*pair, distance)
    }


def test_a_bit_set_in_exactly_half_of_the_hashes_is_zero():
    both = xxh64_intdigest(b"a b c", 42) & xxh64_intdigest(b"b c d", 42)
    assert simhash.compute_simhash(b" A b\tC\r\nd ") % 2**64 == both


def test_one_row_of_each_group_stays_with_all_its_columns(spark):
    same = prose("same")
    rows = [
        doc(5, same),
        doc(3, same.upper()),
        doc(3, same.upper()),
        doc(None, same),
        doc(None, "alone"),
    ]
    docs = add_conflicting_columns(documents(spark, [*rows, doc(8, None), doc(9, " ")]))
    kept = simhash.drop_near_duplicates(docs)
    assert kept.dtypes == docs.dtypes
    assert collect_sorted_tuples(kept, "doc_id", "text") == [
        (3, same.upper()),
        (8, None),
        (None, "alone"),
    ]


@pytest.fixture
def search_plans(monkeypatch):
    """The plan of every search for close fingerprints."""
    plans = []
    components = simhash.components_of_lists
    monkeypatch.setattr(
        simhash,
        "components_of_lists",
        lambda links: plans.append(get_executed_plan(links)) or components(links),
    )
    return plans


def test_dropping_near_duplicates_sends_neither_probes_nor_buckets_to_one_machine(
    spark, search_plans
):
    assert (
        simhash.drop_near_duplicates(
            documents(spark, [doc(1, "one text"), doc(2, "One text")])
        ).count()
        == 1
    )
    assert len(search_plans) == 1 and "Broadcast" not in search_plans[0]


def test_grouping_shuffles_the_probes_however_much_may_be_broadcast(
    spark, configure, search_plans
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1g"})
    groups = simhash.near_duplicate_groups(
        documents(spark, [doc(1, "one text"), doc(2, "One text"), doc(3, "other")])
    )
    assert collect_sorted_tuples(groups, "doc_id", "component_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
    ]
    assert len(search_plans) == 1 and "Broadcast" not in search_plans[0]


@pytest.fixture
def step_plans(monkeypatch):
    """The plan, as it was run, of every table that the search or the contraction of its links puts aside."""
    plans = []

    def recording(keep):
        def record(rows, *purpose):
            rows.collect()
            plans.append(get_executed_plan(rows))
            return keep(rows, *purpose)

        return record

    for module in ("remitflow.llm.simhash", "remitflow.operators.components"):
        for keep in (session.stored, session.materialize):
            monkeypatch.setattr(f"{module}.{keep.__name__}", recording(keep))
    return plans


@pytest.mark.parametrize(
    ("operator", "first_id"),
    [
        (simhash.near_duplicate_groups, "component_id"),
        (simhash.drop_near_duplicates, "doc_id"),
    ],
)
def test_no_step_broadcasts_fingerprints_links_or_groups(
    spark, many_tasks, configure, step_plans, operator, first_id
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1g"})
    near_copies = [
        doc(number, apply_random_edits(prose("long", 2000), number, 2))
        for number in range(20)
    ]
    found = operator(documents(spark, [*near_copies, doc(20, prose("other"))]))
    assert {row[first_id] for row in found.collect()} == {0, 20}
    assert step_plans and not [
        plan for plan in [*step_plans, get_executed_plan(found)] if "Broadcast" in plan
    ]
