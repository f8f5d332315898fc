"""Tests for operators that mitigate data skew by distributing hot keys across tasks."""

from itertools import accumulate, groupby
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    spark_partition_id,
    when,
    xxhash64,
)

from remitflow.errors import DuplicateKeyError
from remitflow.operators.components import connected_components
from remitflow.operators.keyed import (
    skew_safe_join,
    latest_per_key,
    latest_row_struct,
    require_unique,
)
from remitflow.operators.ordered import (
    DEFAULT_MAX_GROUP_ROWS,
    MAX_GROUP_ROWS_CONF,
    find_large_groups,
    with_row_number,
    with_running_totals,
    with_window_columns,
)
from remitflow.operators.versions import VERSION_TIEBREAKERS
from tests.awkward import generate_edge_case_tables
from tests.rows import table, values


def get_final_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.partition("Initial Plan")[0]


def make_skewed_df(spark, num_rows):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 997)
    return spark.range(num_rows, numPartitions=8).select(
        "id", key.alias("key"), xxhash64("id").alias("value")
    )


@pytest.mark.parametrize(
    ("keys", "group_limit"),
    [(["key"], 1000), (["key"], 60), (["key"], 1), ([], 1000)],
    ids=["no large group", "two large groups", "too many to pick out", "whole table"],
)
def test_window_columns_match_python_reference(
    spark, many_tasks, configure, monkeypatch, keys, group_limit
):
    configure({MAX_GROUP_ROWS_CONF: group_limit})
    monkeypatch.setattr("remitflow.operators.ordered.MAX_PICKED_GROUPS", 3)
    rng = Random(3)
    group_keys = ["hot"] * 6 + [None, None, "a", "b", "z"]
    rows = [
        (rng.choice(group_keys), position, rng.choice([None, -2, 5]))
        for position in rng.sample(range(999), 400)
    ]
    df = spark.createDataFrame(rows, "key string, place int, value int")
    totals = {"so_far": coalesce("value", lit(0))}
    result_df = with_window_columns(
        df, keys, ["place"], totals=totals, previous=["value"], following=["place"]
    )

    def get_group_key(row):
        return str(row[0]) if keys else ""

    expected = []
    for _, group_rows in groupby(
        sorted(rows, key=lambda row: (get_group_key(row), row[1])), get_group_key
    ):
        _, positions, amounts = zip(*group_rows)
        running_totals = accumulate(amount or 0 for amount in amounts)
        expected += zip(
            positions, running_totals, (None, *amounts), (*positions[1:], None)
        )
    assert values(
        result_df, "place", "so_far", "previous.value", "following.place"
    ) == sorted(expected)


def test_find_large_groups_returns_only_groups_above_limit(spark):
    assert (
        find_large_groups(make_skewed_df(spark, 2 * DEFAULT_MAX_GROUP_ROWS), ["key"])
        == []
    )
    assert (
        len(
            find_large_groups(
                make_skewed_df(spark, 5 * DEFAULT_MAX_GROUP_ROWS), ["key"]
            )
        )
        == 1
    )


def test_hot_key_row_numbers_are_computed_across_tasks(spark, many_tasks):
    numbered_df = with_row_number(
        make_skewed_df(spark, 30_000), ["key"], ["id"], "number"
    )
    hot_key_rows = [
        row
        for row in numbered_df.withColumn("task", spark_partition_id()).collect()
        if row.key == 0
    ]
    assert [row.number for row in sorted(hot_key_rows)] == list(
        range(1, len(hot_key_rows) + 1)
    )
    assert len({row.task for row in hot_key_rows}) > 1


@pytest.mark.parametrize(("group_limit", "is_sliced"), [(300, False), (299, True)])
def test_table_of_known_size_is_partitioned_only_above_limit(
    spark, many_tasks, configure, group_limit, is_sliced
):
    configure({MAX_GROUP_ROWS_CONF: group_limit})
    totals_df = with_running_totals(
        spark.range(300), [], ["id"], {"so_far": col("id")}, most_rows=300
    )
    _, running_totals, partition_ids = zip(
        *sorted(totals_df.withColumn("task", spark_partition_id()).collect())
    )
    assert (
        running_totals == tuple(accumulate(range(300)))
        and (len(set(partition_ids)) > 1) == is_sliced
    )


@pytest.mark.parametrize("group_limit", [DEFAULT_MAX_GROUP_ROWS, 20])
def test_finds_chain_and_star_components_regardless_of_group_limit(
    spark, many_tasks, configure, group_limit
):
    configure({MAX_GROUP_ROWS_CONF: group_limit})
    edges = [(node, node + 1) for node in range(199)] + [
        (200, node) for node in range(201, 300)
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "node long, other long")
    )
    members_df = components_df.groupBy("component").agg(
        sort_array(collect_list("node"))
    )
    assert sorted(nodes for _, nodes in members_df.collect()) == [
        list(range(200)),
        list(range(200, 300)),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_safe_join_splits_hot_key_between_aggregations(
    spark, configure, capsys, how
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = make_skewed_df(spark, 90_000)
    counts_df = skewed_df.where("key < 900").groupBy("key").count()
    joined_df = skew_safe_join(skewed_df, counts_df, ["key"], how)
    assert "skew=true" in get_final_plan(
        joined_df.groupBy("key").agg(F.max(xxhash64("*"))), capsys
    )


def test_superseded_versions_are_dropped_before_shuffle(spark, capsys):
    plan = get_final_plan(
        latest_per_key(make_skewed_df(spark, 1000), ["key"], "id", ["value"]), capsys
    )
    assert "Partial" in plan.partition("Exchange")[2]


def test_latest_row_struct_matches_latest_per_key(spark):
    df = table(
        spark, "adjudications", generate_edge_case_tables(seed=2)["adjudications"]
    )
    aggregated_df = df.groupBy("claim_id").agg(
        latest_row_struct("adjudicated_at", VERSION_TIEBREAKERS).alias("row")
    )
    ranked_df = latest_per_key(df, ["claim_id"], "adjudicated_at", VERSION_TIEBREAKERS)
    assert values(aggregated_df.select("claim_id", "row.*"), *df.columns) == values(
        ranked_df, *df.columns
    )


def test_require_unique_raises_on_duplicate_keys(spark):
    require_unique(spark.range(5), "id")
    with pytest.raises(DuplicateKeyError, match="2 values of id"):
        require_unique(spark.range(5).union(spark.range(2)), "id")
