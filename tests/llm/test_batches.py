"""Tests for repartitioning small DataFrames to the default parallelism."""

import pytest

from remitflow.llm.batches import repartition_if_small
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    add_conflicting_columns,
    documents,
    get_executed_plan,
    collect_sorted_tuples,
)


@pytest.fixture
def cores(spark):
    return spark.sparkContext.defaultParallelism


def test_small_file_is_repartitioned_across_cores_without_losing_rows(
    spark, tmp_path, cores
):
    add_conflicting_columns(documents(spark, EDGE_CASE_DOCS)).coalesce(1).write.parquet(
        str(tmp_path / "one")
    )
    docs_df = spark.read.parquet(str(tmp_path / "one"))
    assert repartition_if_small(docs_df).rdd.getNumPartitions() == cores
    assert collect_sorted_tuples(
        repartition_if_small(docs_df), "doc_id", "text"
    ) == collect_sorted_tuples(docs_df, "doc_id", "text")


def test_table_with_one_file_per_core_is_not_shuffled(spark, tmp_path, cores):
    spark.range(0, cores, numPartitions=cores).write.parquet(str(tmp_path / "many"))
    assert "Exchange" not in get_executed_plan(
        repartition_if_small(spark.read.parquet(str(tmp_path / "many")))
    )


def test_file_with_enough_splits_is_not_shuffled(spark, tmp_path, cores, configure):
    spark.range(0, 1000 * cores, numPartitions=1).write.parquet(str(tmp_path / "large"))
    configure({"spark.sql.files.maxPartitionBytes": "1k"})
    assert "Exchange" not in get_executed_plan(
        repartition_if_small(spark.read.parquet(str(tmp_path / "large")))
    )
