"""Tests for session helpers: config overrides, result materialization and shipping code to executors."""

import sys

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, nullif

from remitflow.operators.ordered import with_running_totals
from remitflow.session import ship_package, stored, using_settings
from tests.rows import values


def test_settings_are_restored_after_exception(spark):
    overrides = {"spark.sql.shuffle.partitions": "3", "spark.remitflow.unset": "x"}
    with pytest.raises(OSError), using_settings(spark, overrides):
        assert {key: spark.conf.get(key) for key in overrides} == overrides
        raise OSError("stopped")
    assert [spark.conf.get(key, None) for key in overrides] == ["8", None]


def test_materialized_result_is_read_from_shared_dir(spark, many_tasks):
    numbers_df = spark.range(100).withColumn("odd", nullif(col("id") % 2, lit(0)))
    totals_df = stored(
        with_running_totals(numbers_df, ["odd"], ["id"], {"place": lit(1)}), "totals"
    )
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in totals_df.inputFiles()
    )
    assert values(totals_df, "id", "place") == [(i, i // 2 + 1) for i in range(100)]


def test_package_is_shipped_to_executors_once(spark):
    def list_archives(_):
        yield pa.record_batch(
            {
                "path": [
                    path
                    for path in sys.path
                    if "/remitflow-" in path and path.endswith(".zip")
                ]
            }
        )

    for _ in range(2):
        ship_package(spark)
    assert spark.range(0, 1, 1, 1).mapInArrow(list_archives, "path string").count() == 1
