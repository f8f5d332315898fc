"""Helpers for running NumPy and Arrow code in Spark tasks on batches of bounded size."""

import ctypes
import sys
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from remitflow.llm.arrays import run_offsets
from remitflow.session import ship_package

Batches = Iterator[pa.RecordBatch]

CHUNK_BYTES = 1 << 19
# Spark's default of 64 MB is too large: each task holds several copies of a batch, mostly off-heap.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "8m"


def sanitize_utf8(column: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD so that Python can decode the column."""
    return coalesce(make_valid_utf8(column), lit(""))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the input has both fewer partitions and fewer files than cores.

    Larger inputs are returned unchanged, so at most one input split per core is ever shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    is_underpartitioned = (
        df.rdd.getNumPartitions() < num_cores and len(df.inputFiles()) < num_cores
    )
    return df.repartition(num_cores) if is_underpartitioned else df


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of whole texts, each at most `chunk_bytes` bytes excluding its first text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    return (
        slice(start, end)
        for start, end in pairwise(run_offsets(end_offsets // chunk_bytes).tolist())
    )


def map_text_chunks(
    df: DataFrame,
    transform: Callable[[pa.Array], pa.Array],
    return_type: str,
    column: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Build a column for `df` by applying `transform` to chunks of `sanitize_utf8` output, giving one value per text."""
    _prepare_session(df.sparkSession)

    @arrow_udf(return_type)
    def transform_chunks(texts: pa.Array) -> pa.Array:
        values = pa.concat_arrays(
            [transform(texts[chunk]) for chunk in chunks(texts, chunk_bytes)]
        )
        _release_memory()
        return values

    return transform_chunks(sanitize_utf8(column))


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply a function from this package with `mapInArrow`, releasing unused memory after each task."""
    _prepare_session(df.sparkSession)

    def run_task(batches: Batches) -> Batches:
        yield from transform(batches)
        _release_memory()

    return df.mapInArrow(run_task, schema)


def _release_memory() -> None:
    """Release freed memory to the OS. Workers are reused across tasks and would otherwise idle at peak memory usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def _prepare_session(spark: SparkSession) -> None:
    """Ship this package to the executors and set a small Arrow batch size unless one is already configured."""
    ship_package(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def rebatch_by_key(batches: Batches, key: str) -> Batches:
    """Rebatch input sorted by an integer `key` so that no key spans batches. Groups must be of bounded size."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_group_start = int(run_offsets(batch[key].to_numpy())[-2])
        if last_group_start:
            yield batch[:last_group_start]
        pending = [batch[last_group_start:]]
    yield from pending
