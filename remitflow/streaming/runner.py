"""Helpers for reading an input table as a stream and processing its micro-batches."""

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from remitflow.filesystem import Folder
from remitflow.plans.ingestion import filter_new_documents
from remitflow.plans.store import Store
from remitflow.schemas import INPUT_TABLES
from remitflow.sources.tables import conform_to_schema

DEFAULT_BATCH_BYTES = 256 * 2**30


def open_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream `<folder>/<table>.parquet`, a single file or a growing directory, with its declared schema.

    Existing files are validated as in a batch job, and claim amounts keep the decimal precision of those files.
    A backlog is processed in micro-batches limited by size, or to `files_per_batch` files if given.
    """
    path = f"{folder}/{table}.parquet"
    schema = _resolve_stream_schema(spark, path, table)
    if Folder(spark, path).is_file():
        # The file source requires a directory or a glob, so use a glob to match a single file.
        path = f"{folder}/{{{table}.parquet}}"
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": DEFAULT_BATCH_BYTES}
    )
    return spark.readStream.schema(schema).options(**rate_limit).parquet(path)


def _resolve_stream_schema(spark: SparkSession, path: str, table: str) -> StructType:
    try:
        existing_df = spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return INPUT_TABLES[table]
    return conform_to_schema(existing_df, INPUT_TABLES[table], table).schema


def append_new_documents(documents: DataFrame, folder: str, table: str) -> None:
    """Append new documents to a table read by `open_stream`. The first column of `documents` must be the ID.

    Spark's file stream source tracks files by path, so it would miss empty or overwritten files.
    """
    spark = documents.sparkSession
    path = f"{folder}/{table}.parquet"
    if Folder(spark, path).exists():
        existing_df = spark.read.schema(INPUT_TABLES[table]).parquet(path)
        documents = filter_new_documents(documents, existing_df, documents.columns[0])
        if documents.isEmpty():
            return
    documents.write.parquet(path, mode="append")


def start(
    stream: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Call `process_batch` with each micro-batch and its ID, resuming from the checkpoint `name` in the store.

    If `every` is a trigger interval such as "5 minutes", the query keeps running. Otherwise it processes
    all available data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", store.path(f"checkpoints/{name}"))
        .trigger(**trigger)
        .start()
    )
