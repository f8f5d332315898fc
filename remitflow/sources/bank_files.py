"""Read back generated bank files to validate their contents before publishing."""

import hashlib
from collections.abc import Collection, Iterator
from datetime import date
from itertools import groupby
from operator import itemgetter
from string import digits

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    every,
    left,
    length,
    lit,
    monotonically_increasing_id,
    some,
    struct,
    substr,
    substring,
    substring_index,
    when,
)

from remitflow.filesystem import Folder
from remitflow.functions import ach_records
from remitflow.policy import Originator
from remitflow.schemas import DATE, LONG, STRING, build_schema
from remitflow.sources.tables import empty_dataframe

_LINES_SCHEMA = build_schema(
    batch_date=DATE, place=build_schema(file_block_start=LONG, row=LONG), line=STRING
)


def read_lines(
    spark: SparkSession,
    folder: str,
    batch_dates: Collection[date] | None = None,
    file_glob: str = "*",
) -> DataFrame:
    """Read bank file lines from the date-suffixed subdirectories of `folder`, optionally only for `batch_dates`.

    Only files matching `file_glob` are read, and large files are split across tasks.
    Sorting by `place` restores the original line order within a file.
    """
    suffixes = tuple(digits if batch_dates is None else map(str, batch_dates))
    paths = [
        f"{folder}/{name}"
        for name in Folder(spark, folder).names()
        if name.endswith(suffixes)
    ]
    if not paths:
        return empty_dataframe(spark, _LINES_SCHEMA)
    raw_lines = spark.read.text(
        paths, lineSep="\n", recursiveFileLookup=True, pathGlobFilter=file_glob
    )
    parent_dir = substring_index(
        substring_index("_metadata.file_path", "/", -2), "/", 1
    )
    return raw_lines.select(
        substring(parent_dir, -10, 10).cast(DATE).alias("batch_date"),
        struct(
            "_metadata.file_block_start", monotonically_increasing_id().alias("row")
        ).alias("place"),
        col("value").alias("line"),
    )


def read_back_entries(
    lines: DataFrame, entries: DataFrame, originator: Originator
) -> DataFrame:
    """Join `entries` to the `entry_cents` parsed from the files, by batch date and sequence number.

    Records have no provider ID and long account numbers overflow into the amount field, so a record
    can only be parsed against its expected entry. `entry_cents` is null if the record is missing,
    is unexpected, or pays a different account.
    """
    line = col("line")
    trailer = ach_records.entry_trailer(originator)
    sequence = substring_index(line, trailer, -1)
    written_entries = lines.where(line.contains(trailer)).select(
        "batch_date",
        sequence.try_cast(LONG).alias("entry_seq"),
        left(line, length(line) - length(sequence) - len(trailer)).alias(
            "payee_and_cents"
        ),
    )
    # A malformed account number may contain a newline, leaving only its last segment on the amount's line.
    payee = substring_index(
        ach_records.entry_payee(col("routing_number"), col("account_number")), "\n", -1
    )
    payee_and_cents = col("payee_and_cents")
    cents = when(
        payee_and_cents.startswith(payee),
        substr(payee_and_cents, length(payee) + 1).try_cast(LONG),
    )
    joined_entries = entries.join(written_entries, ["batch_date", "entry_seq"], "full")
    return joined_entries.withColumn("entry_cents", cents).drop("payee_and_cents")


def audit_files(
    lines: DataFrame, entries: DataFrame, originator: Originator
) -> DataFrame:
    """Validate each batch date's file and return its `entry_count`, `total_cents` and `is_sound` flag.

    `is_sound` is true when the file contains exactly the expected entries, and both the batch and
    file control records match their count and total.
    """
    file_totals = (
        read_back_entries(lines, entries, originator)
        .groupBy("batch_date")
        .agg(
            F.count("entry_cents").alias("entry_count"),
            F.sum("entry_cents").alias("total_cents"),
            every(coalesce(col("entry_cents") == col("total_cents"), lit(False))).alias(
                "entries_match"
            ),
        )
    )
    line = col("line")
    count = col("entry_count")
    cents = col("total_cents")
    control_records = lines.where(
        ~line.contains(ach_records.entry_trailer(originator))
    ).select("batch_date", "line")
    control_totals_match = some(
        line.eqNullSafe(ach_records.batch_control(count, cents, originator))
    ) & some(line.eqNullSafe(ach_records.file_control(count, cents)))
    return (
        file_totals.join(control_records, "batch_date", "left")
        .groupBy("batch_date", "entry_count", "total_cents")
        .agg((every("entries_match") & control_totals_match).alias("is_sound"))
    )


def compute_checksums(lines: DataFrame) -> DataFrame:
    """Compute the SHA-256 of each file's lines, joined by line feeds with no trailing newline.

    Hashing is inherently sequential, so each file is streamed through its hash in constant memory,
    while different files are processed in parallel across the cluster.
    """

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["batch_date"].to_pylist(), batch["line"].to_pylist())
        )
        for batch_date, file_rows in groupby(rows, key=itemgetter(0)):
            hasher, separator = hashlib.sha256(), b""
            for _, line in file_rows:
                hasher.update(separator + line.encode())
                separator = b"\n"
            yield pa.record_batch(
                {"batch_date": [batch_date], "content_sha256": [hasher.hexdigest()]}
            )

    sorted_lines = (
        lines.repartition("batch_date")
        .sortWithinPartitions("batch_date", "place")
        .drop("place")
    )
    return sorted_lines.mapInArrow(
        hash_partition, build_schema(batch_date=DATE, content_sha256=STRING)
    )
