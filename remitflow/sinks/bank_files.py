"""Write one ordered ACH file per batch date, following the bank's naming convention."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from remitflow.filesystem import Folder, StagingFolder
from remitflow.sources.bank_files import read_lines

_PARTITION_PREFIX = "batch_date="


@contextmanager
def drafted_bank_files(
    lines: DataFrame, folder: str, payer_tag: str, suffix: str = ""
) -> Iterator[DataFrame]:
    """Write `lines` to staging files, then read them back and yield them for validation.

    If the block raises, nothing is published. Otherwise each staged file is renamed to
    `<folder>/<date>/<payer tag>_ACH_<yyyyMMdd><suffix>.ach`, overwriting that date's existing file.
    The bank accepts one file per day, so a single task writes each date's provider-level lines.
    """
    spark = lines.sparkSession
    staging = StagingFolder(spark, f"{folder}_drafts")
    try:
        sorted_lines = lines.repartition("batch_date").sortWithinPartitions(
            "batch_date", "line_no"
        )
        writer = sorted_lines.select("batch_date", "line").write.partitionBy(
            "batch_date"
        )
        writer.option("maxRecordsPerFile", 0).text(staging.path, compression="none")
        yield read_lines(spark, staging.path)
        _publish_staged_files(staging, Folder(spark, folder), payer_tag, suffix)
    finally:
        staging.discard()


def write_bank_files(lines: DataFrame, folder: str, payer_tag: str) -> None:
    """Write and publish `lines` as bank files without validation."""
    with drafted_bank_files(lines, folder, payer_tag):
        pass


def _publish_staged_files(
    staging: Folder, destination: Folder, payer_tag: str, suffix: str
) -> None:
    for partition in staging.names():
        if partition.startswith(_PARTITION_PREFIX):
            batch_date = partition.removeprefix(_PARTITION_PREFIX)
            (part_file,) = (
                name for name in staging.names(partition) if name.startswith("part-")
            )
            file_name = f"{payer_tag}_ACH_{batch_date.replace('-', '')}{suffix}.ach"
            destination.move_in(
                f"{staging.path}/{partition}/{part_file}", f"{batch_date}/{file_name}"
            )
