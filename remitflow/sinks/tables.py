"""Inserts, upserts and partition overwrites on plain Parquet. Concurrent writers are not supported."""

import secrets
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, DecimalType, IntegerType, StructType

from remitflow.errors import SchemaMismatchError
from remitflow.filesystem import Folder, StagingFolder
from remitflow.operators.keyed import skew_safe_join, prefilter_by_keys
from remitflow.sources.tables import empty_dataframe

Partition = date | int | str | None

# Spark ignores names that start with an underscore, so staged rows are not read as table data.
_STAGING_DIR = "_staged"
_COMPLETE = "_COMPLETE"
_PUBLISHED = "_PUBLISHED"
# Spark's placeholder for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARSERS = {DateType(): date.fromisoformat, IntegerType(): int}
# Spark's default codec, Snappy, cannot compress IDs made of random digits.
_COMPRESSION = "zstd"

# Determines the working directory name of Hadoop's output committer.
_ATTEMPT_ID_KEY = "mapreduce.job.application.attempt.id"


class PartitionedTable:
    """A Parquet table partitioned by one low-cardinality column, usually a date.

    Updates read and rewrite only the affected partitions. Spark overwrites a partition by deleting
    it and renaming the new one into place, so a crash in between would lose data. A complete
    staged copy of the new rows is therefore kept until they are all published. After a crash, reads
    serve those partitions from the staged copy and the next write completes the commit.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, partition_column: str
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_column = partition_column
        self._folder = Folder(spark, path)

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the whole table or the given partitions. Return an empty DataFrame if it was never written."""
        df = self._scan(partitions)
        partition_col = col(self.partition_column)
        for staging_dir in self._interrupted():
            staged_df = self._scan_staged(f"{self.path}/{staging_dir}")
            df = df.where(
                ~partition_col.isin(self.partitions_of(staged_df))
            ).unionByName(
                staged_df
                if partitions is None
                else staged_df.where(partition_col.isin(list(partitions)))
            )
        return df

    def exists(self) -> bool:
        """Return whether any partition has been written."""
        return bool(self._stored())

    def partitions(self) -> list[Partition]:
        """List non-null partition values in ascending order, from directory names. Only the writer may call this."""
        self._finish_interrupted()
        return sorted(self._partitions_in(self._folder).keys() - {None})

    def leftovers(self) -> list[str]:
        """List orphaned directories left by interrupted writes. They are safe to delete."""
        self._finish_interrupted()
        temp_dirs = (
            name
            for name in self._folder.names()
            if name.startswith(("_temporary", ".spark-staging"))
        )
        staging_dirs = (
            f"{_STAGING_DIR}/{name}" for name in self._folder.names(_STAGING_DIR)
        )
        return [f"{self.path}/{name}" for name in (*temp_dirs, *staging_dirs)]

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Return the distinct partition values in `df`."""
        return [row[0] for row in df.select(self.partition_column).distinct().collect()]

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table. Use only for tables that can be rebuilt from their inputs."""
        self._finish_interrupted()
        self._writer(df).option("partitionOverwriteMode", "static").parquet(
            self.path, mode="overwrite"
        )

    def insert_absent(
        self,
        df: DataFrame,
        key: Sequence[str],
        within: Collection[Partition] | None = None,
    ) -> None:
        """Append only rows whose `key` is not already in the table, making replays idempotent.

        `within` restricts the lookup of existing keys to the partitions that can contain them.
        """
        self._finish_interrupted()
        if self._stored(within):
            df = skew_safe_join(
                df,
                prefilter_by_keys(self.read(within), df, key).select(*key),
                key,
                "left_anti",
            )
        self.append(df)

    def append(self, df: DataFrame) -> None:
        """Append rows without deduplication. Not atomic: a crash may leave a partial write."""
        self._finish_interrupted()
        # Appends share a working directory by default. A unique attempt ID avoids committing a killed job's files.
        attempt_id = secrets.randbelow(2**31 - 1) + 1
        self._writer(df).option(_ATTEMPT_ID_KEY, attempt_id).parquet(
            self.path, mode="append"
        )

    def add_partitions(
        self, df: DataFrame, check: Callable[[DataFrame], None] | None = None
    ) -> None:
        """Add partitions that do not exist yet. They are written once, and renamed into place in ascending order.

        `check` validates the staged rows before the table is modified, and can raise to abort the write.
        """
        self._finish_interrupted()
        staging = StagingFolder(self.spark, f"{self.path}/{_STAGING_DIR}")
        try:
            self._writer(df).parquet(staging.path)
            if check:
                check(self._scan_staged(staging.path))
            partition_dirs = self._partitions_in(staging)
            for value in sorted(
                partition_dirs, key=lambda value: (value is not None, value)
            ):
                staging.publish(
                    self._folder, partition_dirs[value], part=partition_dirs[value]
                )
        finally:
            staging.discard()

    def replace(
        self, df: DataFrame, partitions: Collection[Partition] | None = None
    ) -> None:
        """Atomically overwrite each partition present in `df`.

        If given, `partitions` lists every partition to overwrite; those with no rows in `df` are truncated.
        """
        self._finish_interrupted()
        old_paths = self._stored(partitions)
        if not old_paths:
            self._publish(df)
            return
        with self._staged(df) as staging_path:
            stale_paths = set()
            if partitions is not None:
                stale_paths = set(old_paths) - set(
                    self._stored(self.partitions_of(self._scan_staged(staging_path)))
                )
        for path in stale_paths:
            empty_dataframe(self.spark, self.schema).drop(
                self.partition_column
            ).write.parquet(path, mode="overwrite")

    def merge(
        self, changes: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Overwrite the partitions affected by `changes` with `merge_fn(existing_rows, changes)`."""
        affected_partitions = self.partitions_of(changes)
        if affected_partitions:
            self.replace(merge_fn(self.read(affected_partitions), changes))

    def upsert(
        self,
        df: DataFrame,
        key: Sequence[str],
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Atomically upsert rows by `key`. A key must always map to the same partition.

        See `add_partitions` for `check`.
        """
        self._finish_interrupted()
        with self._staged(df) as staging_path:
            staged_df = self._scan_staged(staging_path)
            if check:
                check(staged_df)
            affected_partitions = self.partitions_of(staged_df) if self.exists() else []
            if self._stored(affected_partitions):
                unchanged_df = skew_safe_join(
                    self._scan(affected_partitions),
                    staged_df.select(*key),
                    key,
                    "left_anti",
                )
                unchanged_df.write.parquet(
                    staging_path, mode="append", compression=_COMPRESSION
                )

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[str]:
        """Stage `df` and yield the staging path. On success, its contents overwrite the matching partitions."""
        staging = StagingFolder(self.spark, f"{self.path}/{_STAGING_DIR}")
        try:
            self._typed(df).write.parquet(staging.path, compression=_COMPRESSION)
            yield staging.path
        except Exception:
            staging.discard()
            raise
        staging.touch(_COMPLETE)
        self._publish(self._scan_staged(staging.path))
        staging.touch(_PUBLISHED)
        staging.discard()

    def _typed(self, df: DataFrame) -> DataFrame:
        df = df.select(*self.schema.names)
        for actual, expected in zip(df.schema, self.schema):
            if (
                isinstance(actual.dataType, DecimalType)
                and actual.dataType.scale > expected.dataType.scale
            ):
                raise SchemaMismatchError(
                    f"{self.path} would round {actual.name} to {expected.dataType.scale} decimals"
                )
        return df.to(self.schema)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        """Build a writer, rebalancing so small partitions get one file and large ones are split across tasks."""
        rebalanced_df = self._typed(df).hint("rebalance", self.partition_column)
        return rebalanced_df.write.option("compression", _COMPRESSION).partitionBy(
            self.partition_column
        )

    def _publish(self, df: DataFrame) -> None:
        self._writer(df).option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode="overwrite"
        )

    def _partitions_in(self, folder: Folder) -> dict[Partition, str]:
        """Map each partition value in `folder` to its directory name."""
        prefix = f"{self.partition_column}="
        parse = _PARSERS.get(self.schema[self.partition_column].dataType, str)
        dirs_by_raw_value = {
            name.removeprefix(prefix): name
            for name in folder.names()
            if name.startswith(prefix)
        }
        return {
            None if raw == _NULL_PARTITION else parse(raw): name
            for raw, name in dirs_by_raw_value.items()
        }

    def _stored(self, partitions: Collection[Partition] | None = None) -> list[str]:
        """Return the paths of existing partitions, optionally restricted to `partitions`."""
        dir_names = self._partitions_in(self._folder)
        return [
            f"{self.path}/{name}"
            for value, name in dir_names.items()
            if partitions is None or value in partitions
        ]

    def _scan(self, partitions: Collection[Partition] | None) -> DataFrame:
        paths = self._stored(partitions)
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*self.schema.names)

    def _scan_staged(self, path: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(path)

    def _interrupted(self) -> list[str]:
        """List staging directories that are marked complete but not published."""
        exists = self._folder.exists
        staging_dirs = (
            f"{_STAGING_DIR}/{name}" for name in self._folder.names(_STAGING_DIR)
        )
        return [
            name
            for name in staging_dirs
            if exists(f"{name}/{_COMPLETE}") and not exists(f"{name}/{_PUBLISHED}")
        ]

    def _finish_interrupted(self) -> None:
        for staging_dir in self._interrupted():
            self._publish(self._scan_staged(f"{self.path}/{staging_dir}"))
            self._folder.touch(f"{staging_dir}/{_PUBLISHED}")
