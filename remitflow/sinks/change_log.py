"""A merge-on-read table where updates append only the changed rows instead of rewriting existing data."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from remitflow.sinks.tables import PartitionedTable


class ChangeLog:
    """Stores every version of each key in a single partition of `table`. `resolve` selects the current versions.

    `resolve` must be insensitive to row order and duplicates so that appends are safe to replay.
    """

    def __init__(
        self, table: PartitionedTable, resolve: Callable[[DataFrame], DataFrame]
    ):
        self._table = table
        self._resolve = resolve

    def append(self, df: DataFrame) -> None:
        """Upsert rows by appending newer versions."""
        self._table.append(self._placed(self._resolve(df)))

    def read(self) -> DataFrame:
        """Return the current version of each key."""
        return self._resolve(self._table.read().drop(self._table.partition_column))

    def compact(self, prune: Callable[[DataFrame], DataFrame] = lambda df: df) -> None:
        """Atomically rewrite the log with the current versions retained by `prune`. Unsafe with concurrent appends."""
        self._table.replace(self._placed(prune(self.read())), [0])

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self._table.partition_column, lit(0))
