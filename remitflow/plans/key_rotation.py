"""Re-encrypt all member IDs in an encrypted store with a new key."""

import logging

from pyspark.sql import SparkSession
from pyspark.sql.functions import when

from remitflow.errors import EncryptionKeyError
from remitflow.operators.privacy import (
    ENCRYPTED_MEMBER,
    fingerprint,
    opens_with,
    reencrypt_column,
)
from remitflow.plans.key_history import KeyHistory
from remitflow.plans.store import Store
from remitflow.sinks.tables import Partition, PartitionedTable
from remitflow.streaming.claims import get_tables_with_member_ids

log = logging.getLogger(__name__)


class KeyRotation(Store):
    """A store whose encryption key is being rotated. No job can open it between `begin` and `finish`.

    Each value's authentication tag identifies its key, so an interrupted rotation can safely be rerun.
    IDs exist in plaintext only inside the re-encryption expression.
    """

    def __init__(self, spark: SparkSession, root: str, old_key: bytes, new_key: bytes):
        if fingerprint(old_key) == fingerprint(new_key):
            raise EncryptionKeyError("the new key must differ from the old one")
        self._old_key, self._new_key = old_key, new_key
        super().__init__(spark, root, new_key)

    def _admit(self, history: KeyHistory) -> None:
        old_key, new_key = self._old_key, self._new_key
        if not (
            history.is_at(old_key)
            or history.is_at(old_key, new_key)
            or history.is_at(new_key)
        ):
            raise EncryptionKeyError(f"{self.root} is under neither key")
        self._keys = history

    def run(self) -> None:
        """Run all remaining rotation steps."""
        for table, partitions in self.begin():
            self.rewrite(table, partitions)
        self.finish()

    def begin(self) -> list[tuple[PartitionedTable, list[Partition]]]:
        """Start the rotation and return the tables and partitions that still use the old key.

        Fails without making changes if any ID cannot be decrypted with either key.
        """
        pending = [
            (table, partitions)
            for table in self._tables()
            if (partitions := self._outdated(table))
        ]
        if pending:
            self._keys.move_to(self._old_key, self._new_key)
        return pending

    def rewrite(self, table: PartitionedTable, partitions: list[Partition]) -> None:
        """Re-encrypt the given partitions with the new key, replacing each one atomically."""
        table.replace(
            reencrypt_column(
                table.read(partitions), ENCRYPTED_MEMBER, self._old_key, self._new_key
            )
        )

    def finish(self) -> None:
        """Activate the new key and warn about files left by killed jobs, which may still use the old key."""
        self._keys.move_to(self._new_key)
        if orphaned := [path for table in self._tables() for path in table.leftovers()]:
            log.warning(
                "remove what stopped jobs have left, as it may be under the old key: %s",
                ", ".join(orphaned),
            )

    def _tables(self) -> list[PartitionedTable]:
        """Return every table containing member IDs, in its raw encrypted form."""
        tables = (
            self.payments,
            self.payment_fact,
            self.priced_batches,
            self.quarantined_claims,
        )
        return [
            PartitionedTable(
                self.spark, table.path, table.schema, table.partition_column
            )
            for table in (*tables, *get_tables_with_member_ids(self))
        ]

    def _outdated(self, table: PartitionedTable) -> list[Partition]:
        """Return the partitions containing IDs encrypted with the old key.

        Every ID is checked, starting with the key that decrypts the table's first ID. Spark raises and catches an
        exception for each failed decryption, which costs far more than a successful one.
        """
        if not table.partitions():
            return []
        df = table.read().dropna(subset=ENCRYPTED_MEMBER)
        is_old, is_new = (
            opens_with(df, ENCRYPTED_MEMBER, key)
            for key in (self._old_key, self._new_key)
        )
        old_first = any(can_decrypt for (can_decrypt,) in df.select(is_old).take(1))
        uses_old = (
            when(is_old, True).when(is_new, False)
            if old_first
            else when(is_new, False).when(is_old, True)
        )
        key_statuses = df.select(table.partition_column, uses_old).distinct().collect()
        if unreadable := [
            str(partition) for partition, outdated in key_statuses if outdated is None
        ]:
            raise EncryptionKeyError(
                f"{table.path} holds ids that neither key decrypts, in {', '.join(sorted(unreadable))}"
            )
        return [partition for partition, outdated in key_statuses if outdated]
