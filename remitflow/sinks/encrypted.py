"""A partitioned table whose member IDs are encrypted at rest."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, StructField, StructType

from remitflow.operators.privacy import (
    ENCRYPTED_MEMBER,
    MEMBER,
    decrypt_columns,
    encrypt_columns,
)
from remitflow.sinks.tables import Partition, PartitionedTable


class EncryptedTable(PartitionedTable):
    """Encrypts member IDs on write, including in staging files, and decrypts them on read."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_column: str,
        key: bytes,
    ):
        fields = [
            (
                StructField(ENCRYPTED_MEMBER, BinaryType())
                if field.name == MEMBER
                else field
            )
            for field in schema
        ]
        super().__init__(spark, path, StructType(fields), partition_column)
        self._plain_columns = schema.names
        self._key = key

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read rows with plaintext member IDs. Decryption is skipped if the query does not use the IDs."""
        return self.read_with_ciphertext(partitions).select(*self._plain_columns)

    def read_with_ciphertext(
        self, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Read rows with both encrypted and plaintext member IDs."""
        return decrypt_columns(super().read(partitions), [MEMBER], self._key)

    def _typed(self, df: DataFrame) -> DataFrame:
        return super()._typed(
            encrypt_columns(df, [MEMBER], self._key) if MEMBER in df.columns else df
        )
