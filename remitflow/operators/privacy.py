"""AES-256-GCM encryption of PII columns.

A stored value is a random 12-byte nonce, the ciphertext and a 16-byte tag. Encryption is
non-deterministic, so an encrypted column cannot be used as a join or grouping key.
"""

import hmac
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aes_decrypt,
    aes_encrypt,
    coalesce,
    lit,
    try_aes_decrypt,
)

from remitflow.errors import EncryptionKeyError
from remitflow.schemas import STRING

KEY_BYTES = 32
ENCRYPTED_SUFFIX = "_encrypted"
MEMBER = "member_id"
ENCRYPTED_MEMBER = MEMBER + ENCRYPTED_SUFFIX


def encrypt_columns(df: DataFrame, columns: Sequence[str], key: bytes) -> DataFrame:
    """Replace each given string column with `<name>_encrypted`. Nulls are preserved."""
    key_expr = _key_subquery(df, key)
    encrypted = {
        name + ENCRYPTED_SUFFIX: aes_encrypt(name, key_expr, lit("GCM"))
        for name in columns
    }
    return df.withColumns(encrypted).drop(*columns)


def decrypt_columns(df: DataFrame, columns: Sequence[str], key: bytes) -> DataFrame:
    """Add each given column by decrypting `<name>_encrypted`. A wrong key or tampered value fails the job."""
    key_expr = _key_subquery(df, key)
    return df.withColumns(
        {
            name: aes_decrypt(name + ENCRYPTED_SUFFIX, key_expr, lit("GCM")).cast(
                STRING
            )
            for name in columns
        }
    )


def opens_with(df: DataFrame, column: str, key: bytes) -> Column:
    """Return whether each value of `column` can be decrypted with `key`."""
    return try_aes_decrypt(column, _key_subquery(df, key), lit("GCM")).isNotNull()


def reencrypt_column(
    df: DataFrame, column: str, old_key: bytes, new_key: bytes
) -> DataFrame:
    """Re-encrypt `column` with `new_key`. Values that `old_key` cannot decrypt are left unchanged."""
    plaintext = try_aes_decrypt(column, _key_subquery(df, old_key), lit("GCM"))
    return df.withColumn(
        column,
        coalesce(
            aes_encrypt(plaintext, _key_subquery(df, new_key), lit("GCM")), column
        ),
    )


def fingerprint(key: bytes) -> str:
    """Return an HMAC-SHA256 fingerprint that identifies a key without revealing it."""
    return hmac.digest(_validate_key(key), b"key fingerprint", "sha256").hex()


def _validate_key(key: bytes) -> bytes:
    if len(key) != KEY_BYTES:
        raise EncryptionKeyError(
            f"an AES-256 key has {KEY_BYTES} bytes, not {len(key)}"
        )
    return key


def _key_subquery(df: DataFrame, key: bytes) -> Column:
    """Return the key as a scalar subquery. A literal would leak into query plans and event logs."""
    return df.sparkSession.createDataFrame(
        pa.table({"key": [_validate_key(key)]})
    ).scalar()
