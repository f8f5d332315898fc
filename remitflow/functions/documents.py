"""Strict, lossless parsing of JSON documents stored in a string column."""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit, try_parse_json, try_variant_get, when
from pyspark.sql.types import StructType

# Spark reads this setting whenever it plans a query, so it must stay enabled for the session.
_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"
_SENTINEL = secrets.token_hex(16)


def with_parsed_document(df: DataFrame, schema: StructType) -> DataFrame:
    """Parse `body` into a `document` struct matching `schema`; null unless it is exactly one complete JSON object.

    The text is parsed as a variant, which preserves numeric precision and nulls a value of the wrong type
    without invalidating the enclosing array; `from_json` does neither. For duplicate keys, the last value
    is kept. Spark ignores trailing content after the first JSON value, so the body is parsed as the first
    element of an array whose second element must be a random sentinel that no document can forge.
    """
    df.sparkSession.conf.set(_DUPLICATE_KEYS_SETTING, "true")
    parsed_df = df.withColumn(
        "document", try_parse_json(concat(lit("["), "body", lit(f',"{_SENTINEL}"]')))
    )
    has_sentinel = try_variant_get("document", "$[1]", "string") == _SENTINEL
    return parsed_df.withColumn(
        "document",
        when(has_sentinel, try_variant_get("document", "$[0]", schema.simpleString())),
    )


def parse_error_reason(body: Column, document: Column) -> Column:
    """Return the reason `body` failed to parse into `document`, or null if parsing succeeded."""
    is_blank = body.isNull() | ~body.rlike(r"\S")
    return when(
        document.isNull(), when(is_blank, "EMPTY_BODY").otherwise("MALFORMED_JSON")
    )
