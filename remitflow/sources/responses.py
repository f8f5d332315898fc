"""Parse the payment processor's confirmation and rejection documents into typed rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    posexplode_outer,
    size,
    split,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from remitflow import policy
from remitflow.functions.dates import parse_iso_date
from remitflow.functions.documents import parse_error_reason, with_parsed_document
from remitflow.functions.identifiers import CONFIRMATIONS, REJECTIONS
from remitflow.operators.keyed import deduplicate_by_key
from remitflow.schemas import QUARANTINED_RESPONSES, STRING, build_schema
from remitflow.sources.documents import read_documents

_ELEMENTS = ArrayType(
    build_schema(claim_id=STRING, settlement_date=STRING, rejection_code=STRING)
)
RESPONSE_DOCUMENT = build_schema(settled_claims=_ELEMENTS, rejected_claims=_ELEMENTS)

_ELEMENT_COLUMNS = ["file_id", "position", "batch_date", "received_at", "claim_id"]


def read_response_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read `<folder>/<kind>/<batch date>/<name>.json` files into the `response_files` schema.

    The processor reuses file names across deliveries, so a file gets a new ID each time it is overwritten.
    """
    return read_documents(spark, folder).select(
        xxhash64("path", "modified_at", "length").alias("file_id"),
        substring_index("path", "/", -3).alias("file_key"),
        col("modified_at").alias("received_at"),
        "body",
    )


def filter_files_by_kind(files: DataFrame, kind: str) -> DataFrame:
    """Return the files of the given kind: confirmations or rejections."""
    return files.where(col("file_key").startswith(f"{kind}/"))


def filter_files_by_batch(files: DataFrame, batch_date: date) -> DataFrame:
    """Return one batch's response files. The filter is pushed down to the scan, so no other files are parsed."""
    key = col("file_key")
    return files.where(
        key.startswith(f"{CONFIRMATIONS}/{batch_date}/")
        | key.startswith(f"{REJECTIONS}/{batch_date}/")
    )


def parse_files(files: DataFrame) -> DataFrame:
    """Parse both document kinds in one pass, returning one row per element, or one row for a file with none.

    Files are deduplicated by `file_id`. Rows to quarantine have `reason` and `file_key` set;
    split the result with `accepted` and `faults`.
    """
    key_parts = split("file_key", "/", 3)
    response_files = files.where(
        substring_index("file_key", "/", 1).isin(CONFIRMATIONS, REJECTIONS)
    )
    documents = with_parsed_document(
        deduplicate_by_key(response_files, "file_id"), RESPONSE_DOCUMENT
    ).withColumns(
        {
            "is_rejection": get(key_parts, 0) == REJECTIONS,
            "batch_date": when(size(key_parts) == 3, parse_iso_date(get(key_parts, 1))),
        }
    )
    is_rejection = col("is_rejection")
    has_batch_date = col("batch_date").isNotNull()
    file_error = when(
        has_batch_date, parse_error_reason(col("body"), col("document"))
    ).otherwise("UNDATED_KEY")
    claims_array = when(is_rejection, col("document.rejected_claims")).otherwise(
        col("document.settled_claims")
    )
    elements = documents.withColumn("file_fault", file_error).select(
        "*",
        posexplode_outer(when(has_batch_date, claims_array)).alias(
            "position", "element"
        ),
    )
    is_missing_claim_id = col("position").isNotNull() & col("element.claim_id").isNull()
    reason = coalesce("file_fault", when(is_missing_claim_id, "MISSING_CLAIM_ID"))
    rejection_code = coalesce(
        "element.rejection_code", lit(policy.UNKNOWN_REJECTION_CODE)
    )
    return elements.select(
        "file_id",
        when(reason.isNotNull(), col("file_key")).alias("file_key"),
        "position",
        "batch_date",
        "received_at",
        "element.claim_id",
        "is_rejection",
        when(~is_rejection, parse_iso_date(col("element.settlement_date"))).alias(
            "settlement_date"
        ),
        when(is_rejection, rejection_code).alias("rejection_code"),
        reason.alias("reason"),
    )


def accepted(parsed: DataFrame) -> DataFrame:
    """Return the valid responses from the output of `parse_files`."""
    return parsed.where(col("claim_id").isNotNull()).drop("file_key", "reason")


def faults(parsed: DataFrame) -> DataFrame:
    """Return the unparseable files and the elements missing a claim ID from the output of `parse_files`."""
    return parsed.where(col("reason").isNotNull()).select(*QUARANTINED_RESPONSES.names)


def read_responses(files: DataFrame) -> DataFrame:
    """Return one row per confirmation or rejection, distinguished by `is_rejection`."""
    return accepted(parse_files(files))


def confirmations(responses: DataFrame) -> DataFrame:
    """Return the confirmations with their settlement dates."""
    return responses.where(~col("is_rejection")).select(
        *_ELEMENT_COLUMNS, "settlement_date"
    )


def rejections(responses: DataFrame) -> DataFrame:
    """Return the rejections with their rejection codes."""
    return responses.where("is_rejection").select(*_ELEMENT_COLUMNS, "rejection_code")
