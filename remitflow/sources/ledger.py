"""Parse stored general ledger pages into typed journal lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from remitflow.functions.dates import parse_iso_date
from remitflow.functions.documents import parse_error_reason, with_parsed_document
from remitflow.operators.keyed import deduplicate_by_key
from remitflow.schemas import (
    GL_ENTRIES,
    INT,
    LEDGER_AMOUNT,
    QUARANTINED_PAGES,
    STRING,
    build_schema,
)
from remitflow.sources.documents import read_documents

# Field names match the ledger service. Values are read as strings and strictly converted afterwards.
_ITEM = build_schema(
    accountingDate=STRING,
    description=STRING,
    reference3=STRING,
    enteredDebit=STRING,
    enteredCredit=STRING,
)
PAGE_DOCUMENT = build_schema(items=ArrayType(_ITEM), hasMore=STRING)

# Matches a page's path suffix: a file name ending in the page number, or any file in a page_no=<number> directory.
_PAGE_NAME = r"/(?:page_no=(\d+)/[^/]*|[^/]*?(\d*)\.json)$"


def read_page_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory of JSON pages into the `gl_pages` schema. `page_id` is a hash of the file path.

    Files in the same subdirectory share a `fetch_id`. `request_date` comes from the last date-named
    directory and `page_no` from the trailing digits of the page name; each is null if absent.
    """
    return read_documents(spark, folder).select(
        xxhash64("path").alias("page_id"),
        xxhash64(regexp_replace("path", _PAGE_NAME, "")).alias("fetch_id"),
        parse_iso_date(regexp_extract("path", r".*/(\d{4}-\d{2}-\d{2})/", 1)).alias(
            "request_date"
        ),
        concat(*(regexp_extract("path", _PAGE_NAME, group) for group in (1, 2)))
        .try_cast(INT)
        .alias("page_no"),
        col("modified_at").alias("fetched_at"),
        "body",
    )


def decode_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate and parse pages, adding `items`, `has_more`, and an error `reason` for invalid pages."""
    items = col("document.items")
    parse_error = parse_error_reason(col("body"), col("document"))
    return (
        with_parsed_document(deduplicate_by_key(pages, "page_id"), PAGE_DOCUMENT)
        .withColumns(
            {
                "items": items,
                "has_more": col("document.hasMore").eqNullSafe("true"),
                "reason": coalesce(parse_error, when(items.isNull(), "ERROR_PAGE")),
            }
        )
        .drop("body", "document")
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Explode pages into journal lines, keeping one row per page with no lines. Split with `accepted` and `faults`."""
    items = decode_pages(pages).select(
        "page_id",
        "request_date",
        "reason",
        posexplode_outer("items").alias("position", "item"),
    )
    return items.withColumns(
        {
            "accounting_date": parse_iso_date(col("item.accountingDate")),
            "description": col("item.description"),
            "provider_npi": col("item.reference3"),
            "entered_debit": _amount_or_zero(col("item.enteredDebit")),
            "entered_credit": _amount_or_zero(col("item.enteredCredit")),
        }
    ).drop("item")


def _amount_or_zero(text: Column) -> Column:
    return coalesce(text.try_cast(LEDGER_AMOUNT), lit(0))


def accepted(parsed_df: DataFrame) -> DataFrame:
    """Select the journal lines from the output of `parse_pages`."""
    return parsed_df.where(col("position").isNotNull()).select(*GL_ENTRIES.names)


def faults(parsed_df: DataFrame) -> DataFrame:
    """Select the unparseable pages and error pages from the output of `parse_pages`."""
    return parsed_df.where(col("reason").isNotNull()).select(*QUARANTINED_PAGES.names)


def read_entries(pages: DataFrame) -> DataFrame:
    """Return one row per journal line, with exact decimal amounts."""
    return accepted(parse_pages(pages))
