"""Helpers to identify, sample and select documents, handling null or duplicate ids and arbitrary column names."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, xxhash64

from remitflow.operators.keyed import first_per_key


def column_named(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains a dot."""
    return col("`" + name.replace("`", "``") + "`")


def document_key(*content_cols: str) -> Column:
    """Build the `document` key from `doc_id` and a hash of `doc_id` and `content_cols`. Duplicate rows share a key."""
    return F.struct("doc_id", xxhash64("doc_id", *content_cols).alias("digest")).alias(
        "document"
    )


def wrap_rows(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Nest each row in a `row` struct to avoid name collisions, and select `columns` alongside it."""
    return df.select(F.struct("*").alias("row"), *columns)


def unwrap_rows(df: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Flatten the `row` struct and append `extra_cols`, which replace any fields of the same name."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    return df.select(*(columns | {name: col(name) for name in extra_cols}).values())


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` to `df` as a top-level column."""
    expanded_df = wrap_rows(df, struct.alias("fields")).select("row", "fields.*")
    return unwrap_rows(expanded_df, expanded_df.columns[1:])


def replicate_documents(
    docs_df: DataFrame, doc_key: Column, copy_counts_df: DataFrame
) -> DataFrame:
    """Deduplicate `docs_df`, then repeat each document as specified by `copy_counts_df` (`document`, `copies`).

    Duplicates are dropped map-side, and the texts are shuffled only once.
    """
    tiebreaker = F.struct(
        *(column_named(name) for name in docs_df.columns if name != "text")
    ).cast("string")
    deduplicated_df = first_per_key(
        wrap_rows(docs_df, doc_key, tiebreaker.alias("others")),
        ["document"],
        ["others"],
    )
    selected_df = deduplicated_df.join(
        copy_counts_df.where(col("copies") > 0), "document"
    )
    return unwrap_rows(selected_df.select("row", explode(sequence(lit(1), "copies"))))
