"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas."""

import re
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length
from pyspark.sql.types import LongType, StringType, StructField, StructType

from remitflow.errors import RemitflowError
from remitflow.filesystem import Folder, StagingFolder
from remitflow.llm import tokens
from remitflow.llm.batches import map_text_chunks
from remitflow.operators.keyed import union_by_name
from remitflow.sources.tables import empty_dataframe

KEYS = ("source", "lang", "tokenizer")
MEASURES = ("documents", "tokens", "bytes")
TOTALS_SCHEMA = StructType(
    [StructField(key, StringType()) for key in KEYS]
    + [StructField(measure, LongType()) for measure in MEASURES]
)

_VERSION_PATTERN = re.compile(r"\d{12}-(.+)")


class InvalidTotalsError(RemitflowError):
    """Raised when a batch subtracts documents or tokens that were never added."""


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return per-row counts: `doc_id`, `source`, `lang`, `tokenizer` (version), `documents` (1), `tokens`, `bytes`.

    `tokenizer_path` points to a vocabulary file. Null text counts as a document with zero tokens, and duplicate
    rows are counted separately. Persist the result: later deletes and updates need it to subtract the old counts.
    """
    encode = tokens.broadcast_encoder(docs.sparkSession, tokenizer_path)
    token_count = map_text_chunks(
        docs,
        lambda texts: pa.array(np.diff(encode(texts)[1])),
        "long",
        chunk_bytes=tokens.CHUNK_BYTES,
    )
    return docs.select(
        "doc_id",
        "source",
        "lang",
        lit(tokens.tokenizer_version(tokenizer_path)).alias("tokenizer"),
        lit(1).cast("long").alias("documents"),
        token_count.alias("tokens"),
        coalesce(octet_length("text"), lit(0)).cast("long").alias("bytes"),
    )


def build_insert_deltas(counts: DataFrame) -> DataFrame:
    """Return deltas that add `counts` to the totals. Null measures are treated as 0."""
    return _apply_sign(counts, 1)


def build_delete_deltas(counts: DataFrame) -> DataFrame:
    """Return deltas that subtract `counts` from the totals."""
    return _apply_sign(counts, -1)


def build_update_deltas(old_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Return deltas that replace old counts with new, even if a document's source, language or tokenizer changes."""
    return union_by_name(
        build_delete_deltas(old_counts), build_insert_deltas(new_counts)
    )


def _apply_sign(counts: DataFrame, sign: int) -> DataFrame:
    return counts.select(
        *KEYS, *((sign * coalesce(name, lit(0))).alias(name) for name in MEASURES)
    )


class TokenRollup:
    """Totals stored in a directory, with one version per committed batch. Supports a single writer at a time.

    Each version is written to a staging path and then renamed. The rename both publishes the totals and records
    the batch id, so a batch is applied exactly once regardless of where a job is interrupted and rerun.
    A commit reads only its deltas and the latest totals. A null source or language forms its own group.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def batches(self) -> list[str]:
        """Return the committed batch ids, oldest first."""
        return list(self._versions())

    def totals(self, as_of: str | int | None = None) -> DataFrame:
        """Return the totals after batch `as_of` (the latest by default). Groups with no documents are omitted."""
        versions = self._versions()
        spark = self._folder.spark
        if as_of is None and not versions:
            return empty_dataframe(spark, TOTALS_SCHEMA)
        version_dir = max(versions.values()) if as_of is None else versions[str(as_of)]
        return spark.read.schema(TOTALS_SCHEMA).parquet(
            f"{self._folder.path}/{version_dir}"
        )

    def commit(self, deltas: DataFrame, batch_id: str | int) -> bool:
        """Apply signed `deltas` to the totals and return True, or return False if `batch_id` is already committed.

        Can be used as a streaming `foreachBatch` callback. Deltas that would produce a negative total, or tokens
        without a document, raise `InvalidTotalsError` and leave the totals unchanged.
        """
        if str(batch_id) == "":
            raise ValueError("a batch needs an id")
        versions = self._versions()
        spark = self._folder.spark
        if str(batch_id) in versions:
            return False
        sum_exprs = (F.sum(name).cast("long").alias(name) for name in MEASURES)
        new_totals = union_by_name(deltas, self.totals()).groupBy(*KEYS).agg(*sum_exprs)

        staging = StagingFolder(spark, f"{self._folder.path}/_staged")
        try:
            new_totals.where(
                "documents != 0 OR tokens != 0 OR bytes != 0"
            ).write.parquet(staging.path)
            staged = spark.read.schema(TOTALS_SCHEMA).parquet(staging.path)
            if invalid_row := staged.where(
                "documents <= 0 OR tokens < 0 OR bytes < 0"
            ).first():
                raise InvalidTotalsError(
                    f"batch {batch_id} would leave {invalid_row.asDict()}"
                )
            staging.publish(
                self._folder, f"{len(versions):012d}-{quote(str(batch_id), safe='')}"
            )
        finally:
            staging.discard()
        return True

    def _versions(self) -> dict[str, str]:
        matches = filter(None, map(_VERSION_PATTERN.fullmatch, self._folder.names()))
        return {unquote(match[1]): match[0] for match in matches}
