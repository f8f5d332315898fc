"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `docs` is the output of the previous stage and `sf_dir` is the input
table directory. Every stage except the last preserves its input columns. See the operators in `remitflow.llm` for how
nulls, duplicate rows, extra columns and empty tables are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from remitflow.llm import language, lines, mixing, packing, simhash
from remitflow.llm.batches import repartition_if_small
from remitflow.llm.documents import wrap_rows, unwrap_rows
from remitflow.llm.queries import STANDARD_MIX, held_out, table, with_checksums
from remitflow.llm.tokens import tokenizer_path
from remitflow.session import stored


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by language identification, including all documents that contain no letters."""
    identifier = language.train_language_identifier(docs.where(~held_out()))
    return unwrap_rows(
        language.identify_languages(wrap_rows(docs, "text"), identifier).where(
            "NOT rejected"
        )
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents and recompute `n_chars`. No rows are dropped."""
    cleaned = lines.drop_repeated_lines(wrap_rows(docs, "doc_id", "text"))
    updated_columns = [name for name in ("text", "n_chars") if name in docs.columns]
    return unwrap_rows(
        cleaned.withColumn("n_chars", length("text").cast("long")), updated_columns
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents linked by a SimHash Hamming distance of at most 3 and keep the smallest id per cluster."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the standard source mix. Each document appears 0, 1 or 2 times, in full and with its original id."""
    return mixing.build_mixed_documents(docs, STANDARD_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks and return each chunk's token ids and position in a 2,048-token sequence."""
    packed = packing.place_pieces(
        with_checksums(packing.cut_pieces(docs, tokenizer_path()))
    )
    return packed.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table. Each stage's output is written to the shared directory and read back."""
    docs = repartition_if_small(table(spark, sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
