"""Queries that run each corpus operator with its standard settings on full tables in a Parquet directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    inline_outer,
    lit,
    lower,
    lpad,
    sha2,
)

from remitflow.llm import (
    language,
    licenses,
    lines,
    mixing,
    neighbours,
    packing,
    pages,
    quality,
    simhash,
    token_rollups,
)
from remitflow.llm.batches import repartition_if_small
from remitflow.llm.tokens import tokenizer_path
from remitflow.session import new_temp_path

STANDARD_MIX = mixing.MixConfig(weights=(5, 2, 1), budget=1.5, max_epochs=2)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return whether a document is in the 25% holdout excluded from language model training. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add an `ids_crc32` checksum column before `ids` so that the token ids can be verified."""
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_graph(embeddings),
        embeddings.where(col("vec_id") % 20 == 0),
        k=20,
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        repartition_if_small(table(spark, data_dir, "documents"))
    )
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents, and return line counts and a digest of each cleaned text."""
    cleaned = lines.drop_repeated_lines(
        table(spark, data_dir, "documents").select("doc_id", "text")
    )
    digest = sha2(coalesce("text", lit("")), 256)
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site templates and other boilerplate."""
    return pages.extract_main_text(
        repartition_if_small(table(spark, data_dir, "pages"))
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license matches with their coverage and span, or nulls if it has no match."""
    scanned = licenses.scan_licenses(
        repartition_if_small(table(spark, data_dir, "documents"))
    )
    return scanned.select("doc_id", inline_outer("matches"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token training sequences, and return each piece's position and token id checksum."""
    pieces = packing.cut_pieces(
        repartition_if_small(table(spark, data_dir, "documents")), tokenizer_path()
    )
    return packing.place_pieces(with_checksums(pieces).drop("ids"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, using models fitted on the 75% training split."""
    docs = table(spark, data_dir, "documents")
    predictions = language.identify_languages(
        repartition_if_small(docs),
        language.train_language_identifier(docs.where(~held_out())),
    )
    return predictions.select(
        "doc_id",
        held_out().alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the rules and the classifier."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.train_quality_model(docs, table(spark, data_dir, "labels"))
    return quality.score_quality(repartition_if_small(docs), model).drop("text")


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents, tokens and bytes by source, language and tokenizer version, as a new rollup's first batch."""
    rollup = token_rollups.TokenRollup(spark, new_temp_path(spark, "token-totals"))
    counts = token_rollups.count_tokens(
        repartition_if_small(table(spark, data_dir, "documents")), tokenizer_path()
    )
    rollup.commit(token_rollups.build_insert_deltas(counts), "first-load")
    return rollup.totals()


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document, cycling source weights 5, 2 and 1 with a budget of 150% of the corpus."""
    mix = mixing.mix_sources(table(spark, data_dir, "documents"), STANDARD_MIX)
    return mix.by_document().select(
        "document.doc_id", "size", "source_size", "target", "taken", "source"
    )
