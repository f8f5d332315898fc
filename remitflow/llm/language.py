"""Language identification by lowest character-model cross-entropy, with calibrated rejection."""

import unicodedata
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, pmod, when, xxhash64

from remitflow.errors import RemitflowError
from remitflow.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    from_lists,
    row_sums,
    to_binary,
    to_lists,
)
from remitflow.llm.batches import (
    Batches,
    chunks,
    map_batches,
    map_text_chunks,
    sanitize_utf8,
)
from remitflow.llm.documents import with_fields
from remitflow.llm.kneser_ney import CharacterModel
from remitflow.llm.text import Characters, hash_ngrams
from remitflow.session import materialize

UNDETERMINED = "und"

_PREDICTION_SCHEMA = (
    "struct<lang_pred: string, score: double, cross_entropy: double, rejected: boolean>"
)
# Larger chunks contain more duplicate n-grams, which reduces the number of lookups.
_CHUNK_BYTES = 1 << 20
_CALIBRATION_STRIDE = 5
_EXAMPLES_PER_TASK = 1000
_INVERSE_TEMPERATURE_GRID = np.geomspace(0.01, 10, 61)
# Text length at which the sampling variance of the cross-entropy equals the variance between texts.
_SHORT_TEXT_LENGTH = 100
# Bounds in bits per character, so a small or partly mislabelled sample cannot produce an extreme rejection threshold.
_EXCESS_ENTROPY_LIMITS = (0.5, 3.0)


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Training settings for a language identifier.

    Up to `sample_size` distinct full texts are sampled per language, with every fifth held out for calibration. Each
    model keeps its `max_grams` most frequent n-grams of `order` characters, which together with `max_languages` bounds
    the identifier's size. The excess entropy threshold targets a rate of `false_rejections` on the calibration set.
    """

    order: int = 4
    sample_size: int = 2000
    max_grams: int = 200_000
    max_languages: int = 256
    false_rejections: float = 0.001


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language character models and the calibration parameters that convert cross-entropies to predictions."""

    order: int
    languages: tuple[str, ...]
    models: tuple[CharacterModel, ...]
    sharpness: float = 1.0
    usual_entropies: np.ndarray | None = None
    max_misfit: float = np.inf

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's bits per character under each model, and its scored length (0 if it has no letters)."""
        ngrams, ngram_ids, offsets = _extract_distinct_ngrams(texts, self.order)
        lengths = np.diff(offsets)
        bits = np.zeros((len(texts), len(self.models)))
        for model_index, model in enumerate(self.models):
            bits[:, model_index] = row_sums(model.bits(ngrams).take(ngram_ids), offsets)
        return bits / np.maximum(lengths, 1)[:, None], lengths

    def verdicts(self, texts: pa.Array, min_score: float) -> pa.StructArray:
        """Return a prediction for each text, with the fields described in `identify_languages`."""
        entropies, lengths = self.cross_entropies(texts)
        if not self.models:
            return _build_predictions(
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                [None] * len(texts),
                lengths == 0,
            )
        best_indices = entropies.argmin(axis=1)
        min_entropies = entropies.min(axis=1)
        has_letters = lengths > 0
        scores = (
            np.exp(_log_posteriors(entropies, lengths, self.sharpness).max(axis=1))
            * has_letters
        )
        rejected = ~has_letters | (scores < min_score)
        if self.usual_entropies is not None:
            rejected |= (
                _excess_entropies(
                    min_entropies, self.usual_entropies[best_indices], lengths
                )
                > self.max_misfit
            )
        languages = np.where(
            has_letters, np.array(self.languages, object)[best_indices], UNDETERMINED
        )
        return _build_predictions(
            languages, scores, np.where(has_letters, min_entropies, None), rejected
        )


def _build_predictions(languages, scores, entropies, rejected) -> pa.StructArray:
    columns = [
        pa.array(languages, pa.string()),
        pa.array(scores),
        pa.array(entropies, pa.float64()),
        pa.array(rejected),
    ]
    return pa.StructArray.from_arrays(
        columns, ["lang_pred", "score", "cross_entropy", "rejected"]
    )


def identify_languages(
    docs: DataFrame, identifier: LanguageIdentifier, min_score: float = 0.5
) -> DataFrame:
    """Add `lang_pred`, `score`, `cross_entropy` and `rejected` to every row, based only on its full `text`.

    `lang_pred` is the language with the lowest per-character cross-entropy; ties go to the first in code point order.
    `score` is the calibrated probability that it is correct among the trained languages. A text is `rejected` if its
    score is below `min_score`, or if its cross-entropy is far above the baseline for the predicted language.
    Null texts and texts without letters are rejected as `und` with score 0. If no languages were trained, all other
    texts are also `und`, but are not rejected. Rows are scored independently, without a shuffle.
    """
    identifier_bc = docs.sparkSession.sparkContext.broadcast(identifier)
    prediction = map_text_chunks(
        docs,
        lambda texts: identifier_bc.value.verdicts(texts, min_score),
        _PREDICTION_SCHEMA,
        chunk_bytes=_CHUNK_BYTES,
    )
    return with_fields(docs, prediction)


def train_language_identifier(
    docs: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageIdentifier:
    """Train an identifier on deduplicated `text` and `lang` pairs, skipping nulls and texts without letters.

    A language with fewer than five texts has no calibration data, so its texts are never rejected for excess entropy.
    """
    sample = materialize(_sample_training_texts(docs, config))
    is_holdout = col("place") % _CALIBRATION_STRIDE == 0

    count_ngrams = partial(_count_ngrams, order=config.order)
    partial_counts = map_batches(
        sample.where(~is_holdout), count_ngrams, "lang string, gram binary, count long"
    )
    totals = partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    frequency_rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(desc("count"), "gram")
    )
    top_ngrams = (
        totals.withColumn("place", frequency_rank)
        .where(col("place") <= config.max_grams)
        .toArrow()
    )

    languages = tuple(sorted(top_ngrams["lang"].unique().to_pylist()))
    models = []
    for language in languages:
        language_ngrams = top_ngrams.filter(pc.field("lang") == language)
        code_points, _ = from_binary(
            language_ngrams["gram"].combine_chunks(), np.uint32
        )
        models.append(
            CharacterModel.from_counts(
                code_points.reshape(-1, config.order),
                language_ngrams["count"].to_numpy(),
            )
        )
    identifier = LanguageIdentifier(config.order, languages, tuple(models))
    return _calibrate(
        identifier, sample.where(is_holdout & col("lang").isin(*languages)), config
    )


def _sample_training_texts(
    docs: DataFrame, config: LanguageTrainingConfig
) -> DataFrame:
    """Sample distinct texts by hash for reproducibility, with `place` as the row number within each language.

    Each language is downsampled during the scan to about twice the sample size, so a dominant one is never fully shuffled.
    """
    labelled = docs.where(col("lang").isNotNull())
    language_counts = labelled.groupBy("lang").count().take(config.max_languages + 1)
    if len(language_counts) > config.max_languages:
        raise RemitflowError(
            f"lang has more than {config.max_languages} values; raise max_languages"
        )
    sample_rates = (
        when(col("lang") == language, 2 * config.sample_size / count)
        for language, count in language_counts
    )
    hash_fraction = pmod(xxhash64("doc_id", "text"), lit(2**52)) / 2**52
    downsampled = labelled.where(
        (hash_fraction < coalesce(*sample_rates, lit(0.0)))
        & col("text").rlike(r"\p{L}")
    )
    texts = downsampled.select("lang", sanitize_utf8("text").alias("text")).distinct()
    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy(xxhash64("text"))
    )
    n_partitions = (
        1
        + sum(min(count, config.sample_size) for _, count in language_counts)
        // _EXAMPLES_PER_TASK
    )
    return (
        texts.withColumn("place", row_number)
        .where(col("place") <= config.sample_size)
        .repartition(n_partitions)
    )


def _normalize_character(character: str) -> str:
    return character.lower()[0] if unicodedata.category(character)[0] in "LM" else " "


def _extract_distinct_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-grams, the index of the n-gram ending at each scored character, and the text offsets.

    Letters are lowercased, runs of other characters collapse to one space, and each text is padded with spaces.
    Texts without letters produce no n-grams.
    """
    pad_length = order - 1
    padded = [
        (
            f"{' ' * pad_length}{text} "
            if any(map(str.isalpha, text))
            else " " * pad_length
        )
        for text in texts.to_pylist()
    ]
    normalized = Characters.of(padded).translated(_normalize_character)
    is_left_pad = np.zeros(len(normalized.points), bool)
    is_left_pad[normalized.bounds[:-1, None] + np.arange(pad_length)] = True
    is_letter = normalized.points != ord(" ")
    is_scored = is_letter | np.roll(is_letter, 1)

    keep_mask = is_scored | is_left_pad
    code_points = normalized.points[keep_mask]
    ends = np.flatnonzero(is_scored[keep_mask])
    ngram_ids, distinct_hashes = pd.factorize(
        hash_ngrams(code_points, np.array([0, len(code_points)]), order)[ends]
    )
    distinct_ends = np.empty(len(distinct_hashes), np.int64)
    distinct_ends[ngram_ids] = ends
    return (
        code_points[distinct_ends[:, None] + np.arange(-pad_length, 1)],
        ngram_ids,
        lengths_to_offsets(row_sums(is_scored, normalized.bounds)),
    )


def _count_ngrams(batches: Batches, order: int) -> Batches:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in chunks(texts, _CHUNK_BYTES):
                ngrams, ngram_ids, _ = _extract_distinct_ngrams(texts[chunk], order)
                packed = to_binary(
                    ngrams.ravel(), order * np.arange(len(ngrams) + 1)
                ).cast(pa.binary())
                counts = np.bincount(ngram_ids)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(ngrams)),
                        "gram": packed,
                        "count": counts,
                    }
                )


def _calibrate(
    identifier: LanguageIdentifier, holdout: DataFrame, config: LanguageTrainingConfig
) -> LanguageIdentifier:
    """Fit the inverse temperature and the excess entropy threshold on labelled holdout texts."""
    identifier_bc = holdout.sparkSession.sparkContext.broadcast(identifier)
    n_languages = len(identifier.languages)

    def score_texts(texts: pa.Array) -> pa.Array:
        metrics = np.column_stack(identifier_bc.value.cross_entropies(texts))
        return to_lists(metrics.ravel(), (n_languages + 1) * np.arange(len(texts) + 1))

    table = holdout.select(
        "lang", map_text_chunks(holdout, score_texts, "array<double>").alias("figures")
    ).toArrow()
    if not table.num_rows:
        return identifier
    metrics = from_lists(table["figures"].combine_chunks())[0].reshape(
        -1, n_languages + 1
    )
    entropies = metrics[:, :-1]
    lengths = metrics[:, -1]
    labels = np.array(
        [identifier.languages.index(language) for language in table["lang"].to_pylist()]
    )
    label_mask = np.eye(n_languages, dtype=bool)[labels]

    # Smooth the labels, as in Platt scaling, so a perfectly classified sample does not produce overconfident scores.
    smoothed_labels = (label_mask * len(labels) + 1 / n_languages) / (len(labels) + 1)
    squared_errors = [
        np.sum(
            (np.exp(_log_posteriors(entropies, lengths, candidate)) - smoothed_labels)
            ** 2
        )
        for candidate in _INVERSE_TEMPERATURE_GRID
    ]

    baselines = (
        pd.Series(entropies[label_mask])
        .groupby(labels)
        .median()
        .reindex(range(n_languages), fill_value=np.inf)
        .to_numpy()
    )
    excess_entropies = _excess_entropies(
        entropies.min(axis=1), baselines[entropies.argmin(axis=1)], lengths
    )
    threshold = np.clip(
        np.quantile(excess_entropies, 1 - config.false_rejections, method="higher"),
        *_EXCESS_ENTROPY_LIMITS,
    )
    return replace(
        identifier,
        sharpness=_INVERSE_TEMPERATURE_GRID[np.argmin(squared_errors)],
        usual_entropies=baselines,
        max_misfit=threshold,
    )


def _log_posteriors(
    entropies: np.ndarray, lengths: np.ndarray, inverse_temperature: float
) -> np.ndarray:
    """Return log posteriors per language. Logits scale with sqrt(length) because characters are strongly correlated."""
    logits = -inverse_temperature * np.sqrt(lengths)[:, None] * entropies
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)


def _excess_entropies(
    entropies: np.ndarray, baselines: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return bits per character above the baseline, scaled down for short texts because their estimates are noisier."""
    return np.maximum(entropies - baselines, 0) * np.sqrt(
        lengths / (lengths + _SHORT_TEXT_LENGTH)
    )
