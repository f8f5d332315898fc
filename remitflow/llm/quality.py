"""Document quality scoring: heuristic rules followed by a calibrated classifier on hashed n-grams."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, pmod, xxhash64
from xxhash import xxh3_64_intdigest

from remitflow.llm.arrays import row_indices, row_sums
from remitflow.llm.batches import chunks, map_text_chunks, sanitize_utf8
from remitflow.llm.documents import with_fields
from remitflow.llm.text import SPACES, Characters, Words, hash_ngrams
from remitflow.session import materialize

SYMBOLS = "#*$%&|<>"
CHARACTER_ORDERS = (1, 2, 3)
WORD_ORDERS = (1, 2)

_PREDICTION_SCHEMA = (
    "struct<n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long, "
    "base_failed: boolean, kept: boolean, probability: double, grade: string>"
)
_CALIBRATION_STRIDE = 4
_EXAMPLES_PER_TASK = 1000


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for quality filtering and grading.

    A text is rejected if it has fewer than `min_words` words, or if over `max_repeat_percent` of its words are in
    repeated trigrams. Other texts are kept at probability >= `keep_from` and graded high at >= `high_from`.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    keep_from: float = 0.5
    high_from: float = 0.9


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Hyperparameters for fitting 2**`hash_bits` weights on at most `sample_size` labelled, untruncated texts."""

    sample_size: int = 8000
    hash_bits: int = 18
    epochs: int = 20
    learning_rate: float = 20.0


@dataclass(frozen=True)
class QualityModel:
    """Linear model for the log-odds of good quality: `intercept` plus the mean weight of each n-gram feature group."""

    weights: np.ndarray
    intercept: float

    def log_odds(self, characters: Characters, words: Words) -> np.ndarray:
        features = _hash_ngram_features(
            characters, words, len(self.weights).bit_length() - 1
        )
        means = (
            row_sums(self.weights.take(indices), offsets) / np.diff(offsets).clip(1)
            for indices, offsets in features
        )
        return self.intercept + sum(means)


def score_quality(
    docs: DataFrame, model: QualityModel | None, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics and predictions computed from each row's full `text`.

    n_words, word_chars: number of whitespace-delimited words, and their total length in code points.
    n_symbols: number of characters in `SYMBOLS`.
    n_dup_lines: number of non-blank lines that duplicate an earlier line.
    n_repeat_words: number of words in a repeated trigram, including its first occurrence.
    base_failed, kept: whether the text fails the heuristic rules, and whether it passes both rules and classifier.
    probability, grade: classifier probability, and `low`, `medium` or `high`. Probability thresholds are inclusive.

    Null text has no words and therefore fails. Without a model, the probability is null and only the rules apply.
    Rows are scored independently, without a shuffle.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_fields(
        docs,
        map_text_chunks(
            docs,
            lambda texts: _predict_quality(texts, broadcast_model.value, rules),
            _PREDICTION_SCHEMA,
        ),
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    rules: QualityRules = QualityRules(),
    config: QualityTrainingConfig = QualityTrainingConfig(),
) -> QualityModel | None:
    """Fit a logistic regression to `labels` (`doc_id`, `quality` 0 or 1) and calibrate it on a 25% holdout set.

    Trains only on texts that pass the heuristic rules, since the rest are rejected regardless. Null labels and ids
    with conflicting labels are ignored, each id contributes one text, and duplicate texts count once.
    Returns None unless both classes remain. The sample is hash-partitioned into shards of about 1,000 texts,
    and the per-shard weights are averaged (Zinkevich et al., "Parallelized stochastic gradient descent", 2010).
    """
    scored = score_quality(
        _sample_training_texts(docs, labels, config.sample_size), None, rules
    )
    sample = materialize(
        scored.where("kept").select("label", "text", xxhash64("text").alias("draw"))
    )
    is_holdout = col("draw") % _CALIBRATION_STRIDE == 0
    counts = sample.groupBy("label", is_holdout).count().collect()
    if len({row.label for row in counts}) < 2:
        return None
    num_shards = math.ceil(sum(row["count"] for row in counts) / _EXAMPLES_PER_TASK)
    both_splits_have_both_classes = len(counts) == 4
    if not both_splits_have_both_classes:
        return _fit_model(sample, num_shards, config)

    model = _fit_model(sample.where(~is_holdout), num_shards, config)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    margin = map_text_chunks(
        sample,
        lambda texts: pa.array(broadcast_model.value.log_odds(*_tokenize(texts))),
        "double",
    )
    slope, intercept = platt_scaling(
        *np.array(sorted(sample.where(is_holdout).select(margin, "label").collect())).T
    )
    return QualityModel(slope * model.weights, intercept)


def platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map `margins` to the log-odds of `labels`, using Newton's method.

    Platt, "Probabilistic outputs for support vector machines", 1999. Label smoothing keeps the coefficients finite.
    """
    num_positive = labels.sum()
    num_negative = (1 - labels).sum()
    smoothed_labels = np.where(
        labels == 1, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(50):
        predicted = _logistic(inputs @ coefficients)
        hessian = (inputs.T * predicted * (1 - predicted)) @ inputs
        coefficients += (
            0.5 * np.linalg.lstsq(hessian, inputs.T @ (smoothed_labels - predicted))[0]
        )
    return float(coefficients[0]), float(coefficients[1])


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    """Sample labelled texts by id hash. Only ids are sorted, and only the sampled ids are broadcast."""
    valid_labels = labels.select(
        "doc_id", col("quality").cast("double").alias("label")
    ).where("label IN (0, 1)")
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .where("label IN (0, 1)")
    )
    matched_labels = consistent_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id")).limit(sample_size)
    texts = docs.select("doc_id", sanitize_utf8("text").alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    deduplicated = (
        texts.groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .select("label", "text")
        .distinct()
    )
    return deduplicated.repartition(math.ceil(sample_size / _EXAMPLES_PER_TASK))


def _fit_model(
    sample: DataFrame, num_shards: int, config: QualityTrainingConfig
) -> QualityModel:
    def run_sgd(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("draw", "ascending"), ("label", "ascending")])
        vectors = list(
            _frequency_vectors(shard["text"].combine_chunks(), config.hash_bits)
        )
        weights = np.zeros(1 << config.hash_bits)
        for learning_rate in np.linspace(
            config.learning_rate, 0, config.epochs, endpoint=False
        ):
            for (indices, frequencies), label in zip(
                vectors, shard["label"].to_numpy()
            ):
                weights[indices] += (
                    learning_rate
                    * (label - _logistic(weights[indices] @ frequencies))
                    * frequencies
                )
        return pa.table({"weights": [weights.tobytes()]})

    shard_weights = sample.groupBy(pmod(F.hash("draw"), lit(num_shards))).applyInArrow(
        run_sgd, "weights binary"
    )
    return QualityModel(
        np.mean(
            [np.frombuffer(row.weights) for row in sorted(shard_weights.collect())],
            axis=0,
        ),
        0.0,
    )


def _tokenize(texts: pa.Array) -> tuple[Characters, Words]:
    characters = Characters.of(texts.to_pylist())
    return characters, characters.words(
        characters.each(lambda character: character not in SPACES)
    )


def _compute_text_metrics(
    texts: pa.Array, characters: Characters, words: Words, rules: QualityRules
) -> dict[str, np.ndarray]:
    lines_per_text = (
        [line for line in text.split(b"\n") if line.strip()]
        for text in texts.cast(pa.binary()).to_pylist()
    )
    word_counts = np.diff(words.bounds)
    repeat_counts = row_sums(_in_repeated_window(words), words.bounds)
    return {
        "n_words": word_counts,
        "word_chars": row_sums(words.ends - words.starts, words.bounds),
        "n_symbols": row_sums(characters.each(SYMBOLS.__contains__), characters.bounds),
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in lines_per_text], np.int64
        ),
        "n_repeat_words": repeat_counts,
        "base_failed": (word_counts < rules.min_words)
        | (100 * repeat_counts > rules.max_repeat_percent * word_counts),
    }


def _in_repeated_window(words: Words) -> np.ndarray:
    """Return a mask of the words in trigrams that repeat within a text. Trigram ids are collision-free."""
    text_indices = row_indices(words.bounds)
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    trigram_ids = text_indices[starts]
    for offset in range(3):
        trigram_ids, _ = pd.factorize(
            trigram_ids * len(words.vocabulary) + words.ids[starts + offset]
        )
    is_repeated = np.zeros(len(text_indices), bool)
    is_repeated[
        starts[np.bincount(trigram_ids)[trigram_ids] > 1, None] + np.arange(3)
    ] = True
    return is_repeated


def _hash_ngram_features(
    characters: Characters, words: Words, hash_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hashed feature indices and per-text offsets for each character and word n-gram order."""
    vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64).take(
        words.ids
    )
    ngram_specs = [
        (characters.points, characters.bounds, CHARACTER_ORDERS),
        (word_hashes, words.bounds, WORD_ORDERS),
    ]
    for unigrams, offsets, orders in ngram_specs:
        for order in orders:
            yield (
                hash_ngrams(unigrams, offsets, order) >> np.uint64(64 - hash_bits)
            ).view(np.int64), offsets


def _predict_quality(
    texts: pa.Array, model: QualityModel | None, rules: QualityRules
) -> pa.StructArray:
    characters, words = _tokenize(texts)
    columns = _compute_text_metrics(texts, characters, words, rules)
    probability = (
        _logistic(model.log_odds(characters, words))
        if model
        else np.full(len(texts), np.nan)
    )
    columns["kept"] = ~columns["base_failed"] & ~(probability < rules.keep_from)
    columns["probability"] = pa.array(probability, from_pandas=True)
    columns["grade"] = np.select(
        [~columns["kept"], probability >= rules.high_from], ["low", "high"], "medium"
    )
    return pa.record_batch(columns).to_struct_array()


def _frequency_vectors(
    texts: pa.Array, hash_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a sparse vector per text: hashed n-gram feature indices and their relative frequencies."""
    for chunk in chunks(texts):
        flat_indices, increments = [], []
        for indices, offsets in _hash_ngram_features(
            *_tokenize(texts[chunk]), hash_bits
        ):
            text_indices = row_indices(offsets)
            flat_indices.append((text_indices << hash_bits) + indices)
            increments.append(1 / np.diff(offsets)[text_indices])
        codes, flat_indices = pd.factorize(np.concatenate(flat_indices), sort=True)
        indices = (flat_indices % (1 << hash_bits)).astype(np.int32)
        frequencies = np.bincount(codes, np.concatenate(increments))
        split_points = np.searchsorted(
            flat_indices >> hash_bits, np.arange(1, chunk.stop - chunk.start)
        )
        yield from zip(
            np.split(indices, split_points), np.split(frequencies, split_points)
        )
