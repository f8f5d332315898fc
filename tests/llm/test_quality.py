"""Tests for quality metrics against a reference implementation, and for the classifier on held-out rows.

The low-quality documents are synthetic test data.
"""

from collections import Counter
from random import Random

import numpy as np
import pytest

from remitflow.llm import queries
from remitflow.llm.quality import (
    QualityModel,
    score_quality,
    train_quality_model,
    platt_scaling,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    WORD,
    add_conflicting_columns,
    doc,
    documents,
    ordered,
    get_executed_plan,
    prose,
    collect_sorted_tuples,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(text):
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def make_numbered_words(count):
    return " ".join(f"w{i}" for i in range(count))


def test_metrics_match_reference_implementation(spark):
    parts = ["a", "A", "b#", "é<|>", " ", " ", "\n", "\n", "\r", "\xa0"]
    texts = ["".join(Random(seed).choices(parts, k=seed)) for seed in range(300)]
    texts += [
        make_numbered_words(49),
        make_numbered_words(50),
        make_numbered_words(25) + " x" * 25,
        make_numbered_words(24) + " x" * 26,
        "a b",
        "c a b",
        "c",
    ]
    rows = [doc(doc_id, text) for doc_id, text in enumerate(texts)] + EDGE_CASE_DOCS
    scored_df = score_quality(add_conflicting_columns(documents(spark, rows)), None)
    assert "Exchange" not in get_executed_plan(scored_df)
    expected = [
        (row[0], *metrics, not metrics[-1], None)
        for row in rows
        if (metrics := reference_metrics(row[1] or ""))
    ]
    assert collect_sorted_tuples(
        scored_df, "doc_id", *METRIC_COLUMNS, "kept", "probability"
    ) == ordered(expected)


@pytest.mark.parametrize(
    ("log_odds", "verdict"),
    [(-0.01, (False, "low")), (0, (True, "medium")), (3, (True, "high"))],
)
def test_probability_thresholds_never_override_heuristic_filters(
    spark, log_odds, verdict
):
    docs_df = documents(
        spark,
        [
            doc(1, make_numbered_words(50)),
            doc(2, make_numbered_words(49)),
            doc(3, None),
        ],
    )
    scored_df = score_quality(docs_df, QualityModel(np.zeros(16), log_odds))
    assert collect_sorted_tuples(scored_df, "doc_id", "kept", "grade") == [
        (1, *verdict),
        (2, False, "low"),
        (3, False, "low"),
    ]


def test_training_returns_none_without_valid_labels_for_both_classes(spark):
    docs_df = documents(
        spark, [doc(doc_id, prose(doc_id)) for doc_id in range(4)] + EDGE_CASE_DOCS
    )
    labels = [
        (0, 1),
        (0, 1),
        (1, 0),
        (1, 1),
        (2, None),
        (None, 0),
        (77, 0),
        (9004, 0),
        (9007, 1),
        (-9008, 1),
    ]
    assert (
        train_quality_model(
            add_conflicting_columns(docs_df),
            add_conflicting_columns(
                spark.createDataFrame(labels, "doc_id long, quality int")
            ),
        )
        is None
    )


def test_platt_scaling_recovers_true_parameters_and_handles_perfect_separation():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 10, 20_000)
    labels = rng.random(len(margins)) < 1 / (1 + np.exp(-(0.2 * margins + 1)))
    assert platt_scaling(margins, labels.astype(float)) == pytest.approx(
        (0.2, 1), rel=0.06
    )
    assert platt_scaling(
        np.array([-500.0, 500.0]), np.array([0.0, 1.0])
    ) == pytest.approx((np.log(2) / 500, 0))


def test_held_out_accuracy_and_calibration_on_sample_corpus(spark, sample_data):
    docs_df, labels_df = (
        queries.table(spark, sample_data, name) for name in ("documents", "labels")
    )
    model = train_quality_model(docs_df, labels_df.where(~queries.held_out()))
    held_out_df = score_quality(
        docs_df.join(labels_df.where(queries.held_out()), "doc_id"), model
    ).where("NOT base_failed")
    predictions, probabilities, labels = np.array(
        held_out_df.select("kept", "probability", "quality").collect()
    ).T
    assert 0 < labels.mean() < 0.96 and (predictions == labels).mean() > 0.98
    assert np.mean((probabilities - labels) ** 2) < 0.02
