"""Tests for Kneser-Ney models against a reference implementation, and for language identification on held-out texts."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from remitflow.errors import RemitflowError
from remitflow.llm import queries
from remitflow.llm.kneser_ney import ALPHABET_SIZE, CharacterModel
from remitflow.llm.language import (
    LanguageTrainingConfig,
    identify_languages,
    train_language_identifier,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    SYLLABLES,
    add_conflicting_columns,
    doc,
    documents,
    get_executed_plan,
    prose,
    collect_sorted_tuples,
)


def points(ngrams):
    return np.array([list(map(ord, ngram)) for ngram in ngrams], np.uint32)


def reference_probability(ngram, counts):
    if not ngram:
        return 1 / ALPHABET_SIZE
    lower_order_prob = reference_probability(
        ngram[1:], Counter(observed[1:] for observed in counts)
    )
    context_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not context_counts:
        return lower_order_prob
    count_of_counts = Counter(counts.values())
    discount = min(
        max(
            count_of_counts[1] / max(count_of_counts[1] + 2 * count_of_counts[2], 1),
            0.1,
        ),
        0.9,
    )
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(context_counts) * lower_order_prob
    ) / sum(context_counts)


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        doc(doc_id, prose(doc_id, 80, lang), lang)
        for doc_id, lang in enumerate(40 * list(SYLLABLES))
    ]
    return train_language_identifier(
        add_conflicting_columns(
            documents(spark, rows + 200 * rows[:1] + EDGE_CASE_DOCS[:-1])
        )
    )


def test_model_matches_interpolated_kneser_ney():
    text = prose(1, 150, "or")
    counts = Counter(text[start : start + 3] for start in range(len(text) - 2))
    model = CharacterModel.from_counts(points(counts), np.array(list(counts.values())))
    ngrams = [*list(counts)[:20], "xor", "xxo", "orx", "xxx"]
    assert model.bits(points(ngrams)) == pytest.approx(
        [-math.log2(reference_probability(ngram, counts)) for ngram in ngrams]
    )

    all_continuations = np.tile(points(["sc?"]), (ALPHABET_SIZE, 1))
    all_continuations[:, -1] = np.arange(ALPHABET_SIZE)
    assert np.exp2(-model.bits(all_continuations)).sum() == pytest.approx(1)


def test_identifies_unseen_texts_and_rejects_unknown_languages(identifier):
    known_lang_texts = [
        prose(f"new {lang}", 30, lang).upper() + " 123 !!!" for lang in SYLLABLES
    ]
    unknown_lang_texts = [
        "a sentence in a language which no model has seen " * 3,
        "совсем другой язык " * 5,
    ]
    predictions = identifier.verdicts(
        pa.array(known_lang_texts + unknown_lang_texts), 0.5
    ).to_pylist()
    assert [prediction["lang_pred"] for prediction in predictions[:3]] == list(
        SYLLABLES
    )
    assert [prediction["rejected"] for prediction in predictions] == [
        False,
        False,
        False,
        True,
        True,
    ]
    assert all(
        prediction["lang_pred"] in SYLLABLES and 0 < prediction["score"] <= 1
        for prediction in predictions
    )
    assert [
        identifier.verdicts(pa.array([text]), 0.5)[0].as_py()
        for text in known_lang_texts + unknown_lang_texts
    ] == predictions


def test_handles_edge_cases_and_scores_full_text(spark, identifier):
    mixed_lang_doc = doc(1, prose(1, 3000, "ka") + " " + prose(2, 9000, "or"), "ka")
    predictions_df = identify_languages(
        add_conflicting_columns(
            documents(spark, [*EDGE_CASE_DOCS, mixed_lang_doc, doc(2, "12 ½ \u0301 ?")])
        ),
        identifier,
    )
    assert "Exchange" not in get_executed_plan(predictions_df)
    actual = collect_sorted_tuples(
        predictions_df, "doc_id", "lang_pred", "score", "rejected"
    )
    assert len(actual) == len(EDGE_CASE_DOCS) + 2
    assert [row for row in actual if row[1] == "und"] == [
        (doc_id, "und", 0, True) for doc_id in (2, 9001, 9002, 9003, None)
    ]
    assert [row[:2] for row in actual[:2]] == [(-9008, "ka"), (1, "or")]


def test_ties_break_alphabetically_and_empty_model_rejects_only_texts_without_letters(
    spark,
):
    docs_df = documents(
        spark,
        [
            doc(1, "same words", "zz"),
            doc(2, "same words", "aa"),
            doc(3, "12", "only digits"),
        ],
    )
    columns = ("doc_id", "lang_pred", "score")
    tied_predictions = collect_sorted_tuples(
        identify_languages(docs_df, train_language_identifier(docs_df)), *columns
    )
    assert tied_predictions == [
        (1, "aa", pytest.approx(0.5)),
        (2, "aa", pytest.approx(0.5)),
        (3, "und", 0),
    ]
    untrained_predictions_df = identify_languages(
        docs_df, train_language_identifier(docs_df.limit(0))
    )
    assert collect_sorted_tuples(untrained_predictions_df, *columns, "rejected") == [
        (1, "und", 0, False),
        (2, "und", 0, False),
        (3, "und", 0, True),
    ]
    with pytest.raises(RemitflowError, match="max_languages"):
        train_language_identifier(docs_df, LanguageTrainingConfig(max_languages=2))


def test_held_out_accuracy_and_calibration_on_sample_corpus(spark, sample_data):
    predictions_df = queries.languages(spark, sample_data).join(
        queries.table(spark, sample_data, "documents"), "doc_id"
    )
    held_out_pdf = predictions_df.where("held_out").drop("text").toPandas()
    accuracy = (held_out_pdf.lang_pred == held_out_pdf.lang).mean()
    assert len(held_out_pdf) > 200 and accuracy > 0.97
    assert (
        abs(held_out_pdf.score.mean() - accuracy) < 0.03
        and held_out_pdf.rejected.mean() < 0.02
    )
