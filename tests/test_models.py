"""Tests for model behavior on held-out payments and claims."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, when

from remitflow.models import anomalies, claim_volume, rejection_risk, settlement_lag
from remitflow.models.provider_segments import FEATURES, build_billing_profiles, segment
from remitflow.plans import learning
from remitflow.sources.tables import Inputs
from tests.crosscheck import connect
from tests.rows import account, make_inputs, payment, table, values, version

MARCH = date(2024, 3, 1)


@pytest.fixture
def sample(spark, sample_data):
    return Inputs.from_folder(spark, sample_data)


def mask_future_outcomes(payments):
    is_training_row = col("payment_batch_date") < MARCH
    defaults = {
        "payment_status": "SUBMITTED",
        "settlement_date": None,
        "rejection_reason": None,
    }
    masked_columns = {
        name: when(is_training_row, col(name)).otherwise(value)
        for name, value in defaults.items()
    }
    return payments.withColumns(masked_columns).repartition(3)


def test_rejection_scores_rank_holdout_payments_without_label_leakage(
    spark, store, sample, sample_data
):
    scores = learning.score_rejection_risk(
        store, sample.payments, sample.provider_accounts, MARCH
    )
    outcomes = connect(sample_data, scores=scores).sql(
        """SELECT rejection_probability, payment_status = 'REJECTED' FROM scores JOIN payments USING (claim_id)
           WHERE payment_status IN ('SETTLED', 'REJECTED')"""
    )
    probabilities, is_rejected = map(np.array, zip(*outcomes.fetchall()))
    auc = (
        np.sign(
            probabilities[is_rejected, None] - probabilities[None, ~is_rejected]
        ).mean()
        + 1
    ) / 2
    metrics = spark.read.parquet(store.path("quality/rejection_risk")).first()
    assert auc >= 0.75 and metrics.area_under_roc == pytest.approx(auc)
    assert metrics.mean_squared_error == pytest.approx(
        np.mean((probabilities - is_rejected) ** 2)
    )
    assert metrics.mean_squared_error < metrics.baseline_squared_error

    expected = values(scores, "claim_id", "rejection_probability")
    masked_payments = mask_future_outcomes(sample.payments)
    masked_scores = learning.score_rejection_risk(
        store, masked_payments, sample.provider_accounts, MARCH
    )
    assert values(masked_scores, "claim_id", "rejection_probability") == expected


def test_lag_predictions_beat_mean_baseline_without_label_leakage(
    spark, store, sample, sample_data
):
    predictions = learning.predict_settlement_lags(
        store, sample.payments, sample.provider_accounts, MARCH
    )
    settled = connect(sample_data, predictions=predictions).sql(
        """SELECT predicted_days, payment_batch_date + 1, settlement_date + 1 FROM predictions NATURAL JOIN payments
           WHERE payment_status = 'SETTLED' AND settlement_date >= payment_batch_date"""
    )
    predicted_days, starts, ends = zip(*settled.fetchall())
    metrics = spark.read.parquet(store.path("quality/settlement_lag")).first()
    assert metrics.mean_absolute_error == pytest.approx(
        np.abs(predicted_days - np.busday_count(starts, ends)).mean()
    )
    assert metrics.mean_absolute_error <= 0.75 * metrics.baseline_absolute_error

    expected = values(predictions, "claim_id", "predicted_days")
    masked_payments = mask_future_outcomes(sample.payments)
    masked_predictions = learning.predict_settlement_lags(
        store, masked_payments, sample.provider_accounts, MARCH
    )
    assert values(masked_predictions, "claim_id", "predicted_days") == expected


def test_unseen_providers_with_duplicate_or_missing_accounts_get_one_prediction_each(
    spark,
):
    history = [
        payment(f"C{n}", status="SETTLED", settled="2024-01-22") for n in range(4)
    ]
    history += [
        payment(f"D{n}", status="SETTLED", settled="2024-01-16", provider="P0")
        for n in range(5)
    ]
    accounts = table(
        spark,
        "provider_accounts",
        [account(), account("same bank"), account("same bank"), account(None)],
    )
    test_df = table(
        spark,
        "payments",
        [
            payment("N1", provider="same bank"),
            payment("N2", "-5", provider="no account"),
        ],
    )
    train_df = table(spark, "payments", history)

    lags = settlement_lag.predict(
        settlement_lag.train(train_df, accounts), test_df, accounts
    )
    assert values(lags, "claim_id", "predicted_days") == [("N1", 5.0), ("N2", 1.0)]
    model = rejection_risk.train(train_df, accounts)
    risks = values(
        rejection_risk.score(model, test_df, accounts), "rejection_probability"
    )
    assert len(risks) == 2 and all(0 < risk < 0.5 for risk in risks)


def test_extrapolates_linear_trend_and_weekly_seasonality_exactly():
    series = np.outer(np.arange(10, 16), [5, 4, 4, 3, 3, 1, 0]).ravel().astype(float)
    assert claim_volume.extrapolate(series[:28], 14) == pytest.approx(series[28:])
    assert claim_volume.extrapolate(np.repeat([9.0, 1.0], 7), 7).min() == 0


def test_forecast_beats_mean_baseline_and_ignores_future_and_duplicate_rows(
    spark, store, sample
):
    forecast_start = date(2024, 3, 25)
    forecasts = learning.forecast_claim_volume(
        store, sample.adjudications, forecast_start
    )
    baseline, model = (
        spark.read.parquet(store.path("quality/claim_volume"))
        .orderBy("method")
        .collect()
    )
    assert model.squared_error < baseline.squared_error
    assert model.daily_total_error <= 0.6 * baseline.daily_total_error

    history = sample.adjudications.where(
        col("adjudicated_at").cast("date") < forecast_start
    )
    recomputed = claim_volume.forecast(history.union(history), forecast_start)
    assert values(recomputed, *forecasts.columns) == values(
        forecasts, *forecasts.columns
    )


def test_segments_have_low_inertia_and_do_not_depend_on_row_order(sample):
    segments = segment(build_billing_profiles(sample.adjudications)).toPandas()
    points = (
        (segments[FEATURES] - segments[FEATURES].mean())
        / segments[FEATURES].std(ddof=0)
    ).to_numpy()
    assert set(segments.segment) == {0, 1, 2, 3}
    centroids = np.array(
        [points[segments.segment == segment_id].mean(axis=0) for segment_id in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert distances[segments.index, segments.segment].sum() <= 0.5 * (points**2).sum()
    assert (distances.argmin(axis=1) == segments.segment).mean() >= 0.95

    reordered = segment(build_billing_profiles(sample.adjudications.repartition(5)))
    assert values(reordered, "provider_npi", "segment") == sorted(
        zip(segments.provider_npi, segments.segment)
    )


def test_identical_providers_share_one_segment(spark):
    versions = [
        version(f"C{n}", None, provider=f"P{n % 3}", decision=None, network=None)
        for n in range(60)
    ]
    segments = segment(build_billing_profiles(table(spark, "adjudications", versions)))
    assert values(segments, *FEATURES, "segment") == [(0.0, 0.0, 0.0, 0)] * 3


def test_injected_anomalies_score_highest_with_expected_main_signal(spark):
    normal_claims = [
        (
            f"C{n}",
            f"{100 + n % 7}.{n // 7:02}",
            f"P{n % 10}",
            f"M{n % 41}" if n % 9 else None,
        )
        for n in range(400)
    ]
    anomalous_claims = [
        ("huge", "90000", "P1", None),
        ("unknown", "101", "P2", "X1"),
        ("revised", "101", "P3", "X2"),
        ("mule", "101", "mule", "X3"),
        ("unbanked", "101", "unbanked", "X4"),
    ]
    claims = normal_claims + anomalous_claims
    inputs = make_inputs(
        spark,
        payments=[
            payment(claim, amount, provider=npi, member=member)
            for claim, amount, npi, member in claims
        ],
        adjudications=[
            version(claim, amount, provider=npi)
            for claim, amount, npi, _ in claims
            if claim != "unknown"
        ]
        + [version("revised", str(n), "2024-01-02 09:00") for n in range(30)],
        provider_accounts=[account(f"P{n}", str(n)) for n in range(10)]
        + [account(npi, "77") for npi in ("mule", "a", "b")],
    )
    scores = anomalies.score_payments(
        inputs.payments, inputs.adjudications, inputs.provider_accounts
    )
    ranked = scores.orderBy(desc("anomaly_score")).collect()
    assert len(ranked) == len(claims)
    assert {
        row.claim_id: row.main_signal for row in ranked[: len(anomalous_claims)]
    } == {
        "huge": "AMOUNT_HIGH_FOR_PROVIDER",
        "unknown": "PAYMENT_UNSUPPORTED",
        "revised": "CLAIM_OFTEN_REVISED",
        "mule": "ACCOUNT_SHARED",
        "unbanked": "ACCOUNT_UNSOUND",
    }
    assert all(
        row.anomaly_score
        == pytest.approx(sum(row[signal] for signal in anomalies.SIGNALS))
        for row in ranked
    )
