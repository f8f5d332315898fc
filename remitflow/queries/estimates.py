"""Approximate and predictive queries. Tests assert error bounds rather than exact values."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from remitflow.analytics import sketches
from remitflow.models import anomalies
from remitflow.models.provider_segments import build_billing_profiles, segment
from remitflow.plans import learning
from remitflow.queries.common import InputSource, create_scratch_store, resolve_inputs

SCORING_START_DATE = date(2024, 3, 1)


def approx_members_per_provider(
    spark: SparkSession, data_dir: InputSource
) -> DataFrame:
    """Estimate the distinct member count per provider and month."""
    return sketches.estimate_members_per_provider(
        resolve_inputs(spark, data_dir).adjudications
    )


def approx_rolling_members(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Estimate the distinct members and providers paid over a rolling four-week window, from stored daily sketches."""
    daily_sketches = sketches.daily_summaries(resolve_inputs(spark, data_dir).payments)
    return sketches.compute_rolling_estimates(
        create_scratch_store(spark, "sketches").save("daily_summaries", daily_sketches)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Estimate quantiles of approved amounts per month and network, for setting review thresholds."""
    return sketches.estimate_amount_quantiles(
        resolve_inputs(spark, data_dir).adjudications
    )


def approx_heavy_providers(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Find the heavy-hitter providers in the claim feed, with estimated volumes."""
    return sketches.find_heavy_hitter_providers(
        resolve_inputs(spark, data_dir).adjudications
    )


def rejection_risk_model(
    spark: SparkSession, data_dir: InputSource, scoring_start: date = SCORING_START_DATE
) -> DataFrame:
    """Train a bank rejection risk model and score the payments on or after `scoring_start`."""
    inputs = resolve_inputs(spark, data_dir)
    store = create_scratch_store(spark, "rejection-risk")
    return learning.score_rejection_risk(
        store, inputs.payments, inputs.provider_accounts, scoring_start
    )


def settlement_lag_model(
    spark: SparkSession, data_dir: InputSource, scoring_start: date = SCORING_START_DATE
) -> DataFrame:
    """Predict the settlement lag in business days for each payment on or after `scoring_start`."""
    inputs = resolve_inputs(spark, data_dir)
    store = create_scratch_store(spark, "settlement-lag")
    return learning.predict_settlement_lags(
        store, inputs.payments, inputs.provider_accounts, scoring_start
    )


def claim_volume_forecast(
    spark: SparkSession, data_dir: InputSource, forecast_start: date = date(2024, 3, 25)
) -> DataFrame:
    """Forecast each provider's payable claim volume over a two-week horizon, to plan funding."""
    store = create_scratch_store(spark, "claim-volume")
    return learning.forecast_claim_volume(
        store, resolve_inputs(spark, data_dir).adjudications, forecast_start
    )


def provider_segments(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Cluster providers into four segments by billing behaviour, for peer comparison."""
    return segment(
        build_billing_profiles(resolve_inputs(spark, data_dir).adjudications)
    )


def payment_anomaly_scores(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Compute each payment's anomaly score relative to its provider, member, bank account and claim history."""
    inputs = resolve_inputs(spark, data_dir)
    return anomalies.score_payments(
        inputs.payments, inputs.adjudications, inputs.provider_accounts
    )
