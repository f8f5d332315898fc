"""Queries that profile, rank and link providers."""

from pyspark.sql import DataFrame, SparkSession

from remitflow.analytics import amount_limits, networks, providers
from remitflow.queries.common import InputSource, resolve_inputs


def provider_scorecard(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Summarize claims, denials, revisions, payments and rejections in one row per provider."""
    inputs = resolve_inputs(spark, data_dir)
    return providers.build_scorecards(inputs.adjudications, inputs.payments)


def top_providers_by_month(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Return each month's top 20 providers by paid amount, with their monthly share and prior-month rank."""
    return providers.get_top_providers_by_month(
        resolve_inputs(spark, data_dir).payments
    )


def provider_payment_spikes(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Flag days on which a provider's payment total far exceeds its trailing average."""
    return providers.detect_payment_spikes(resolve_inputs(spark, data_dir).payments)


def provider_amount_limits(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Compute each provider's normal payment range, used to hold unusually large claims for review."""
    return amount_limits.compute_normal_ranges(resolve_inputs(spark, data_dir).payments)


def payee_groups(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Group providers into connected components by shared bank account and sum each group's payments."""
    inputs = resolve_inputs(spark, data_dir)
    return networks.build_payee_groups(inputs.provider_accounts, inputs.payments)


def provider_risk_propagation(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Score providers for audit by propagating reversal rates through shared members."""
    return networks.propagate_risk(resolve_inputs(spark, data_dir).payments)
