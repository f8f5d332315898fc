"""Jobs that train models on historical data, generate predictions and save evaluation metrics."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from remitflow.models import claim_volume, rejection_risk, settlement_lag
from remitflow.plans.store import Store

log = logging.getLogger(__name__)


def _train_test_split(
    payments: DataFrame, split_date: date
) -> tuple[DataFrame, DataFrame]:
    is_train = col("payment_batch_date") < split_date
    return payments.where(is_train), payments.where(~is_train).drop("member_id")


def _report_metrics(store: Store, model_name: str, metrics: DataFrame) -> None:
    for row in store.save(f"quality/{model_name}", metrics).collect():
        log.info("quality of %s: %s", model_name, row.asDict())


def score_rejection_risk(
    store: Store, payments: DataFrame, accounts: DataFrame, split_date: date
) -> DataFrame:
    """Train on batches before `split_date`, save the model, and score the remaining payments with the saved model."""
    train_df, test_df = _train_test_split(payments, split_date)
    model = store.save(
        "models/rejection_risk", rejection_risk.train(train_df, accounts)
    )
    scored = store.save(
        "scores/rejection_risk", rejection_risk.score(model, test_df, accounts)
    )
    _report_metrics(store, "rejection_risk", rejection_risk.quality(scored, train_df))
    return scored.select("claim_id", "payment_batch_date", "rejection_probability")


def predict_settlement_lags(
    store: Store, payments: DataFrame, accounts: DataFrame, split_date: date
) -> DataFrame:
    """Train on batches before `split_date` and predict settlement lags for the remaining payments."""
    train_df, test_df = _train_test_split(payments, split_date)
    model = store.save(
        "models/settlement_lag", settlement_lag.train(train_df, accounts)
    )
    predictions = store.save(
        "scores/settlement_lag", settlement_lag.predict(model, test_df, accounts)
    )
    _report_metrics(
        store, "settlement_lag", settlement_lag.quality(predictions, train_df)
    )
    return predictions.select("claim_id", "payment_batch_date", "predicted_days")


def forecast_claim_volume(
    store: Store, adjudications: DataFrame, first_day: date, horizon_days: int = 14
) -> DataFrame:
    """Forecast daily claim volume starting on `first_day`, and save the error against actual volumes."""
    forecasts = claim_volume.forecast(
        adjudications, first_day, horizon_days=horizon_days
    )
    actuals = claim_volume.compute_daily_volumes(
        adjudications, first_day, first_day + timedelta(days=horizon_days - 1)
    )
    _report_metrics(store, "claim_volume", claim_volume.quality(forecasts, actuals))
    return forecasts.drop("baseline_claims")
