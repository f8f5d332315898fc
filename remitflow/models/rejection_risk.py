"""Estimate the probability that a bank rejects a payment, using an actuarial rating table.

A payment's log-odds are the sum of one effect per factor. Factors are fitted sequentially from most
general to most specific, each on the residuals of the previous ones, and effects are shrunk toward 0
for levels with little history. Unlike a coefficient vector, the table scales to any number of
providers. Only features available before a payment is sent are used.
"""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    exp,
    floor,
    greatest,
    length,
    lit,
    log,
    log10,
    trim,
    when,
)

from remitflow import policy
from remitflow.functions import banking
from remitflow.functions.findings import first_matching_check
from remitflow.functions.states import has_status
from remitflow.operators.accounts import select_payout_accounts
from remitflow.operators.keyed import skew_safe_join, union_by_name
from remitflow.schemas import AMOUNT, STRING
from remitflow.session import materialize

# Factors in fitting order, each with the pseudo-count that shrinks its effects toward 0.
FACTORS = {
    "everyone": 0.5,
    "bank_details": 2,
    "bank": 2,
    "amount_digits": 10,
    "provider_npi": 1,
}

# These two columns determine every factor, so payments are pre-aggregated on them before any join.
_GROUP_KEYS = ["provider_npi", "amount_digits"]
# Floating-point sums depend on summation order, so round to keep results deterministic.
_EFFECT_DECIMALS = 6


def train(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Fit the model on settled and rejected payments, returning the `effect` per `factor` and `level`."""
    labelled = _with_amount_digits(_with_label(payments))
    outcomes = labelled.groupBy(*_GROUP_KEYS).agg(
        count("*").alias("sent"), F.sum("label").alias("rejected")
    )
    groups = materialize(_with_features(outcomes, accounts))
    sent = F.sum("sent")
    observed = F.sum("rejected")
    expected = F.sum(col("sent") * _probability())
    effect_tables = []
    for factor, prior in FACTORS.items():
        odds_ratio = (
            (observed + prior)
            / (expected + prior)
            * (sent - expected + prior)
            / (sent - observed + prior)
        )
        levels = groups.groupBy(lit(factor).alias("factor"), col(factor).alias("level"))
        effect_tables.append(
            materialize(
                levels.agg(F.round(log(odds_ratio), _EFFECT_DECIMALS).alias("effect"))
            )
        )
        groups = _with_effect(groups, factor, effect_tables[-1])
    return union_by_name(*effect_tables)


def score(model: DataFrame, payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add `rejection_probability` to `payments`. Levels unseen in training have zero effect."""
    bucketed = _with_amount_digits(payments)
    groups = _with_features(bucketed.select(*_GROUP_KEYS).distinct(), accounts)
    for factor in FACTORS:
        groups = _with_effect(groups, factor, model.where(col("factor") == factor))
    scores = groups.select(*_GROUP_KEYS, _probability().alias("rejection_probability"))
    return skew_safe_join(bucketed, scores, _GROUP_KEYS).drop("amount_digits")


def _with_label(payments: DataFrame) -> DataFrame:
    resolved = payments.where(has_status(policy.SETTLED, policy.REJECTED))
    return resolved.withColumn("label", has_status(policy.REJECTED).cast("double"))


def _with_amount_digits(payments: DataFrame) -> DataFrame:
    return payments.withColumn(
        "amount_digits", floor(log10(greatest(F.abs(AMOUNT), lit(1)))).cast(STRING)
    )


def _with_features(groups: DataFrame, accounts: DataFrame) -> DataFrame:
    routing = col("routing_number")
    account = col("account_number")
    checks = {
        "NONE": routing.isNull() & account.isNull(),
        "ACCOUNT_TOO_LONG": length(account) > banking.ACCOUNT_WIDTH,
        "NO_ROUTING": routing.isNull(),
        "BAD_ROUTING": ~banking.is_valid_routing(trim(routing)),
        "BAD_ACCOUNT": ~banking.has_valid_account_characters(account),
        "SOUND": lit(True),
    }
    levels = {
        "everyone": lit("*"),
        "bank_details": first_matching_check(checks),
        "bank": banking.institution_id(routing),
    }
    return groups.join(
        select_payout_accounts(accounts), "provider_npi", "left"
    ).withColumns({**levels, "log_odds": lit(0.0)})


def _with_effect(groups: DataFrame, factor: str, effects: DataFrame) -> DataFrame:
    joined = skew_safe_join(
        groups, effects.select(col("level").alias(factor), "effect"), [factor]
    )
    return joined.withColumn(
        "log_odds", col("log_odds") + coalesce("effect", lit(0.0))
    ).drop("effect")


def _probability() -> Column:
    return 1 / (1 + exp(-col("log_odds")))


def quality(scored: DataFrame, training: DataFrame) -> DataFrame:
    """Return one row of metrics for settled and rejected payments: ROC AUC, MSE and a constant baseline's MSE."""
    probability = col("rejection_probability")
    label = col("label")
    weight = col("count")
    score_counts = materialize(_with_label(scored).groupBy(probability, label).count())
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="rejection_probability", weightCol="count", numBins=0
    )
    training_rate = _with_label(training).agg(avg("label")).scalar()
    auc = when(count_distinct(label) == 2, evaluator.evaluate(score_counts))
    return score_counts.withColumn("training_rate", training_rate).agg(
        coalesce(F.sum(weight), lit(0)).alias("answered_payments"),
        auc.alias("area_under_roc"),
        (F.sum((probability - label) ** 2 * weight) / F.sum(weight)).alias(
            "mean_squared_error"
        ),
        (F.sum((col("training_rate") - label) ** 2 * weight) / F.sum(weight)).alias(
            "baseline_squared_error"
        ),
    )
