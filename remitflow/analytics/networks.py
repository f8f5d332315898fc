"""Graph analytics on providers linked by shared bank accounts and shared members."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, some

from remitflow import policy
from remitflow.functions.findings import fraction_where
from remitflow.functions.money import total
from remitflow.functions.states import has_status, is_live
from remitflow.operators.accounts import filter_accounts_with_provider
from remitflow.operators.components import connected_components
from remitflow.operators.keyed import skew_safe_join, union_by_name
from remitflow.schemas import AMOUNT
from remitflow.session import materialize, iterate_with_checkpoints

_ACCOUNT_COLUMNS = ["routing_number", "account_number"]


def build_payee_groups(accounts: DataFrame, payments: DataFrame) -> DataFrame:
    """Group providers into connected components by shared bank account and attach the group totals to each provider.

    Account holders are linked to the holder with the smallest NPI instead of pairwise, so an
    agency account with n providers produces only n edges.
    """
    valid_accounts = filter_accounts_with_provider(accounts).where(
        (col("routing_number") != "") & (col("account_number") != "")
    )
    min_holders = valid_accounts.groupBy(*_ACCOUNT_COLUMNS).agg(
        F.min("provider_npi").alias("other")
    )
    edges = skew_safe_join(
        valid_accounts.withColumnRenamed("provider_npi", "node"),
        min_holders,
        _ACCOUNT_COLUMNS,
    )
    components = connected_components(edges).withColumnRenamed("node", "provider_npi")

    listed_providers = filter_accounts_with_provider(accounts).select(
        "provider_npi", lit(True).alias("is_listed")
    )
    provider_totals = materialize(
        union_by_name(
            listed_providers,
            min_holders.withColumnRenamed("other", "provider_npi"),
            payments.where(is_live()),
        )
        .groupBy("provider_npi")
        .agg(
            some("is_listed").alias("is_listed"),
            count("account_number").alias("accounts"),
            total(AMOUNT).alias("paid"),
        )
        .where("is_listed")
        .join(components, "provider_npi", "left")
        .withColumn("component", coalesce("component", "provider_npi"))
    )
    group_totals = provider_totals.groupBy("component").agg(
        F.min("provider_npi").alias("group_id"),
        count("*").alias("group_providers"),
        F.sum("accounts").alias("group_accounts"),
        total("paid").alias("group_paid_amount"),
    )
    return skew_safe_join(
        provider_totals.select("provider_npi", "component"), group_totals, ["component"]
    ).drop("component")


def propagate_risk(
    payments: DataFrame, num_iterations: int = 10, base_weight: float = 0.5
) -> DataFrame:
    """Score each provider by blending its reversal rate with those of the providers it shares members with.

    Scores propagate from providers to members and back over the distinct edges of the bipartite
    graph, which avoids generating provider pairs.
    """
    base_scores = materialize(
        payments.groupBy("provider_npi").agg(
            fraction_where(has_status(policy.REVERSED)).alias("base_risk")
        )
    )
    pairs = payments.select("provider_npi", "member_id").dropna().distinct()
    edges = materialize(skew_safe_join(pairs, base_scores, ["provider_npi"]))

    member_count = count("*").alias("member_count")
    blended_score = (
        base_weight * F.max("base_risk") + (1 - base_weight) * avg("member_score")
    ).alias("risk_score")

    def propagate_scores(scores: DataFrame) -> DataFrame:
        scored_edges = skew_safe_join(
            edges, scores.select("provider_npi", "risk_score"), ["provider_npi"]
        )
        member_scores = scored_edges.groupBy("member_id").agg(
            avg("risk_score").alias("member_score")
        )
        return (
            skew_safe_join(edges, member_scores, ["member_id"])
            .groupBy("provider_npi")
            .agg(member_count, blended_score)
        )

    initial_scores = edges.groupBy("provider_npi").agg(
        member_count, F.max("base_risk").alias("risk_score")
    )
    return base_scores.join(
        iterate_with_checkpoints(propagate_scores, initial_scores, num_iterations),
        "provider_npi",
        "left",
    ).select(
        "provider_npi",
        coalesce("member_count", lit(0)).alias("member_count"),
        "base_risk",
        coalesce("risk_score", "base_risk").alias("risk_score"),
    )
