"""Tests for sketch estimates and stratified sampling, compared with exact results."""

from math import sqrt

from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, md5, sequence, when

from remitflow.analytics import sketches
from remitflow.analytics.sampling import stratified_sample
from remitflow.queries import estimates
from remitflow.schemas import AMOUNT
from remitflow.sources.tables import Inputs
from tests.crosscheck import connect
from tests.rows import payment, table, values, version


def replicate_row(spark, table_name, row, num_rows):
    """Return a DataFrame with `num_rows` copies of `row`, each with a unique `id`."""
    return (
        table(spark, table_name, [row])
        .withColumn("id", explode(sequence(lit(1), lit(num_rows))))
        .repartition(8)
    )


def test_member_estimates_are_within_tolerance_for_small_and_large_providers(
    spark, sample_data
):
    rows = connect(
        sample_data, found=estimates.approx_members_per_provider(spark, sample_data)
    ).sql(
        """SELECT row_count, member_estimate, n, members FROM found FULL JOIN (
               SELECT provider_npi, date_trunc('month', adjudicated_at) AS month, count(*) AS n,
                      count(DISTINCT member_id) AS members
               FROM adjudications WHERE provider_npi || member_id || adjudicated_at IS NOT NULL GROUP BY ALL
           ) USING (provider_npi, month)"""
    )
    assert all(
        count == n and abs(approx - exact) <= max(1, 0.05 * exact)
        for count, approx, n, exact in rows.fetchall()
    )

    member_id = md5(F.hex(col("id") % 80_000))
    large_df = replicate_row(spark, "adjudications", version("C1"), 200_000).withColumn(
        "member_id", member_id
    )
    (estimate,) = values(
        sketches.estimate_members_per_provider(large_df), "member_estimate"
    )
    assert abs(estimate - 80_000) <= 0.03 * 80_000


def test_rolling_estimates_count_distinct_members_per_window(spark, sample_data):
    rows = connect(
        sample_data, found=estimates.approx_rolling_members(spark, sample_data)
    ).sql(
        """SELECT payment_count = count(*), member_estimate / count(DISTINCT member_id),
                  provider_estimate / count(DISTINCT provider_npi)
           FROM (SELECT DISTINCT payment_batch_date AS day FROM payments)
           JOIN payments p ON day - p.payment_batch_date BETWEEN 0 AND 27
           FULL JOIN found f ON f.payment_batch_date = day
           GROUP BY day, payment_count, member_estimate, provider_estimate"""
    )
    for count_is_exact, member_ratio, provider_ratio in rows.fetchall():
        assert (
            count_is_exact
            and abs(member_ratio - 1) <= 0.05
            and abs(provider_ratio - 1) <= 0.05
        )


def test_daily_summaries_skip_nulls_count_empty_ids_and_store_no_plaintext_ids(spark):
    members = ["MEMBER-0001", "MEMBER-0001", "", None]
    payments = [payment(f"C{n}", member=member) for n, member in enumerate(members)]
    payments += [
        payment("C8", day="2024-02-11", member=None),
        payment("C9", day="2024-02-12", member=None),
    ]
    summaries = sketches.daily_summaries(table(spark, "payments", payments))
    assert all(b"MEMBER" not in sketch for sketch in values(summaries, "members"))
    assert values(
        sketches.compute_rolling_estimates(summaries),
        "payment_batch_date",
        "payment_count",
        "member_estimate",
    ) == [
        ("2024-01-15", 4, 2),
        ("2024-02-11", 5, 2),
        ("2024-02-12", 2, 0),
    ]


def test_quantiles_are_input_values_within_rank_tolerance(spark):
    num_rows, offset = 300_000, 99_999_999_000_000
    versions = replicate_row(
        spark, "adjudications", version("C1", "0.0001", network=None), num_rows
    )
    (result,) = sketches.estimate_amount_quantiles(
        versions.withColumn(AMOUNT, col(AMOUNT) + col("id") + offset)
    ).collect()
    assert result.row_count == num_rows and result.network_status is None
    for amount, quantile in [(result.p50, 0.5), (result.p90, 0.9), (result.p99, 0.99)]:
        assert (
            str(amount).endswith(".0001")
            and abs(int(amount) - offset - quantile * num_rows) <= 0.002 * num_rows
        )


def test_finds_heavy_hitter_providers_in_skewed_data(spark):
    num_rows, bucket = 300_000, col("id") % 1000
    provider = (
        when(bucket < 333, "hot")
        .when(bucket < 338, "heavy")
        .when(bucket < 340, "light")
        .otherwise(F.hex("id"))
    )
    versions = replicate_row(
        spark, "adjudications", version("C1"), num_rows
    ).withColumn("provider_npi", provider)
    result = {
        npi: (estimate, total)
        for npi, estimate, total in sketches.find_heavy_hitter_providers(
            versions
        ).collect()
    }
    assert set(result) == {"hot", "heavy"}
    for npi, exact_count in [("hot", 99_900), ("heavy", 1_500)]:
        assert (
            abs(result[npi][0] - exact_count) <= 0.001 * num_rows
            and result[npi][1] == num_rows
        )


def test_stratified_sample_has_exact_size_and_is_unbiased_and_deterministic(
    spark, sample_data
):
    payments = Inputs.from_folder(spark, sample_data).payments
    sample = stratified_sample(payments, seed=0)
    strata = connect(sample_data, drawn=sample).sql(
        """SELECT count(*), count(sample_size), max(stratum_size), max(sample_size),
                  count(sample_size) FILTER (by_claim < 0.5), count(sample_size) FILTER (by_amount < 0.5)
           FROM (SELECT *, percent_rank() OVER (w ORDER BY claim_id) AS by_claim,
                        percent_rank() OVER (w ORDER BY final_payment_amount_usd, claim_id) AS by_amount
                 FROM payments WINDOW w AS (PARTITION BY payment_batch_date, payment_status))
           NATURAL LEFT JOIN drawn GROUP BY payment_batch_date, payment_status"""
    )
    sizes, sample_sizes, reported_sizes, reported_sample_sizes, *lower_half_counts = (
        zip(*strata.fetchall())
    )
    assert sizes == reported_sizes and sample_sizes == reported_sample_sizes == tuple(
        (size + 49) // 50 for size in sizes
    )
    assert all(
        abs(sum(counts) - sum(sample_sizes) / 2) <= 2 * sqrt(sum(sample_sizes))
        for counts in lower_half_counts
    )

    sampled_ids = values(sample, "claim_id")
    assert (
        values(stratified_sample(payments.repartition(5), seed=0), "claim_id")
        == sampled_ids
    )
    assert values(stratified_sample(payments, seed=1), "claim_id") != sampled_ids
