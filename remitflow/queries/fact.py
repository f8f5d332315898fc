"""Queries that build and maintain the payment fact table."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from remitflow.operators import fact
from remitflow.plans.fact import build_fact, load_fact, upsert_fact
from remitflow.queries.common import (
    BOOKS_CLOSED_AT,
    InputSource,
    create_scratch_store,
    resolve_inputs,
)

_MARCH_LOAD_TIME = datetime(2024, 3, 1)


def payment_fact_build(
    spark: SparkSession, data_dir: InputSource, load_time: datetime = BOOKS_CLOSED_AT
) -> DataFrame:
    """Build and write the full fact table from every claim version, payment record and GL status."""
    store = create_scratch_store(spark, "fact")
    build_fact(store, resolve_inputs(spark, data_dir), load_time)
    return store.payment_fact.read()


def payment_fact_incremental(
    spark: SparkSession,
    data_dir: InputSource,
    load_times: Sequence[datetime] = (_MARCH_LOAD_TIME, BOOKS_CLOSED_AT),
) -> DataFrame:
    """Incrementally load a new fact table at each load time, reading only batch dates after the high-water mark."""
    return payment_fact_lookback(spark, data_dir, load_times, lookback_days=0)


def payment_fact_lookback(
    spark: SparkSession,
    data_dir: InputSource,
    load_times: Sequence[datetime] = (
        datetime(2024, 2, 15),
        datetime(2024, 3, 15),
        BOOKS_CLOSED_AT,
    ),
    lookback_days: int = 14,
) -> DataFrame:
    """Incrementally load a new fact table, using a lookback window to capture late-arriving records and corrections."""
    inputs = resolve_inputs(spark, data_dir)
    store = create_scratch_store(spark, "fact")
    for load_time in load_times:
        load_fact(store, inputs, load_time, lookback_days)
    return store.payment_fact.read()


def payment_fact(
    spark: SparkSession, data_dir: InputSource, load_time: datetime = BOOKS_CLOSED_AT
) -> DataFrame:
    """Return the rows of the full fact table without writing them."""
    inputs = resolve_inputs(spark, data_dir)
    return fact.build_full_fact(
        inputs.adjudications, inputs.payment_records, inputs.gl_claim_status, load_time
    )


def claims_with_payments(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Fact step: join each payment record to every version of its claim."""
    inputs = resolve_inputs(spark, data_dir)
    return fact.join_claim_versions(inputs.payment_records, inputs.adjudications)


def attach_gl_status(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Fact step: left join payment records to GL statuses on claim and batch ID."""
    inputs = resolve_inputs(spark, data_dir)
    return fact.join_gl_statuses(inputs.payment_records, inputs.gl_claim_status)


def payment_id(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Fact step: add the surrogate key to each payment record."""
    return fact.with_payment_id(resolve_inputs(spark, data_dir).payment_records)


def audit_columns(
    spark: SparkSession, data_dir: InputSource, load_time: datetime = BOOKS_CLOSED_AT
) -> DataFrame:
    """Fact step: add the load timestamp to each payment record."""
    return fact.with_loaded_at(
        resolve_inputs(spark, data_dir).payment_records, load_time
    )


def incremental_batches(
    spark: SparkSession,
    data_dir: InputSource,
    high_water_mark: date = date(2024, 2, 29),
    load_time: datetime = BOOKS_CLOSED_AT,
) -> DataFrame:
    """Fact step: select the records for an incremental load, given the latest batch date already loaded."""
    return fact.select_incremental_records(
        resolve_inputs(spark, data_dir).payment_records, load_time, high_water_mark
    )


def upsert_payment_fact(
    spark: SparkSession,
    data_dir: InputSource,
    load_times: Sequence[datetime] = (_MARCH_LOAD_TIME, BOOKS_CLOSED_AT),
) -> DataFrame:
    """Fact step: upsert all records available at each load time, as a full refresh that includes late-arriving data."""
    inputs = resolve_inputs(spark, data_dir)
    store = create_scratch_store(spark, "fact")
    for load_time in load_times:
        records = fact.select_incremental_records(
            inputs.payment_records, load_time, newest_stored=None
        )
        upsert_fact(
            store,
            fact.build_current_fact(
                inputs.adjudications, records, inputs.gl_claim_status, load_time
            ),
        )
    return store.payment_fact.read()
