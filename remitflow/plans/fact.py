"""Jobs that build and incrementally load the payment fact table."""

from datetime import datetime

from pyspark.sql import DataFrame

from remitflow.operators import fact
from remitflow.operators.keyed import require_unique
from remitflow.plans.store import Store
from remitflow.session import using_settings
from remitflow.sources.tables import Inputs


def build_fact(store: Store, inputs: Inputs, run_time: datetime) -> None:
    """Overwrite the fact table with every combination of claim version, payment record and GL status."""
    fact_df = fact.build_full_fact(
        inputs.adjudications, inputs.payment_records, inputs.gl_claim_status, run_time
    )
    store.note_amount_type(inputs.adjudications)
    store.payment_fact.overwrite(fact_df)


def upsert_fact(store: Store, fact_df: DataFrame) -> None:
    """Atomically upsert fact rows by `payment_id`. Loads with duplicate IDs are rejected."""
    with using_settings(store.spark, fact.CO_PARTITION_JOIN_CONF):
        store.payment_fact.upsert(fact_df, ["payment_id"], check=_require_unique_ids)


def _require_unique_ids(load: DataFrame) -> None:
    require_unique(load, "payment_id")


def load_fact(
    store: Store, inputs: Inputs, run_time: datetime, lookback_days: int = 0
) -> None:
    """Incrementally load batches dated after the latest stored partition minus `lookback_days`.

    Without a lookback, every partition in the load is new and is written only once.
    """
    store.note_amount_type(inputs.adjudications)
    latest_partition = max(store.payment_fact.partitions(), default=None)
    records = fact.select_incremental_records(
        inputs.payment_records, run_time, latest_partition, lookback_days
    )
    fact_df = fact.build_current_fact(
        inputs.adjudications, records, inputs.gl_claim_status, run_time
    )
    if lookback_days and latest_partition:
        upsert_fact(store, fact_df)
    else:
        with using_settings(store.spark, fact.CO_PARTITION_JOIN_CONF):
            store.payment_fact.add_partitions(fact_df, check=_require_unique_ids)
