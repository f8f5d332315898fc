"""Reissue payments for returned claims, in a batch separate from the daily one."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from remitflow.analytics.payment_audits import (
    REISSUED,
    reissue_candidates,
    evaluate_reissue_candidates,
)
from remitflow.functions.dates import Clock, utc_literal
from remitflow.operators.payments import (
    ATTEMPT_KEYS,
    mark_submitted,
    keyed_by_attempt,
    with_batch_id,
)
from remitflow.operators.selection import filter_unpaid
from remitflow.plans.payout import PRICED, Payout
from remitflow.plans.store import Store
from remitflow.policy import Originator
from remitflow.schemas import AMOUNT
from remitflow.sources.tables import Inputs


class Reissue(Payout):
    """A date's reissue batch. The payments table has one row per claim, so new attempts go to `payment_records`."""

    _marker_prefix = "reissue_"
    _file_suffix = "_REISSUE"

    def __init__(self, store: Store, batch_date: date):
        super().__init__(store, [batch_date])

    def run(
        self, inputs: Inputs, run_id: str, clock: Clock, originator: Originator
    ) -> None:
        """Evaluate each returned claim once, then send those eligible for reissue."""
        for day in self.outstanding(PRICED):
            self.store.adopt_records(inputs.payment_records)
            returned = reissue_candidates(
                inputs.payments, self.store.payment_records.read(), day
            )
            due = filter_unpaid(
                returned.where(col("last_attempt_date") < day),
                self._claims(self._unrecorded()),
            )
            evaluated = evaluate_reissue_candidates(
                due, inputs.adjudications, inputs.provider_accounts
            )
            self.store.reissues.replace(
                with_batch_id(evaluated.withColumn("batch_date", lit(day)), run_id),
                [day],
            )
            self._finish(PRICED, [day])
        self.send(clock, originator)

    def outcomes(self, originator: Originator) -> DataFrame:
        """Return each returned claim's outcome and, if it was reissued, its entry from the released file."""
        entries = self.released_against_recorded(originator).withColumn(
            "outcome", lit(REISSUED)
        )
        evaluated = self.store.reissues.read(self.batch_dates).join(
            entries, ["provider_npi", "outcome"], "left"
        )
        amount = col(AMOUNT).alias("reissued_amount")
        return evaluated.select(
            "claim_id", "provider_npi", "outcome", amount, "entry_seq", "entry_cents"
        )

    def _claims(self, days: Sequence[date]) -> DataFrame:
        return self.store.reissues.read(days).where(col("outcome") == REISSUED)

    def _record(self, claims: DataFrame, recorded_at: datetime) -> None:
        records = mark_submitted(claims).withColumn(
            "recorded_at", utc_literal(recorded_at)
        )
        self.store.payment_records.insert_absent(
            records, ATTEMPT_KEYS, within=self.batch_dates
        )

    def _recorded(self, days: Sequence[date]) -> DataFrame:
        return keyed_by_attempt(self._claims(days)).join(
            self.store.payment_records.read(days), ATTEMPT_KEYS, "left_semi"
        )
