"""Send a stored batch: record its claims, then release its bank file.

The step order prevents double payment. The priced batch is persisted first and is immutable, its
claims are recorded before any file exists, and a file is released only when its totals match the
recorded totals. Each step checkpoints its completed dates, so a new process can resume from storage alone.
"""

import logging
from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from remitflow.errors import BatchHeldError, ControlMismatchError, RemitflowError
from remitflow.functions.dates import Clock, cutoff_has_passed, now
from remitflow.functions.money import to_cents, total
from remitflow.operators import ach
from remitflow.plans.store import Store
from remitflow.policy import Originator
from remitflow.schemas import AMOUNT
from remitflow.session import materialize
from remitflow.sinks.bank_files import drafted_bank_files
from remitflow.sources.bank_files import audit_files, read_back_entries, read_lines

log = logging.getLogger(__name__)

PRICED = "priced"
HELD = "held"
RECORDED = "recorded"
RELEASED = "released"


class Payout(ABC):
    """Base class for paying out stored batches by date. Each step skips the dates it has already completed."""

    # Distinguish this batch type's checkpoint markers and bank files from those of other types on the same date.
    _marker_prefix = ""
    _file_suffix = ""

    def __init__(self, store: Store, batch_dates: Iterable[date]):
        self.store = store
        self.batch_dates = sorted(set(batch_dates))

    @abstractmethod
    def _claims(self, days: Sequence[date]) -> DataFrame:
        """Return the stored claims to pay on these dates, with their amounts and bank details."""

    @abstractmethod
    def _record(self, claims: DataFrame, recorded_at: datetime) -> None:
        """Record `claims` as submitted. Implementations must be idempotent."""

    @abstractmethod
    def _recorded(self, days: Sequence[date]) -> DataFrame:
        """The claims of these batches that are on record, with `payment_batch_date`, provider and amount."""

    def _payouts(self, totals: DataFrame) -> DataFrame:
        """Return the bank transfers to make, given the `total_amount` per date and provider."""
        return totals

    def outstanding(self, step: str) -> list[date]:
        """Return the batch dates for which `step` has not completed."""
        completed = self._done(step)
        return [day for day in self.batch_dates if day not in completed]

    def was_held(self, day: date) -> bool:
        """Return whether the date's batch was ever held for missing the cutoff."""
        return day in self._done(HELD)

    def sent_at(self, day: date) -> datetime | None:
        """Return the release time of the date's batch, if any."""
        timestamp = self.store.noted(f"{self._marker_prefix}sent_at/{day}")
        return datetime.fromisoformat(timestamp) if timestamp else None

    def batch(self) -> DataFrame:
        """Return the stored priced claims."""
        return self._claims(self.batch_dates)

    def send(self, clock: Clock, originator: Originator) -> None:
        """Record and release the priced batches, including held ones, using only stored data.

        The bank's cutoff is checked before recording and again just before the validated file is released.
        At or after the cutoff, `BatchHeldError` is raised and the step is deferred to the next call.
        """
        if unpriced := self.outstanding(PRICED):
            raise RemitflowError(
                f"no batch has been priced for {_format_dates(unpriced)}"
            )
        self.record(clock)
        self.release(clock, originator)

    def record(self, clock: Clock) -> None:
        """Record the priced claims as submitted."""
        days = self._due(RECORDED, after=PRICED)
        if days:
            self._record(self._claims(days), self._in_time(clock, days))
            self._finish(RECORDED, days)

    def release(self, clock: Clock, originator: Originator) -> None:
        """Release one bank file per date with transfers, after validating it against the recorded claims."""
        days = self._due(RELEASED, after=RECORDED)
        if not days:
            return
        entries = materialize(self._entries(days))
        lines = ach.build_file_lines(entries, originator)
        folder = self.store.bank_file_folder
        with drafted_bank_files(
            lines, folder, originator.payer_tag, self._file_suffix
        ) as staged:
            require_files_match_transfers(
                audit_files(staged, entries, originator),
                self._payouts(self._recorded_totals(days)),
            )
            released_at = self._in_time(clock, days)
        for day in days:
            self.store.note(
                f"{self._marker_prefix}sent_at/{day}", released_at.isoformat()
            )
        self._finish(RELEASED, days)

    def released_against_recorded(self, originator: Originator) -> DataFrame:
        """Join the entries read from released files to the recorded claim totals, by date and provider."""
        days = self.batch_dates
        join_keys = ["batch_date", "provider_npi"]
        lines = read_lines(
            self.store.spark,
            self.store.bank_file_folder,
            days,
            f"*[0-9]{self._file_suffix}.ach",
        )
        released = read_back_entries(lines, self._entries(days), originator)
        recorded = self._recorded_totals(days).withColumnRenamed(
            "total_amount", "recorded_amount"
        )
        return released.select(*join_keys, "entry_seq", "entry_cents").join(
            recorded, join_keys, "full"
        )

    def _entries(self, days: Sequence[date]) -> DataFrame:
        claims = self._claims(days)
        return ach.with_entry_seq(
            self._payouts(ach.aggregate_provider_totals(claims)), sized_by=claims
        )

    def _recorded_totals(self, days: Sequence[date]) -> DataFrame:
        transfers = self._recorded(days).groupBy(
            col("payment_batch_date").alias("batch_date"), "provider_npi"
        )
        return transfers.agg(
            count("*").alias("recorded_claims"), total(AMOUNT).alias("total_amount")
        )

    def _in_time(self, clock: Clock, days: Sequence[date]) -> datetime:
        """Return the current time, or hold the batches and raise if they have claims and the cutoff has passed."""
        current_time = now(clock)
        if cutoff_has_passed(current_time) and not self._claims(days).isEmpty():
            self._finish(HELD, days)
            raise BatchHeldError(
                f"the cutoff has passed; release {_format_dates(days)} on the next business day"
            )
        return current_time

    def _done(self, step: str) -> set[date]:
        return self.store.dates_done(self._marker_prefix + step)

    def _due(self, step: str, after: str) -> list[date]:
        return sorted(self._done(after).intersection(self.outstanding(step)))

    def _unrecorded(self) -> list[date]:
        """Return all priced but unrecorded dates for this batch type. No other batch may include their claims."""
        return sorted(self._done(PRICED) - self._done(RECORDED))

    def _finish(self, step: str, days: Sequence[date]) -> None:
        self.store.mark_done(self._marker_prefix + step, days)
        log.info("batches %s%s: %s", self._marker_prefix, step, _format_dates(days))


def _format_dates(days: Sequence[date]) -> str:
    return ", ".join(map(str, days))


def require_files_match_transfers(audit: DataFrame, transfers: DataFrame) -> None:
    """Raise `ControlMismatchError` unless each file is valid and matches its date's `transfers` in count and total."""
    expected = transfers.groupBy("batch_date").agg(
        count("*").alias("providers"), to_cents(total("total_amount")).alias("cents")
    )
    matches = (
        col("is_sound")
        & (col("entry_count") == col("providers"))
        & (col("total_cents") == col("cents"))
    )
    failures = (
        audit.join(expected, "batch_date", "full")
        .where(~matches.eqNullSafe(True))
        .collect()
    )
    if failures:
        raise ControlMismatchError(
            f"bank files withheld: {[row.asDict() for row in failures]}"
        )
