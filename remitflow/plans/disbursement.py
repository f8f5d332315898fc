"""Daily batch job: price unpaid claims, optionally net provider debts, and send the batch as a `Payout`."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from remitflow.functions.dates import Clock, business_days
from remitflow.operators import ach, netting, selection
from remitflow.operators.keyed import require_unique
from remitflow.operators.payments import submission_rows, with_batch_id
from remitflow.plans.payout import PRICED, Payout
from remitflow.plans.store import Store
from remitflow.policy import Originator
from remitflow.sources.tables import Inputs

NETTED = "netted"


class Disbursement(Payout):
    """Daily payment batches for a set of dates.

    `latest_first` excludes claims whose latest version is no longer payable. With `net_debts`, a provider's
    transfer is its total minus any debt carried over from negative totals, and is skipped unless the result
    is positive. Both options are applied at pricing time, so neither is needed to send the batch later.
    """

    def __init__(
        self,
        store: Store,
        batch_dates: Iterable[date],
        latest_first: bool = False,
        net_debts: bool = False,
    ):
        super().__init__(store, batch_dates)
        self.latest_first = latest_first
        self.net_debts = net_debts

    def recorded_payments(self) -> DataFrame:
        """Return the rows that these batches added to the payments table, in their current state."""
        return self._recorded(self.batch_dates)

    def entries(self) -> DataFrame:
        """Return the numbered transfer entries for the bank files."""
        return self._entries(self.batch_dates)

    def price(
        self,
        adjudications: DataFrame,
        accounts: DataFrame,
        run_id: str,
        payments: DataFrame | None = None,
    ) -> None:
        """Select and store the batches, and quarantine the claims that cannot be paid.

        `payments` holds the claims already paid and defaults to the store's payments. Claims in batches
        that are priced but not yet recorded are also excluded, so a held batch cannot be paid twice.
        """
        pending_dates = self.outstanding(PRICED)
        if not pending_dates:
            return
        store = self.store
        if payments is None:
            store.require_payments()
            payments = store.payments.read()
        paid_or_pending = payments.unionByName(
            submission_rows(self._claims(self._unrecorded()))
        )
        priced_claims = store.materialize(
            selection.select_batches(
                adjudications,
                accounts,
                paid_or_pending,
                pending_dates,
                self.latest_first,
            )
        )
        batches = with_batch_id(selection.filter_ready_to_pay(priced_claims), run_id)
        store.priced_batches.replace(batches, pending_dates)
        store.quarantined_claims.replace(
            selection.filter_quarantined(priced_claims), pending_dates
        )
        for batch_date in pending_dates:
            if self.net_debts or batch_date in self._done(NETTED):
                self._net(
                    batch_date, paid_or_pending.unionByName(submission_rows(batches))
                )
        self._finish(PRICED, pending_dates)

    def run(
        self, inputs: Inputs, run_id: str, clock: Clock, originator: Originator
    ) -> None:
        """Run all outstanding steps. After the cutoff, the batch is still priced but `BatchHeldError` is raised."""
        self.price(inputs.adjudications, inputs.provider_accounts, run_id)
        self.send(clock, originator)

    def netted_lines(self, originator: Originator) -> DataFrame:
        """Return the bank file lines joined to provider balances, including balances of providers with no line."""
        entries = self.entries()
        line_numbers = entries.select("batch_date", "provider_npi", ach.entry_line_no())
        lines = ach.build_file_lines(entries, originator).join(
            line_numbers, ["batch_date", "line_no"], "left"
        )
        return lines.join(
            self.store.provider_debts.read(self.batch_dates),
            ["batch_date", "provider_npi"],
            "full",
        )

    def _net(self, batch_date: date, payments: DataFrame) -> None:
        """Store a date's balances, computed incrementally from the last stored ones to avoid rereading older payments."""
        debts = self.store.provider_debts
        payment_date = col("payment_batch_date")
        last_netted_date = max(
            (
                netted_date
                for netted_date in self._done(NETTED)
                if netted_date < batch_date
            ),
            default=None,
        )
        new_payments = (
            payments.where(payment_date > last_netted_date)
            if last_netted_date
            else payments
        )
        opening_debts = netting.compute_closing_debts(
            debts.read([last_netted_date]),
            new_payments.where(payment_date < batch_date),
        )
        debts.replace(
            netting.compute_balances(
                self._claims([batch_date]), opening_debts
            ).withColumn("batch_date", lit(batch_date)),
            [batch_date],
        )
        self._finish(NETTED, [batch_date])

    def _claims(self, days: Sequence[date]) -> DataFrame:
        return self.store.priced_batches.read(days)

    def _record(self, claims: DataFrame, timestamp: datetime) -> None:
        record_batch(self.store, claims)

    def _recorded(self, days: Sequence[date]) -> DataFrame:
        return self.store.payments.read(days).join(
            self._claims(days), "claim_id", "left_semi"
        )

    def _payouts(self, totals: DataFrame) -> DataFrame:
        netted_dates = sorted(self._done(NETTED).intersection(self.batch_dates))
        return (
            netting.payouts(totals, self.store.provider_debts.read(netted_dates))
            if netted_dates
            else totals
        )


def record_batch(store: Store, batch: DataFrame) -> None:
    """Insert a priced batch as submitted payments, skipping claims that are already stored."""
    require_unique(batch, "claim_id")
    store.payments.insert_absent(submission_rows(batch), ["claim_id"])


def catch_up(
    store: Store,
    inputs: Inputs,
    start_date: date,
    end_date: date,
    clock: Clock,
    originator: Originator,
    latest_first: bool = False,
    net_debts: bool = False,
) -> DataFrame:
    """Backfill each business day from `start_date` to `end_date` as if it had run on time; return the new payments."""
    store.adopt_payments(inputs.payments)
    backfill = Disbursement(
        store, business_days(start_date, end_date), latest_first, net_debts
    )
    backfill.run(inputs, f"scheduled__{start_date}", clock, originator)
    return backfill.recorded_payments()
