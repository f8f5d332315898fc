"""Business rule constants and settings for claim payments."""

from dataclasses import dataclass
from decimal import Decimal

# Adjudication decisions that entitle a provider to payment.
PAYABLE_DECISIONS = ("APPROVED", "PARTIAL")

# Payment statuses. Active payments are in transit or settled; returned payments were rejected or reversed.
SUBMITTED = "SUBMITTED"
SETTLED = "SETTLED"
REJECTED = "REJECTED"
REVERSED = "REVERSED"
ACTIVE_STATUSES = (SUBMITTED, SETTLED)
RETURNED_STATUSES = (REJECTED, REVERSED)

# Rejection codes that require manual review, and the placeholder for a missing code.
MANUAL_REJECTION_CODES = ("REJ-77", "REJ-82")
UNKNOWN_REJECTION_CODE = "UNKNOWN"

# Description prefix that identifies a ledger line as a claim payment.
CLAIM_PAYMENT_PREFIX = "CLAIM PAYMENT"

# Rate limit of the ledger service, in pages per minute.
LEDGER_REQUESTS_PER_MINUTE = 100

# SLAs. Hours of the day are wall-clock hours in the bank's time zone.
BANK_TIME_ZONE = "America/New_York"
SUBMISSION_CUTOFF_HOUR = 17
RECONCILIATION_DUE_HOUR = 9
SETTLEMENT_BUSINESS_DAYS = 2
RESPONSE_WAIT_HOURS = 12
RETENTION_YEARS = 7


@dataclass(frozen=True)
class VarianceThresholds:
    """Ledger variance thresholds in dollars: exceeding `review` requires manual review, `alert` alerts finance."""

    review: Decimal = Decimal("1.00")
    alert: Decimal = Decimal("10000.00")


@dataclass(frozen=True)
class Originator:
    """The paying company as identified in a bank file. The defaults are placeholders.

    Set `uniform_width` if the bank requires entry and batch control records to be as wide as the other records.
    """

    company_id: str = "1234567890"
    company_name: str = "EXAMPLE HEALTH PLAN"
    payer_tag: str = "EXAMPLE"
    uniform_width: bool = False


DEFAULT_VARIANCE_THRESHOLDS = VarianceThresholds()
EXAMPLE_ORIGINATOR = Originator()
