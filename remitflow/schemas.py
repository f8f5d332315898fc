"""Schemas for the input tables and the tables written by the batch jobs.

Monetary amounts are always decimals. Timestamps are timezone-naive and represent UTC, so results
do not depend on the session time zone.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
DATE = DateType()
UTC_TIMESTAMP = TimestampNTZType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()

UNROUNDED_AMOUNT = DecimalType(18, 4)
MAX_PRECISION_AMOUNT = DecimalType(38, 18)
DOLLARS = DecimalType(18, 2)
DOLLAR_TOTAL = DecimalType(28, 2)
LEDGER_AMOUNT = DecimalType(24, 6)
LEDGER_TOTAL = DecimalType(34, 6)
LEDGER_VARIANCE = DecimalType(35, 6)

AMOUNT = "final_payment_amount_usd"


def build_schema(*base_schemas: StructType, **column_types: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by a nullable column per keyword argument."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def with_unrounded_type(schema: StructType, data_type: DecimalType) -> StructType:
    """Return a copy of `schema` with its unrounded amount columns changed to `data_type`."""
    return build_schema(
        **{
            field.name: (
                data_type if field.dataType == UNROUNDED_AMOUNT else field.dataType
            )
            for field in schema
        }
    )


ADJUDICATIONS = build_schema(
    claim_id=STRING,
    member_id=STRING,
    provider_npi=STRING,
    final_payment_amount_usd=UNROUNDED_AMOUNT,
    adjudication_decision=STRING,
    network_status=STRING,
    adjudicated_at=UTC_TIMESTAMP,
)
PROVIDER_ACCOUNTS = build_schema(
    provider_npi=STRING, routing_number=STRING, account_number=STRING
)
PAYMENTS = build_schema(
    claim_id=STRING,
    member_id=STRING,
    provider_npi=STRING,
    final_payment_amount_usd=DOLLARS,
    adjudication_decision=STRING,
    payment_batch_date=DATE,
    ach_batch_id=STRING,
    payment_status=STRING,
    settlement_date=DATE,
    rejection_reason=STRING,
)
PAYMENT_RECORDS = build_schema(
    claim_id=STRING,
    payment_batch_date=DATE,
    ach_batch_id=STRING,
    payment_status=STRING,
    settlement_date=DATE,
    rejection_reason=STRING,
    recorded_at=UTC_TIMESTAMP,
)
GL_CLAIM_STATUS = build_schema(
    claim_id=STRING,
    ach_batch_id=STRING,
    gl_reconciliation_status=STRING,
    gl_posting_date=DATE,
    variance_amount_usd=DOLLARS,
)
RESPONSE_FILES = build_schema(
    file_id=LONG, file_key=STRING, received_at=UTC_TIMESTAMP, body=STRING
)
GL_PAGES = build_schema(
    page_id=LONG,
    fetch_id=LONG,
    request_date=DATE,
    page_no=INT,
    fetched_at=UTC_TIMESTAMP,
    body=STRING,
)
BATCH_RUNS = build_schema(
    batch_date=DATE,
    run_id=STRING,
    started_at=UTC_TIMESTAMP,
    submitted_at=UTC_TIMESTAMP,
    reconciled_at=UTC_TIMESTAMP,
)

INPUT_TABLES = {
    "adjudications": ADJUDICATIONS,
    "provider_accounts": PROVIDER_ACCOUNTS,
    "payments": PAYMENTS,
    "payment_records": PAYMENT_RECORDS,
    "gl_claim_status": GL_CLAIM_STATUS,
    "response_files": RESPONSE_FILES,
    "gl_pages": GL_PAGES,
    "batch_runs": BATCH_RUNS,
}

PENDING_PAYMENTS = build_schema(
    claim_id=STRING,
    member_id=STRING,
    provider_npi=STRING,
    final_payment_amount_usd=DOLLARS,
    adjudication_decision=STRING,
    network_status=STRING,
    provider_routing_number=STRING,
    provider_account_number=STRING,
)
PRICED_BATCHES = build_schema(PENDING_PAYMENTS, batch_date=DATE, ach_batch_id=STRING)
QUARANTINED_CLAIMS = build_schema(PENDING_PAYMENTS, batch_date=DATE, reason=STRING)
QUARANTINED_RESPONSES = build_schema(
    file_id=LONG, file_key=STRING, position=INT, batch_date=DATE, reason=STRING
)
QUARANTINED_PAGES = build_schema(page_id=LONG, request_date=DATE, reason=STRING)
GL_ENTRIES = build_schema(
    page_id=LONG,
    position=INT,
    accounting_date=DATE,
    description=STRING,
    provider_npi=STRING,
    entered_debit=LEDGER_AMOUNT,
    entered_credit=LEDGER_AMOUNT,
)
PROCESSED_LEDGER_PAGES = build_schema(
    page_id=LONG,
    accounting_date=DATE,
    new_lines=LONG,
    is_quarantined=BOOLEAN,
    loaded_at=UTC_TIMESTAMP,
    load_no=INT,
)
LEDGER_LOADS = build_schema(
    loaded_at=UTC_TIMESTAMP,
    accounting_date=DATE,
    new_lines=LONG,
    stored_lines=LONG,
    gl_amount=LEDGER_TOTAL,
    variance_usd=LEDGER_VARIANCE,
    exception_count=LONG,
    quarantined_pages=LONG,
    load_no=INT,
)
RESPONSES = build_schema(
    file_id=LONG,
    position=INT,
    batch_date=DATE,
    received_at=UTC_TIMESTAMP,
    claim_id=STRING,
    is_rejection=BOOLEAN,
    settlement_date=DATE,
    rejection_code=STRING,
)
PROCESSED_RESPONSE_FILES = build_schema(
    file_id=LONG, batch_date=DATE, swept_at=UTC_TIMESTAMP, sweep_no=INT
)
PAYMENT_CHANGES = build_schema(
    swept_at=UTC_TIMESTAMP,
    batch_date=DATE,
    claim_id=STRING,
    status_before=STRING,
    status_after=STRING,
    settlement_date=DATE,
    rejection_reason=STRING,
    manual_reviews=LONG,
    sweep_no=INT,
)
MANUAL_REVIEWS = build_schema(
    file_id=LONG,
    position=INT,
    batch_date=DATE,
    claim_id=STRING,
    rejection_code=STRING,
    provider_npi=STRING,
    final_payment_amount_usd=DOLLARS,
)
PROVIDER_DEBTS = build_schema(
    provider_npi=STRING,
    net_amount=DOLLAR_TOTAL,
    debt_before=DOLLAR_TOTAL,
    debt_after=DOLLAR_TOTAL,
    batch_date=DATE,
)
REISSUES = build_schema(
    claim_id=STRING,
    provider_npi=STRING,
    outcome=STRING,
    final_payment_amount_usd=DOLLARS,
    provider_routing_number=STRING,
    provider_account_number=STRING,
    ach_batch_id=STRING,
    batch_date=DATE,
)
VARIANCES = build_schema(
    payment_date=DATE,
    provider_npi=STRING,
    paid_amount=DOLLAR_TOTAL,
    gl_amount=LEDGER_TOTAL,
    variance_usd=LEDGER_VARIANCE,
    status=STRING,
)
VARIANCE_REPORT = build_schema(VARIANCES, reconciled_at=UTC_TIMESTAMP)
PAYMENT_FACT = build_schema(
    payment_id=STRING,
    claim_id=STRING,
    member_id=STRING,
    provider_npi=STRING,
    final_payment_amount_usd=UNROUNDED_AMOUNT,
    adjudication_decision=STRING,
    payment_batch_date=DATE,
    ach_batch_id=STRING,
    payment_status=STRING,
    settlement_date=DATE,
    rejection_reason=STRING,
    gl_reconciliation_status=STRING,
    gl_posting_date=DATE,
    variance_amount_usd=DOLLARS,
    _loaded_at=UTC_TIMESTAMP,
)
FINANCE_SUMMARY = build_schema(
    batch_date=DATE,
    ach_batch_id=STRING,
    claim_count=LONG,
    provider_count=LONG,
    total_amount=DOLLAR_TOTAL,
    subject=STRING,
    review_count=LONG,
    alert_count=LONG,
    waiting_rows=LONG,
    outcome=STRING,
    failure=STRING,
)
