"""Builders for small input tables. All claims, members, providers and bank numbers are synthetic."""

import json
import os
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, DecimalType, TimestampNTZType

from remitflow.operators.ordered import MAX_GROUP_ROWS_CONF
from remitflow.schemas import INPUT_TABLES
from remitflow.sources.tables import Inputs

DAY = date(2024, 1, 15)
ROUTING = "012345672"
NO_SAMPLES_REASON = (
    "set TEST_DATA_DIR to the folder that holds the sample tables under sf0.01"
)

# Force small tables through the large-data code paths: many tasks, split groups and shuffle joins.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    MAX_GROUP_ROWS_CONF: "1",
}

_PARSERS = {
    DecimalType: Decimal,
    DateType: date.fromisoformat,
    TimestampNTZType: datetime.fromisoformat,
}


def get_sample_dir():
    """Return the directory of the medium-sized sample tables, if TEST_DATA_DIR is set."""
    return os.environ.get("TEST_DATA_DIR") and str(
        Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"
    )


def version(
    claim,
    amount="100",
    at="2024-01-15 10:00",
    provider="P1",
    decision="APPROVED",
    member="M1",
    network="IN",
):
    return (claim, member, provider, amount, decision, network, at)


def account(provider="P1", number="12345", routing=ROUTING):
    return (provider, routing, number)


def payment(
    claim,
    amount="100",
    day=DAY,
    provider="P1",
    status="SUBMITTED",
    member="M1",
    settled=None,
    reason=None,
):
    return (
        claim,
        member,
        provider,
        amount,
        "APPROVED",
        day,
        batch_id(day),
        status,
        settled,
        reason,
    )


def record(claim, day=DAY, at=None, status="SUBMITTED", settled=None, reason=None):
    return (claim, day, batch_id(day), status, settled, reason, at or f"{day} 20:00")


def mark(claim, day=DAY, status="MATCHED", posted=None, variance="0"):
    return (claim, day and batch_id(day), status, posted, variance)


def run(day=DAY, submitted=None, reconciled=None, started=None):
    return (day, f"scheduled__{day}", started or f"{day} 14:00", submitted, reconciled)


def batch_id(day):
    return f"ACH_{str(day).replace('-', '')}_schedule"


def confirmation_file(file_id, claims, day=DAY, at="2024-01-16 09:00"):
    """Build a confirmation file row. `claims` is a list of (claim ID, settlement date) pairs or a raw body."""
    if isinstance(claims, list):
        claims = json.dumps(
            {
                "settled_claims": [
                    {"claim_id": claim, "settlement_date": settlement_date}
                    for claim, settlement_date in claims
                ]
            }
        )
    return (
        file_id,
        f"confirmations/{day}/ACH_{str(day).replace('-', '')}_CONFIRM.json",
        at,
        claims,
    )


def rejection_file(file_id, claims, day=DAY, at="2024-01-16 09:00"):
    """Build a rejection file row. `claims` is a list of (claim ID, rejection code) pairs or a raw body."""
    if isinstance(claims, list):
        claims = json.dumps(
            {
                "rejected_claims": [
                    {"claim_id": claim, "rejection_code": code}
                    for claim, code in claims
                ]
            }
        )
    return (
        file_id,
        f"rejections/{day}/ACH_{str(day).replace('-', '')}_REJECT.json",
        at,
        claims,
    )


def line(claim, debit="100", day=DAY, provider="P1", credit=None):
    description = f"CLAIM PAYMENT {claim}" if claim else "CLAIM PAYMENT"
    field_names = (
        "accountingDate",
        "description",
        "reference3",
        "enteredDebit",
        "enteredCredit",
    )
    return dict(zip(field_names, (str(day), description, provider, debit, credit)))


def page(page_id, lines, day=DAY, fetch=1, number=1, more=False, at="2024-01-16 09:00"):
    """Build a `gl_pages` row. `lines` is a list of `line` results or a raw body."""
    body = (
        json.dumps({"items": lines, "hasMore": more})
        if isinstance(lines, list)
        else lines
    )
    return (page_id, fetch, day, number, at, body)


def make_arrow_table(name, rows):
    """Build an input table in Arrow format, parsing string amounts, dates and timestamps to their schema types."""
    schema = INPUT_TABLES[name]

    def parse_value(field, value):
        return (
            _PARSERS.get(type(field.dataType), str)(value)
            if isinstance(value, str)
            else value
        )

    records = [
        {
            field.name: parse_value(field, value)
            for field, value in zip(schema, row, strict=True)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows), INPUT_TABLES[name])


def make_inputs(spark, **tables):
    """Build `Inputs` from the given rows. Unspecified tables are empty."""
    return Inputs(lambda name: table(spark, name, tables.get(name, [])))


def append_input_file(folder, name, rows):
    """Add one Parquet file to an input table's directory."""
    table_dir = Path(folder) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_response_file(folder, response_file):
    """Write the body of a `response_files` row as a JSON file under its file key."""
    _, key, _, body = response_file
    (folder / key).parent.mkdir(parents=True, exist_ok=True)
    (folder / key).write_text(body.replace(", ", ",\n"))


def write_tables(folder, **tables):
    """Write the given rows to a data directory and return its path. Unspecified tables are empty."""
    for name in INPUT_TABLES:
        append_input_file(folder, name, tables.get(name, []))
    return str(folder)


def dump_store(store):
    """Return a sorted snapshot of the store: every table row with all its columns, and the text of every bank file."""
    root = Path(store.root)
    parquet_paths = [
        path
        for path in root.rglob("*.parquet")
        if "/_" not in f"/{path.relative_to(root)}"
    ]
    rows = [
        (path.parent, repr(row))
        for path in parquet_paths
        for row in pq.ParquetFile(path).read().to_pylist()
    ]
    bank_files = [(path, path.read_text()) for path in root.glob("ach/*/*.ach")]
    return sorted(
        (str(path.relative_to(root)), content) for path, content in rows + bank_files
    )


def inject_failure(monkeypatch, target, method_name, should_fail=lambda *args: True):
    """Simulate a job failure by making a method raise OSError when its positional arguments satisfy `should_fail`."""
    original = getattr(target, method_name)

    def wrapper(*args, **kwargs):
        if should_fail(*args):
            raise OSError("stopped")
        return original(*args, **kwargs)

    monkeypatch.setattr(target, method_name, wrapper)


def values(df, *columns):
    """Collect columns as a sorted list of tuples, or of scalars for one column. Decimals and dates become strings."""

    def normalize_value(value):
        if isinstance(value, Decimal):
            return f"{value.normalize():f}"
        return str(value) if isinstance(value, date) else value

    rows = [tuple(map(normalize_value, row)) for row in df.select(*columns).collect()]
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows
