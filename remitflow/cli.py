"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from remitflow import policy
from remitflow.errors import BatchHeldError, RemitflowError
from remitflow.functions.dates import day_before, now, real_time
from remitflow.operators.privacy import encrypt_columns
from remitflow.operators.reconciliation import (
    SUBMITTED_ONLY,
    filter_claim_payment_lines,
    build_exception_messages,
)
from remitflow.plans.disbursement import Disbursement, catch_up
from remitflow.plans.fact import build_fact, load_fact
from remitflow.plans.ingestion import load_gl_entries
from remitflow.plans.key_rotation import KeyRotation
from remitflow.plans.payment_day import run_payment_day
from remitflow.plans.reconciliation import (
    draft_journal,
    reconcile_incrementally,
    reconcile_date,
    reconcile_period,
)
from remitflow.plans.reissue import Reissue
from remitflow.plans.responses import apply_response_files, sweep_responses
from remitflow.plans.runbook import CHECKS, run_checks
from remitflow.plans.store import Store
from remitflow.queries.catalog import (
    discover_queries,
    parse_arguments,
    get_query_summary,
)
from remitflow.session import build_session
from remitflow.sources.ledger import read_page_folder
from remitflow.sources.responses import filter_files_by_batch, read_response_folder
from remitflow.sources.tables import Inputs
from remitflow.streaming import claims, ledger, records, responses
from remitflow.streaming.runner import append_new_documents, open_stream

EXIT_REFUSED = 1
EXIT_HELD = 3
# How often a running stream polls a folder for new JSON documents.
FOLDER_POLL_SECONDS = 60

# Streaming job name -> (start function, streaming input tables, static input tables).
STREAMS = {
    "intake": (claims.start_intake, ["adjudications"], []),
    "payment-queue": (
        claims.start_payment_queue,
        ["adjudications"],
        ["provider_accounts"],
    ),
    "hourly-liability": (claims.start_hourly_liability, ["adjudications"], []),
    "bursts": (claims.start_burst_detection, ["adjudications"], []),
    "status-updates": (responses.start_status_updates, ["response_files"], []),
    "response-watch": (
        responses.start_response_watch,
        ["payments", "response_files"],
        [],
    ),
    "rejection-watch": (
        responses.start_rejection_watch,
        ["response_files"],
        ["payments", "provider_accounts"],
    ),
    "reconciliation": (ledger.start_reconciliation, ["gl_pages"], ["payments"]),
    "record-merge": (records.start_record_merge, ["payment_records"], []),
}

Command = Callable[[SparkSession, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 3 for a held batch, 1 for any other `RemitflowError`."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {get_query_summary(query)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("remitflow").setLevel(logging.INFO)
    try:
        args.run(spark or build_session(), args)
    except RemitflowError as error:
        print(error, file=sys.stderr)
        return EXIT_HELD if isinstance(error, BatchHeldError) else EXIT_REFUSED
    return 0


def _open(spark: SparkSession, args: argparse.Namespace) -> tuple[Store, Inputs]:
    """Open the store and the inputs. The store's payments table, if it exists, overrides the input one."""
    store = Store(spark, args.store, args.store_key)
    if args.format == "catalog":
        inputs = Inputs.from_catalog(spark, args.data)
    else:
        inputs = Inputs.from_folder(spark, args.data, args.format)
    return store, store.live(inputs.replacing(**_read_document_folders(spark, args)))


def _open_with_payments(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[Store, Inputs]:
    """Like `_open`, but also initialize the store's payments table from the input payments."""
    store, inputs = _open(spark, args)
    store.adopt_payments(inputs.payments)
    return store, store.live(inputs)


def _read_document_folders(
    spark: SparkSession, args: argparse.Namespace
) -> dict[str, DataFrame]:
    """Read the current contents of the configured JSON document folders, keyed by table name."""
    readers = {
        "response_files": (read_response_folder, args.response_folder),
        "gl_pages": (read_page_folder, args.ledger_folder),
    }
    return {
        table: reader(spark, folder)
        for table, (reader, folder) in readers.items()
        if folder
    }


def _read_key(path: str) -> bytes:
    return Path(path).read_bytes()


def _get_statuses(args: argparse.Namespace) -> Sequence[str]:
    return policy.ACTIVE_STATUSES if args.count_settled else SUBMITTED_ONLY


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=60)


def _build_originator(args: argparse.Namespace) -> policy.Originator:
    return policy.Originator(
        args.company_id, args.company_name, args.payer_tag, args.uniform_width
    )


def _run_payment_day(spark: SparkSession, args: argparse.Namespace) -> None:
    """Disburse payments for one date, apply responses, reconcile and write the finance summary."""
    store, inputs = _open(spark, args)
    payer = _build_originator(args)
    run_payment_day(
        store,
        inputs,
        args.date,
        args.run_id,
        args.clock,
        payer,
        args.latest_first,
        args.net_debts,
    )
    store.finance_summary.read([args.date]).show(truncate=False, vertical=True)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill disbursements for every business day in a date range."""
    store, inputs = _open(spark, args)
    payer = _build_originator(args)
    payments_df = catch_up(
        store,
        inputs,
        args.first,
        args.last,
        args.clock,
        payer,
        args.latest_first,
        args.net_debts,
    )
    payments_df.groupBy("payment_batch_date").count().orderBy(
        "payment_batch_date"
    ).show()


def _release_held_batch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Send a held batch without repricing it, using only data in the store."""
    Disbursement(Store(spark, args.store, args.store_key), [args.date]).send(
        args.clock, _build_originator(args)
    )


def _reissue(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reissue returned claim payments in a separate batch."""
    store, inputs = _open(spark, args)
    Reissue(store, args.date).run(
        inputs, args.run_id, args.clock, _build_originator(args)
    )
    store.reissues.read([args.date]).groupBy("outcome").count().orderBy(
        "outcome"
    ).show()


def _run_checks(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report the issues to resolve between a payment day and the next batch."""
    store, inputs = _open(spark, args)
    _write_or_show(
        run_checks(store, inputs, args.date, args.next_date, args.only or CHECKS),
        args.output,
    )


def _apply_responses(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update the stored payments from the response files for one batch date or all dates."""
    store, inputs = _open_with_payments(spark, args)
    files_df = inputs.response_files
    apply_response_files(
        store, filter_files_by_batch(files_df, args.date) if args.date else files_df
    )


def _sweep_responses(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply the response files received since the last sweep and log the changes."""
    store, inputs = _open_with_payments(spark, args)
    sweep_responses(store, inputs.response_files, now(args.clock))


def _reconcile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reconcile the stored payments for a date (yesterday by default) or a date range."""
    (store, inputs), run_time = _open_with_payments(spark, args), now(args.clock)
    day = args.date or day_before(run_time)
    if args.through:
        reconcile_period(
            store,
            inputs.payments,
            inputs.gl_pages,
            run_time,
            (day, args.through),
            _get_statuses(args),
        )
    else:
        report_df = reconcile_date(
            store, inputs.payments, inputs.gl_pages, run_time, day, _get_statuses(args)
        )
        build_exception_messages(report_df).orderBy(
            "variance_usd", ascending=False
        ).select("message").show(truncate=False)


def _load_ledger(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load new ledger pages and reconcile every date that has new lines."""
    store, inputs = _open(spark, args)
    reconcile_incrementally(
        store, inputs.payments, inputs.gl_pages, now(args.clock), _get_statuses(args)
    )


def _draft_journal(spark: SparkSession, args: argparse.Namespace) -> None:
    """Draft the journal pages that adjust the ledger to match the stored payments."""
    store, inputs = _open(spark, args)
    load_gl_entries(store, inputs.gl_pages, now(args.clock))
    draft_journal(
        store,
        inputs.payments,
        filter_claim_payment_lines(store.gl_entries.read()),
        args.date,
    )


def _load_fact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the payment fact table incrementally, or run a full rebuild."""
    store, inputs = _open(spark, args)
    if args.full:
        build_fact(store, inputs, now(args.clock))
    else:
        load_fact(store, inputs, now(args.clock), args.lookback_days)


def _rotate_key(spark: SparkSession, args: argparse.Namespace) -> None:
    """Re-encrypt all member ids in an encrypted store with a new key."""
    KeyRotation(spark, args.store, args.old_key, args.new_key).run()


def _encrypt_payments(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store a copy of the payments with encrypted member ids."""
    store, inputs = _open(spark, args)
    store.save(
        "protected_payments",
        encrypt_columns(inputs.payments, ["member_id"], args.key_file),
    )


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job over Parquet tables or folders of JSON documents, once or at an interval."""
    start_query, streaming_tables, static_tables = STREAMS[args.job]
    store, inputs = (
        _open_with_payments if start_query is responses.start_status_updates else _open
    )(spark, args)
    inbox_path = store.path(f"inbox/{args.job}")

    def ingest_documents() -> list[str]:
        documents = {
            table: df
            for table, df in _read_document_folders(spark, args).items()
            if table in streaming_tables
        }
        for table, df in documents.items():
            append_new_documents(df, inbox_path, table)
        return list(documents)

    inbox_tables = ingest_documents()
    streams = [
        open_stream(spark, inbox_path if table in inbox_tables else args.data, table)
        for table in streaming_tables
    ]
    query = start_query(
        store,
        *streams,
        *(getattr(inputs, table) for table in static_tables),
        every=args.every,
    )
    while not query.awaitTermination(FOLDER_POLL_SECONDS):
        ingest_documents()


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rid the tables of the payment-queue and bursts streams of superseded rows and paid claims."""
    store, inputs = _open(spark, args)
    claims.compact(store, inputs.payments)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query, and write its result as Parquet or show its first rows."""
    query = discover_queries()[args.name]
    inputs = Inputs.from_folder(spark, args.data)
    if args.store:
        store = Store(spark, args.store, args.store_key)
        store.require_payments()
        inputs = store.live(inputs)
    _write_or_show(
        query(spark, inputs, **parse_arguments(query, args.set)), args.output
    )


def _build_parser() -> argparse.ArgumentParser:
    key_options = argparse.ArgumentParser(add_help=False)
    key_options.add_argument(
        "--store-key",
        type=_read_key,
        metavar="FILE",
        help="32 raw bytes that encrypt the member ids",
    )
    store_options = argparse.ArgumentParser(add_help=False, parents=[key_options])
    store_options.add_argument(
        "--store",
        required=True,
        help="folder in which the jobs keep their tables and files",
    )
    store_options.add_argument(
        "--clock",
        type=datetime.fromisoformat,
        default=real_time,
        help="default: the real time",
    )
    job_options = argparse.ArgumentParser(add_help=False, parents=[store_options])
    job_options.add_argument(
        "--data", required=True, help="folder or catalog namespace of the input tables"
    )
    job_options.add_argument(
        "--format",
        default="parquet",
        choices=["parquet", "orc", "json", "csv", "catalog"],
    )
    job_options.add_argument(
        "--response-folder",
        help="take the response files from this folder of JSON documents",
    )
    job_options.add_argument(
        "--ledger-folder",
        help="take the ledger pages from this folder of JSON documents",
    )
    date_options = argparse.ArgumentParser(add_help=False)
    date_options.add_argument("--date", type=date.fromisoformat, required=True)
    run_options = argparse.ArgumentParser(add_help=False, parents=[date_options])
    run_options.add_argument(
        "--run-id",
        default="manual__",
        help="its first eight characters end the batch id",
    )
    status_options = argparse.ArgumentParser(add_help=False)
    status_options.add_argument(
        "--count-settled", action="store_true", help="count settled payments as paid"
    )
    payer_options = argparse.ArgumentParser(add_help=False)
    for option in ("--company-id", "--company-name", "--payer-tag"):
        payer_options.add_argument(
            option, required=True, help="as agreed with the bank"
        )
    payer_options.add_argument(
        "--uniform-width",
        action="store_true",
        help="make all records 94 characters wide",
    )
    rule_options = argparse.ArgumentParser(add_help=False)
    rule_options.add_argument(
        "--latest-first",
        action="store_true",
        help="pay a claim only if its newest version is payable",
    )
    rule_options.add_argument(
        "--net-debts",
        action="store_true",
        help="net negative totals against later transfers",
    )

    parser = argparse.ArgumentParser(
        prog="remitflow", description="Claim payments and ledger reconciliation."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(
        name: str, handler: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command(
        "payment-day",
        _run_payment_day,
        job_options,
        run_options,
        payer_options,
        rule_options,
    )
    add_command(
        "release", _release_held_batch, store_options, date_options, payer_options
    )
    add_command("reissue", _reissue, job_options, run_options, payer_options)

    backfill_parser = add_command(
        "catch-up", _backfill, job_options, payer_options, rule_options
    )
    backfill_parser.add_argument("--first", type=date.fromisoformat, required=True)
    backfill_parser.add_argument("--last", type=date.fromisoformat, required=True)

    checks_parser = add_command("checks", _run_checks, job_options, date_options)
    checks_parser.add_argument("--next-date", type=date.fromisoformat, required=True)
    checks_parser.add_argument("--only", action="append", choices=CHECKS)
    checks_parser.add_argument("--output", help="new folder for the findings")

    add_command("apply-responses", _apply_responses, job_options).add_argument(
        "--date", type=date.fromisoformat
    )
    add_command("sweep-responses", _sweep_responses, job_options)

    reconcile_parser = add_command("reconcile", _reconcile, job_options, status_options)
    reconcile_parser.add_argument("--date", type=date.fromisoformat)
    reconcile_parser.add_argument(
        "--through", type=date.fromisoformat, help="last date of a range"
    )
    add_command("load-ledger", _load_ledger, job_options, status_options)
    add_command("draft-journal", _draft_journal, job_options, date_options)

    fact_parser = add_command("load-fact", _load_fact, job_options)
    fact_parser.add_argument("--lookback-days", type=int, default=0)
    fact_parser.add_argument("--full", action="store_true")

    add_command("protect", _encrypt_payments, job_options).add_argument(
        "--key-file", type=_read_key, required=True, help="32 raw bytes"
    )
    rotation_parser = add_command("rotate-key", _rotate_key)
    rotation_parser.add_argument("--store", required=True)
    for option in ("--old-key", "--new-key"):
        rotation_parser.add_argument(
            option, type=_read_key, metavar="FILE", required=True, help="32 raw bytes"
        )

    stream_parser = add_command("stream", _run_stream, job_options)
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--every",
        help='keep running, with a micro-batch at this interval, such as "5 minutes"',
    )
    add_command("compact", _compact, job_options)

    query_parser = add_command("query", _run_query, key_options)
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")
    query_parser.add_argument(
        "--data", required=True, help="folder of the input tables, in Parquet"
    )
    query_parser.add_argument(
        "--store", help="take the payments from this store, which is only read"
    )
    query_parser.add_argument("--output", help="new folder for the result")
    query_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="such as as_of=2024-05-01",
    )
    return parser
