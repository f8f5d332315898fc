"""Tests that each stream matches its batch result when input is split, reordered, replayed or interrupted."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from remitflow.cli import STREAMS
from remitflow.errors import SchemaMismatchError
from remitflow.plans.store import Store
from remitflow.queries import streams_sql
from remitflow.schemas import ADJUDICATIONS, AMOUNT
from remitflow.sources.tables import Inputs
from remitflow.streaming import claims, ledger, records, responses
from remitflow.streaming.runner import open_stream
from tests.awkward import generate_edge_case_tables
from tests.crosscheck import assert_matches_sql
from tests.rows import (
    account,
    confirmation_file,
    append_input_file,
    line,
    page,
    payment,
    run,
    table,
    values,
    version,
    write_tables,
)


def queue(store, inputs):
    return claims.read_queued_claims(store, inputs.payments)


def timeouts(store, inputs):
    return responses.find_response_timeouts(store, inputs.batch_runs)


RESULTS = {
    "intake": (
        lambda store, _: claims.read_accepted_adjudications(store),
        streams_sql.STREAM_ADJUDICATION_INTAKE,
    ),
    "payment-queue": (queue, streams_sql.STREAM_PENDING_CLAIMS),
    "hourly-liability": (
        lambda store, _: claims.hourly_liability(store),
        streams_sql.STREAM_HOURLY_LIABILITY,
    ),
    "bursts": (
        lambda store, _: claims.read_reprocessing_bursts(store),
        streams_sql.STREAM_REPROCESSING_BURSTS,
    ),
    "status-updates": (
        lambda store, _: store.payments.read(),
        streams_sql.STREAM_RESPONSES,
    ),
    "response-watch": (timeouts, streams_sql.STREAM_CONFIRMATION_TIMEOUTS),
    "rejection-watch": (
        lambda store, _: responses.find_rejection_alerts(store),
        streams_sql.STREAM_REJECTION_ALERTS,
    ),
    "reconciliation": (
        lambda store, _: ledger.get_live_report_table(store).read(),
        streams_sql.STREAM_GL_RECONCILIATION,
    ),
    "record-merge": (
        lambda store, _: records.record_states(store).read(),
        streams_sql.STREAM_PAYMENT_RECORDS,
    ),
}


def run_stream_to_completion(store, folder, job):
    start_query, streaming_tables, static_tables = STREAMS[job]
    inputs = Inputs.from_folder(store.spark, folder)
    stream_dfs = [
        open_stream(store.spark, folder, name, files_per_batch=1)
        for name in streaming_tables
    ]
    start_query(
        store, *stream_dfs, *(getattr(inputs, name) for name in static_tables)
    ).awaitTermination()


def delete_last_commit(store):
    """Delete the latest checkpoint commit to simulate a crash between a micro-batch's writes and its commit."""
    (commits_dir,) = Path(store.path("checkpoints")).glob("*/commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def run_in_instalments(spark, folder, job):
    """Deliver streaming input in three chunks, with a restart, replay and (for some jobs) compaction before the last."""
    tables, (_, streaming_tables, _) = generate_edge_case_tables(seed=3), STREAMS[job]
    store = Store(spark, folder / "store")
    data_dir = folder / "data"
    write_tables(
        data_dir,
        **{
            name: rows[::3] if name in streaming_tables else rows
            for name, rows in tables.items()
        },
    )
    inputs = Inputs.from_folder(spark, str(data_dir))
    if job == "status-updates":
        store.adopt_payments(inputs.payments)
    for chunk_index in (1, 2):
        for name in streaming_tables:
            append_input_file(data_dir, name, tables[name][chunk_index::3])
        run_stream_to_completion(store, str(data_dir), job)
        delete_last_commit(store)
        if chunk_index == 1 and job in ("payment-queue", "bursts"):
            claims.compact(store, inputs.payments)
    return RESULTS[job][0](store, inputs).toArrow(), data_dir


@pytest.fixture(scope="module")
def final_tables(spark, tmp_path_factory):
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {
            job: pool.submit(
                run_in_instalments, spark, tmp_path_factory.mktemp(job), job
            )
            for job in STREAMS
        }


@pytest.mark.parametrize("job", STREAMS)
def test_interrupted_stream_matches_batch_result(final_tables, job):
    result, data_dir = final_tables[job].result()
    assert result.num_rows > 0
    assert_matches_sql(result, RESULTS[job][1], data_dir)


def test_payment_queue_excludes_superseded_versions_and_paid_claims(
    spark, store, tmp_path
):
    data_dir = write_tables(
        tmp_path / "data",
        adjudications=[version("C1"), version("C2")],
        provider_accounts=[account()],
    )
    append_input_file(
        data_dir, "adjudications", [version("C1", None, "2024-01-17 09:00")]
    )
    run_stream_to_completion(store, data_dir, "payment-queue")
    append_input_file(
        data_dir,
        "adjudications",
        [
            version("C1", "5", "2024-01-16 09:00"),
            version("C2", "5", "2024-01-01 09:00"),
        ],
    )
    run_stream_to_completion(store, data_dir, "payment-queue")
    assert values(
        queue(store, Inputs.from_folder(spark, data_dir)), "claim_id", AMOUNT
    ) == [("C2", "100")]

    append_input_file(data_dir, "payments", [payment("C2")])
    run_stream_to_completion(store, data_dir, "payment-queue")
    assert queue(store, Inputs.from_folder(spark, data_dir)).isEmpty()


def count_rows_written(store, data_dir, job):
    existing_files = set(Path(store.root).rglob("*.parquet"))
    run_stream_to_completion(store, data_dir, job)
    return sum(
        pq.read_metadata(path).num_rows
        for path in set(Path(store.root).rglob("*.parquet")) - existing_files
    )


@pytest.mark.parametrize(
    "job", ["intake", "payment-queue", "hourly-liability", "bursts"]
)
def test_small_micro_batch_has_bounded_write_amplification(store, tmp_path, job):
    versions = [version(f"C{n % 5000}", str(n)) for n in range(15000)]
    data_dir = write_tables(
        tmp_path / "data", provider_accounts=[account()], adjudications=versions
    )
    assert count_rows_written(store, data_dir, job) >= 5000
    append_input_file(
        data_dir,
        "adjudications",
        [version(f"C{n}", at="2024-01-15 11:00") for n in range(100)],
    )
    assert 100 <= count_rows_written(store, data_dir, job) <= 200


def test_responses_rewrite_only_changed_partitions(spark, store, tmp_path):
    days = ["2024-01-15", "2024-01-16", "2024-01-17"]
    store.adopt_payments(
        table(
            spark, "payments", [payment(f"C{n}", day=days[n % 3]) for n in range(3000)]
        )
    )
    data_dir = write_tables(
        tmp_path / "data", response_files=[confirmation_file(1, [("C0", "2024-01-17")])]
    )
    assert count_rows_written(store, data_dir, "status-updates") == 1 + 1000
    noop_files = [
        confirmation_file(2, [("C0", "2024-01-17")]),
        confirmation_file(3, [("unknown", None)], days[1]),
    ]
    append_input_file(data_dir, "response_files", noop_files)
    assert count_rows_written(store, data_dir, "status-updates") == 2


def test_response_timeout_is_reported_only_after_deadline(spark, store, tmp_path):
    run_stream_to_completion(
        store,
        write_tables(tmp_path / "data", payments=[payment("C1")]),
        "response-watch",
    )
    runs_df = table(spark, "batch_runs", [run(submitted="2024-01-15 16:00")])
    assert responses.find_response_timeouts(
        store, runs_df, datetime(2024, 1, 16, 4)
    ).isEmpty()
    assert values(
        responses.find_response_timeouts(store, runs_df, datetime(2024, 1, 16, 5)),
        "outcome",
    ) == ["UNANSWERED"]


def test_late_arriving_row_merges_two_multi_day_bursts(store, tmp_path):
    rows = [
        version("C1", at=f"{date(2024, 1, day)} {hour:02}:00")
        for day in range(1, 10)
        for hour in (0, 8, 16)
    ]
    late_row = rows.pop(13)
    data_dir = write_tables(tmp_path / "data", adjudications=rows)
    run_stream_to_completion(store, data_dir, "bursts")
    assert values(claims.read_reprocessing_bursts(store), "version_count") == [13, 13]
    append_input_file(data_dir, "adjudications", [late_row])
    run_stream_to_completion(store, data_dir, "bursts")
    assert values(
        claims.read_reprocessing_bursts(store), "first_at", "version_count"
    ) == [("2024-01-01 00:00:00", 27)]


def test_streams_quarantine_invalid_records(spark, store, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        adjudications=[
            version("C1", None),
            version("C1", None),
            version("C2", None, decision="DENIED"),
        ],
        response_files=[confirmation_file(1, "{")],
        gl_pages=[page(1, "{}"), page(2, [line("C1")])],
    )
    store.adopt_payments(table(spark, "payments", [payment("C1")]))
    for job in ("intake", "status-updates", "reconciliation"):
        run_stream_to_completion(store, data_dir, job)
    assert values(claims.get_quarantine_table(store).read(), "claim_id", "reason") == [
        ("C1", "MISSING_AMOUNT")
    ]
    assert values(store.quarantined_responses.read(), "file_id", "reason") == [
        (1, "MALFORMED_JSON")
    ]
    assert values(store.quarantined_pages.read(), "page_id", "reason") == [
        (1, "ERROR_PAGE")
    ]
    assert any(
        Path(store.path("checkpoints/reconciliation/state")).rglob("*.changelog")
    )


def write_feed(spark, folder, amount_col):
    versions_df = table(spark, "adjudications", [version("A")]).withColumn(
        AMOUNT, amount_col
    )
    versions_df.coalesce(1).write.parquet(f"{folder}/adjudications.parquet")
    table(spark, "provider_accounts", [account()]).write.parquet(
        f"{folder}/provider_accounts.parquet"
    )


def test_claim_streams_preserve_decimal_precision_and_round_once(
    spark, store, tmp_path
):
    write_feed(spark, tmp_path, lit("1.005010").cast("decimal(18,6)"))
    for job in ("intake", "payment-queue", "hourly-liability"):
        run_stream_to_completion(store, str(tmp_path), job)
    assert claims.read_accepted_adjudications(store).first()[AMOUNT] == Decimal(
        "1.005010"
    )
    assert claims.read_queued_claims(store, table(spark, "payments", [])).first()[
        AMOUNT
    ] == Decimal("1.01")
    assert claims.hourly_liability(store).first().payable_amount == Decimal("1.01")


def test_open_stream_rejects_floating_point_amounts(spark, tmp_path):
    write_feed(spark, tmp_path, lit(1.005))
    with pytest.raises(SchemaMismatchError, match=AMOUNT):
        open_stream(spark, str(tmp_path), "adjudications")


def test_open_stream_uses_declared_schema_for_empty_source(spark, tmp_path):
    (tmp_path / "adjudications.parquet").mkdir()
    assert open_stream(spark, str(tmp_path), "adjudications").schema == ADJUDICATIONS
