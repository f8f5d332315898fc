"""Tests for physical plan properties that affect performance on a large cluster."""

from datetime import datetime
from types import SimpleNamespace

import pytest

from remitflow.errors import RemitflowError
from remitflow.operators import ach, keyed
from remitflow.operators.keyed import BROADCAST_LIMIT_SETTING
from remitflow.operators.ordered import MAX_GROUP_ROWS_CONF
from remitflow.plans.fact import load_fact
from remitflow.plans.payment_day import get_pending_for_date
from remitflow.queries.catalog import discover_queries
from remitflow.session import new_temp_path, get_shared_dir
from remitflow.sinks.tables import PartitionedTable
from remitflow.sources.ledger import read_entries
from remitflow.sources.responses import read_responses
from tests.rows import (
    DAY,
    account,
    confirmation_file,
    make_inputs,
    line,
    mark,
    page,
    payment,
    record,
    table,
    values,
    version,
)


@pytest.fixture
def plan_of(spark, sample_data, capsys):
    def explain(query_name):
        discover_queries()[query_name](spark, sample_data).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_selection_pushes_down_filters_and_prunes_payment_columns(plan_of):
    plan = plan_of("submission_rows")
    pushed_filters = "".join(
        text for text in plan.splitlines() if text.startswith("PushedFilters")
    )
    assert (
        "In(adjudication_decision" in pushed_filters
        and "LessThan(adjudicated_at" in pushed_filters
    )
    assert "ReadSchema: struct<claim_id:string>" in plan


@pytest.mark.parametrize(
    "name",
    ["reconcile", "variance_causes", "gl_fetch_completeness", "response_exceptions"],
)
def test_each_document_is_parsed_once(plan_of, name):
    assert plan_of(name).count("parseJson") == 1


def test_reconcile_shuffles_pages_and_totals_once_each(plan_of):
    assert plan_of("reconcile").count("hashpartitioning") == 2


@pytest.fixture
def shuffled(configure):
    """Return a function that counts shuffled rows containing a column, with AQE and auto-broadcast disabled."""
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )

    def sum_records(node, column):
        is_matching_exchange = (
            node.nodeName() == "Exchange" and column in node.schema().fieldNames()
        )
        child_total = sum(
            sum_records(node.children().apply(i), column)
            for i in range(node.children().size())
        )
        return child_total + (
            node.metrics().apply("shuffleRecordsWritten").value()
            if is_matching_exchange
            else 0
        )

    def count_shuffled_rows(df, column):
        df.collect()
        return sum_records(df._jdf.queryExecution().executedPlan(), column)

    return count_shuffled_rows


@pytest.mark.parametrize(
    ("key_limit", "moved"), [("2", range(2, 5)), ("1", range(200, 203))]
)
def test_deduplication_shuffles_only_duplicates_within_broadcast_limit(
    spark, configure, shuffled, key_limit, moved
):
    configure({BROADCAST_LIMIT_SETTING: key_limit})
    doc_ids = [*range(200), 7, 8]
    pages_df = table(
        spark, "gl_pages", [page(doc_id, [line("C1")]) for doc_id in doc_ids]
    )
    files_df = table(
        spark,
        "response_files",
        [confirmation_file(doc_id, [("C1", None)]) for doc_id in doc_ids],
    )
    for df in (read_entries(pages_df), read_responses(files_df)):
        # During deduplication, the document body is shuffled in a column named "first".
        assert df.count() == 200 and shuffled(df, "first") in moved


def test_pending_lookup_and_insert_do_not_shuffle_payment_history(
    spark, store, shuffled, monkeypatch
):
    store.adopt_payments(
        table(spark, "payments", [payment(f"C{i}") for i in range(5000)])
    )
    versions_df = table(spark, "adjudications", [version("C1"), version("new")])
    assert (
        shuffled(
            get_pending_for_date(versions_df, store.payments.read(), DAY),
            "_lookup_claim_id",
        )
        == 1
    )

    appended_dfs = []
    monkeypatch.setattr(
        PartitionedTable, "append", lambda _, df: appended_dfs.append(df)
    )
    store.payments.insert_absent(
        table(spark, "payments", [payment("C1"), payment("new")]), ["claim_id"]
    )
    assert (
        values(appended_dfs[0], "claim_id") == ["new"]
        and shuffled(appended_dfs[0], "_lookup_claim_id") == 1
    )


@pytest.fixture
def shuffled_by_load(spark, store, shuffled, monkeypatch):
    """Return a function that counts shuffled rows containing a column when building an initial fact table load."""

    def count_shuffled_rows(column, **tables):
        counts = []
        monkeypatch.setattr(
            PartitionedTable,
            "add_partitions",
            lambda _, df, check: counts.append(shuffled(df, column)),
        )
        load_fact(store, make_inputs(spark, **tables), datetime(2024, 2, 1))
        return sum(counts)

    return count_shuffled_rows


def test_fact_load_shuffles_each_input_row_once(shuffled_by_load):
    builders = {
        "adjudications": version,
        "payment_records": record,
        "gl_claim_status": mark,
    }
    tables = {
        name: [build_row(f"C{i}") for i in range(100)]
        for name, build_row in builders.items()
    }
    assert shuffled_by_load("claim_id", **tables) == 300


def test_skewed_claim_versions_are_ranked_before_shuffle(configure, shuffled_by_load):
    configure({MAX_GROUP_ROWS_CONF: "100"})
    versions = [version("C1", str(amount)) for amount in range(1000)]
    assert (
        0
        < shuffled_by_load(
            "member_id", adjudications=versions, payment_records=[record("C1")]
        )
        < 100
    )


def test_incremental_load_does_not_shuffle_versions_outside_lookback(
    spark, store, shuffled, monkeypatch
):
    payment_dates = {f"C{i}": "2024-01-02" for i in range(200)} | {"recent": DAY}
    inputs = make_inputs(
        spark,
        adjudications=[version(claim_id) for claim_id in payment_dates],
        payment_records=[
            record(*claim_and_date) for claim_and_date in payment_dates.items()
        ],
        gl_claim_status=[
            mark(*claim_and_date) for claim_and_date in payment_dates.items()
        ],
    )
    load_fact(store, inputs, datetime(2024, 2, 1))
    upserted_dfs = []
    monkeypatch.setattr(
        PartitionedTable, "upsert", lambda _, df, key, check: upserted_dfs.append(df)
    )
    load_fact(store, inputs, datetime(2024, 2, 2), lookback_days=3)
    assert values(upserted_dfs[0], "claim_id", "gl_reconciliation_status") == [
        ("recent", "MATCHED")
    ]
    assert shuffled(upserted_dfs[0], "member_id") == 1


def test_uniqueness_check_does_not_shuffle_unique_ids(spark, shuffled, monkeypatch):
    results, original_fn = [], keyed.repeated_keys
    monkeypatch.setattr(
        keyed,
        "repeated_keys",
        lambda df, key: results.append(original_fn(df, key)) or results[-1],
    )
    keyed.require_unique(
        table(spark, "payments", [payment("C1"), payment("C2")]), "claim_id"
    )
    assert [shuffled(duplicates_df, "claim_id") for duplicates_df in results] == [0]


def test_skewed_provider_claim_ids_are_sorted_across_tasks(spark, many_tasks):
    claim_ids = [f"C{i}" for i in range(2000)]
    payments_df = table(
        spark, "payments", [*map(payment, claim_ids), payment("other", provider="P2")]
    )
    claims_df = ach.recorded_claims(
        payments_df, table(spark, "provider_accounts", [account(), account("P2")])
    )
    assert (
        max(
            len(row.claim_ids)
            for row in ach.build_sorted_claim_chunks(claims_df).collect()
        )
        < len(claim_ids) / 4
    )
    assert values(ach.build_entries_with_claim_ids(claims_df), "claim_ids") == [
        sorted(claim_ids),
        ["other"],
    ]


def test_file_arrivals_query_prunes_body_column(plan_of):
    assert "body" not in plan_of("response_file_arrivals")


@pytest.mark.parametrize(
    "name",
    [
        "monetary_unit_sample",
        "ach_entry_sequence",
        "daily_cash_in_transit",
        "gl_fifo_clearing",
        "submission_cutoff",
    ],
)
def test_ordered_queries_avoid_single_partition_nested_loops_and_python_udfs(
    plan_of, name
):
    plan = plan_of(name)
    assert not any(
        operator in plan
        for operator in ("SinglePartition", "CartesianProduct", "NestedLoop", "Python")
    )


def test_temp_paths_use_configured_shared_dir(spark):
    assert new_temp_path(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_missing_shared_dir_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RemitflowError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
