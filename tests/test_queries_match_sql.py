"""Compare each query that has an exact result with its reference SQL on sample, edge-case and empty datasets.

The edge-case dataset runs with large-cluster Spark settings so that both query planning strategies are covered.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from remitflow.queries.catalog import discover_queries
from tests.awkward import generate_edge_case_tables
from tests.crosscheck import assert_matches_sql, get_reference_sql
from tests.rows import LARGE_DATA_CONF, NO_SAMPLES_REASON, get_sample_dir, write_tables

QUERIES = discover_queries()


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    return {
        "sample": get_sample_dir(),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield futures for the selected test cases. Query planning dominates small jobs, so they run concurrently."""
    large_data_session = spark.newSession()
    for setting in LARGE_DATA_CONF.items():
        large_data_session.conf.set(*setting)

    def run_query(data, name):
        return QUERIES[name](
            large_data_session if data == "awkward" else spark, folders[data]
        ).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["data"], case["name"]): pool.submit(run_query, **case)
        for case in cases
        if folders[case["data"]]
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if get_reference_sql(query)]
)
@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_query_matches_reference_sql(results, folders, data, name):
    assert folders[data], NO_SAMPLES_REASON
    assert_matches_sql(
        results[data, name].result(), get_reference_sql(QUERIES[name]), folders[data]
    )


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if not get_reference_sql(query)]
)
@pytest.mark.parametrize("data", ["awkward", "empty"])
def test_query_without_reference_sql_returns_rows_iff_input_is_nonempty(
    results, data, name
):
    assert (results[data, name].result().num_rows > 0) == (data != "empty")
