"""Helpers for comparing Spark results against DuckDB reference queries."""

from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import pytest

from remitflow.schemas import INPUT_TABLES


def get_reference_sql(query):
    """Return the reference SQL for a built-in query, or None if the query has no exact result."""
    module_name = f"{query.__module__}_sql"
    return (
        getattr(import_module(module_name), query.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


def connect(folder, **results):
    """Open a DuckDB connection with a view for each input table and each named Spark result."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        path = Path(folder) / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    for name, df in results.items():
        connection.register(name, df.toArrow())
    return connection


def assert_matches_sql(result, sql, folder):
    """Assert that the Arrow table `result` matches `sql` in columns, types and rows. Only doubles use a tolerance."""
    connection = connect(folder)
    actual = connection.from_arrow(result)
    expected = connection.sql(sql)
    assert list(zip(actual.columns, map(str, actual.types))) == list(
        zip(expected.columns, map(str, expected.types))
    )
    sort_columns = ", ".join(
        f'"{name}"'
        for name, dtype in zip(actual.columns, actual.types)
        if str(dtype) != "DOUBLE"
    )
    expected_rows = [
        tuple(
            (
                pytest.approx(value, rel=1e-9, abs=1e-9)
                if isinstance(value, float)
                else value
            )
            for value in row
        )
        for row in expected.order(sort_columns).fetchall()
    ]
    assert actual.order(sort_columns).fetchall() == expected_rows
