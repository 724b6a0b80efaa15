"""Order-independent DataFrame assertions and query plan helpers."""

import os
from datetime import datetime

import duckdb
import pytest

from sitetally.sources.schemas import INPUT_SCHEMAS

_DUCKDB_TO_SPARK_TYPES = {"varchar": "string", "integer": "int"}


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in INPUT_SCHEMAS:
        connection.read_parquet(os.path.join(data_dir, f"{table}.parquet")).create_view(
            table
        )
    return connection


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _row_sort_key(row):
    return repr([value for value in row if not isinstance(value, float)]), [
        round(value, 6) for value in row if isinstance(value, float)
    ]


def assert_rows(df, expected):
    """Assert that `df` has exactly the expected rows, including duplicates. Floats are compared approximately."""
    actual, expected = (
        sorted(map(_normalize_value, rows), key=_row_sort_key)
        for rows in (df.collect(), expected)
    )
    assert actual == [
        tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in row
        )
        for row in expected
    ]


def _to_spark_type(duckdb_type):
    type_name = str(duckdb_type).lower()
    return (
        f"array<{_to_spark_type(type_name[:-2])}>"
        if type_name.endswith("[]")
        else _DUCKDB_TO_SPARK_TYPES.get(type_name, type_name)
    )


def assert_matches_sql(df, connection, sql):
    """Assert that `df` matches the schema and rows of a DuckDB query, which must return at least one row."""
    result = connection.sql(sql)
    assert df.dtypes == [
        (name, _to_spark_type(duckdb_type))
        for name, duckdb_type in zip(result.columns, result.types)
    ]
    expected = result.fetchall()
    assert expected
    assert_rows(df, expected)


def get_executed_plan(df):
    """Execute `df` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _iter_leaf_nodes(plan):
    for leaf in map(plan.collectLeaves().apply, range(plan.collectLeaves().size())):
        yield from (
            _iter_leaf_nodes(leaf.plan())
            if leaf.nodeName().endswith("QueryStage")
            else [leaf]
        )


def count_scanned_rows(df, folder):
    """Execute `df` and count the rows its Parquet scans read from `folder`, before any filter."""
    df.collect()
    leaves = _iter_leaf_nodes(df._jdf.queryExecution().executedPlan().executedPlan())
    scans = [leaf for leaf in leaves if leaf.nodeName().startswith("Scan parquet")]
    matching_scans = [
        scan
        for scan in scans
        if folder in scan.relation().location().rootPaths().mkString()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in matching_scans)
