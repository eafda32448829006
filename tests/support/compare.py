"""Helpers for comparing job output with independently computed reference results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from wardflow.sqltext import load_statement


def connect(data_dir):
    """Return a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def run_sql(data_dir, sql):
    return connect(data_dir).sql(sql).to_arrow_table()


def collect_rows(result):
    """Return the rows of a DataFrame or an Arrow table as tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _flatten(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return [len(value)] + [leaf for item in value for leaf in _flatten(item)]
    return [value]


def _sort_key(leaves):
    non_float_key = ["" if isinstance(leaf, float) else repr(leaf) for leaf in leaves]
    return non_float_key, [
        f"{leaf + 0.0:.7g}" for leaf in leaves if isinstance(leaf, float)
    ]


def _values_match(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return type(a) is type(b) and a == b


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, with a tolerance of 1e-9 for floats."""
    actual, expected = (
        sorted(map(_flatten, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"got {actual_row[1:]}, expected {expected_row[1:]} ({len(actual)}/{len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _normalize_type(dtype):
    if pa.types.is_list(dtype):
        return [_normalize_type(dtype.value_type)]
    return "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same column names, column types and rows."""
    actual_schema, expected_schema = (
        [(f.name, _normalize_type(f.type)) for f in t.schema]
        for t in (actual, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"got {actual_schema}, expected {expected_schema}"
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def assert_matches_sql(result_df, statement_name, data_dir):
    assert_same_table(
        result_df.toArrow(), run_sql(data_dir, load_statement(statement_name))
    )
