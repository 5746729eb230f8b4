"""Compare a Spark result with a DuckDB query over the same data directory."""

import math
from pathlib import Path

import duckdb

_SPARK_TYPES = {"VARCHAR": "string"}


def run_sql(query, data_dir):
    """Run a DuckDB query and return its schema, using Spark type names, and its rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
            )
        result = connection.sql(query)
        dtypes = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, dtypes)), result.fetchall()


def assert_matches_sql(df, query, data_dir, *, ordered=False):
    expected_dtypes, expected_rows = run_sql(query, data_dir)
    assert df.dtypes == expected_dtypes
    assert_same_rows(df.collect(), expected_rows, ordered=ordered)


def assert_same_rows(actual, expected, *, ordered=False):
    actual = list(map(tuple, actual))
    expected = list(map(tuple, expected))
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} is not {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(row):
    return [
        (value is not None, round(value, 8) if isinstance(value, float) else value)
        for value in row
    ]


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-12)
    return got == wanted
