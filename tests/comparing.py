"""Helpers to compare Spark and DuckDB results as multisets of typed rows and to inspect plans."""

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout

import duckdb
from pyspark.sql import DataFrame

from stakewatch import crosscheck

TABLES = (
    "clickstream",
    "clickstream_feed",
    "clickstream_lines",
    "score_requests",
    "tuning_trials",
    "trial_scores",
)
_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in TABLES:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        float(f"{value:.9g}") for value in row if isinstance(value, float)
    ]


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-11)
    return a == b


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates. Floats use a 1e-11 tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that the schema and rows match the named reference query run on ``data_dir``."""
    with connect(data_dir) as connection:
        expected = connection.sql(crosscheck.load_sql_statement(query_name))
        types = [str(dtype).lower().replace(" ", "") for dtype in expected.types]
        expected_dtypes = [
            (c, _SPARK_TYPE_NAMES.get(t, t)) for c, t in zip(expected.columns, types)
        ]
        assert (
            result_df.dtypes == expected_dtypes
        ), f"{result_df.dtypes} != {expected_dtypes}"
        assert_same_rows(result_df.collect(), expected.fetchall())


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of ``df.explain`` as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def count_scanned_rows(df: DataFrame) -> int:
    """Count the rows output by Parquet scans. ``df`` must have been collected with AQE disabled."""
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    nodes = (leaves.apply(n) for n in range(leaves.size()))
    scans = (node for node in nodes if node.nodeName().startswith("Scan parquet"))
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)
