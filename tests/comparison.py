"""Runs the queries' SQL statements in DuckDB and compares results regardless of row order."""

import math
from collections.abc import Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from pedalake.catalog import named_queries
from pedalake.sql_checks import load_sql

_INPUT_TABLES = [
    "trips_raw_legacy",
    "trips_raw_current",
    "landing_files",
    "trip_archives",
]


def run_sql(query_name: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in _INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(load_sql(query_name)).to_arrow_table()


@contextmanager
def running(spark, names: Iterable[str], data_dir: str) -> Iterator[dict[str, Future]]:
    """Yield an Arrow table future per named query. Queries run concurrently because planning dominates small jobs."""
    queries = named_queries()
    pool = ThreadPoolExecutor(max_workers=6)
    try:
        yield {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), queries[name]
            )
            for name in names
        }
    finally:
        pool.shutdown(cancel_futures=True)


def get_selected_names(request) -> list[str]:
    """Return the distinct values of the ``name`` parameter across the requesting module's selected tests."""
    tests = [
        test
        for test in request.session.items
        if test.module is request.module and hasattr(test, "callspec")
    ]
    return list(
        dict.fromkeys(
            test.callspec.params["name"]
            for test in tests
            if "name" in test.callspec.params
        )
    )


def rows_of(result: DataFrame | pa.Table | Iterable, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples, optionally selecting ``columns``. UTC timestamps become timezone-naive."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(
            *(result[name].to_pylist() for name in columns or result.column_names)
        )
    normalized = [
        tuple(v.replace(tzinfo=None) if isinstance(v, datetime) else v for v in row)
        for row in result
    ]
    return sorted(
        normalized,
        key=lambda row: [
            (v is not None, round(v, 6) if isinstance(v, float) else v) for v in row
        ],
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, including duplicates, with a 1e-9 tolerance for floats."""
    actual = rows_of(actual)
    expected = rows_of(expected)
    for one, other in zip(actual, expected):
        assert len(one) == len(other) and all(
            map(_is_close, one, other)
        ), f"{one} != {other}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _is_close(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
