"""Compare results against DuckDB or plain Python, ignoring row order and floating-point rounding."""

import math
import os
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def open_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect(config={"temp_directory": ""})
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def assert_matches_sql(
    actual_df: DataFrame, sql: str, data_dir: str, may_be_empty: bool = False
) -> None:
    """Assert that `actual_df` has the same columns and rows as `sql` run in DuckDB on the tables in `data_dir`.

    Unless `may_be_empty` is set, the query must return rows so that the test cannot pass vacuously.
    """
    with open_tables(data_dir) as connection:
        expected = connection.sql(sql)
        assert actual_df.columns == expected.columns
        expected_rows = expected.fetchall()
    assert expected_rows or may_be_empty, "the statement returns no rows"
    assert_rows(actual_df, expected_rows)


def assert_rows(actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, including duplicates, comparing floats to nine significant digits."""
    rows = sorted(
        map(tuple, actual.collect() if isinstance(actual, DataFrame) else actual),
        key=_row_sort_key,
    )
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    mismatches = [
        (row, expected_row)
        for row, expected_row in zip(rows, expected)
        if not _values_equal(row, expected_row)
    ]
    assert (
        len(rows) == len(expected) and not mismatches
    ), f"{len(rows)} rows for {len(expected)}; first wrong: {mismatches[:2]}"


def run_cases_concurrently(
    request, check: Callable[..., None]
) -> Iterator[dict[tuple, Future]]:
    """Submit `check` to a thread pool for the `case` of every selected test that uses the calling fixture.

    Small queries are dominated by single-threaded planning, so this makes the suite several times faster.
    """
    cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(min(os.cpu_count(), 5))
    yield {case: pool.submit(check, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


def _row_sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [
        (math.isnan(value), round(value, 9))
        for value in row
        if isinstance(value, float)
    ]


def _values_equal(a, b) -> bool:
    if a == b:
        return True
    if isinstance(a, tuple | list) and isinstance(b, tuple | list):
        return len(a) == len(b) and all(map(_values_equal, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return False
