"""Helpers for comparing query results against DuckDB and against each other."""

import math
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the input tables in ``data_dir`` and return the result."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in statement:
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and with a tolerance for doubles."""
    actual, expected = (_as_arrow(result) for result in (actual, expected))
    assert _columns(actual) == _columns(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _close(actual_row, expected_row), f"{actual_row!r} != {expected_row!r}"


@contextmanager
def running_ahead(request: pytest.FixtureRequest, run: Callable) -> Iterator[Callable]:
    """Submit ``run`` to a thread pool with the parameters of each selected test in the module.

    Small queries are latency-bound, so this is much faster than running them sequentially. Yields
    a function that takes the same parameters and returns the result or re-raises the exception.
    """
    tests = (test for test in request.session.items if test.module is request.module)
    param_sets = [test.callspec.params for test in tests if hasattr(test, "callspec")]
    pool = ThreadPoolExecutor(4)
    futures = {
        frozenset(params.items()): pool.submit(run, **params) for params in param_sets
    }
    try:
        yield lambda **params: futures[frozenset(params.items())].result()
    finally:
        pool.shutdown(cancel_futures=True)


def final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result if isinstance(result, pa.Table) else result.toArrow()


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(dtype: pa.DataType) -> str:
        if pa.types.is_list(dtype):
            return f"list of {dtype.value_type}"
        return "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[list]:
    columns = (
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    )
    rows = map(list, zip(*(column.to_pylist() for column in columns)))
    exact_indices = [
        i for i, field in enumerate(table.schema) if "double" not in str(field.type)
    ]
    return sorted(
        rows, key=lambda row: (repr([row[i] for i in exact_indices]), repr(row))
    )


def _close(got: object, wanted: object) -> bool:
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
