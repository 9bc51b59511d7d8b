"""Helpers for collecting results and comparing them regardless of row order."""

import json
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def connect_duckdb(directory: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet file in the directory."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(directory).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


@contextmanager
def computed_ahead(
    request, test: Callable, compute: Callable
) -> Iterator[dict[str, Future]]:
    """Submit `compute(name)` to a thread pool for each selected case of a parametrized test.

    Query planning dominates the runtime of small jobs, so running them concurrently is faster.
    """
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.obj is test
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    try:
        yield {name: pool.submit(compute, name) for name in names}
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def plans_run(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that captures the physical plan of each write, collect or count in the block."""
    df_class, plans = type(spark.range(0)), []

    def capture_plan(action: Callable) -> Callable:
        def wrapper(df: DataFrame) -> object:
            query_execution = df._jdf.queryExecution()
            plans.append(
                spark._jvm.PythonSQLUtils.explainString(query_execution, "formatted")
            )
            return action(df)

        return wrapper

    actions = {
        "collect": capture_plan(df_class.collect),
        "count": capture_plan(df_class.count),
    }
    with patch.multiple(
        df_class, write=property(capture_plan(df_class.write.fget)), **actions
    ):
        yield plans


def records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = [tuple(row.values()) for row in records(df.select(*columns or df.columns))]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables are equal as multisets of rows.

    Floats are compared to nine significant digits, and `content` is compared as parsed JSON.
    """
    assert actual.column_names == expected.column_names
    actual_rows = _to_multiset(actual)
    expected_rows = _to_multiset(expected)
    missing = list(expected_rows - actual_rows)
    extra = list(actual_rows - expected_rows)
    assert (missing[:3], extra[:3]) == (
        [],
        [],
    ), f"{len(missing)} missing, {len(extra)} surplus"


def _to_multiset(table: pa.Table) -> Counter:
    return Counter(
        tuple(_normalize_value(*item) for item in row.items())
        for row in table.to_pylist()
    )


def _normalize_value(column: str, value: object) -> object:
    if isinstance(value, float):
        return Decimal(f"{value:.9g}")
    if column == "content" and value is not None:
        try:
            return json.dumps(json.loads(value), sort_keys=True)
        except ValueError:
            return value
    return value
