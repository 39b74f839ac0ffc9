"""Helpers for comparing DataFrames with expected rows and DuckDB results."""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest.mock import patch

import duckdb
from pyspark.sql import DataFrame, SparkSession

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def run_duckdb_query(
    data_dir: str, sql: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Query a dataset with DuckDB and return the result's Spark-style dtypes and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        schema_rows = connection.sql(f"DESCRIBE {sql}").fetchall()
        dtypes = [
            (name, SPARK_TYPES.get(dtype, dtype.lower()))
            for name, dtype, *_ in schema_rows
        ]
        return dtypes, connection.sql(sql).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    table = df.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def get_physical_plan(df: DataFrame) -> str:
    """Return the full formatted physical plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plans of DataFrames written, inserted or collected in the block."""
    plans, df_class = [], type(spark.range(0))

    def with_plan_capture(action: Callable) -> Callable:
        def wrapper(*args, **kwargs):
            for arg in (args[0], *kwargs.values()):
                if isinstance(arg, df_class):
                    plans.append(arg._jdf.queryExecution().sparkPlan().toString())
            return action(*args, **kwargs)

        return wrapper

    actions = {
        name: with_plan_capture(getattr(df_class, name))
        for name in ("collect", "toArrow")
    }
    with (
        patch.multiple(
            df_class, write=property(with_plan_capture(df_class.write.fget)), **actions
        ),
        patch.object(SparkSession, "sql", with_plan_capture(SparkSession.sql)),
    ):
        yield plans


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple],
    expected: Iterable[tuple],
    tolerance: float = 1e-9,
) -> None:
    """Assert that rows match in any order, counting duplicates. Floats match within `tolerance`."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual,
        key=_row_sort_key,
    )
    expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _values_match(*pair, tolerance) for pair in pairs
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the column names, types and rows match the DuckDB query result."""
    expected_dtypes, expected_rows = run_duckdb_query(data_dir, sql)
    assert actual.dtypes == expected_dtypes, f"{actual.dtypes} != {expected_dtypes}"
    assert_rows_equal(actual, expected_rows)


def _row_sort_key(row: tuple) -> tuple[str, str]:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), repr(
        [round(value, 6) for value in row if isinstance(value, float)]
    )


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=1e-12)
    return actual == expected
