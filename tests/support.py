"""Test helpers for running reference SQL over a data directory and comparing results."""

import math
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from acrewatt import plain_sql
from acrewatt.sources.tables import SCHEMAS, table_path

Rows = DataFrame | pa.Table


def sample_data_dir(scale_factor: str) -> str:
    """Return the shared sample data directory for a scale factor such as `sf0.01`."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder that holds the sample tables.")
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query over the tables in a data directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(
    name: str, data_dir: str, outer_query: str = "SELECT * FROM result"
) -> pa.Table:
    """Run the library's named reference SQL statement, exposed to `outer_query` as the CTE `result`."""
    return run_sql(
        f"WITH result AS ({plain_sql.load_statement(name)}) {outer_query}", data_dir
    )


def executed_plan(rows: DataFrame) -> str:
    """Return the physical plan as text. This is the final adaptive plan if the DataFrame has been collected."""
    return rows._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def collect_records(rows: Rows) -> list[dict]:
    """Collect a DataFrame or Arrow table as a list of dicts."""
    return (rows.toArrow() if isinstance(rows, DataFrame) else rows).to_pylist()


def keyed(rows: Rows, *key_columns: str) -> dict:
    """Index rows by their key columns and assert that keys are unique. Composite keys are tuples."""
    records = collect_records(rows)
    by_key = {
        (
            row[key_columns[0]]
            if len(key_columns) == 1
            else tuple(row[key] for key in key_columns)
        ): row
        for row in records
    }
    assert len(by_key) == len(records), f"{key_columns} is not unique"
    return by_key


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that columns and rows match, ignoring row order and small floating-point differences."""
    actual, expected = (
        rows.toArrow() if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for row, expected_row in zip(
        _sort_rows(collect_records(actual)),
        _sort_rows(collect_records(expected)),
        strict=True,
    ):
        mismatches = {
            name: (row[name], expected_row[name])
            for name in row
            if not _values_match(row[name], expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {row}"


def _sort_rows(rows: Iterable[dict]) -> list[dict]:
    def sort_key(row: dict) -> tuple:
        non_float_values = [
            str(value) for value in row.values() if not isinstance(value, float)
        ]
        return non_float_values, [
            value for value in row.values() if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return type(actual) is type(expected) and actual == expected
