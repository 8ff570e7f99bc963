"""Helpers to write small input tables and to compare results."""

import importlib
import importlib.util
import io
import math
import uuid
from contextlib import contextmanager, redirect_stdout
from itertools import count, repeat
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallymill.cli import discover_jobs
from tallymill.sources import keyed_table
from tallymill.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
SPARK_TYPE_NAMES = {"integer": "int", "varchar": "string"}


def add_rows(data_dir, table_name, rows) -> str:
    """Append the rows to an input table as a new Parquet file and return the data directory."""
    schema = pa.schema(
        {
            column: ARROW_TYPES[dtype]
            for column, dtype in map(str.split, SCHEMAS[table_name].split(", "))
        }
    )
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    pq.write_table(table, table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def read_table_rows(data_dir, table_name) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


def collect_job_sql() -> dict[str, str]:
    """Return the reference SQL by job name, for jobs that define it in a sibling ``_sql`` module."""
    sql_by_job = {}
    for name, job in discover_jobs().items():
        if importlib.util.find_spec(f"{job.__module__}_sql"):
            sql_by_job[name] = getattr(
                importlib.import_module(f"{job.__module__}_sql"), name.upper(), None
            )
    return {name: sql for name, sql in sql_by_job.items() if sql}


def run_sql(sql, data_dir) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run the query in DuckDB and return its schema, with Spark type names, and its rows."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
        result = connection.sql(sql)
        dtypes = [
            SPARK_TYPE_NAMES.get(dtype, dtype)
            for dtype in (str(dtype).lower() for dtype in result.types)
        ]
        return list(zip(result.columns, dtypes)), result.fetchall()


def assert_matches_sql(df, sql, data_dir, magnitude=1):
    expected_dtypes, expected_rows = run_sql(sql, data_dir)
    assert df.dtypes == expected_dtypes
    assert_rows(df, expected_rows, magnitude)


def assert_rows(df, expected, magnitude=1):
    """Assert that the DataFrame contains exactly the expected rows, in any order.

    Doubles are compared with a tolerance for rounding error. If large terms were summed, pass their size as
    ``magnitude`` to widen the absolute tolerance to one ULP of that value.
    """
    actual = sorted(map(tuple, df.collect()), key=_row_sort_key)
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    for row, wanted in zip(actual, expected):
        assert len(row) == len(wanted) and all(
            map(_values_match, row, wanted, repeat(magnitude))
        ), f"{row} instead of {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _row_sort_key(row):
    return [repr(value) for value in row if not isinstance(value, float)], repr(row)


def _values_match(value, wanted, magnitude):
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(
            value, wanted, rel_tol=1e-11, abs_tol=max(1e-13, math.ulp(magnitude))
        )
    return value == wanted


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def get_query_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


@contextmanager
def crash_at_commit(number, *, after_marker):
    """Fail the nth commit across all keyed tables, just before or just after its commit marker is written."""
    original_touch = keyed_table.touch
    commit_counter = count(1)

    def failing_touch(spark, path):
        should_crash = next(commit_counter) == number
        if after_marker or not should_crash:
            original_touch(spark, path)
        if should_crash:
            raise OSError("simulated crash")

    with patch.object(keyed_table, "touch", failing_touch), pytest.raises(
        Exception, match="simulated crash"
    ):
        yield
