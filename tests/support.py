"""Helpers for building inputs and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quayside.schemas import Schema
from quayside.sources.datasets import DATASETS

START = datetime(2025, 3, 30, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after `START`."""
    return START + timedelta(seconds=seconds)


def make_arrow_table(rows: Iterable[tuple], schema: Schema) -> pa.Table:
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in schema.items()
    )
    return pa.Table.from_pylist(
        [dict(zip(schema, row, strict=True)) for row in rows], arrow_schema
    )


def make_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: Schema
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override Spark session config values and restore the originals on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


class Crash(Exception):
    """A made-up failure that stands for a job being stopped."""


@contextmanager
def crashing(owner: type, method: str, after: int = 0) -> Iterator[None]:
    """Patch a method to run normally for `after` calls, then raise `Crash` on the rest."""
    original = getattr(owner, method)
    call_counter = count()

    def call_or_crash(*args, **kwargs):
        if next(call_counter) >= after:
            raise Crash
        return original(*args, **kwargs)

    with patch.object(owner, method, call_or_crash):
        yield


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, converting timestamps to UTC."""
    return [
        tuple(
            value.astimezone(UTC) if isinstance(value, datetime) else value
            for value in row
        )
        for row in df.collect()
    ]


def run_sql(sql: str, data_dir: str | Path) -> tuple[list[str], list[tuple]]:
    """Run `sql` in DuckDB over the datasets in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in DATASETS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that two multisets of rows match. NaN equals NaN, and floats use a small tolerance."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    actual, expected = (
        sorted(map(_plain, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that a DataFrame's columns and rows match the DuckDB result for `sql`."""
    expected_columns, expected_rows = run_sql(sql, data_dir)
    assert df.columns == expected_columns
    assert_same_rows(df, expected_rows)


def _plain(row: tuple) -> tuple:
    return tuple(
        (
            value.replace(tzinfo=value.tzinfo or UTC)
            if isinstance(value, datetime)
            else value
        )
        for value in row
    )


def _sort_key(row: tuple) -> tuple:
    non_float_key = tuple(
        "" if isinstance(value, float) else repr(value) for value in row
    )
    float_key = tuple(
        (math.isnan(x), 0 if math.isnan(x) else x) for x in row if isinstance(x, float)
    )
    return non_float_key, float_key


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
