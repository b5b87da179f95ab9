"""Comparing a query's rows with those of a DuckDB statement."""

from __future__ import annotations

import importlib.util
import json
import math
from collections.abc import Callable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tests.rows import SCHEMAS, to_naive_utc

# Columns of JSON text, whose spacing and key order are free.
_JSON_COLUMNS = {"payload", "raw_json", "body"}


def get_reference_sql(query: Callable) -> str | None:
    """The statement that stands beside a ready-made query, if SQL can express it."""
    beside = f"{query.__module__}_sql"
    if importlib.util.find_spec(beside) is None:
        return None
    return getattr(importlib.import_module(beside), query.__name__.upper(), None)


def run_duckdb_query(folder: str, statement: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as database:
        for table in SCHEMAS:
            path = Path(folder, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            database.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        result = database.sql(statement)
        return list(result.columns), result.fetchall()


def collect_records(frame: DataFrame) -> list[dict]:
    """The rows as dictionaries, with times as naive UTC whatever the machine's zone."""
    return [to_naive_utc(row) for row in frame.toArrow().to_pylist()]


def _comparable(column: str, value):
    if column in _JSON_COLUMNS and value is not None:
        try:
            return json.dumps(json.loads(value, parse_int=float), sort_keys=True)
        except ValueError:
            return value
    return value


def _sort_key(row: tuple) -> list:
    def key(value) -> tuple:
        return (value is not None, repr(value) if isinstance(value, list) else value)

    return [key(value) for value in row]


def _same(left, right) -> bool:
    if isinstance(left, float) and right is not None:
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-10)
    return left == right


def assert_rows(frame: DataFrame, expected: list[tuple]) -> None:
    """The same rows in any order. Only doubles may differ, and only by rounding error."""

    def arranged(rows) -> list[tuple]:
        return sorted(
            (tuple(map(_comparable, columns, row)) for row in rows), key=_sort_key
        )

    columns = frame.columns
    actual = arranged(row.values() for row in collect_records(frame))
    wanted = arranged(expected)
    for got, want in zip(actual, wanted):
        assert len(got) == len(want) and all(
            map(_same, got, want)
        ), f"{columns}\n{got}\n{want}"
    assert len(actual) == len(wanted), f"{len(actual)} rows instead of {len(wanted)}"


def assert_matches_sql(frame: DataFrame, folder: str, statement: str) -> None:
    columns, expected = run_duckdb_query(folder, statement)
    assert frame.columns == columns, f"{frame.columns} instead of {columns}"
    assert_rows(frame, expected)
