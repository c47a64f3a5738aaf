"""Comparison helpers (results as multisets of rows, doubles rounded to six places) and the test data folders.

The folder holding the sf0.001, sf0.01, sf0.1 and odd data sets comes from the TEST_DATA_DIR environment
variable; there is no default.
"""

from __future__ import annotations

import collections
import contextlib
import decimal
import io
import math
import os

import duckdb

RAW_TABLES = ("businesses", "reviewers", "reviews", "checkins", "tips", "checkin_deliveries", "listing_submissions")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def normalize(value):
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    return value


def spark_rows(df) -> collections.Counter:
    return collections.Counter(tuple(normalize(v) for v in row) for row in df.collect())


def duckdb_rows(sql: str, source_dir: str) -> collections.Counter:
    con = duckdb.connect()
    for table in RAW_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{source_dir}/{table}.parquet')")
    return collections.Counter(tuple(normalize(v) for v in row) for row in con.execute(sql).fetchall())


def assert_same_rows(actual: collections.Counter, expected: collections.Counter) -> None:
    only_actual = actual - expected
    only_expected = expected - actual
    assert not only_actual and not only_expected, (
        f"rows only in result: {list(only_actual.items())[:5]}; rows only expected: {list(only_expected.items())[:5]}"
    )


def plan_text(df, mode: str = "formatted") -> str:
    """The physical plan as ``explain`` prints it."""
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode=mode)
    return buffer.getvalue()
