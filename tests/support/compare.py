"""Helpers for comparing results as multisets of rows."""

from __future__ import annotations

import math
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def read_table_rows(folder: str, table_name: str) -> list[dict]:
    """Read a Parquet input table without Spark."""
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def values(df: DataFrame, *exprs: str) -> list:
    """Collect SQL expressions as tuples (or scalars for a single expression), sorted with nulls last."""
    rows = [tuple(row) for row in df.selectExpr(*exprs).collect()]
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return rows if len(exprs) > 1 else [row[0] for row in rows]


def _sort_key(row: dict) -> tuple:
    non_float_keys = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return non_float_keys, [value for value in row.values() if isinstance(value, float)]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: DataFrame | Iterable[dict]
) -> None:
    """Assert that rows and column order match, ignoring row order. Doubles are compared with a small tolerance."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert list(left) == list(right)
        mismatches = {
            name: (left[name], right[name])
            for name in left
            if not _values_equal(left[name], right[name])
        }
        assert not mismatches, f"(found, expected) = {mismatches} in {left}"
    assert len(actual) == len(expected)
