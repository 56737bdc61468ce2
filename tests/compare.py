"""Test helpers for order-insensitive row comparison and query plan inspection."""

import contextlib
import io
import math
from collections.abc import Iterable
from datetime import UTC, datetime

from pyspark.sql import DataFrame


def collect_sorted_rows(table: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Collect rows as sorted tuples, normalizing timestamps to naive UTC."""
    if isinstance(table, DataFrame):
        table = zip(*(column.to_pylist() for column in table.toArrow().columns))
    return sorted(
        (tuple(map(_normalize_value, row)) for row in table), key=_row_sort_key
    )


def assert_rows_equal(actual, expected, tolerance: float = 1e-9) -> None:
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row), f"{actual_row} != {expected_row}"
        for a, b in zip(actual_row, expected_row):
            use_tolerance = isinstance(a, float) and isinstance(b, int | float)
            is_equal = (
                math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
                if use_tolerance
                else a == b
            )
            assert is_equal, f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def explain_plan(df: DataFrame, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def scan_metric(df: DataFrame, metric_name: str) -> int:
    """Execute `df` and sum a metric over its Parquet scans. The plan must not use AQE."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(n) for n in range(leaves.size())]
    return sum(
        s.metrics().apply(metric_name).value()
        for s in scans
        if "parquet" in s.nodeName()
    )


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]
