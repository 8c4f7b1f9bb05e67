"""Compare results as multisets of rows, with a tolerance for floating-point sums."""

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame


def assert_same_rows(actual: DataFrame | Iterable, expected: Iterable) -> None:
    actual_rows, expected_rows = (
        sorted(
            map(
                _normalize_value,
                rows.collect() if isinstance(rows, DataFrame) else rows,
            ),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert _is_close(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}; {len(actual_rows)} rows against {len(expected_rows)}"
    assert len(actual_rows) == len(expected_rows)


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(sorted(value.items()))
    if isinstance(value, tuple | list):
        return tuple(map(_normalize_value, value))
    return bytes(value) if isinstance(value, bytearray) else value


def _sort_key(row: tuple) -> tuple:
    non_float_values = [value for value in row if not isinstance(value, float)]
    return repr(non_float_values), [value for value in row if isinstance(value, float)]


def _is_close(one, other) -> bool:
    if isinstance(one, tuple) and isinstance(other, tuple):
        return len(one) == len(other) and all(map(_is_close, one, other))
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
