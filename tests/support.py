"""Helpers for building inputs and comparing results."""

import math
from collections.abc import Iterable

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq


def records(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def read_pandas_table(data_dir: str, table: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{table}.parquet")


def write_test_table(
    data_dir: str, table: str, rows: Iterable[dict], output_dir
) -> str:
    """Write rows to ``output_dir`` as Parquet using the given table's schema. Missing fields are null."""
    schema = pq.read_schema(f"{data_dir}/{table}.parquet")
    output_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema), output_dir / f"{table}.parquet"
    )
    return str(output_dir)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both inputs contain the same rows in any order, comparing floats within ``tolerance``."""
    actual, expected = (_sort_rows(rows) for rows in (actual, expected))
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"{actual_row} instead of {expected_row}"


def _sort_rows(rows) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value) for value in row if not isinstance(value, float | list)
        ]
        return exact_values, [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    return sorted(
        map(tuple, rows.collect() if hasattr(rows, "collect") else rows), key=sort_key
    )


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(
            _values_match(*pair, tolerance) for pair in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, int | float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right
