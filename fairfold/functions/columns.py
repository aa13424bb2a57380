"""Helpers for quoting column names, aliasing SQL expressions and building small literals."""

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

NESTED_TYPES = (ArrayType, MapType, StructType, VariantType)


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with exactly this name, escaping any special characters."""
    return F.col(quoted(name))


def named_exprs(**exprs: str) -> list[Column]:
    """Build one aliased column per SQL expression, for ``select`` and ``agg``: ``named_exprs(n_rows="count(*)")``."""
    return [F.expr(f"{expr} AS {quoted(name)}") for name, expr in exprs.items()]


def nested_literal(value: Any, data_type: str) -> Column:
    """Convert a nested list or dict to a single literal, which Catalyst constant-folds instead of building per row."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def lookup_by_fit(values_by_fit: Mapping[int, Any], data_type: str) -> Column:
    """Look up the constant for each row's ``fit_no``, returning null if there is no entry."""
    lookup_array = [
        values_by_fit.get(fit_no) for fit_no in range(max(values_by_fit, default=0) + 1)
    ]
    return F.get(nested_literal(lookup_array, f"array<{data_type}>"), "fit_no")


def row_salt_sql(df: DataFrame) -> str:
    """Return SQL that hashes a row's non-nested columns, to salt skewed keys deterministically across task retries."""
    scalar_cols = [
        quoted(field.name)
        for field in df.schema
        if not isinstance(field.dataType, NESTED_TYPES)
    ]
    return f"xxhash64({', '.join(scalar_cols)})"


def to_utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.expr(
        f"date_from_unix_date(int(floor(unix_seconds({quoted(timestamp_col)}) / 86400)))"
    )
