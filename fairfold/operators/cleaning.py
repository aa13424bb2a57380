"""Column checks and row-wise cleaning. Nothing here shuffles."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairfold.errors import MissingColumnsError
from fairfold.functions.columns import column, quoted
from fairfold.functions.formulas import nan_to_null

FLOATING_TYPES = ("float", "double")


def require_columns(
    rows: DataFrame, required: Iterable[str], source: str = "the input"
) -> None:
    """Fail, before any job runs, if columns are absent."""
    missing = set(required) - set(rows.columns)
    if missing:
        raise MissingColumnsError(source, missing)


def normalize_missing(rows: DataFrame, token: str | None = None) -> DataFrame:
    """Turn NaN, and text cells exactly equal to ``token``, into nulls."""
    cleaned = rows.selectExpr(
        *(
            (
                f"{nan_to_null(quoted(name))} AS {quoted(name)}"
                if sql_type in FLOATING_TYPES
                else quoted(name)
            )
            for name, sql_type in rows.dtypes
        )
    )
    return cleaned if token is None else cleaned.replace(token, None)


def count_missing(rows: DataFrame, names: Sequence[str], output: str) -> DataFrame:
    """Add the number of the named cells of each row that are null or NaN."""
    types = dict(rows.dtypes)
    cells = (
        nan_to_null(quoted(name)) if types[name] in FLOATING_TYPES else quoted(name)
        for name in names
    )
    return rows.withColumn(
        output, F.expr(" + ".join(f"int({cell} IS NULL)" for cell in cells))
    )


def split_sentinel(rows: DataFrame, name: str, sentinel: int) -> DataFrame:
    """Add ``<name>_clean``, with the sentinel made null, and the 0/1 flag ``<name>_was_<sentinel>``."""
    return rows.withColumns(
        {
            f"{name}_clean": F.nullif(column(name), F.lit(sentinel)),
            f"{name}_was_{sentinel}": equality_indicator(name, sentinel),
        }
    )


def equality_indicator(name: str, value: str | int) -> Column:
    """1 where the column equals the value exactly, and otherwise 0, also for null."""
    return column(name).eqNullSafe(value).cast("int")


def cast_to_categorical(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Give number-coded categories, such as years, as text."""
    return rows.withColumns({name: F.expr(f"string({quoted(name)})") for name in names})


def drop_incomplete(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep the rows in which none of the columns is null or NaN."""
    require_columns(rows, names)
    return rows.dropna(subset=[quoted(name) for name in names])
