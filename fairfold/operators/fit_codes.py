"""Store training rows once, however many fits use them, and encode them per fit at read time.

A stored row lists its fits in ``fit_nos``. Raw numeric features are in ``numbers``, with NaN for missing values.
Categorical features are in ``level_keys`` as hashes of feature name and level, with 0 for missing values.
"""

from collections.abc import Container, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fairfold.operators.batches import (
    Batch,
    extend_schema,
    list_array,
    to_matrix,
    append_columns,
)

STORED_COLUMNS = ("fit_nos", "numbers", "level_keys")
NULL_LEVEL_KEY = 0


class FitCode(NamedTuple):
    """One fit's encoding: fill value, mean and scale per numeric feature, and indicator index per sorted level key."""

    fills: np.ndarray | float = np.nan
    means: np.ndarray | float = 0.0
    scales: np.ndarray | float = 1.0
    level_keys: np.ndarray = np.zeros(0, np.int64)
    indicators: np.ndarray = np.zeros(0, np.int32)
    # Indicator index of each categorical feature's most frequent level, or -1 if the fit saw no levels.
    fill_indicators: np.ndarray | int = -1

    def encode(
        self, numbers: np.ndarray, level_keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the numeric values and indicators. Only valid for rows in this fit's training set."""
        indicators = np.append(self.indicators, -1)[
            np.searchsorted(self.level_keys, level_keys)
        ]
        values = (
            np.where(np.isnan(numbers), self.fills, numbers) - self.means
        ) / self.scales
        return values, np.where(
            level_keys == NULL_LEVEL_KEY, self.fill_indicators, indicators
        ).astype(np.int32)

    def of_columns(
        self, numeric_idx: np.ndarray, categorical_idx: np.ndarray
    ) -> "FitCode":
        """Return the encoding for flat arrays of numbers and level keys, given the column index of each element."""
        field_indices = {
            "fills": numeric_idx,
            "means": numeric_idx,
            "scales": numeric_idx,
            "fill_indicators": categorical_idx,
        }
        fields = self._asdict()
        return self._replace(
            **{
                name: fields[name][idx]
                for name, idx in field_indices.items()
                if np.ndim(fields[name])
            }
        )


class Precoded:
    """Pass-through replacement for :class:`FitCode` when the stored rows are already encoded for one fit."""

    def encode(
        self, values: np.ndarray, indicators: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return values, indicators.astype(np.int32)

    def of_columns(
        self, numeric_idx: np.ndarray, categorical_idx: np.ndarray
    ) -> "Precoded":
        return self


class _Dictionary(NamedTuple):
    """A dictionary-encoded matrix: each column's distinct ``values``, concatenated, and per-column indices into them."""

    values: np.ndarray
    sizes: np.ndarray
    places: list[np.ndarray]

    @classmethod
    def of(cls, matrix: np.ndarray) -> "_Dictionary":
        factorized = [np.unique(column, return_inverse=True) for column in matrix.T]
        return cls(
            np.concatenate(
                [np.zeros(0, matrix.dtype), *(distinct for distinct, _ in factorized)]
            ),
            np.array([len(distinct) for distinct, _ in factorized], np.int64),
            [_downcast_counters(indices) for _, indices in factorized],
        )

    @property
    def columns(self) -> np.ndarray:
        return np.arange(len(self.sizes)).repeat(self.sizes)

    def by_column(
        self, replacements: np.ndarray, row_indices: np.ndarray
    ) -> np.ndarray:
        """Decode the selected rows into a transposed matrix, using ``replacements`` in place of ``values``."""
        decoded = np.empty((len(self.places), len(row_indices)), replacements.dtype)
        for column, offset, indices in zip(
            decoded, self.sizes.cumsum() - self.sizes, self.places
        ):
            replacements[offset:].take(
                indices.take(row_indices), out=column, mode="clip"
            )
        return decoded


class PackedRows:
    """A dictionary-encoded batch of stored rows for repeated reads. Each fit encodes only the distinct values."""

    def __init__(self, packed: tuple):
        self.labels, self.fit_nos, self.n_fits, numbers, level_keys = packed
        self.numbers = _Dictionary(*numbers)
        self.level_keys = _Dictionary(*level_keys)

    @staticmethod
    def pack(batch: Batch) -> tuple:
        """Convert a batch to plain tuples and arrays, so tasks can unpickle it without this package installed."""
        fit_nos = batch["fit_nos"]
        int_arrays = map(
            np.asarray,
            (batch["label"], pc.list_flatten(fit_nos), pc.list_value_length(fit_nos)),
        )
        features = (
            tuple(_Dictionary.of(to_matrix(batch[name])))
            for name in ("numbers", "level_keys")
        )
        return *map(_downcast_counters, int_arrays), *features

    def by_fit(
        self, codes: Mapping[int, FitCode | Precoded]
    ) -> Iterator[tuple[int, np.ndarray, tuple]]:
        """Yield the fit number, labels and feature-major (values, indicators) for each fit with rows in this batch."""
        parent_indices = np.arange(len(self.labels)).repeat(self.n_fits)
        for fit_no, code in codes.items():
            if len(row_indices := parent_indices[self.fit_nos == fit_no]):
                flat_code = code.of_columns(
                    self.numbers.columns, self.level_keys.columns
                )
                values, indicators = flat_code.encode(
                    self.numbers.values, self.level_keys.values
                )
                encoded = self.numbers.by_column(
                    values, row_indices
                ), self.level_keys.by_column(indicators, row_indices)
                yield fit_no, self.labels[row_indices].astype(np.int64), encoded


@dataclass(frozen=True)
class FitCodes:
    """The encodings of all fits, sent to every task. They take 12 bytes per fit and level."""

    codes: Mapping[int, FitCode | Precoded]

    def by_fit(
        self, batch: Batch, selected_fits: Container[int] | None = None
    ) -> Iterator[tuple[int, Batch]]:
        """Yield each fit (or only ``selected_fits``) with its rows encoded as ``numeric_values`` and ``indicators``."""
        fit_nos = np.asarray(pc.list_flatten(batch["fit_nos"]))
        parent_indices = np.repeat(
            np.arange(len(batch)), np.asarray(pc.list_value_length(batch["fit_nos"]))
        )
        numbers = to_matrix(batch["numbers"])
        level_keys = to_matrix(batch["level_keys"])
        passthrough = batch.drop_columns(STORED_COLUMNS)
        for fit_no in np.unique(fit_nos).tolist():
            if selected_fits is None or fit_no in selected_fits:
                row_indices = parent_indices[fit_nos == fit_no]
                values, indicators = map(
                    list_array,
                    self.codes[fit_no].encode(
                        numbers[row_indices], level_keys[row_indices]
                    ),
                )
                fit_batch = passthrough.take(row_indices)
                fit_no_col = np.full(len(row_indices), fit_no, np.int32)
                yield fit_no, append_columns(
                    fit_batch,
                    fit_no=fit_no_col,
                    numeric_values=values,
                    indicators=indicators,
                )

    def expand(self, stored_df: DataFrame) -> DataFrame:
        """Return one encoded row per stored row and fit. The copies are generated at read time, not materialized."""
        schema = extend_schema(
            stored_df,
            "fit_no int, numeric_values array<double>, indicators array<int>",
            STORED_COLUMNS,
        )
        return stored_df.mapInArrow(
            lambda batches: (
                encoded for batch in batches for _, encoded in self.by_fit(batch)
            ),
            schema,
        )


def explode_fit_nos(df: DataFrame) -> DataFrame:
    """Explode the ``fit_nos`` array into one row per ``fit_no``."""
    return df.selectExpr("* EXCEPT (fit_nos)", "explode(fit_nos) AS fit_no")


def _downcast_counters(counters: np.ndarray) -> np.ndarray:
    return counters.astype(np.min_scalar_type(counters.max(initial=0)))
