"""Training input and model interfaces shared by all classifier families."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol, Self

import numpy as np
from pyspark.sql import DataFrame

from fairfold.functions.columns import lookup_by_fit
from fairfold.operators.fit_codes import FitCodes
from fairfold.sources.results import Run


@dataclass(frozen=True)
class TrainingSet:
    """Training data for one or more fits.

    ``stored`` contains each row once, with ``row_id``, ``label`` (a zero-based class index) and the columns that
    ``codes`` encodes for each of the row's fits. The mappings hold each fit's encoded feature count, level count per
    categorical feature, and row count per class.
    """

    stored: DataFrame
    codes: FitCodes
    widths: Mapping[int, int]
    level_counts: Mapping[int, Sequence[int]]
    class_rows: Mapping[int, np.ndarray]
    seed: int

    @property
    def rows(self) -> DataFrame:
        """The rows expanded per fit: ``row_id``, ``label``, ``fit_no``, ``numeric_values`` and ``indicators``."""
        return self.codes.expand(self.stored)

    @property
    def n_classes(self) -> int:
        return len(next(iter(self.class_rows.values())))

    @property
    def sizes(self) -> dict[int, int]:
        return {fit_no: int(counts.sum()) for fit_no, counts in self.class_rows.items()}

    def class_weights(self, fit_no: int, balanced: bool) -> np.ndarray:
        """Return the sample weight for each class. Balancing gives every non-empty class the same total weight."""
        counts = self.class_rows[fit_no]
        if not balanced:
            return np.ones(len(counts))
        return counts.sum() / (np.count_nonzero(counts) * np.maximum(counts, 1))


class Models(Protocol):
    """The fitted candidates of one model family, across all fits."""

    def predict(self, encoded_df: DataFrame) -> DataFrame:
        """Score each row with each candidate, replacing the encoded columns with ``model_name`` and ``probabilities``.

        All other columns, including ``fit_no``, are passed through and together must uniquely identify each input row.
        """

    def save(self, run: Run) -> None: ...

    @classmethod
    def load(cls, run: Run) -> Self: ...


class Recipe(Protocol):
    """The hyperparameters of one candidate. Candidates with the same spec type are fitted together."""

    @classmethod
    def fit_all(cls, specs: Mapping[str, Self], training: TrainingSet) -> Models: ...


def with_dense_features(
    encoded_df: DataFrame, widths: Mapping[int, int], output_col: str
) -> DataFrame:
    """Replace the encoded columns with one dense array: the numeric values followed by the one-hot indicators."""
    zeros = "array_repeat(0, _width - size(numeric_values))"
    dense = f"concat(numeric_values, transform({zeros}, (zero, i) -> double(array_contains(indicators, i))))"
    return encoded_df.withColumn("_width", lookup_by_fit(widths, "int")).selectExpr(
        "* EXCEPT (numeric_values, indicators, _width)", f"{dense} AS {output_col}"
    )
