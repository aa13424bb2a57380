"""Least squares, ridge regression and PCA, computed from second moments aggregated in a single pass."""

from collections.abc import Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairfold.functions.columns import column, nested_literal, quoted
from fairfold.functions.vectors import affine_transform, polynomial_terms
from fairfold.operators.batches import TreeAggregator, to_matrix, split_by_column
from fairfold.operators.lookup import LookupTable, create_local_df

# Directions with less than this fraction of the largest variance are treated as exactly collinear.
RANK_TOLERANCE = 1e-12


class Moments(NamedTuple):
    """Row count, mean vector, scatter matrix, and element-wise minimum and maximum of an array column."""

    n_rows: int
    mean: np.ndarray
    scatter: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def standardized(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the scale factors (1 / population standard deviation, 0 if constant) and the scaled scatter matrix."""
        has_variance = self.low < self.high
        scale = np.divide(
            1,
            np.sqrt(np.diag(self.scatter) / self.n_rows),
            out=np.zeros(len(has_variance)),
            where=has_variance,
        )
        return scale, self.scatter * np.outer(scale, scale)


def pooled(left: tuple, right: tuple) -> tuple:
    """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
    a, b = Moments(*left), Moments(*right)
    n_rows = a.n_rows + b.n_rows
    delta = b.mean - a.mean
    scatter = (
        a.scatter + b.scatter + np.outer(delta, delta) * (a.n_rows * b.n_rows / n_rows)
    )
    return (
        n_rows,
        a.mean + delta * (b.n_rows / n_rows),
        scatter,
        np.minimum(a.low, b.low),
        np.maximum(a.high, b.high),
    )


def compute_moments(
    rows: DataFrame, values: Column, group: Column
) -> dict[Hashable, Moments]:
    """Compute the moments of an array column per low-cardinality group, such as a dataset or segment."""

    def summarize_batch(batch: pa.RecordBatch):
        for key, group_batch in split_by_column(batch, "group"):
            matrix = to_matrix(group_batch["values"])
            centred = matrix - matrix.mean(axis=0)
            yield key, (
                len(matrix),
                matrix.mean(axis=0),
                centred.T @ centred,
                matrix.min(axis=0),
                matrix.max(axis=0),
            )

    totals = TreeAggregator(
        rows.select(group.alias("group"), values.alias("values"))
    ).reduce(summarize_batch, pooled)
    return {key: Moments(*fields) for key, fields in totals.items()}


@dataclass(frozen=True)
class Ridge:
    """Minimizes the sum of squared errors plus an L2 penalty of strength ``alpha``, on standardized inputs.

    With ``alpha`` 0 this is ordinary least squares, using the minimum-norm solution if the inputs are rank deficient.
    """

    alpha: float = 0.0
    polynomial: bool = False


@dataclass(frozen=True)
class LinearFit:
    """A fitted regression. ``coefficients`` and ``intercept`` are on the standardized scale."""

    recipe: Ridge
    mean: np.ndarray
    factor: np.ndarray
    coefficients: np.ndarray
    intercept: float

    def predict(self, features: str) -> Column:
        inputs = (
            polynomial_terms(features) if self.recipe.polynomial else column(features)
        )
        slopes = self.coefficients * self.factor
        return affine_transform(
            inputs,
            nested_literal(slopes.tolist(), "array<double>"),
            F.lit(self.intercept - slopes @ self.mean),
        )


def predict_all(
    rows: DataFrame, features: str, fits: Mapping[str, LinearFit]
) -> DataFrame:
    """Return each row once per fitted model, with ``model_name`` and ``predicted`` columns."""
    predictions = [
        F.struct(
            F.lit(name).alias("model_name"), fit.predict(features).alias("predicted")
        )
        for name, fit in fits.items()
    ]
    return rows.select("*", F.inline(F.array(*predictions)))


class RegressionStats:
    """Per-segment sufficient statistics for a set of regressions, computed in a single pass."""

    def __init__(
        self,
        rows: DataFrame,
        features: str,
        outcome: str,
        recipes: Iterable[Ridge],
        segment: str | None = None,
    ):
        self._is_expanded = any(recipe.polynomial for recipe in recipes)
        inputs = polynomial_terms(features) if self._is_expanded else column(features)
        labelled_df = rows.filter(f"{quoted(outcome)} IS NOT NULL")
        group = column(segment) if segment else F.lit("all")
        self._moments = compute_moments(
            labelled_df, F.array_append(inputs, column(outcome)), group
        )

    def fit(self, recipe: Ridge, segments: Sequence[str] = ("all",)) -> LinearFit:
        """Fit the regression and its feature scaling using only the rows of the given segments."""
        segment_moments = [
            self._moments[name] for name in segments if name in self._moments
        ]
        if not segment_moments:
            raise ValueError("there are no training rows with an outcome")
        moments = Moments(*reduce(pooled, segment_moments))
        n_inputs = len(moments.mean) - 1
        if self._is_expanded and not recipe.polynomial:
            # Solve for d: the d original features come first among the d * (d + 3) / 2 polynomial terms.
            n_inputs = round((np.sqrt(9 + 8 * n_inputs) - 3) / 2)
        scale, scatter = moments.standardized()
        scale = scale[:n_inputs]
        gram = scatter[:n_inputs, :n_inputs] + recipe.alpha * np.eye(n_inputs)
        solution = np.linalg.lstsq(
            gram, moments.scatter[:n_inputs, -1] * scale, rcond=RANK_TOLERANCE
        )[0]
        coefficients = np.where(scale > 0, solution, 0.0)
        return LinearFit(
            recipe,
            moments.mean[:n_inputs],
            scale,
            coefficients,
            float(moments.mean[-1]),
        )


@dataclass(frozen=True)
class Components:
    """The top principal components of standardized features, stored as an affine transform of the raw features."""

    slopes: np.ndarray
    offsets: np.ndarray
    variance_ratios: np.ndarray

    @classmethod
    def of(cls, moments: Moments, n_components: int = 2) -> "Components":
        """Compute the components, flipping signs so each one's largest absolute loading (first on ties) is positive."""
        scale, scatter = moments.standardized()
        eigenvalues, eigenvectors = np.linalg.eigh(scatter)
        eigenvalues = eigenvalues[::-1][:n_components]
        components = eigenvectors.T[::-1][:n_components]
        max_loading_idx = np.abs(components).round(10).argmax(axis=1)
        slopes = (
            components
            * np.sign(components[np.arange(len(components)), max_loading_idx])[:, None]
            * scale
        )
        return cls(
            slopes,
            -slopes @ moments.mean,
            np.maximum(eigenvalues, 0) / (np.trace(scatter) or 1.0),
        )

    def project(self, features: str) -> Column:
        """Project the features onto the principal components, returning an array column."""
        slopes = [
            nested_literal(component.tolist(), "array<double>")
            for component in self.slopes
        ]
        return F.array(
            *(
                affine_transform(column(features), slope, F.lit(offset))
                for slope, offset in zip(slopes, self.offsets)
            )
        )


def fit_pca(rows: DataFrame, features: str) -> Components | None:
    """Return the first two principal components, or None if the input is empty."""
    moments = compute_moments(rows, column(features), F.lit("all"))
    return Components.of(moments["all"]) if moments else None


def project_pca_per_group(rows: DataFrame, features: str, by: str) -> DataFrame:
    """Add ``pc1``, ``pc2`` and their explained variance ratios ``ratio1``, ``ratio2``, per low-cardinality group."""
    records = []
    for key, moments in compute_moments(rows, column(features), column(by)).items():
        pca = Components.of(moments)
        records.append((key, *pca.slopes.tolist(), *pca.offsets, *pca.variance_ratios))
    schema = f"""{quoted(by)} {dict(rows.dtypes)[by]}, _slopes1 array<double>, _slopes2 array<double>,
        _offset1 double, _offset2 double, ratio1 double, ratio2 double"""
    projections = [
        affine_transform(
            column(features), F.col(f"_slopes{n}"), F.col(f"_offset{n}")
        ).alias(f"pc{n}")
        for n in (1, 2)
    ]
    pca_lookup = LookupTable(create_local_df(rows.sparkSession, records, schema), [by])
    return pca_lookup.attach(rows).select(
        *map(quoted, rows.columns), *projections, "ratio1", "ratio2"
    )
