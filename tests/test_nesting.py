"""Tests for the Newton solver on nested categorical features, with data passes run and counted in memory."""

from functools import reduce

import numpy as np
import pyarrow as pa
import pytest

from fairfold.models import newton
from fairfold.models.nesting import (
    Nesting,
    merge_parent_maps,
    get_finest_level_slice,
    find_parent_levels,
)
from fairfold.operators.batches import list_array

NOT_NESTED = slice(0, 0)


class SyntheticCalls:
    """Synthetic calls with two numeric features, a channel, a job, a branch and a segment per (branch, job) pair."""

    def __init__(self, n_rows: int, n_branches: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        channel = rng.integers(2, size=n_rows)
        job = rng.integers(6, size=n_rows)
        branch = (n_branches * rng.random(n_rows) ** 3).astype(int)
        codes = [
            np.unique(column, return_inverse=True)[1]
            for column in (channel, 6 * branch + job, job, branch)
        ]
        self.counts = [column.max() + 1 for column in codes]
        self.numbers, self.width = rng.normal(size=(n_rows, 2)) + job[
            :, None
        ] / 3, 2 + sum(self.counts)
        self.indicators = np.column_stack(codes) + np.cumsum([0, *self.counts[:-1]])
        logits = (
            self.numbers[:, 0]
            + rng.normal(size=self.width)[self.indicators].sum(axis=1) / 3
            - 1
        )
        self.labels = (rng.logistic(size=n_rows) < logits).astype(int)

    def fit(
        self, finest_levels: slice | None = None, c: float = 1.0
    ) -> tuple[np.ndarray, int]:
        """Return the fitted weights (coefficients, then intercept) and the number of passes over the data."""
        rows = pa.record_batch(
            {
                "numeric_values": list_array(self.numbers),
                "indicators": list_array(self.indicators),
            }
        )
        partitions = np.array_split(np.arange(len(rows)), 3)
        batches = [
            (newton.DesignMatrix(rows.take(indices), self.width), self.labels[indices])
            for indices in partitions
        ]
        head = newton.select_head_inputs(self.width, self.counts, 1)
        initial_request = newton.DerivativeRequest(
            np.zeros((2, self.width + 1)), np.array([1]), np.full(2, c), head
        )
        solver = newton.minimize(
            initial_request,
            1e-7,
            finest_levels or get_finest_level_slice(self.width, self.counts),
        )
        derivatives, n_passes = None, 0
        try:
            while request := solver.send(derivatives):
                derivatives = reduce(
                    newton.merged, (request.answer(*batch) for batch in batches)
                )
                n_passes += 1
        except StopIteration as stop:
            return stop.value[1], n_passes

    def dense_optimum(self, c: float) -> np.ndarray:
        inputs = np.zeros((len(self.labels), self.width + 1))
        np.put_along_axis(inputs, 2 + self.indicators, 1, axis=1)
        inputs[:, :2], inputs[:, -1] = self.numbers, 1
        weights = np.zeros(self.width + 1)
        penalty = np.diag([1.0] * self.width + [0.0])
        for _ in range(20):
            probabilities = 1 / (1 + np.exp(-inputs @ weights))
            hessian = (
                c * (inputs.T * probabilities * (1 - probabilities)) @ inputs + penalty
            )
            weights -= np.linalg.solve(
                hessian, c * (probabilities - self.labels) @ inputs + penalty @ weights
            )
        return weights


@pytest.mark.parametrize("head_parameters", [1, 3, 11, 60])
@pytest.mark.parametrize("n_branches, c", [(10, 0.3), (25, 30.0)])
def test_nested_fit_matches_dense_optimum_for_any_head_size(
    monkeypatch, head_parameters, n_branches, c
):
    monkeypatch.setattr(newton, "HEAD_PARAMETERS", head_parameters)
    calls = SyntheticCalls(600, n_branches)
    np.testing.assert_allclose(calls.fit(c=c)[0], calls.dense_optimum(c), atol=1e-8)


def test_pass_count_does_not_grow_with_row_count(monkeypatch):
    monkeypatch.setattr(newton, "HEAD_PARAMETERS", 64)
    small = SyntheticCalls(3_000, 40)
    large = SyntheticCalls(60_000, 40)
    (weights, n_passes), (baseline_weights, n_baseline_passes) = large.fit(), large.fit(
        NOT_NESTED
    )
    np.testing.assert_allclose(weights, baseline_weights, atol=1e-7)
    assert n_passes <= small.fit()[1] + 3 and 3 * n_passes < n_baseline_passes


def test_parent_category_must_be_consistent_across_batches():
    levels = slice(10, 13)
    first = find_parent_levels(
        levels, np.array([[1, 1, 2], [10, 10, 11], [4, 4, 5], [7, 8, 7]])
    )
    second = find_parent_levels(levels, np.array([[2, 2], [11, 12], [4, 5], [7, 7]]))
    assert list(first) == [0, 2] and list(second) == [0, 2, 3]
    for merged in (merge_parent_maps(first, second), merge_parent_maps(second, first)):
        assert Nesting.of(levels, merged, intercept=13).parents.tolist() == [
            [1, 2, 2],
            [13, 13, 13],
        ]


def test_category_without_levels_is_not_a_parent():
    rows = pa.record_batch(
        {"numeric_values": [[0.0], [0.0]], "indicators": [[-1, 0], [-1, 1]]}
    )
    levels = get_finest_level_slice(3, [0, 2])
    nesting = Nesting.of(
        levels,
        find_parent_levels(levels, newton.DesignMatrix(rows, 3).active),
        intercept=3,
    )
    assert levels == slice(1, 3) and nesting.parents.tolist() == [[3, 3]]
