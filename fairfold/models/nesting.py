"""Detect nested categorical features in binary models and eliminate them from the Newton system.

If each segment belongs to one branch, raising a branch's coefficient and lowering those of its segments changes no
score. Only the penalty distinguishes such models, so the Newton system becomes more ill-conditioned as the row count
grows, and conjugate gradient needs more passes. However, the levels of a feature are mutually exclusive, so the Hessian
block of the finest (highest-cardinality) feature is diagonal. Eliminating that block removes the ill-conditioned
directions and only requires each level's parents.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

UNSEEN = -1
# Each feature's parent indicators sum to the intercept, so their Hessian needs a ridge term, small relative to the penalty.
RIDGE, RELATIVE_RIDGE = 1e-3, 1e-12

# Maps each categorical feature to the input index that co-occurs with each fine level, or ``UNSEEN``.
# Features in which a fine level co-occurs with more than one input are omitted.
ParentMap = dict[int, np.ndarray]


def get_finest_level_slice(width: int, level_counts: Sequence[int]) -> slice:
    """Return the input slice of the highest-cardinality feature. Indicators come last among the ``width`` inputs."""
    if not level_counts:
        return slice(width, width)
    finest = int(np.argmax(level_counts))
    return slice(
        width - sum(level_counts[finest:]), width - sum(level_counts[finest + 1 :])
    )


def find_parent_levels(levels: slice, active_inputs: np.ndarray) -> ParentMap:
    """Find the parents of the fine ``levels`` in a batch. ``active_inputs`` holds input indices by feature and row."""
    categories, rows = np.nonzero(
        (active_inputs >= levels.start) & (active_inputs < levels.stop)
    )
    fine_levels = active_inputs[categories, rows] - levels.start
    parents = {}
    for category in np.setdiff1d(
        np.arange(len(active_inputs)), categories[:1]
    ).tolist():
        parent_ids = np.full(levels.stop - levels.start, UNSEEN, np.int32)
        parent_ids[fine_levels] = active_inputs[category, rows]
        if (parent_ids[fine_levels] == active_inputs[category, rows]).all():
            parents[category] = parent_ids
    return parents


def merge_parent_maps(left: ParentMap, right: ParentMap) -> ParentMap:
    """Merge two parent maps, keeping only the features that appear in both without conflicting parents."""
    return {
        category: np.maximum(parent_ids, right[category])
        for category, parent_ids in left.items()
        if category in right
        and (
            (parent_ids == right[category])
            | (np.minimum(parent_ids, right[category]) == UNSEEN)
        ).all()
    }


class Nesting(NamedTuple):
    """The fine ``levels`` and their ``parents``: a row of input indices per parent feature, then one for the intercept."""

    levels: slice
    parents: np.ndarray

    @classmethod
    def of(cls, levels: slice, parents: ParentMap, intercept: int) -> "Nesting":
        """Build the nesting. A feature with no levels uses the placeholder index after the intercept and is skipped."""
        valid_parents = [
            ids
            for ids in parents.values()
            if UNSEEN < ids.min() and ids.max() < intercept
        ]
        return cls(
            levels,
            np.array([*valid_parents, np.full(levels.stop - levels.start, intercept)]),
        )

    def lighter_head(self, head: np.ndarray) -> np.ndarray:
        """Drop a parent feature that makes up most of ``head``, since its dense Hessian would save few passes."""
        for parents in self.parents[:-1]:
            if 2 * len(remaining := np.setdiff1d(head, parents)) < len(head):
                return remaining
        return head


class ReducedNewtonSystem:
    """The ``head`` block's ``hessian`` and the ``diagonal`` of a Newton system after eliminating the fine levels.

    The Hessian cross term between a level and each parent equals the level's own curvature. Cross terms with other head
    inputs are unknown, and are estimated by regressing those inputs on the parents. The estimate improves with more
    rows per level. The system stays positive definite regardless, so any error only affects how fast conjugate gradient
    converges.
    """

    def __init__(
        self,
        nesting: Nesting,
        head: np.ndarray,
        hessian: np.ndarray,
        diagonal: np.ndarray,
    ):
        (self.levels, self.parents), self.head = nesting, head
        curvatures = diagonal[0, self.levels]
        self.shares = curvatures / (curvatures + 1)

        head_parents = self.parents[np.isin(self.parents[:, 0], head)]
        self.regressors, indices = np.unique(head_parents, return_inverse=True)
        indices = indices.reshape(head_parents.shape)
        schur_correction = np.zeros((len(self.regressors),) * 2)
        np.add.at(
            schur_correction, (indices[:, None], indices), curvatures * self.shares
        )
        is_regressor = np.isin(head, self.regressors)
        gram = hessian[np.ix_(is_regressor, is_regressor)]
        ridge = (RIDGE + RELATIVE_RIDGE * gram.trace()) * np.eye(len(gram))
        self.regression = np.linalg.solve(gram + ridge, hessian[is_regressor])

        self.hessian = hessian - self.regression.T @ schur_correction @ self.regression
        self.diagonal = diagonal.copy()
        self.diagonal[0, self.parents] = self._summed_by_parent(self.shares)[
            self.parents
        ]

    def solve(
        self, solve_reduced: Callable[[np.ndarray], np.ndarray], residual: np.ndarray
    ) -> np.ndarray:
        """Propagate the fine levels' residuals to their parents, solve the reduced system, and back-substitute."""
        propagated = self._summed_by_parent(self.shares * residual[0, self.levels])
        propagated[self.head] = propagated[self.regressors] @ self.regression
        solution = solve_reduced(residual - propagated)
        updates = solution[0].copy()
        updates[self.regressors] = self.regression @ updates[self.head]
        solution[0, self.levels] -= self.shares * updates[self.parents].sum(axis=0)
        return solution

    def _summed_by_parent(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.parents.ravel(), np.tile(values, len(self.parents)), self.head[-1] + 1
        )
