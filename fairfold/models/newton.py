"""Newton's method for fitting many logistic and softmax regressions at once, with categoricals of any cardinality.

Each pass over the data evaluates one request for every model that has not converged. At a new iterate, that is the
loss, the gradient, the Hessian diagonal, and the dense Hessian block of the *head*: the intercept, the numeric features
and the low-cardinality categoricals. If the head covers every input, this gives the Newton step directly. Otherwise the
step is solved by conjugate gradients, with one sparse Hessian-vector product per pass and the head's Hessian as the
preconditioner. Either way, the per-row cost is independent of the number of levels, and only a few model-sized vectors
are aggregated.

A wide binary model first detects which categoricals its highest-cardinality one is nested in. See
:mod:`fairfold.models.nesting` for how that keeps the number of passes from growing with the row count.
"""

from collections.abc import Callable, Generator, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np

from fairfold.models.base import TrainingSet
from fairfold.models.nesting import (
    ReducedNewtonSystem,
    Nesting,
    ParentMap,
    merge_parent_maps,
    find_parent_levels,
)
from fairfold.operators.batches import Batch, add_fields, to_matrix, repeated_passes
from fairfold.operators.encoding import ENCODED_COLUMNS
from fairfold.operators.fit_codes import FitCodes, PackedRows

# Maximum number of parameters in the head, which caps its Hessian at 8 MB. Affects performance only.
HEAD_PARAMETERS = 1024
MAX_STEPS = 100
MAX_CG_ITERATIONS = 1000
# Conjugate gradient tolerances relative to the gradient: loose far from the optimum, tight close to it.
ROUGHEST_SOLVE, FINEST_SOLVE = 0.2, 1e-3

# (fit number, candidate name)
ModelKey = tuple[int, str]


class DesignMatrix:
    """Sparse matrix of encoded rows. Its inputs are the numeric features, one indicator per level, then the intercept.

    ``rows`` is either a batch or a ``(numeric, indicators)`` pair of arrays with one row per feature.
    """

    def __init__(self, rows: Batch | tuple[np.ndarray, np.ndarray], width: int):
        numeric, indicators = (
            rows
            if isinstance(rows, tuple)
            else (to_matrix(rows[name]).T for name in ENCODED_COLUMNS)
        )
        self.numbers = np.ascontiguousarray(numeric)
        self.width = width
        # Levels not seen during fitting map to a padding input after the intercept.
        self.active = np.ascontiguousarray(
            np.where(indicators < 0, width + 1, len(numeric) + indicators), np.int64
        )
        self._dense: dict[bytes, np.ndarray] = {}

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each weight vector with each row. Identical rows give exactly equal results."""
        products = weights[:, -1:].repeat(self.numbers.shape[1], axis=1)
        padded = np.pad(weights, ((0, 0), (0, 1)))
        for coefficients, values in zip(weights.T, self.numbers):
            products += coefficients[:, None] * values
        for indices in self.active:
            products += padded.take(indices, axis=1)
        return products

    def summed(self, row_weights: np.ndarray, power: int = 1) -> np.ndarray:
        """For each vector in ``row_weights``, return the weighted sum of every input raised to ``power``."""
        sums = np.zeros((len(row_weights), self.width + 2))
        for class_sums, class_row_weights in zip(sums, row_weights):
            np.add.at(
                class_sums,
                self.active.ravel(),
                np.tile(class_row_weights, len(self.active)),
            )
        sums[:, : len(self.numbers)], sums[:, self.width] = row_weights @ (
            self.numbers**power
        ).T, row_weights.sum(axis=1)
        return sums[:, :-1]

    def dense(self, head: np.ndarray) -> np.ndarray:
        """Return a cached dense matrix with one row per input in ``head``.

        ``head`` must be sorted, start with a prefix of the numeric features and end with the intercept.
        """
        if head.tobytes() not in self._dense:
            positions = np.full(self.width + 2, -1)
            n_numeric = np.searchsorted(head, len(self.numbers))
            positions[head] = np.arange(len(head))
            inputs = self._dense[head.tobytes()] = np.zeros(
                (len(head), self.numbers.shape[1])
            )
            inputs[positions[self.active], np.arange(inputs.shape[1])] = 1
            inputs[:n_numeric], inputs[-1] = self.numbers[:n_numeric], 1
        return self._dense[head.tobytes()]


class DerivativeRequest(NamedTuple):
    """Request for the weighted log loss and its derivatives at ``weights``.

    Only the weights of the ``free`` classes are trainable. If ``direction`` is set, the request is for the
    Hessian-vector product with it instead.
    """

    weights: np.ndarray
    free: np.ndarray
    loss_weights: np.ndarray
    head: np.ndarray
    direction: np.ndarray | None = None

    @property
    def answer_bytes(self) -> int:
        n_weights = len(self.free) * self.weights.shape[1]
        n_head = len(self.free) * len(self.head)
        return 8 * (
            n_weights if self.direction is not None else 2 * n_weights + n_head**2
        )

    def answer(self, design: DesignMatrix, labels: np.ndarray) -> tuple:
        is_narrow = len(self.head) > design.width
        logits = (
            self.weights @ design.dense(self.head)
            if is_narrow
            else design.times(self.weights)
        )
        logits -= logits.max(axis=0)
        log_probs = logits - np.log(np.exp(logits).sum(axis=0))
        row_weights = self.loss_weights[labels]
        probs = np.exp(log_probs[self.free])
        if self.direction is not None:
            logit_deltas = design.times(self.direction)
            return (
                design.summed(
                    row_weights
                    * probs
                    * (logit_deltas - (probs * logit_deltas).sum(axis=0))
                ),
            )

        inputs = design.dense(self.head)
        hessian = np.empty((len(probs), len(inputs)) * 2)
        for a, b in zip(*np.triu_indices(len(probs))):
            scaled = inputs * np.sqrt(
                row_weights * probs[a] * (1 - probs[a] if a == b else probs[b])
            )
            hessian[a, :, b] = hessian[b, :, a] = (1 if a == b else -1) * (
                scaled @ scaled.T
            )
        errors = row_weights * (probs - (labels == self.free[:, None]))
        return (
            -row_weights @ log_probs[labels, np.arange(len(labels))],
            errors @ inputs.T if is_narrow else design.summed(errors),
            (
                0.0
                if is_narrow
                else design.summed(row_weights * probs * (1 - probs), power=2)
            ),
            hessian.reshape(len(probs) * len(inputs), -1),
        )


class NestingRequest(NamedTuple):
    """Request for the parent categoricals of the categorical with the given ``levels``."""

    levels: slice

    @property
    def answer_bytes(self) -> int:
        """Estimated result size, allowing for four parent categoricals."""
        return 16 * (self.levels.stop - self.levels.start)

    def answer(self, design: DesignMatrix, labels: np.ndarray) -> ParentMap:
        return find_parent_levels(self.levels, design.active)


Search = Generator[DerivativeRequest | NestingRequest, tuple | ParentMap, np.ndarray]


def select_head_inputs(
    width: int, level_counts: Sequence[int], n_free: int
) -> np.ndarray:
    """Select the inputs that fit in the head: numeric features, then whole categoricals by ascending cardinality."""
    capacity = max(HEAD_PARAMETERS // max(n_free, 1) - 1, 0)
    n_numeric = width - sum(level_counts)
    selected = list(range(min(n_numeric, capacity)))
    ends = n_numeric + np.cumsum(level_counts, dtype=int)
    for n_levels, end in sorted(zip(level_counts, ends)):
        if len(selected) + n_levels <= capacity:
            selected += range(end - n_levels, end)
    return np.sort([*selected, width])


def minimize(
    start: DerivativeRequest, tolerance: float, finest_levels: slice = slice(0, 0)
) -> Search:
    """Minimize the L2-regularized loss with damped Newton steps, stopping once a step is below ``tolerance``.

    The penalty is half the sum of squared coefficients. ``finest_levels`` selects the inputs of the
    highest-cardinality categorical.
    """
    weights = start.weights
    free = start.free
    head = start.head
    nesting = None
    if not len(free):
        return weights
    if (
        len(free) == 1
        and finest_levels.start < finest_levels.stop
        and finest_levels.start not in head
    ):
        parents = yield NestingRequest(finest_levels)
        nesting = Nesting.of(finest_levels, parents, intercept=head[-1])
        head = nesting.lighter_head(head)
        start = start._replace(head=head)
    penalty = np.ones((len(free), weights.shape[1]))
    penalty[:, -1] = 0
    # Softmax is invariant to shifting all intercepts; the second term removes that null direction.
    head_penalty = np.diag(penalty[:, head].ravel()) + (len(free) > 1) * np.outer(
        *[1 - penalty[:, head]] * 2
    )
    best_objective = np.inf
    initial_sq_norm = None
    step = np.zeros_like(penalty)
    for _ in range(MAX_STEPS):
        loss, gradient, diagonal, hessian = yield start
        objective = loss + np.sum(penalty * weights[free] ** 2) / 2
        if objective > best_objective * (1 + 1e-10):
            step /= 2
            weights[free] -= step
            continue
        best_objective = objective
        neg_gradient = -(gradient + penalty * weights[free])
        precondition = _build_preconditioner(
            head, hessian, head_penalty, diagonal, nesting
        )
        step = precondition(neg_gradient)
        if (
            len(head) < weights.shape[1]
            and (sq_norm := np.vdot(neg_gradient, step)) > 0
        ):
            initial_sq_norm = initial_sq_norm or sq_norm
            cg_tolerance = np.clip(
                (sq_norm / initial_sq_norm) ** 0.25, FINEST_SOLVE, ROUGHEST_SOLVE
            )
            step = yield from _solve_conjugate_gradient(
                start, penalty, precondition, neg_gradient, cg_tolerance
            )
        weights[free] += step
        if np.abs(step).max() < tolerance:
            return weights
    raise ArithmeticError(f"logistic regression did not converge in {MAX_STEPS} steps")


def run_optimizers(
    optimizers: Mapping[ModelKey, Search], training: TrainingSet
) -> dict[ModelKey, np.ndarray]:
    """Run all optimizers to convergence, evaluating their requests in shared passes over the data."""
    optima, results = {}, dict.fromkeys(optimizers)
    with repeated_passes(training.stored.drop("row_id"), PackedRows.pack) as passes:
        while results:
            requests = {}
            for key, result in results.items():
                try:
                    requests[key] = optimizers[key].send(result)
                except StopIteration as finished:
                    optima[key] = finished.value
            evaluate_requests = partial(
                _answers, training.codes, training.widths, requests
            )
            n_bytes = sum(request.answer_bytes for request in requests.values())
            results = requests and passes.reduce(evaluate_requests, merged, n_bytes)
    return optima


def merged(left: tuple | ParentMap, right: tuple | ParentMap) -> tuple | ParentMap:
    """Merge the partial results of two sets of rows."""
    return (
        add_fields(left, right)
        if isinstance(left, tuple)
        else merge_parent_maps(left, right)
    )


def _answers(
    codes: FitCodes,
    widths: Mapping[int, int],
    questions: Mapping[ModelKey, DerivativeRequest | NestingRequest],
    packed: tuple,
) -> Iterator[tuple[ModelKey, tuple]]:
    for fit_no, labels, encoded in PackedRows(packed).by_fit(
        {no: codes.codes[no] for no, _ in questions}
    ):
        design = DesignMatrix(encoded, widths[fit_no])
        yield from (
            (key, request.answer(design, labels))
            for key, request in questions.items()
            if key[0] == fit_no
        )


def _build_preconditioner(
    head: np.ndarray,
    hessian: np.ndarray,
    head_penalty: np.ndarray,
    diagonal: np.ndarray,
    nesting: Nesting | None,
) -> Callable[[np.ndarray], np.ndarray]:
    if nesting is None:
        return partial(
            _apply_preconditioner,
            head,
            np.linalg.inv(hessian + head_penalty),
            diagonal + 1,
        )
    reduced = ReducedNewtonSystem(nesting, head, hessian, diagonal)
    return partial(
        reduced.solve,
        _build_preconditioner(
            head, reduced.hessian, head_penalty, reduced.diagonal, None
        ),
    )


def _apply_preconditioner(
    head: np.ndarray, inverse: np.ndarray, diagonal: np.ndarray, residual: np.ndarray
) -> np.ndarray:
    """Apply the approximate inverse Hessian: the dense block for the head, and the diagonal elsewhere.

    Multiclass results are centered, because each input's optimal weights sum to 0 across classes.
    """
    scaled = residual / diagonal
    scaled[:, head] = (inverse @ residual[:, head].ravel()).reshape(len(residual), -1)
    return scaled - scaled.mean(axis=0) if len(scaled) > 1 else scaled


def _solve_conjugate_gradient(
    point: DerivativeRequest,
    penalty: np.ndarray,
    precondition: Callable,
    residual: np.ndarray,
    share: float,
) -> Search:
    """Solve ``H @ step = residual`` for the penalized Hessian ``H``, to a relative tolerance of ``share``."""
    step = np.zeros_like(residual)
    direction = precondition(residual)
    sq_norm = np.vdot(residual, direction)
    target_sq_norm = share**2 * sq_norm
    for _ in range(MAX_CG_ITERATIONS):
        (product,) = yield point._replace(direction=direction)
        product = product + penalty * direction
        step_size = sq_norm / np.vdot(direction, product)
        step = step + step_size * direction
        residual = residual - step_size * product
        preconditioned = precondition(residual)
        prev_sq_norm = sq_norm
        if (sq_norm := np.vdot(residual, preconditioned)) <= target_sq_norm:
            break
        direction = preconditioned + sq_norm / prev_sq_norm * direction
    return step
