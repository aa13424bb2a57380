"""L2-regularized logistic and softmax regression, plus baselines that ignore the features.

A study fits many models to the same data, so they share passes through :mod:`fairfold.models.newton`. Low-dimensional
models need about ten passes in total, whereas a single MLlib fit takes about a hundred. The solver also converges to
near machine precision, so a published model can be verified by refitting it.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairfold.functions.columns import nested_literal, lookup_by_fit
from fairfold.functions.vectors import affine_transform, with_softmax
from fairfold.models.base import TrainingSet
from fairfold.models.mllib import SparkEstimator
from fairfold.models.nesting import get_finest_level_slice
from fairfold.models.newton import (
    DesignMatrix,
    ModelKey,
    DerivativeRequest,
    select_head_inputs,
    minimize,
    run_optimizers,
)
from fairfold.operators.batches import (
    extend_schema,
    list_array,
    split_by_column,
    append_columns,
)
from fairfold.operators.encoding import ENCODED_COLUMNS
from fairfold.operators.ordering import random_fraction_sql
from fairfold.sources.results import Run

# A single candidate with at most this many inputs is inlined in the query plan; otherwise executors score with NumPy.
MAX_LITERAL_INPUTS = 4096
MAX_LBFGS_STEPS = 5000
# The warm-start fit samples about this many rows per class, and is skipped if they exceed this fraction of all rows.
PILOT_CLASS_ROWS, MAX_PILOT_SHARE = 2**16, 0.1
# Step-size tolerances. Convergence is quadratic, so the remaining error is about the square of the final step.
LAST_STEP, PILOT_STEP = 1e-6, 1e-2
# Logit for a class with no training rows, so that its probability is exactly 0.
LOG_ZERO = -1e30


@dataclass(frozen=True)
class LinearModels:
    """Weight matrices by fit and candidate. Each row holds one class's coefficients followed by its intercept."""

    weights: Mapping[int, Mapping[str, np.ndarray]]

    @property
    def names(self) -> list[str]:
        return list(next(iter(self.weights.values())))

    @property
    def n_classes(self) -> int:
        return len(next(iter(self.weights.values()))[self.names[0]])

    def predict(self, encoded: DataFrame) -> DataFrame:
        n_inputs = max(
            models[self.names[0]].shape[1] for models in self.weights.values()
        )
        if n_inputs > MAX_LITERAL_INPUTS or len(self.names) > 1:
            schema = extend_schema(
                encoded, "model_name string, _logits array<double>", ENCODED_COLUMNS
            )
            logits_df = encoded.mapInArrow(
                partial(_predict_sparse_logits, self.weights), schema
            )
            return with_softmax(logits_df, "_logits", self.n_classes)
        scores = F.array(
            *(
                F.struct(F.lit(name).alias("model_name"), self.logits(name))
                for name in self.names
            )
        )
        return with_softmax(
            encoded.select("*", F.inline_outer(scores)).drop(*ENCODED_COLUMNS),
            "_logits",
            self.n_classes,
        )

    def logits(self, name: str) -> Column:
        """Return a candidate's ``_logits``, summed in feature order so that identical rows get identical scores."""

        def class_logit(class_no: int) -> Column:
            weights = self._of_class(name, class_no)
            slopes = F.slice(weights, 1, F.size("numeric_values"))
            numeric_logit = affine_transform(
                F.col("numeric_values"), slopes, F.element_at(weights, -1)
            )
            return F.aggregate(
                "indicators",
                numeric_logit,
                lambda acc, level: acc + _level_contribution(weights, level),
            )

        return F.array(*map(class_logit, range(self.n_classes))).alias("_logits")

    def terms(self, name: str) -> Column:
        """Return each raw feature's contribution to a candidate's logit, per class."""

        def class_contributions(class_no: int) -> Column:
            weights = self._of_class(name, class_no)
            numeric_terms = F.transform(
                "numeric_values", lambda value, i: value * F.get(weights, i)
            )
            return F.concat(
                numeric_terms,
                F.transform(
                    "indicators", lambda level: _level_contribution(weights, level)
                ),
            )

        return F.array(*map(class_contributions, range(self.n_classes)))

    def _of_class(self, name: str, class_no: int) -> Column:
        return lookup_by_fit(
            {
                fit_no: models[name][class_no].tolist()
                for fit_no, models in self.weights.items()
            },
            "array<double>",
        )

    def save(self, run: Run) -> None:
        serialized = {
            fit_no: {name: model.tolist() for name, model in models.items()}
            for fit_no, models in self.weights.items()
        }
        run.write_json("weights.json", serialized)

    @classmethod
    def load(cls, run: Run) -> "LinearModels":
        return cls(
            {
                int(fit_no): {name: np.array(model) for name, model in models.items()}
                for fit_no, models in run.read_json("weights.json").items()
            }
        )


@dataclass(frozen=True)
class Baseline:
    """Predicts the majority training class (lowest index on ties), or the class frequencies if ``priors`` is set."""

    priors: bool = False

    @classmethod
    def fit_all(
        cls, recipes: Mapping[str, "Baseline"], training: TrainingSet
    ) -> LinearModels:
        def fit(recipe: Baseline, fit_no: int) -> np.ndarray:
            counts = training.class_rows[fit_no]
            shares = counts if recipe.priors else np.eye(len(counts))[counts.argmax()]
            return _intercept_only_weights(shares, training.widths[fit_no])

        return LinearModels(
            {
                fit_no: {name: fit(recipe, fit_no) for name, recipe in recipes.items()}
                for fit_no in training.widths
            }
        )


@dataclass(frozen=True)
class Logistic:
    """Minimizes ``c`` times the total log loss plus half the squared coefficients; intercepts are not penalized.

    Binary models have a single row of coefficients. Multiclass models have one row per class, combined by softmax.

    The 'newton' ``solver`` fits all candidates and folds in shared passes, supports any categorical cardinality, and
    stops once a step changes every coefficient by less than ``tolerance``. 'lbfgs' fits one model at a time with MLlib.
    Both raise an error if they do not converge.
    """

    c: float = 1.0
    balanced: bool = False
    solver: Literal["newton", "lbfgs"] = "newton"
    tolerance: float = LAST_STEP

    def __post_init__(self) -> None:
        if not (self.c > 0 and self.tolerance > 0) or self.solver not in (
            "newton",
            "lbfgs",
        ):
            raise ValueError(
                "c and tolerance must be positive, and the solver 'newton' or 'lbfgs'"
            )

    @classmethod
    def fit_all(
        cls, recipes: Mapping[str, "Logistic"], training: TrainingSet
    ) -> LinearModels:
        initial_requests, solutions = {}, {}
        for fit_no in training.widths:
            for name, recipe in recipes.items():
                request = recipe._start(training, fit_no)
                if recipe.solver == "newton" or not len(request.free):
                    initial_requests[fit_no, name] = request
                else:
                    solutions[fit_no, name] = np.where(
                        request.weights > LOG_ZERO, 0, LOG_ZERO
                    )
                    solutions[fit_no, name][request.free] = recipe._fit_by_lbfgs(
                        training, fit_no, request.free
                    )
        finest_levels = {
            i: get_finest_level_slice(width, training.level_counts[i])
            for i, width in training.widths.items()
        }
        optimizers = {
            (fit_no, name): minimize(
                request, recipes[name].tolerance, finest_levels[fit_no]
            )
            for (fit_no, name), request in (
                initial_requests | _compute_warm_starts(initial_requests, training)
            ).items()
        }
        solutions |= run_optimizers(optimizers, training)
        return LinearModels(
            {
                fit_no: {name: solutions[fit_no, name] for name in recipes}
                for fit_no in training.widths
            }
        )

    def _start(self, training: TrainingSet, fit_no: int) -> DerivativeRequest:
        class_counts = training.class_rows[fit_no]
        width = training.widths[fit_no]
        loss_weights = self.c * training.class_weights(fit_no, self.balanced)
        seen_classes = np.flatnonzero(class_counts)
        free_classes = (
            seen_classes[1:]
            if len(class_counts) == 2 or len(seen_classes) == 1
            else seen_classes
        )
        head = select_head_inputs(
            width, training.level_counts[fit_no], len(free_classes)
        )
        return DerivativeRequest(
            _intercept_only_weights(loss_weights * class_counts, width),
            free_classes,
            loss_weights,
            head,
        )

    def _fit_by_lbfgs(
        self, training: TrainingSet, fit_no: int, free_classes: np.ndarray
    ) -> np.ndarray:
        is_binary = training.n_classes == 2
        estimator = LogisticRegression(
            regParam=1 / (self.c * training.sizes[fit_no]),
            standardization=False,
            family="binomial" if is_binary else "multinomial",
            maxIter=MAX_LBFGS_STEPS,
            tol=1e-10,
        )
        model = SparkEstimator(estimator, self.balanced).fit(training, fit_no)
        if model.summary.totalIterations >= MAX_LBFGS_STEPS:
            raise ArithmeticError(
                f"logistic regression did not converge in {MAX_LBFGS_STEPS} steps"
            )
        weights = np.column_stack(
            [model.coefficientMatrix.toArray(), model.interceptVector.toArray()]
        )
        return weights if is_binary else weights[free_classes]


def _compute_warm_starts(
    requests: Mapping[ModelKey, DerivativeRequest], training: TrainingSet
) -> dict[ModelKey, DerivativeRequest]:
    """Compute warm starts for low-dimensional models on a large table by fitting to a stratified sample.

    The fit on the full dataset then converges to the same optimum in fewer passes.
    """
    eligible = {
        key: req
        for key, req in requests.items()
        if len(req.free) and len(req.head) == req.weights.shape[1]
    }
    class_counts = np.array(list(training.class_rows.values()))
    fractions = np.minimum(PILOT_CLASS_ROWS / class_counts.min(axis=0).clip(1), 1)
    if (
        not eligible
        or np.sum(class_counts * fractions) > MAX_PILOT_SHARE * class_counts.sum()
    ):
        return {}
    random_value = F.expr(random_fraction_sql(training.seed, "pilot", "row_id"))
    sample_df = training.stored.filter(
        random_value
        < F.get(nested_literal(fractions.tolist(), "array<double>"), "label")
    )
    optimizers = {}
    for key, request in eligible.items():
        loss_weights = request.loss_weights * fractions.max() / fractions
        optimizers[key] = minimize(
            request._replace(weights=request.weights.copy(), loss_weights=loss_weights),
            PILOT_STEP,
        )
    solutions = run_optimizers(optimizers, replace(training, stored=sample_df))
    return {
        key: request._replace(weights=solutions[key])
        for key, request in eligible.items()
    }


def _predict_sparse_logits(
    models: Mapping[int, Mapping[str, np.ndarray]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for fit_no, rows in (
        item for batch in batches for item in split_by_column(batch, "fit_no")
    ):
        for name, weights in models[fit_no].items():
            logits = list_array(
                DesignMatrix(rows, weights.shape[1] - 1).times(weights).T
            )
            yield append_columns(
                rows.drop_columns(ENCODED_COLUMNS),
                model_name=pa.repeat(name, len(rows)),
                _logits=logits,
            )


def _level_contribution(weights: Column, indicator: Column) -> Column:
    return F.when(
        indicator >= 0, F.get(weights, F.size("numeric_values") + indicator)
    ).otherwise(0.0)


def _intercept_only_weights(shares: np.ndarray, width: int) -> np.ndarray:
    """Return the weights of an intercept-only model whose class probabilities are proportional to ``shares``."""
    weights = np.zeros((len(shares), width + 1))
    log_shares = np.log(shares[shares > 0])
    weights[:, -1] = LOG_ZERO
    weights[shares > 0, -1] = log_shares - log_shares.mean()
    return weights
