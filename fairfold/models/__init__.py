"""Estimators that fit all folds and candidate models of a study in shared passes over the data."""

from fairfold.models.candidates import Fitted, Problem, fit_candidates
from fairfold.models.forest import Forest
from fairfold.models.forward import validate_forward
from fairfold.models.knn import Neighbours
from fairfold.models.logistic import Baseline, Logistic
from fairfold.models.mllib import SparkEstimator
from fairfold.models.selection import select_and_evaluate

__all__ = [
    "Baseline",
    "Fitted",
    "Forest",
    "Logistic",
    "Neighbours",
    "Problem",
    "SparkEstimator",
    "fit_candidates",
    "select_and_evaluate",
    "validate_forward",
]
