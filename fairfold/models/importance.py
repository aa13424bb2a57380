"""Permutation importance: how much a metric drops when one raw column is permuted, without refitting."""

import math
import statistics
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from fairfold.functions.columns import quoted
from fairfold.functions.vectors import with_softmax
from fairfold.models.candidates import Fitted
from fairfold.models.logistic import LinearModels
from fairfold.models.selection import TIE_DECIMALS
from fairfold.operators.encoding import ENCODED_COLUMNS
from fairfold.operators.lookup import create_local_df
from fairfold.operators.metrics import classification_summary
from fairfold.operators.ordering import DEFAULT_SEED, shuffle_rows
from fairfold.operators.ranking import ranking_metrics
from fairfold.session import get_shuffle_partitions
from fairfold.sources.scratch import materialize, scratch_scope

# Takes predictions and grouping columns, and returns the grouping columns followed by the metric.
MetricFn = Callable[[DataFrame, Sequence[str]], DataFrame]

UNSHUFFLED = -1
# Approximate number of row pairs per task in the permutation join.
PAIRS_PER_TASK = 2**19


def average_precision(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute average precision per group, for ranking models with a binary target."""
    scored = predictions.selectExpr(
        *by, "actual AS target", "probabilities[1] AS score"
    )
    return ranking_metrics(scored, by, store=False).select(*by, "average_precision")


def macro_f1(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute macro-averaged F1 per group, for models that predict a class label."""
    return classification_summary(predictions, by).select(*by, "macro_f1")


def permutation_importance(
    fitted: Fitted,
    df: DataFrame,
    metric: MetricFn,
    n_repeats: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute permutation importance for a single fitted candidate.

    Returns one row per feature with the mean and population standard deviation of the metric drop, the feature's rank
    (``place``), ``n_rows`` and the unpermuted ``baseline``.
    """
    if n_repeats < 1 or len(fitted.parameters) != 1:
        raise ValueError(
            "permutation importance needs at least one repeat and exactly one fitted candidate"
        )
    predict = (
        _predict_permuted_linear
        if isinstance(fitted.families[0], LinearModels)
        else _predict_permuted_generic
    )
    with scratch_scope(df.sparkSession):
        encoded = materialize(fitted.encode(df))
        n_rows = encoded.count()
        metric_rows = metric(
            predict(encoded, fitted, n_repeats, seed), ["shuffled", "repeat_no"]
        ).collect()
    metric_values = {
        (feature_index, repeat_no): value
        for feature_index, repeat_no, value in metric_rows
    }

    baseline = metric_values[UNSHUFFLED, 0]
    drops = {
        name: [
            round(baseline - metric_values[feature_index, repeat + 1], TIE_DECIMALS)
            for repeat in range(n_repeats)
        ]
        for feature_index, name in enumerate(fitted.problem.features.columns)
    }
    ranked = sorted(drops, key=lambda name: (-statistics.fmean(drops[name]), name))
    return create_local_df(
        df.sparkSession,
        [
            (
                name,
                n_rows,
                baseline,
                statistics.fmean(drops[name]),
                statistics.pstdev(drops[name]),
                rank,
            )
            for rank, name in enumerate(ranked, start=1)
        ],
        "feature_name string, n_rows bigint, baseline double, importance_mean double, importance_std double, place int",
    )


def _join_permuted_columns(
    df: DataFrame, fitted: Fitted, columns: Sequence[str], n_repeats: int, seed: int
) -> DataFrame:
    """Repeat each row per ``repeat_no`` and ``shuffled`` feature, adding a random row's ``columns`` as ``donor_<name>``.

    Joining two independent random rankings on rank pairs the rows by a uniform permutation of the whole table.
    """
    repeated = df.selectExpr("*", f"explode(sequence(0, {n_repeats})) AS repeat_no")
    ranked = shuffle_rows(
        repeated, fitted.problem.key_columns, seed, "permutation", ["repeat_no"]
    )
    original = ranked.filter("repeat_no = 0").drop("repeat_no")
    donor_exprs = (f"{name} AS donor_{name}" for name in columns)
    donors = ranked.filter("repeat_no > 0").selectExpr(
        "repeat_no", "rank_no", *donor_exprs
    )
    # The join output is multiplied by the number of features, so its partitions must not be coalesced by input size.
    n_partitions = max(
        get_shuffle_partitions(df.sparkSession),
        math.ceil(df.count() * n_repeats / PAIRS_PER_TASK),
    )
    original, donors = (
        side.repartition(n_partitions, "rank_no") for side in (original, donors)
    )
    pairs = materialize(original.join(donors, "rank_no").drop("rank_no"))
    n_features = len(fitted.problem.features.columns)
    return pairs.selectExpr("*", f"explode(sequence(0, {n_features - 1})) AS shuffled")


def _mark_unshuffled(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", f"{UNSHUFFLED} AS shuffled", "0 AS repeat_no")


def _predict_permuted_linear(
    encoded: DataFrame, fitted: Fitted, n_repeats: int, seed: int
) -> DataFrame:
    """Score each row once with the linear model, then swap only the permuted feature's term in the logits."""
    (models,), (name,) = fitted.families, fitted.parameters
    key_cols = map(quoted, fitted.problem.key_columns)
    # A class whose coefficients are all zero, such as the first class of a binary model, has no terms to swap.
    classes = range(models.n_classes)
    term_cols = {
        k: f"terms_{k}"
        for k in classes
        if any(weights[name][k, :-1].any() for weights in models.weights.values())
    }
    terms = (models.terms(name)[k].alias(col_name) for k, col_name in term_cols.items())
    scored = materialize(
        encoded.select(*key_cols, "actual", models.logits(name), *terms)
    )
    logit_deltas = {
        k: f" + (donor_{col_name}[shuffled] - {col_name}[shuffled])"
        for k, col_name in term_cols.items()
    }
    logits = (f"_logits[{k}]{logit_deltas.get(k, '')}" for k in classes)
    permuted = _join_permuted_columns(
        scored, fitted, list(term_cols.values()), n_repeats, seed
    ).selectExpr(
        "actual", "shuffled", "repeat_no", f"array({', '.join(logits)}) AS _logits"
    )
    combined = permuted.unionByName(_mark_unshuffled(scored).select(permuted.columns))
    return fitted.with_predicted(with_softmax(combined, "_logits", models.n_classes))


def _predict_permuted_generic(
    encoded: DataFrame, fitted: Fitted, n_repeats: int, seed: int
) -> DataFrame:
    """Rescore every permuted row. Encoding is per column, so swapping an encoded value equals swapping the raw one."""
    roles = fitted.problem.features

    def build_swap_expr(array_col: str, offset: int, size: int) -> str:
        elements = [
            f"if(shuffled = {offset + i}, donor_{array_col}[{i}], {array_col}[{i}])"
            for i in range(size)
        ]
        return f"array({', '.join(elements)}) AS {array_col}" if elements else array_col

    permuted = _join_permuted_columns(
        encoded, fitted, ENCODED_COLUMNS, n_repeats, seed
    ).selectExpr(
        "fit_no",
        *map(quoted, fitted.problem.key_columns),
        "actual",
        "shuffled",
        "repeat_no",
        build_swap_expr("numeric_values", 0, len(roles.numeric)),
        build_swap_expr("indicators", len(roles.numeric), len(roles.categorical)),
    )
    return fitted.predict_encoded(permuted.unionByName(_mark_unshuffled(encoded)))
