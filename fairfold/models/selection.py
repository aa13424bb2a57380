"""Model selection by cross-validation, for data where row order does not matter.

Inputs come from :func:`fairfold.operators.splits.stratified_holdout` or ``stratified_folds``. Test rows are
excluded from fitting and selection, and are used once, to evaluate the best model.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairfold.functions.columns import named_exprs, quoted
from fairfold.models.candidates import Candidates, Fitted, Problem, fit_candidates
from fairfold.operators.lookup import create_local_df
from fairfold.operators.metrics import classification_summary
from fairfold.operators.ordering import DEFAULT_SEED
from fairfold.operators.splits import stratified_folds
from fairfold.sources.scratch import materialize

HOLDOUT_METRICS = ("accuracy", "balanced_accuracy", "macro_f1", "weighted_f1")
# Means equal to this many decimals differ only by floating-point summation order and are treated as ties.
TIE_DECIMALS = 12


@dataclass(frozen=True)
class SelectionResult:
    """The result of :func:`select_and_evaluate`. Only the winner's leaderboard row has holdout metrics."""

    leaderboard: DataFrame
    winner: str
    fitted: Fitted
    holdout_predictions: DataFrame


def split_train_validation(
    folded_df: DataFrame, n_folds: int
) -> tuple[DataFrame, DataFrame]:
    """Return training rows, with the other folds as ``fit_nos``, and validation rows, with their own as ``fit_no``."""
    return (
        folded_df.selectExpr(
            "*", f"array_remove(sequence(1, {n_folds}), fold_no) AS fit_nos"
        ),
        folded_df.selectExpr("*", "fold_no AS fit_no"),
    )


def out_of_fold_predictions(
    folded_df: DataFrame,
    problem: Problem,
    candidates: Candidates,
    n_folds: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Predict every row with each candidate trained on the other folds. ``fit_no`` is the row's fold."""
    train_df, validation_df = split_train_validation(folded_df, n_folds)
    return fit_candidates(train_df, problem, candidates, seed).predict(validation_df)


def repeated_fold_scores(
    df: DataFrame,
    problem: Problem,
    candidates: Candidates,
    n_folds: int = 5,
    n_repeats: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run repeated stratified k-fold and return classification metrics per candidate, ``repeat_no`` and ``fold_no``."""
    key_cols = list(map(quoted, problem.key_columns))
    fit_no_expr = f"(repeat_no - 1) * {n_folds} + fold_no AS fit_no"
    # Assign folds using only keys and labels. The features are materialized once, with the folds of all repeats.
    labels_df = df.select(*key_cols, quoted(problem.label))
    folded_df = stratified_folds(
        labels_df,
        problem.key,
        problem.label,
        n_folds=n_folds,
        n_repeats=n_repeats,
        seed=seed,
    )
    folds_df = folded_df.groupBy(*key_cols).agg(
        *named_exprs(_folds=f"collect_list(struct(repeat_no, fold_no, {fit_no_expr}))")
    )
    materialized_df = materialize(
        df.drop("repeat_no", "fold_no").join(folds_df, problem.key_columns)
    )
    train_df = materialized_df.selectExpr(
        "*",
        f"array_except(sequence(1, {n_folds * n_repeats}), _folds.fit_no) AS fit_nos",
    )
    validation_df = materialized_df.selectExpr("* EXCEPT (_folds)", "inline(_folds)")
    predictions_df = fit_candidates(train_df, problem, candidates, seed).predict(
        validation_df, ["repeat_no", "fold_no"]
    )
    return classification_summary(
        predictions_df, ["model_name", "repeat_no", "fold_no"]
    )


def select_and_evaluate(
    split_df: DataFrame,
    problem: Problem,
    candidates: Candidates,
    metric: str,
    n_folds: int = 5,
    seed: int = DEFAULT_SEED,
) -> SelectionResult:
    """Rank candidates by a cross-validated metric, refit the best on all training rows and test it once.

    Ties are broken by the lower standard deviation across folds, then by candidate order.
    """
    if metric not in HOLDOUT_METRICS:
        raise ValueError(f"metric must be one of {', '.join(HOLDOUT_METRICS)}")
    materialized_df = materialize(split_df)
    train_df = materialized_df.filter("segment = 'train'")
    test_df = materialized_df.filter("segment = 'test'")
    predictions_df = out_of_fold_predictions(
        train_df, problem, candidates, n_folds, seed
    )
    scores = (
        classification_summary(predictions_df, ["model_name", "fit_no"])
        .groupBy("model_name")
        .agg(
            *named_exprs(
                train_rows="sum(n_samples)",
                cv_mean=f"round(avg({metric}), {TIE_DECIMALS})",
                cv_std=f"round(stddev_pop({metric}), {TIE_DECIMALS})",
            )
        )
        .collect()
    )
    scores.sort(
        key=lambda row: (
            -row.cv_mean,
            row.cv_std,
            list(candidates).index(row.model_name),
        )
    )

    winner = scores[0].model_name
    fitted = fit_candidates(train_df, problem, {winner: candidates[winner]}, seed)
    holdout_df = materialize(fitted.predict(test_df).drop("fit_no"))
    test_rows, *test_metrics = (
        classification_summary(holdout_df).select("n_samples", *HOLDOUT_METRICS).first()
    )

    records = [
        (
            name,
            train_rows,
            test_rows,
            mean,
            std,
            rank,
            *(test_metrics if rank == 1 else [None] * len(test_metrics)),
        )
        for rank, (name, train_rows, mean, std) in enumerate(scores, start=1)
    ]
    schema = f"""model_name string, train_rows bigint, test_rows bigint, cv_mean double, cv_std double, place int,
        {', '.join(f'{name} double' for name in HOLDOUT_METRICS)}"""
    return SelectionResult(
        create_local_df(split_df.sparkSession, records, schema),
        winner,
        fitted,
        holdout_df,
    )


def holdout_scores(
    predictions_df: DataFrame, group_cols: Sequence[str], train_rows: int
) -> DataFrame:
    """Return ``train_rows``, ``test_rows`` and the classification metrics for each group of holdout predictions."""
    return classification_summary(predictions_df, group_cols).select(
        *group_cols,
        F.lit(train_rows).cast("bigint").alias("train_rows"),
        *named_exprs(test_rows="n_samples"),
        *HOLDOUT_METRICS,
    )
