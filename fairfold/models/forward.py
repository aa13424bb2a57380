"""Forward validation: select a ranking model on the early rows only, then evaluate it once on the late holdout rows.

The split must have a binary (0/1) ``target`` column. Its ordering columns are the row key in the results.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairfold.functions.columns import nested_literal, named_exprs, quoted
from fairfold.models.candidates import Candidates, Fitted, Problem, fit_candidates
from fairfold.models.selection import TIE_DECIMALS
from fairfold.operators import ranking
from fairfold.operators.encoding import FeatureRoles
from fairfold.operators.lookup import create_local_df
from fairfold.operators.ordering import DEFAULT_SEED
from fairfold.operators.splits import OrderedSplit
from fairfold.session import run_concurrently
from fairfold.sources.scratch import materialize

HOLDOUT_METRICS = (
    "late_ap",
    "late_auc",
    "late_balanced_accuracy",
    "top_1_lift",
    "top_10_lift",
)


def build_response_problem(key: Sequence[str], features: FeatureRoles) -> Problem:
    """Define the binary classification problem of predicting ``target`` from the given features."""
    return Problem(tuple(key), "target", features, classes=(0, 1))


def predict_response_scores(fitted: Fitted, df: DataFrame) -> DataFrame:
    """Return each candidate's positive-class probability as ``score``, with ``fold_no``, the key and ``target``."""
    key_cols = map(quoted, fitted.problem.key_columns)
    return fitted.predict(df).selectExpr(
        "model_name",
        "fit_no AS fold_no",
        *key_cols,
        "actual AS target",
        "probabilities[1] AS score",
    )


@dataclass(frozen=True)
class FoldEvaluation:
    """Validation ``scores`` and per-fold ``metrics`` for every candidate on the expanding-window folds."""

    scores: DataFrame
    metrics: DataFrame

    @property
    def leaderboard(self) -> DataFrame:
        """Metric means and population standard deviations across folds, ignoring undefined values."""
        return self.metrics.groupBy("model_name").agg(
            *named_exprs(
                cv_ap_mean=f"round(avg(average_precision), {TIE_DECIMALS})",
                cv_ap_std="stddev_pop(average_precision)",
                cv_lift_mean="avg(ap_lift)",
                cv_lift_std="stddev_pop(ap_lift)",
                cv_auc_mean="avg(roc_auc)",
            )
        )

    @cached_property
    def winner(self) -> str:
        """The candidate with the highest mean average precision. Ties are broken by name, ascending."""
        return (
            self.leaderboard.orderBy(F.desc("cv_ap_mean"), "model_name")
            .first()
            .model_name
        )

    @property
    def pooled_scores(self) -> DataFrame:
        """The best candidate's validation scores, pooled across folds into one ranking."""
        return self.scores.filter(F.col("model_name") == self.winner)


@dataclass(frozen=True)
class ForwardValidation:
    """The result of :func:`validate_forward`. Only the best candidate's summary row has holdout metrics."""

    folds: FoldEvaluation
    fitted: Fitted
    late_scores: DataFrame
    late_budgets: DataFrame
    summary: DataFrame


def evaluate_expanding_folds(
    split: OrderedSplit,
    features: FeatureRoles,
    candidates: Candidates,
    seed: int = DEFAULT_SEED,
) -> FoldEvaluation:
    """Fit every candidate on each expanding-window fold and compute ranking metrics on the following block."""
    fitted = fit_candidates(
        split.fold_members(),
        build_response_problem(split.order, features),
        candidates,
        seed,
    )
    scores = materialize(predict_response_scores(fitted, split.fold_validation()))
    metrics = ranking.ranking_metrics(scores, ["model_name", "fold_no"]).select(
        "model_name",
        "fold_no",
        F.element_at(
            nested_literal(split.fold_starts, "array<bigint>"), F.col("fold_no")
        ).alias("train_rows"),
        *named_exprs(validation_rows="n_rows", validation_positive_rate="base_rate"),
        "average_precision",
        "ap_lift",
        "roc_auc",
    )
    return FoldEvaluation(scores, materialize(metrics))


def validate_forward(
    split: OrderedSplit,
    features: FeatureRoles,
    candidates: Candidates,
    seed: int = DEFAULT_SEED,
) -> ForwardValidation:
    """Select the best candidate by cross-validation, refit it on all early rows, and score the holdout rows once."""
    spark = split.source.sparkSession
    folds = evaluate_expanding_folds(split, features, candidates, seed)
    best_candidate = {folds.winner: candidates[folds.winner]}
    fitted = fit_candidates(
        split.early, build_response_problem(split.order, features), best_candidate, seed
    )
    holdout_scores = materialize(
        predict_response_scores(fitted, split.late).drop("fold_no")
    )

    budgets, rank_metrics, confusion, leaderboard = run_concurrently(
        spark,
        lambda: materialize(
            ranking.budget_table(holdout_scores, split.order, ["model_name"])
        ),
        lambda: ranking.ranking_metrics(holdout_scores, ["model_name"]).first(),
        lambda: ranking.with_balanced_accuracy(
            ranking.confusion_counts_at_threshold(holdout_scores)
        ).first(),
        folds.leaderboard.collect,
    )
    lifts = dict(budgets.select("budget_share", "lift_vs_base").collect())
    holdout_metrics = [
        rank_metrics.average_precision,
        rank_metrics.roc_auc,
        confusion.balanced_accuracy,
        lifts[0.01],
        lifts[0.10],
    ]

    records = []
    for row in sorted(leaderboard, key=lambda row: (-row.cv_ap_mean, row.model_name)):
        is_selected = row.model_name == folds.winner
        records.append(
            (
                *row,
                is_selected,
                rank_metrics.n_rows,
                rank_metrics.base_rate,
                *(holdout_metrics if is_selected else [None] * len(holdout_metrics)),
            )
        )
    schema = f"""{folds.leaderboard.schema.toNullable().toDDL()}, selected boolean, late_rows bigint,
        late_base_rate double, {', '.join(f'{name} double' for name in HOLDOUT_METRICS)}"""
    return ForwardValidation(
        folds, fitted, holdout_scores, budgets, create_local_df(spark, records, schema)
    )
