"""Voting and stacking ensembles over a set of base classifiers."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairfold.functions.columns import named_exprs
from fairfold.models.candidates import Candidates, Problem, fit_candidates
from fairfold.models.logistic import Logistic
from fairfold.models.selection import split_train_validation
from fairfold.operators.encoding import VectorFeatures
from fairfold.operators.metrics import majority_vote
from fairfold.operators.ordering import DEFAULT_SEED
from fairfold.sources.scratch import materialize

FULL_FIT_NO = 0


@dataclass(frozen=True)
class EnsemblePredictions:
    """The base models' out-of-fold probabilities, and holdout predictions of the base models, 'vote' and 'stacked'."""

    out_of_fold: DataFrame
    holdout_predictions: DataFrame


def fit_ensembles(
    split_df: DataFrame,
    problem: Problem,
    base_models: Candidates,
    n_folds: int = 5,
    seed: int = DEFAULT_SEED,
) -> EnsemblePredictions:
    """Combine base models by majority vote, and by stacking a softmax regression on their class probabilities.

    The meta-model trains only on out-of-fold probabilities to avoid leakage. Test rows are scored by base models
    fitted on the full training set, in the same pass as the folds.
    """
    materialized_df = materialize(split_df)
    train_df = materialized_df.filter("segment = 'train'")
    test_df = materialized_df.filter("segment = 'test'")
    fold_train_df, fold_validation_df = split_train_validation(train_df, n_folds)
    all_fits_df = fold_train_df.withColumn(
        "fit_nos", F.array_prepend("fit_nos", FULL_FIT_NO)
    )
    scoring_df = fold_validation_df.unionByName(
        test_df.withColumn("fit_no", F.lit(FULL_FIT_NO))
    )
    predictions = materialize(
        fit_candidates(all_fits_df, problem, base_models, seed).predict(scoring_df)
    )
    out_of_fold = predictions.filter(f"fit_no != {FULL_FIT_NO}")
    test_predictions = predictions.filter(f"fit_no = {FULL_FIT_NO}")
    group_cols = [*problem.key_columns, "actual"]

    def build_meta_features(df: DataFrame) -> DataFrame:
        ordered_probabilities = (
            "sort_array(collect_list(struct(model_name, probabilities))).probabilities"
        )
        return df.groupBy(group_cols).agg(
            *named_exprs(features=f"flatten({ordered_probabilities})")
        )

    meta_problem = Problem(problem.key, "actual", VectorFeatures())
    meta_model = fit_candidates(
        materialize(build_meta_features(out_of_fold)),
        meta_problem,
        {"stacked": Logistic()},
        seed,
    )
    vote_df = majority_vote(test_predictions, group_cols).withColumn(
        "model_name", F.lit("vote")
    )

    prediction_dfs = (
        test_predictions,
        vote_df,
        meta_model.predict(build_meta_features(test_predictions)),
    )
    holdout_df = reduce(
        DataFrame.union,
        (df.select("model_name", *group_cols, "predicted") for df in prediction_dfs),
    )
    return EnsemblePredictions(
        out_of_fold.withColumnRenamed("fit_no", "fold_no"), holdout_df
    )
