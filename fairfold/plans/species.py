"""Seabird species classification: data preparation, model selection and robustness checks."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairfold.functions.columns import named_exprs
from fairfold.models.candidates import Candidates, Fitted, Problem, fit_candidates
from fairfold.models.forest import Forest
from fairfold.models.importance import macro_f1, permutation_importance
from fairfold.models.knn import Neighbours
from fairfold.models.logistic import Logistic
from fairfold.models.selection import (
    TIE_DECIMALS,
    holdout_scores,
    repeated_fold_scores,
    select_and_evaluate,
)
from fairfold.operators import metrics, profiling
from fairfold.operators.cleaning import count_missing
from fairfold.operators.encoding import FeatureRoles
from fairfold.operators.ordering import DEFAULT_SEED
from fairfold.operators.splits import stratified_folds, stratified_holdout
from fairfold.plans.inputs import read_complete_specimens
from fairfold.session import map_concurrently
from fairfold.sources.results import get_latest_run, publish
from fairfold.sources.scratch import materialize
from fairfold.sources.tables import (
    BIRD_CATEGORICAL_COLUMNS,
    BIRD_COLUMNS,
    MEASUREMENT_COLUMNS,
    SPECIMENS,
)

__all__ = [
    "complete_cases",
    "impute_missing",
    "stratified_kfold",
    "logistic_multinomial",
    "species_study",
    "repeated_cv_summary",
    "feature_ablation",
    "species_permutation_importance",
]

BIRD_FEATURES = FeatureRoles(MEASUREMENT_COLUMNS, BIRD_CATEGORICAL_COLUMNS)
SPECIES_PROBLEM = Problem("specimen_id", "species", BIRD_FEATURES)
TEST_FRACTION = 0.25

# Candidate models and ablation feature sets, keyed by the name used in reports.
SOFTMAX_CANDIDATES: Candidates = {"Logistic Regression": Logistic()}
SPECIES_CANDIDATES: Candidates = {
    **SOFTMAX_CANDIDATES,
    "Random Forest": Forest(min_leaf=2),
    "kNN": Neighbours(7),
}
FEATURE_SETS = {
    "Full feature set": BIRD_FEATURES,
    "Morphology only": FeatureRoles(numeric=MEASUREMENT_COLUMNS),
    "Island only": FeatureRoles(categorical=("island",)),
}


def _split_train_test(
    spark: SparkSession, data_dir: str, seed: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the complete specimens with segment and fold assignments, followed by the train and test subsets."""
    specimens_df = read_complete_specimens(spark, data_dir)
    split_df = materialize(
        stratified_holdout(
            specimens_df,
            SPECIES_PROBLEM.key,
            SPECIES_PROBLEM.label,
            TEST_FRACTION,
            seed=seed,
        )
    )
    return (
        split_df,
        split_df.filter("segment = 'train'"),
        split_df.filter("segment = 'test'"),
    )


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the specimens with a species label and no missing features, with the year as a categorical column."""
    return read_complete_specimens(spark, data_dir)


def impute_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in all specimens using the medians and modes of the labelled specimens."""
    specimens_df = SPECIMENS.read(spark, data_dir).withColumn("fit_no", F.lit(0))
    encoder = BIRD_FEATURES.fit(specimens_df.filter("species IS NOT NULL"))
    imputed_df = encoder.fill(
        count_missing(specimens_df, BIRD_FEATURES.columns, "gaps_before")
    )
    return count_missing(imputed_df, BIRD_FEATURES.columns, "gaps_after").selectExpr(
        "specimen_id",
        "island",
        *MEASUREMENT_COLUMNS,
        "sex",
        "survey_year",
        "gaps_before - gaps_after AS cells_filled",
    )


def stratified_kfold(
    spark: SparkSession,
    data_dir: str,
    *,
    n_folds: int = 5,
    n_repeats: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign the complete specimens to random folds for repeated stratified k-fold cross-validation."""
    specimens_df = read_complete_specimens(spark, data_dir)
    folds_df = stratified_folds(
        specimens_df,
        SPECIES_PROBLEM.key,
        SPECIES_PROBLEM.label,
        n_folds=n_folds,
        n_repeats=n_repeats,
        seed=seed,
    )
    return folds_df.select(
        "specimen_id", "repeat_no", "species", "class_rows", "fold_no"
    )


def logistic_multinomial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the species classifier on the complete specimens and score all specimens, imputing missing values."""
    fitted = fit_candidates(
        read_complete_specimens(spark, data_dir), SPECIES_PROBLEM, SOFTMAX_CANDIDATES
    )
    specimens_df = count_missing(
        SPECIMENS.read(spark, data_dir), list(BIRD_COLUMNS), "gaps"
    )
    return fitted.per_class(fitted.predict(specimens_df, ["gaps"])).selectExpr(
        "specimen_id",
        "class AS class_name",
        "gaps = 0 AS was_training",
        "probability",
        "class = predicted AS is_predicted",
    )


def species_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    candidates: Candidates = SPECIES_CANDIDATES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare species classifiers by cross-validated macro F1, and evaluate the best once on a holdout set.

    Writes the data profile, the split ``design``, the ``leaderboard``, the selected ``model`` and its holdout results.
    """
    split_df, _, test_df = _split_train_test(spark, data_dir, seed)
    selection = select_and_evaluate(
        split_df,
        SPECIES_PROBLEM,
        dict(sorted(candidates.items())),
        "macro_f1",
        seed=seed,
    )
    predictions_df = selection.holdout_predictions
    with publish(spark, "species_study", output_dir) as run:
        selection.fitted.save(run.section("model"))
        run.write_all(
            missing_counts=profiling.count_missing_by_column(
                SPECIMENS.read(spark, data_dir), list(BIRD_COLUMNS)
            ),
            class_counts=profiling.class_balance(split_df, SPECIES_PROBLEM.label),
            design=split_df.select(SPECIES_PROBLEM.key, "segment", "fold_no"),
            leaderboard=selection.leaderboard,
            holdout_predictions=predictions_df,
            confusion_matrix=metrics.confusion_matrix(predictions_df),
            misclassified=predictions_df.filter("actual != predicted").join(
                test_df.select(SPECIES_PROBLEM.key, *BIRD_FEATURES.columns),
                SPECIES_PROBLEM.key,
            ),
        )
    return selection.leaderboard


def repeated_cv_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_folds: int = 5,
    n_repeats: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Measure the variability of the classifier's scores with repeated cross-validation on the training set.

    Writes the ``fold_scores`` and their ``summary``: mean and sample standard deviation per metric.
    """
    _, train_df, _ = _split_train_test(spark, data_dir, seed)
    scores_df = repeated_fold_scores(
        train_df.select(list(SPECIMENS.columns)),
        SPECIES_PROBLEM,
        SOFTMAX_CANDIDATES,
        n_folds,
        n_repeats,
        seed,
    )
    with publish(spark, "repeated_cv_summary", output_dir) as run:
        unpivoted_df = run.write("fold_scores", scores_df).unpivot(
            "n_samples",
            ["accuracy", "balanced_accuracy", "macro_f1"],
            "metric_name",
            "value",
        )
        summary_df = unpivoted_df.groupBy("metric_name").agg(
            *named_exprs(
                train_rows=f"sum(n_samples) div {n_repeats}",
                n_splits=str(n_folds),
                n_repeats=str(n_repeats),
                n_folds="int(count(*))",
                mean_value=f"round(avg(value), {TIE_DECIMALS})",
                std_value=f"round(stddev_samp(value), {TIE_DECIMALS})",
            )
        )
        return run.write("summary", summary_df)


def feature_ablation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Refit the classifier on feature subsets to check whether it relies on survey location and year.

    Writes the ``holdout_predictions`` and ``scores`` for each feature set.
    """
    _, train_df, test_df = _split_train_test(spark, data_dir, seed)

    def fit_and_predict(name: str) -> DataFrame:
        fitted = fit_candidates(
            train_df,
            replace(SPECIES_PROBLEM, features=FEATURE_SETS[name]),
            SOFTMAX_CANDIDATES,
        )
        return fitted.predict(test_df).select(
            F.lit(name).alias("feature_set"), SPECIES_PROBLEM.key, "actual", "predicted"
        )

    with publish(spark, "feature_ablation", output_dir) as run:
        prediction_dfs = map_concurrently(spark, fit_and_predict, FEATURE_SETS)
        predictions_df = run.write(
            "holdout_predictions", reduce(DataFrame.union, prediction_dfs)
        )
        return run.write(
            "scores", holdout_scores(predictions_df, ["feature_set"], train_df.count())
        )


def species_permutation_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    n_repeats: int = 20,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Measure the drop in holdout macro F1 when each raw feature column is permuted.

    ``model_dir`` is the output directory of a ``species_study`` run with the same seed, whose selected model is
    evaluated. If omitted, a softmax regression is fitted on the training set.
    """
    _, train_df, test_df = _split_train_test(spark, data_dir, seed)
    if model_dir:
        fitted = Fitted.load(get_latest_run(spark, model_dir).section("model"))
    else:
        fitted = fit_candidates(train_df, SPECIES_PROBLEM, SOFTMAX_CANDIDATES)
    importance_df = permutation_importance(fitted, test_df, macro_f1, n_repeats, seed)
    return importance_df.withColumnsRenamed(
        {"n_rows": "test_rows", "baseline": "baseline_f1"}
    )
