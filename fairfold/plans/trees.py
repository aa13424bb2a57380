"""Decision tree, random forest and tree ensemble pipelines for the numeric datasets."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairfold.functions.columns import named_exprs
from fairfold.models.candidates import Candidates, Fitted, Problem, fit_candidates
from fairfold.models.ensembles import fit_ensembles
from fairfold.models.forest import MAX_DEPTH, MAX_SAMPLES, Forest
from fairfold.models.paths import trace_decision_paths
from fairfold.models.selection import (
    split_train_validation,
    holdout_scores,
    select_and_evaluate,
)
from fairfold.operators import metrics
from fairfold.operators.encoding import VectorFeatures
from fairfold.operators.ordering import DEFAULT_SEED
from fairfold.operators.splits import stratified_folds
from fairfold.plans.inputs import DatasetCatalog, read_dataset_samples
from fairfold.plans.matrices import hold_out
from fairfold.sources.results import Run, publish
from fairfold.sources.scratch import materialize

__all__ = [
    "decision_tree",
    "decision_paths",
    "random_forest",
    "impurity_importance",
    "tumour_tree_study",
    "flower_tree_study",
    "oof_predict",
    "ensemble_study",
]

CLASSIFICATION_PROBLEM = Problem("sample_id", "class_code", VectorFeatures())
MODEL_NAME = "model"
N_FOLDS = 5
N_TOP_FEATURES = 10

# Base estimators of the ensemble: fully grown trees, named after the feature indices they may use.
FEATURE_SUBSET_TREES: Candidates = {
    "tree_012": Forest.single_tree(inputs=(0, 1, 2)),
    "tree_013": Forest.single_tree(inputs=(0, 1, 3)),
    "tree_123": Forest.single_tree(inputs=(1, 2, 3)),
}


def _with_feature_names(
    rows: DataFrame, catalog: DatasetCatalog, dataset: str
) -> DataFrame:
    keyed_df = rows.withColumns(
        {"dataset": F.lit(dataset), "feature_no": F.expr("feature + 1")}
    )
    return catalog.name_features(keyed_df).drop("dataset")


def _rank_feature_importances(
    fitted: Fitted, name: str, catalog: DatasetCatalog, dataset: str
) -> DataFrame:
    ranked = _with_feature_names(fitted.families[0].importances(name), catalog, dataset)
    return ranked.select("feature_no", "feature_name", "importance", "place")


def decision_tree(
    spark: SparkSession, data_dir: str, *, dataset: str = "tumours", max_depth: int = 5
) -> DataFrame:
    """Fit an interpretable classification tree and return one row per node; node i has children 2i and 2i + 1."""
    fitted = fit_candidates(
        read_dataset_samples(spark, data_dir, dataset),
        CLASSIFICATION_PROBLEM,
        {MODEL_NAME: Forest.single_tree(max_depth)},
    )
    return _with_feature_names(
        fitted.families[0].nodes(MODEL_NAME), DatasetCatalog(spark, data_dir), dataset
    ).select(
        "node_no",
        "node_depth",
        "feature_name",
        "threshold",
        "n_rows",
        "gini",
        F.get(fitted.problem.class_labels(), "label").alias("majority_code"),
    )


def decision_paths(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    dataset: str = "flowers",
    max_depth: int = 3,
) -> DataFrame:
    """Fit a shallow tree and explain each prediction with the sample's root-to-leaf decision path.

    Writes the tree's ``nodes`` and every sample's ``paths``.
    """
    samples = read_dataset_samples(spark, data_dir, dataset)
    catalog = DatasetCatalog(spark, data_dir)
    fitted = fit_candidates(
        samples, CLASSIFICATION_PROBLEM, {MODEL_NAME: Forest.single_tree(max_depth)}
    )
    leaf_class_code = F.when(
        F.isnull("feature"), F.get(fitted.problem.class_labels(), "label")
    )
    nodes = _with_feature_names(fitted.families[0].nodes(MODEL_NAME), catalog, dataset)
    nodes = catalog.name_classes(
        nodes.withColumns({"dataset": F.lit(dataset), "class_code": leaf_class_code}),
        output="predicted_class",
    )
    with publish(spark, "decision_paths", output_dir) as run:
        steps = trace_decision_paths(
            samples.select("sample_id", "features"),
            "features",
            run.write("nodes", nodes),
        )
        columns = [
            "sample_id",
            "step_no",
            "node_no",
            "feature_name",
            "threshold",
            "feature_value",
            "direction",
        ]
        return run.write("paths", steps.select(*columns, "predicted_class"))


def random_forest(
    spark: SparkSession,
    data_dir: str,
    *,
    dataset: str = "tumours",
    n_trees: int = 300,
    max_samples: int = MAX_SAMPLES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit a binary random forest classifier and predict the probability of class 1 for each unlabelled sample.

    Each tree is trained on its own subsample of the labelled data, capped at roughly ``max_samples`` rows.
    """
    samples = read_dataset_samples(spark, data_dir, dataset)
    problem = replace(CLASSIFICATION_PROBLEM, classes=(0, 1))
    fitted = fit_candidates(
        samples, problem, {MODEL_NAME: Forest(n_trees, max_samples=max_samples)}, seed
    )
    predictions = fitted.predict(samples.filter("class_code IS NULL"))
    return predictions.selectExpr(
        "sample_id", "probabilities[1] AS probability", "predicted AS predicted_code"
    )


def impurity_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    dataset: str = "tumours",
    n_trees: int = 300,
    max_samples: int = MAX_SAMPLES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Rank a dataset's features by impurity decrease, using the same forest as ``random_forest``."""
    forest = Forest(n_trees, max_samples=max_samples)
    fitted = fit_candidates(
        read_dataset_samples(spark, data_dir, dataset),
        CLASSIFICATION_PROBLEM,
        {MODEL_NAME: forest},
        seed,
    )
    ranked = _rank_feature_importances(
        fitted, MODEL_NAME, DatasetCatalog(spark, data_dir), dataset
    )
    return ranked.withColumn("in_top_10", F.col("place") <= N_TOP_FEATURES)


def _run_tree_study(
    run: Run,
    data_dir: str,
    dataset: str,
    depths: Sequence[int | None],
    metric: str,
    n_trees: int,
    seed: int,
) -> DataFrame:
    """Compare single trees with forests at each depth, breaking ties by single tree first, then lower depth."""
    model_factories = {
        "Decision Tree": Forest.single_tree,
        "Random Forest": lambda depth: Forest(n_trees, depth),
    }
    candidates = {
        f"{family}/{depth}": factory(depth or MAX_DEPTH)
        for family, factory in model_factories.items()
        for depth in depths
    }
    catalog = DatasetCatalog(run.spark, data_dir)
    split_df = materialize(
        hold_out(read_dataset_samples(run.spark, data_dir, dataset), seed)
    )
    selection = select_and_evaluate(
        split_df, CLASSIFICATION_PROBLEM, candidates, metric, N_FOLDS, seed
    )

    leaderboard = selection.leaderboard.withColumnRenamed(
        "model_name", "candidate"
    ).selectExpr(
        "split_part(candidate, '/', 1) AS model_name",
        "split_part(candidate, '/', 2) AS max_depth",
        "* EXCEPT (candidate)",
    )
    predictions = selection.holdout_predictions.withColumn("dataset", F.lit(dataset))
    confusion = catalog.name_classes(
        metrics.confusion_matrix(predictions, ["dataset"]), "actual", "actual_name"
    )
    importances = _rank_feature_importances(
        selection.fitted, selection.winner, catalog, dataset
    )
    run.write_all(
        design=split_df.select("sample_id", "segment", "fold_no"),
        leaderboard=leaderboard,
        holdout_predictions=predictions,
        class_report=catalog.name_classes(
            metrics.classification_report(predictions, ["dataset"])
        ),
        confusion_matrix=catalog.name_classes(confusion, "predicted", "predicted_name"),
        importances=importances,
        top_features=importances.filter(f"place <= {N_TOP_FEATURES}"),
    )
    return leaderboard.drop("weighted_f1")


def tumour_tree_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_trees: int = 300,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Select a tree or forest for the tumours dataset by cross-validated balanced accuracy.

    The best model is evaluated once on the holdout set. Writes the ``design``, the ``leaderboard``, and the best
    model's holdout results, ``importances`` and ``top_features``.
    """
    with publish(spark, "tumour_tree_study", output_dir) as run:
        return _run_tree_study(
            run,
            data_dir,
            "tumours",
            (2, 3, 4, 5, None),
            "balanced_accuracy",
            n_trees,
            seed,
        )


def flower_tree_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_trees: int = 300,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Select a tree or forest for the three-class flowers dataset by cross-validated accuracy.

    The best model is evaluated once on the holdout set. Writes the ``design``, the ``leaderboard``, and the best
    model's holdout results, ``importances`` and ``top_features``.
    """
    with publish(spark, "flower_tree_study", output_dir) as run:
        leaderboard = _run_tree_study(
            run, data_dir, "flowers", (1, 2, 3, 4, 5, None), "accuracy", n_trees, seed
        )
    return leaderboard.drop("balanced_accuracy")


def oof_predict(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute out-of-fold class probabilities for every labelled flower sample, as input for stacking."""
    labelled_df = read_dataset_samples(spark, data_dir, "flowers").filter(
        "class_code IS NOT NULL"
    )
    folds_df = materialize(
        stratified_folds(
            labelled_df,
            CLASSIFICATION_PROBLEM.key,
            CLASSIFICATION_PROBLEM.label,
            n_folds=N_FOLDS,
            seed=seed,
        )
    )
    train_df, validation_df = split_train_validation(folds_df, N_FOLDS)
    fitted = fit_candidates(
        train_df, CLASSIFICATION_PROBLEM, FEATURE_SUBSET_TREES, seed
    )
    return fitted.per_class(fitted.predict(validation_df)).select(
        "sample_id",
        *named_exprs(member_name="model_name", for_class="class", fold_no="fit_no"),
        "probability",
    )


def ensemble_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare three feature-subset trees and their voting and stacking ensembles on the same flowers holdout set.

    Writes the ``design``, the ``out_of_fold`` probabilities, the ``holdout_predictions`` and their ``scores``.
    """
    split_df = materialize(
        hold_out(read_dataset_samples(spark, data_dir, "flowers"), seed)
    )
    ensemble = fit_ensembles(
        split_df, CLASSIFICATION_PROBLEM, FEATURE_SUBSET_TREES, N_FOLDS, seed
    )
    with publish(spark, "ensemble_study", output_dir) as run:
        outputs = run.write_all(
            design=split_df.select("sample_id", "segment", "fold_no"),
            out_of_fold=ensemble.out_of_fold,
            holdout_predictions=ensemble.holdout_predictions,
        )
        n_train_rows = split_df.filter("segment = 'train'").count()
        scores = holdout_scores(
            outputs["holdout_predictions"], ["model_name"], n_train_rows
        )
        return run.write("scores", scores).drop("balanced_accuracy", "weighted_f1")
