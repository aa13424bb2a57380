"""Linear and ridge regression of disease progression."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairfold.models.linear import LinearFit, RegressionStats, Ridge, predict_all
from fairfold.operators import profiling
from fairfold.operators.lookup import create_local_df
from fairfold.operators.metrics import regression_summary
from fairfold.operators.ordering import DEFAULT_SEED
from fairfold.plans.inputs import DatasetCatalog, read_dataset_samples
from fairfold.plans.matrices import split_outcomes
from fairfold.sources.results import publish
from fairfold.sources.scratch import materialize

__all__ = ["linear_coefficients", "ridge_regression", "regression_study"]

DATASET = "progression"

# Candidate models in order of preference, keyed by display name.
LEAST_SQUARES = Ridge(alpha=0)
RIDGE_CANDIDATES = {
    "Ridge Regression": Ridge(alpha=10),
    "Polynomial Ridge (degree 2)": Ridge(alpha=50, polynomial=True),
}
REGRESSION_CANDIDATES = {"Linear Regression": LEAST_SQUARES, **RIDGE_CANDIDATES}

REFIT_SEGMENTS = ("train", "validation")
LEADERBOARD_SCHEMA = """model_name string, train_rows bigint, validation_rows bigint, test_rows bigint,
    validation_rmse double, validation_mae double, validation_r2 double, selected boolean,
    test_rmse double, test_mae double, test_r2 double"""


@dataclass(frozen=True)
class RegressionSelection:
    """Result of :func:`select_regression_model`. ``baseline`` is a least squares fit on the train and validation sets."""

    leaderboard: DataFrame
    test_predictions: DataFrame
    split: DataFrame
    baseline: LinearFit


def select_regression_model(
    spark: SparkSession, data_dir: str, dataset: str = DATASET, seed: int = DEFAULT_SEED
) -> RegressionSelection:
    """Select a model by validation RMSE, refit it on the train and validation sets, and evaluate it once on the test set."""
    split_df = materialize(
        split_outcomes(spark, data_dir, dataset, seed).withColumnRenamed(
            "outcome", "actual"
        )
    )
    stats = RegressionStats(
        split_df, "features", "actual", REGRESSION_CANDIDATES.values(), "segment"
    )
    models = {
        name: stats.fit(estimator, ["train"])
        for name, estimator in REGRESSION_CANDIDATES.items()
    }
    validation_predictions = predict_all(
        split_df.filter("segment = 'validation'"), "features", models
    )
    validation_summary = regression_summary(validation_predictions, ["model_name"])
    validation_metrics = {
        row.model_name: (row.rmse, row.mae, row.r2)
        for row in validation_summary.collect()
    }
    best_name = min(REGRESSION_CANDIDATES, key=lambda name: validation_metrics[name][0])

    refit_models = {
        best_name: stats.fit(REGRESSION_CANDIDATES[best_name], REFIT_SEGMENTS)
    }
    test_predictions = predict_all(
        split_df.filter("segment = 'test'"), "features", refit_models
    )
    size_cols = ["train_rows", "validation_rows", "test_rows"]
    test_summary = regression_summary(test_predictions, size_cols).first()
    test_metrics = dict.fromkeys(REGRESSION_CANDIDATES, (None, None, None)) | {
        best_name: (test_summary.rmse, test_summary.mae, test_summary.r2)
    }
    leaderboard_rows = [
        (
            name,
            *test_summary[: len(size_cols)],
            *validation_metrics[name],
            name == best_name,
            *metrics,
        )
        for name, metrics in test_metrics.items()
    ]
    return RegressionSelection(
        create_local_df(spark, leaderboard_rows, LEADERBOARD_SCHEMA),
        test_predictions.selectExpr(
            "model_name",
            "sample_id",
            "actual",
            "predicted",
            "actual - predicted AS residual",
        ),
        split_df,
        stats.fit(LEAST_SQUARES, REFIT_SEGMENTS),
    )


def _build_coefficient_table(
    spark: SparkSession, data_dir: str, dataset: str, fit: LinearFit
) -> DataFrame:
    ranked_coefficients = sorted(
        enumerate(fit.coefficients, start=1), key=lambda entry: -abs(entry[1])
    )
    coefficients_df = create_local_df(
        spark,
        [
            (dataset, *entry, rank, fit.intercept)
            for rank, entry in enumerate(ranked_coefficients, start=1)
        ],
        "dataset string, feature_no int, coefficient double, place int, intercept double",
    )
    magnitude = F.abs("coefficient").alias("absolute_coefficient")
    named_df = DatasetCatalog(spark, data_dir).name_features(coefficients_df)
    return named_df.select(
        "feature_no", "feature_name", "coefficient", magnitude, "place", "intercept"
    )


def linear_coefficients(
    spark: SparkSession, data_dir: str, *, dataset: str = DATASET
) -> DataFrame:
    """Fit least squares on standardized features and rank the coefficients by absolute value."""
    stats = RegressionStats(
        read_dataset_samples(spark, data_dir, dataset),
        "features",
        "outcome",
        [LEAST_SQUARES],
    )
    return _build_coefficient_table(spark, data_dir, dataset, stats.fit(LEAST_SQUARES))


def ridge_regression(
    spark: SparkSession, data_dir: str, *, dataset: str = DATASET
) -> DataFrame:
    """Fit linear and polynomial ridge regressions on the labelled samples and predict every sample."""
    samples = read_dataset_samples(spark, data_dir, dataset)
    stats = RegressionStats(samples, "features", "outcome", RIDGE_CANDIDATES.values())
    models = {
        name: stats.fit(estimator) for name, estimator in RIDGE_CANDIDATES.items()
    }
    return predict_all(samples, "features", models).select(
        "model_name", "sample_id", "outcome", "predicted"
    )


def regression_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    dataset: str = DATASET,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare linear, ridge and polynomial ridge regression by validation RMSE, and test the best model once.

    Writes the split assignments (``design``), the ``leaderboard``, the ``test_predictions`` with a summary and
    histogram of their residuals, and the linear baseline's ``coefficients``.
    """
    selection = select_regression_model(spark, data_dir, dataset, seed)
    with publish(spark, "regression_study", output_dir) as run:
        test_predictions = run.write("test_predictions", selection.test_predictions)
        run.write_all(
            design=selection.split.select("sample_id", "segment"),
            leaderboard=selection.leaderboard,
            residual_summary=profiling.describe(
                test_predictions, "residual", ["model_name"]
            ),
            residual_histogram=profiling.histogram(
                test_predictions, "residual", ["model_name"]
            ),
            coefficients=_build_coefficient_table(
                spark, data_dir, dataset, selection.baseline
            ),
        )
    return selection.leaderboard
