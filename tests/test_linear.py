import json
from pathlib import Path

import numpy as np
import pytest

from fairfold.errors import VerificationError
from fairfold.models.linear import RegressionStats, Ridge
from fairfold.plans import regression, snapshot, wines
from fairfold.sources.results import publish
from tests import brute_force
from tests.support import records


def predict(name, training, rows):
    estimator = regression.REGRESSION_CANDIDATES[name]
    x_train, x_query = (np.stack(pdf.features) for pdf in (training, rows))
    if estimator.polynomial:
        x_train = brute_force.polynomial(x_train)
        x_query = brute_force.polynomial(x_query)
    coefficients = brute_force.fit_ridge(
        x_train, training.outcome.to_numpy(), estimator.alpha
    )
    return (
        brute_force.standardize(x_query, x_train) @ coefficients
        + training.outcome.mean()
    )


def test_least_squares_coefficients(spark, data_dir):
    rows = brute_force.load_samples(data_dir, "progression").dropna(subset="outcome")
    actual = (
        regression.linear_coefficients(spark, data_dir)
        .toPandas()
        .sort_values("feature_no")
    )
    np.testing.assert_allclose(
        actual.coefficient,
        brute_force.fit_ridge(np.stack(rows.features), rows.outcome.to_numpy(), 0),
        rtol=1e-9,
    )
    assert np.allclose(actual.intercept, rows.outcome.mean())
    assert actual.sort_values("place").absolute_coefficient.is_monotonic_decreasing


def test_collinear_features_get_minimum_norm_coefficients(spark):
    df = spark.range(2).selectExpr(
        "array(id * 0.1D, id * 0.3D + 7, 0.1D) AS features", "id * 4D AS outcome"
    )
    fit = RegressionStats(df, "features", "outcome", [Ridge()]).fit(Ridge())
    np.testing.assert_allclose(fit.coefficients, [1, 1, 0])


def test_ridge_predictions(spark, data_dir):
    rows = brute_force.load_samples(data_dir, "progression")
    actual = (
        regression.ridge_regression(spark, data_dir)
        .toPandas()
        .pivot(index="sample_id", columns="model_name", values="predicted")
    )
    for name in regression.RIDGE_CANDIDATES:
        np.testing.assert_allclose(
            actual[name],
            predict(name, rows.dropna(subset="outcome"), rows),
            rtol=1e-9,
            atol=1e-8,
        )


def test_snapshot_check_fails_when_missing_or_stale(spark, small_data_dir, tmp_path):
    folder = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        snapshot.metrics_snapshot(spark, small_data_dir, folder, mode="check")
    row = snapshot.metrics_snapshot(spark, small_data_dir, folder).first()
    recorded = json.loads(next(Path(folder).glob("*/snapshot.json")).read_text())
    assert row.asDict() == recorded | {"is_current": True} and list(recorded) == sorted(
        recorded
    )

    with publish(spark, "metrics_snapshot", folder) as run:
        run.write_json("snapshot.json", recorded | {"test_r2": 2.0})
    with pytest.raises(VerificationError, match=r"stale at \$\.test_r2$"):
        snapshot.metrics_snapshot(spark, small_data_dir, folder, mode="check")


def test_snapshot_forwards_exact_silhouette_option(spark, small_data_dir, monkeypatch):
    def raise_with_method(*args):
        raise LookupError(args[-1])

    monkeypatch.setattr(wines, "sweep_clusters", raise_with_method)
    with pytest.raises(LookupError, match="exact"):
        snapshot.metrics_snapshot(
            spark, small_data_dir, mode="write", silhouette="exact"
        )
