import re

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression

from fairfold.errors import LeakageError, MissingColumnsError
from fairfold.models import logistic, newton
from fairfold.models.candidates import Fitted, Problem, fit_candidates
from fairfold.models.forest import Forest
from fairfold.models.knn import Neighbours
from fairfold.models.logistic import Baseline, Logistic
from fairfold.models.mllib import SparkEstimator
from fairfold.models.selection import split_train_validation
from fairfold.operators import batches, encoding
from fairfold.operators.encoding import FeatureRoles
from fairfold.operators.fit_codes import explode_fit_nos
from fairfold.operators.lookup import create_local_df
from fairfold.plans import campaign
from fairfold.sources.results import Run
from tests import brute_force
from tests.support import assert_same_rows, read_pandas_table

ROLES = FeatureRoles(["x"], ["colour"])


@pytest.fixture(scope="module")
def shapes(spark):
    """Return a dataset whose label (0 to 2) is a noisy function of one numeric and one categorical feature."""
    return spark.range(300).selectExpr(
        "id",
        "sin(id) * 3 AS x",
        "concat('c', id % 7) AS colour",
        "int(x + id % 7 / 3 + cos(id * id) * 2 > 2) + int(id % 11 = 0) AS label",
    )


def probabilities(fitted, df) -> pd.Series:
    predictions = fitted.predict(df).toPandas().sort_values("id")
    return predictions.groupby("model_name").probabilities.apply(np.stack)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("max_inline_levels", [256, 1])
def test_encoder_handles_missing_values_ties_constants_and_unseen_levels(
    spark, monkeypatch, max_inline_levels
):
    monkeypatch.setattr(encoding, "MAX_INLINE_LEVELS", max_inline_levels)
    schema = "fit_no int, id int, `a.b` double, flat double, absent double, tied string, blank string"
    train_rows = [
        (1, 0, 1, 0.1, None, "b", None),
        (1, 1, 3, 0.1, None, "a", None),
        (1, 2, float("nan"), 0.1, None, None, None),
    ]
    encoder = FeatureRoles(["a.b", "flat", "absent"], ["blank", "tied"]).fit(
        create_local_df(spark, train_rows, schema)
    )
    test_rows = [
        (1, 3, None, 1.1, 5, None, "new"),
        (1, 4, 3, None, None, "b", None),
        (1, 5, 2, 0.1, 0, "B", None),
    ]
    encoded_df = encoder.transform(create_local_df(spark, test_rows, schema)).select(
        "id", *encoding.ENCODED_COLUMNS
    )
    expected = [
        (3, [0.0, 1.0, 5.0], [-1, 0]),
        (4, [1.5**0.5, 0.0, 0.0], [-1, 1]),
        (5, [0.0, 0.0, 0.0], [-1, -1]),
    ]
    assert_same_rows(encoded_df, expected)
    assert encoder.widths == {1: 5} and encoder.level_lists(1) == [[], ["a", "b"]]


def test_each_fold_is_encoded_from_its_own_training_rows(spark, small_data_dir):
    prepared = (
        campaign.campaign_prepare(spark, small_data_dir)
        .toPandas()
        .set_index("contact_id")
    )
    for _, fold in (
        campaign.fold_safe_preprocess(spark, small_data_dir)
        .toPandas()
        .groupby("fold_no")
    ):
        train_ids, validation_ids = (
            fold.contact_id[fold.fold_role == role] for role in ("train", "validation")
        )
        assert train_ids.max() < validation_ids.min() and len(fold) == np.sum(
            prepared.index <= validation_ids.max()
        )
        expected = brute_force.encode(
            prepared.loc[train_ids],
            prepared.loc[fold.contact_id],
            campaign.NUMERIC_FEATURES,
            campaign.CATEGORICAL_FEATURES,
        )
        np.testing.assert_allclose(
            np.stack(fold.numeric_values), expected[:, :10], atol=1e-9
        )
        assert list(map(list, fold.active_indicators)) == [
            np.flatnonzero(row).tolist() for row in expected[:, 10:]
        ]
        assert set(fold.indicator_count) == {expected.shape[1] - 10}


def test_duration_needs_an_explicit_opt_in(spark, small_data_dir):
    with pytest.raises(LeakageError, match="duration"):
        campaign.campaign_prepare(spark, small_data_dir, numeric=["age", "duration"])
    assert campaign.pre_call_features().admit_leak("duration").numeric[-1] == "duration"


def test_missing_source_columns_are_reported_in_order(spark, small_data_dir, tmp_path):
    read_pandas_table(small_data_dir, "campaign_contacts").drop(
        columns=["y", "age"]
    ).to_parquet(tmp_path / "campaign_contacts.parquet")
    with pytest.raises(MissingColumnsError, match="age, y"):
        campaign.campaign_prepare(spark, str(tmp_path))


def test_weighted_binary_fit_matches_mllib(spark, shapes, monkeypatch):
    monkeypatch.setattr(batches, "FAN_IN", 2)
    estimator = LogisticRegression(
        regParam=1 / (0.3 * 300), standardization=False, tol=1e-12, maxIter=500
    )
    candidates = {
        "ours": Logistic(0.3, balanced=True),
        "mllib": SparkEstimator(estimator, balanced=True),
    }
    df = shapes.selectExpr("* EXCEPT (label)", "int(label > 0) AS label")
    probs = probabilities(
        fit_candidates(df, Problem("id", "label", ROLES), candidates), df
    )
    np.testing.assert_allclose(probs["ours"], probs["mllib"], atol=1e-5)


@pytest.mark.parametrize("label", ["label", "int(label > 0)"])
def test_both_solvers_reach_the_same_optimum(spark, shapes, label):
    df = shapes.selectExpr("id", "x", "colour", f"{label} AS label")
    problem = Problem("id", "label", ROLES)
    candidates = {solver: Logistic(solver=solver) for solver in ("newton", "lbfgs")}
    probs = probabilities(fit_candidates(df, problem, candidates), df)
    np.testing.assert_allclose(probs["lbfgs"], probs["newton"], atol=1e-4)


def test_high_cardinality_features_keep_default_solver_and_score_without_python_udfs(
    spark, shapes, monkeypatch, capsys
):
    monkeypatch.delattr(Logistic, "_fit_by_lbfgs")
    df = shapes.selectExpr("id", "x", "string(id % 200) AS colour", "label")
    problem = Problem("id", "label", ROLES)
    fit_candidates(df, problem, {"m": Logistic()}).predict(df).explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


@pytest.mark.parametrize("label", ["label", "int(label > 0)"])
def test_conjugate_gradient_and_sparse_scoring_match_dense_results(
    spark, shapes, monkeypatch, label
):
    train_df = shapes.selectExpr("id", "x", "colour", f"{label} AS label")
    problem = Problem("id", "label", ROLES)
    test_df = train_df.selectExpr(
        "id", "x", "if(id % 9 = 0, 'unseen', colour) AS colour"
    )
    dense = probabilities(fit_candidates(train_df, problem, {"m": Logistic()}), test_df)
    monkeypatch.setattr(newton, "HEAD_PARAMETERS", 3)
    monkeypatch.setattr(logistic, "MAX_LITERAL_INPUTS", 0)
    sparse = probabilities(
        fit_candidates(train_df, problem, {"m": Logistic()}), test_df
    )
    np.testing.assert_allclose(sparse["m"], dense["m"], atol=1e-9)


class StubEstimator:
    """Estimator stub that returns its training data instead of fitting a model."""

    @classmethod
    def fit_all(cls, estimators, training):
        return training


def test_rows_are_stored_once_and_encoded_per_fold(spark, shapes):
    nullable_exprs = (
        "if(id % 7 = 0, NULL, x) AS x",
        "if(id % 4 = 0, NULL, concat('c', id div 2)) AS colour",
    )
    df = shapes.selectExpr(
        "id",
        *nullable_exprs,
        "string(NULL) AS `it's`",
        "label",
        "int(id div 30 + 1) AS fold_no",
    )
    train_df = split_train_validation(df, 10)[0]
    roles = FeatureRoles(["x"], ["it's", "colour"])
    fitted = fit_candidates(
        train_df, Problem("id", "label", roles), {"m": StubEstimator()}
    )
    (training,) = fitted.families
    assert training.stored.count() == 300 and training.sizes == dict.fromkeys(
        range(1, 11), 270
    )

    exploded_df = explode_fit_nos(train_df)
    expected = (
        roles.fit(exploded_df)
        .transform(exploded_df)
        .select("fit_no", "id", *encoding.ENCODED_COLUMNS)
    )
    assert_same_rows(
        training.rows.select("fit_no", "row_id", *encoding.ENCODED_COLUMNS),
        expected,
        tolerance=1e-12,
    )


def test_baselines_and_fits_with_missing_classes(spark, shapes):
    train_df = shapes.selectExpr("*", "explode(sequence(label, 2)) AS fit_no")
    candidates = {
        "majority": Baseline(),
        "priors": Baseline(priors=True),
        "softmax": Logistic(),
    }
    fitted = fit_candidates(train_df, Problem("id", "label", ROLES), candidates)
    test_df = shapes.where("id = 1").selectExpr(
        "*", "explode(array(0, 1, 2)) AS fit_no"
    )
    probs = {
        (row.model_name, row.fit_no): row.probabilities
        for row in fitted.predict(test_df).collect()
    }
    assert (
        probs["softmax", 0] == probs["majority", 2] == [1, 0, 0]
        and probs["softmax", 1][2] == 0
    )
    assert probs["priors", 2] == pytest.approx(
        shapes.toPandas().label.value_counts(normalize=True).sort_index().tolist()
    )


def test_save_and_load_preserves_predictions(spark, shapes, tmp_path):
    candidates = {
        "softmax": Logistic(),
        "forest": Forest(5, balanced=True),
        "knn": Neighbours(3),
        "mllib": SparkEstimator(LogisticRegression(maxIter=3)),
    }
    fitted = fit_candidates(shapes, Problem("id", "label", ROLES), candidates)
    fitted.save(Run(spark, str(tmp_path)))
    assert_same_rows(
        Fitted.load(Run(spark, str(tmp_path))).predict(shapes),
        fitted.predict(shapes),
        tolerance=0,
    )
