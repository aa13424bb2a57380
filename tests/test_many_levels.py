"""End-to-end tests for logistic regression on high-cardinality categorical features."""

import numpy as np
import pandas as pd
import pytest

from fairfold.errors import LeakageError
from fairfold.models.candidates import Fitted
from fairfold.operators.crossing import Crossing
from fairfold.plans import campaign, portable, response
from fairfold.sources.results import get_latest_run
from tests import brute_force
from tests.support import read_pandas_table, records, write_test_table


def load_prepared_calls(spark, data_dir: str) -> tuple[pd.DataFrame, int]:
    """Return the prepared calls in source order with a branch column, and the size of the training split."""
    branches = {
        call["contact_id"]: call["branch_id"]
        for call in records(data_dir, "campaign_contacts")
    }
    calls = (
        campaign.campaign_prepare(spark, data_dir)
        .toPandas()
        .sort_values("contact_id", ignore_index=True)
    )
    calls["branch"] = [
        None if branches[key] is None else str(branches[key])
        for key in calls.contact_id
    ]
    return calls, int(0.75 * len(calls))


def test_branch_and_segment_effects_converge_to_optimum(spark, data_dir, tmp_path):
    effects = (
        response.branch_effects_model(spark, data_dir, str(tmp_path))
        .toPandas()
        .sort_values("feature_no")
    )
    raw, n_train = load_prepared_calls(spark, data_dir)
    names = [*campaign.CATEGORICAL_FEATURES, "branch"]
    calls = raw.fillna({name: min(raw[name][:n_train].mode()) for name in names})
    calls["branch_segment"] = calls.branch + "|" + calls.job + "|" + calls.education

    level_counts = {
        name: sorted(calls[name][:n_train].value_counts().items())
        for name in [*names, "branch_segment"]
    }
    levels, (slopes, level_effects) = [
        (name, *item) for name in level_counts for item in level_counts[name]
    ], (effects[:10], effects[10:])
    assert len(levels) > 5000 and effects.feature_no.tolist() == list(
        range(1, 11 + len(levels))
    )
    assert (
        list(
            level_effects[["feature_name", "level_name", "level_rows"]].itertuples(
                index=False
            )
        )
        == levels
    )
    assert (
        tuple(slopes.feature_name) == campaign.NUMERIC_FEATURES
        and slopes.level_rows.isna().all()
    )

    numeric_features = brute_force.encode(
        calls[:n_train], calls, campaign.NUMERIC_FEATURES, []
    )
    coefs_by_feature = {
        name: group.set_index("level_name").coefficient
        for name, group in level_effects.groupby("feature_name")
    }
    logits = numeric_features @ slopes.coefficient + sum(
        calls[name].map(coefs).fillna(0) for name, coefs in coefs_by_feature.items()
    )
    scores = 1 / (1 + np.exp(-logits - effects.intercept.iloc[0]))
    targets = calls.target[:n_train]
    residuals = (
        (scores[:n_train] - targets)
        * n_train
        / (2 * targets.map(targets.value_counts()))
    )
    gradient = [
        [residuals.sum()],
        residuals @ numeric_features[:n_train] + slopes.coefficient,
    ]
    gradient += [
        residuals.groupby(calls[name]).sum() + coefs
        for name, coefs in coefs_by_feature.items()
    ]
    # The L2 penalty alone gives a curvature of 1, so the optimality gap is at most about half the squared gradient norm.
    assert np.sum(np.concatenate(gradient) ** 2) < 0.01

    run = get_latest_run(spark, str(tmp_path))
    holdout = (calls.target[n_train:], scores[n_train:])
    np.testing.assert_allclose(
        run.read("late_scores").toPandas().sort_values("contact_id").score,
        holdout[1],
        atol=1e-9,
    )
    assert effects.late_ap.unique() == pytest.approx(
        [brute_force.average_precision(*holdout)]
    )
    assert effects.late_auc.unique() == pytest.approx([brute_force.roc_auc(*holdout)])
    crossed_df = Crossing.load(run.section("model")).transform(
        spark.createDataFrame(raw[-200:])
    )
    rescored = (
        Fitted.load(run.section("model"))
        .predict(crossed_df)
        .orderBy("contact_id")
        .collect()
    )
    np.testing.assert_allclose(
        [row.probabilities[1] for row in rescored], scores[-200:], atol=1e-9
    )


@pytest.mark.parametrize("option", ["own_categories", "segment"])
def test_duration_as_categorical_feature_raises_leakage_error(spark, data_dir, option):
    with pytest.raises(LeakageError):
        response.branch_effects_model(spark, data_dir, **{option: ["duration"]})


def test_response_model_with_ten_thousand_job_levels(spark, data_dir, tmp_path):
    calls = (
        read_pandas_table(data_dir, "campaign_contacts")
        .drop_duplicates("contact_id")
        .sort_values("contact_id")
    )
    calls["job"] = [f"job {i % 10_000}" for i in range(len(calls))]
    calls["y"] = ["yes" if job.endswith("7") else "no" for job in calls.job]
    calls.drop(columns="loaded_at").to_parquet(tmp_path / "campaign_contacts.parquet")
    scored = response.logistic_binary(spark, str(tmp_path), penalties=[3.0]).toPandas()
    seen = scored[scored.contact_id.isin(calls.contact_id[10_000:])]
    assert (
        len(scored) == len(calls) - int(0.75 * len(calls))
        and brute_force.roc_auc(seen.target, seen.score) > 0.99
    )


def test_refit_with_ten_thousand_island_levels_matches_export(
    spark, data_dir, tmp_path
):
    specimens = (
        read_pandas_table(data_dir, "specimens")
        .dropna()
        .sample(12_000, replace=True, random_state=0)
    )
    specimens = specimens.assign(
        specimen_id=range(12_000),
        island=[str(n % 10_000) for n in range(12_000)],
        sex="f",
        survey_year=1,
    )
    specimens.to_parquet(tmp_path / "specimens.parquet", index=False)
    (report,) = portable.model_refit_verify(
        spark, write_test_table(data_dir, "model_artifacts", [], tmp_path)
    ).collect()
    assert report.verified and report.coefficient_gap == 0
