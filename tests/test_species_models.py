import numpy as np
import pytest

from fairfold.models.candidates import Fitted
from fairfold.plans import species
from fairfold.sources.results import get_latest_run
from fairfold.sources.tables import BIRD_CATEGORICAL_COLUMNS, MEASUREMENT_COLUMNS
from tests import brute_force
from tests.support import read_pandas_table


def test_study_metrics_match_saved_outputs(spark, small_data_dir, tmp_path):
    leaderboard = (
        species.species_study(spark, small_data_dir, str(tmp_path))
        .toPandas()
        .sort_values("place")
    )
    run = get_latest_run(spark, str(tmp_path))
    holdout = run.read("holdout_predictions").toPandas()
    best_model = leaderboard.iloc[0]
    assert (
        set(leaderboard.model_name) == set(species.SPECIES_CANDIDATES)
        and leaderboard.cv_mean.is_monotonic_decreasing
    )
    assert leaderboard.cv_mean.min() > 0.75 and leaderboard.macro_f1.count() == 1
    assert best_model.train_rows + best_model.test_rows == len(
        read_pandas_table(small_data_dir, "specimens").dropna()
    )
    assert best_model.macro_f1 == pytest.approx(
        brute_force.macro_f1(holdout.actual, holdout.predicted)
    )
    assert run.read("misclassified").count() == np.sum(
        holdout.actual != holdout.predicted
    )


def test_permutation_importance_matches_in_memory_reference(spark, data_dir, tmp_path):
    species.species_study(
        spark, data_dir, str(tmp_path), candidates=species.SOFTMAX_CANDIDATES
    )
    run = get_latest_run(spark, str(tmp_path))
    fitted = Fitted.load(run.section("model"))
    (weights,) = fitted.families[0].weights[0].values()
    birds = (
        species.complete_cases(spark, data_dir)
        .join(run.read("design"), "specimen_id")
        .toPandas()
    )
    train = birds[birds.segment == "train"]
    test = birds[birds.segment == "test"]

    def score(pdf):
        logits = (
            brute_force.encode(
                train, pdf, MEASUREMENT_COLUMNS, BIRD_CATEGORICAL_COLUMNS
            )
            @ weights[:, :-1].T
            + weights[:, -1]
        )
        return brute_force.macro_f1(
            pdf.species, np.array(fitted.problem.classes)[logits.argmax(axis=1)]
        )

    rng = np.random.default_rng(0)
    for row in species.species_permutation_importance(spark, data_dir).collect():
        permuted_scores = [
            score(
                test.assign(
                    **{row.feature_name: rng.permutation(test[row.feature_name])}
                )
            )
            for _ in range(20)
        ]
        assert (row.test_rows, row.baseline_f1) == (
            len(test),
            pytest.approx(score(test)),
        )
        assert row.importance_mean == pytest.approx(
            score(test) - np.mean(permuted_scores), abs=0.015
        )
        assert row.importance_std == pytest.approx(np.std(permuted_scores), abs=0.01)


def test_repeated_cv_summary_uses_sample_standard_deviation(
    spark, small_data_dir, tmp_path
):
    summary = species.repeated_cv_summary(
        spark, small_data_dir, str(tmp_path)
    ).collect()
    scores = get_latest_run(spark, str(tmp_path)).read("fold_scores").toPandas()
    assert len(summary) == 3 and len(scores.groupby(["repeat_no", "fold_no"])) == 15
    for row in summary:
        assert row[1:5] == (scores.n_samples.sum() / 3, 5, 3, 15)
        assert row[5:] == pytest.approx(
            (scores[row.metric_name].mean(), scores[row.metric_name].std(ddof=1))
        )


def test_island_only_feature_set_underperforms(spark, small_data_dir, tmp_path):
    scores = (
        species.feature_ablation(spark, small_data_dir, str(tmp_path))
        .toPandas()
        .set_index("feature_set")
    )
    for name, group in (
        get_latest_run(spark, str(tmp_path))
        .read("holdout_predictions")
        .toPandas()
        .groupby("feature_set")
    ):
        expected = (
            len(group),
            np.mean(group.actual == group.predicted),
            brute_force.macro_f1(group.actual, group.predicted),
        )
        assert tuple(
            scores.loc[name, ["test_rows", "accuracy", "macro_f1"]]
        ) == pytest.approx(expected)
    assert scores.test_rows.nunique() == 1
    assert (
        scores.accuracy["Island only"] + 0.1
        < scores.accuracy[["Morphology only", "Full feature set"]].min()
    )
