"""Test that metrics for large rankings, computed from sorted runs of scores, match the row-wise implementation."""

import numpy as np
import pytest

from fairfold.operators import ranking, score_runs
from fairfold.operators.lookup import create_local_df
from tests.support import assert_same_rows


@pytest.mark.parametrize("by", [[], ["model_name", "fold_no"]])
def test_large_rankings_avoid_window_sort_and_match_row_wise_metrics(
    spark, monkeypatch, by
):
    rng = np.random.default_rng(0)
    special_values = [None, float("nan"), 0.0, -0.0, float("inf"), -float("inf")]
    scores = {
        "fine": rng.random(600).tolist(),
        None: rng.random(600).round(1).tolist(),
        "odd": special_values * 100,
    }
    rows = [
        (name, i % 2, score, int(rng.random() < 0.3))
        for name in scores
        for i, score in enumerate(scores[name])
    ]
    rows += [
        ("one class", target, i / 7, target) for target in (0, 1) for i in range(200)
    ]
    rows += [("tied", 0, 0.5, i % 2) for i in range(200)] + [("unscored", 0, None, 1)]
    scored_df = create_local_df(
        spark, rows, "model_name string, fold_no int, score double, target int"
    ).repartition(3)
    expected_df = ranking.ranking_metrics(scored_df, by)

    monkeypatch.setattr(score_runs, "SLICE_ROWS", 40)
    monkeypatch.setattr(score_runs, "SAMPLED_PER_SLICE", 10)
    monkeypatch.setattr(score_runs, "MIN_RANKING_ROWS", 50)
    actual_df = ranking.ranking_metrics(scored_df, by)
    assert max(map(len, score_runs.sample_slice_boundaries(scored_df, by).values())) > 3
    assert "Window" not in actual_df._jdf.queryExecution().optimizedPlan().toString()
    assert actual_df.dtypes == expected_df.dtypes
    assert_same_rows(actual_df, expected_df, 1e-12)
