"""Tests with hand-computable expected values, including edge cases the sample tables may not cover."""

import math

import numpy as np
import pytest

from fairfold.operators import metrics, profiling, ranking
from fairfold.operators.lookup import create_local_df
from fairfold.plans import profiles, score_logs
from tests import brute_force
from tests.support import assert_same_rows, read_pandas_table

NAN = float("nan")


def make_scores_df(spark, targets, scores):
    return create_local_df(
        spark,
        list(zip(range(len(scores)), targets, scores)),
        "id int, target int, score double",
    )


def make_predictions_df(spark, actual, predicted, sql_type="int"):
    return create_local_df(
        spark, list(zip(actual, predicted)), f"actual {sql_type}, predicted {sql_type}"
    )


@pytest.mark.parametrize(
    "targets, scores, expected",
    [
        ([1, 0, 0, 1], [0.9, 0.8, 0.7, 0.6], (4, 0.5, 0.75, 1.5, 0.5)),
        ([1, 0, 0, 0], [0.3] * 4, (4, 0.25, 0.25, 1.0, 0.5)),
        ([0, 0, 1, 1], [0.2, 0.9, NAN, None], (2, 0.0, 0.0, None, None)),
        ([1, 1], [0.0, -0.0], (2, 1.0, 1.0, 1.0, None)),
    ],
)
def test_ranking_metrics(spark, targets, scores, expected):
    assert_same_rows(
        ranking.ranking_metrics(make_scores_df(spark, targets, scores)), [expected]
    )


def test_budget_table_counts_responders_in_top_ranked_rows(spark):
    budget_df = ranking.budget_table(
        make_scores_df(spark, [0, 1, 0, 1], [0.9, 0.8, 0.7, 0.1]),
        ["id"],
        shares=[0.25, 0.5, 1],
    )
    expected = [
        (0.25, 1, 0, 0.0, 0.0, 0.0),
        (0.5, 2, 1, 0.5, 1.0, 0.5),
        (1.0, 4, 2, 0.5, 1.0, 1.0),
    ]
    assert_same_rows(budget_df.drop("n_rows", "base_rate"), expected)


def test_budget_size_uses_double_arithmetic_and_breaks_ties_in_source_order(spark):
    flagged_df = ranking.flag_budget(
        make_scores_df(spark, [0] * 100, [NAN] + [0.5] * 99), ["id"], share=0.07
    )
    assert sorted(row.id for row in flagged_df.where("in_budget").collect()) == list(
        range(1, 9)
    )


@pytest.mark.parametrize("shares", [[0], [1.01], [-0.1, 0.5], [NAN], []])
def test_invalid_budget_shares_are_rejected(spark, shares):
    with pytest.raises(ValueError):
        ranking.budget_table(make_scores_df(spark, [1], [0.5]), ["id"], shares=shares)


def test_cumulative_gains_are_zero_without_responders(spark):
    gains_df = ranking.cumulative_gains(
        make_scores_df(spark, [0, 0, 0], [0.2, 0.9, 0.4]), ["id"]
    )
    assert_same_rows(
        gains_df.select("rank_no", "score", "responders_captured_share"),
        [(1, 0.9, 0.0), (2, 0.4, 0.0), (3, 0.2, 0.0)],
    )


def test_larger_calibration_bands_come_first(spark):
    bands_df = ranking.calibration_bands(
        make_scores_df(spark, [0, 1, 0, 1, 1], [0.1, 0.9, 0.4, 0.8, None]),
        ["id"],
        n_bands=3,
    )
    expected = [
        (1, 2, 0.85, 1.0, 0.8, 0.9),
        (2, 2, 0.25, 0.0, 0.1, 0.4),
        (3, 1, None, 1.0, None, None),
    ]
    assert_same_rows(bands_df, expected)


def test_approximate_metrics_match_exact_metrics_within_tolerance(spark, data_dir):
    exact_metrics = (
        score_logs.ranking_metrics(spark, data_dir).toPandas().set_index("model_name")
    )
    scores_by_model = (
        score_logs.attach_predictions(spark, data_dir)
        .toPandas()
        .dropna(subset="score")
        .groupby("model_name")
        .score
    )
    for row in (
        score_logs.approx_ranking_metrics(spark, data_dir).toPandas().itertuples()
    ):
        expected = exact_metrics.loc[row.model_name]
        scores = scores_by_model.get_group(row.model_name)
        assert (row.n_rows, row.base_rate) == (expected.n_rows, expected.base_rate)
        assert [row.average_precision, row.roc_auc] == pytest.approx(
            [expected.average_precision, expected.roc_auc], abs=0.002, nan_ok=True
        )
        rank_tol = 0.001 * len(scores) + 1
        assert (
            (scores > row.top_10_cutoff).sum() + 1 - rank_tol
            <= 0.1 * len(scores)
            <= (scores >= row.top_10_cutoff).sum() + rank_tol
        )


def test_approximate_metrics_handle_narrow_score_range(spark):
    rng = np.random.default_rng(0)
    probabilities = rng.random(12_000)
    targets = (rng.random(12_000) < probabilities).astype(int)
    scores = 0.5 + probabilities * 1e-9
    actual = ranking.approximate_ranking_metrics(
        make_scores_df(spark, targets, scores).selectExpr("*", "'m' AS model"),
        ["model"],
    ).first()
    assert actual.average_precision == pytest.approx(
        brute_force.average_precision(targets, scores), abs=0.002
    )
    assert actual.roc_auc == pytest.approx(
        brute_force.roc_auc(targets, scores), abs=0.002
    )


@pytest.mark.parametrize(
    "actual, predicted, expected",
    [
        ([0, 0, 1, 1], [0, 1, 1, 1], (4, 0.75, 0.75, 11 / 15, 11 / 15)),
        ([0, 0, 0, 1], [0, 0, 9, 1], (4, 0.75, 5 / 6, 0.6, 0.85)),
    ],
)
def test_classification_summary(spark, actual, predicted, expected):
    assert_same_rows(
        metrics.classification_summary(make_predictions_df(spark, actual, predicted)),
        [expected],
    )


@pytest.mark.parametrize(
    "actual, predicted, expected",
    [
        (
            [3, -0.5, 2, 7],
            [2.5, 0, 2, 8],
            (4, math.sqrt(0.375), 0.5, 1 - 1.5 / 29.1875),
        ),
        ([0.1, 0.1, 0.1], [0.1, 0.1, 0.1], (3, 0.0, 0.0, 1.0)),
        ([2, 2], [1, 3], (2, 1.0, 1.0, 0.0)),
        ([2], [1], (1, 1.0, 1.0, None)),
    ],
)
def test_regression_summary(spark, actual, predicted, expected):
    assert_same_rows(
        metrics.regression_summary(
            make_predictions_df(spark, actual, predicted, "double")
        ),
        [expected],
    )


@pytest.mark.parametrize(
    "actual, predicted, index",
    [
        ([0, 0, 1, 1], [7, 7, 3, 3], 1.0),
        ([0, 0, 1, 1], [0, 1, 0, 1], -0.5),
        ([0, 0, 0], [1, 1, 1], 1.0),
        ([0], [0], 1.0),
    ],
)
def test_adjusted_rand(spark, actual, predicted, index):
    assert_same_rows(
        metrics.adjusted_rand(make_predictions_df(spark, actual, predicted)),
        [(len(actual), index)],
    )


def test_describe_interpolates_quartiles_and_skips_missing_values(spark):
    rows = [
        *(("even", value) for value in (1, 2, 3, 4, NAN)),
        ("one", 5),
        ("none", None),
        *[("flat", 0.1)] * 3,
    ]
    summary_df = profiling.describe(
        create_local_df(spark, rows, "name string, `a.b` double"), "a.b", ["name"]
    )
    expected = [
        ("even", 4, 2.5, math.sqrt(5 / 3), 1.0, 1.75, 2.5, 3.25, 4.0, 1),
        ("one", 1, 5.0, None, 5.0, 5.0, 5.0, 5.0, 5.0, 0),
        ("none", 0, *[None] * 7, 1),
        ("flat", 3, 0.1, 0.0, 0.1, 0.1, 0.1, 0.1, 0.1, 0),
    ]
    assert_same_rows(summary_df, expected, tolerance=1e-15)


def test_histogram_includes_max_in_last_bin_and_pads_zero_width_range(spark):
    df = create_local_df(
        spark, [("a", 0), ("a", 1), ("a", 4), ("flat", 7)], "name string, value double"
    )
    expected = [
        ("a", 1, 0.0, 2.0, 2),
        ("a", 2, 2.0, 4.0, 1),
        ("flat", 1, 6.5, 7.0, 0),
        ("flat", 2, 7.0, 7.5, 1),
    ]
    assert_same_rows(profiling.histogram(df, "value", ["name"], n_bins=2), expected)


def test_approximate_quartiles_are_within_rank_tolerance(spark, data_dir):
    calls = (
        read_pandas_table(data_dir, "campaign_contacts")
        .drop_duplicates("contact_id")
        .replace({"pdays": {999: NAN}})
    )
    profile = profiles.approx_campaign_profile(spark, data_dir).collect()
    assert len(profile) == 10
    for row in profile:
        values = calls[row.column_name].dropna()
        assert (row.n_values, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for name, quantile in profiling.QUARTILES.items():
            rank_tol = 0.001 * len(values) + 1
            assert (
                (values < row[name]).sum() + 1 - rank_tol
                <= quantile * len(values)
                <= (values <= row[name]).sum() + rank_tol
            )
