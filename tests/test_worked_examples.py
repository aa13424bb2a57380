"""Test jobs against hand-calculated results on small synthetic logs."""

import pytest

from fairfold.plans import score_logs
from tests.support import assert_same_rows, write_test_table

# Contact ID, branch ID, channel, response, and the scores from the 'live' and 'live_rerun' runs.
CALLS = [
    (1, 7, "phone", "yes", 0.9, 0.9),
    (2, 7, "phone", "no", 0.4, 0.4 + 1e-9),
    (3, 7, "unknown", "yes", 0.4, 0.8),
    (4, 7, "phone", "YES", 0.9, 0.1),
    (5, 8, "phone", "yes", 0.9, 0.9),
    (6, 8, None, "no", 0.1, None),
    (7, 8, "phone", "no", 0.1, 0.1),
    (8, 8, "phone", "no", 0.1, 0.1),
]
# Actual and predicted class of each sample. Class 2 has no name in the catalog.
PREDICTIONS = [(0, 0), (0, 0), (0, 1), (1, 1), (1, 2)]


@pytest.fixture(scope="module")
def logs(small_data_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("logs")
    scores = [
        {"contact_id": call[0], "model_name": name, "score": score}
        for call in CALLS
        for name, score in zip(("live", "live_rerun"), call[4:])
    ]
    tables = {
        "campaign_contacts": [
            dict(zip(("contact_id", "branch_id", "contact", "y"), call))
            for call in CALLS * 2
        ],
        "contact_scores": [
            *scores,
            scores[0],
            {"contact_id": 99, "model_name": "live", "score": 1.0},
        ],
        "matrix_catalog": [
            {
                "dataset": "d",
                "task": "classification",
                "feature_names": [],
                "class_names": ["a", "b"],
            }
        ],
        "matrix_samples": [
            {"sample_id": n, "dataset": "d", "class_code": p[0]}
            for n, p in enumerate(PREDICTIONS)
        ],
        "sample_predictions": [
            {"sample_id": n, "model_name": "m", "predicted_code": p[1]}
            for n, p in enumerate(PREDICTIONS)
        ],
    }
    for name, rows in tables.items():
        write_test_table(small_data_dir, name, rows, folder)
    return str(folder)


def filter_live_model(df):
    return df.filter("model_name = 'live'").drop("model_name")


def test_pr_curve_has_a_point_per_distinct_score(spark, logs):
    expected = [
        (0, None, 1.0, 0.0),
        (1, 0.9, 2 / 3, 2 / 3),
        (2, 0.4, 3 / 5, 1.0),
        (3, 0.1, 3 / 8, 1.0),
    ]
    assert_same_rows(filter_live_model(score_logs.pr_curve(spark, logs)), expected)


def test_segment_review_groups_contacts_inside_and_outside_budget(spark, logs):
    expected = [
        ("phone", True, 1, 1.0, 0.9),
        ("phone", False, 5, 0.2, 0.48),
        (None, False, 2, 0.5, 0.25),
    ]
    assert_same_rows(
        filter_live_model(score_logs.segment_review(spark, logs)), expected
    )


def test_company_budget_breaks_ties_by_earliest_contact(spark, logs):
    expected = [(7, 4, 2, 1, 1, 2.0, 1, 1), (8, 4, 1, 1, 1, 4.0, 0, 0)]
    assert_same_rows(
        filter_live_model(score_logs.branch_budget_lift(spark, logs)), expected
    )


def test_models_are_ranked_by_mean_average_precision_over_four_blocks(spark, logs):
    # Average precision per block is 1, 1/2, 1 and 0 for the first run, and 1, 1, 1 and 0 for the second.
    expected = [
        ("live", 4, 5 / 8, 11**0.5 / 8, 5 / 3, 2 / 3, 2),
        ("live_rerun", 4, 3 / 4, 3**0.5 / 4, 5 / 3, 1.0, 1),
    ]
    assert_same_rows(score_logs.logged_model_selection(spark, logs), expected)


def test_score_run_diff_ignores_differences_within_tolerance(spark, logs):
    changed = [(3, "changed", 0.4, 0.8), (4, "changed", 0.9, 0.1)]
    expected = [*changed, (6, "one_missing", 0.1, None), (99, "only_live", 1.0, None)]
    assert_same_rows(score_logs.score_run_diff(spark, logs), expected)
