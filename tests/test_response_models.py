import math

import numpy as np
import pytest

from fairfold.errors import LeakageError, MissingColumnsError
from fairfold.models.forest import Forest
from fairfold.models.logistic import Baseline, Logistic
from fairfold.plans import campaign, response
from fairfold.sources.results import get_latest_run
from tests import brute_force
from tests.support import assert_same_rows, read_pandas_table, records, write_test_table

FEW_CANDIDATES = {
    "majority": Baseline(),
    "logistic": Logistic(balanced=True),
    "forest": Forest(10, min_leaf=20, balanced=True),
}
LINEAR_CANDIDATES = {name: FEW_CANDIDATES[name] for name in ("majority", "logistic")}


def count_responders_in_budget(scores, key, share):
    ranked = scores.sort_values(["score", *key], ascending=[False] + [True] * len(key))
    return ranked.target.head(math.ceil(len(ranked) * share)).sum()


@pytest.fixture(scope="module")
def validated(spark, small_data_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("forward"))
    return output_dir, response.forward_validation(
        spark, small_data_dir, output_dir, candidates=FEW_CANDIDATES
    )


def load_prepared_calls(spark, data_dir):
    durations = read_pandas_table(data_dir, "campaign_contacts")[
        ["contact_id", "duration"]
    ].drop_duplicates()
    return (
        campaign.campaign_prepare(spark, data_dir)
        .toPandas()
        .merge(durations)
        .sort_values("contact_id")
    )


def encode_features(train_pdf, test_pdf, numeric=campaign.NUMERIC_FEATURES):
    """Return the encoded training features, the training targets and the encoded test features."""
    feature_columns = numeric, campaign.CATEGORICAL_FEATURES
    x_train, x_test = (
        brute_force.encode(train_pdf, pdf, *feature_columns)
        for pdf in (train_pdf, test_pdf)
    )
    return x_train, train_pdf.target.to_numpy(), x_test


def test_late_holdout_metrics_match_saved_scores(spark, validated):
    leaderboard = validated[1].toPandas()
    run = get_latest_run(spark, validated[0])
    (best_model,) = leaderboard[leaderboard.selected].itertuples()
    scores = run.read("late_scores").toPandas()
    fold_metrics = run.read("fold_metrics").toPandas()
    assert (
        best_model.model_name
        == fold_metrics.groupby("model_name").average_precision.mean().idxmax()
        and leaderboard.late_ap.count() == 1
    )
    recalls = [
        np.mean((scores.score >= 0.5)[scores.target == target] == target)
        for target in (0, 1)
    ]
    top_decile_rate = count_responders_in_budget(
        scores, ["contact_id"], 0.1
    ) / math.ceil(len(scores) * 0.1)
    assert (best_model.late_rows, best_model.late_base_rate) == (
        len(scores),
        scores.target.mean(),
    )
    assert best_model.late_ap == pytest.approx(
        brute_force.average_precision(scores.target, scores.score)
    )
    assert best_model.late_auc == pytest.approx(
        brute_force.roc_auc(scores.target, scores.score)
    )
    assert best_model.late_balanced_accuracy == pytest.approx(np.mean(recalls))
    assert best_model.top_10_lift == pytest.approx(
        top_decile_rate / scores.target.mean()
    )
    settings = run.read_json("settings.json")
    assert (
        settings["candidates"]["forest"]["min_leaf"],
        settings["primary_budget_share"],
    ) == (20, 0.1)


def test_late_labels_duration_and_row_order_do_not_affect_selection(
    spark, small_data_dir, validated, tmp_path
):
    late_scores = (
        get_latest_run(spark, validated[0])
        .read("late_scores")
        .select("contact_id", "score")
        .collect()
    )
    first_late_id = min(row.contact_id for row in late_scores)
    calls = [
        call
        | {"duration": 1}
        | (
            {"y": "no" if call["y"] == "yes" else "yes"}
            if call["contact_id"] >= first_late_id
            else {}
        )
        for call in reversed(records(small_data_dir, "campaign_contacts"))
    ]
    input_dir = write_test_table(small_data_dir, "campaign_contacts", calls, tmp_path)
    flipped_df = response.forward_validation(
        spark, input_dir, str(tmp_path / "out"), candidates=FEW_CANDIDATES
    )
    early_columns = flipped_df.columns[: flipped_df.columns.index("late_base_rate")]
    assert_same_rows(
        flipped_df.select(early_columns), validated[1].select(early_columns)
    )
    assert_same_rows(
        get_latest_run(spark, str(tmp_path / "out"))
        .read("late_scores")
        .select("contact_id", "score"),
        late_scores,
    )


def test_duration_feature_raises_leakage_error(spark, small_data_dir):
    with pytest.raises(LeakageError):
        response.forward_validation(spark, small_data_dir, numeric=["duration"])


def test_fold_metrics_of_all_default_candidates(spark, small_data_dir, tmp_path):
    metrics = response.forward_fold_metrics(
        spark, small_data_dir, str(tmp_path)
    ).collect()
    scores = (
        get_latest_run(spark, str(tmp_path))
        .read("validation_scores")
        .toPandas()
        .groupby(["model_name", "fold_no"])
    )
    assert len(metrics) == 32
    for row in metrics:
        fold_scores = scores.get_group((row.model_name, row.fold_no))
        assert (row.validation_rows, row.validation_positive_rate) == (
            len(fold_scores),
            fold_scores.target.mean(),
        )
        assert row.average_precision == pytest.approx(
            brute_force.average_precision(fold_scores.target, fold_scores.score)
        )
        if row.model_name == "Dummy majority":
            assert (row.average_precision, row.ap_lift, row.roc_auc) == (
                row.validation_positive_rate,
                1,
                0.5,
            )


def test_pooled_oof_scores_are_evaluated_as_single_ranking(
    spark, small_data_dir, tmp_path
):
    report = response.pooled_oof_metrics(
        spark, small_data_dir, str(tmp_path), candidates=LINEAR_CANDIDATES
    ).collect()
    pooled = get_latest_run(spark, str(tmp_path)).read("pooled_scores").toPandas()
    assert (
        len(report) == 5
        and pooled.contact_id.is_unique
        and set(pooled.fold_no) == {1, 2, 3, 4}
    )
    for row in report:
        assert row.roc_auc == pytest.approx(
            brute_force.roc_auc(pooled.target, pooled.score)
        )
        assert row.responders == count_responders_in_budget(
            pooled, ["contact_id"], row.budget_share
        )


def test_campaign_response_report_end_to_end(spark, data_dir, tmp_path):
    report = response.campaign_response_report(
        spark, data_dir, str(tmp_path), candidates=LINEAR_CANDIDATES
    ).collect()
    run = get_latest_run(spark, str(tmp_path))
    rankings = dict(list(run.read("scores").toPandas().groupby("design")))
    n_calls = run.read("ingest/records").count()
    assert len(report) == 10 and len(rankings["Late stress test"]) == n_calls - int(
        0.75 * n_calls
    )
    for row in report:
        assert row.responders == count_responders_in_budget(
            rankings[row.design], ["file_id", "row_no"], row.budget_share
        )
    assert run.read("late_channel_review").toPandas().n_rows.sum() == len(
        rankings["Late stress test"]
    )


def test_logistic_scores_match_class_weighted_reference(spark, small_data_dir):
    calls = load_prepared_calls(spark, small_data_dir)
    encoded_split = encode_features(
        calls[: int(0.75 * len(calls))], calls[int(0.75 * len(calls)) :]
    )
    for c, scores in (
        response.logistic_binary(spark, small_data_dir)
        .toPandas()
        .sort_values("contact_id")
        .groupby("c")
    ):
        np.testing.assert_allclose(
            scores.score,
            brute_force.balanced_logistic_scores(*encoded_split, c),
            atol=1e-6,
        )


def test_weighted_forest_auc_matches_reference_even_when_subsampled(spark, data_dir):
    candidates = {
        str(limit): Forest(50, min_leaf=50, balanced=True, max_samples=limit)
        for limit in (50_000, 5000)
    }
    last_folds = (
        response.forward_fold_metrics(spark, data_dir, candidates=candidates)
        .where("fold_no = 4")
        .collect()
    )
    calls, (n_train, n_val) = load_prepared_calls(spark, data_dir), last_folds[0][2:4]
    x_train, y_train, x_val = encode_features(
        calls[:n_train], val_pdf := calls[n_train : n_train + n_val]
    )
    rng, scores = np.random.default_rng(0), 0
    for bootstrap_counts in rng.poisson(size=(50, n_train)):
        labels = (
            np.eye(2)[y_train] / np.bincount(y_train) * bootstrap_counts[:, None]
        )[bootstrap_counts > 0]
        max_features = math.isqrt(x_train.shape[1])
        scores += brute_force.predict_tree_probabilities(
            x_train[bootstrap_counts > 0],
            labels,
            x_val,
            30,
            max_features,
            rng,
            min_leaf=50,
        )[:, 1]
    reference_auc = brute_force.roc_auc(val_pdf.target, scores)
    assert reference_auc > 0.6 and [row.roc_auc for row in last_folds] == pytest.approx(
        [reference_auc] * 2, abs=0.02
    )


def test_duration_inflates_validation_scores(spark, small_data_dir):
    leak_free, leaky = (
        response.leakage_comparison(spark, small_data_dir)
        .orderBy("feature_count")
        .collect()
    )
    assert (leak_free.feature_count, leaky.feature_count) == (
        20,
        21,
    ) and leak_free.validation_rows == leaky.validation_rows
    assert leaky.ap_mean > leak_free.ap_mean + 0.05

    calls = load_prepared_calls(spark, small_data_dir)
    n_early = int(0.75 * len(calls))
    for row, numeric in (
        (leak_free, campaign.NUMERIC_FEATURES),
        (leaky, [*campaign.NUMERIC_FEATURES, "duration"]),
    ):
        ap_scores = []
        for val_idx in np.array_split(np.arange(n_early // 2, n_early), 4):
            scores = brute_force.balanced_logistic_scores(
                *encode_features(calls[: val_idx[0]], calls.iloc[val_idx], numeric), 1
            )
            ap_scores.append(
                brute_force.average_precision(calls.target.iloc[val_idx], scores)
            )
        assert (row.ap_mean, row.ap_std) == pytest.approx(
            (np.mean(ap_scores), np.std(ap_scores)), abs=0.002
        )


def test_saved_model_assigns_zero_importance_to_constant_features(
    spark, small_data_dir, validated, tmp_path
):
    calls = [
        call | {"age": 40, "job": None}
        for call in records(small_data_dir, "campaign_contacts")
    ]
    input_dir = write_test_table(small_data_dir, "campaign_contacts", calls, tmp_path)
    importances = (
        response.response_permutation_importance(
            spark, input_dir, model_dir=validated[0]
        )
        .toPandas()
        .set_index("feature_name")
    )
    assert len(importances) == 20 and not importances.loc[
        ["age", "job"], ["importance_mean", "importance_std"]
    ].any(axis=None)
    assert importances.sort_values(
        ["importance_mean", "feature_name"], ascending=[False, True]
    ).place.is_monotonic_increasing
    assert importances.importance_mean.max() > 0


def test_default_model_ranks_planned_contacts(spark, small_data_dir):
    planned = (
        read_pandas_table(small_data_dir, "planned_contacts")
        .drop_duplicates("contact_id")
        .sort_values("contact_id")
    )
    planned = planned.replace("unknown", None).assign(
        pdays_was_999=planned.pdays == 999,
        pdays_clean=planned.pdays.where(planned.pdays != 999),
    )
    calls = load_prepared_calls(spark, small_data_dir)
    expected = brute_force.balanced_logistic_scores(
        *encode_features(calls[: int(0.75 * len(calls))], planned), 1
    )
    call_list = (
        response.calling_list(spark, small_data_dir)
        .toPandas()
        .sort_values("contact_id")
    )
    np.testing.assert_allclose(call_list.score, expected, atol=1e-5)


def test_saved_model_ranks_contacts_without_label_or_duration(
    spark, small_data_dir, validated, tmp_path
):
    calls_df = spark.read.parquet(f"{small_data_dir}/campaign_contacts.parquet")
    calls_df.drop("y", "duration").write.parquet(f"{tmp_path}/planned_contacts.parquet")
    call_list = (
        response.calling_list(spark, str(tmp_path), model_dir=validated[0])
        .toPandas()
        .sort_values("rank_no")
    )
    late_scores = get_latest_run(spark, validated[0]).read("late_scores").toPandas()
    assert (
        call_list.set_index("contact_id").score[late_scores.contact_id].tolist()
        == late_scores.score.tolist()
    )
    assert (
        call_list.score.is_monotonic_decreasing
        and call_list.in_budget.sum() == math.ceil(0.1 * len(call_list))
    )


def test_call_plan_reuses_saved_model_without_training_data(
    spark, small_data_dir, tmp_path
):
    forest_only = {"forest": FEW_CANDIDATES["forest"]}
    model_dir = str(tmp_path / "first")
    plan = response.campaign_call_plan(
        spark, small_data_dir, model_dir, candidates=forest_only
    ).toPandas()
    planned = records(small_data_dir, "planned_contacts")
    assert sorted(plan.contact_id) == sorted(
        {contact["contact_id"] for contact in planned}
    )
    plan = plan.sort_values(["score", "contact_id"], ascending=[False, True])
    assert plan.rank_no.tolist() == list(range(1, len(plan) + 1)) and set(
        plan.model_name
    ) == {"forest"}
    assert (
        plan.in_budget.tolist() == (plan.rank_no <= math.ceil(0.1 * len(plan))).tolist()
        and plan.score.notna().all()
    )

    # This directory has no call history to train on, so the job must use the saved model.
    input_dir = write_test_table(
        small_data_dir, "planned_contacts", planned[:40], tmp_path / "next"
    )
    next_plan = response.campaign_call_plan(
        spark, input_dir, model_dir=model_dir, share=0.5
    ).toPandas()
    assert (
        next_plan.score.tolist()
        == plan.set_index("contact_id").score[next_plan.contact_id].tolist()
    )
    assert next_plan.in_budget.sum() == math.ceil(len(next_plan) / 2)


def test_call_plan_validates_inputs_before_fitting(spark, small_data_dir, tmp_path):
    contacts = read_pandas_table(small_data_dir, "planned_contacts").drop(
        columns=["pdays", "age", "loaded_at"]
    )
    contacts.to_parquet(tmp_path / "planned_contacts.parquet")
    with pytest.raises(MissingColumnsError, match="age, pdays"):
        response.campaign_call_plan(spark, str(tmp_path))
    with pytest.raises(ValueError, match="share"):
        response.campaign_call_plan(spark, str(tmp_path), share=0)
