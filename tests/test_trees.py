import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from fairfold.models import forest, forest_growth, tree_crowns
from fairfold.models.candidates import Problem, fit_candidates
from fairfold.models.forest import Forest
from fairfold.operators.batches import list_array
from fairfold.operators.encoding import FeatureRoles, VectorFeatures
from fairfold.plans import trees
from fairfold.sources.results import get_latest_run
from tests import brute_force
from tests.support import assert_same_rows, read_pandas_table, write_test_table

PROBLEM = Problem("id", "label", FeatureRoles(["x", "y"], ["colour"]))


def load_labelled_samples(data_dir, dataset):
    samples = brute_force.load_samples(data_dir, dataset).dropna(subset="class_code")
    return (
        samples,
        np.stack(samples.features),
        pd.get_dummies(samples.class_code).to_numpy(float),
    )


def get_catalog_names(data_dir, dataset, column):
    return list(
        read_pandas_table(data_dir, "matrix_catalog")
        .set_index("dataset")
        .loc[dataset, column]
    )


@pytest.fixture(scope="module")
def noisy(spark):
    """Return a dataset where a third of the rows have identical features and mixed labels, so no split separates them."""
    return spark.range(360).selectExpr(
        "id",
        "if(id % 3 = 0, 0, round(sin(id) * 5)) AS x",
        "if(id % 3 = 0, 0, cos(id * 7)) AS y",
        "concat('c', if(id % 3 = 0, 0, id % 5)) AS colour",
        "int(x + 4 * y + sin(id * id) * 3 > 0) + int(colour = 'c2') AS label",
    )


def test_distributed_forest_matches_single_task_forest(
    spark, noisy, monkeypatch, request
):
    candidates = {
        "deep": Forest(3, max_depth=7, min_leaf=2, balanced=True, max_samples=None),
        "stump": Forest(3, max_depth=1, min_leaf=2, balanced=True, max_samples=None),
    }

    def fit_and_collect(df):
        fitted = fit_candidates(df, PROBLEM, candidates)
        models = fitted.families[0]
        return models, [
            output_df.collect()
            for output_df in (
                models.nodes("deep"),
                models.importances("deep"),
                fitted.predict(df),
            )
        ]

    _, single_task_results = fit_and_collect(noisy)
    monkeypatch.setattr(forest, "MAX_BROADCAST_NODES", 0)
    monkeypatch.setattr(forest_growth, "BRANCH_BYTES", 2000)
    monkeypatch.setattr(forest_growth, "WAVE_NODES", 500)
    request.getfixturevalue("as_if_large")
    models, distributed_results = fit_and_collect(noisy.repartition(5))
    assert len(models.waves) == 2 and models.branches.where("branch > 1").count() > 6
    for actual, expected in zip(distributed_results, single_task_results):
        assert_same_rows(actual, expected, tolerance=1e-12)


def make_vector_dataset(spark, values, labels):
    columns = {
        "id": np.arange(len(values)),
        "features": list_array(values),
        "label": labels.astype(int),
    }
    return spark.createDataFrame(pa.table(columns)), Problem(
        "id", "label", VectorFeatures()
    )


def test_shallow_tree_finds_rare_class_in_distribution_tails(spark):
    values = np.random.default_rng(0).standard_normal((60_000, 30))
    df, problem = make_vector_dataset(
        spark, values, (values[:, :5] > 2.512).any(axis=1)
    )
    leaves = (
        fit_candidates(df, problem, {"m": Forest.single_tree(5)})
        .families[0]
        .nodes("m")
        .where("feature IS NULL")
    )
    assert (
        leaves.selectExpr("sum(array_max(class_rows)) / sum(n_rows)").first()[0] > 0.999
    )


def test_tree_jobs_split_between_valid_values_when_most_are_sentinels(
    spark, small_data_dir, tmp_path
):
    rng = np.random.default_rng(0)
    values = rng.random((60_000, 30))
    values[:, :5][rng.random((60_000, 5)) < 0.8] = -999
    labels = (values[:, :5] > 0.5).any(axis=1).astype(int)
    samples = (
        {
            "sample_id": sample_id,
            "dataset": "gaps",
            "features": features,
            "class_code": code,
        }
        for sample_id, (features, code) in enumerate(zip(values, labels.tolist()))
    )
    catalog = {
        "dataset": "gaps",
        "task": "classification",
        "feature_names": list(map(str, range(30))),
        "class_names": ["0", "1"],
    }
    folder = write_test_table(small_data_dir, "matrix_samples", samples, tmp_path)
    write_test_table(small_data_dir, "matrix_catalog", [catalog], tmp_path)

    nodes = trees.decision_tree(spark, folder, dataset="gaps").collect()
    assert all(
        node.gini == 0 if node.threshold is None else abs(node.threshold - 0.5) < 1e-3
        for node in nodes
    )
    leaves = (
        trees.decision_paths(spark, folder, dataset="gaps")
        .where("direction IS NULL")
        .orderBy("sample_id")
    )
    expected = brute_force.predict_tree_probabilities(
        values, np.eye(2)[labels], values, 3
    ).argmax(axis=1)
    assert leaves.toPandas().predicted_class.astype(int).tolist() == expected.tolist()


def test_distributed_tree_matches_single_task_tree(spark, noisy, monkeypatch):
    monkeypatch.setattr(forest_growth, "BRANCH_BYTES", 2000)
    monkeypatch.setattr(tree_crowns, "RANGES_PER_PASS", 14)
    df = noisy.selectExpr("* EXCEPT (y)", "if(id % 5 = 0, -1e300, 1e9 + y / 1000) AS y")
    candidates = {
        name: Forest(1, 3, min_leaf=3, max_samples=limit)
        for name, limit in (("all", None), ("task", 999))
    }
    models = fit_candidates(df, PROBLEM, candidates).families[0]
    assert_same_rows(models.nodes("all"), models.nodes("task"), tolerance=0)


def test_large_node_splits_within_a_parent_histogram_bin(spark):
    values = np.append(np.arange(100.0), 1e9 + np.arange(300) * 1e-3)[:, None]
    df, problem = make_vector_dataset(spark, values, np.arange(400) // 100 % 2)
    fitted = fit_candidates(df, problem, {"m": Forest.single_tree()})
    assert fitted.predict(df).where("predicted != actual").isEmpty()


def test_trees_train_on_disjoint_subsamples_of_bounded_size(spark, noisy, monkeypatch):
    candidates = {"m": Forest(8, bootstrap=False, max_samples=90)}
    fitted = fit_candidates(noisy, PROBLEM, candidates)
    sizes = [
        row.n_rows
        for row in fitted.families[0]
        .nodes("m")
        .where("node_no = 1")
        .orderBy("tree_no")
        .collect()
    ]
    assert sizes[:4] == sizes[4:] and sum(sizes[:4]) == 360 and max(sizes) < 120

    broadcast_predictions = fitted.predict(noisy).collect()
    monkeypatch.setattr(forest, "MAX_BROADCAST_NODES", 0)
    monkeypatch.setattr(forest_growth, "TASKS_PER_CORE", 1)
    monkeypatch.setattr(forest_growth, "GROVE_LEAVES", 300)
    assert_same_rows(
        fit_candidates(noisy.repartition(3), PROBLEM, candidates).predict(noisy),
        broadcast_predictions,
        tolerance=0,
    )


def test_forest_grows_until_leaves_are_pure_or_too_small_to_split(spark, noisy):
    separable_df = noisy.where("id % 3 > 0")
    models = fit_candidates(
        separable_df,
        PROBLEM,
        {
            "full": Forest(4, max_features=0.01),
            "leafy": Forest(4, min_leaf=9, bootstrap=False),
        },
    ).families[0]
    assert models.nodes("full").where("feature IS NULL AND gini > 0").count() == 0
    assert models.nodes("leafy").agg({"n_rows": "min"}).first()[0] >= 9


def test_forest_fitted_on_single_row_predicts_its_class(spark, noisy):
    fitted = fit_candidates(noisy.where("id = 1"), PROBLEM, {"m": Forest(20)})
    assert {tuple(row.probabilities) for row in fitted.predict(noisy).collect()} == {
        (1.0,)
    }


def test_node_statistics_match_rows_routed_to_each_node(spark, data_dir):
    _, values, labels = load_labelled_samples(data_dir, "tumours")
    feature_names = get_catalog_names(data_dir, "tumours", "feature_names")
    node_masks = {1: np.ones(len(values), bool)}
    n_correct = 0
    for node in sorted(trees.decision_tree(spark, data_dir).collect()):
        mask = node_masks.pop(node.node_no)
        counts = labels[mask].sum(axis=0)
        assert (node.node_depth, node.n_rows, node.majority_code) == (
            node.node_no.bit_length() - 1,
            mask.sum(),
            counts.argmax(),
        )
        assert (
            node.gini == pytest.approx(1 - np.sum((counts / mask.sum()) ** 2))
            and node.node_depth <= 5
        )
        if node.feature_name is None:
            n_correct += counts.max()
        else:
            goes_left = (
                values[:, feature_names.index(node.feature_name)] <= node.threshold
            )
            node_masks |= {
                2 * node.node_no: mask & goes_left,
                2 * node.node_no + 1: mask & ~goes_left,
            }
            assert node.gini > 0
    reference_correct = brute_force.predict_tree_probabilities(
        values, labels, values, 5
    ).argmax(axis=1) == labels.argmax(axis=1)
    assert not node_masks and n_correct / len(values) > reference_correct.mean() - 0.02


def test_decision_paths_run_from_root_to_leaf_and_predict_majority_class(
    spark, data_dir
):
    flowers = brute_force.load_samples(data_dir, "flowers")
    feature_names, class_names = (
        get_catalog_names(data_dir, "flowers", column)
        for column in ("feature_names", "class_names")
    )
    steps = (
        trees.decision_paths(spark, data_dir)
        .toPandas()
        .sort_values(["sample_id", "step_no"])
    )
    for sample_id, path in steps.groupby("sample_id"):
        node_no = 1
        for step in path.iloc[:-1].itertuples():
            value = flowers.features[sample_id][feature_names.index(step.feature_name)]
            assert (step.node_no, step.feature_value, step.predicted_class) == (
                node_no,
                value,
                None,
            )
            assert step.direction == ("left" if value <= step.threshold else "right")
            node_no = 2 * node_no + (value > step.threshold)
        assert path.node_no.iloc[-1] == node_no and path.step_no.tolist() == list(
            range(1, len(path) + 1)
        )
    leaves = steps[steps.direction.isna()].join(flowers.class_code, "sample_id")
    assert len(leaves) == len(flowers)
    for _, leaf in leaves.groupby("node_no"):
        assert set(leaf.predicted_class) == {
            class_names[int(leaf.class_code.mode().min())]
        }
    labelled, (_, values, labels) = leaves.dropna(
        subset="class_code"
    ), load_labelled_samples(data_dir, "flowers")
    reference_correct = brute_force.predict_tree_probabilities(
        values, labels, values, 3
    ).argmax(axis=1) == labels.argmax(axis=1)
    assert (
        np.mean(labelled.predicted_class.map(class_names.index) == labelled.class_code)
        > reference_correct.mean() - 0.02
    )


def test_forest_matches_brute_force_reference(spark, data_dir):
    _, values, labels = load_labelled_samples(data_dir, "tumours")
    unlabelled = brute_force.load_samples(data_dir, "tumours").query(
        "class_code.isna()"
    )
    rng = np.random.default_rng(1)
    tree_probabilities = []
    gains = np.zeros((100, values.shape[1]))
    for tree_gains in gains:
        bootstrap_idx = rng.integers(len(values), size=len(values))
        tree_probabilities.append(
            brute_force.predict_tree_probabilities(
                values[bootstrap_idx],
                labels[bootstrap_idx],
                np.stack(unlabelled.features),
                30,
                5,
                rng,
                tree_gains,
            )
        )

    actual = (
        trees.random_forest(spark, data_dir)
        .toPandas()
        .set_index("sample_id")
        .loc[unlabelled.index]
    )
    assert (
        np.abs(actual.probability - np.mean(tree_probabilities, axis=0)[:, 1]).mean()
        < 0.04
    )
    assert (actual.predicted_code == (actual.probability > 0.5)).all()
    importances = (
        trees.impurity_importance(spark, data_dir).toPandas().sort_values("feature_no")
    )
    assert (
        np.abs(
            importances.importance
            - (gains / gains.sum(axis=1, keepdims=True)).mean(axis=0)
        ).sum()
        < 0.25
    )
    assert (
        importances.importance.sum() == pytest.approx(1)
        and importances.in_top_10.sum() == 10
    )
    assert importances.sort_values("place").importance.is_monotonic_decreasing


def test_out_of_fold_probabilities_do_not_leak_held_out_rows(spark, data_dir):
    samples, values, labels = load_labelled_samples(data_dir, "flowers")
    member_predictions = (
        trees.oof_predict(spark, data_dir).toPandas().query("member_name == 'tree_013'")
    )
    actual = (
        member_predictions.pivot(
            index="sample_id", columns="for_class", values="probability"
        )
        .loc[samples.index]
        .to_numpy()
    )
    folds = (
        member_predictions.groupby("sample_id")
        .fold_no.first()[samples.index]
        .to_numpy()
    )
    expected = np.zeros_like(actual)
    feature_subset = values[:, [0, 1, 3]]
    for fold in range(1, 6):
        expected[folds == fold] = brute_force.predict_tree_probabilities(
            feature_subset[folds != fold],
            labels[folds != fold],
            feature_subset[folds == fold],
            30,
        )
    accuracies = [
        np.mean(probabilities.argmax(axis=1) == labels.argmax(axis=1))
        for probabilities in (actual, expected)
    ]
    assert np.allclose(actual.sum(axis=1), 1) and accuracies[0] == pytest.approx(
        accuracies[1], abs=0.02
    )


@pytest.mark.parametrize(
    "study, n_candidates",
    [(trees.tumour_tree_study, 10), (trees.flower_tree_study, 12)],
)
def test_tree_study_evaluates_only_best_model_on_holdout(
    spark, data_dir, tmp_path, study, n_candidates
):
    leaderboard = study(spark, data_dir, str(tmp_path), n_trees=30).toPandas()
    ranked = leaderboard.sort_values(
        ["cv_mean", "cv_std", "model_name", "max_depth"],
        ascending=[False, True, True, True],
    )
    assert (
        ranked.place.tolist() == list(range(1, n_candidates + 1))
        and leaderboard.accuracy.count() == 1
    )

    run = get_latest_run(spark, str(tmp_path))
    best_model = ranked.iloc[0]
    design = run.read("design").toPandas()
    holdout = run.read("holdout_predictions").toPandas()
    assert set(holdout.sample_id) == set(design.sample_id[design.fold_no.isna()])
    assert (best_model.train_rows, best_model.test_rows) == (
        design.fold_no.count(),
        len(holdout),
    )
    assert best_model.macro_f1 == pytest.approx(
        brute_force.macro_f1(holdout.actual, holdout.predicted)
    )
    assert (
        best_model.accuracy == pytest.approx(best_model.cv_mean, abs=0.08)
        and best_model.accuracy > 0.75
    )


def test_ensemble_combines_members_by_voting_and_stacking(spark, data_dir, tmp_path):
    scores = (
        trees.ensemble_study(spark, data_dir, str(tmp_path))
        .toPandas()
        .set_index("model_name")
    )
    run = get_latest_run(spark, str(tmp_path))
    predicted = (
        run.read("holdout_predictions")
        .toPandas()
        .pivot(index="sample_id", columns="model_name", values="predicted")
    )
    assert (
        predicted.vote
        == brute_force.vote(predicted[list(trees.FEATURE_SUBSET_TREES)].to_numpy())
    ).all()
    assert not set(run.read("out_of_fold").toPandas().sample_id) & set(predicted.index)
    assert (
        len(scores) == 5
        and scores.accuracy["stacked"]
        >= scores.accuracy[list(trees.FEATURE_SUBSET_TREES)].min()
    )
