import numpy as np
import pytest

from fairfold.models import kmeans
from fairfold.plans import wines
from fairfold.sources.results import get_latest_run
from tests import brute_force
from tests.support import assert_same_rows, read_pandas_table


@pytest.fixture(scope="module")
def wine_points(data_dir):
    samples = brute_force.load_samples(data_dir, "wines")
    return samples, brute_force.standardize(np.stack(samples.features))


@pytest.fixture(scope="module")
def logged_scores(data_dir, wine_points):
    """Return the cluster assignments and exact per-row silhouette scores for each logged model."""
    samples, points = wine_points
    predictions = (
        read_pandas_table(data_dir, "sample_predictions")
        .drop_duplicates()
        .dropna(subset="predicted_code")
    )
    scores_by_model = {}
    for model_name, group in predictions[
        predictions.sample_id.isin(samples.index)
    ].groupby("model_name"):
        clusters = group.predicted_code.to_numpy(int)
        scores_by_model[model_name] = clusters, brute_force.silhouette_scores(
            points[samples.index.get_indexer(group.sample_id)], clusters
        )
    return scores_by_model


def cluster_means(points, clusters):
    return np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in np.unique(clusters)]
    )


def best_inertia(points, k):
    rng, inertias = np.random.default_rng(0), []
    for _ in range(10):
        centroids = points[rng.choice(len(points), k, replace=False)]
        for _ in range(30):
            distances = brute_force.pairwise_distances(centroids, points)
            centroids = cluster_means(points, distances.argmin(axis=0))
        inertias.append(np.sum(distances.min(axis=0) ** 2))
    return min(inertias)


def test_kmeans_reaches_the_best_inertia(spark, data_dir, wine_points, tmp_path):
    samples, points = wine_points
    assignments = (
        wines.kmeans(spark, data_dir, str(tmp_path))
        .toPandas()
        .set_index("sample_id")
        .loc[samples.index]
    )
    clusters = assignments.cluster_no.to_numpy()
    distances = brute_force.pairwise_distances(points, cluster_means(points, clusters))
    np.testing.assert_allclose(
        assignments.centre_distance, distances[np.arange(len(points)), clusters]
    )
    assert (
        assignments.cluster_no.unique().tolist() == [0, 1, 2]
        and np.mean(distances.argmin(axis=1) != clusters) < 0.005
    )
    centroids = (
        get_latest_run(spark, str(tmp_path))
        .read("centres")
        .toPandas()
        .sort_values("cluster_no")
    )
    np.testing.assert_allclose(
        np.stack(centroids.features),
        cluster_means(np.stack(samples.features), clusters),
    )
    assert centroids.inertia[0] == pytest.approx(
        np.sum(assignments.centre_distance**2)
    ) and centroids.inertia[0] < 1.001 * best_inertia(points, 3)


def test_kmeans_isolates_single_outlier_regardless_of_partitioning(spark):
    df = spark.range(100_000).selectExpr(
        "id", "array(if(id = 77777, 1e6, id % 2 * 50 + sin(id))) AS point"
    )
    for partitioned_df in (df, df.repartition(7)):
        assert kmeans.fit_best_kmeans(partitioned_df, "id", "point", [3], n_starts=1)[
            3
        ].sizes.tolist() == [50_000, 49_999, 1]


def test_kmeans_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "MAX_STEPS", 1)
    with pytest.raises(ArithmeticError, match="did not settle"):
        kmeans.fit_best_kmeans(
            spark.range(50).selectExpr("id", "array(sin(id)) AS point"),
            "id",
            "point",
            [2],
        )


def test_sampled_and_exact_silhouettes_select_same_k(spark):
    df = spark.range(9000).selectExpr(
        "id", "id % 3 AS label", "array(label * 9 + sin(id), cos(id * id)) AS point"
    )
    sampled, exact = (
        kmeans.sweep_clusters(
            df, "id", "point", "label", [2, 3], n_starts=2, silhouette_method=method
        )
        for method in ("sampled", "exact")
    )
    assert sampled.selected_k == exact.selected_k == 3
    assert_same_rows(sampled.summary, exact.summary, tolerance=0.01)


def test_kmeans_with_fewer_distinct_points_than_clusters(spark):
    model = kmeans.fit_best_kmeans(
        spark.range(9).selectExpr("id", "array(id % 2 * 0.1D) AS point"),
        "id",
        "point",
        [3],
        n_starts=2,
    )[3]
    assert model.sizes.tolist() == [5, 4] and model.inertia == pytest.approx(0)


def test_sweep_metrics_match_saved_assignments(spark, data_dir, wine_points, tmp_path):
    samples, points = wine_points
    sweep = wines.wine_cluster_study(spark, data_dir, str(tmp_path)).toPandas()
    assignments = (
        get_latest_run(spark, str(tmp_path))
        .read("assignments")
        .toPandas()
        .pivot(index="sample_id", columns="k", values="cluster_no")
    )
    for row in sweep.itertuples():
        clusters = assignments.loc[samples.index, row.k].to_numpy()
        assert row.inertia == pytest.approx(
            np.sum((points - cluster_means(points, clusters)[clusters]) ** 2)
        )
        assert row.inertia < 1.01 * best_inertia(points, row.k)
        assert row.silhouette == pytest.approx(
            brute_force.silhouette_scores(points, clusters).mean(), abs=0.01
        )
    assert sweep.k.tolist() == list(range(2, 9))
    assert (
        sweep.index[sweep.selected].tolist()
        == sweep.adjusted_rand_index.dropna().index.tolist()
        == [sweep.silhouette.idxmax()]
    )
