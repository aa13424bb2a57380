import numpy as np
import pytest

from fairfold.models import kmeans


@pytest.mark.parametrize("kind", ["spread", "tied", "copies"])
def test_batched_cluster_stats_match_per_initialization_stats(monkeypatch, kind):
    rng = np.random.default_rng(0)
    base_points = 1000 + rng.normal(size=(4000, 3))
    points = {
        "spread": base_points,
        "tied": base_points.round(),
        "copies": np.tile(base_points[:4], (1000, 1)),
    }[kind]
    keys = 3 * np.arange(len(points))
    centroid_sets = points[:80].reshape(20, 4, 3)
    expected = [kmeans._tally(points, keys, centroids) for centroids in centroid_sets]
    if kind == "spread":
        monkeypatch.setattr(kmeans, "_tally", None)

    for actual_stats, expected_stats in zip(
        kmeans._compute_cluster_stats(points, keys, centroid_sets),
        expected,
        strict=True,
    ):
        for actual_field, expected_field in zip(
            actual_stats, expected_stats, strict=True
        ):
            np.testing.assert_allclose(actual_field, expected_field, rtol=1e-9)
