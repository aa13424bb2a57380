import math

import numpy as np
import pytest

from fairfold.llm import collision_search, projection_forest
from fairfold.llm.collision_search import (
    find_nearest_neighbours,
    bits_meeting_threshold,
)
from fairfold.llm.projection_forest import group_near_duplicate_vectors
from tests.llm.corpora import smallest_reachable, with_conflicting_columns

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"
INVALID_VECTORS = list(
    enumerate(
        [None, [], [0.0, 0.0], [1.0, None], [math.nan, 1.0], [1.0, -math.inf]], 100
    )
)


def table(spark, rows):
    return with_conflicting_columns(spark.createDataFrame(list(rows), VECTOR_SCHEMA))


def pairwise_cosine_similarities(points: np.ndarray) -> np.ndarray:
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T - 9 * np.eye(len(points))


@pytest.mark.parametrize("threshold", [0, 1, 7, 8, 9, 20, 21])
def test_bit_counters_match_numpy_sums(threshold):
    bits = np.random.default_rng(0).random((20, 3, 400)) < np.linspace(0, 1, 400)
    actual = bits_meeting_threshold(np.packbits(bits, axis=2), (3, 50), threshold)
    assert np.array_equal(np.unpackbits(actual, axis=1), bits.sum(axis=0) >= threshold)


def test_search_returns_smallest_ids_among_identical_vectors(spark):
    points = np.random.default_rng(2).standard_normal((900, 37))
    points[::3] = points[0]
    vectors = table(spark, enumerate(points.tolist()))
    actual = (
        find_nearest_neighbours(vectors, vectors.filter("vec_id = 6"))
        .orderBy("rank")
        .collect()
    )
    assert [row.vec_id for row in actual] == [0, 3, 9, 12, 15]


def test_search_meets_recall_target_with_exact_scores(spark, monkeypatch):
    monkeypatch.setattr(collision_search, "SHARD_VECTORS", 150)
    points = np.random.default_rng(0).standard_normal((4000, 48))
    vectors = table(spark, enumerate(points.tolist()))
    exact_scores = pairwise_cosine_similarities(points)
    actual = (
        find_nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"))
        .orderBy("query_id", "rank")
        .collect()
    )
    assert [(row.query_id, row.rank) for row in actual] == [
        (q, r) for q in range(0, 4000, 50) for r in range(1, 6)
    ]
    assert [row.score for row in actual] == pytest.approx(
        [exact_scores[row.query_id, row.vec_id] for row in actual], abs=1e-12
    )
    assert (
        np.mean(
            [
                row.vec_id in np.argsort(-exact_scores[row.query_id])[:5]
                for row in actual
            ]
        )
        >= 0.95
    )


def test_search_prunes_shards_of_other_clusters(spark, monkeypatch):
    monkeypatch.setattr(collision_search, "SHARD_VECTORS", 40)
    probe_counts = []
    original_meet = collision_search.meet

    def meet_spy(probes, *args):
        probe_counts.append(probes.count())
        return original_meet(probes, *args)

    monkeypatch.setattr(collision_search, "meet", meet_spy)
    rng = np.random.default_rng(5)
    points = rng.standard_normal((40, 24))[
        rng.integers(40, size=4000)
    ] + 0.1 * rng.standard_normal((4000, 24))
    vectors = table(spark, enumerate(points.tolist()))
    exact_scores = pairwise_cosine_similarities(points)
    actual = find_nearest_neighbours(
        vectors, vectors.filter("vec_id % 50 = 0")
    ).collect()
    assert (
        np.mean(
            [
                row.vec_id in np.argsort(-exact_scores[row.query_id])[:5]
                for row in actual
            ]
        )
        >= 0.95
    )
    assert len(actual) == 5 * 80 and sum(probe_counts) < 3 * 80


def test_search_handles_ties_few_candidates_and_invalid_rows(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (7, [3e200, 4e200]),
        (5, [3e200, 4e200]),
        (9, [-2.0, 0.0]),
    ]
    vectors = table(
        spark,
        [*valid_rows, *INVALID_VECTORS, (None, [1.0, 0.0]), (50, [1.0, 0.0, 0.0])],
    )
    actual = (
        find_nearest_neighbours(vectors, vectors.filter("vec_id = 1 OR vec_id >= 50"))
        .orderBy("rank")
        .collect()
    )
    assert [(*row[:3], round(row.score, 12)) for row in actual] == [
        (1, 1, 5, 0.6),
        (1, 2, 7, 0.6),
        (1, 3, 9, -1.0),
    ]
    assert find_nearest_neighbours(vectors.filter("false"), vectors).collect() == []


@pytest.mark.parametrize("slice_vectors", [1024, 60])
def test_duplicates_match_brute_force(spark, monkeypatch, slice_vectors):
    monkeypatch.setattr(projection_forest, "SLICE_VECTORS", slice_vectors)
    rng = np.random.default_rng(1)
    points = rng.standard_normal((1500, 32))
    points[:400] = points[0] + 0.2 * rng.standard_normal((400, 32))
    points[400:500] = points[0]
    points[500:700] = points[700:900] + 0.3 * rng.standard_normal((200, 32))
    adjacency = pairwise_cosine_similarities(points := rng.permutation(points)) >= 0.95
    roots = smallest_reachable(range(1500), np.argwhere(adjacency).tolist())
    actual = group_near_duplicate_vectors(
        table(spark, enumerate(points.tolist())), miss_rate=1e-6, leaf_size=32
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (n, adjacency[n].sum(), roots[n], roots[n] == n) for n in range(1500)
    ]


def test_miss_rate_holds_for_oversized_leaves(spark, monkeypatch):
    monkeypatch.setattr(projection_forest, "SLICE_VECTORS", 60)
    points = np.random.default_rng(3).standard_normal((3000, 16))
    points[:1000] = np.eye(16)[0] + 0.11 * points[:1000]
    n_links = (pairwise_cosine_similarities(points) >= 0.95).sum(axis=1)
    actual = (
        group_near_duplicate_vectors(
            table(spark, enumerate(points.tolist())), leaf_size=48
        )
        .orderBy("vec_id")
        .collect()
    )
    missed = n_links - [row.n_links for row in actual]
    assert missed.min() == 0 and missed.sum() <= 1e-4 * n_links.sum()


def test_miss_rate_holds_for_cluster_around_centroid(spark):
    points = np.random.default_rng(4).standard_normal((3000, 8))
    points[:2400] = np.eye(8)[0] + 0.09 * points[:2400]
    n_links = (pairwise_cosine_similarities(points) >= 0.95).sum(axis=1)
    actual = (
        group_near_duplicate_vectors(table(spark, enumerate(points.tolist())))
        .orderBy("vec_id")
        .collect()
    )
    missed = n_links - [row.n_links for row in actual]
    assert missed.min() == 0 and missed.sum() <= 1e-4 * n_links.sum()


def test_duplicate_grouping_handles_invalid_rows(spark):
    valid_rows = [
        (3, [1.0, 0.0]),
        (3, [1.0, 0.0]),
        (2, [5e200, 1e199]),
        (4, [1.0, -0.0]),
        (5, [1.0, 0.0, 0.0]),
    ]
    actual = group_near_duplicate_vectors(
        table(
            spark,
            [*valid_rows, *INVALID_VECTORS, (200, [0.0, 0.0]), (None, [1.0, 0.0])],
        )
    ).collect()
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (5, *range(100, 106), 200)]
    assert sorted(map(tuple, actual)) == [
        (2, 2, 2, True),
        (3, 2, 2, False),
        (4, 2, 2, False),
        *singletons,
    ]
    assert group_near_duplicate_vectors(table(spark, [])).collect() == []
