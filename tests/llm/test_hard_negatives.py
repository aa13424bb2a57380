import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fairfold.llm import cover_tree, hard_negatives, jobs
from fairfold.llm.cover_tree import LEVEL_BASE, NO_SCORE, OVERFLOW, CoverTree, Queries
from fairfold.llm.hard_negatives import mine_hard_negatives
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_rows, records

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def brute_force_triples(rows: list[tuple], anchor_stride: int) -> list[tuple]:
    """Return the triples for ids divisible by ``anchor_stride``, scoring all rows with exact Python integers."""
    quantized = {
        vec_id: ([math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and abs(256 * x) < 2**63 for x in vector)
    }
    triples = []
    for anchor_id, (anchor, anchor_label) in (
        (key, row) for key, row in quantized.items() if key % anchor_stride == 0
    ):
        scored = [
            (sum(a * b for a, b in zip(anchor, point)), vec_id, label == anchor_label)
            for vec_id, (point, label) in quantized.items()
            if vec_id != anchor_id and len(point) == len(anchor)
        ]
        ranked = sorted(
            (entry for entry in scored if abs(entry[0]) < OVERFLOW),
            key=lambda entry: (-entry[0], entry[1]),
        )
        for positive_score, positive_id, _ in [entry for entry in ranked if entry[2]][
            :5
        ]:
            negatives = [
                entry
                for entry in ranked
                if not entry[2]
                and 50 * positive_score <= 100 * entry[0] <= 95 * positive_score
            ]
            triples += [
                (anchor_id, positive_id, rank, negative[1], positive_score, negative[0])
                for rank, negative in enumerate(negatives[:3], 1)
            ]
    return triples


def make_clustered_vectors(
    rng: np.random.Generator, n_rows: int, n_dims: int, cluster_std: float
) -> np.ndarray:
    centres = rng.standard_normal((12, n_dims)) * rng.uniform(0.3, 1.5, (12, 1))
    return centres[rng.integers(12, size=n_rows)] + cluster_std * rng.standard_normal(
        (n_rows, n_dims)
    )


@settings(deadline=None, max_examples=60, derandomize=True, database=None)
@given(
    st.integers(0, 999), st.integers(1, 6), st.sampled_from([1, 3, 300]), st.booleans()
)
def test_cover_tree_search_matches_brute_force(seed, n_dims, scale, same_label):
    rng = np.random.default_rng(seed)
    points = np.floor(scale * make_clustered_vectors(rng, 200, n_dims, 0.3))
    ids = rng.permutation(200)
    labels = rng.integers(3, size=200)
    scores = (points[:20] @ points.T).astype(np.int64)
    lower_bounds, upper_bounds = (
        scores[:, rng.integers(200, size=3)] for _ in range(2)
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cover_tree, "LEAF_ROWS", 4)
        queries = Queries(
            ids[:20], labels[:20], points[:20], lower_bounds, upper_bounds, same_label
        )
        result = CoverTree.build(ids, labels, points).search(queries, 3)
    expected = []
    for query, window in np.ndindex(lower_bounds.shape):
        query_scores = scores[query]
        mask = (
            (query_scores >= lower_bounds[query, window])
            & (query_scores <= upper_bounds[query, window])
            & (ids != ids[query])
        )
        mask &= (labels == labels[query]) == same_label
        expected += [
            (ids[query], window, vec_id, -negated_score)
            for negated_score, vec_id in sorted(zip(-query_scores[mask], ids[mask]))[:3]
        ]
    assert list(zip(*result.entries())) == expected


def test_radii_decrease_per_level_and_search_prunes_most_candidates():
    rng = np.random.default_rng(0)
    points = np.floor(256 * make_clustered_vectors(rng, 8000, 8, 0.05))
    ids = np.arange(8000)
    labels = np.zeros(8000, np.int64)
    tree = CoverTree.build(ids, labels, points)
    levels = np.ceil(np.log(np.maximum(tree.radii, 1e-9)) / np.log(LEVEL_BASE))
    assert (levels[1:] < np.repeat(levels, np.diff(tree.first_children))).all()

    score_bounds = np.full((200, 1), NO_SCORE + 1), np.full((200, 1), OVERFLOW - 1)
    result = tree.search(
        Queries(ids[:200] - 8000, labels[:200], points[:200], *score_bounds, True), 1
    )
    assert (
        result.scores.ravel().tolist() == (points[:200] @ points.T).max(axis=1).tolist()
    )
    assert result.n_verified < 0.15 * 200 * 8000


@pytest.mark.usefixtures("as_if_large")
def test_many_small_trees_match_brute_force_on_edge_cases(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "PAGE_TREES", 5)
    rng = np.random.default_rng(1)
    vectors = make_clustered_vectors(rng, 400, 5, 0.2).round(1).tolist()
    # A third of the rows duplicate one vector: half share a few labels, and half have unique labels.
    vectors += [vectors[0]] * 200
    labels = [*rng.integers(4, size=500).tolist(), *range(100, 200)]
    rows = list(zip(rng.permutation(600).tolist(), vectors, labels))
    edge_case_vectors = [
        None,
        [],
        [],
        [],
        [0.0] * 5,
        [1.0, None, 1.0, 1.0, 1.0],
        [math.nan] * 5,
        [math.inf] * 5,
        [1e300] * 5,
    ]
    edge_case_vectors += [
        [3e5 + 1 / 256, 1.0],
        [3e5, 2.0],
        [2e5 + 1 / 256, 3.0],
        [1e15, 0.0],
        [1.0],
        [-1.0],
        [-0.7],
        [1.0] * 3,
    ]
    edge_case_labels = [0, 0, 0, 1, 0, 0, 0, 0, 0, 0, 0, 1, 0, 0, 0, 1, 77]
    rows += zip(range(-5, -500, -5), edge_case_vectors, edge_case_labels)
    rows += [*rows[:30], (None, vectors[1], 0), (1000, vectors[2], None)]

    vectors_df = with_conflicting_columns(
        spark.createDataFrame(rows, VECTOR_SCHEMA)
    ).selectExpr("*", "1 AS point", "2 AS row_id")
    expected = brute_force_triples(rows, 5)
    assert len(expected) > 1000 and max(triple[4] for triple in expected) > 2**52
    assert_same_rows(
        mine_hard_negatives(
            vectors_df, vectors_df.filter("vec_id % 5 = 0"), tree_rows=24
        ),
        expected,
    )


def test_job_matches_brute_force_on_sample_data(spark, data_dir):
    rows = [
        (row["vec_id"], row["embedding"], row["label"])
        for row in records(data_dir, "embeddings")
    ]
    assert_same_rows(
        jobs.hard_negatives(spark, data_dir), brute_force_triples(rows, 50)
    )


def test_handles_empty_input_and_rejects_invalid_share_range(spark):
    empty_df = spark.createDataFrame([], VECTOR_SCHEMA)
    assert (
        mine_hard_negatives(
            empty_df, spark.createDataFrame([(0, [1.0], 1)], VECTOR_SCHEMA)
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="shares"):
        mine_hard_negatives(empty_df, empty_df, min_share=0.9, max_share=0.5)
