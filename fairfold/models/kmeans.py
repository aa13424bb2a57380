"""K-means with multiple initializations and values of k, trained together in shared passes over the data.

MLlib runs one initialization per fit, so a sweep of 140 would scan the table thousands of times. Here k-means++
initialization and Lloyd's algorithm both use the full dataset, with one pass per iteration shared by all runs.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from operator import itemgetter
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairfold.functions.columns import named_exprs, quoted
from fairfold.operators.batches import (
    ENTRIES_PER_CHUNK,
    TreeAggregator,
    add_fields,
    nearest_indices,
    to_matrix,
    ragged_array,
    random_hashes,
    repeated_passes,
    sums_by_label,
)
from fairfold.operators.lookup import create_local_df
from fairfold.operators.metrics import adjusted_rand
from fairfold.operators.ordering import DEFAULT_SEED
from fairfold.operators.silhouette import estimate_silhouette, silhouette
from fairfold.sources.scratch import materialize

SilhouetteMethod = Literal["sampled", "exact"]

MAX_STEPS = 1000
# Convergence thresholds on the relative decrease in inertia. Only the best run per k is refined to the final tolerance.
INITIAL_TOLERANCE = 1e-4
FINAL_TOLERANCE = 5e-6
# Relative to the squared spread of the data: distances this close may be tied, and inertia this small may lose precision.
NEAR_TIE, SMALL_INERTIA = 1e-11, 1e-2


@dataclass(frozen=True)
class Clustering:
    """A k-means result. Rows are assigned to the nearest of ``anchors``, the centroids before the last update.

    ``centres``, ``sizes`` and ``inertia`` describe the resulting clusters, which are ordered by minimum row key.
    """

    anchors: np.ndarray
    centres: np.ndarray
    sizes: np.ndarray
    inertia: float

    @classmethod
    def of(
        cls,
        anchors: np.ndarray,
        sizes: np.ndarray,
        offset_sums: np.ndarray,
        squares: float,
        min_keys: np.ndarray,
    ):
        non_empty = np.argsort(min_keys, kind="stable")[: np.count_nonzero(sizes)]
        shifts = offset_sums[non_empty] / sizes[non_empty, None]
        inertia = max(0.0, squares - np.sum(shifts * offset_sums[non_empty]))
        return cls(
            anchors[non_empty],
            anchors[non_empty] + shifts,
            sizes[non_empty],
            float(inertia),
        )

    def has_settled(self, tolerance: float) -> bool:
        improvement = self.sizes @ np.square(self.centres - self.anchors).sum(axis=1)
        return improvement <= tolerance * self.inertia or np.allclose(
            self.centres, self.anchors, rtol=1e-12, atol=0
        )


@dataclass(frozen=True)
class ClusterSweep:
    """The result of :func:`sweep_clusters`. ``assignments`` holds each row's cluster for every k."""

    summary: DataFrame
    selected_k: int
    clusterings: Mapping[int, Clustering]
    assignments: DataFrame


def fit_best_kmeans(
    rows: DataFrame,
    key: str,
    point: str,
    ks: Sequence[int],
    n_starts: int = 20,
    seed: int = DEFAULT_SEED,
) -> dict[int, Clustering]:
    """Return the clustering with the lowest inertia out of ``n_starts`` initializations, for each k."""
    if n_starts < 1 or min(ks) < 1:
        raise ValueError("k-means needs at least one start and one cluster")
    with repeated_passes(
        rows.selectExpr(f"bigint({quoted(key)}) AS key", f"{quoted(point)} AS point")
    ) as aggregator:
        runs = _run_lloyd_iterations(
            aggregator,
            _init_kmeans_plus_plus(aggregator, ks, n_starts, seed),
            INITIAL_TOLERANCE,
        )
        best = {}
        for (k, _), clustering in sorted(runs.items()):
            if k not in best or clustering.inertia < best[k].inertia * (1 - 1e-12):
                best[k] = clustering
        unconverged = {
            k: result.centres
            for k, result in best.items()
            if not result.has_settled(FINAL_TOLERANCE)
        }
        return best | _run_lloyd_iterations(aggregator, unconverged, FINAL_TOLERANCE)


def assign_clusters(
    rows: DataFrame, point: str, clusterings: Mapping[int, Clustering]
) -> DataFrame:
    """Return each row once per ``k``, with its ``cluster_no`` and its ``centre_distance`` to that centroid."""

    @F.arrow_udf("array<struct<k int, cluster_no int, centre_distance double>>")
    def compute_assignments(points: pa.Array) -> pa.Array:
        matrix = to_matrix(points)
        labels, distances = [], []
        for clustering in clusterings.values():
            # Element-wise differences, unlike a matrix product, give bitwise-identical results for identical rows.
            labels.append(
                np.argmin(
                    [
                        np.square(matrix - anchor).sum(axis=1)
                        for anchor in clustering.anchors
                    ],
                    axis=0,
                )
            )
            distances.append(
                np.linalg.norm(matrix - clustering.centres[labels[-1]], axis=1)
            )
        fields = [
            np.tile(np.int32(list(clusterings)), len(matrix)),
            np.int32(labels).T.ravel(),
            np.ravel(distances, "F"),
        ]
        structs = pa.StructArray.from_arrays(
            fields, ["k", "cluster_no", "centre_distance"]
        )
        return ragged_array(np.full(len(matrix), len(clusterings)), structs)

    return rows.select("*", F.inline(compute_assignments(quoted(point))))


def build_centroid_table(
    spark: SparkSession, clusterings: Mapping[int, Clustering]
) -> DataFrame:
    """Return one row per k and cluster, with the cluster's size and ``centre`` and the clustering's inertia."""
    records = [
        (
            k,
            cluster_no,
            clustering.sizes[cluster_no],
            centre.tolist(),
            clustering.inertia,
        )
        for k, clustering in clusterings.items()
        for cluster_no, centre in enumerate(clustering.centres)
    ]
    return create_local_df(
        spark,
        records,
        "k int, cluster_no int, n_rows bigint, centre array<double>, inertia double",
    )


def sweep_clusters(
    rows: DataFrame,
    key: str,
    point: str,
    label: str,
    ks: Sequence[int],
    n_starts: int = 20,
    seed: int = DEFAULT_SEED,
    silhouette_method: SilhouetteMethod = "sampled",
) -> ClusterSweep:
    """Select the k with the highest silhouette score, breaking ties by smallest k.

    ``label`` is only used afterwards, to evaluate the selected clustering. The 'exact' method computes all pairwise
    distances. The 'sampled' method scores enough random rows against the full dataset to be within 0.01 of the exact
    score, so it may select a different k when two scores are that close.
    """
    score_fn = {
        "exact": silhouette,
        "sampled": partial(estimate_silhouette, seed=seed),
    }[silhouette_method]
    clusterings = fit_best_kmeans(rows, key, point, ks, n_starts, seed)
    points_df = rows.select(
        *named_exprs(row_id=quoted(key), point=quoted(point), actual=quoted(label))
    )
    clustered_df = materialize(
        assign_clusters(points_df, "point", clusterings).withColumnRenamed(
            "cluster_no", "cluster"
        )
    )
    scores = dict(
        score_fn(clustered_df, ["k"]).select("k", "model_silhouette").collect()
    )
    selected_k = max(
        sorted(scores), key=lambda k: -np.inf if scores[k] is None else scores[k]
    )

    labelled_df = clustered_df.filter(
        f"k = {selected_k} AND actual IS NOT NULL"
    ).withColumnRenamed("cluster", "predicted")
    ari = adjusted_rand(labelled_df).first().adjusted_rand_index
    records = [
        (
            k,
            clustering.sizes.sum(),
            clustering.inertia,
            scores[k],
            k == selected_k,
            ari if k == selected_k else None,
        )
        for k, clustering in sorted(clusterings.items())
    ]
    schema = "k int, n_samples bigint, inertia double, silhouette double, selected boolean, adjusted_rand_index double"
    assignments = clustered_df.selectExpr(
        "k", f"row_id AS {quoted(key)}", "cluster AS cluster_no", "centre_distance"
    )
    return ClusterSweep(
        create_local_df(rows.sparkSession, records, schema),
        selected_k,
        clusterings,
        assignments,
    )


def _tally(points: np.ndarray, keys: np.ndarray, anchors: np.ndarray) -> tuple:
    """Return per-cluster row counts and offset sums, the total squared distance, and per-cluster minimum keys."""
    labels = nearest_indices(points, anchors)
    offsets = points - anchors.take(labels, axis=0)
    min_keys = np.full(len(anchors), np.iinfo(np.int64).max)
    np.minimum.at(min_keys, labels, keys)
    return (
        *sums_by_label(labels, offsets, len(anchors)),
        np.vdot(offsets, offsets),
        min_keys,
    )


def _compute_cluster_stats(
    points: np.ndarray, keys: np.ndarray, anchors: np.ndarray
) -> Iterator[tuple]:
    """Yield the :func:`_tally` statistics for several runs with the same k. Rows must be sorted by key.

    One matrix product computes the distances for all runs, and another the per-cluster sums. Runs that could be
    affected by rounding error fall back to :func:`_tally`.
    """
    (n_starts, k, n_features), origin = anchors.shape, points.mean(axis=0)
    centred = points - origin
    flat_anchors = (anchors - origin).reshape(-1, n_features)
    sq_norms = np.square(centred).sum(axis=1)
    anchor_sq_norms = np.square(flat_anchors).sum(axis=1)
    augmented = np.column_stack([centred, np.ones(len(points))])
    coefficients = np.column_stack([-2 * flat_anchors, anchor_sq_norms])
    sums = np.zeros(coefficients.shape)
    squares = np.zeros(n_starts)
    min_keys = np.full(len(flat_anchors), np.iinfo(np.int64).max)
    chunk_size = max(32, ENTRIES_PER_CHUNK // len(flat_anchors))
    for chunk in (
        slice(start, start + chunk_size) for start in range(0, len(points), chunk_size)
    ):
        partial_dists = (coefficients @ augmented[chunk].T).reshape(n_starts, k, -1)
        min_dists = partial_dists.min(axis=1, keepdims=True)
        is_assigned = (
            partial_dists
            <= min_dists + NEAR_TIE * (sq_norms[chunk] + anchor_sq_norms.max())
        ).reshape(len(flat_anchors), -1)
        chunk_sums = is_assigned.astype(float) @ augmented[chunk]
        is_first_seen = (chunk_sums[:, -1] > 0) & (sums[:, -1] == 0)
        min_keys[is_first_seen] = keys[chunk][is_assigned[is_first_seen].argmax(axis=1)]
        sums += chunk_sums
        squares += (min_dists[:, 0] + sq_norms[chunk]).sum(axis=1)

    sizes = sums[:, -1].astype(np.int64)
    offset_sums = sums[:, :-1] - sums[:, -1:] * flat_anchors
    run_stats = zip(
        sizes.reshape(-1, k),
        offset_sums.reshape(anchors.shape),
        squares,
        min_keys.reshape(-1, k),
    )
    stable_mask = (sizes.reshape(-1, k).sum(axis=1) == len(points)) & (
        squares > SMALL_INERTIA * sq_norms.sum()
    )
    for run_anchors, stats, is_stable in zip(anchors, run_stats, stable_mask):
        yield stats if is_stable else _tally(points, keys, run_anchors)


def _run_lloyd_iterations(
    aggregator: TreeAggregator, initial_centres: Mapping, tolerance: float
) -> dict:
    """Run Lloyd's algorithm on the full dataset, sharing one pass per iteration across all unconverged runs."""
    active_runs, results = dict(initial_centres), {}

    def summarize_batch(batch: pa.RecordBatch):
        batch = batch.sort_by("key")
        points = to_matrix(batch["point"])
        keys = batch["key"].to_numpy()
        for k in set(map(len, active_runs.values())):
            runs_for_k = {
                run_key: anchors
                for run_key, anchors in active_runs.items()
                if len(anchors) == k
            }
            yield from zip(
                runs_for_k,
                _compute_cluster_stats(
                    points, keys, np.array(list(runs_for_k.values()))
                ),
            )

    def merge_stats(left: tuple, right: tuple) -> tuple:
        return *add_fields(left[:-1], right[:-1]), np.minimum(left[-1], right[-1])

    for _ in range(MAX_STEPS):
        if not active_runs:
            return results
        for run_key, stats in aggregator.reduce(summarize_batch, merge_stats).items():
            results[run_key] = Clustering.of(active_runs.pop(run_key), *stats)
            if not results[run_key].has_settled(tolerance):
                active_runs[run_key] = results[run_key].centres
    raise ArithmeticError(f"k-means did not settle in {MAX_STEPS} steps")


def _init_kmeans_plus_plus(
    aggregator: TreeAggregator, ks: Sequence[int], n_starts: int, seed: int
) -> dict[tuple[int, int], np.ndarray]:
    """Choose initial centroids with k-means++ (Arthur and Vassilvitskii, 2007) on the full dataset.

    Each pass adds one centroid per run by weighted sampling. Every row draws a hash-based exponential variate whose
    rate is its squared distance to the nearest chosen centroid, and the minimum is selected, so the probabilities do
    not depend on partitioning or row order. Fewer than k distinct points yield fewer than k centroids.
    """
    centres_by_run = {run_no: [] for run_no in range(n_starts)}

    def sample_candidates(batch: pa.RecordBatch):
        points = to_matrix(batch["point"])
        keys = batch["key"].to_numpy()
        for run_no, centres in centres_by_run.items():
            weights = np.min(
                [np.square(points - point).sum(axis=1) for point in centres]
                or [np.ones(len(keys))],
                axis=0,
            )
            if len(eligible := np.flatnonzero(weights)):
                (hashes,) = random_hashes(
                    seed, np.array([len(centres) * n_starts + run_no]), keys[eligible]
                )
                variates = (
                    -np.log1p((hashes >> np.uint64(11)) / -(2**53)) / weights[eligible]
                )
                yield run_no, (
                    variates.min(),
                    points[eligible[variates.argmin()]].copy(),
                )

    for _ in range(max(ks)):
        for run_no, (_, point) in aggregator.reduce(
            sample_candidates, partial(min, key=itemgetter(0))
        ).items():
            centres_by_run[run_no].append(point)
    return {
        (k, run_no): np.array(centres[:k])
        for k in ks
        for run_no, centres in centres_by_run.items()
        if centres
    }
