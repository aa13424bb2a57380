"""Near-duplicate detection for embeddings, using a forest of random-projection spill trees.

Identical vectors are deduplicated first. Each tree recursively splits the distinct vectors by random hyperplanes
through their centroid, and a vector close to a hyperplane spills to both sides. Pairs near the centroid are separated
more often, so their vectors are inserted into more trees. All vectors in a leaf, however large, are then compared
exactly, in tiles of bounded size. A pair is counted only in the first leaf it shares, so edge counts and connected
components are computed without materializing the pairs.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairfold.functions.columns import named_exprs
from fairfold.llm.arrays import lengths_to_offsets, mix64, lengths_to_row_indices, runs
from fairfold.llm.components import connected_components, local_components
from fairfold.llm.corpus import group_without_coalescing, materialize_stage
from fairfold.llm.vectors import validate_vectors, rescale_rows, normalize_rows
from fairfold.operators.batches import list_array, to_matrix, split_by_column, spread
from fairfold.operators.lookup import LookupTable
from fairfold.operators.ordering import DEFAULT_SEED
from fairfold.session import get_shuffle_partitions
from fairfold.sources.scratch import scratch_scope

# Spill margin, in standard deviations of a matching pair's difference projected onto a hyperplane's normal.
SPILL_MARGIN = 0.25
# With that margin, a hyperplane separates a matching pair with this probability * pair distance / centroid distance.
SEPARATION_PROBABILITY = 0.158
N_DIRECTIONS = 1024
# Larger leaves are split into slices of this size, which are compared pairwise.
SLICE_VECTORS = 1024
ROUTING_BATCH_VALUES = 2**20
BIN_ROWS = 8192
EDGE_SUMMARY_SCHEMA = "vec_id bigint, n_links bigint, root bigint"


def group_near_duplicate_vectors(
    rows: DataFrame,
    threshold: float = 0.95,
    miss_rate: float = 1e-4,
    leaf_size: int = 128,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Match vectors whose double-precision cosine similarity is at least ``threshold``, and group them into components.

    Returns one row per ``vec_id``, with ``n_links`` (the number of matching vectors), ``component_id`` (the smallest id
    in its connected component) and ``kept`` (whether that id is its own). Pairs below the threshold never match. The
    number of trees is chosen to miss about ``miss_rate`` of the pairs exactly at the threshold, and fewer closer ones.

    Null, empty, zero and non-finite vectors never match, nor do vectors of different dimensions. Duplicate ids are
    counted once, rows with a null id are dropped, and an empty input returns no rows. Other columns are ignored,
    regardless of their names.
    """
    if not 0 < threshold < 1 or not 0 < miss_rate < 1 or leaf_size < 1:
        raise ValueError(
            "threshold and miss_rate must be between 0 and 1, and leaf_size positive"
        )
    vectors = validate_vectors(rows)
    valid_vectors = vectors.filter("embedding IS NOT NULL")
    with scratch_scope(rows.sparkSession) as keep:
        points = materialize_stage(
            valid_vectors.groupBy("embedding").agg(
                *named_exprs(vec_id="min(vec_id)", n_copies="count(*)")
            )
        )
        leaf_assignments = _build_forest(
            points, math.sqrt(2 - 2 * threshold), miss_rate, leaf_size, seed
        )
        edge_summaries = materialize_stage(
            _compare_leaves(points, leaf_assignments, threshold), like=points
        )
        components = connected_components(
            edge_summaries.selectExpr("vec_id AS a", "root AS b")
        )
        edge_counts = edge_summaries.groupBy("vec_id").agg(
            F.sum("n_links").alias("n_links")
        )
        labelled = points.join(edge_counts, "vec_id", "left").join(
            components, F.expr("vec_id = node"), "left"
        )
        result_cols = named_exprs(
            n_links="nvl(n_links, 0) + n_copies - 1", root="nvl(component, vec_id)"
        )
        results = keep(
            materialize_stage(labelled.select("embedding", *result_cols), like=points)
        )
    invalid_vectors = vectors.filter("embedding IS NULL")
    joined = valid_vectors.join(results, "embedding").unionByName(
        invalid_vectors, allowMissingColumns=True
    )
    return joined.selectExpr(
        "vec_id",
        "nvl(n_links, 0) AS n_links",
        "nvl(root, vec_id) AS component_id",
        "vec_id = component_id AS kept",
    )


def _build_forest(
    points: DataFrame, radius: float, miss_rate: float, leaf_size: int, seed: int
) -> DataFrame:
    """Return one row per ``vec_id`` and leaf ``node`` containing it. Vectors of the same dimension share a root."""
    members = points.selectExpr(
        "vec_id", "embedding", "bigint(size(embedding)) AS node"
    )
    root_assignments = members.drop("embedding")
    # A node whose spread is within the match radius holds near-duplicates, so splitting would only separate matches.
    splittable_nodes = LookupTable(
        _compute_centroids(members).filter(
            f"n_points > {leaf_size} AND spread > {radius}"
        ),
        ["node"],
    )
    if splittable_nodes.table.isEmpty():
        return root_assignments
    levels_expr = f"ceil(log2(n_points / {leaf_size})) AS levels"
    leaves = _descend(
        splittable_nodes.attach(spread(members)).selectExpr("*", levels_expr),
        radius,
        miss_rate,
        seed,
    )
    unsplit = (
        splittable_nodes.attach(root_assignments, "left")
        .filter("centre IS NULL")
        .select("vec_id", "node")
    )
    return materialize_stage(unsplit.unionByName(leaves))


def _compute_centroids(members: DataFrame) -> DataFrame:
    """Return each node's ``n_points``, the ``centre`` of its unit vectors, and their RMS distance from that centroid."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for node, rows in (
            item for batch in batches for item in split_by_column(batch, "node")
        ):
            sums = normalize_rows(to_matrix(rows["embedding"])).sum(
                axis=0, keepdims=True
            )
            yield pa.record_batch(
                {"node": [node], "n_points": [len(rows)], "sums": list_array(sums)}
            )

    return (
        members.mapInArrow(
            compute_partial_sums, "node bigint, n_points bigint, sums array<double>"
        )
        .selectExpr("node", "n_points", "posexplode(sums) AS (axis, total)")
        .groupBy("node", "axis")
        .agg(
            F.sum("n_points").alias("n_points"),
            F.expr("sum(total) / sum(n_points) AS mean"),
        )
        .groupBy("node")
        .agg(
            F.max("n_points").alias("n_points"),
            F.expr("sort_array(collect_list(struct(axis, mean))).mean AS centre"),
            F.expr("sqrt(greatest(1 - sum(mean * mean), 0)) AS spread"),
        )
    )


def _count_required_trees(
    distances: np.ndarray, levels: int, radius: float, miss_rate: float
) -> np.ndarray:
    """Return how many trees a vector at each centroid distance needs to find its matches that are no farther out."""
    # The neighbour most likely to be separated from a vector lies slightly closer to the centroid.
    separation_prob = (
        SEPARATION_PROBABILITY
        * radius
        / np.sqrt(np.maximum(distances, radius) ** 2 - radius**2 / 3)
    )
    return np.ceil(
        math.log(miss_rate) / np.log1p(-((1 - separation_prob) ** levels))
    ).astype(np.int64)


def _descend(
    members: DataFrame, radius: float, miss_rate: float, seed: int
) -> DataFrame:
    """Route each node's vectors down the required number of trees of depth ``levels``. Node ids select the hyperplanes.

    Vectors within ``radius`` of the centroid can match vectors on its opposite side, and most hyperplanes separate
    such pairs, so these vectors are also assigned to the node itself as an extra leaf.
    """
    margin = SPILL_MARGIN * radius

    def route_to_leaves(
        node: int,
        rows: pa.RecordBatch,
        centred: np.ndarray,
        n_trees: np.ndarray,
        directions: np.ndarray,
    ) -> pa.RecordBatch:
        row_indices = lengths_to_row_indices(n_trees)
        tree_indices = (
            np.arange(len(row_indices)) - lengths_to_offsets(n_trees)[row_indices]
        )
        nodes = mix64(mix64(np.array([node])) + tree_indices.astype(np.uint64))
        for _ in range(rows["levels"][0].as_py()):
            projections = np.einsum(
                "ij,ij->i", centred[row_indices], directions[nodes % N_DIRECTIONS]
            )
            below = projections < margin
            above = projections >= -margin
            row_indices = np.concatenate([row_indices[below], row_indices[above]])
            nodes = mix64(np.concatenate([nodes[below], ~nodes[above]]))
        return pa.record_batch(
            {"vec_id": rows["vec_id"].take(row_indices), "node": nodes.view(np.int64)}
        )

    def route_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directions = np.empty((0, 0))
        for node, rows in (
            item for batch in batches for item in split_by_column(batch, "node")
        ):
            dim = len(rows["centre"][0])
            if directions.shape[1] != dim:
                directions = np.random.default_rng(seed).standard_normal(
                    (N_DIRECTIONS, dim), np.float32
                )
            centred = (
                normalize_rows(to_matrix(rows["embedding"]))
                - to_matrix(rows["centre"][:1])
            ).astype(np.float32)
            distances = np.linalg.norm(centred, axis=1).astype(np.float64)
            n_trees = _count_required_trees(
                distances, rows["levels"][0].as_py(), radius, miss_rate
            )
            central_ids = rows["vec_id"].filter(distances < radius)
            yield pa.record_batch(
                {
                    "vec_id": central_ids,
                    "node": np.full(len(central_ids), node, np.int64),
                }
            )
            chunk_size = max(ROUTING_BATCH_VALUES // (dim * int(n_trees.max())), 1)
            for chunk in (
                slice(start, start + chunk_size)
                for start in range(0, len(rows), chunk_size)
            ):
                yield route_to_leaves(
                    node, rows[chunk], centred[chunk], n_trees[chunk], directions
                )

    return members.mapInArrow(route_partition, "vec_id bigint, node bigint")


def _compare_leaves(
    points: DataFrame, leaf_assignments: DataFrame, threshold: float
) -> DataFrame:
    """Return ``EDGE_SUMMARY_SCHEMA`` rows: per vector and tile, the new edge count and the smallest connected id."""
    large_leaf_sizes = (
        leaf_assignments.groupBy("node").count().filter(f"count > {SLICE_VECTORS}")
    )
    large_leaves = LookupTable(
        large_leaf_sizes.selectExpr("*", f"ceil(count / {SLICE_VECTORS}) AS n_slices"),
        ["node"],
    )
    n_rows = leaf_assignments.count() + (
        large_leaves.table.selectExpr("sum(count * (n_slices - 1))").first()[0] or 0
    )
    n_bins = max(
        math.ceil(n_rows / BIN_ROWS), 4 * get_shuffle_partitions(points.sparkSession)
    )

    leaves_by_vector = leaf_assignments.groupBy("vec_id").agg(
        F.collect_list("node").alias("leaves")
    )
    tile_assignments = (
        large_leaves.attach(
            points.join(leaves_by_vector, "vec_id").selectExpr(
                "*", "explode(leaves) AS node"
            ),
            "left",
        )
        .selectExpr("*", "pmod(xxhash64(vec_id), nvl(n_slices, 1)) AS slice")
        .selectExpr("*", "explode(sequence(0, nvl(n_slices, 1) - 1)) AS other")
        .selectExpr(
            *("vec_id", "embedding", "n_copies", "leaves", "node"),
            "xxhash64(node, least(slice, other), greatest(slice, other)) AS tile",
            "tinyint(sign(slice - other)) AS side",
            f"pmod(tile, {n_bins}) AS bin",
        )
    )

    def compare_bin(rows: pa.Table) -> pa.Table:
        (rows,) = (
            rows.sort_by([("tile", "ascending"), ("vec_id", "ascending")])
            .combine_chunks()
            .to_batches()
        )
        tiles = (rows.slice(*run) for run in zip(*runs(rows["tile"].to_numpy())))
        edge_summaries = np.hstack([_compare_tile(tile, threshold) for tile in tiles])
        return pa.table(list(edge_summaries), ["vec_id", "n_links", "root"])

    return group_without_coalescing(tile_assignments, "bin").applyInArrow(
        compare_bin, EDGE_SUMMARY_SCHEMA
    )


def _compare_tile(tile: pa.RecordBatch, threshold: float) -> np.ndarray:
    """Compare one slice of a leaf with another, or with itself if every ``side`` is 0."""
    vectors, norms = rescale_rows(to_matrix(tile["embedding"]))
    sides = tile["side"].to_numpy()
    left_rows = np.flatnonzero(sides <= 0)
    right_rows = np.flatnonzero(sides >= 0)
    is_match = (
        vectors[left_rows]
        @ vectors[right_rows].T
        / np.outer(norms[left_rows], norms[right_rows])
        >= threshold
    )
    if not sides.any():
        is_match &= left_rows[:, None] < right_rows
    if not is_match.any():
        return np.empty((3, 0), np.int64)

    left_has_match = is_match.any(axis=1)
    right_has_match = is_match.any(axis=0)
    left_rows = left_rows[left_has_match]
    right_rows = right_rows[right_has_match]
    is_match = is_match[np.ix_(left_has_match, right_has_match)]
    earlier_leaves = _earlier_leaf_membership(
        tile["leaves"].take(np.append(left_rows, right_rows)), tile["node"][0].as_py()
    )
    left, right = np.nonzero(
        is_match
        & (earlier_leaves[: len(left_rows)] @ earlier_leaves[len(left_rows) :].T == 0)
    )
    left, right = left_rows[left], right_rows[right]

    ids = tile["vec_id"].to_numpy()
    n_copies = tile["n_copies"].to_numpy()
    n_links = np.bincount(left, n_copies[right], len(ids)) + np.bincount(
        right, n_copies[left], len(ids)
    )
    return np.stack(
        [ids, n_links.astype(np.int64), ids[local_components(len(ids), left, right)]]
    )[:, n_links > 0]


def _earlier_leaf_membership(leaves: pa.ListArray, current_leaf: int) -> np.ndarray:
    """Return a vector-by-leaf incidence matrix for the leaves before ``current_leaf`` that at least two vectors share."""
    row_indices = lengths_to_row_indices(leaves.value_lengths().to_numpy())
    leaf_ids = leaves.flatten().to_numpy()
    distinct_ids, codes, counts = np.unique(
        leaf_ids, return_inverse=True, return_counts=True
    )
    is_earlier_shared = (distinct_ids < current_leaf) & (counts > 1)
    incidence = np.zeros((len(leaves), is_earlier_shared.sum()), np.float32)
    incidence[
        row_indices[is_earlier_shared[codes]],
        (np.cumsum(is_earlier_shared) - 1)[codes[is_earlier_shared[codes]]],
    ] = 1
    return incidence
