"""A cover tree for exact maximum inner product search within score windows, over the vectors of a single task.

Vectors are augmented with one extra component so that they all have the same norm (Bachrach et al., 2014). A query
has 0 in that component, so its inner products are unchanged but now depend only on angles. The vectors under a node
lie within its covering radius, which gives lower and upper bounds on their inner products. The radius shrinks by a
factor of ``LEVEL_BASE`` per level, and a node's children are at least the new radius apart (Beygelzimer et al., 2006).

Vector components are integers stored as doubles.
"""

import heapq
import math
from collections.abc import Iterator
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np

from fairfold.llm.arrays import lengths_to_offsets, batch_slices

# Distances concentrate in high dimensions, so a larger base would make every vector a child of the root.
LEVEL_BASE = 2 ** (1 / 8)
LEAF_ROWS = 128
# Tolerance for floating-point error, applied to both angles (in radians) and cosines.
BOUND_TOLERANCE = 1e-6
# Sentinels for inner products that overflow int64. Valid scores lie strictly between them.
NO_SCORE, OVERFLOW = -(2**63) + 1, 2**63 - 1


class Queries(NamedTuple):
    """Query vectors, each with a row of score windows ``[low, high]`` and a same-label or different-label filter."""

    ids: np.ndarray
    labels: np.ndarray
    points: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    same_label: bool

    def take(self, positions: np.ndarray | slice) -> "Queries":
        return Queries(*(field[positions] for field in self[:-1]), self.same_label)


class BallNodes(NamedTuple):
    """Bounding balls of tree nodes: centres, the tree's augmented norm, radii on the unit sphere, and label ranges."""

    centres: np.ndarray
    norms: np.ndarray
    radii: np.ndarray
    min_labels: np.ndarray
    max_labels: np.ndarray

    def misses(self, queries: Queries) -> np.ndarray:
        """Return the gap between each centre's score and each query's best usable score, relative to the maximum.

        The gap is infinite if the node can be pruned because none of its vectors can fall in the query's windows.
        """
        max_scores = np.linalg.norm(queries.points, axis=1)[:, None] * self.norms
        cosines = np.clip(
            queries.points @ self.centres.T / np.maximum(max_scores, 1), -1, 1
        )
        angles = np.arccos(cosines)
        angular_radii = 2 * np.arcsin(np.minimum(self.radii / 2, 1)) + BOUND_TOLERANCE
        lower = max_scores * (
            np.cos(np.minimum(angles + angular_radii, np.pi)) - BOUND_TOLERANCE
        )
        upper = max_scores * (
            np.cos(np.maximum(angles - angular_radii, 0)) + BOUND_TOLERANCE
        )
        may_match = np.zeros(max_scores.shape, bool)
        for lows, highs in zip(queries.lows.T[:, :, None], queries.highs.T[:, :, None]):
            may_match |= (lows <= highs) & (upper >= lows) & (lower <= highs)
        labels = queries.labels[:, None]
        if queries.same_label:
            may_match &= (self.min_labels <= labels) & (labels <= self.max_labels)
        else:
            may_match &= (self.min_labels != labels) | (self.max_labels != labels)
        target_cosines = np.minimum(
            queries.highs.max(axis=1, keepdims=True) / np.maximum(max_scores, 1), 1
        )
        return np.where(may_match, np.abs(cosines - target_cosines), np.inf)


class TopKCandidates:
    """Running top ``k`` candidates per query and window. A full window's lower bound is raised to its k-th score."""

    def __init__(self, queries: Queries, k: int):
        self.queries = queries._replace(lows=queries.lows.copy())
        self.scores = np.full((queries.lows.size, k), NO_SCORE)
        self.ids = np.zeros_like(self.scores)
        self.n_verified = 0

    def verify(
        self,
        active: np.ndarray,
        ids: np.ndarray,
        labels: np.ndarray,
        points: np.ndarray,
    ) -> None:
        """Compute exact scores for a batch of candidates and update the top ``k`` of the ``active`` queries."""
        queries = self.queries.take(active)
        k = self.scores.shape[1]
        scores = exact_inner_products(queries.points, points)
        self.n_verified += scores.size
        min_lows = np.where(queries.lows <= queries.highs, queries.lows, OVERFLOW).min(
            axis=1, keepdims=True
        )
        in_range = (scores >= min_lows) & (
            scores <= queries.highs.max(axis=1, keepdims=True)
        )
        query, row = np.nonzero(
            in_range & ((queries.labels[:, None] == labels) == queries.same_label)
        )
        scores = scores[query, row, None]
        is_not_self = (queries.ids[query] != ids[row])[:, None]
        hit, window = np.nonzero(
            (scores >= queries.lows[query])
            & (scores <= queries.highs[query])
            & is_not_self
        )

        slots = active[query[hit]] * queries.lows.shape[1] + window
        updated_slots = np.unique(slots)
        slots = np.append(np.repeat(updated_slots, k), slots)
        scores = np.append(self.scores[updated_slots], scores[hit])
        ids = np.append(self.ids[updated_slots], ids[row[hit]])
        order = np.lexsort((ids, -scores, slots))
        top_k = order[
            np.searchsorted(slots[order], updated_slots)[:, None] + np.arange(k)
        ]
        self.scores[updated_slots], self.ids[updated_slots] = scores[top_k], ids[top_k]
        np.maximum.at(
            self.queries.lows.reshape(-1), updated_slots, self.scores[updated_slots, -1]
        )

    def entries(self) -> tuple[np.ndarray, ...]:
        """Return the query id, window index, candidate id and score of every result."""
        slots, ranks = np.nonzero(self.scores != NO_SCORE)
        query, window = np.divmod(slots, self.queries.lows.shape[1])
        return (
            self.queries.ids[query],
            window,
            self.ids[slots, ranks],
            self.scores[slots, ranks],
        )


class CoverTree(NamedTuple):
    """Array-backed cover tree with nodes in breadth-first order, each covering the vectors in ``[start, end)``.

    The children of node i are ``first_children[i]`` up to ``first_children[i + 1]``. Its centre is one of the vectors.
    """

    ids: np.ndarray
    labels: np.ndarray
    points: np.ndarray
    centre_rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first_children: np.ndarray
    norms: np.ndarray
    radii: np.ndarray
    min_labels: np.ndarray
    max_labels: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, labels: np.ndarray, points: np.ndarray
    ) -> "CoverTree":
        sq_norms = np.einsum("ij,ij->i", points, points)
        max_sq_norm = max(sq_norms.max(), 1)
        unit_vectors = np.column_stack(
            [points, np.sqrt(max_sq_norm - sq_norms)]
        ) / math.sqrt(max_sq_norm)
        order = np.arange(len(ids))
        nodes = [((unit_vectors @ unit_vectors.mean(axis=0)).argmax(), 0, len(ids))]
        node_stats = []
        for centre, start, end in nodes:
            members = order[start:end].copy()
            distances = _distances_to_centre(
                unit_vectors[members], unit_vectors[centre]
            )
            node_stats.append(
                (
                    len(nodes),
                    math.sqrt(max_sq_norm),
                    distances.max(),
                    labels[members].min(),
                    labels[members].max(),
                )
            )
            if len(members) > LEAF_ROWS and distances.max() > BOUND_TOLERANCE:
                new_centres, assignments = _build_next_level(
                    unit_vectors[members], distances
                )
                order[start:end] = members[np.argsort(assignments, kind="stable")]
                spans = pairwise(start + lengths_to_offsets(np.bincount(assignments)))
                nodes += [
                    (child_centre, *span)
                    for child_centre, span in zip(
                        [centre, *members[new_centres]], spans
                    )
                ]
        centres, starts, ends = map(np.array, zip(*nodes))
        first_children, *ball_fields = map(np.array, zip(*node_stats))
        layout = (
            np.argsort(order)[centres],
            starts,
            ends,
            np.append(first_children, len(nodes)),
        )
        return cls(ids[order], labels[order], points[order], *layout, *ball_fields)

    def balls(self, nodes: slice) -> BallNodes:
        return BallNodes(
            self.points[self.centre_rows[nodes]], *(field[nodes] for field in self[-4:])
        )

    def search(self, queries: Queries, k: int) -> TopKCandidates:
        """Return the top ``k`` scores in each window of each query. Ties go to the smaller id.

        Runs a batched best-first search. Each query follows its most promising path before backtracking, so that
        the scores found there narrow its windows and later nodes outside those windows can be pruned.
        """
        top_k = TopKCandidates(queries, k)
        tiebreaker = count()
        heap = [
            (False, 0.0, next(tiebreaker), slice(0, 1), np.arange(len(queries.ids)))
        ]
        while heap:
            is_backtrack, _, _, nodes, active = heapq.heappop(heap)
            active = active[
                self.balls(nodes).misses(top_k.queries.take(active)).min(axis=1)
                < np.inf
            ]
            children = slice(
                self.first_children[nodes.start], self.first_children[nodes.stop]
            )
            if children.start < children.stop:
                for child_is_backtrack, gap, child_nodes, query_indices in self._steps(
                    children, top_k.queries.take(active)
                ):
                    heapq.heappush(
                        heap,
                        (
                            is_backtrack or child_is_backtrack,
                            gap,
                            next(tiebreaker),
                            child_nodes,
                            active[query_indices],
                        ),
                    )
            elif len(active):
                rows = slice(self.starts[nodes.start], self.ends[nodes.stop - 1])
                top_k.verify(
                    active, self.ids[rows], self.labels[rows], self.points[rows]
                )
        return top_k

    def _steps(
        self, children: slice, queries: Queries
    ) -> Iterator[tuple[bool, float, slice, np.ndarray]]:
        """Yield ``(is_backtrack, gap, nodes, query_indices)`` for the children to visit. Small leaves are batched."""
        batches = list(
            batch_slices(self.ends[children] - self.starts[children], LEAF_ROWS)
        )
        gaps = np.minimum.reduceat(
            self.balls(children).misses(queries),
            [batch.start for batch in batches],
            axis=1,
        )
        best_batches = gaps.argmin(axis=1)
        for batch_index, (batch, batch_gaps) in enumerate(zip(batches, gaps.T)):
            nodes = slice(children.start + batch.start, children.start + batch.stop)
            for is_backtrack in (False, True):
                query_indices = np.flatnonzero(
                    (batch_gaps < np.inf)
                    & ((best_batches != batch_index) == is_backtrack)
                )
                if len(query_indices):
                    yield is_backtrack, batch_gaps[
                        query_indices
                    ].min(), nodes, query_indices


def exact_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return all pairwise inner products as int64. Doubles are exact unless a sum could exceed ``2 ** 53``."""
    if (
        np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * left.shape[1]
        < 2**53
    ):
        return (left @ right.T).astype(np.int64)
    left, right = (matrix.astype(np.int64).astype(object) for matrix in (left, right))
    return np.clip(left @ right.T, NO_SCORE, OVERFLOW).astype(np.int64)


def _distances_to_centre(unit_vectors: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (unit_vectors @ centre), 0))


def _build_next_level(
    unit_vectors: np.ndarray, distances: np.ndarray
) -> tuple[list[int], np.ndarray]:
    """Add centres farthest-first until the next level covers all vectors. Return the new centres and assignments."""
    radius = min(
        LEVEL_BASE ** (math.ceil(math.log(distances.max(), LEVEL_BASE)) - 1),
        distances.max(),
    )
    centres = []
    assignments = np.zeros(len(unit_vectors), np.int64)
    while distances.max() >= radius:
        centres.append(distances.argmax())
        new_distances = _distances_to_centre(unit_vectors, unit_vectors[centres[-1]])
        assignments[new_distances < distances] = len(centres)
        distances = np.minimum(distances, new_distances)
    return centres, assignments
