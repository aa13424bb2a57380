"""Exact best-split search for nodes too large for a single task, using branch and bound over value ranges.

Each pass over the data counts the classes in the histogram bins of a range. This scores every split between two bins
and gives an upper bound for any split inside a bin. Bins whose bound reaches the best score so far become the ranges of
the next pass, and the node is resolved when none remain. The result matches an exhaustive search, including ties.

Bins are intervals of the values' bit patterns, so they need no sampling, can be merged in any order, and are robust to
scale and outliers. A refined range spans at most a sixteenth of its parent range, and usually a thousandth.
"""

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from fairfold.models.tree_nodes import (
    HistogramBins,
    TreeParams,
    compute_split_threshold,
    split_purity,
    side_purity,
)

# The initial bins are keyed by a value's sign, exponent and this many mantissa bits.
INITIAL_BIN_BITS = 5
# A range is divided into at most this many bins, and unpruned bins are merged into at most ``MAX_RANGES`` new ranges.
CELLS = 2**10
MAX_RANGES = 16
# Relative pruning tolerance: a bound this close may be below the best score only because of rounding error.
ROUNDING_TOLERANCE = 1e-12


class ValueRange(NamedTuple):
    """A column's values from ``low`` to ``high``. ``before`` has the counts below it; bin IDs are ``bits >> shift``."""

    column: int
    low: float
    high: float
    shift: int
    before: np.ndarray
    bound: float


class SplitCandidate(NamedTuple):
    """A candidate split with its ``left`` child's counts. ``standing`` is the sort key; smaller is better."""

    tier: int
    score: float
    turn: int
    threshold: float
    feature: int
    left: np.ndarray

    @property
    def standing(self) -> tuple:
        return self.tier, -self.score, self.turn, self.threshold


class Search(NamedTuple):
    """A node's search state: its total counts, the best split so far, and the ranges that may contain a better one."""

    whole: np.ndarray | None
    best: SplitCandidate | None
    ranges: list[ValueRange]

    @classmethod
    def begin(cls, params: TreeParams, whole: np.ndarray | None = None) -> "Search":
        """Start a search with one unbounded range per usable column. Each categorical level gets its own bin."""
        zero_counts = np.zeros(len(params.class_weights) + 1, np.int64)
        columns = np.unique(params.inputs.column[params.usable]).tolist()
        shifts = (
            (52 - INITIAL_BIN_BITS) * (column < params.inputs.n_numeric)
            for column in columns
        )
        return cls(
            whole,
            None,
            [
                ValueRange(column, -np.inf, np.inf, shift, zero_counts, np.inf)
                for column, shift in zip(columns, shifts)
            ],
        )

    def to_bytes(self) -> bytes:
        return pickle.dumps(
            (self.whole, self.best and tuple(self.best), list(map(tuple, self.ranges)))
        )

    @classmethod
    def from_bytes(cls, packed: bytes) -> "Search":
        total_counts, best, ranges = pickle.loads(packed)
        return cls(
            total_counts,
            best and SplitCandidate(*best),
            list(map(ValueRange._make, ranges)),
        )


def to_sortable_bits(values: np.ndarray) -> np.ndarray:
    """Map doubles to integers with the same sort order. Both 0.0 and -0.0 map to 0."""
    bits = (values + 0.0).view(np.int64)
    return bits ^ (bits >> 63 & (2**63 - 1))


class SplitEvaluator:
    """Ranks a node's candidate splits in the same way as :func:`fairfold.models.tree_nodes.split`.

    Features are considered in random order. The first ``n_tried`` form the top priority tier. Each later feature is
    its own tier, used only if no earlier feature has a valid split.
    """

    def __init__(self, params: TreeParams, key: int):
        self.rules = params
        self.turns = np.full(len(params.inputs.column), -1)
        self.turns[params.input_order(np.array([key]))[0]] = np.arange(
            len(params.usable)
        )
        self.tiers = np.where(self.turns < params.n_tried, 0, self.turns)

    def examine(
        self, value_range: ValueRange, cells: HistogramBins, whole: np.ndarray | None
    ) -> Search:
        """Evaluate one range's histogram, returning its best split and the subranges left to search.

        If ``whole`` is ``None``, the node's total counts are taken from the histogram, which is valid for initial ranges.
        """
        whole = cells.counts.sum(axis=1) if whole is None else whole
        if value_range.column >= self.rules.inputs.n_numeric:
            return self.combine(
                [
                    Search(whole, split, [])
                    for split in (None, *self._level_cuts(cells, whole))
                ]
            )

        cumulative_counts = value_range.before[:, None] + np.cumsum(
            cells.counts, axis=1
        )
        scores = split_purity(self.rules, cumulative_counts[:, :-1], whole[:, None])
        best = None
        if scores.any():
            best_idx = scores.argmax()
            threshold = compute_split_threshold(
                cells.high[best_idx], cells.low[best_idx + 1]
            )
            best = self._cut(
                value_range.column,
                scores[best_idx],
                threshold,
                cumulative_counts[:, best_idx].copy(),
            )

        before = cumulative_counts - cells.counts
        bounds = compute_score_upper_bounds(
            self.rules, before, cells.counts, whole[:, None]
        )
        is_candidate = (cells.low < cells.high) & self._may_beat(
            value_range.column, bounds, best
        )
        return Search(
            whole,
            best,
            list(
                _refine_ranges(
                    value_range.column,
                    cells,
                    np.flatnonzero(is_candidate),
                    before,
                    bounds,
                )
            ),
        )

    def combine(self, parts: list[Search]) -> Search:
        """Merge partial results, keeping the best split and pruning ranges that cannot improve on it."""
        best = min(
            (part.best for part in parts if part.best),
            key=lambda split: split.standing,
            default=None,
        )
        ranges = (r for part in parts for r in part.ranges)
        ranges = [
            r
            for r in ranges
            if r.bound == np.inf or self._may_beat(r.column, r.bound, best)
        ]
        return Search(parts[-1].whole, best, sorted(ranges, key=lambda r: r[:2]))

    def _may_beat(
        self, feature: int, bounds: np.ndarray | float, best: SplitCandidate | None
    ) -> np.ndarray | bool:
        if best is None or self.tiers[feature] < best.tier:
            return bounds > 0
        return (self.tiers[feature] == best.tier) & (
            bounds >= best.score * (1 - ROUNDING_TOLERANCE)
        )

    def _cut(
        self, feature: int, score: float, threshold: float, left_counts: np.ndarray
    ) -> SplitCandidate:
        return SplitCandidate(
            self.tiers[feature],
            score,
            self.turns[feature],
            float(threshold),
            feature,
            left_counts,
        )

    def _level_cuts(
        self, cells: HistogramBins, whole: np.ndarray
    ) -> Iterator[SplitCandidate]:
        features = self.rules.inputs.n_numeric + cells.low.astype(np.int64)
        scores = split_purity(self.rules, cells.counts, whole[:, None]) * (
            (cells.low >= 0) & (self.turns[features] >= 0)
        )
        ranked = np.lexsort((self.turns[features], -scores, self.tiers[features]))
        for best_idx in ranked[scores[ranked] > 0][:1]:
            yield self._cut(
                features[best_idx],
                scores[best_idx],
                cells.low[best_idx] - 0.5,
                whole - cells.counts[:, best_idx],
            )


def compute_score_upper_bounds(
    params: TreeParams, before: np.ndarray, bin_counts: np.ndarray, whole: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the score of any split inside each bin, or 0 if none can satisfy ``min_leaf``.

    Uses the smaller of two bounds. Adding rows to a child never lowers its total impurity, so the rows outside the bin
    give the first. The second is tighter away from the ends: a split's gain is ``n / (n_left * n_right)`` times the
    squared differences between the left child's actual and expected class counts, and the bin's rows limit how much
    each difference can change.
    """
    after = whole - before - bin_counts
    left, in_bin, right, total = (
        side[:-1] * params.class_weights[:, None]
        for side in (before, bin_counts, after, whole)
    )
    n_left, n_in_bin, n_right, n_total = (
        side.sum(axis=0) for side in (left, in_bin, right, total)
    )
    outside_bound = side_purity(params, before) + side_purity(params, after) + n_in_bin

    proportions = total / n_total
    deviation = left - proportions * n_left
    max_deviation = np.maximum(
        np.abs(deviation + (1 - proportions) * in_bin),
        np.abs(deviation - proportions * (n_in_bin - in_bin)),
    )
    denominator = np.minimum(
        n_left * (n_right + n_in_bin), (n_left + n_in_bin) * n_right
    )
    max_gain = np.divide(
        n_total * (max_deviation**2).sum(axis=0),
        denominator,
        np.full(len(denominator), np.inf),
        where=denominator > 0,
    )

    can_split = np.minimum(before[-1], after[-1]) + bin_counts[-1] > params.min_leaf
    return np.minimum(outside_bound, side_purity(params, whole) + max_gain) * can_split


def _refine_ranges(
    column: int,
    cells: HistogramBins,
    candidate_bins: np.ndarray,
    before: np.ndarray,
    bounds: np.ndarray,
) -> Iterator[ValueRange]:
    """Yield ranges covering the candidate bins. A range with few rows gets one bin per value, so one pass resolves it."""
    lows = to_sortable_bits(cells.low).astype(object)
    highs = to_sortable_bits(cells.high).astype(object)
    group_ids = (
        candidate_bins
        if len(candidate_bins) <= MAX_RANGES
        else (lows[candidate_bins] - lows[0]) * MAX_RANGES // (highs[-1] - lows[0] + 1)
    )
    for group_id in np.unique(group_ids):
        first, last = candidate_bins[group_ids == group_id][[0, -1]]
        is_small = cells.counts[-1, first : last + 1].sum() <= CELLS
        shift = 0 if is_small else ((highs[last] - lows[first]) // CELLS).bit_length()
        bound = bounds[first : last + 1].max()
        yield ValueRange(
            column,
            cells.low[first],
            cells.high[last],
            shift,
            before[:, first].copy(),
            bound,
        )
