"""Decision tree routines shared by tasks: Gini split search, subtree growth, and traversal to a leaf.

A node's key is ``tree_no << 32 | node_no``; the root has ``node_no`` 1, and node i has the children 2i and
2i + 1. All randomness comes from hashing the seed with a row id or a node key, so every task grows the same tree.
"""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from fairfold.operators.batches import Batch, to_matrix, random_hashes
from fairfold.operators.encoding import ENCODED_COLUMNS

NODE_BITS = 32
NODE_MASK = (1 << NODE_BITS) - 1
# Sentinel values of ``feature`` for nodes without a split: a leaf, and a node that may still be split.
LEAF, OPEN = -1, -2
# Thresholds sit just below the midpoint of two values, so rounding does not decide the side of a value at the midpoint.
THRESHOLD_FRACTION = 0.499_999
DRAW_BITS = 4
# Added to each row's bootstrap draw count, so that a single sum packs both the draw count and the row count.
PACKED_ROW_UNIT = 2**26
# Columns with at most this many distinct values use precomputed histograms. This only affects performance.
NARROW_VALUES = 128

_POISSON_CDF = np.cumsum(
    [math.exp(-1) / math.factorial(k) for k in range(2**DRAW_BITS - 1)]
)


class InputMapping:
    """Maps model features to the columns of :func:`column_values`: numeric features, then one per category level.

    A split on feature i sends a row right if its value in ``column[i]`` is above the threshold and at most
    ``ceiling[i]``.
    """

    def __init__(self, n_numeric: int, level_counts: list[int]):
        self.n_numeric = n_numeric
        self.level_counts = level_counts
        self.n_columns = n_numeric + len(level_counts)
        self.column = np.repeat(
            np.arange(self.n_columns), [1] * n_numeric + level_counts
        )
        self.ceiling = np.append(
            np.full(n_numeric, np.inf), np.arange(sum(level_counts))
        )


class Nodes(NamedTuple):
    """Tree nodes with their split feature and threshold. ``counts`` holds draws per class, then the row count."""

    key: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    counts: np.ndarray

    def take(self, positions: np.ndarray) -> "Nodes":
        return Nodes(*(field[positions] for field in self))


class HistogramBins(NamedTuple):
    """One column's bins, grouped by node and sorted by value. ``counts`` has a row per class, then the row counts."""

    node: np.ndarray
    low: np.ndarray
    high: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class TreeParams:
    """Training parameters shared by all trees of a forest."""

    inputs: InputMapping
    usable: np.ndarray
    n_tried: int
    class_weights: np.ndarray
    min_leaf: int
    max_depth: int
    bootstrap: bool
    seed: int

    def draws(self, keys: np.ndarray, row_ids: np.ndarray) -> np.ndarray:
        """Return how often each key's tree samples each row, using a Poisson(1) bootstrap for distributed data."""
        if not self.bootstrap:
            return np.ones((len(keys), len(row_ids)), np.int64)
        hashes = random_hashes(~self.seed, keys >> NODE_BITS, row_ids)
        return np.searchsorted(_POISSON_CDF, (hashes >> np.uint64(11)) / 2**53)

    def input_order(self, keys: np.ndarray) -> np.ndarray:
        """Return the usable features in the random order in which each node evaluates them."""
        return self.usable[random_hashes(self.seed, keys, self.usable).argsort(axis=1)]

    def unsplit(self, keys: np.ndarray, counts: np.ndarray) -> Nodes:
        """Create unsplit nodes, marked ``LEAF`` if pure, too small or at maximum depth, and ``OPEN`` otherwise."""
        is_impure = np.count_nonzero(counts[:, :-1], axis=1) > 1
        is_open = (
            is_impure
            & (counts[:, -1] >= 2 * self.min_leaf)
            & (keys & NODE_MASK < 1 << self.max_depth)
        )
        return Nodes(keys, np.where(is_open, OPEN, LEAF), np.zeros(len(keys)), counts)


def column_values(rows: Batch) -> np.ndarray:
    """Convert encoded rows to a matrix: numeric values, then each categorical column's indicator index, or -1."""
    return np.hstack(
        [to_matrix(rows[name]) for name in ENCODED_COLUMNS], dtype=np.float64
    )


def child_keys(keys: np.ndarray) -> np.ndarray:
    """Return the keys of each node's left and right child, interleaved."""
    return ((keys + (keys & NODE_MASK))[:, None] + [0, 1]).ravel()


def split(
    params: TreeParams,
    nodes: Nodes,
    get_bins: Callable[[int, np.ndarray], HistogramBins],
) -> None:
    """Split each open node in place, or mark it as a leaf. ``get_bins`` returns a column's bins for a node mask.

    Each node evaluates a random feature subset. If none has a valid split, it falls back to the next feature that does.
    """
    order = params.input_order(nodes.key)
    scores, thresholds = np.zeros((2, len(order), len(params.inputs.column)))
    for is_first_pass, features in (
        (True, order[:, : params.n_tried]),
        (False, order[:, params.n_tried :]),
    ):
        open_idx = np.flatnonzero(nodes.feature == OPEN)
        features = features[open_idx]
        if not features.size:
            break
        is_selected = np.zeros((params.inputs.n_columns, len(order)), bool)
        is_selected[params.inputs.column[features], open_idx[:, None]] = True
        for column in np.flatnonzero(is_selected.any(axis=1)):
            node, feature, *splits = _find_best_splits(
                params, column, get_bins(column, is_selected[column]), nodes.counts.T
            )
            scores[node, feature], thresholds[node, feature] = splits
        candidate_scores = scores[open_idx[:, None], features]
        chosen = features[
            np.arange(len(open_idx)),
            (candidate_scores if is_first_pass else candidate_scores > 0).argmax(
                axis=1
            ),
        ]
        has_split = candidate_scores.any(axis=1)
        nodes.feature[open_idx[has_split]] = chosen[has_split]
        nodes.threshold[open_idx[has_split]] = thresholds[
            open_idx[has_split], chosen[has_split]
        ]
    nodes.feature[nodes.feature == OPEN] = LEAF


class TrainingSample:
    """The rows from which one task grows subtrees. Every distinct value of a column is a split candidate."""

    def __init__(self, values: np.ndarray, labels: np.ndarray, row_ids: np.ndarray):
        self.values = values
        self.labels = labels.astype(np.int64)
        self.row_ids = row_ids
        self.distinct, ranks = zip(
            *(np.unique(column, return_inverse=True) for column in values.T)
        )
        self.ranks = [
            column_ranks.astype(np.min_scalar_type(column_ranks.max()))
            for column_ranks in ranks
        ]
        # Number the values of all low-cardinality columns consecutively, as the bins of a single histogram.
        binned_columns = [
            column
            for column, uniques in enumerate(self.distinct)
            if len(uniques) <= NARROW_VALUES
        ]
        offsets = np.cumsum(
            [0, *(len(self.distinct[column]) for column in binned_columns)]
        ).tolist()
        self.first_bins = dict(zip(binned_columns, offsets))
        self.n_bins = offsets[-1]
        self.bins = np.empty(
            (len(values), len(binned_columns)), np.min_scalar_type(self.n_bins)
        )
        for column_bins, (column, first_bin) in zip(
            self.bins.T, self.first_bins.items()
        ):
            column_bins[:] = first_bin + ranks[column]

    def grow(self, params: TreeParams, keys: np.ndarray) -> Nodes:
        """Grow the subtrees rooted at ``keys`` level by level, each from its tree's bootstrap sample."""
        draws = params.draws(keys, self.row_ids)
        node, row = np.nonzero(draws)
        level = _Level(
            self, params, keys, _Entries(node, row, self.labels[row], draws[node, row])
        )
        levels = []
        while len(level.nodes.key):
            levels.append(level.nodes)
            split(params, level.nodes, level.cells)
            level = level.children()
        return merge(levels)


class _Entries(NamedTuple):
    """Row-to-node assignments, with one entry per node and sampled row."""

    node: np.ndarray
    row: np.ndarray
    label: np.ndarray
    draws: np.ndarray

    def of(self, is_selected: np.ndarray) -> "_Entries":
        """Filter to the entries of the selected nodes, and renumber those nodes from 0."""
        if is_selected.all():
            return self
        idx = np.flatnonzero(is_selected.take(self.node))
        return _Entries(
            (np.cumsum(is_selected) - 1).take(self.node.take(idx)),
            *(field.take(idx) for field in self[1:]),
        )


class _Level:
    """The nodes at one tree level, with their class counts.

    Large nodes store a histogram of all low-cardinality columns. Only the smaller sibling is counted; the other is
    derived by subtracting it from the parent. A node is large if its histogram has no more entries than its rows have
    values in those columns, which bounds memory use, and no more than twice the values a split would read. Small nodes
    and high-cardinality columns are counted on demand.
    """

    def __init__(
        self,
        sample: TrainingSample,
        params: TreeParams,
        keys: np.ndarray,
        entries: _Entries,
        parents: "_Level | None" = None,
    ):
        self.sample = sample
        self.rules = params
        self.entries = entries
        self.n_classes = len(params.class_weights)
        totals = class_counts(
            entries.node, len(keys), entries.label, self.n_classes, entries.draws
        )
        self.nodes = params.unsplit(keys, totals.T)
        max_histogram_size = totals[-1] * min(
            len(sample.first_bins), 2 * params.n_tried
        )
        self.is_large = (
            max_histogram_size >= max(self.n_classes * sample.n_bins, 1)
        ) & (self.nodes.feature == OPEN)
        self.histogram_nos = np.cumsum(self.is_large) - 1
        if self.is_large.any():
            self.histograms = (
                self._inherited(parents) if parents else self._counted(self.is_large)
            )

    def children(self) -> "_Level":
        """Build the next level. The nodes of this level must already be split."""
        is_internal = self.nodes.feature >= 0
        internal_nodes, (node, *fields) = self.nodes.take(is_internal), self.entries.of(
            is_internal
        )
        child = 2 * node + _goes_right(
            self.rules.inputs, internal_nodes, node, self.sample.values, fields[0]
        )
        return _Level(
            self.sample,
            self.rules,
            child_keys(internal_nodes.key),
            _Entries(child, *fields),
            self,
        )

    def cells(self, column: int, is_selected: np.ndarray) -> HistogramBins:
        """Return one column's non-empty bins for the selected nodes."""
        if (
            column not in self.sample.first_bins
            or not (is_selected & self.is_large).any()
        ):
            return self._cells_from_rows(column, is_selected)
        large_bins = self._cells_from_histograms(column, is_selected & self.is_large)
        if not (is_small := is_selected & ~self.is_large).any():
            return large_bins
        return HistogramBins(
            *(
                np.concatenate(parts, axis=-1)
                for parts in zip(large_bins, self._cells_from_rows(column, is_small))
            )
        )

    def _counted(self, is_selected: np.ndarray) -> np.ndarray:
        """Build packed histograms: draws plus ``PACKED_ROW_UNIT`` times rows, per selected node, class and bin."""
        node, row, label, draws = self.entries.of(is_selected)
        shape = np.count_nonzero(is_selected), self.n_classes, self.sample.n_bins
        flat_idx = (
            self.sample.bins.take(row, axis=0)
            + ((node * self.n_classes + label) * self.sample.n_bins)[:, None]
        )
        weights = (draws + float(PACKED_ROW_UNIT)).repeat(flat_idx.shape[1])
        return np.bincount(flat_idx.ravel(), weights, math.prod(shape)).reshape(shape)

    def _inherited(self, parents: "_Level") -> np.ndarray:
        n_rows = self.nodes.counts[:, -1]
        is_needed = self.is_large.reshape(-1, 2).any(axis=1)
        is_smaller = np.column_stack(
            [n_rows[::2] <= n_rows[1::2], n_rows[::2] > n_rows[1::2]]
        ).ravel()
        pair_idx = np.flatnonzero(self.is_large) // 2
        is_larger = ~is_smaller[self.is_large]
        histograms = self._counted(is_smaller & is_needed.repeat(2))[
            (np.cumsum(is_needed) - 1)[pair_idx]
        ]
        parent_histograms = parents.histograms[
            parents.histogram_nos[parents.nodes.feature >= 0][pair_idx[is_larger]]
        ]
        histograms[is_larger] = parent_histograms - histograms[is_larger]
        return histograms

    def _cells_from_histograms(
        self, column: int, is_selected: np.ndarray
    ) -> HistogramBins:
        values = self.sample.distinct[column]
        first_bin = self.sample.first_bins[column]
        sums = self.histograms[
            self.histogram_nos[is_selected], :, first_bin : first_bin + len(values)
        ]
        sums = sums.swapaxes(0, 1).reshape(self.n_classes, -1)
        nonempty_idx = np.flatnonzero(sums.any(axis=0))
        return _select_bins(
            nonempty_idx,
            is_selected,
            values,
            _unpack_counts(sums.take(nonempty_idx, axis=1)),
        )

    def _cells_from_rows(self, column: int, is_selected: np.ndarray) -> HistogramBins:
        """Compute bins from the rows, using a dense count table for few values and sorting for many."""
        (node, row, labels, draws), values = (
            self.entries.of(is_selected),
            self.sample.distinct[column],
        )
        bin_idx = node * len(values) + self.sample.ranks[column].take(row)
        n_bins = np.count_nonzero(is_selected) * len(values)
        if n_bins <= len(bin_idx):
            counts = class_counts(bin_idx, n_bins, labels, self.n_classes, draws)
            nonempty_idx = np.flatnonzero(counts[-1])
            return _select_bins(
                nonempty_idx, is_selected, values, counts.take(nonempty_idx, axis=1)
            )
        label_bits = self.n_classes.bit_length()
        packed = np.sort((bin_idx << label_bits | labels) << DRAW_BITS | draws)
        bin_idx = packed >> label_bits + DRAW_BITS
        is_bin_start = np.append(True, bin_idx[1:] != bin_idx[:-1])
        nonempty_idx = bin_idx[is_bin_start]
        labels = packed >> DRAW_BITS & 2**label_bits - 1
        draws = packed & 2**DRAW_BITS - 1
        counts = class_counts(
            np.cumsum(is_bin_start) - 1,
            len(nonempty_idx),
            labels,
            self.n_classes,
            draws,
        )
        return _select_bins(nonempty_idx, is_selected, values, counts)


def _select_bins(
    flat_idx: np.ndarray,
    is_selected: np.ndarray,
    values: np.ndarray,
    counts: np.ndarray,
) -> HistogramBins:
    """Return the bins at the given flat indices of a table with a row per selected node and a column per value."""
    node = flat_idx // len(values)
    bin_values = values.take(flat_idx - node * len(values))
    return HistogramBins(
        np.flatnonzero(is_selected).take(node), bin_values, bin_values, counts
    )


def class_counts(
    group: np.ndarray,
    n_groups: int,
    labels: np.ndarray,
    n_classes: int,
    draws: np.ndarray,
) -> np.ndarray:
    """Return a matrix with one column per group, holding its draws per class followed by its row count."""
    sums = np.bincount(
        labels * n_groups + group, draws + float(PACKED_ROW_UNIT), n_classes * n_groups
    )
    return _unpack_counts(sums.reshape(n_classes, n_groups))


def _unpack_counts(sums: np.ndarray) -> np.ndarray:
    counts = np.empty((len(sums) + 1, sums.shape[1]), np.int64)
    counts[:-1] = sums
    counts[-1] = counts[:-1].sum(axis=0) // PACKED_ROW_UNIT
    counts[:-1] &= PACKED_ROW_UNIT - 1
    return counts


def merge(parts: Iterable[Nodes]) -> Nodes:
    """Concatenate nodes, then sort and deduplicate them by key, keeping the first occurrence."""
    combined = Nodes(*map(np.concatenate, zip(*parts)))
    return combined.take(np.unique(combined.key, return_index=True)[1])


def descend(
    tree: Nodes, inputs: InputMapping, values: np.ndarray, start: int = 0
) -> np.ndarray:
    """Traverse ``tree`` from index ``start`` and return the index of the unsplit node that each row reaches."""
    left_child = np.searchsorted(tree.key, tree.key + (tree.key & NODE_MASK))
    reached = np.full(len(values), start)
    row = np.arange(len(values) if tree.feature[start] >= 0 else 0)
    node = reached[row]
    while len(row):
        reached[row] = node = left_child.take(node) + _goes_right(
            inputs, tree, node, values, row
        )
        active_idx = np.flatnonzero(tree.feature.take(node) >= 0)
        row = row.take(active_idx)
        node = node.take(active_idx)
    return reached


def _goes_right(
    inputs: InputMapping,
    nodes: Nodes,
    node: np.ndarray,
    values: np.ndarray,
    row: np.ndarray,
) -> np.ndarray:
    columns, ceilings = (
        lookup.take(nodes.feature, mode="clip")
        for lookup in (inputs.column, inputs.ceiling)
    )
    value = values.take(row * values.shape[1] + columns.take(node))
    return (value > nodes.threshold.take(node)) & (value <= ceilings.take(node))


def _find_best_splits(
    params: TreeParams, column: int, cells: HistogramBins, totals: np.ndarray
) -> tuple:
    """Return the node, feature, score and threshold of the best split per node and feature in one column's bins."""
    node_totals = totals.take(cells.node, axis=1)
    if column >= params.inputs.n_numeric:
        is_known = cells.low >= 0
        scores = split_purity(params, cells.counts, node_totals)[is_known]
        levels = cells.low[is_known]
        return (
            cells.node[is_known],
            params.inputs.n_numeric + levels.astype(np.int64),
            scores,
            levels - 0.5,
        )

    starts = np.flatnonzero(np.diff(cells.node, prepend=-1))
    increments = cells.counts.copy()
    increments[:, starts[1:]] -= node_totals[:, starts[:-1]]
    scores = split_purity(params, np.cumsum(increments, axis=1), node_totals)
    best_scores = np.maximum.reduceat(scores, starts)
    max_idx = np.flatnonzero(
        scores == best_scores.repeat(np.diff(starts, append=len(scores)))
    )
    idx = max_idx[np.searchsorted(max_idx, starts)]
    return (
        cells.node[idx],
        column,
        best_scores,
        compute_split_threshold(cells.high[idx], cells.low.take(idx + 1, mode="clip")),
    )


def compute_split_threshold(below: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Return the threshold that separates two adjacent values."""
    threshold = below * (1 - THRESHOLD_FRACTION) + above * THRESHOLD_FRACTION
    return np.where((below <= threshold) & (threshold < above), threshold, below)


def side_purity(params: TreeParams, counts: np.ndarray) -> np.ndarray:
    """Return the total weight of one side of a split minus its weighted Gini impurity."""
    weighted = counts[:-1] * params.class_weights[:, None]
    return (weighted * weighted).sum(axis=0) / np.maximum(
        weighted.sum(axis=0), np.finfo(float).tiny
    )


def split_purity(params: TreeParams, side: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Score splitting ``side`` from ``whole``: higher for lower Gini impurity, 0 if either side has too few rows."""
    other_side = whole - side
    return (side_purity(params, side) + side_purity(params, other_side)) * (
        np.minimum(side[-1], other_side[-1]) >= params.min_leaf
    )
