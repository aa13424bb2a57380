"""Bitmap-based traversal of many trees at once, with 64 rows per machine word.

Once the trees' sample sizes are capped, scoring is the part of a forest whose cost still grows with the table. Each
distinct split condition is evaluated once, into a bitmap of the rows that go right. A node's rows are also a bitmap, so
a single AND splits a whole tree level. The cost is proportional to a tree's node count, whereas row-wise traversal is
proportional to its depth, so large trees fall back to row-wise traversal. Both methods return the same leaves.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import batched, pairwise

import numpy as np

from fairfold.models.tree_nodes import NODE_MASK, InputMapping, Nodes, descend

ROWS_PER_WORD = 64
# Trees with more nodes than this use row-wise traversal.
MAX_TREE_NODES = 2**13
# Maximum number of nodes and trees in a group that shares split conditions.
NODES_AT_ONCE, TREES_AT_ONCE = 2**17, 2**6
# Maximum number of words per bitmap, and across all split bitmaps of a group (16 MB).
BITMAP_WORDS, ANSWER_WORDS = 2**7, 2**21


def find_leaves(
    trees: Sequence[Nodes], inputs: InputMapping, values: np.ndarray
) -> Iterator[tuple[Nodes, np.ndarray]]:
    """Yield each fully grown tree with the node index of every row's leaf. Tree order is not preserved."""
    yield from (
        (tree, descend(tree, inputs, values))
        for tree in trees
        if len(tree.key) > MAX_TREE_NODES
    )
    small_trees = [tree for tree in trees if len(tree.key) <= MAX_TREE_NODES]
    for group in batched(small_trees, get_tree_group_size(small_trees)):
        bitmaps, leaves = BitmapTrees(group, inputs), np.empty(
            (len(group), len(values)), np.int32
        )
        for rows in (
            slice(start, start + bitmaps.n_rows)
            for start in range(0, len(values), bitmaps.n_rows)
        ):
            leaves[:, rows] = bitmaps.leaves(values[rows])
        yield from zip(group, leaves)


def get_tree_group_size(trees: Sequence[Nodes]) -> int:
    """Return the number of trees to evaluate per group."""
    return min(
        max(NODES_AT_ONCE // max((len(tree.key) for tree in trees), default=1), 1),
        TREES_AT_ONCE,
    )


class BitmapTrees:
    """A group of trees and their deduplicated split conditions, sorted by column and threshold."""

    def __init__(self, trees: Sequence[Nodes], inputs: InputMapping):
        nodes = Nodes(*map(np.concatenate, zip(*trees)))
        self.n_numeric = inputs.n_numeric
        is_internal = nodes.feature >= 0
        split_ids = np.zeros(len(nodes.key), np.int64)
        thresholds, threshold_ids = np.unique(nodes.threshold, return_inverse=True)
        split_codes = nodes.feature.astype(np.int64) * len(thresholds) + threshold_ids
        splits, split_ids[is_internal] = np.unique(
            split_codes[is_internal], return_inverse=True
        )
        features = splits // len(thresholds)
        self.thresholds = thresholds[splits % len(thresholds)]
        self.ceilings = inputs.ceiling[features]
        bounds = pairwise(
            np.searchsorted(inputs.column[features], np.arange(inputs.n_columns + 1))
        )
        self.tests = {
            column: slice(start, end)
            for column, (start, end) in enumerate(bounds)
            if start < end
        }

        ends = np.cumsum([len(tree.key) for tree in trees])
        self.trees = list(map(_BitmapTree, trees, np.split(split_ids, ends[:-1])))
        self.n_rows = ROWS_PER_WORD * min(
            BITMAP_WORDS, math.ceil(ANSWER_WORDS / max(len(splits), 1))
        )

    def leaves(self, values: np.ndarray) -> np.ndarray:
        """Return the node index of each row's leaf in each tree."""
        n_words = math.ceil(len(values) / ROWS_PER_WORD)
        rows = np.arange(len(values))
        row_masks = np.uint64(1) << (rows % ROWS_PER_WORD).astype(np.uint64)
        goes_right = self._answers(values, row_masks, n_words)
        return np.array([tree.leaves(goes_right)[: len(values)] for tree in self.trees])

    def _answers(
        self, values: np.ndarray, row_masks: np.ndarray, n_words: int
    ) -> np.ndarray:
        """Return a bitmap per split of the rows that go right.

        A numeric value that exceeds one threshold also exceeds all lower ones.
        """
        goes_right = np.zeros((len(self.thresholds), n_words), np.uint64)
        for column, splits in self.tests.items():
            last_split = np.searchsorted(self.thresholds[splits], values[:, column]) - 1
            column_bitmaps = goes_right[splits]
            matched = np.flatnonzero(
                (last_split >= 0)
                & (values[:, column] <= self.ceilings[splits][last_split])
            )
            np.add.at(
                column_bitmaps.reshape(-1),
                last_split[matched] * n_words + matched // ROWS_PER_WORD,
                row_masks[matched],
            )
            if column < self.n_numeric:
                column_bitmaps[::-1] = np.bitwise_or.accumulate(
                    column_bitmaps[::-1], axis=0
                )
        return goes_right


class _BitmapTree:
    """A tree stored by level. In key order, the children of the i-th internal node are at 2i + 1 and 2i + 2."""

    def __init__(self, tree: Nodes, split_ids: np.ndarray):
        internal = np.flatnonzero(tree.feature >= 0)
        self.unsplit = np.flatnonzero(tree.feature < 0).astype(np.int32)
        depths = np.frexp(tree.key[internal] & NODE_MASK)[1]
        bounds = [*np.flatnonzero(np.diff(depths, prepend=0)).tolist(), len(internal)]
        self.levels = [
            (
                internal[start:end],
                split_ids[internal[start:end]],
                slice(2 * start + 1, 2 * end + 1),
            )
            for start, end in pairwise(bounds)
        ]

    def leaves(self, goes_right: np.ndarray) -> np.ndarray:
        """Return the node index of each row's leaf, given the bitmap of rows that go right at each split."""
        node_bitmaps = np.empty(
            (2 * len(self.unsplit) - 1, goes_right.shape[1]), np.uint64
        )
        node_bitmaps[0] = ~np.uint64(0)
        for parents, split_ids, children in self.levels:
            left = node_bitmaps.take(parents, axis=0)
            right = goes_right.take(split_ids, axis=0)
            right &= left
            left ^= right
            node_bitmaps[children][::2], node_bitmaps[children][1::2] = left, right
        return self.unsplit.take(owners(node_bitmaps.take(self.unsplit, axis=0)))


def owners(bitmaps: np.ndarray) -> np.ndarray:
    """Return, for each row, the index of the single bitmap that contains it. Modifies ``bitmaps`` in place.

    Rows in the upper half of the bitmaps have the highest bit of that index set. ORing the upper half into the lower
    half reduces the problem to the next bit.
    """
    indices = np.zeros(
        ROWS_PER_WORD * bitmaps.shape[1], np.min_scalar_type(len(bitmaps))
    )
    for bit in reversed(range((len(bitmaps) - 1).bit_length())):
        bitmaps, upper = bitmaps[: 1 << bit], bitmaps[1 << bit :]
        bitmaps[: len(upper)] |= upper
        indices += indices
        indices += np.unpackbits(
            np.bitwise_or.reduce(upper).astype("<u8").view(np.uint8), bitorder="little"
        )
    return indices
