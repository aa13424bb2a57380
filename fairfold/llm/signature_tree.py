"""Exact Jaccard similarity self-join of the sets within one task, using dual traversal of a signature tree."""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fairfold.llm.arrays import lengths_to_row_indices

FAN_OUT = 4
# Bitmaps are compared in chunks of this many 64-bit words.
CHUNK_WORDS = 2**16


class Level(NamedTuple):
    """One tree level. Each node stores the bitwise OR of its sets' bitmaps and their min/max sizes and labels."""

    bitmaps: np.ndarray
    min_sizes: np.ndarray
    max_sizes: np.ndarray
    min_labels: np.ndarray
    max_labels: np.ndarray

    def parents(self) -> "Level":
        group_starts = np.arange(0, len(self.bitmaps), FAN_OUT)
        reducers = np.bitwise_or, np.minimum, np.maximum, np.minimum, np.maximum
        return Level(
            *(
                reducer.reduceat(values, group_starts)
                for reducer, values in zip(reducers, self)
            )
        )

    def may_link(
        self, left: np.ndarray, right: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        """Return whether each node pair's overlap upper bound meets the threshold. Exact for single-set nodes."""
        min_size_sums = self.min_sizes[left] + self.min_sizes[right]
        min_overlap = -(
            -min_size_sums
            * threshold.numerator
            // (threshold.numerator + threshold.denominator)
        )
        is_candidate = (
            np.minimum(self.max_sizes[left], self.max_sizes[right]) >= min_overlap
        )
        is_candidate &= (self.min_labels[left] != self.max_labels[right]) | (
            self.max_labels[left] != self.min_labels[right]
        )
        candidate_pairs = np.flatnonzero(is_candidate)
        chunk_size = max(1, CHUNK_WORDS // self.bitmaps.shape[1])
        for start in range(0, len(candidate_pairs), chunk_size):
            pairs = candidate_pairs[start : start + chunk_size]
            overlap_counts = np.bitwise_count(
                self.bitmaps[left[pairs]] & self.bitmaps[right[pairs]]
            )
            is_candidate[pairs] = (
                overlap_counts.sum(axis=1, dtype=np.int64) >= min_overlap[pairs]
            )
        return is_candidate


def find_similar_pairs(
    tokens: pa.ListArray, sizes: np.ndarray, labels: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs ``left < right`` with different labels whose sets meet the Jaccard threshold.

    ``sizes`` are the full set sizes; ``tokens`` may omit tokens that occur in only one set. The tree is built over
    the sets in input order, so pruning is most effective when similar sets are adjacent.
    """
    levels = [Level(_build_bitmaps(tokens), sizes, sizes, labels, labels)]
    while len(levels[-1].bitmaps) > 1:
        levels.append(levels[-1].parents())

    left = right = np.zeros(1, np.int64)
    left_child, right_child = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
    for level in reversed(levels[:-1]):
        left = (FAN_OUT * left[:, None] + left_child).ravel()
        right = (FAN_OUT * right[:, None] + right_child).ravel()
        is_valid = (left <= right) & (right < len(level.bitmaps))
        left, right = left[is_valid], right[is_valid]
        is_candidate = level.may_link(left, right, threshold)
        left = left[is_candidate]
        right = right[is_candidate]
    return left[left < right], right[left < right]


def _build_bitmaps(tokens: pa.ListArray) -> np.ndarray:
    """Build one bitmap per set, with a dedicated bit for each token that occurs in at least two sets."""
    codes = tokens.flatten().dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(codes) > 1
    n_words = int(is_shared.sum()) // 64 + 1
    shared_mask = is_shared[codes]
    row_indices = lengths_to_row_indices(tokens.value_lengths().to_numpy())[shared_mask]
    bit_indices = (np.cumsum(is_shared) - 1)[codes[shared_mask]]
    bitmaps = np.zeros(len(tokens) * n_words, np.uint64)
    np.add.at(
        bitmaps,
        row_indices * n_words + (bit_indices >> 6),
        np.uint64(1) << (bit_indices & 63).astype(np.uint64),
    )
    return bitmaps.reshape(len(tokens), n_words)
