"""Longest common prefix (LCP) arrays computed from a Burrows-Wheeler transform (BWT), capped at a threshold.

Follows Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix array based on the
Burrows-Wheeler transform" (2013). The text is treated as cyclic, so it needs no sentinel and may contain any byte.
"""

import numpy as np

from fairfold.llm.arrays import ranges


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Build the suffix array of a cyclic byte string, sorted by at least the first ``depth`` bytes of each suffix.

    This partial order is sufficient for backward search on patterns of up to ``depth`` bytes. Each round packs as many
    ranks from the previous round as fit into a 64-bit sort key.
    """
    ranks = text.astype(np.uint64)
    rank_bits = 8
    sorted_depth = 1
    while True:
        ranks_per_key = min(64 // rank_bits, -(-depth // sorted_depth))
        keys = ranks.copy()
        for i in range(1, ranks_per_key):
            keys <<= rank_bits
            keys |= np.roll(ranks, -i * sorted_depth)
        order = np.argsort(keys)
        sorted_depth *= ranks_per_key
        if sorted_depth >= depth:
            return order
        keys = keys[order]
        ranks[order[0]] = 0
        ranks[order[1:]] = np.cumsum(keys[1:] != keys[:-1])
        rank_bits = max(int(ranks[order[-1]]).bit_length(), 1)


def compute_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Compute the LCP length in bytes between each suffix array row and the previous row, capped at ``max_lcp``.

    Rows with a common prefix form an interval. In breadth-first order, every interval is extended backward by each
    distinct byte in its slice of the BWT. The row just past a new interval at level ``n + 1`` has an LCP of ``n``,
    unless it was already visited, in which case the interval adds no information and is pruned. Rows that are not
    visited within ``max_lcp`` levels have an LCP of at least ``max_lcp``.
    """
    size = len(bwt)
    order = np.argsort(bwt, kind="stable").astype(np.int32)
    last_to_first = np.empty(size, np.int32)
    last_to_first[order] = np.arange(size, dtype=np.int32)
    same_byte = bwt[order[1:]] == bwt[order[:-1]]
    prev_occurrence = np.full(size, -1, np.int32)
    next_occurrence = np.full(size, size, np.int32)
    prev_occurrence[order[1:]] = np.where(same_byte, order[:-1], -1)
    next_occurrence[order[:-1]] = np.where(same_byte, order[1:], size)

    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[[0, size]] = 0
    starts = np.zeros(1, np.int32)
    ends = np.full(1, size, np.int32)
    for level in range(max_lcp):
        widths = ends - starts
        rows = ranges(starts, widths)
        # LF-mapping a byte's first and last occurrence in an interval gives the bounds of the extended interval.
        first_rows = rows.compress(prev_occurrence[rows] < np.repeat(starts, widths))
        last_rows = rows.compress(next_occurrence[rows] >= np.repeat(ends, widths))
        starts = np.sort(last_to_first[first_rows])
        ends = np.sort(last_to_first[last_rows]) + 1
        is_unvisited = lcp[ends] == max_lcp
        starts = starts.compress(is_unvisited)
        ends = ends.compress(is_unvisited)
        lcp[ends] = level
        if not len(starts):
            break
    return lcp[:size]
