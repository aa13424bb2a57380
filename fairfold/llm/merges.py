"""Exact, vectorized application of byte-level BPE merge rules to batches of words."""

import heapq

import numpy as np

from fairfold.llm.arrays import SortedHashIndex, ranges, runs

NO_RULE = np.iinfo(np.int32).max
# Longer words are merged one at a time with a heap, which avoids a cost quadratic in the word length.
MAX_MATRIX_WIDTH = 64


class MergeRules:
    """BPE rules ``(left id, right id, merged id)`` in priority order. The best rule's leftmost pair is merged first."""

    def __init__(self, byte_ids: np.ndarray, rules: np.ndarray):
        self.byte_ids = byte_ids
        self.rules = rules
        self.pairs = SortedHashIndex(_pair_keys(rules[:, 0], rules[:, 1]))

    def apply(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the non-empty words in ``data``. Return the token count per word and the concatenated token ids."""
        offsets = np.cumsum(lengths) - lengths
        ids = self.byte_ids[data[ranges(starts, lengths)]]
        counts = lengths.copy()
        self._merge_short_words(ids, offsets, counts)
        long_words = np.flatnonzero(lengths > MAX_MATRIX_WIDTH)
        if len(long_words):
            left_ids, right_ids, merged_ids = self.rules.T.tolist()
            ranks = dict(zip(zip(left_ids, right_ids), range(len(merged_ids))))
            for word, offset in zip(long_words, offsets[long_words]):
                result = _merge_by_heap(
                    ids[offset : offset + lengths[word]].tolist(), ranks, merged_ids
                )
                ids[offset : offset + len(result)], counts[word] = result, len(result)
        return counts, ids[ranges(offsets, counts)]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (self.pairs.find(_pair_keys(left, right).ravel()) & NO_RULE).reshape(
            left.shape
        )

    def _merge_short_words(
        self, ids: np.ndarray, offsets: np.ndarray, counts: np.ndarray
    ) -> None:
        """Merge short words in place, one matrix per length. After one merge, a row joins the next narrower matrix."""
        by_length = np.argsort(
            np.minimum(counts, MAX_MATRIX_WIDTH + 1).astype(np.uint8), kind="stable"
        )
        by_length = by_length[counts[by_length] <= MAX_MATRIX_WIDTH]
        buckets = {
            counts[by_length[pos]]: by_length[pos : pos + size]
            for pos, size in zip(*runs(counts[by_length]))
        }
        words = by_length[:0]
        symbols = ids[:0]
        ranks = ids[:0]
        for width in range(max(buckets, default=0), 1, -1):
            new_words = buckets.get(width, words[:0])
            new_symbols = ids[offsets[new_words, None] + np.arange(width)]
            words = np.concatenate([words, new_words])
            symbols = np.concatenate([symbols.reshape(-1, width), new_symbols])
            ranks = np.concatenate(
                [
                    ranks.reshape(-1, width - 1),
                    self._ranks(new_symbols[:, :-1], new_symbols[:, 1:]),
                ]
            )

            pos = ranks.argmin(axis=1)
            best_ranks = ranks[np.arange(len(pos)), pos]
            done = np.flatnonzero(best_ranks == NO_RULE)
            active = np.flatnonzero(best_ranks != NO_RULE)
            ids[offsets[words[done], None] + np.arange(width)], counts[words[done]] = (
                symbols[done],
                width,
            )

            words, pos, rows = words[active], pos[active], np.arange(len(active))
            symbols = np.delete(symbols.take(active, axis=0), rows * width + pos + 1)
            ranks = np.delete(ranks.take(active, axis=0), rows * (width - 1) + pos)
            symbol_idx = rows * (width - 1) + pos
            rank_idx = rows * (width - 2) + pos
            symbols[symbol_idx] = self.rules[best_ranks[active], 2]
            for has_pair, shift in ((pos > 0, -1), (pos < width - 2, 0)):
                left = symbol_idx[has_pair] + shift
                ranks[rank_idx[has_pair] + shift] = self._ranks(
                    symbols[left], symbols[left + 1]
                )
        ids[offsets[words]], counts[words] = symbols, 1


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.uint64) << 32 | right.astype(np.uint64)


def _merge_by_heap(
    symbols: list, ranks: dict[tuple[int, int], int], merged_ids: list[int]
) -> list[int]:
    size = len(symbols)
    symbols.append(None)
    prev_pos = list(range(-1, size))
    next_pos = list(range(1, size + 1))
    heap = [
        (ranks[pair], pos)
        for pos, pair in enumerate(zip(symbols, symbols[1:]))
        if pair in ranks
    ]
    heapq.heapify(heap)
    while heap:
        rank, pos = heapq.heappop(heap)
        right = next_pos[pos]
        if ranks.get((symbols[pos], symbols[right])) != rank:
            continue
        symbols[pos], symbols[right] = merged_ids[rank], None
        next_pos[pos] = next_pos[right]
        prev_pos[next_pos[pos]] = pos
        for left in (prev_pos[pos], pos):
            if (
                left >= 0
                and (pair := (symbols[left], symbols[next_pos[left]])) in ranks
            ):
                heapq.heappush(heap, (ranks[pair], left))
    return [symbol for symbol in symbols if symbol is not None]
