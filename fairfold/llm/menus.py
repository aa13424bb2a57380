"""Index one task's n-grams as a Chinese restaurant franchise, and compute probabilities from sampled seatings.

An n-gram is a column of word ids: the predicted word, followed by its context, nearest word first. Each context is a
restaurant and each (context, word) pair is a dish. Both are identified by 64-bit hashes of their word ids.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from fairfold.llm.arrays import (
    SortedHashIndex,
    factorize,
    find_sorted,
    mix64,
    sort_with_indices,
)
from fairfold.llm.restaurants import Franchise, Prior, Seating
from fairfold.llm.texts import HASH_BATCH_SIZE
from fairfold.llm.word_ids import NOTHING


class HotContexts:
    """Sorted keys (starting with the root's 0) and lengths of the contexts whose restaurants span all tasks."""

    def __init__(self, keys: np.ndarray, depths: np.ndarray):
        self.keys = keys
        self.depths = depths
        self.index = SortedHashIndex(keys)


def extend_context_keys(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hash one more word (a context word or the predicted word) into each key. The empty context has key 0."""
    extended = keys + words.view(np.uint64)
    for start in range(0, len(extended), HASH_BATCH_SIZE):
        extended[start : start + HASH_BATCH_SIZE] = mix64(
            extended[start : start + HASH_BATCH_SIZE]
        )
    return extended


def context_keys(ngrams: np.ndarray) -> np.ndarray:
    """Return each n-gram's context keys for every context length, starting at 0."""
    keys = np.zeros(ngrams.shape, np.uint64)
    for depth in range(1, len(ngrams)):
        keys[depth] = extend_context_keys(keys[depth - 1], ngrams[depth])
    return keys


def truncate_contexts(ngrams: np.ndarray, depths: np.ndarray) -> np.ndarray:
    """Truncate each n-gram's context to the given length."""
    return np.where(np.arange(len(ngrams))[:, None] <= depths, ngrams, NOTHING)


class DishIndex:
    """Index of the dishes of sorted, distinct n-grams at every context length, with the resulting ``franchise``.

    A *branch* is built with the ``counts`` of its n-grams. It owns all of its restaurants except the hot ones
    (``crowded``), and its ``border`` lists the hot dishes it sends customers to. A *trunk* partition contains only hot
    restaurants. It owns its dishes in them and receives their customer counts from the branches.
    """

    def __init__(
        self, crowded: HotContexts, ngrams: np.ndarray, counts: np.ndarray | None = None
    ):
        self.grams, self.is_trunk = ngrams, counts is None
        dishes = map(
            np.concatenate,
            zip(*_iter_dish_levels(ngrams, None if self.is_trunk else crowded)),
        )
        self.depths, self.rows, parents, contexts, self.is_whole, is_owned = dishes
        self.own = owned = np.flatnonzero(is_owned)
        self.contexts = contexts[owned]
        parents = parents[owned]
        self.levels = [
            slice(*ends)
            for ends in pairwise(
                np.searchsorted(self.depths[owned], range(len(ngrams) + 1))
            )
        ]
        self.border = np.flatnonzero(
            (self.is_whole | _indices_to_mask(parents, len(is_owned))) & ~is_owned
        )

        self.guests = np.zeros(len(is_owned), np.int64)
        if self.is_trunk:
            self.names, restaurants, is_singleton = (
                crowded.keys,
                crowded.index.find(self.contexts),
                np.zeros(len(owned), bool),
            )
            is_active = np.ones(len(self.names), bool)
            restaurant_depths = crowded.depths
        else:
            self.names, restaurants = factorize(self.contexts)
            self.guests[self.is_whole] = counts[self.rows[self.is_whole]]
            occurrences = self.guests.copy()
            for level in reversed(self.levels):
                np.add.at(occurrences, parents[level], occurrences[owned[level]])
            is_singleton = occurrences[owned] == 1
            restaurant_depths = np.empty(len(self.names), np.int8)
            restaurant_depths[restaurants] = self.depths[owned]
            is_active = _indices_to_mask(
                restaurants.compress(~is_singleton), len(self.names)
            )

        singletons = np.flatnonzero(is_singleton)
        sampled = np.flatnonzero(~is_singleton)
        np.add.at(self.guests, parents[singletons], 1)
        self.is_live = _indices_to_mask(parents[sampled], len(is_owned))[self.border]
        live_border = self.border[self.is_live]
        n_singletons = np.bincount(restaurants[singletons], minlength=len(self.names))
        # Index of each dish and restaurant in the franchise, or -1 if it is excluded.
        self.dish_nos = np.full(len(is_owned), -1)
        self.restaurant_nos = np.where(is_active, np.cumsum(is_active) - 1, -1)
        self.dish_nos[np.append(live_border, owned[sampled])] = np.arange(
            len(live_border) + len(sampled)
        )
        self.n_left_out = n_singletons * ~is_active
        columns = (
            self.dish_nos[parents[sampled]],
            self.restaurant_nos[restaurants[sampled]],
            self.guests[owned[sampled]],
        )
        bounds = len(live_border) + np.searchsorted(
            sampled, [0, *(level.stop for level in self.levels)]
        )
        padded = (np.pad(values, (len(live_border), 0)) for values in columns)
        self.franchise = Franchise(
            bounds, *padded, restaurant_depths[is_active], n_singletons[is_active]
        )

    def border_grams(self) -> np.ndarray:
        """Return the border dishes as n-grams. Those flagged by ``is_live`` also form the franchise's border."""
        return truncate_contexts(
            self.grams.take(self.rows[self.border], axis=1), self.depths[self.border]
        )

    def gram_dishes(self) -> np.ndarray:
        """Return the franchise index of each n-gram's longest dish."""
        dish_ids = np.empty(self.grams.shape[1], np.int64)
        dish_ids[self.rows[self.is_whole]] = self.dish_nos[self.is_whole]
        return dish_ids

    def refine(
        self,
        prior: Prior,
        samples: Sequence[tuple[Seating, Seating]],
        ngrams: np.ndarray,
        probs: np.ndarray,
    ) -> None:
        """Update ``probs`` in place using the owned restaurants, one row per (seating, totals) sample."""
        for contexts, level, discount in zip(
            context_keys(ngrams), self.levels, prior.discounts
        ):
            if level.start == level.stop and not self.is_trunk:
                continue
            positions = find_sorted(contexts, self.names)
            matched = np.flatnonzero(positions >= 0)
            positions = positions[matched]
            words = self.grams[0, self.rows[self.own[level]]]
            dish_keys, order = sort_with_indices(
                extend_context_keys(self.contexts[level], words)
            )
            dishes = find_sorted(
                extend_context_keys(contexts[matched], ngrams[0, matched]), dish_keys
            )
            dish_ids = np.append(self.dish_nos[self.own[level]][order], -1)[dishes]
            restaurant_ids = self.restaurant_nos[positions]
            n_excluded = self.n_left_out[positions]
            singleton_weights = (1 - discount) * ((dishes >= 0) & (dish_ids < 0))
            backoff_weights = prior.strength + discount * n_excluded
            normalizers = prior.strength + n_excluded
            for row, (seating, totals) in zip(probs, samples):
                weights = row[matched] * (
                    backoff_weights
                    + np.append(discount * totals.tables, 0)[restaurant_ids]
                )
                weights += (
                    np.append(seating.customers - discount * seating.tables, 0)[
                        dish_ids
                    ]
                    + singleton_weights
                )
                row[matched] = weights / (
                    normalizers + np.append(totals.customers, 0)[restaurant_ids]
                )


def _indices_to_mask(indices: np.ndarray, size: int) -> np.ndarray:
    mask = np.zeros(size, bool)
    mask[indices] = True
    return mask


def _iter_dish_levels(
    ngrams: np.ndarray, unowned: HotContexts | None
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the dishes of each level as parallel arrays.

    The arrays hold each dish's depth, first n-gram, parent and context key, whether the dish is that entire n-gram, and
    whether it is owned. The last item is a sentinel for the uniform base distribution, the parent of the root's dishes.
    """
    prev_level_size, offset = 1, 0
    is_new = np.zeros(ngrams.shape[1], bool)
    prev_level_ids = np.zeros(ngrams.shape[1], np.int32)
    is_new[:1], contexts, is_owned = (
        True,
        np.zeros(1, np.uint64),
        np.array([not unowned]),
    )
    for depth, words in enumerate(ngrams):
        is_new[1:] |= words[1:] != words[:-1]
        is_first = is_new & (words != NOTHING)
        rows = np.flatnonzero(is_first)
        parents = prev_level_ids[rows].astype(np.int64)
        contexts = (
            extend_context_keys(contexts[parents], words[rows])
            if depth
            else contexts[parents]
        )
        is_owned = is_owned[parents]
        if unowned:
            maybe_hot = np.flatnonzero(~is_owned)
            is_owned[maybe_hot] = unowned.index.find(contexts[maybe_hot]) < 0
        is_full_ngram = (
            ngrams[depth + 1, rows] == NOTHING
            if depth + 1 < len(ngrams)
            else np.ones(len(rows), bool)
        )
        yield np.full(len(rows), depth, np.int8), rows, parents + (
            offset - prev_level_size
        ), contexts, is_full_ngram, is_owned
        prev_level_ids = np.cumsum(is_first, dtype=np.int32) - 1
        prev_level_size = len(rows)
        offset = offset + len(rows)
    yield tuple(
        np.zeros(1, dtype)
        for dtype in (np.int8, np.int64, np.int64, np.uint64, bool, bool)
    )
