"""Task-local Chinese restaurant franchise for a hierarchical Pitman-Yor model (Teh, 2006).

Each context is a restaurant, and each word that follows it is a dish. A dish's customers sit at tables, and each table
is a customer in the parent restaurant, whose context drops the earliest word. Predictions depend on a seating only
through the table count of each dish, so only those counts are sampled (Gasthaus and Teh, 2010).

Each sweep of the blocked Gibbs sampler starts with a top-down pass that samples every restaurant's new-table weight
and its distribution over dishes. The dishes are conditionally independent given those, so a bottom-up pass then
resamples all customers of each dish at once. The sampler makes one approximation, which lets all restaurants be updated
in parallel: mass not assigned to any table follows the parent distribution exactly instead of being sampled around it.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from numpy.random import Generator

# Generalized Stirling numbers are tabulated up to this many customers; larger counts use a saddle-point approximation.
STIRLING_TABLE_SIZE = 256
NEWTON_STEPS = 20


@dataclass(frozen=True)
class Prior:
    """Hyperparameters: a discount per context length, a shared strength, and the uniform base probability of a word."""

    discounts: Sequence[float]
    strength: float
    base: float


class Seating(NamedTuple):
    """Customer and table counts per dish, or their totals per restaurant."""

    customers: np.ndarray
    tables: np.ndarray


class PosteriorSample(NamedTuple):
    """Result of the top-down pass: each restaurant's new-table weight and each dish's probability."""

    openness: np.ndarray
    chances: np.ndarray


class Franchise(NamedTuple):
    """The dishes that one task resamples, grouped by context length at the offsets in ``bounds``.

    Dishes before the first offset form the ``border``: parents that are sampled elsewhere. Each dish has a parent, a
    restaurant and ``guests``, its count of external customers (those not sent by a table in this franchise). Each
    restaurant has a context length (``depths``) and a count of singleton dishes (``n_lone``), which are omitted because
    they occur once and so always have one table.
    """

    bounds: np.ndarray
    parents: np.ndarray
    restaurants: np.ndarray
    guests: np.ndarray
    depths: np.ndarray
    n_lone: np.ndarray

    @property
    def border(self) -> slice:
        return slice(self.bounds[0])

    @property
    def levels(self) -> list[slice]:
        return [slice(*endpoints) for endpoints in pairwise(self.bounds)]

    def at_single_tables(self) -> Seating:
        return self._upward(lambda depth, level, customers: 1)

    def totals(self, seating: Seating) -> Seating:
        local_dishes = slice(self.bounds[0], None)
        sums = (
            np.bincount(
                self.restaurants[local_dishes], values[local_dishes], len(self.depths)
            )
            for values in seating
        )
        return Seating(*(self.n_lone + values.astype(np.int64) for values in sums))

    def draw(
        self,
        prior: Prior,
        seating: Seating,
        border_probs: np.ndarray | float,
        rng: Generator,
        shared: tuple[Seating, Generator] | None = None,
    ) -> PosteriorSample:
        """Sample new-table weights and dish probabilities top-down, starting from ``border_probs``.

        For restaurants that span several tasks, ``shared`` holds their totals and an RNG seeded identically in each.
        """
        totals, shared_rng = shared or (self.totals(seating), rng)
        discounts = np.array(prior.discounts)[self.depths]
        new_table_weights = discounts * shared_rng.standard_gamma(
            prior.strength / discounts + totals.tables
        )
        # A shared restaurant has enough tables to approximate the sum of their weights by its expected value.
        weight_sums = (
            totals.customers - discounts * totals.tables
            if shared
            else rng.gamma(self.n_lone * (1 - discounts))
        )
        probs = np.zeros(len(self.parents))
        probs[self.border] = border_probs
        for level, discount in zip(self.levels, prior.discounts):
            restaurant_ids = self.restaurants[level]
            weights = rng.standard_gamma(
                seating.customers[level] - discount * seating.tables[level]
            )
            if not shared:
                np.add.at(weight_sums, restaurant_ids, weights)
            probs[level] = (
                weights + new_table_weights[restaurant_ids] * probs[self.parents[level]]
            ) / (weight_sums + new_table_weights)[restaurant_ids]
        return PosteriorSample(new_table_weights, probs)

    def reseated(
        self, prior: Prior, sample: PosteriorSample, rng: Generator
    ) -> Seating:
        """Resample the seating of every dish bottom-up, starting from the longest contexts."""

        def sample_level_tables(
            depth: int, level: slice, customers: np.ndarray
        ) -> np.ndarray:
            weights = (
                sample.openness[self.restaurants[level]]
                * sample.chances[self.parents[level]]
            )
            return sample_table_counts(rng, customers, weights, prior.discounts[depth])

        return self._upward(sample_level_tables)

    def _upward(
        self, table_count_fn: Callable[[int, slice, np.ndarray], np.ndarray | int]
    ) -> Seating:
        customers = self.guests.copy()
        tables = np.zeros_like(self.guests)
        for depth, level in reversed(list(enumerate(self.levels))):
            tables[level] = table_count_fn(depth, level, customers[level])
            np.add.at(customers, self.parents[level], tables[level])
        return Seating(customers, tables)


def log_stirling_numbers(discount: float, size: int) -> np.ndarray:
    """Return a matrix whose ``[c, t]`` entry is the log total weight of all seatings of ``c`` customers at ``t`` tables."""
    log_stirling = np.full((size + 1, size + 1), -np.inf)
    np.fill_diagonal(log_stirling, 0)
    for n in range(1, size):
        existing_table_term = log_stirling[n, 1 : n + 1] + np.log(
            n - discount * np.arange(1, n + 1)
        )
        log_stirling[n + 1, 1 : n + 1] = np.logaddexp(
            log_stirling[n, :n], existing_table_term
        )
    return log_stirling


def sample_table_counts(
    rng: Generator, customers: np.ndarray, weights: np.ndarray, discount: float
) -> np.ndarray:
    """Sample each dish's table count ``t`` with probability proportional to its Stirling number times ``weight ** t``."""
    tables = np.ones(len(customers), np.int64)
    log_weights = np.log(np.maximum(weights, 1e-30))
    log_stirling = log_stirling_numbers(
        discount, min(STIRLING_TABLE_SIZE, customers.max(initial=1))
    )
    for size in 2 ** np.arange(1, STIRLING_TABLE_SIZE.bit_length()):
        bin_dishes = np.flatnonzero((size // 2 < customers) & (customers <= size))
        log_probs = log_stirling.T[1 : size + 1].take(customers[bin_dishes], axis=1)
        log_probs += np.arange(len(log_probs))[:, None] * log_weights[bin_dishes]
        cum_weights = np.cumsum(
            np.exp(np.maximum(log_probs - log_probs.max(axis=0), -700)), axis=0
        )
        tables[bin_dishes] += (
            cum_weights < rng.random(len(bin_dishes)) * cum_weights[-1]
        ).sum(axis=0)
    large_dishes = np.flatnonzero(customers > STIRLING_TABLE_SIZE)
    tables[large_dishes] += _sample_additional_tables(
        rng, customers[large_dishes] - 1, log_weights[large_dishes], discount
    )
    return tables


def _sample_additional_tables(
    rng: Generator, n_remaining: np.ndarray, log_weights: np.ndarray, discount: float
) -> np.ndarray:
    """Sample the number of tables opened by the ``n_remaining`` customers after the first, for large counts.

    Uses a binomial with the saddle-point mean and variance. The saddle point ``z`` solves
    ``weight * z * (1 - z) ** (discount - 1) = n_remaining``, and is found by Newton's method in logit space.
    """
    target = np.log(n_remaining) - log_weights
    logits = np.zeros(len(n_remaining))
    for _ in range(NEWTON_STEPS):
        log_one_minus_z = -np.logaddexp(0, logits)
        logits -= (logits + discount * log_one_minus_z - target) / (
            1 + discount * np.expm1(log_one_minus_z)
        )
    log_one_minus_z = -np.logaddexp(0, logits)
    mean = np.minimum(
        -np.exp(log_weights) / discount * np.expm1(discount * log_one_minus_z),
        n_remaining,
    )
    mean_minus_variance = (
        n_remaining
        * np.exp(log_one_minus_z)
        / (1 + discount * np.expm1(log_one_minus_z))
    )
    trials = np.clip(
        np.rint(mean**2 / np.maximum(mean_minus_variance, 1e-30)),
        np.ceil(mean),
        n_remaining,
    )
    return rng.binomial(trials.astype(np.int64), mean / trials)
