"""Distributed training of a hierarchical Pitman-Yor language model on every n-gram of a corpus.

The model is stored in DataFrames, partitioned as described in :mod:`fairfold.llm.context_layout`: *branches* in shards,
and the *trunk* of hot (high-frequency) contexts in buckets. A Gibbs sweep takes two shuffles. The trunk sends its dish
probabilities to the branches, which resample their seating and send their table counts back as the trunk's customer
counts; the trunk is then resampled in turn. Only the hot-context totals are collected to the driver. Every stage is
materialized and all sampling is seeded, so task retries are deterministic.
"""

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce

import numpy as np
from numpy.random import Generator
from pyspark.sql import DataFrame

from fairfold.llm.context_layout import (
    Layout,
    count_shards_and_buckets,
    factorize_ngrams,
    build_ngrams,
)
from fairfold.llm.corpus import materialize_stage
from fairfold.llm.menus import HotContexts, DishIndex
from fairfold.llm.parcels import (
    Inbox,
    Message,
    split_into_messages,
    exchange_messages,
    forward,
    filter_by_kind,
    iter_messages,
    scatter,
    scatter_order,
)
from fairfold.llm.restaurants import PosteriorSample, Franchise, Prior, Seating
from fairfold.llm.word_ids import Lexicon, TokenBlocks
from fairfold.operators.batches import TreeAggregator
from fairfold.operators.ordering import DEFAULT_SEED
from fairfold.sources.results import Run
from fairfold.sources.scratch import release

# Discounts for context lengths 0, 1 and 2. The number of discounts sets the n-gram order.
DISCOUNTS = (0.6, 0.8, 0.9)
SHARD_TOKENS = 2**19
BLOCK_BYTES_PER_SHARD_TOKEN = 12


@dataclass(frozen=True)
class PitmanYorModel:
    """Sampled seatings for all n-grams of a corpus. ``totals`` holds the hot-context totals of each sample.

    ``branches`` and ``trunk`` hold one ``grams`` message per shard or bucket, and one ``seating`` message per sample.
    """

    prior: Prior
    lexicon: Lexicon
    layout: Layout
    branches: DataFrame
    trunk: DataFrame
    totals: Sequence[Seating]

    def save(self, run: Run) -> None:
        hot_contexts = self.layout.crowded
        metadata = {
            "prior": asdict(self.prior),
            "n_tokens": self.lexicon.n_tokens,
            "n_distinct": self.lexicon.n_distinct,
            "shard_tokens": self.layout.shard_tokens,
            "crowded": [
                values.tolist()
                for values in (
                    hot_contexts.keys,
                    hot_contexts.depths,
                    self.layout.spreads,
                )
            ],
            "totals": np.array(self.totals).tolist(),
        }
        run.write_json("model.json", metadata)
        run.write_all(
            lexicon=self.lexicon.buckets, branches=self.branches, trunk=self.trunk
        )

    @classmethod
    def load(cls, run: Run) -> "PitmanYorModel":
        metadata = run.read_json("model.json")
        keys, depths, spreads = map(
            np.array, metadata["crowded"], (np.uint64, np.int64, np.int64)
        )
        n_shards, n_buckets = count_shards_and_buckets(
            metadata["n_tokens"], metadata["shard_tokens"]
        )
        return cls(
            Prior(**metadata["prior"]),
            Lexicon(
                run.read("lexicon"),
                n_buckets,
                metadata["n_tokens"],
                metadata["n_distinct"],
            ),
            Layout(
                HotContexts(keys, depths),
                spreads,
                n_shards,
                n_buckets,
                metadata["shard_tokens"],
            ),
            run.read("branches"),
            run.read("trunk"),
            [Seating(*totals) for totals in np.array(metadata["totals"])],
        )


def fit_pitman_yor(
    docs: DataFrame,
    discounts: Sequence[float] = DISCOUNTS,
    strength: float = 1.0,
    burn_in: int = 2,
    n_samples: int = 3,
    seed: int = DEFAULT_SEED,
    shard_tokens: int = SHARD_TOKENS,
) -> PitmanYorModel:
    """Fit the model on the full ``text`` of every row, without vocabulary or n-gram pruning.

    The sampler is initialized with one table per dish, which is equivalent to interpolated Kneser-Ney. Each sweep
    resamples whole dishes, so few sweeps are needed: the first ``burn_in`` are discarded and the next ``n_samples`` are
    kept. Each task holds about ``shard_tokens`` tokens; increase it for terabyte-scale corpora, at a cost of about 400
    bytes of memory per token.

    Null text is treated as empty, and empty text yields a single end token. Duplicate rows are all counted, and other
    columns are ignored. An empty DataFrame produces a model that maps every word to the same unknown token.
    """
    if not discounts or not all(0 < discount < 1 for discount in discounts):
        raise ValueError(
            "there must be a discount strictly between 0 and 1 for each length of context"
        )
    if strength <= 0 or min(n_samples, shard_tokens) < 1 or min(burn_in, seed) < 0:
        raise ValueError(
            "strength, n_samples and shard_tokens must be positive, and burn_in and seed not negative"
        )
    texts = docs.selectExpr("string(text) AS text", "true AS tag")
    blocks = TokenBlocks.of(texts, BLOCK_BYTES_PER_SHARD_TOKEN * shard_tokens)
    n_shards, n_buckets = count_shards_and_buckets(blocks.n_tokens, shard_tokens)
    lexicon = Lexicon.count(blocks, n_buckets)
    encoded = lexicon.encode(blocks)
    release(blocks.table)

    prior = Prior(tuple(discounts), strength, 1 / (lexicon.n_distinct + 1))
    layout = Layout.survey(
        filter_by_kind(encoded, "ids"), len(discounts), blocks.n_tokens, shard_tokens
    )
    sampler = _GibbsSampler(prior, layout, seed)
    branches = materialize_stage(
        exchange_messages(
            sampler.open_branch,
            n_shards,
            forward(filter_by_kind(encoded, "ids"), sampler.send_ngrams),
        )
    )
    release(encoded)
    trunk = materialize_stage(
        exchange_messages(
            sampler.open_trunk, n_buckets, filter_by_kind(branches, "border")
        )
    )
    branch_ngrams = filter_by_kind(branches, "grams")
    trunk_ngrams = filter_by_kind(trunk, "grams")
    branch_franchises = filter_by_kind(branches, "franchise")
    trunk_franchises = filter_by_kind(trunk, "franchise")

    states = [(branches, trunk, _hot_context_totals(trunk, layout))]
    for sweep in range(1, burn_in + n_samples + 1):
        branches, trunk, totals = states[-1]
        prev_trunk = trunk_franchises.union(filter_by_kind(trunk, "seating"))
        trunk_probs = exchange_messages(
            partial(sampler.offer, sweep, totals), n_buckets, prev_trunk
        )
        prev_branches = branch_franchises.union(filter_by_kind(branches, "seating"))
        branches = materialize_stage(
            exchange_messages(
                partial(sampler.reseat_branch, sweep),
                n_shards,
                prev_branches.union(trunk_probs),
            )
        )
        trunk_inputs = prev_trunk.union(filter_by_kind(branches, "customers"))
        trunk = materialize_stage(
            exchange_messages(
                partial(sampler.reseat_trunk, sweep, totals), n_buckets, trunk_inputs
            )
        )
        if 1 < sweep <= burn_in + 1:
            release(*states[-1][:2])
        states.append((branches, trunk, _hot_context_totals(trunk, layout)))

    def union_samples(ngrams: DataFrame, stages: Sequence[DataFrame]) -> DataFrame:
        return materialize_stage(
            reduce(
                DataFrame.union,
                (filter_by_kind(stage, "seating") for stage in stages),
                ngrams,
            )
        )

    branches, trunk, totals = zip(*states[-n_samples:])
    model_dfs = union_samples(branch_ngrams, branches), union_samples(
        trunk_ngrams, trunk
    )
    release(*states[0][:2], *branches, *trunk)
    return PitmanYorModel(prior, lexicon, layout, *model_dfs, totals)


@dataclass(frozen=True)
class _GibbsSampler:
    """Executor-side sampling steps. A ``franchise`` message also carries the routing for its customer counts."""

    prior: Prior
    layout: Layout
    seed: int

    def send_ngrams(self, block: Message) -> Iterator[Message]:
        ngrams = build_ngrams(*block.arrays, len(self.prior.discounts))
        return scatter(
            self.layout.route(ngrams, block.address)[0],
            block.address,
            "occurrences",
            ngrams,
        )

    def open_branch(self, inbox: Inbox) -> Iterator[Message]:
        ngrams, inverse = factorize_ngrams(*inbox.joined("occurrences"))
        dish_index = DishIndex(
            self.layout.crowded, ngrams, counts := np.bincount(inverse)
        )
        seating = dish_index.franchise.at_single_tables()
        border_ngrams = dish_index.border_grams()
        sent_counts = np.zeros_like(dish_index.border)
        buckets, sent_counts[dish_index.is_live] = (
            self.layout.buckets(border_ngrams),
            seating.customers[dish_index.franchise.border],
        )
        yield Message(inbox.address, 0, "grams", [ngrams, counts])
        yield from scatter(
            buckets,
            inbox.address,
            "border",
            border_ngrams,
            dish_index.guests[dish_index.border],
            sent_counts,
        )
        if dish_index.is_live.any():
            yield Message(
                inbox.address,
                0,
                "franchise",
                [*dish_index.franchise, buckets[dish_index.is_live]],
            )
            yield Message(inbox.address, 0, "seating", seating)

    def open_trunk(self, inbox: Inbox) -> Iterator[Message]:
        """Initialize a trunk bucket, recording each branch's target dishes so later sweeps need not shuffle keys."""
        border_ngrams, external_customers, sent_counts = inbox.joined("border")
        ngrams, inverse = factorize_ngrams(border_ngrams)
        dish_index = DishIndex(self.layout.crowded, ngrams)
        dishes = dish_index.gram_dishes()[inverse]
        active_indices = np.flatnonzero(sent_counts)
        trunk = _with_external_customers(
            dish_index.franchise, dishes, external_customers
        )
        senders = np.repeat(*inbox.shares("border"))[active_indices]
        yield Message(inbox.address, 0, "grams", [ngrams])
        yield Message(
            inbox.address,
            0,
            "franchise",
            [*trunk, dishes[active_indices], np.stack(np.unique_counts(senders))],
        )
        yield from _emit_trunk_state(
            inbox.address,
            0,
            trunk,
            _with_external_customers(trunk, dishes, sent_counts).at_single_tables(),
        )

    def offer(self, sweep: int, totals: Seating, inbox: Inbox) -> Iterator[Message]:
        *fields, dishes, sender_counts = inbox.joined("franchise")
        sample, _ = self._trunk_draw(Franchise(*fields), sweep, totals, inbox)
        return split_into_messages(
            sender_counts,
            inbox.address,
            "chances",
            sample.chances[dishes].astype(np.float32),
        )

    def reseat_branch(self, sweep: int, inbox: Inbox) -> Iterator[Message]:
        *fields, buckets = inbox.joined("franchise")
        branch = Franchise(*fields)
        border_probs = np.empty(len(buckets))
        (border_probs[scatter_order(buckets)],) = inbox.joined("chances")
        rng = np.random.default_rng([self.seed, sweep, 1, inbox.address])
        sample = branch.draw(
            self.prior, Seating(*inbox.joined("seating")), border_probs, rng
        )
        seating = branch.reseated(self.prior, sample, rng)
        yield Message(inbox.address, sweep, "seating", seating)
        yield from scatter(
            buckets, inbox.address, "customers", seating.customers[branch.border]
        )

    def reseat_trunk(
        self, sweep: int, totals: Seating, inbox: Inbox
    ) -> Iterator[Message]:
        *fields, dishes, _ = inbox.joined("franchise")
        trunk = _with_external_customers(
            Franchise(*fields), dishes, *inbox.joined("customers")
        )
        seating = trunk.reseated(
            self.prior, *self._trunk_draw(trunk, sweep, totals, inbox)
        )
        return _emit_trunk_state(inbox.address, sweep, trunk, seating)

    def _trunk_draw(
        self, trunk: Franchise, sweep: int, totals: Seating, inbox: Inbox
    ) -> tuple[PosteriorSample, Generator]:
        """Sample the trunk's posterior. Seeding ensures reseating uses the same sample that the branches received."""
        rng, shared_rng = (
            np.random.default_rng([self.seed, sweep, *stream])
            for stream in ((2, inbox.address), (3,))
        )
        seating = Seating(*inbox.joined("seating"))
        return (
            trunk.draw(self.prior, seating, self.prior.base, rng, (totals, shared_rng)),
            rng,
        )


def _with_external_customers(
    trunk: Franchise, dishes: np.ndarray, customers: np.ndarray | int = 0
) -> Franchise:
    external_customers = trunk.guests.copy()
    np.add.at(external_customers, dishes, customers)
    return trunk._replace(guests=external_customers)


def _emit_trunk_state(
    bucket: int, sweep: int, trunk: Franchise, seating: Seating
) -> Iterator[Message]:
    yield Message(bucket, sweep, "seating", seating)
    yield Message(bucket, sweep, "totals", trunk.totals(seating))


def _hot_context_totals(trunk: DataFrame, layout: Layout) -> Seating:
    sums = TreeAggregator(filter_by_kind(trunk, "totals")).reduce(
        lambda rows: ((0, message.arrays) for message in iter_messages(rows))
    )
    return Seating(*sums.get(0, np.zeros((2, len(layout.crowded.keys)), np.int64)))
