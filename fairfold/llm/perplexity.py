"""Score texts with a hierarchical Pitman-Yor model that is too large to fit on a single machine.

Each token's n-gram is routed to the shard that holds its context. The shard queries the trunk for the distinct hot
parts of its n-grams, refines the returned probabilities with its own restaurants, and emits one partial sum per text.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairfold.functions.columns import named_exprs, quoted
from fairfold.llm.arrays import (
    lengths_to_offsets,
    factorize,
    lengths_to_row_indices,
    runs,
)
from fairfold.llm.context_layout import Layout, build_ngrams, representative_indices
from fairfold.llm.corpus import materialize_stage
from fairfold.llm.menus import (
    DishIndex,
    context_keys,
    truncate_contexts,
    extend_context_keys,
)
from fairfold.llm.parcels import (
    Inbox,
    Message,
    split_into_messages,
    exchange_messages,
    forward,
    gather,
    filter_by_kind,
    iter_messages,
    scatter,
    scatter_order,
)
from fairfold.llm.pitman_yor import BLOCK_BYTES_PER_SHARD_TOKEN, PitmanYorModel
from fairfold.llm.restaurants import Prior, Seating
from fairfold.llm.word_ids import TokenBlocks
from fairfold.operators.batches import ragged_array
from fairfold.operators.lookup import LookupTable
from fairfold.session import get_shuffle_partitions
from fairfold.sources.scratch import release, scratch_scope

SCORE_FIELDS = {
    "n_tokens": "bigint",
    "n_known": "bigint",
    "base_score": "double",
    "score": "double",
}
# A shard that receives over this many times its share of tokens is replicated. Each replica serves a subset of blocks.
MAX_LOAD = 3
# Shards are processed in at most this many waves, so that only a fraction of the n-grams is on disk at a time.
TASK_WAVES = 3
# Log probabilities are summed as integers in this unit, so the sum does not depend on how tokens were partitioned.
LOG_PROB_RESOLUTION = 2**-24


def score_texts(docs: DataFrame, model: PitmanYorModel) -> DataFrame:
    """Score each row's full ``text`` with the model, replacing that column with the score columns.

    ``n_tokens`` counts the words plus the end token, and ``n_known`` counts those seen in training. ``score`` is the
    text's log10 probability, with each token's probability averaged over the sampled seatings, and ``perplexity`` is
    ``10 ** (-score / n_tokens)``. ``base_score`` is the log10 probability under a unigram model with add-0.5 smoothing.
    All out-of-vocabulary words are treated as one additional vocabulary entry.

    A null text is treated as empty and scored as a single end token. Only ``text`` is read, so nulls in other columns
    have no effect. Identical texts get identical scores, duplicate rows are preserved, and empty input gives empty
    output. The five new columns overwrite existing columns of the same name, and all other columns are preserved. To
    keep the text, copy it to another column first.
    """
    spark, layout = docs.sparkSession, model.layout
    scorer = _Scorer(model.prior, layout, model.totals)
    passthrough_cols = [
        quoted(name) for name in docs.drop("text", *SCORE_FIELDS, "perplexity").columns
    ]
    rows = docs.selectExpr(
        "string(text) AS text",
        f"struct({', '.join([*passthrough_cols, 'true AS text'])}) AS tag",
    )

    with scratch_scope(spark) as keep:
        blocks = TokenBlocks.of(rows, BLOCK_BYTES_PER_SHARD_TOKEN * layout.shard_tokens)
        encoded = model.lexicon.encode(blocks)
        tags = materialize_stage(blocks.numbered().select("block", "tags"))
        release(blocks.table)

        loads = (
            filter_by_kind(encoded, "ids")
            .mapInArrow(scorer.loads, "address int, load bigint")
            .groupBy("address")
        )
        replica_counts = loads.agg(
            *named_exprs(
                n_copies=f"int(ceil(sum(load) / {MAX_LOAD * layout.shard_tokens}))"
            )
        )
        replicated_shards = LookupTable(
            replica_counts.filter("n_copies > 1"), ["address"]
        )

        def route_to_replicas(messages: DataFrame, replica_sql: str) -> DataFrame:
            assigned = (
                replicated_shards.attach(messages, "left")
                .na.fill(1, "n_copies")
                .withColumn("copy_no", F.expr(replica_sql))
            )
            return assigned.withColumn(
                "address", F.expr(f"address + {layout.n_shards} * copy_no")
            )[messages.columns]

        partial_sums = []
        n_groups = max(
            layout.n_shards, math.ceil(blocks.n_tokens / layout.shard_tokens)
        )
        shards_per_wave = max(
            math.ceil(layout.n_shards / TASK_WAVES), get_shuffle_partitions(spark)
        )
        for first_shard in range(0, layout.n_shards, shards_per_wave):
            shards = range(first_shard, first_shard + shards_per_wave)
            occurrences = forward(
                filter_by_kind(encoded, "ids"), partial(scorer.send_ngrams, shards)
            )
            occurrences = route_to_replicas(
                occurrences, "int(pmod(xxhash64(sender), n_copies))"
            )
            branches = model.branches.filter(
                F.col("address").between(shards[0], shards[-1])
            )
            branches = route_to_replicas(branches, "explode(sequence(0, n_copies - 1))")
            responses = exchange_messages(
                scorer.answer,
                layout.n_buckets,
                exchange_messages(scorer.ask, n_groups, occurrences).union(model.trunk),
            )
            partial_sums.append(
                materialize_stage(
                    exchange_messages(
                        scorer.refine, n_groups, occurrences, branches.union(responses)
                    )
                )
            )

        fields = ", ".join(
            f"{name} {sql_type}" for name, sql_type in SCORE_FIELDS.items()
        )
        partial_scores = reduce(
            DataFrame.union, partial_sums, filter_by_kind(encoded, "unigram")
        )
        scores = gather(
            _sum_block_scores,
            f"block int, scores array<struct<{fields}>>",
            blocks.n_blocks,
            partial_scores,
        )
        scored = (
            tags.join(scores.hint("merge"), "block")
            .selectExpr("inline(arrays_zip(tags, scores))")
            .selectExpr(
                "tags.*",
                "scores.*",
                "pow(10, -scores.score / scores.n_tokens) AS perplexity",
            )
        )
        return keep(materialize_stage(scored.drop("text")))


@dataclass(frozen=True)
class _Scorer:
    """The scoring steps that run on the executors."""

    prior: Prior
    layout: Layout
    totals: Sequence[Seating]

    def loads(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (message for batch in batches for message in iter_messages(batch)):
            shards, _ = self.layout.route(
                build_ngrams(*block.arrays, len(self.prior.discounts)), block.address
            )
            yield pa.record_batch(
                pa.array(shards).value_counts().flatten(), ["address", "load"]
            )

    def send_ngrams(self, wave: range, block: Message) -> Iterator[Message]:
        ngrams = build_ngrams(*block.arrays, len(self.prior.discounts))
        shards, depths = self.layout.route(ngrams, block.address)
        in_wave = np.flatnonzero((shards >= wave.start) & (shards < wave.stop))
        payload = (
            ngrams.take(in_wave, axis=1),
            depths[in_wave],
            lengths_to_row_indices(block.arrays[1])[in_wave],
        )
        return scatter(shards[in_wave], block.address, "occurrences", *payload)

    def ask(self, inbox: Inbox) -> Iterator[Message]:
        queries, _ = _factorize_hot_ngrams(*inbox.joined("occurrences")[:2])
        return scatter(
            self.layout.buckets(queries), inbox.address, "questions", queries
        )

    def answer(self, inbox: Inbox) -> Iterator[Message]:
        for queries in inbox.joined("questions"):
            trunk, seatings = self._part(inbox)
            probs = np.full((len(self.totals), queries.shape[1]), self.prior.base)
            trunk.refine(self.prior, list(zip(seatings, self.totals)), queries, probs)
            yield from split_into_messages(
                inbox.shares("questions"),
                inbox.address,
                "answers",
                np.log(probs).astype(np.float32),
            )

    def refine(self, inbox: Inbox) -> Iterator[Message]:
        if not (occurrences := inbox.joined("occurrences")):
            return
        ngrams, depths, text_ids = occurrences
        queries, query_idx = _factorize_hot_ngrams(ngrams, depths)
        response_idx = representative_indices(
            scatter_order(self.layout.buckets(queries)), queries.shape[1]
        )
        probs = np.exp(*inbox.joined("answers"), dtype=np.float64).take(
            response_idx[query_idx], axis=1
        )
        if inbox.shares("grams").size:
            branch, seatings = self._part(inbox)
            branch.refine(
                self.prior,
                [(seating, branch.franchise.totals(seating)) for seating in seatings],
                ngrams,
                probs,
            )

        senders, sizes = inbox.shares("occurrences")
        starts, _ = runs(lengths_to_row_indices(sizes), text_ids)
        costs = np.add.reduceat(
            np.rint(np.log10(probs.mean(axis=0)) / -LOG_PROB_RESOLUTION).astype(
                np.int64
            ),
            starts,
        )
        splits = senders, np.diff(np.searchsorted(starts, lengths_to_offsets(sizes)))
        yield from split_into_messages(
            splits, inbox.address, "costs", text_ids[starts], costs
        )

    def _part(self, inbox: Inbox) -> tuple[DishIndex, list[Seating]]:
        """Load a model partition and its sampled seatings. Training may have left it with no dishes or no seatings."""
        stored = inbox.joined("grams") or [
            np.zeros((len(self.prior.discounts), 0), np.int64)
        ]
        samples = inbox.each("seating") or [np.zeros((2, 0), np.int64)] * len(
            self.totals
        )
        return DishIndex(self.layout.crowded, *stored), [
            Seating(*sample) for sample in samples
        ]


def _factorize_hot_ngrams(
    ngrams: np.ndarray, depths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Truncate each n-gram to its longest hot context, and return the distinct results and the inverse indices."""
    contexts = context_keys(ngrams[: depths.max() + 1])[depths, np.arange(len(depths))]
    keys, inverse = factorize(extend_context_keys(contexts, ngrams[0]))
    unique_idx = representative_indices(inverse, len(keys))
    return (
        truncate_contexts(ngrams.take(unique_idx, axis=1), depths[unique_idx]),
        inverse,
    )


def _sum_block_scores(inbox: Inbox) -> pa.Table:
    unigram = inbox.joined("unigram")
    costs = np.zeros(len(unigram[0]), np.int64)
    np.add.at(costs, *inbox.joined("costs"))
    scores = pa.record_batch(
        [*unigram, -costs * LOG_PROB_RESOLUTION], list(SCORE_FIELDS)
    ).to_struct_array()
    return pa.table(
        {
            "block": np.array([inbox.address], np.int32),
            "scores": ragged_array([len(scores)], scores),
        }
    )
