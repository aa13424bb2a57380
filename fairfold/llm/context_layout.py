"""Partition the contexts of an n-gram model so that each task processes a bounded share of the corpus.

A context that precedes few tokens is assigned to a single *shard*, along with all longer contexts that extend it. The
rest are *hot* contexts: the empty context, the most frequent words, and any phrase that dominates the corpus. Their
counts (restaurants, in Chinese restaurant process terms) are partitioned by word across *buckets*, and the children
of each hot context are spread over a number of shards proportional to its token count. A bucket therefore receives
only a few updates per shard for any one word.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fairfold.functions.columns import named_exprs
from fairfold.llm.arrays import lengths_to_offsets, factorize, mix64, ranges, runs
from fairfold.llm.menus import HotContexts, context_keys, extend_context_keys
from fairfold.llm.parcels import iter_messages
from fairfold.llm.texts import HASH_BATCH_SIZE
from fairfold.llm.word_ids import START

# A context is hot once its count reaches this fraction of a shard's tokens.
HOT_CONTEXT_FRACTION = 1 / 4
# It must also precede at least 1 / MAX_HOT_CONTEXTS of all tokens, which caps the contexts collected per length.
MAX_HOT_CONTEXTS = 2**20
SHARDS_PER_BUCKET = 4


def count_shards_and_buckets(n_tokens: int, shard_tokens: int) -> tuple[int, int]:
    """Return the number of shards and the number of buckets for a corpus."""
    n_shards = max(1, math.ceil(n_tokens / shard_tokens))
    return n_shards, math.ceil(n_shards / SHARDS_PER_BUCKET)


def build_ngrams(token_ids: np.ndarray, lengths: np.ndarray, order: int) -> np.ndarray:
    """Return the n-gram ending at each token, for concatenated texts of the given lengths."""
    ngrams = np.empty((order, len(token_ids)), np.int64)
    for lag, words in enumerate(ngrams):
        words[lag:] = token_ids[: max(len(token_ids) - lag, 0)]
        words[ranges(lengths_to_offsets(lengths)[:-1], np.minimum(lengths, lag))] = (
            START
        )
    return ngrams


def factorize_ngrams(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams and the index of each input n-gram among them."""
    keys = np.zeros(ngrams.shape[1], np.int64)
    for words in ngrams:
        radix = int(words.max()) + 1
        if (int(keys.max()) + 1) * radix * len(keys) >= 2**63:
            keys = factorize(keys)[1]
        keys = keys * radix + words
    keys, codes = factorize(keys)
    return ngrams.take(representative_indices(codes, len(keys)), axis=1), codes


def representative_indices(codes: np.ndarray, n_codes: int) -> np.ndarray:
    """Return the index of one occurrence of each code in ``0 .. n_codes - 1``."""
    positions = np.empty(n_codes, np.int64)
    positions[codes] = np.arange(len(codes))
    return positions


@dataclass(frozen=True)
class Layout:
    """The hot contexts (``crowded``) and the number of consecutive shards each one's children span (``spreads``)."""

    crowded: HotContexts
    spreads: np.ndarray
    n_shards: int
    n_buckets: int
    shard_tokens: int

    @classmethod
    def survey(
        cls, blocks: DataFrame, order: int, n_tokens: int, shard_tokens: int
    ) -> "Layout":
        """Build a layout by detecting the hot contexts in packed blocks of token ids.

        Each block emits only the contexts whose local frequency reaches the corpus-wide frequency of a hot context.
        Any context is then undercounted by less than the threshold, so all contexts at twice the threshold are found.
        """
        threshold = max(
            HOT_CONTEXT_FRACTION * shard_tokens, n_tokens / MAX_HOT_CONTEXTS
        )

        def count_frequent_contexts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in (
                message for batch in batches for message in iter_messages(batch)
            ):
                for depth, keys in enumerate(
                    np.sort(context_keys(build_ngrams(*block.arrays, order))[1:]),
                    start=1,
                ):
                    starts, counts = runs(keys)
                    frequent = np.flatnonzero(
                        counts >= threshold * len(keys) / n_tokens
                    )
                    columns = (
                        keys[starts[frequent]].view(np.int64),
                        np.full(len(frequent), depth),
                        counts[frequent],
                    )
                    yield pa.record_batch(list(columns), ["key", "depth", "count"])

        partial_counts = blocks.mapInArrow(
            count_frequent_contexts, "key bigint, depth bigint, count bigint"
        )
        hot_counts = (
            partial_counts.groupBy("key", "depth")
            .agg(*named_exprs(count="sum(count)"))
            .filter(f"count >= double({threshold})")
        )
        table = hot_counts.toArrow()
        sort_order = np.argsort(table["key"].to_numpy().view(np.uint64))
        keys, depths, counts = (
            column.to_numpy()[sort_order] for column in table.columns
        )
        n_shards, n_buckets = count_shards_and_buckets(n_tokens, shard_tokens)
        hot_contexts = HotContexts(
            np.append(0, keys).view(np.uint64), np.append(0, depths)
        )
        return cls(
            hot_contexts,
            np.append(n_shards, np.ceil(counts / threshold)).astype(int),
            n_shards,
            n_buckets,
            shard_tokens,
        )

    def route(self, ngrams: np.ndarray, block_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard of each n-gram and the length of its longest hot context.

        An n-gram whose full context is hot does not depend on any shard's state, so it is salted by its block id.
        """
        batches = np.split(
            ngrams, range(HASH_BATCH_SIZE, ngrams.shape[1], HASH_BATCH_SIZE), axis=1
        )
        shard_offsets = lengths_to_offsets(self.spreads)
        return tuple(
            map(
                np.concatenate,
                zip(
                    *(self._route(batch, block_id, shard_offsets) for batch in batches)
                ),
            )
        )

    def buckets(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the bucket that holds the counts of each n-gram's word for all hot contexts."""
        return _fast_mod(ngrams[0], self.n_buckets)

    def _route(
        self, ngrams: np.ndarray, block_id: int, shard_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        depths = np.zeros(ngrams.shape[1], np.int8)
        context_indices = np.zeros(ngrams.shape[1], np.int64)
        salts = np.zeros(ngrams.shape[1], np.uint64)
        active = np.arange(ngrams.shape[1])
        for depth in range(1, len(ngrams)):
            salts[active] = keys = extend_context_keys(
                salts[active], ngrams[depth, active]
            )
            positions = self.crowded.index.find(keys)
            hits = np.flatnonzero(positions >= 0)
            active = active[hits]
            depths[active], context_indices[active] = depth, positions[hits]
        salts[active] = mix64(np.array([block_id]))
        salt_offsets = (salts >> 33).view(np.int64) * self.spreads[
            context_indices
        ] >> 31
        return (
            _fast_mod(shard_offsets[context_indices] + salt_offsets, self.n_shards),
            depths,
        )


def _fast_mod(values: np.ndarray, divisor: int) -> np.ndarray:
    """Compute ``values % divisor`` using floor division, which is much faster in NumPy for a constant divisor."""
    return (values - values // divisor * divisor).astype(np.int32)
