"""Distributed word counting and id assignment, without collecting the vocabulary on a single machine.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. Words are identified by
64-bit hashes. Each block of texts looks up only its distinct words, so even a very frequent word costs just one
lookup per block.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from fairfold.llm.arrays import (
    SortedHashIndex,
    lengths_to_offsets,
    factorize,
    batch_slices,
)
from fairfold.llm.corpus import BLOCK_BYTES, ROW_OVERHEAD_BYTES, materialize_stage
from fairfold.llm.parcels import (
    Inbox,
    Message,
    split_into_messages,
    exchange_messages,
    forward,
    pack,
    scatter,
)
from fairfold.llm.texts import TextColumn, TextBuffer, iter_text_batches
from fairfold.operators.batches import ragged_array, spread

# Reserved ids: padding for shorter n-grams, the start-of-text marker, and out-of-vocabulary words.
NOTHING, START, UNKNOWN = range(3)
FIRST_WORD_ID = 3
END_TOKEN_HASH = 0
BATCH_BYTES = 2**19


@dataclass(frozen=True)
class TokenBlocks:
    """A materialized table with one row per block of whole texts: its ``words``, ``tokens`` and per-text ``tags``."""

    table: DataFrame
    n_blocks: int
    n_tokens: int

    @classmethod
    def of(cls, df: DataFrame, block_bytes: int = BLOCK_BYTES) -> "TokenBlocks":
        """Split rows of ``text`` and ``tag`` (of any type) into tokenized blocks within each partition."""

        def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            blocks = (
                batch[row_slice]
                for batch in batches
                for row_slice in batch_slices(
                    _estimate_row_bytes(batch["text"]), block_bytes
                )
            )
            for block_index, block in enumerate(blocks):
                block_key = {
                    "task": [TaskContext.get().partitionId()],
                    "turn": [block_index],
                }
                tags = ragged_array(np.array([len(block)]), block["tag"])
                yield pa.record_batch(
                    {**block_key, **_tokenize_block(block["text"]), "tags": tags}
                )

        tags_ddl = df.selectExpr("array(tag) AS tags").schema.toNullable().toDDL()
        schema = f"task bigint, turn bigint, n_tokens bigint, words binary, tokens binary, {tags_ddl}"
        table = materialize_stage(spread(df).mapInArrow(tokenize, schema))
        return cls(
            table, *table.selectExpr("count(*)", "nvl(sum(n_tokens), 0)").first()
        )

    def numbered(self) -> DataFrame:
        n_tasks = self.table.selectExpr("nvl(max(task), 0) + 1").first()[0]
        return self.table.selectExpr("*", f"int(turn * {n_tasks} + task) AS block")


@dataclass(frozen=True)
class Lexicon:
    """The distinct tokens of a corpus and their counts, hash-partitioned into ``buckets``.

    A token's id is derived from its bucket and its frequency rank in that bucket, so frequent tokens have small ids.
    """

    buckets: DataFrame
    n_buckets: int
    n_tokens: int
    n_distinct: int

    @classmethod
    def count(cls, blocks: TokenBlocks, n_buckets: int) -> "Lexicon":
        def aggregate_counts(inbox: Inbox) -> Iterator[Message]:
            hashes, counts = inbox.joined("words")
            hashes, inverse = np.unique(hashes, return_inverse=True)
            counts = np.bincount(inverse, counts).astype(np.int64)
            order = np.argsort(-counts, kind="stable")
            yield Message(
                inbox.address, inbox.address, "lexicon", [hashes[order], counts[order]]
            )

        buckets = materialize_stage(
            exchange_messages(
                aggregate_counts,
                n_buckets,
                _bucket_block_words(blocks.numbered(), n_buckets),
            )
        )
        return cls(
            buckets,
            n_buckets,
            blocks.n_tokens,
            buckets.selectExpr("nvl(sum(size), 0)").first()[0],
        )

    def encode(self, blocks: TokenBlocks) -> DataFrame:
        """Encode the tokens as ids and return a materialized table with two messages per block.

        ``ids`` contains the id of every token and the token count of each text. ``unigram`` contains each text's
        token count, in-vocabulary token count, and log10 unigram probability with add-0.5 smoothing.
        """
        n_buckets = self.n_buckets
        smoothed_total = self.n_tokens + 0.5 * (self.n_distinct + 1)

        def look_up_words(inbox: Inbox) -> Iterator[Message]:
            empty = [np.zeros(0, np.uint64), np.zeros(0, np.int64)]
            (query_hashes, _), (hashes, counts) = (
                inbox.joined("words") or empty,
                inbox.joined("lexicon") or empty,
            )
            ranks = SortedHashIndex(hashes).find(query_hashes).astype(np.int64)
            ids = np.where(
                ranks < 0, UNKNOWN, FIRST_WORD_ID + ranks * n_buckets + inbox.address
            )
            return split_into_messages(
                inbox.shares("words"),
                inbox.address,
                "entries",
                ids,
                np.append(counts, 0)[ranks],
            )

        def encode_block(inbox: Inbox) -> Iterator[Message]:
            (codes, lengths), (ids, counts) = inbox.joined("tokens"), inbox.joined(
                "entries"
            )
            yield Message(inbox.address, inbox.address, "ids", [ids[codes], lengths])
            word_stats = np.sign(counts), np.log10((counts + 0.5) / smoothed_total)
            sums = [
                np.add.reduceat(values[codes], lengths_to_offsets(lengths)[:-1])
                for values in word_stats
            ]
            yield Message(inbox.address, inbox.address, "unigram", [lengths, *sums])

        blocks_df = blocks.numbered()
        responses = exchange_messages(
            look_up_words,
            n_buckets,
            _bucket_block_words(blocks_df, n_buckets).union(self.buckets),
        )
        return materialize_stage(
            exchange_messages(
                encode_block,
                blocks.n_blocks,
                _to_messages(blocks_df, "tokens").union(responses),
            )
        )


def _estimate_row_bytes(texts: TextColumn) -> np.ndarray:
    return (
        np.asarray(pc.binary_length(texts).fill_null(0), np.int64) + ROW_OVERHEAD_BYTES
    )


def _hash_tokens(column: TextColumn) -> tuple[np.ndarray, np.ndarray]:
    texts = TextBuffer(pc.ascii_lower(column))
    words = texts.words()
    return (
        np.insert(
            texts.hashes(words.starts, words.ends), words.bounds[1:], END_TOKEN_HASH
        ),
        np.diff(words.bounds) + 1,
    )


def _tokenize_block(column: TextColumn) -> dict[str, list]:
    """Dictionary-encode a block: return its sorted distinct hashes with counts, and its tokens as indices into them."""
    hashes, lengths = map(
        np.concatenate, zip(*map(_hash_tokens, iter_text_batches(column, BATCH_BYTES)))
    )
    distinct, codes = factorize(hashes)
    return {
        "n_tokens": [len(codes)],
        "words": [pack([distinct, np.bincount(codes)])],
        "tokens": [pack([codes, lengths])],
    }


def _to_messages(blocks_df: DataFrame, kind: str) -> DataFrame:
    return blocks_df.selectExpr(
        "block AS address",
        "block AS sender",
        f"'{kind}' AS kind",
        "n_tokens AS size",
        f"{kind} AS data",
    )


def _bucket_block_words(blocks_df: DataFrame, n_buckets: int) -> DataFrame:
    """Route each block's words to their buckets. Buckets are ascending hash ranges, so responses stay in order."""

    def route_to_buckets(message: Message) -> Iterator[Message]:
        return scatter(
            (message.arrays[0] >> 32) * n_buckets >> 32,
            message.address,
            "words",
            *message.arrays,
        )

    return forward(_to_messages(blocks_df, "words"), route_to_buckets)
