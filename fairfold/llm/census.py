"""Count hashed features across a corpus and return the counts of duplicated features to each block.

Most shingles or substrings in a corpus occur once, and verifying that dominates the cost of exact deduplication.
Here it takes about four shuffled bytes per feature: each block sends its distinct features, packed into arrays, to
the buckets that aggregate them, and receives counts only for the duplicates. A feature that appears in every
document is sent once per block. The arrays get shorter as the number of blocks grows, so a multi-terabyte corpus
should use larger blocks; in the worst case a feature costs one shuffled row.

A feature's key is its bucket plus 32 more hash bits. There are as many buckets as blocks, so at any corpus size
about one feature in 3,000 collides with another. Counts may therefore be overestimated but never underestimated,
and all occurrences of a feature get the same result.
"""

from collections.abc import Callable, Iterator
from operator import attrgetter
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fairfold.llm.arrays import SortedHashIndex, batch_slices, runs
from fairfold.llm.corpus import Blocks
from fairfold.llm.texts import to_byte_strings

MAX_COUNT = 2**16 - 1
# Blocks are processed in batches so that the working arrays stay in the CPU cache and their memory is reused.
BATCH_BYTES = 2**19
MESSAGE_SCHEMA = "block int, bucket int, keys binary, counts binary, marks binary"


class Features(NamedTuple):
    """Feature occurrences in a batch of rows: a 64-bit hash and an optional 32-bit mark each, plus extra metadata."""

    hashes: np.ndarray
    details: Any
    marks: np.ndarray | None = None


class FeatureCounts(NamedTuple):
    """For each occurrence, its feature's count capped at ``MAX_COUNT`` and, if duplicated, its minimum mark."""

    counts: np.ndarray
    marks: np.ndarray | None


def map_with_feature_counts(
    blocks: Blocks,
    extract_features: Callable[[pa.Table], Features],
    map_batch: Callable[[pa.Table, Features, FeatureCounts], pa.Table],
    schema: str,
    hashes_to_count: Callable[[Features], np.ndarray] = attrgetter("hashes"),
) -> DataFrame:
    """Count the output of ``extract_features`` over all rows, then apply ``map_batch`` to the rows and their counts.

    Both callbacks receive one batch of rows at a time. If there are no marks, ``hashes_to_count`` selects the hashes
    that contribute to the counts.
    """
    n_buckets = blocks.count

    def to_keys(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 32) * n_buckets >> 32 << 32 | hashes & 0xFFFFFFFF

    def count_block(block: pa.Table) -> pa.Table:
        keys, marks = zip(
            *(
                (to_keys(hashes_to_count(features)), features.marks)
                for features in map(extract_features, _split_block(block))
            )
        )
        keys = np.concatenate(keys)
        if marks[0] is None:
            keys.sort()
            (starts, counts), marks = runs(keys), None
        else:
            order = np.argsort(keys)
            keys = keys[order]
            starts, counts = runs(keys)
            marks = np.minimum.reduceat(np.concatenate(marks)[order], starts)
        return _pack_messages(
            np.full(len(starts), block["block"][0].as_py(), np.int32),
            keys[starts],
            counts,
            marks,
        )

    def apply_counts(block: pa.Table, parcels: pa.Table) -> pa.Table:
        _, keys, counts, marks = _unpack_messages(parcels)
        duplicate_index = SortedHashIndex(keys)
        counts = np.append(counts, np.uint16(1))
        marks = np.append(marks, np.uint32(0))
        results = []
        for batch in _split_block(block):
            features = extract_features(batch)
            positions = duplicate_index.find(to_keys(features.hashes))
            results.append(
                map_batch(
                    batch,
                    features,
                    FeatureCounts(
                        counts[positions],
                        None if features.marks is None else marks[positions],
                    ),
                )
            )
        return pa.concat_tables(results)

    partial_counts = (
        blocks.rows.groupBy("block")
        .applyInArrow(count_block, MESSAGE_SCHEMA)
        .repartitionById(blocks.n_tasks, "bucket")
    )
    global_counts = (
        partial_counts.groupBy("bucket")
        .applyInArrow(_reduce_bucket, MESSAGE_SCHEMA)
        .repartitionById(blocks.n_tasks, "block")
    )
    return (
        blocks.rows.groupBy("block")
        .cogroup(global_counts.groupBy("block"))
        .applyInArrow(apply_counts, schema)
    )


def _split_block(block: pa.Table) -> Iterator[pa.Table]:
    return (
        block[batch_slice]
        for batch_slice in batch_slices(
            pc.binary_length(block["text"]).to_numpy(), BATCH_BYTES
        )
    )


def _reduce_bucket(parcels: pa.Table) -> pa.Table:
    """Sum the counts in one bucket and route each duplicated feature back to the blocks that contain it."""
    block_ids, keys, counts, marks = _unpack_messages(parcels)
    sorted_entries = np.sort(keys << 32 | np.arange(len(keys), dtype=np.uint64))
    order = sorted_entries.astype(np.uint32)
    starts, lengths = runs(sorted_entries >> 32)
    totals = np.add.reduceat(counts[order], starts, dtype=np.int64)
    counts[order] = np.repeat(np.minimum(totals, MAX_COUNT), lengths)
    if len(marks):
        marks[order] = np.repeat(np.minimum.reduceat(marks[order], starts), lengths)
    duplicates = np.flatnonzero(counts > 1)
    return _pack_messages(
        block_ids[duplicates],
        keys[duplicates],
        counts[duplicates],
        marks[duplicates] if len(marks) else None,
    )


def _pack_messages(
    block_ids: np.ndarray,
    keys: np.ndarray,
    counts: np.ndarray,
    marks: np.ndarray | None,
) -> pa.Table:
    buckets = (keys >> 32).astype(np.int32)
    starts, lengths = runs(block_ids, buckets)

    def encode_column(values: np.ndarray) -> pa.Array:
        return pa.array(
            [
                values[start:end].tobytes()
                for start, end in zip(starts, starts + lengths)
            ],
            pa.binary(),
        )

    return pa.table(
        {
            "block": block_ids[starts],
            "bucket": buckets[starts],
            "keys": encode_column(keys.astype("<u4")),
            "counts": encode_column(np.minimum(counts, MAX_COUNT).astype("<u2")),
            "marks": encode_column(
                np.empty(0) if marks is None else marks.astype("<u4")
            ),
        }
    )


def _unpack_messages(
    parcels: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    def decode_column(name: str, dtype: str) -> np.ndarray:
        return np.frombuffer(bytearray().join(to_byte_strings(parcels[name])), dtype)

    lengths = np.array(
        [len(counts) // 2 for counts in to_byte_strings(parcels["counts"])], np.int64
    )
    keys = np.repeat(
        parcels["bucket"].to_numpy().astype(np.uint64) << 32, lengths
    ) | decode_column("keys", "<u4")
    return (
        np.repeat(parcels["block"].to_numpy(), lengths),
        keys,
        decode_column("counts", "<u2"),
        decode_column("marks", "<u4"),
    )
