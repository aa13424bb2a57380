"""Exact substring deduplication across documents, using Burrows-Wheeler transforms (BWT) of bounded-size shards.

A whole corpus is too large for one BWT, so the text is partitioned such that identical windows share a shard:

1. Every window of ``min_length`` bytes selects an *anchor*, a substring determined only by the window's content.
2. Anchors are counted across the corpus. A window with a unique anchor cannot be a duplicate. Every other anchor
   gets a partition key (``home``) that identifies a short section of one document containing it, so adjacent
   windows are shuffled as one *fragment*. A hot anchor would skew its partition, so its windows go through a second
   counting pass in which each window is its own anchor.
3. Identical fragments are deduplicated. Each shard computes the BWT of its fragments, finds the suffixes with a
   common prefix of ``min_length`` bytes, and reports the earliest document containing each window.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairfold.llm import bwt
from fairfold.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    batch_slices,
    ranges,
    lengths_to_row_indices,
    runs,
)
from fairfold.llm.census import FeatureCounts, Features, map_with_feature_counts
from fairfold.llm.corpus import (
    BLOCK_BYTES,
    Blocks,
    digest,
    group_without_coalescing,
    materialize_stage,
)
from fairfold.llm.spans import SPANS_TYPE, Span, remove_spans, merge_spans, outside
from fairfold.llm.texts import LANE_BYTES, LANE_MASKS, TextBuffer
from fairfold.session import get_shuffle_partitions
from fairfold.sources.scratch import release

# Each partition key (``home``) receives at most about SECTION_BYTES * CROWDED_ANCHOR bytes.
SECTION_BYTES = 256
CROWDED_ANCHOR = 8192
SHARD_BYTES = 8 * 2**20
TRANSFORM_BYTES = 2**17
MAX_LENGTH = 2**15
NO_DOCUMENT = np.iinfo(np.int64).max
FRAGMENT_SCHEMA = (
    "doc_id bigint, text_key bigint, start int, end int, home bigint, content binary"
)
IS_HOT_ANCHOR_SQL = "home IS NULL AND content IS NOT NULL"


class WindowRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor: row index in the block, start offset and window count."""

    rows: np.ndarray
    starts: np.ndarray
    n_windows: np.ndarray


def remove_repeated_bytes(
    docs: DataFrame,
    min_length: int = 50,
    whole_characters: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove substrings of at least ``min_length`` bytes that also occur in a document with a smaller ``doc_id``.

    Every row is returned with ``kept`` (the remaining UTF-8 bytes) and ``removed`` (maximal half-open byte spans).
    Matches are exact, never cross document boundaries, and are computed on the original input. With
    ``whole_characters``, spans are expanded to character boundaries, so ``kept`` is valid UTF-8.

    Null text is treated as empty, and long texts are never truncated. Rows with the same id are not deduplicated
    against each other, so duplicate rows get identical results. Rows with a null id are excluded from matching.
    Empty input returns no rows. The new columns overwrite any with the same names; all other columns are preserved.
    """
    if not LANE_BYTES <= min_length <= MAX_LENGTH:
        raise ValueError(f"min_length must be from {LANE_BYTES} to {MAX_LENGTH}")
    extract = partial(_extract_fragments, min_length, CROWDED_ANCHOR)
    fragments = materialize_stage(
        map_with_feature_counts(
            Blocks.of(docs, block_bytes),
            partial(_minimizer_anchors, min_length),
            extract,
            FRAGMENT_SCHEMA,
        )
    )
    materialized = [fragments]
    key_cols = ("doc_id", "text_key")
    hot_fragments = fragments.filter(IS_HOT_ANCHOR_SQL).selectExpr(
        *key_cols, "start", "content AS text"
    )
    if not hot_fragments.isEmpty():
        materialized.append(
            materialize_stage(
                map_with_feature_counts(
                    Blocks.deal(hot_fragments, block_bytes),
                    partial(_window_anchors, min_length),
                    extract,
                    FRAGMENT_SCHEMA,
                )
            )
        )
        fragments = fragments.filter(f"NOT ({IS_HOT_ANCHOR_SQL})").union(
            materialized[-1]
        )
    # Any fragment that is still hot is a single window, so its copies are deduplicated into one row below.
    candidates = fragments.filter("content IS NOT NULL").withColumn(
        "home", F.coalesce("home", F.xxhash64("content"))
    )

    total_bytes = candidates.selectExpr("sum(end - start)").first()[0] or 0
    n_shards = max(
        math.ceil(total_bytes / SHARD_BYTES),
        4 * get_shuffle_partitions(docs.sparkSession),
    )
    distinct_fragments = (
        candidates.groupBy("home", "content")
        .agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
        .selectExpr(
            "*",
            f"{digest('content')} AS piece",
            f"pmod(xxhash64(home), {n_shards}) AS shard",
        )
    )
    matches = group_without_coalescing(distinct_fragments, "shard").applyInArrow(
        lambda shard: _search_shard(shard, min_length),
        "piece binary, skip int, length int, earliest_doc bigint",
    )
    spans = materialize_stage(
        candidates.selectExpr(*key_cols, "start", f"{digest('content')} AS piece")
        .join(matches, "piece")
        .filter("earliest_doc < doc_id")
        .selectExpr(*key_cols, "start + skip AS start", "start + skip + length AS end")
        .unionByName(
            fragments.filter("content IS NULL").select(*key_cols, "start", "end")
        )
    )
    release(*materialized)
    return remove_spans(
        docs,
        spans,
        partial(_cut, whole_characters),
        f"kept binary, removed {SPANS_TYPE}",
    )


def _minimizer_anchors(min_length: int, block: pa.Table) -> Features:
    """Select an anchor for every window using mod-minimizers (Groot Koerkamp and Pibiri, 2024).

    The anchor starts at the offset, modulo ``n_offsets``, of the window's seven- or eight-byte seed with the
    smallest hash. For 50-byte windows this gives 29-byte anchors that change only about every 15 windows.
    """
    texts = TextBuffer(block["text"])
    n_offsets = (min_length - 6) // 2
    n_seeds = 2 * n_offsets
    n_windows = max(len(texts.data) - min_length + 1, 0)
    positions = np.arange(2**16, dtype=np.uint32)
    starts, anchors = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for batch_start in range(0, n_windows, len(positions) - n_seeds + 1):
        seeds = texts.lanes[
            batch_start : min(batch_start + len(positions), n_windows + n_seeds - 1)
        ]
        seeds = (seeds & LANE_MASKS[min_length - n_seeds + 1]) * GOLDEN_GAMMA >> 48
        min_positions = (
            _sliding_minimum(
                seeds.astype(np.uint32) << 16 | positions[: len(seeds)], n_seeds
            )
            & 0xFFFF
        )
        anchor_positions = min_positions - (
            min_positions - positions[: len(min_positions)] >= n_offsets
        ) * np.uint32(n_offsets)
        run_starts, _ = runs(anchor_positions)
        starts.append(batch_start + run_starts)
        anchors.append(batch_start + anchor_positions[run_starts].astype(np.int64))

    starts, anchors = np.concatenate(starts), np.concatenate(anchors)
    rows = texts.owners(anchors)
    stops = np.minimum(
        np.append(starts, n_windows)[1:], texts.bounds[rows + 1] - min_length + 1
    )
    starts = np.maximum(starts, texts.bounds[rows])
    rows, starts, stops, anchors = (
        column[starts < stops] for column in (rows, starts, stops, anchors)
    )
    return _features(
        block,
        texts,
        WindowRuns(rows, starts, stops - starts),
        anchors,
        min_length - n_offsets + 1,
    )


def _window_anchors(min_length: int, block: pa.Table) -> Features:
    """Use every window as its own anchor."""
    texts = TextBuffer(block["text"])
    n_windows = np.diff(texts.bounds) - min_length + 1
    starts = ranges(texts.bounds[:-1], n_windows)
    return _features(
        block,
        texts,
        WindowRuns(lengths_to_row_indices(n_windows), starts, np.ones_like(starts)),
        starts,
        min_length,
    )


def _features(
    block: pa.Table,
    texts: TextBuffer,
    window_runs: WindowRuns,
    anchors: np.ndarray,
    length: int,
) -> Features:
    """Hash the anchors and tag each with its section key. An optional ``start`` is a row's offset in its document."""
    doc_starts = texts.bounds[:-1] - (
        block["start"].to_numpy() if "start" in block.column_names else 0
    )
    sections = (anchors - doc_starts[window_runs.rows]) // SECTION_BYTES
    doc_hashes = mix64(
        block["doc_id"].to_numpy() ^ block["text_key"].to_numpy()
    ).astype(np.uint32)
    section_keys = doc_hashes[window_runs.rows] + sections.astype(np.uint32)
    return Features(
        texts.hashes(anchors, anchors + length),
        (texts, doc_starts, window_runs),
        section_keys,
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _extract_fragments(
    min_length: int,
    crowd: int,
    block: pa.Table,
    anchors: Features,
    answer: FeatureCounts,
) -> pa.Table:
    """Extract fragments covering the windows whose anchors occur more than once.

    A fragment with a hot anchor (count above ``crowd``) gets a null ``home``. If an earlier document in this block
    has an identical fragment, ``content`` is null too: the whole fragment is a known duplicate, and only the earlier
    copy needs the second counting pass.
    """
    texts, doc_starts, window_runs = anchors.details
    repeated = np.flatnonzero(answer.counts > 1)
    partition_keys = np.where(
        answer.counts[repeated] > crowd, -1 - repeated, answer.marks[repeated]
    )
    first_indices, lengths = runs(
        repeated - np.arange(len(repeated)), window_runs.rows[repeated], partition_keys
    )
    partition_keys, first_indices, last_indices = (
        partition_keys[first_indices],
        repeated[first_indices],
        repeated[first_indices + lengths - 1],
    )
    rows = window_runs.rows[first_indices]
    starts = window_runs.starts[first_indices]
    ends = (
        window_runs.starts[last_indices]
        + window_runs.n_windows[last_indices]
        + min_length
        - 1
    )
    doc_ids = block["doc_id"].to_numpy()[rows]
    contents = pa.array(texts.take(starts, ends), pa.binary())

    is_hot = partition_keys < 0
    codes = contents.filter(is_hot).dictionary_encode().indices.to_numpy()
    min_doc_ids = np.full(len(codes), NO_DOCUMENT)
    np.minimum.at(min_doc_ids, codes, doc_ids[is_hot])
    is_duplicate = np.zeros(len(rows), bool)
    is_duplicate[is_hot] = doc_ids[is_hot] > min_doc_ids[codes]
    # Merge adjacent duplicate fragments into one row.
    run_starts, lengths = runs(
        rows,
        first_indices - np.arange(len(rows)),
        is_duplicate,
        np.cumsum(~is_duplicate),
    )
    return pa.table(
        {
            "doc_id": doc_ids[run_starts],
            "text_key": block["text_key"].take(rows[run_starts]),
            "start": (starts - doc_starts[rows])[run_starts].astype(np.int32),
            "end": (ends - doc_starts[rows])[run_starts + lengths - 1].astype(np.int32),
            "home": pa.array(partition_keys[run_starts], mask=is_hot[run_starts]),
            "content": contents.take(
                pa.array(run_starts, mask=is_duplicate[run_starts])
            ),
        }
    )


def _search_shard(shard: pa.Table, min_length: int) -> pa.Table:
    """Search a shard for duplicates a few partition keys at a time, so each BWT fits in the CPU cache."""
    shard = shard.sort_by("home")
    starts, lengths = runs(shard["home"].to_numpy())
    bytes_per_key = np.add.reduceat(
        np.diff(TextBuffer(shard["content"]).bounds), starts
    )
    batches = (
        shard.slice(starts[key_slice.start], lengths[key_slice].sum())
        for key_slice in batch_slices(bytes_per_key, TRANSFORM_BYTES)
    )
    return pa.concat_tables(
        _find_earlier_occurrences(batch, min_length) for batch in batches
    )


def _find_earlier_occurrences(fragments: pa.Table, min_length: int) -> pa.Table:
    """Find the spans of each fragment that occur in a document earlier than the fragment's ``last_doc``."""
    contents = TextBuffer(fragments["content"])
    n_windows = np.diff(contents.bounds) - min_length + 1
    window_starts = ranges(contents.bounds[:-1], n_windows)
    rows = lengths_to_row_indices(n_windows)
    # A suffix whose window crosses into the next fragment belongs to no document.
    doc_ids = np.full(len(contents.data), NO_DOCUMENT)
    doc_ids[window_starts] = fragments["first_doc"].to_numpy()[rows]

    suffixes = bwt.build_suffix_array(contents.data, min_length)
    group_starts = np.flatnonzero(
        bwt.compute_lcp_array(contents.data[suffixes - 1], min_length) < min_length
    )
    group_sizes = np.diff(group_starts, append=len(suffixes))
    doc_ids[suffixes] = np.repeat(
        np.minimum.reduceat(doc_ids[suffixes], group_starts), group_sizes
    )

    min_doc_ids = doc_ids[window_starts]
    run_starts, lengths = runs(rows, min_doc_ids)
    has_earlier_doc = (
        min_doc_ids[run_starts] < fragments["last_doc"].to_numpy()[rows[run_starts]]
    )
    run_starts = run_starts[has_earlier_doc]
    lengths = lengths[has_earlier_doc]
    return pa.table(
        {
            "piece": fragments["piece"].take(rows[run_starts]),
            "skip": (
                window_starts[run_starts] - contents.bounds[rows[run_starts]]
            ).astype(np.int32),
            "length": (lengths + min_length - 1).astype(np.int32),
            "earliest_doc": min_doc_ids[run_starts],
        }
    )


def _cut(
    whole_characters: bool, text: bytes, spans: list[Span]
) -> tuple[bytes, list[Span]]:
    if whole_characters:
        spans = merge_spans(
            (
                _snap_to_char_boundary(text, start, -1),
                _snap_to_char_boundary(text, end, 1),
            )
            for start, end in spans
        )
    return b"".join(outside(text, spans)), spans


def _snap_to_char_boundary(text: bytes, position: int, step: int) -> int:
    while 0 < position < len(text) and text[position] & 0xC0 == 0x80:
        position += step
    return position
