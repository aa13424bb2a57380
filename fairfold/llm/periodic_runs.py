"""Detect periodic runs of words, a sign of degenerate text, and collapse each run to its first period.

A run repeats its period ``min_repeats`` times, so each of its words occurs at least that often within it. A segment can
therefore be split at any rarer word, and the same applies recursively to the pieces. A few such passes eliminate
ordinary prose entirely. Only the segments that cannot be split further are scanned, one lag at a time.

Each text is processed in the partition that reads it, so there is no shuffle. Words are compared exactly, not by hash.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairfold.llm.arrays import (
    lengths_to_offsets,
    factorize,
    batch_slices,
    ranges,
    lengths_to_row_indices,
)
from fairfold.llm.corpus import with_struct_fields
from fairfold.llm.texts import TextColumn, TextBuffer, WordRanges, iter_text_batches
from fairfold.operators.batches import ragged_array, spread

RESULT_SCHEMA = "n_words bigint, runs array<struct<start bigint, length bigint, period bigint>>, collapsed string"
BATCH_BYTES = 2**19
PROBE_BATCH_SIZE = 2**18
MARGIN_GROWTH = 8

Segments = tuple[np.ndarray, np.ndarray]


def collapse_periodic_runs(
    docs: DataFrame, min_repeats: int = 4, min_length: int = 6
) -> DataFrame:
    """Add ``n_words``, all periodic ``runs`` in the full ``text``, and the ``collapsed`` text to every row.

    Words are split on ASCII whitespace and indexed from 0. A run is a maximal span of at least ``min_length`` words in
    which the smallest ``period`` repeats at least ``min_repeats`` times. Runs may overlap and are sorted by ``start``,
    then by period. The collapsed text keeps the words that are outside all runs or only in first periods, joined by
    single spaces.

    A null or blank text has no words, no runs and an empty collapsed text. Only ``text`` is read, so nulls in other
    columns have no effect. Duplicate rows get identical results, and empty input gives empty output. The worst-case
    cost for a text of n words is O(n log^2 n). The three new columns overwrite existing columns of the same name, and
    all other columns are preserved.
    """
    if min_repeats < 2 or min_length < 1:
        raise ValueError("min_repeats must be at least 2, and min_length at least 1")

    @F.arrow_udf(RESULT_SCHEMA)
    def collapse_runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                _detect_and_collapse_runs(chunk, min_repeats, min_length)
                for chunk in iter_text_batches(texts, BATCH_BYTES)
            )

    return with_struct_fields(spread(docs), collapse_runs(F.col("text").cast("string")))


def find_candidate_segments(
    codes: np.ndarray, bounds: np.ndarray, min_repeats: int, min_length: int
) -> Segments:
    """Split the texts delimited by ``bounds`` until every word occurs at least ``min_repeats`` times in its segment.

    A segment that lost only a few words is first checked within a margin at each end. The margin grows until a rare
    word is found or the segment is proven stable. This avoids rescanning a text that shrinks by one word per pass.
    """
    occurrences = _OccurrenceIndex(codes, min_repeats)
    starts = bounds[:-1]
    ends = bounds[1:]
    margins = np.diff(bounds)
    stable = [(starts[:0], ends[:0])]
    while (is_long := ends - starts >= min_length).any():
        starts = starts[is_long]
        ends = ends[is_long]
        margins = margins[is_long]
        lengths = ends - starts
        heads = np.minimum(margins, lengths)
        tails = np.minimum(margins, lengths - heads)
        positions = ranges(
            np.column_stack([starts, ends - tails]).ravel(),
            np.column_stack([heads, tails]).ravel(),
        )
        segment_ids = lengths_to_row_indices(heads + tails)
        is_rare = ~occurrences.are_frequent(
            positions, starts[segment_ids], ends[segment_ids]
        )
        splits = positions[is_rare]
        n_splits = np.bincount(segment_ids[is_rare], minlength=len(starts))

        is_pending = (n_splits > 0) | (heads + tails < lengths)
        stable.append((starts[~is_pending], ends[~is_pending]))
        parents = np.repeat(np.flatnonzero(is_pending), n_splits[is_pending] + 1)
        starts = np.sort(np.append(starts[is_pending], splits + 1))
        ends = np.sort(np.append(ends[is_pending], splits))
        n_removed = lengths[parents] - (ends - starts)
        margins = MARGIN_GROWTH * np.where(n_removed > 0, n_removed, margins[parents])
    return tuple(np.sort(np.concatenate(endpoints)) for endpoints in zip(*stable))


def find_runs_by_lag(
    codes: np.ndarray, segments: Segments, min_repeats: int, min_length: int
) -> np.ndarray:
    """Return the runs in the segments as three rows (starts, ends and periods), sorted by start, then by period.

    A run contains some minimum number of consecutive words that equal the word one lag ahead. It is therefore enough to
    probe at that stride and extend each match in both directions. Multiples of the period find the same span, so only
    the smallest lag is kept.
    """
    starts, ends = segments
    lengths = ends - starts
    lce_index = _CommonExtensionIndex(codes, starts, lengths)
    segment_ids = lengths_to_row_indices(lengths // min_repeats)
    lags = ranges(1, lengths // min_repeats)
    min_matches = np.maximum(min_length, min_repeats * lags) - lags
    n_probes = (lengths[segment_ids] - lags) // min_matches

    run_batches = [np.empty((3, 0), np.int64)]
    for batch in batch_slices(n_probes, PROBE_BATCH_SIZE):
        lag_idx = batch.start + lengths_to_row_indices(n_probes[batch])
        probes = (
            lce_index.starts[segment_ids[lag_idx]]
            + ranges(1, n_probes[batch]) * min_matches[lag_idx]
            - 1
        )
        is_match = lce_index.words[probes] == lce_index.words[probes + lags[lag_idx]]
        lag_idx = lag_idx[is_match]
        probes = probes[is_match]
        before, after = lce_index.extent(probes, probes + lags[lag_idx])
        positions = probes + (starts - lce_index.starts)[segment_ids[lag_idx]]
        spans = np.stack(
            [positions - before, positions + after + lags[lag_idx], lags[lag_idx]]
        )
        run_batches.append(
            _deduplicate_runs(spans[:, before + after >= min_matches[lag_idx]])
        )
    runs = _deduplicate_runs(np.hstack(run_batches))
    return runs[:, np.lexsort((runs[2], runs[0]))]


class _OccurrenceIndex:
    """Index of all words sorted by code and position, so that successive occurrences of a word are adjacent."""

    def __init__(self, codes: np.ndarray, min_repeats: int):
        self.reach = min_repeats - 1
        keys = np.sort(codes.astype(np.int64) << 32 | np.arange(len(codes)))
        self.keys = np.pad(keys, self.reach, constant_values=-1)
        self.ranks = np.empty(len(codes), np.int64)
        self.ranks[keys & 0xFFFFFFFF] = self.reach + np.arange(len(codes))

    def are_frequent(
        self, positions: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return whether the word at each position occurs at least ``min_repeats`` times in its ``[start, end)``."""
        ranks = self.ranks[positions]
        lengths = (ends - starts).view(np.uint64)
        start_keys = self.keys[ranks] - positions + starts
        n_others = np.zeros(len(positions), np.int32)
        for step in range(1, self.reach + 1):
            n_others += (self.keys[ranks - step] - start_keys).view(np.uint64) < lengths
            n_others += (self.keys[ranks + step] - start_keys).view(np.uint64) < lengths
        return n_others >= self.reach


class _CommonExtensionIndex:
    """Longest common extension (LCE) index that labels all windows of 1, 2, 4, ... words (Karp et al., 1972).

    The segments are concatenated in ``words`` at the offsets in ``starts``, delimited by unique sentinels.
    """

    def __init__(self, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        sentinels = lengths_to_offsets(lengths + 1)
        self.starts = sentinels[:-1] + 1
        self.words = np.empty(sentinels[-1] + 1, np.uint32)
        self.words[sentinels] = np.arange(len(sentinels))
        self.words[ranges(self.starts, lengths)] = codes[ranges(starts, lengths)] + len(
            sentinels
        )
        self.names = [self.words]
        for width in 2 ** np.arange(int(lengths.max(initial=1)).bit_length() - 1):
            label_pairs = self.names[-1].astype(np.uint64) << 32 | np.roll(
                self.names[-1], -width
            )
            self.names.append(factorize(label_pairs)[1].astype(np.uint32))

    def extent(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For positions ``left < right``, return the number of matching words before them and starting at them."""
        before, after = np.zeros((2, len(left)), np.int64)
        for level, labels in reversed(list(enumerate(self.names))):
            after += (labels[left + after] == labels[right + after]) << level
            lookback = before + 2**level
            before += (
                (lookback <= left)
                & (labels[left - lookback] == labels[right - lookback])
            ) << level
        return before, after


def _deduplicate_runs(spans: np.ndarray) -> np.ndarray:
    return spans[:, np.unique(spans[0] << 32 | spans[1], return_index=True)[1]]


def _words_to_binary(texts: TextBuffer, words: WordRanges) -> pa.Array:
    """Return the words as an Arrow binary array."""
    offsets = np.append(0, np.column_stack([words.starts, words.ends])).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(texts.raw)]
    gaps_and_words = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
    return gaps_and_words.take(np.arange(1, len(gaps_and_words), 2))


def _detect_and_collapse_runs(
    column: TextColumn, min_repeats: int, min_length: int
) -> pa.StructArray:
    texts = TextBuffer(column)
    words = texts.words()
    word_bytes = _words_to_binary(texts, words)
    codes = word_bytes.dictionary_encode().indices.to_numpy()
    segments = find_candidate_segments(codes, words.bounds, min_repeats, min_length)
    starts, ends, periods = find_runs_by_lag(codes, segments, min_repeats, min_length)

    n_runs = np.diff(np.searchsorted(starts, words.bounds))
    fields = {
        "start": starts - np.repeat(words.bounds[:-1], n_runs),
        "length": ends - starts,
        "period": periods,
    }
    n_opened, n_closed = (
        np.bincount(positions, minlength=len(codes) + 1)
        for positions in (starts + periods, ends)
    )
    retained_idx = np.flatnonzero(np.cumsum(n_opened - n_closed)[:-1] == 0)
    retained_words = ragged_array(
        np.diff(np.searchsorted(retained_idx, words.bounds)),
        word_bytes.take(retained_idx),
    )
    result_columns = {
        "n_words": np.diff(words.bounds),
        "runs": ragged_array(n_runs, pa.record_batch(fields).to_struct_array()),
        "collapsed": pc.binary_join(retained_words, b" ").view(pa.string()),
    }
    return pa.record_batch(result_columns).to_struct_array()
