"""Vectorized word splitting and hashing over a text column stored as one contiguous byte buffer."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fairfold.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    batch_slices,
    ranges,
)

LANE_BYTES = 8
LANE_MASKS = np.array(
    [2 ** (8 * size) - 1 for size in range(LANE_BYTES + 1)], np.uint64
)
# Number of byte ranges hashed per batch, chosen so the working set fits in the CPU cache.
HASH_BATCH_SIZE = 2**15

TextColumn = pa.Array | pa.ChunkedArray


class WordRanges(NamedTuple):
    """The byte ranges of all words. Text ``i`` contains the words at indices ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class TextBuffer:
    """The bytes of a string or binary column. Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``; nulls become empty."""

    def __init__(self, column: TextColumn):
        values = to_byte_strings(column)
        self.bounds = lengths_to_offsets(
            np.fromiter(map(len, values), np.int64, len(values))
        )
        self.raw = b"".join([*values, bytes(LANE_BYTES)])
        self.data = np.frombuffer(self.raw, np.uint8)[:-LANE_BYTES]
        # Overlapping view of the eight bytes at each offset as a little-endian uint64.
        self.lanes = np.ndarray(len(self.data) + 1, "<u8", self.raw, strides=(1,))

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index of the text containing each byte position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def take(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the bytes in each range."""
        return [
            self.raw[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]

    def words(self) -> WordRanges:
        """Split the texts on ASCII whitespace and return the byte ranges of the words."""
        is_word_byte = (self.data != ord(" ")) & (
            self.data - ord("\t") > ord("\r") - ord("\t")
        )
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        return WordRanges(
            starts,
            np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1,
            np.searchsorted(starts, self.bounds),
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of the bytes in each range."""
        hashes = np.empty(len(starts), np.uint64)
        for batch_start in range(0, len(starts), HASH_BATCH_SIZE):
            batch = slice(batch_start, batch_start + HASH_BATCH_SIZE)
            hashes[batch] = self._hashes(starts[batch], ends[batch] - starts[batch])
        return hashes

    def _hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        hashes = self._lane_hashes(starts, lengths)
        multi_lane = np.flatnonzero(lengths > LANE_BYTES)
        if len(multi_lane):
            n_extra_lanes = (lengths[multi_lane] - 1) // LANE_BYTES
            range_indices = np.repeat(multi_lane, n_extra_lanes)
            offsets = LANE_BYTES * ranges(1, n_extra_lanes)
            extra_hashes = self._lane_hashes(
                starts[range_indices] + offsets, lengths[range_indices] - offsets
            )
            hashes[multi_lane] = mix64(
                hashes[multi_lane]
                + np.add.reduceat(extra_hashes, lengths_to_offsets(n_extra_lanes)[:-1])
            )
        return hashes

    def _lane_hashes(self, starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        content = self.lanes[starts] & LANE_MASKS[np.minimum(remaining, LANE_BYTES)]
        return mix64(content + remaining.astype(np.uint64) * GOLDEN_GAMMA)


def to_byte_strings(column: TextColumn) -> list[bytes]:
    """Convert each value to bytes, treating null as empty."""
    return (
        column.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def iter_text_batches(column: TextColumn, max_bytes: int) -> Iterator[TextColumn]:
    """Yield slices of the column of at most ``max_bytes`` bytes. A longer text gets its own slice."""
    return (
        column[batch]
        for batch in batch_slices(
            np.asarray(pc.binary_length(column).fill_null(0)), max_bytes
        )
    )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a combined hash for each sliding window of ``width`` consecutive hashes."""
    combined = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for batch_start in range(0, len(combined), HASH_BATCH_SIZE):
        batch = combined[batch_start : batch_start + HASH_BATCH_SIZE]
        for start in range(batch_start, batch_start + width):
            batch *= GOLDEN_GAMMA
            batch ^= batch >> 32
            batch += hashes[start : start + len(batch)]
    return combined
