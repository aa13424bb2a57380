"""NumPy utilities for hashing, run-length encoding and ragged arrays."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

# The odd multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uniform 64-bit values with SplitMix64. Distinct inputs never collide."""
    hashes = values.astype(np.uint64)
    hashes += GOLDEN_GAMMA
    hashes ^= hashes >> 30
    hashes *= MIX_MULTIPLIERS[0]
    hashes ^= hashes >> 27
    hashes *= MIX_MULTIPLIERS[1]
    hashes ^= hashes >> 31
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element of a ragged array with the given row lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def unique_per_row(
    values: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values within each row of a ragged array, and their row indices."""
    values = values.copy()
    row_indices = lengths_to_row_indices(lengths)
    for start, end in pairwise(lengths_to_offsets(lengths).tolist()):
        values[start:end].sort()
    run_starts, _ = runs(row_indices, values)
    return values[run_starts], row_indices[run_starts]


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort non-negative integers, such as hashes, and return them with their original indices.

    Sorting values is several times faster than ``argsort``, so each index is packed into the low bits of its key. The
    few keys that differ only in the dropped bits are reordered by a second, stable sort.
    """
    index_bits = len(keys).bit_length()
    dropped_bits = max(0, int(keys.max(initial=0)).bit_length() + index_bits - 64)
    packed = keys.view(np.uint64) >> dropped_bits
    packed <<= index_bits
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    order = (packed & np.uint64(2**index_bits - 1)).view(np.int64)
    sorted_keys = keys[order]
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        corrected_order = np.argsort(sorted_keys, kind="stable")
        return sorted_keys[corrected_order], order[corrected_order]
    return sorted_keys, order


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct 64-bit keys, and the index of each input key in that array."""
    sorted_keys, order = sort_with_indices(keys)
    is_first = np.ones(len(keys), bool)
    codes = np.empty(len(keys), np.int64)
    is_first[1:] = sorted_keys[1:] != sorted_keys[:-1]
    codes[order] = np.cumsum(is_first) - 1
    return sorted_keys.compress(is_first), codes


def find_sorted(keys: np.ndarray, lookup_keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in the sorted array ``lookup_keys``, or -1 if it is not found."""
    sorted_keys, order = sort_with_indices(keys)
    candidates = np.searchsorted(lookup_keys, sorted_keys)
    indices = np.full(len(keys), -1)
    if len(lookup_keys):
        indices[order] = np.where(
            lookup_keys.take(candidates, mode="clip") == sorted_keys, candidates, -1
        )
    return indices


def batch_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


class SortedHashIndex:
    """An immutable index of distinct 64-bit keys, stored as a sorted array of their hashes.

    Hashes are uniformly distributed, so a directory indexed by their leading bits locates a key in a probe or two.
    """

    def __init__(self, keys: np.ndarray):
        hashes = keys.astype(np.uint64) * GOLDEN_GAMMA
        order = np.argsort(hashes)
        bits = len(keys).bit_length() + 2
        self.shift = 64 - bits
        self.hashes = np.append(hashes[order], np.uint64(2**64 - 1))
        self.positions = np.append(order, -1).astype(np.int32)
        self.directory = lengths_to_offsets(
            np.bincount(self._heads(hashes), minlength=2**bits)
        ).astype(np.int32)

    def _heads(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> self.shift).view(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's position in the array the index was built from, or -1 if it is not found."""
        hashes = keys.astype(np.uint64, copy=False) * GOLDEN_GAMMA
        slots = self.directory[self._heads(hashes)].astype(np.int64)
        pending = np.flatnonzero(self.hashes[slots] < hashes)
        while len(pending):
            slots[pending] += 1
            pending = pending[self.hashes[slots[pending]] < hashes[pending]]
        return np.where(self.hashes[slots] == hashes, self.positions[slots], -1)
