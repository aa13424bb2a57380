"""A minimal acyclic finite-state transducer (FST) from words to token ids, stored as one memory-mapped file.

Ids are emitted on the earliest arc where all reachable words share them, and equivalent states are merged (Mihov
and Maurel, "Direct construction of minimal acyclic subsequential transducers", 2001). Words therefore share states
for common prefixes, and for common suffixes that are tokenized identically.
"""

from collections.abc import Mapping
from itertools import groupby
from os.path import commonprefix

import numpy as np

from fairfold.llm.arrays import lengths_to_offsets, ranges

MAX_WORD_BYTES = 48
# This byte never occurs in valid UTF-8, so it is safe to use as the end-of-word label.
END_LABEL = 0xFF
HEADER_DTYPE = np.dtype([("n_states", "<i8"), ("n_arcs", "<i8")])

TokenIds = tuple[int, ...]


def compile_transducer(words: Mapping[bytes, TokenIds]) -> bytes:
    """Compile a mapping from words of at most ``MAX_WORD_BYTES`` bytes to token ids into a serialized FST.

    The header is followed by a 256-bit bitmap of arc labels per state, the cumulative arc count before each 64-bit
    bitmap lane, the target state of each arc, the output offset of each arc, and the concatenated outputs. The last
    state is the root.
    """
    states: dict[tuple, int] = {(): 0}

    def build_state(
        entries: list[tuple[bytes, TokenIds]], depth: int, n_emitted: int
    ) -> int:
        arcs = []
        for label, group in groupby(entries, lambda entry: entry[0][depth]):
            group = list(group)
            common_prefix = commonprefix([ids for _, ids in group])
            arcs.append(
                (
                    label,
                    common_prefix[n_emitted:],
                    (
                        0
                        if label == END_LABEL
                        else build_state(group, depth + 1, len(common_prefix))
                    ),
                )
            )
        return states.setdefault(tuple(arcs), len(states))

    build_state(
        sorted((word + bytes([END_LABEL]), tuple(ids)) for word, ids in words.items()),
        0,
        0,
    )
    arcs = [arc for state in states for arc in state]
    label_bitmaps = b"".join(
        sum(1 << label for label, _, _ in state).to_bytes(32, "little")
        for state in states
    )
    sections = (
        lengths_to_offsets(np.bitwise_count(np.frombuffer(label_bitmaps, "<u8")))[:-1],
        [target for _, _, target in arcs],
        lengths_to_offsets(np.array([len(output) for _, output, _ in arcs], np.int64)),
        [token for _, output, _ in arcs for token in output],
    )
    header = np.array((len(states), len(arcs)), HEADER_DTYPE)
    return b"".join(
        [
            header.tobytes(),
            label_bitmaps,
            *(np.array(section, "<i4").tobytes() for section in sections),
        ]
    )


class Transducer:
    """A compiled FST backed by a memory-mapped file, so all processes on a machine share its pages."""

    def __init__(self, path: str):
        content = np.asarray(np.memmap(path, np.uint8, "r"))
        n_states, n_arcs = content[: HEADER_DTYPE.itemsize].view(HEADER_DTYPE).item()
        _, label_bitmaps, sections = np.split(
            content, [HEADER_DTYPE.itemsize, HEADER_DTYPE.itemsize + 32 * n_states]
        )
        self.root = n_states - 1
        self.labels = label_bitmaps.view("<u8")
        self.arcs_before, self.targets, self.output_bounds, self.outputs = np.split(
            sections.view("<i4"), np.cumsum([4 * n_states, n_arcs, n_arcs + 1])
        )

    def look_up(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count of each word in ``data`` (0 if unknown) and the concatenated token ids."""
        counts = np.zeros(len(starts), np.int64)
        # A word never has more tokens than bytes, so its ids can be written at its own byte offset.
        ids = np.empty(len(data) + MAX_WORD_BYTES, np.int32)
        word_indices = np.flatnonzero(lengths <= MAX_WORD_BYTES)
        states = np.full(len(word_indices), self.root)
        read_pos = starts[word_indices]
        ends = starts[word_indices] + lengths[word_indices]
        write_pos = read_pos.copy()
        while len(word_indices):
            at_end = read_pos == ends
            labels = np.where(at_end, END_LABEL, data.take(read_pos, mode="clip"))
            lanes = 4 * states + (labels >> 6)
            bits_up_to_label = self.labels[lanes] << (63 - (labels & 63)).astype(
                np.uint64
            )
            active = np.flatnonzero(bits_up_to_label >> 63)
            arcs = (
                self.arcs_before[lanes[active]]
                + np.bitwise_count(bits_up_to_label[active]).astype(np.int64)
                - 1
            )
            output_starts = self.output_bounds[arcs]
            sizes = self.output_bounds[arcs + 1] - output_starts
            # An output that would overflow the word's byte range belongs to a longer word.
            fits = write_pos[active] + sizes <= ends[active]
            emitting = np.flatnonzero(fits & (sizes > 0))
            ids[ranges(write_pos[active[emitting]], sizes[emitting])] = self.outputs[
                ranges(output_starts[emitting], sizes[emitting])
            ]
            write_pos[active] += sizes

            accepted = active[fits & at_end[active]]
            counts[word_indices[accepted]] = (
                write_pos[accepted] - starts[word_indices[accepted]]
            )
            should_advance = fits & ~at_end[active]
            active = active[should_advance]
            states = self.targets[arcs[should_advance]].astype(np.int64)
            word_indices = word_indices[active]
            read_pos = read_pos[active] + 1
            write_pos = write_pos[active]
            ends = ends[active]
        return counts, ids[ranges(starts, counts)]
