"""Vectorized detection of record and cell boundaries in a CSV chunk that may start at any file offset.

A quote opens a quoted field only at the start of a field and is literal elsewhere. Inside a quoted field, a doubled
quote is an escaped quote. LF, CR and CRLF all terminate a record, and empty lines are skipped. The quoting state
therefore depends only on runs of consecutive quotes: an even-length run leaves it unchanged, an odd-length run after a
delimiter toggles it, and any other odd-length run resets it to unquoted.
"""

from enum import IntEnum

import numpy as np
import pyarrow as pa

from fairfold.operators.batches import ragged_array

STATE_PREFIX_BYTES = 2


class ParserState(IntEnum):
    """The complete parser state between two bytes. The state after a closing quote is ``FIELD_START``."""

    LINE_START = 0
    FIELD_START = 1
    PLAIN = 2
    QUOTED = 3


def validate_separator(separator: str) -> None:
    if len(separator) != 1 or not separator.isascii() or separator in '"\r\n':
        raise ValueError(
            "the separator must be one ASCII character, and neither a quote nor a line break"
        )


class ChunkScan:
    """A scan of a CSV chunk from a given initial parser state, which is set by prepending a two-byte prefix."""

    def __init__(
        self, content: bytes, separator: str, state: int = ParserState.LINE_START
    ):
        state_prefix = b"\n" + (b"\n", separator.encode(), b"\xff", b'"')[state]
        self.data = np.frombuffer(state_prefix + content, np.uint8)
        self.is_break = (self.data == ord("\n")) | (self.data == ord("\r"))
        self.is_delimiter = self.is_break | (self.data == ord(separator))
        run_boundaries = (
            np.flatnonzero(np.diff(self.data == ord('"'), append=False)) + 1
        )
        self.run_starts = run_boundaries[::2].copy()
        self.run_lengths = run_boundaries[1::2] - run_boundaries[::2]
        self.opens_field, is_odd = (
            self.is_delimiter[self.run_starts - 1],
            self.run_lengths & 1 == 1,
        )
        toggle_counts = np.cumsum(is_odd & self.opens_field)
        toggle_counts -= np.maximum.accumulate(
            toggle_counts * (is_odd & ~self.opens_field)
        )
        # Whether the parser is inside quotes before each quote run, plus a final entry for after the last run.
        self.is_inside = np.append(False, toggle_counts & 1 == 1)

    @property
    def last_state(self) -> ParserState:
        if self.is_inside[-1]:
            return ParserState.QUOTED
        if self.is_break[-1]:
            return ParserState.LINE_START
        ends_with_closing_quote = self.data[-1] == ord('"') and (
            self.is_inside[-2] or self.opens_field[-1]
        )
        return (
            ParserState.FIELD_START
            if ends_with_closing_quote or self.is_delimiter[-1]
            else ParserState.PLAIN
        )

    def record_ends(self) -> np.ndarray:
        """Return the content offset just past each line break that terminates a record."""
        line_breaks = self._outside(self.is_break)[1:]
        return line_breaks[~self.is_break[line_breaks - 1]] + 1 - STATE_PREFIX_BYTES

    def records(self) -> pa.ListArray:
        """Return the cells of each record. The content must start at a record boundary; EOF ends the last record."""
        delimiters = self._outside(self.is_delimiter)
        is_syntax = self.data == ord('"')
        n_escaped = (
            np.where(self.is_inside[:-1], self.run_lengths, self.run_lengths - 1) // 2
        )
        n_literal = np.where(
            self.is_inside[:-1] | self.opens_field, n_escaped, self.run_lengths
        )
        is_syntax[
            np.repeat(self.run_starts - np.cumsum(n_literal) + n_literal, n_literal)
            + np.arange(n_literal.sum())
        ] = False
        is_syntax[delimiters] = True

        cell_ends = delimiters[1:][
            ~(self.is_break[delimiters[1:]] & self.is_break[delimiters[1:] - 1])
        ]
        is_record_end = self.is_break[cell_ends]
        if self.last_state != ParserState.LINE_START:
            cell_ends = np.append(cell_ends, len(self.data))
            is_record_end = np.append(is_record_end, True)
        offsets = np.append(
            0, cell_ends - np.searchsorted(np.flatnonzero(is_syntax), cell_ends)
        ).astype(np.int32)
        cells = pa.StringArray.from_buffers(
            len(cell_ends), pa.py_buffer(offsets), pa.py_buffer(self.data[~is_syntax])
        )
        return ragged_array(np.diff(np.flatnonzero(is_record_end), prepend=-1), cells)

    def _outside(self, mask: np.ndarray) -> np.ndarray:
        positions = np.flatnonzero(mask)
        return positions[~self.is_inside[np.searchsorted(self.run_starts, positions)]]
