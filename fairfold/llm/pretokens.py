"""Pre-tokenization: split text into the words that a byte-level BPE encodes independently.

Equivalent to the standard regex ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``,
vectorized over all bytes in a batch of texts.
"""

import sys

import numpy as np
from tokenizers import Regex, normalizers

from fairfold.llm.arrays import ranges
from fairfold.llm.texts import LANE_MASKS, TextBuffer

OTHER, LETTER, NUMBER, SPACE = range(4)
# English contraction suffixes that are split off as separate words.
CONTRACTIONS = b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d"
SURROGATES = range(0xD800, 0xE000)


def build_char_class_table() -> np.ndarray:
    """Map every code point to its character class, using the Unicode version of ``tokenizers`` rather than Python's."""
    char_classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    all_chars = (
        np.delete(np.arange(len(char_classes), dtype="<u4"), SURROGATES)
        .tobytes()
        .decode("utf-32-le")
    )
    for char_class, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        matched_chars = normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(
            all_chars
        )
        char_classes[np.frombuffer(matched_chars.encode("utf-32-le"), "<u4")] = (
            char_class
        )
    return char_classes


def find_word_offsets(
    texts: TextBuffer, char_class_table: np.ndarray, atomic_spans: np.ndarray
) -> np.ndarray:
    """Return the start offset of each word in valid UTF-8 texts, followed by the end offset of the last word.

    ``atomic_spans`` holds the start and end of each span, such as a special token, that is always a single word.
    """
    data = texts.data
    char_classes, char_widths = _classify_bytes(texts, char_class_table)
    is_boundary = np.zeros(len(data) + 3, bool)
    is_boundary[texts.bounds] = is_boundary[atomic_spans] = True

    is_start = is_boundary.copy()
    is_start[: len(data)][1:] |= (char_classes[1:] != char_classes[:-1]) & (
        data[:-1] != ord(" ")
    )
    # Split the last whitespace character before a word from its run; a plain space becomes that word's prefix.
    whitespace_ends = np.flatnonzero(
        (char_classes[:-1] == SPACE)
        & (char_classes[1:] != SPACE)
        & ~is_boundary[: len(data)][1:]
    )
    is_start[whitespace_ends + 1 - char_widths[whitespace_ends]] = True

    apostrophes = np.flatnonzero(data == ord("'"))
    apostrophes = apostrophes[is_start[apostrophes]]
    for suffix in CONTRACTIONS:
        matches = apostrophes[
            texts.lanes[apostrophes] & LANE_MASKS[len(suffix)]
            == int.from_bytes(suffix, "little")
        ]
        matches = matches[
            ~is_boundary[matches + 1] & ~is_boundary[matches + len(suffix) - 1]
        ]
        is_start[matches + 1], is_start[matches + len(suffix)] = False, True

    is_start[
        ranges(atomic_spans[:, 0] + 1, atomic_spans[:, 1] - atomic_spans[:, 0] - 1)
    ] = False
    return np.flatnonzero(is_start)


def _classify_bytes(
    texts: TextBuffer, char_class_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each byte, the class and UTF-8 byte length of the character it belongs to."""
    char_classes = np.frombuffer(
        bytearray(texts.raw).translate(char_class_table[:256].tobytes()), np.uint8
    )[: len(texts.data)]
    char_widths = np.ones(len(char_classes), np.uint8)
    lead_offsets = np.flatnonzero(texts.data >= 0xC0)
    sizes = 2 + (texts.data[lead_offsets] >= 0xE0) + (texts.data[lead_offsets] >= 0xF0)
    multibyte_offsets = ranges(lead_offsets, sizes)
    code_points = np.frombuffer(
        texts.data[multibyte_offsets].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    char_classes[multibyte_offsets], char_widths[multibyte_offsets] = np.repeat(
        char_class_table[code_points], sizes
    ), np.repeat(sizes, sizes)
    return char_classes, char_widths
