"""Wrapper induction: union-free regular expressions that describe the page template of one host.

As in Crescenzi, Mecca and Merialdo, "RoadRunner" (2001), a wrapper is initialized from one page and generalized by
aligning it with each subsequent page. Mismatched texts become slots, subsequences found on only one side become
optional, and consecutive repeats become repeated terms. Alternation is not supported.
"""

import sys
from collections import Counter
from collections.abc import Callable, Sequence
from functools import wraps
from itertools import batched
from typing import NamedTuple
from zlib import crc32

import numpy as np
from xxhash import xxh3_64_intdigest

from fairfold.llm.html_blocks import Element, ElementLabel, TextBlock

TEXT_LABEL = ElementLabel("#text")
GROUP_TAG = "#group"
VARIABLE_CHECKSUM = -1


class TemplateSlot(NamedTuple):
    """Text statistics for one template position. ``checksum`` is ``VARIABLE_CHECKSUM`` if the observed texts differ."""

    n_pages: int
    n_chars: int
    link_chars: int
    checksum: int


class Term(NamedTuple):
    """An expression node: a text with its ``slot``, or an element or sibling group with its children in ``parts``."""

    label: ElementLabel
    parts: tuple["Term", ...] = ()
    optional: bool = False
    repeated: bool = False
    slot: TemplateSlot | None = None
    # In a single-page expression, the indices of the page's texts that map to this slot.
    texts: tuple[int, ...] = ()

    def pattern(self) -> str:
        """Render the expression in regex notation, such as ``<ul>(<li>#text</li>)+</ul>``."""
        tokens, stack = [], [self]
        while stack:
            term = stack.pop()
            if isinstance(term, str):
                tokens.append(term)
                continue
            tag, names, is_boilerplate = term.label
            if term.optional or term.repeated:
                tokens.append("(")
                stack.append(f"){' ?+*'[term.optional + 2 * term.repeated]}")
            if term.slot:
                tokens.append(tag)
            elif tag != GROUP_TAG:
                tokens.append(
                    f"<{tag}{' ' * bool(names)}{names}{'!' * is_boilerplate}>"
                )
                stack.append(f"</{tag}>")
            stack += reversed(term.parts)
        return "".join(tokens)

    def walk(self) -> list["Term"]:
        """Return this term and all its descendants in breadth-first order."""
        terms = [self]
        for term in terms:
            terms += term.parts
        return terms

    def to_plain(self) -> list:
        """Serialize the expression to JSON values. The list is flat because JSON parsers limit nesting depth."""
        return [
            [term.label, len(term.parts), term.optional, term.repeated, term.slot]
            for term in self.walk()
        ]


def term_from_plain(records: list) -> Term:
    terms, offset = [], 0
    for label, n_parts, optional, repeated, slot in reversed(records):
        parts = tuple(reversed(terms[offset : offset + n_parts]))
        terms.append(
            Term(
                ElementLabel(*label),
                parts,
                optional,
                repeated,
                slot and TemplateSlot(*slot),
            )
        )
        offset += n_parts
    return terms[-1]


def any_depth(function: Callable) -> Callable:
    """Lift the recursion limit while ``function`` runs, so that it can traverse arbitrarily deep trees.

    Direct calls allocate their frames on the heap. Recursion through ``map`` or a generator can still overflow the
    C stack.
    """

    @wraps(function)
    def wrapper(*args, **kwargs):
        original_limit = sys.getrecursionlimit()
        sys.setrecursionlimit(2**30)
        try:
            return function(*args, **kwargs)
        finally:
            sys.setrecursionlimit(original_limit)

    return wrapper


@any_depth
def page_expression(page: Element) -> tuple[Term, list[str]]:
    """Return the wrapper for a single page and the page's texts in document order."""
    texts = []

    def build_term(node: Element | TextBlock) -> Term:
        if isinstance(node, Element):
            return Term(
                node.label,
                _collapse_repeats([build_term(child) for child in node.children]),
            )
        texts.append(node.content)
        slot = TemplateSlot(
            1,
            len(node.content),
            node.link_chars,
            crc32(node.content.encode(errors="replace")),
        )
        return Term(TEXT_LABEL, slot=slot, texts=(len(texts) - 1,))

    return build_term(page), texts


def align_terms(
    left: Sequence[Term], right: Sequence[Term]
) -> list[tuple[Term | None, Term | None]]:
    """Align terms by the longest common subsequence (LCS) of their labels, pairing unmatched terms with ``None``.

    The LCS table uses one bit per pair of terms (Allison and Dix, 1986), so long lists are cheap to align.
    """
    left_labels = [term.label for term in left]
    right_labels = [term.label for term in right]
    if left_labels == right_labels:
        return list(zip(left, right))
    label_masks = Counter()
    for bit, label in enumerate(reversed(left_labels)):
        label_masks[label] |= 1 << bit
    # Bit i of row j is set if the (i + 1)-th last left term does not lengthen the LCS with the last j right terms.
    rows = [(1 << len(left)) - 1]
    for label in reversed(right_labels):
        matches = rows[-1] & label_masks[label]
        rows.append((rows[-1] + matches | rows[-1] - matches) & rows[0])

    pairs = []
    left_stack = list(reversed(left))
    right_stack = list(reversed(right))
    while left_stack or right_stack:
        if left_stack and right_stack and left_stack[-1].label == right_stack[-1].label:
            pairs.append((left_stack.pop(), right_stack.pop()))
        elif left_stack and rows[len(right_stack)] >> (len(left_stack) - 1) & 1:
            pairs.append((left_stack.pop(), None))
        else:
            pairs.append((None, right_stack.pop()))
    return pairs


@any_depth
def generalize(left: Term, right: Term) -> Term:
    """Merge two expressions with the same label into one that matches everything either of them matches."""
    return _merge_terms(left, right, same_page=False)


def _merge_terms(left: Term, right: Term, same_page: bool) -> Term:
    optional = left.optional or right.optional
    repeated = left.repeated or right.repeated
    if left.slot:
        a, b = left.slot, right.slot
        checksum = a.checksum if a.checksum == b.checksum else VARIABLE_CHECKSUM
        n_pages = 1 if same_page else a.n_pages + b.n_pages
        slot = TemplateSlot(
            n_pages, a.n_chars + b.n_chars, a.link_chars + b.link_chars, checksum
        )
        return Term(
            TEXT_LABEL,
            (),
            optional,
            repeated,
            slot,
            left.texts + right.texts if same_page else (),
        )
    parts = [
        _merge_terms(a, b, same_page) if a and b else (a or b)._replace(optional=True)
        for a, b in align_terms(left.parts, right.parts)
    ]
    return Term(left.label, tuple(parts), optional, repeated)


@any_depth
def map_slots(
    page: Term,
    outline: Term | None,
    change: Callable[[int, TemplateSlot], TemplateSlot],
) -> Term:
    """Return a page's expression with each slot replaced by ``change(path_hash, slot)``.

    ``path_hash`` identifies the path to a slot and is stable across all pages that contain it. Each step of the path is
    a position in ``outline`` or, for a term missing from the outline, its label and its rank among unmatched siblings
    with that label.
    """
    return _map_slots(page, outline, change, 0)


def _map_slots(
    term: Term,
    outline: Term | None,
    change: Callable[[int, TemplateSlot], TemplateSlot],
    path_hash: int,
) -> Term:
    if term.slot:
        return term._replace(slot=change(path_hash, term.slot))
    parts, position, ranks = [], 0, Counter()
    for child, outline_child in align_terms(
        term.parts, outline.parts if outline else ()
    ):
        if outline_child:
            position += 1
        else:
            ranks[child.label] += 1
        if child:
            step = position if outline_child else (*child.label, ranks[child.label])
            parts.append(
                _map_slots(
                    child,
                    outline_child,
                    change,
                    xxh3_64_intdigest(ascii((path_hash, step)).encode()) >> 1,
                )
            )
    return term._replace(parts=tuple(parts))


def _collapse_repeats(terms: list[Term]) -> tuple[Term, ...]:
    """Collapse each run of consecutive repeats into one repeated term, starting with the shortest period."""
    period, codes = 1, _encode_labels(terms)
    while 2 * period <= len(codes):
        repeat_mask = (codes[period:] == codes[:-period]).tobytes() + b"\0"
        collapsed = []
        offset = 0
        while (start := repeat_mask.find(b"\1" * period, offset)) >= 0:
            end = start + ((repeat_mask.index(0, start) - start) // period + 1) * period
            repeats = terms[start:end]
            if period > 1:
                group_label = ElementLabel(
                    GROUP_TAG, " ".join(term.label.tag for term in repeats[:period])
                )
                repeats = [
                    Term(group_label, parts) for parts in batched(repeats, period)
                ]
            collapsed += [
                *terms[offset:start],
                _merge_repeats(repeats)._replace(repeated=True),
            ]
            offset = end
        if offset:
            codes = _encode_labels(terms := collapsed + terms[offset:])
        period += 1
    return tuple(terms)


def _encode_labels(terms: list[Term]) -> np.ndarray | tuple:
    """Encode each term's label as an integer, or return an empty tuple if all labels are unique."""
    if len(terms) < 2:
        return ()
    code_by_label = {}
    codes = [code_by_label.setdefault(term.label, len(code_by_label)) for term in terms]
    return np.array(codes, np.int32) if len(code_by_label) < len(codes) else ()


def _merge_repeats(repeats: list[Term]) -> Term:
    """Merge the repeats within one page by divide and conquer, to avoid quadratic work on long lists."""
    if len(repeats) == 1:
        return repeats[0]
    middle = len(repeats) // 2
    return _merge_terms(
        _merge_repeats(repeats[:middle]),
        _merge_repeats(repeats[middle:]),
        same_page=True,
    )
