"""Small synthetic test corpora and brute-force reference implementations."""

import random
import re
from collections.abc import Iterable, Sequence

DOCUMENT_SCHEMA = "doc_id bigint, text string"
# Column names that the operators use for their temporary and output columns.
CONFLICTING_COLUMNS = (
    "block",
    "text_key",
    "_found",
    "_record",
    "kept",
    "count",
    "size",
    "home",
    "node",
    "score",
    "n_tokens",
)
SYLLABLES = ["ta", "ri", "mo", "Ne", "lü", "sa", "ké", "po", "語", "vi", "do", "an"]


def random_words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = random_words(rng, 1)[0]
    return words


def make_edge_case_corpus(seed: int = 0) -> list[tuple]:
    """Generate exact and near duplicates, shared passages, periodic and very long texts, and edge cases, with random ids."""
    rng = random.Random(seed)
    passage = random_words(rng, 60)
    base = random_words(rng, 150)
    long_text = random_words(rng, 30_000)
    word_lists = [random_words(rng, rng.randint(1, 120)) for _ in range(60)]
    word_lists += [base] * 20 + [
        apply_random_edits(rng, base, rng.randint(1, 5)) for _ in range(60)
    ]
    word_lists += [
        random_words(rng, rng.randint(0, 30))
        + passage[rng.randint(0, 20) :]
        + random_words(rng, 9)
        for _ in range(40)
    ]
    word_lists += [apply_random_edits(rng, words, 1) for words in word_lists[:30]] + [
        base[:length] for length in range(100, 150, 7)
    ]
    word_lists += [
        ["la"] * 300,
        ["la"] * 40,
        ["la", "le"] * 50,
        ["le", "la"] * 20 + passage,
        long_text,
    ]
    word_lists += [
        apply_random_edits(rng, long_text, 40),
        ["x" * 400],
        ["x" * 70],
        ["Two", "words"],
        ["two", "WORDS"],
    ]
    texts = [
        "".join(
            word + rng.choice([" "] * 60 + ["\n", " \t "]) for word in words
        ).strip()
        for words in word_lists
    ]
    texts += [None, None, "", " \n", "\x00" * 60, "\x00" * 55, "É a", "é a"]
    rows = list(zip(rng.sample(range(-50, 5000), len(texts)), texts))
    return (
        rows
        + rows[58:63]
        + [
            (None, texts[60]),
            (None, None),
            (2**63 - 1, texts[3]),
            (rows[5][0], texts[7]),
        ]
    )


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'mine' AS {name}" for name in CONFLICTING_COLUMNS))


def duplicate_window_masks(rows: Sequence[tuple], window_size: int) -> list[list[bool]]:
    """For each (id, sequence) row, return a mask of the items in windows that also occur in a row with a smaller id."""
    min_id_by_window = {}
    for doc_id, items in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for start in range(len(items) - window_size + 1):
            min_id_by_window.setdefault(items[start : start + window_size], doc_id)
    masks = []
    for doc_id, items in rows:
        masks.append(mask := [False] * len(items))
        for start in range(len(items) - window_size + 1):
            if (
                doc_id is not None
                and min_id_by_window[items[start : start + window_size]] < doc_id
            ):
                mask[start : start + window_size] = [True] * window_size
    return masks


def mask_to_spans(mask: list[bool]) -> list[tuple[int, int]]:
    return [match.span() for match in re.finditer(b"\x01+", bytes(mask))]


def smallest_reachable(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
