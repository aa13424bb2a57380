"""Interpolated Kneser-Ney character models, estimated with Spark and stored as sorted hash arrays.

Each character is encoded as a 16-bit symbol, so an n-gram of up to four symbols packs into a 64-bit integer, with the
last symbol in the lowest bits.
"""

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairfold.llm.arrays import SortedHashIndex, lengths_to_offsets
from fairfold.llm.corpus import materialize_stage
from fairfold.llm.frequent import filter_most_frequent, summed
from fairfold.llm.texts import TextColumn, to_byte_strings, iter_text_batches
from fairfold.operators.batches import split_by_column, spread

NGRAM_ORDER = 4
SYMBOL_BITS = 16
DISCOUNT = 0.75
SEPARATOR_SYMBOL = ord(" ")
BATCH_BYTES = 2**21


class Alphabet(NamedTuple):
    """Lookup tables mapping each code point to its symbol and to whether it is a letter."""

    symbols: np.ndarray
    is_letter: np.ndarray


@cache
def alphabet() -> Alphabet:
    """Build the lookup tables, lowercasing letters and marks and mapping everything else to the separator.

    Code points that do not fit in 16 bits are mapped into the surrogate range, where they may collide.
    """
    characters = list(map(chr, range(sys.maxunicode + 1)))
    categories = np.array(list(map(unicodedata.category, characters)), "U1")
    symbols = np.full(len(characters), SEPARATOR_SYMBOL)
    letters_and_marks = np.flatnonzero(np.isin(categories, ["L", "M"]))
    symbols[letters_and_marks] = [
        ord(characters[code_point].lower()[0]) for code_point in letters_and_marks
    ]
    return Alphabet(
        np.where(symbols >> SYMBOL_BITS, 0xD800 + symbols % 0x800, symbols).astype(
            "<u2"
        ),
        categories == "L",
    )


def extract_char_ngrams(
    column: TextColumn, char_table: Alphabet
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each symbol, and the number of n-grams per text.

    Consecutive separators are collapsed, and each text is padded with separators on both sides. Texts with no letters
    produce no n-grams.
    """
    texts = [
        " " * (NGRAM_ORDER - 1) + text.decode(errors="replace") + " "
        for text in to_byte_strings(column)
    ]
    starts = lengths_to_offsets(np.array([len(text) for text in texts], np.int64))[:-1]
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(
        np.int64
    )
    symbols = char_table.symbols[code_points]
    is_scored = np.append(
        False, (symbols[1:] != SEPARATOR_SYMBOL) | (symbols[:-1] != SEPARATOR_SYMBOL)
    )
    has_letter = np.logical_or.reduceat(char_table.is_letter[code_points], starts)
    if not has_letter.all():
        is_scored &= np.repeat(has_letter, np.diff(starts, append=len(code_points)))
    keep_mask = is_scored.copy()
    keep_mask[starts[:, None] + np.arange(NGRAM_ORDER - 1)] = True
    # In the reversed array, each window of four symbols is the little-endian encoding of its n-gram.
    reversed_symbols = symbols[keep_mask][::-1].copy()
    ngrams = np.ndarray(
        len(reversed_symbols) - NGRAM_ORDER + 1,
        "<u8",
        reversed_symbols,
        strides=reversed_symbols.strides,
    )[::-1]
    return ngrams[is_scored[keep_mask][NGRAM_ORDER - 1 :]], np.add.reduceat(
        is_scored, starts, dtype=np.int64
    )


def count_ngrams(texts: DataFrame) -> DataFrame:
    """Return the ``count`` of each ``ngram`` per ``part``, given rows of ``part`` (int) and ``text``."""
    char_table = alphabet()

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for part, rows in (
            group for batch in batches for group in split_by_column(batch, "part")
        ):
            for chunk in iter_text_batches(rows["text"], BATCH_BYTES):
                ngrams, counts = (
                    pa.array(extract_char_ngrams(chunk, char_table)[0].view(np.int64))
                    .value_counts()
                    .flatten()
                )
                yield pa.table(
                    {
                        "part": np.full(len(counts), part, np.int32),
                        "ngram": ngrams,
                        "count": counts,
                    }
                )

    partial_counts = spread(texts).mapInArrow(
        lambda batches: summed(count_batches(batches)),
        "part int, ngram bigint, count bigint",
    )
    return partial_counts.groupBy("part", "ngram").agg(F.sum("count").alias("count"))


class CharacterModel:
    """Interpolated character n-gram model: ``p(w | c) = share(c w) + backoff(c) * p(w | c[1:])``.

    The recursion ends at a uniform distribution. ``share`` is an n-gram's discounted probability given its context, and
    ``backoff`` is the probability mass not covered by the stored shares, so probabilities still sum to 1 after pruning.
    """

    def __init__(self, orders: np.ndarray, ngrams: np.ndarray, shares: np.ndarray):
        self.levels = []
        for order in range(1, NGRAM_ORDER + 1):
            order_ngrams = ngrams[orders == order]
            order_probs = shares[orders == order]
            contexts, context_ids = np.unique(
                order_ngrams >> SYMBOL_BITS, return_inverse=True
            )
            backoffs = np.maximum(1 - np.bincount(context_ids, order_probs), 2.0**-52)
            interpolated = order_probs + backoffs[context_ids] * np.exp2(
                -self.bits(order_ngrams, order - 1)
            )
            costs, backoff_costs = (
                np.append(-np.log2(values), 0) for values in (interpolated, backoffs)
            )
            self.levels.append(
                (
                    SortedHashIndex(order_ngrams),
                    costs,
                    SortedHashIndex(contexts),
                    backoff_costs,
                )
            )

    def bits(self, ngrams: np.ndarray, order: int = NGRAM_ORDER) -> np.ndarray:
        """Return the negative log2 probability of each n-gram's last symbol given the preceding ``order - 1``."""
        if not order:
            return np.full(len(ngrams), float(SYMBOL_BITS))
        ngram_index, costs, context_index, backoff_costs = self.levels[order - 1]
        ngrams = ngrams & np.uint64(2 ** (SYMBOL_BITS * order) - 1)
        positions = ngram_index.find(ngrams)
        result = costs[positions]
        unseen = ngrams[positions < 0]
        result[positions < 0] = backoff_costs[
            context_index.find(unseen >> SYMBOL_BITS)
        ] + self.bits(unseen, order - 1)
        return result


def estimate_discounted_probs(
    counts: DataFrame, max_ngrams: int | None = None
) -> DataFrame:
    """Estimate the discounted probability (``share``) of each n-gram at every ``order``.

    ``counts`` has the columns ``model``, ``ngram`` and ``count``. The highest order uses raw counts, and lower orders
    use continuation counts (the number of distinct preceding symbols). All n-grams contribute to the estimates. If
    ``max_ngrams`` is set, each model is then pruned to that many of its most frequent n-grams.
    """

    def suffix_sql(length_sql: str) -> str:
        return f"ngram & shiftrightunsigned(-1L, 64 - {SYMBOL_BITS} * least({length_sql}, {NGRAM_ORDER}))"

    by_order = counts.selectExpr(
        "*", f"explode(sequence(1, {NGRAM_ORDER})) AS order"
    ).selectExpr(
        "model",
        "order",
        f"{suffix_sql('order')} AS ngram",
        f"{suffix_sql('order + 1')} AS extension",
        "count",
    )
    adjusted_counts = by_order.groupBy("model", "order", "ngram").agg(
        F.sum("count").alias("count"),
        F.expr(
            f"if(order = {NGRAM_ORDER}, sum(count), count(DISTINCT extension)) AS weight"
        ),
    )
    # Window partitions are bounded: each context has at most one row per symbol.
    context_window = (
        f"PARTITION BY model, order, shiftrightunsigned(ngram, {SYMBOL_BITS})"
    )
    estimates = materialize_stage(
        adjusted_counts.selectExpr(
            "*",
            f"(weight - {DISCOUNT}D) / sum(weight) OVER ({context_window}) AS share",
        )
    )
    return (
        estimates
        if max_ngrams is None
        else filter_most_frequent(estimates, max_ngrams, by=["model"])
    )


def collect_models(shares: DataFrame) -> dict[int, CharacterModel]:
    """Collect ``shares`` into one model per ``model`` id. The caller must ensure they fit in driver memory."""
    table = shares.select("model", "order", "ngram", "share").toArrow()
    return {
        model_id: CharacterModel(
            rows["order"].to_numpy(),
            rows["ngram"].to_numpy().view("u8"),
            rows["share"].to_numpy(),
        )
        for model_id, rows in split_by_column(table.sort_by("ngram"), "model")
    }
