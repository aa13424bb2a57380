import hashlib
import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fairfold.llm.jobs import periodic_run_report, periodic_runs
from fairfold.llm.periodic_runs import (
    collapse_periodic_runs,
    find_runs_by_lag,
    find_candidate_segments,
)
from tests.llm.corpora import DOCUMENT_SCHEMA, random_words, with_conflicting_columns
from tests.support import assert_same_rows, records

REPEATED_SEGMENTS = st.tuples(
    st.lists(st.integers(0, 4), min_size=1, max_size=5), st.integers(1, 6)
)
TEXTS = st.lists(REPEATED_SEGMENTS, max_size=5).map(
    lambda segments: [word for unit, n_repeats in segments for word in unit * n_repeats]
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_runs(
    words: list, min_repeats: int = 4, min_length: int = 6
) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for each run by comparing the text with itself at every lag."""
    runs = []
    codes = np.unique(np.array(words, object), return_inverse=True)[1]
    for lag in range(1, len(words) // min_repeats + 1):
        min_matches = max(min_length, min_repeats * lag) - lag
        for match in re.finditer(
            b"\x01{%d,}" % min_matches, (codes[lag:] == codes[:-lag]).tobytes()
        ):
            run_words = words[match.start() : match.end() + lag]
            if all(
                run_words[shorter_lag:] != run_words[:-shorter_lag]
                for shorter_lag in range(1, lag)
            ):
                runs.append((match.start(), len(run_words), lag))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapsed(words: list[str], runs: list[tuple]) -> str:
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return " ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )


def expected_report_row(doc_id: int, words: list[str]) -> tuple:
    runs = brute_force_runs(words)
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    hash_inputs = "".join("%d,%d,%d\n" % run for run in runs), collapsed(words, runs)
    top_run_fields = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else [None] * 4
    )
    return (
        doc_id,
        len(runs),
        *top_run_fields,
        *(hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs),
    )


def split_recursively(
    words: list, start: int, end: int, min_repeats: int, min_length: int
) -> list[tuple[int, int]]:
    counts = Counter(words[start:end])
    rare_pos = next(
        (pos for pos in range(start, end) if counts[words[pos]] < min_repeats), None
    )
    if rare_pos is None:
        return [(start, end)] * int(end - start >= min_length)
    subranges = (start, rare_pos), (rare_pos + 1, end)
    return [
        segment
        for subrange in subranges
        for segment in split_recursively(words, *subrange, min_repeats, min_length)
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(TEXTS, min_size=1, max_size=3),
    st.integers(1, 4),
    st.integers(2, 4),
    st.integers(1, 9),
)
def test_segments_and_runs_match_brute_force(texts, n_copies, min_repeats, min_length):
    texts = [texts[0] * n_copies, *texts[1:]]
    words = sum(texts, [])
    offsets = np.cumsum([0, *map(len, texts)])
    codes = np.array(words, np.int32)
    thresholds = (min_repeats, min_length)
    segments = find_candidate_segments(codes, offsets, *thresholds)
    spans = zip(offsets, offsets[1:])
    assert list(zip(*segments)) == [
        segment
        for span in spans
        for segment in split_recursively(words, *span, *thresholds)
    ]
    assert find_runs_by_lag(codes, segments, *thresholds).T.tolist() == [
        [offset + start, offset + start + length, period]
        for offset, text in zip(offsets, texts)
        for start, length, period in brute_force_runs(text, *thresholds)
    ]


def test_cascading_splits_leave_no_candidate_segments():
    codes = np.array(
        [code for word in range(5000) for code in (word, word, word + 1, word)],
        np.int32,
    )
    assert len(find_candidate_segments(codes, np.array([0, len(codes)]), 4, 6)[0]) == 0


def test_handles_edge_case_rows_long_texts_and_extra_columns(spark):
    rng = random.Random(0)
    long_unit = random_words(rng, 700)
    texts = [
        None,
        "",
        " \t\n",
        "a " * 5,
        "a " * 6,
        "a A " * 3 + "a a",
        "語\x00\x0bé\xa0x " * 4,
        ("x " * 6 + "y ") * 4,
    ]
    texts += [
        "a b " * 4 + "c d " * 4,
        " ".join(random_words(rng, 50) + long_unit * 4 + long_unit[:9] + ["end"]),
        " ".join(long_unit * 3),
    ]
    rows = [*enumerate(texts), (4, texts[4]), (None, texts[7])]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    ).selectExpr("*", "'mine' AS runs", "1 AS top")

    actual = collapse_periodic_runs(docs).collect()
    assert len(actual) == len(rows) and {
        (row.kept, row["_record"], row.top) for row in actual
    } == {("mine", "mine", 1)}
    for row in actual:
        words = split_words(row.text)
        assert (row.n_words, row.runs, row.collapsed) == (
            len(words),
            brute_force_runs(words),
            collapsed(words, row.runs),
        )
    assert_same_rows(
        periodic_run_report(docs),
        [expected_report_row(doc_id, split_words(text)) for doc_id, text in rows],
    )
    assert periodic_run_report(docs.filter("false")).collect() == []


def test_collapses_very_long_runs_of_similar_length(spark):
    lengths = [100_000 + extra for extra in range(5)]
    docs = spark.createDataFrame(
        [(1, "".join("a " * length + "b " for length in lengths))], DOCUMENT_SCHEMA
    )
    (row,) = collapse_periodic_runs(docs).drop("text").collect()
    assert [(run.length, run.period) for run in row.runs] == [
        (length, 1) for length in lengths
    ]
    assert row.collapsed == " ".join(["a b"] * 5)


def test_job_matches_brute_force_on_sample_data(spark, small_data_dir):
    expected = [
        expected_report_row(doc["doc_id"], split_words(doc["text"]))
        for doc in records(small_data_dir, "documents")
    ]
    assert_same_rows(periodic_runs(spark, small_data_dir), expected)


def test_rejects_min_repeats_below_two(spark):
    with pytest.raises(ValueError, match="min_repeats"):
        collapse_periodic_runs(
            spark.createDataFrame([], DOCUMENT_SCHEMA), min_repeats=1
        )
