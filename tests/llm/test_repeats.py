from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fairfold.llm import bwt, suffix_dedup
from fairfold.llm.de_bruijn import remove_repeated_words, find_repeated_spans
from fairfold.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    duplicate_window_masks,
    mask_to_spans,
    make_edge_case_corpus,
    with_conflicting_columns,
)


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=80).map(bytes),
    st.integers(1, 30),
)
def test_lcp_array_matches_brute_force_up_to_limit(text, limit):
    data = np.frombuffer(text, np.uint8)
    suffix_array = bwt.build_suffix_array(data, limit)
    prefixes = [(text * (limit + 1))[start : start + limit] for start in suffix_array]
    assert prefixes == sorted(prefixes)
    expected = [0, *(len(commonprefix(pair)) for pair in pairwise(prefixes))]
    assert bwt.compute_lcp_array(data[suffix_array - 1], limit).tolist() == expected


@pytest.mark.parametrize("min_length, crowd", [(50, 8192), (50, 5), (13, 30)])
def test_repeated_bytes_match_brute_force(spark, monkeypatch, min_length, crowd):
    monkeypatch.setattr(suffix_dedup, "CROWDED_ANCHOR", crowd)
    rows = make_edge_case_corpus(crowd)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = Counter(
        (
            doc_id,
            bytes(byte for byte, is_duplicate in zip(text, mask) if not is_duplicate),
            tuple(mask_to_spans(mask)),
        )
        for (doc_id, text), mask in zip(
            encoded, duplicate_window_masks(encoded, min_length)
        )
    )
    docs = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    actual = remove_repeated_bytes(docs, min_length, block_bytes=60_000).collect()
    assert (
        Counter(
            (row.doc_id, bytes(row.kept), tuple(map(tuple, row.removed)))
            for row in actual
        )
        == expected
    )
    assert {(row.block, row["_found"], row["_record"]) for row in actual} == {
        ("mine",) * 3
    }


def test_whole_characters_option_preserves_valid_utf8(spark):
    docs = spark.createDataFrame(
        [(1, "-" * 60 + "é"), (2, "ok" + "-" * 60 + "è!")], DOCUMENT_SCHEMA
    )
    assert remove_repeated_bytes(docs).filter("doc_id = 2").first().kept == b"ok\xa8!"
    assert (
        remove_repeated_bytes(docs, whole_characters=True)
        .filter("doc_id = 2")
        .first()
        .kept
        == b"ok!"
    )


@pytest.mark.parametrize("k", [13, 3])
def test_repeated_words_match_brute_force(spark, k):
    rows = make_edge_case_corpus(k)
    tokenized = [(doc_id, tuple((text or "").split())) for doc_id, text in rows]
    expected = Counter(
        (
            doc_id,
            len(words),
            " ".join(
                word for word, is_duplicate in zip(words, mask) if not is_duplicate
            ),
            tuple(mask_to_spans(mask)),
        )
        for (doc_id, words), mask in zip(
            tokenized, duplicate_window_masks(tokenized, k)
        )
    )
    docs = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    actual = remove_repeated_words(docs, k, block_bytes=60_000).collect()
    assert (
        Counter(
            (row.doc_id, row.n_words, row.kept, tuple(map(tuple, row.removed)))
            for row in actual
        )
        == expected
    )


def test_repeated_spans_include_source_document_and_offset(spark):
    docs = spark.createDataFrame(
        [(4, "x a b c d e"), (7, "y z a b c d e w"), (9, "b c d")], DOCUMENT_SCHEMA
    )
    spans = find_repeated_spans(docs, k=3).drop("text_key")
    assert sorted(map(tuple, spans.collect())) == [(7, 2, 7, 4, 1), (9, 0, 3, 4, 2)]


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_null_or_empty_text(spark, remove, rows):
    actual = remove(spark.createDataFrame(rows, DOCUMENT_SCHEMA)).collect()
    assert [(len(row.kept), row.removed) for row in actual] == [(0, [])] * len(rows)
