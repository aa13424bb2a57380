import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fairfold.llm.bpe import Tokenizer, Vocabulary, build_corpus_tokenizer
from fairfold.llm.feistel import Permutation
from fairfold.llm.training_shards import TrainingShards, write_training_shards
from fairfold.llm.transducer import Transducer, compile_transducer
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    make_edge_case_corpus,
    with_conflicting_columns,
)

FRAGMENTS = [
    *" \n\t'stdm1.é語\x00\x85\xa0 \x1c",
    "re",
    "ll",
    "ve",
    " the",
    "'s",
    "<|endoftext|>",
    "<|",
    "🙂",
    "aa",
]
TEXTS = (
    st.lists(st.sampled_from(FRAGMENTS)).map("".join)
    | st.text()
    | st.text("ab=", min_size=60, max_size=200)
)


def make_transducer(directory, ids_by_word: dict) -> Transducer:
    path = directory / "lexicon"
    path.write_bytes(compile_transducer(ids_by_word))
    return Transducer(str(path))


@pytest.fixture(scope="module")
def lexicon(tmp_path_factory, library_tokenizer):
    words = [" the", " there", "re", "rest", "'s", " 語語", "aaaaaaa", " sdtmsdtm"]
    return make_transducer(
        tmp_path_factory.mktemp("words"),
        {w.encode(): library_tokenizer.encode(w).ids for w in words},
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_encode_matches_tokenizers_library(
    vocabulary, library_tokenizer, lexicon, texts
):
    ids = vocabulary.encode(pa.array(texts), lexicon)
    assert ids.to_pylist() == [
        library_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert vocabulary.decode(ids).to_pylist() == texts


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_250, 50_260)))
def test_decode_matches_tokenizers_library(vocabulary, library_tokenizer, ids):
    decoded = vocabulary.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        library_tokenizer.decode(ids, skip_special_tokens=False)
    ]


def test_transducer_shares_suffixes_and_rejects_unknown_words(tmp_path):
    stems = {b"walk": 1, b"jump": 2}
    suffixes = {b"": (), b"ing": (7,), b"ed": (8,)}
    transducer = make_transducer(
        tmp_path,
        {
            stem + suffix: (stems[stem], *suffixes[suffix])
            for stem in stems
            for suffix in suffixes
        },
    )
    # Expected states: the root, three inside each stem, one shared after the stems, two in "ing", one in "ed", two at the end.
    assert transducer.root + 1 == 13
    data = np.frombuffer(b"jumpingwalked", np.uint8)
    counts, ids = transducer.look_up(data, np.array([0, 7]), np.array([7, 5]))
    assert (counts.tolist(), ids.tolist()) == ([2, 0], [2, 7])


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="only byte-level"):
        Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.mark.parametrize("rows", [[*make_edge_case_corpus(), (1, "ab" * 40_000)], []])
def test_document_encode_decode_round_trip(spark, vocabulary, library_tokenizer, rows):
    docs = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    tokenizer = build_corpus_tokenizer(docs, vocabulary, max_words=500)
    encoded_df = tokenizer.encode(docs, round_trip=True)
    actual = tokenizer.decode(
        encoded_df.withColumnRenamed("decoded", "at_once")
    ).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    for row in actual:
        assert row.token_ids == library_tokenizer.encode(row.text or "").ids
        assert row.decoded == row.at_once == (row.text or "")


@given(st.integers(0, 3000), st.integers(-(2**63), 2**64))
def test_permutation_is_bijective_and_invertible(size, key):
    permutation = Permutation(size, key)
    slots = permutation.forward(np.arange(size))
    assert sorted(slots) == permutation.backward(slots).tolist() == list(range(size))


def test_different_keys_give_uncorrelated_permutations():
    permutations = [
        np.arange(5000),
        *(Permutation(5000, key).forward(np.arange(5000)) for key in (1, 2)),
    ]
    assert np.abs(np.corrcoef(permutations) - np.eye(3)).max() < 0.06


def test_shards_contain_all_documents_and_support_resumed_reads(
    spark, vocabulary, library_tokenizer, tmp_path
):
    rows = make_edge_case_corpus()
    tokenizer = Tokenizer(spark, vocabulary, pa.array([" ta", " mo"]))

    def write_shards(rows: list[tuple]) -> TrainingShards:
        docs = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
        return write_training_shards(
            docs,
            tokenizer,
            str(tmp_path),
            128,
            shard_sequences=400,
            block_bytes=100_000,
        )

    shards = write_shards(rows)
    sequences = np.concatenate(list(shards.read()))
    index = shards.index().orderBy("sequence_no").collect()
    slots = [row.slot for row in index]
    assert (
        slots
        == Permutation(len(sequences), 42).forward(np.arange(len(sequences))).tolist()
    )
    assert all(
        hashlib.sha256(sequences[row.slot].tobytes()).hexdigest() == row.sha256
        for row in index
    )
    assert all(
        (row.shard, row.byte_offset) == (row.slot // 400, row.slot % 400 * 260)
        for row in index
    )
    assert {doc_id for row in index for doc_id in row.doc_ids} == {
        doc_id for doc_id, text in rows if text
    }

    token_stream = np.concatenate(
        [sequences[row.slot, : row.n_tokens] for row in index]
    )
    texts = library_tokenizer.decode(
        token_stream.tolist(), skip_special_tokens=False
    ).split("<|endoftext|>")
    assert Counter(texts[:-1]) == Counter(text for _, text in rows if text)

    rewritten_shards = write_shards(random.Random(0).sample(rows, len(rows)))
    assert TrainingShards.latest(spark, str(tmp_path)).layout == rewritten_shards.layout
    assert np.array_equal(
        np.concatenate(list(rewritten_shards.read(start_slot=777, batch_size=50))),
        sequences[777:],
    )


def test_empty_corpus_produces_no_shards(spark, vocabulary):
    tokenizer = Tokenizer(spark, vocabulary, pa.array([], pa.string()))
    shards = write_training_shards(
        spark.createDataFrame([(1, None), (2, "")], DOCUMENT_SCHEMA), tokenizer
    )
    assert shards.index().collect() == list(shards.read()) == []
