"""Byte-level BPE encoding and decoding of documents.

Frequent words and their token ids are compiled into a finite-state transducer that every executor memory-maps. All
other words go through the exact BPE merges, so this lexicon affects encoding speed but never the output.
"""

import json
import os
import re
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fairfold.llm.arrays import lengths_to_offsets, batch_slices, ranges
from fairfold.llm.corpus import materialize_stage, with_struct_fields
from fairfold.llm.frequent import collect_most_frequent, summed
from fairfold.llm.merges import MergeRules
from fairfold.llm.pretokens import build_char_class_table, find_word_offsets
from fairfold.llm.texts import (
    TextColumn,
    TextBuffer,
    to_byte_strings,
    iter_text_batches,
)
from fairfold.llm.transducer import (
    END_LABEL,
    MAX_WORD_BYTES,
    Transducer,
    compile_transducer,
)
from fairfold.operators.batches import ragged_array, spread
from fairfold.sources import filesystem
from fairfold.sources.scratch import release, get_scratch_folder

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
MAX_LEXICON_WORDS = 2**16
BATCH_BYTES = 2**22
# Bytes that map to their own code point in a vocabulary file. The rest map, in order, to U+0100 onward.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class Vocabulary:
    """A byte-level BPE vocabulary in the ``tokenizers`` JSON format. Truncation and padding are not applied."""

    def __init__(self, config: dict):
        _validate_byte_level_bpe(config)
        non_printable = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
        to_byte = {byte: byte for byte in PRINTABLE_BYTES} | dict(
            enumerate(non_printable, 0x100)
        )
        ids = config["model"]["vocab"]
        pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in config["model"]["merges"]
        )
        self.merges = MergeRules(
            np.array(
                [ids[chr(code)] for code in sorted(to_byte, key=to_byte.get)], np.int32
            ),
            np.array(
                [(ids[left], ids[right], ids[left + right]) for left, right in pairs],
                np.int32,
            ).reshape(-1, 3),
        )
        self.specials = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            token_id: token.translate(to_byte).encode("latin-1")
            for token, token_id in ids.items()
        }
        id_to_bytes |= {token_id: token for token, token_id in self.specials.items()}
        self.tokens = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)],
            pa.large_binary(),
        )
        self.kinds = build_char_class_table()

    @staticmethod
    def load(path: str | None = None) -> "Vocabulary":
        """Load a vocabulary from a local file. Defaults to ``$TOKENIZER_DIR/byte_bpe_50k.json``."""
        vocab_file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        return Vocabulary(json.loads(vocab_file.read_bytes()))

    def split(self, column: TextColumn) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize valid UTF-8 texts. Return the words and each text's offset into them, then the word count."""
        texts, special_spans = TextBuffer(column), []
        if any(special in texts.raw for special in self.specials):
            pattern = re.compile(
                b"|".join(map(re.escape, sorted(self.specials, key=len, reverse=True)))
            )
            for start, end in zip(texts.bounds, texts.bounds[1:]):
                special_spans += [
                    match.span() for match in pattern.finditer(texts.raw, start, end)
                ]
        offsets = find_word_offsets(
            texts, self.kinds, np.array(special_spans, np.int64).reshape(-1, 2)
        )
        return _binary_array(offsets, pa.py_buffer(texts.raw)), np.searchsorted(
            offsets, texts.bounds
        )

    def encode(self, column: TextColumn, lexicon: Transducer) -> pa.ListArray:
        """Encode texts to token ids. Each distinct word is encoded once, by lexicon lookup or else by BPE merges."""
        words, text_offsets = self.split(column)
        dict_array = words.dictionary_encode()
        data, starts, lengths = _unpack_binary_array(dict_array.dictionary)
        counts, lexicon_ids = lexicon.look_up(data, starts, lengths)
        id_starts = lengths_to_offsets(counts)[:-1]
        misses = np.flatnonzero(counts == 0)
        counts[misses], merged_ids = self.merges.apply(
            data, starts[misses], lengths[misses]
        )
        id_starts[misses] = len(lexicon_ids) + lengths_to_offsets(counts[misses])[:-1]
        ids = np.concatenate(
            [lexicon_ids, merged_ids, np.array(list(self.specials.values()), np.int32)]
        )

        special = np.asarray(
            pc.index_in(
                dict_array.dictionary, pa.array(self.specials, words.type)
            ).fill_null(-1)
        )
        id_starts[special >= 0], counts[special >= 0] = (
            len(ids) - len(self.specials) + special[special >= 0],
            1,
        )

        codes = dict_array.indices.to_numpy().astype(np.int64)
        counts = counts[codes]
        return ragged_array(
            np.diff(lengths_to_offsets(counts)[text_offsets]),
            pa.array(ids[ranges(id_starts[codes], counts)]),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        flat_ids = np.asarray(ids.flatten().fill_null(-1))
        token_bytes = self.tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.tokens)))
        )
        data, starts, lengths = _unpack_binary_array(token_bytes)
        text_offsets = np.append(starts, lengths.sum())[
            lengths_to_offsets(np.asarray(ids.value_lengths().fill_null(0)))
        ]
        texts = _binary_array(text_offsets, pa.py_buffer(data))
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in to_byte_strings(texts)],
                pa.string(),
            )


class Tokenizer:
    """A vocabulary plus a lexicon compiled from ``words``, distributed to all executors."""

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary, words: pa.Array):
        valid_words = [
            word
            for word in to_byte_strings(words)
            if 0 < len(word) <= MAX_WORD_BYTES and END_LABEL not in word
        ]
        counts, ids = vocabulary.merges.apply(
            *_unpack_binary_array(pa.array(valid_words, pa.large_binary()))
        )
        self.vocabulary = vocabulary
        self.lexicon_file = f"lexicon-{uuid.uuid4().hex}.fst"
        path = f"{get_scratch_folder(spark)}/{self.lexicon_file}"
        fst_bytes = compile_transducer(
            dict(zip(valid_words, ragged_array(counts, pa.array(ids)).to_pylist()))
        )
        filesystem.write_bytes(spark, path, fst_bytes)
        spark.sparkContext.addFile(filesystem.glob(spark, path)[0])

    def text_encoder(self) -> Callable[[TextColumn], Iterator[pa.ListArray]]:
        """Return an executor-side function that encodes a column of valid UTF-8 texts into batches of token ids."""
        vocabulary = self.vocabulary
        lexicon_file = self.lexicon_file

        def encode(texts: TextColumn) -> Iterator[pa.ListArray]:
            lexicon = Transducer(SparkFiles.get(lexicon_file))
            return (
                vocabulary.encode(chunk, lexicon)
                for chunk in iter_text_batches(texts, BATCH_BYTES)
            )

        return encode

    def encode(self, docs: DataFrame, round_trip: bool = False) -> DataFrame:
        """Add ``token_ids`` for each row's full ``text``. With ``round_trip``, also decode them into ``decoded``.

        The ids match the ``tokenizers`` library with ``add_special_tokens=False``; a special token that appears in
        the text is still encoded as its id. Null or empty texts have no tokens, and invalid UTF-8 is treated as
        U+FFFD. Rows are encoded independently, so document ids, duplicates and ties have no effect, and empty input
        gives empty output. The new columns overwrite any with the same name, and all other columns are preserved.
        """
        encode = self.text_encoder()
        vocabulary = self.vocabulary

        @F.arrow_udf("token_ids array<int>" + ", decoded string" * round_trip)
        def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in (ids for texts in batches for ids in encode(texts)):
                fields = (
                    {"token_ids": ids, "decoded": vocabulary.decode(ids)}
                    if round_trip
                    else {"token_ids": ids}
                )
                yield pa.record_batch(fields).to_struct_array()

        return with_struct_fields(spread(docs), encode_udf(valid_utf8_text()))

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode ``token_ids`` into a ``decoded`` text column, including any special tokens.

        Null and unknown ids are skipped, a null list decodes to an empty string, and invalid UTF-8 becomes U+FFFD.
        """
        vocabulary = self.vocabulary

        @F.arrow_udf("string")
        def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in batches:
                for row_slice in batch_slices(
                    np.asarray(ids.value_lengths().fill_null(0)), BATCH_BYTES
                ):
                    yield vocabulary.decode(ids[row_slice])

        return df.withColumn(
            "decoded", decode_udf(F.col("token_ids").cast("array<int>"))
        )


def valid_utf8_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(F.col("text").cast("string")).alias("text")


def build_corpus_tokenizer(
    docs: DataFrame, vocabulary: Vocabulary, max_words: int = MAX_LEXICON_WORDS
) -> Tokenizer:
    """Build a tokenizer whose lexicon holds up to ``max_words`` of the most frequent words in the corpus."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in iter_text_batches(batch["text"], BATCH_BYTES)
        )
        chunk_counts = (
            vocabulary.split(chunk)[0].value_counts().flatten() for chunk in chunks
        )
        return summed(
            pa.table({"word": words.cast(pa.binary()), "count": counts})
            for words, counts in chunk_counts
        )

    partial_counts_df = spread(docs.select(valid_utf8_text())).mapInArrow(
        count_words, "word binary, count bigint"
    )
    short_words_df = partial_counts_df.filter(f"length(word) <= {MAX_WORD_BYTES}")
    counts_df = materialize_stage(
        short_words_df.groupBy("word")
        .agg(F.sum("count").alias("count"))
        .filter("count > 1")
    )
    words = collect_most_frequent(counts_df, max_words)["word"]
    release(counts_df)
    return Tokenizer(docs.sparkSession, vocabulary, words)


def build_vocab_tokenizer(spark: SparkSession, vocabulary: Vocabulary) -> Tokenizer:
    """Build a tokenizer whose lexicon is the vocabulary's tokens, for when a word count pass is not worth the cost."""
    return Tokenizer(spark, vocabulary, vocabulary.tokens)


def _binary_array(offsets: np.ndarray, data: pa.Buffer) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), data]
    )


def _unpack_binary_array(
    values: pa.LargeBinaryArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the data buffer and each value's start offset and length. The array must not be sliced."""
    _, offsets, data = values.buffers()
    offsets = (
        np.frombuffer(offsets, np.int64, len(values) + 1)
        if len(values)
        else np.zeros(1, np.int64)
    )
    return np.frombuffer(data or b"", np.uint8), offsets[:-1], np.diff(offsets)


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    )
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "only byte-level BPE without normalization, prefixes or dropout is supported"
        )
