"""Write and read binary shards of fixed-length token id sequences, stored in training order."""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairfold.llm.arrays import lengths_to_offsets, ranges
from fairfold.llm.bpe import Tokenizer, valid_utf8_text
from fairfold.llm.corpus import (
    BLOCK_BYTES,
    estimate_corpus_bytes,
    materialize_stage,
    short_lived_shuffles,
)
from fairfold.llm.feistel import Permutation
from fairfold.operators.batches import ragged_array, split_by_column
from fairfold.operators.lookup import LookupTable
from fairfold.operators.ordering import DEFAULT_SEED, with_running_totals
from fairfold.session import get_shuffle_partitions
from fairfold.sources import filesystem
from fairfold.sources.results import Run, get_latest_run, publish
from fairfold.sources.scratch import release

# Spark's text writer is used because it commits the shards on any file system and tolerates executor loss. It
# appends a delimiter to each record; four zero bytes keep the token ids aligned.
RECORD_DELIMITER = "\0\0\0\0"
# Shards are written in this many sequential waves, so only a fraction of the tokens is shuffled at a time.
TASK_WAVES = 4


@dataclass(frozen=True)
class Layout:
    """Slot ``s`` is the record at byte ``s % shard_sequences * stride`` of shard ``s // shard_sequences``."""

    n_sequences: int
    sequence_length: int
    shard_sequences: int
    dtype: str
    stride: int
    separator_id: int
    seed: int


@dataclass(frozen=True)
class TrainingShards:
    """A published run: ``layout.json``, the ``index`` table, and one file per ``shards/shard=<n>`` directory."""

    run: Run
    layout: Layout

    @classmethod
    def latest(cls, spark: SparkSession, output_dir: str) -> "TrainingShards":
        run = get_latest_run(spark, output_dir)
        return cls(run, Layout(**run.read_json("layout.json")))

    def index(self) -> DataFrame:
        """Return one row per sequence with its ``slot``, ``shard``, ``byte_offset`` and content metadata.

        Concatenating the first ``n_tokens`` ids of each sequence in ``sequence_no`` order reconstructs the documents.
        ``doc_ids`` lists the documents with a token in the sequence, and ``sha256`` is the checksum of its stored ids.
        """
        return self.run.read("index")

    def read(self, start_slot: int = 0, batch_size: int = 256) -> Iterator[np.ndarray]:
        """Yield sequences in training order, as matrices of up to ``batch_size`` rows. Resuming costs one seek."""
        layout, spark = self.layout, self.run.spark
        first_shard, n_skipped = divmod(start_slot, layout.shard_sequences)
        for shard in range(
            first_shard, math.ceil(layout.n_sequences / layout.shard_sequences)
        ):
            (path,) = filesystem.glob(
                spark, self.run.path(f"shards/shard={shard}/part-*")
            )
            for chunk in filesystem.read_chunks(
                spark, path, n_skipped * layout.stride, batch_size * layout.stride
            ):
                records = np.frombuffer(chunk, layout.dtype).reshape(
                    len(chunk) // layout.stride, -1
                )
                yield records[:, : layout.sequence_length]
            n_skipped = 0


def write_training_shards(
    docs: DataFrame,
    tokenizer: Tokenizer,
    output_dir: str | None = None,
    sequence_length: int = 2048,
    shard_sequences: int = 4096,
    separator: str = "<|endoftext|>",
    seed: int = DEFAULT_SEED,
    block_bytes: int = BLOCK_BYTES,
) -> TrainingShards:
    """Tokenize all documents, pack them into sequences, and write them in a random order determined by ``seed``.

    Each document ends with the ``separator`` token and may span multiple sequences. Documents are packed in blocks
    of about ``block_bytes``, and the last sequence of each block is padded with separators, so no token is dropped.
    A keyed Feistel permutation then assigns each sequence a slot without sorting, and each range of
    ``shard_sequences`` slots becomes one file. The output does not depend on input order or partitioning.

    Null and empty texts are skipped. Duplicate rows are packed once per occurrence, and rows with a null id are
    included. Empty input produces a run with no shards. Other columns are ignored, regardless of their names.
    """
    if sequence_length < 1 or shard_sequences < 1:
        raise ValueError("sequence_length and shard_sequences must be positive")
    spark = docs.sparkSession
    dtype = np.dtype("<u2" if len(tokenizer.vocabulary.tokens) <= 2**16 else "<u4")
    separator_id = tokenizer.vocabulary.specials[separator.encode()]
    sequences = materialize_stage(
        _pack_sequences(
            docs, tokenizer, sequence_length, dtype.type(separator_id), block_bytes
        )
    )
    stride = sequence_length * dtype.itemsize + len(RECORD_DELIMITER)
    layout = Layout(
        sequences.count(),
        sequence_length,
        shard_sequences,
        dtype.str,
        stride,
        separator_id,
        seed,
    )
    with_slots = _assign_slots(sequences, layout)

    n_shards = math.ceil(layout.n_sequences / shard_sequences)
    shards_per_wave = max(math.ceil(n_shards / TASK_WAVES), 1)
    with publish(spark, "training_shards", output_dir) as run, short_lived_shuffles(
        spark
    ):
        run.write("index", with_slots.drop("ids"))
        for first_shard in range(0, n_shards, shards_per_wave):
            wave_df = with_slots.filter(
                F.col("shard").between(first_shard, first_shard + shards_per_wave - 1)
            ).repartitionById(shards_per_wave, "shard")
            records = wave_df.sortWithinPartitions("shard", "slot").select(
                "shard", F.col("ids").cast("string")
            )
            writer = (
                records.write.partitionBy("shard")
                .mode("append")
                .option("maxRecordsPerFile", 0)
            )
            writer.text(
                run.path("shards"), compression="none", lineSep=RECORD_DELIMITER
            )
        run.write_json("layout.json", asdict(layout))
    release(sequences)
    return TrainingShards(run, layout)


class _SequencePacker:
    """Packs one block's stream of documents into fixed-length sequences, buffering only the leftover tokens."""

    def __init__(self, block: int, length: int, separator_id: np.integer):
        self.block = block
        self.length = length
        self.separator_id = separator_id
        self.n_packed = 0
        self.ids = np.empty(0, separator_id.dtype)
        # Ids of the buffered documents and the number of buffered tokens for each.
        self.doc_ids = pa.array([], pa.int64())
        self.counts = np.empty(0, np.int64)

    def add(self, doc_ids: pa.Array, encoded: pa.ListArray) -> pa.RecordBatch:
        """Append documents to the buffer and return any completed sequences."""
        tokens = encoded.values.to_numpy().astype(self.ids.dtype)
        self.ids = np.append(
            self.ids,
            np.insert(tokens, encoded.offsets.to_numpy()[1:], self.separator_id),
        )
        self.counts = np.append(self.counts, encoded.value_lengths().to_numpy() + 1)
        self.doc_ids = pa.concat_arrays([self.doc_ids, doc_ids])
        return self._cut(self.length)

    def finish(self) -> pa.RecordBatch:
        """Flush any remaining tokens as a final sequence padded with separators."""
        n_tokens = len(self.ids)
        self.ids = np.pad(
            self.ids, (0, -n_tokens % self.length), constant_values=self.separator_id
        )
        return self._cut(n_tokens)

    def _cut(self, n_tokens: int) -> pa.RecordBatch:
        starts = np.arange(len(self.ids) // self.length) * self.length
        records = [self.ids[start : start + self.length].tobytes() for start in starts]
        offsets = lengths_to_offsets(self.counts)
        doc_starts = np.searchsorted(offsets, starts, "right") - 1
        doc_ends = np.searchsorted(offsets, starts + n_tokens)
        sequences = {
            "block": np.full(len(starts), self.block, np.int32),
            "position": self.n_packed + np.arange(len(starts)),
            "n_tokens": np.full(len(starts), n_tokens, np.int32),
            "doc_ids": ragged_array(
                doc_ends - doc_starts,
                self.doc_ids.take(ranges(doc_starts, doc_ends - doc_starts)),
            ),
            "sha256": pa.array(
                [hashlib.sha256(record).hexdigest() for record in records], pa.string()
            ),
            "ids": pa.array(records, pa.binary()),
        }
        self.n_packed += len(starts)
        self.ids = self.ids[len(starts) * self.length :]
        remaining = np.minimum(self.counts, offsets[1:] - len(starts) * self.length)
        self.doc_ids, self.counts = (
            self.doc_ids.filter(remaining > 0),
            remaining[remaining > 0],
        )
        return pa.record_batch(sequences)


def _pack_sequences(
    docs: DataFrame,
    tokenizer: Tokenizer,
    length: int,
    separator_id: np.integer,
    block_bytes: int,
) -> DataFrame:
    encode = tokenizer.text_encoder()

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk for batch in batches for chunk in split_by_column(batch, "block")
        )
        for block, block_chunks in groupby(chunks, itemgetter(0)):
            packer = _SequencePacker(block, length, separator_id)
            for _, chunk in block_chunks:
                row_offset = 0
                for encoded in encode(chunk["text"]):
                    yield packer.add(
                        chunk["doc_id"].slice(row_offset, len(encoded)), encoded
                    )
                    row_offset += len(encoded)
            yield packer.finish()

    non_empty_docs = docs.select(
        F.col("doc_id").cast("bigint"), valid_utf8_text()
    ).filter("text != ''")
    n_blocks = max(math.ceil(estimate_corpus_bytes(non_empty_docs) / block_bytes), 1)
    return (
        non_empty_docs.selectExpr("*", "xxhash64(doc_id, text) AS draw")
        .selectExpr("*", f"int(pmod(draw, {n_blocks})) AS block")
        .repartitionById(
            min(n_blocks, get_shuffle_partitions(docs.sparkSession)), "block"
        )
        .sortWithinPartitions("block", "draw", "doc_id")
        .mapInArrow(
            pack_partition,
            "block int, position bigint, n_tokens int, doc_ids array<bigint>, sha256 string, ids binary",
        )
    )


def _assign_slots(sequences: DataFrame, layout: Layout) -> DataFrame:
    permutation = Permutation(layout.n_sequences, layout.seed)

    @F.arrow_udf("bigint")
    def compute_slot(sequence_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(sequence_numbers.to_numpy()))

    totals = with_running_totals(
        sequences.groupBy("block").count(), ["block"], {"sequences": "count"}
    )
    block_offsets = LookupTable(
        totals.selectExpr("block", "sequences_so_far - count AS first"), ["block"]
    )
    return (
        block_offsets.attach(sequences)
        .withColumn("sequence_no", F.expr("first + position"))
        .withColumn("slot", compute_slot("sequence_no"))
        .selectExpr(
            "slot",
            f"int(slot div {layout.shard_sequences}) AS shard",
            f"slot % {layout.shard_sequences} * {layout.stride} AS byte_offset",
            *("sequence_no", "n_tokens", "doc_ids", "sha256", "ids"),
        )
    )
