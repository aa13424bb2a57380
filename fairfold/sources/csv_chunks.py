"""Parse plain or archived CSV files of any size into numbered records, splitting large files across tasks.

One task opens each file and reads its header. If the remainder fits in one chunk, that task parses the whole file.
Otherwise it only emits chunks: byte ranges of a plain file, or slices of a decompressed stream or in-memory payload.

Line breaks can occur inside quoted fields, so record boundaries cannot be determined from a chunk alone. Each chunk is
therefore summarized for all four possible initial parser states. A prefix scan over a file's summaries resolves each
chunk's actual initial state and first record number, and rejects the file if any part is corrupt. The chunks are then
parsed in parallel. Only fragments of records that span a chunk boundary are shuffled for reassembly.
"""

import codecs
import io
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import BinaryIO, NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from fairfold.functions.columns import named_exprs
from fairfold.operators.batches import ragged_array, coalesce_batches
from fairfold.operators.lookup import LookupTable
from fairfold.session import get_shuffle_partitions
from fairfold.sources.archives import ARCHIVE_READ_ERRORS, open_member
from fairfold.sources.csv_cells import ChunkScan, ParserState
from fairfold.sources.loose_files import FileSystemCache
from fairfold.sources.scratch import materialize

CHUNK_BYTES = 4 * 2**20
CHUNKS_PER_TASK = 32
# Longer records are rejected without being parsed. One unmatched quote can turn the rest of a file into one record.
MAX_RECORD_BYTES = 128 * 2**20
# Maximum number of header cells, and of cells retained for review from a record with the wrong field count.
MAX_CELLS = 2**20
HEADER_READ_BYTES = 1024
UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

# Schema shared by all stages. Each stage populates only the fields that apply to it.
CHUNK_SCHEMA = pa.schema(
    {
        # Output line: a record or, if row_no is null, a file-level entry with the header in cells.
        "file_id": pa.int64(),
        "file_kind": pa.string(),
        "row_no": pa.int64(),
        "reason": pa.string(),
        "detail": pa.string(),
        "cells": pa.list_(pa.string()),
        "file_name": pa.string(),
        "sha256": pa.string(),
        # Chunk or fragment: compressed data or a byte range, plus the header's column count and selected indices.
        "chunk_no": pa.int64(),
        "size": pa.int64(),
        "data": pa.binary(),
        "uri": pa.string(),
        "offset": pa.int64(),
        "width": pa.int64(),
        "positions": pa.list_(pa.int64()),
        # Chunk summary: results per initial state, partial UTF-8 sequences at either end, and the resolved state.
        "last_states": pa.list_(pa.int64()),
        "n_records": pa.list_(pa.int64()),
        "cut_start": pa.binary(),
        "cut_end": pa.binary(),
        "state": pa.int64(),
    }
)
LINE_COLUMNS = CHUNK_SCHEMA.names[: CHUNK_SCHEMA.names.index("chunk_no")]
CHUNK_KEY = ["file_id", "chunk_no"]


class Layout(Protocol):
    """Read options for one file kind. ``header`` lists the columns to select, or is None to select all."""

    separator: str
    members: Sequence[str]
    header: Sequence[str] | None


def split_files(
    files: DataFrame,
    layouts: Mapping[str, Layout],
    max_record_bytes: int = MAX_RECORD_BYTES,
    validate: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Parse files into materialized ``LINE_COLUMNS``: one row per file, plus one per record of each accepted file.

    A file is accepted if it has no rejection ``reason``. ``files`` must have ``file_id``, ``file_kind``,
    ``file_name``, ``sha256``, ``status``, and either ``payload`` or ``uri``. ``validate`` may set further rejection
    reasons on records, based on their cells, before they are materialized.
    """
    reader = _ChunkReader(layouts, min(CHUNK_BYTES, max_record_bytes), max_record_bytes)
    schema = from_arrow_schema(CHUNK_SCHEMA)
    opened_df = materialize(
        validate(files.mapInArrow(reader.open_files, schema)), bulky=True
    )
    chunks = opened_df.where("chunk_no IS NOT NULL")
    lines = opened_df.where("chunk_no IS NULL")
    if not (n_chunks := chunks.count()):
        return lines.select(LINE_COLUMNS)

    n_tasks = min(
        n_chunks,
        max(
            get_shuffle_partitions(files.sparkSession),
            math.ceil(n_chunks / CHUNKS_PER_TASK),
        ),
    )
    chunks = chunks.repartition(n_tasks, *CHUNK_KEY)
    summaries = chunks.mapInArrow(reader.summarize, schema)
    prefix_scan_df = materialize(
        summaries.groupBy("file_id").applyInArrow(_prefix_scan, schema)
    )
    initial_states = prefix_scan_df.select(*CHUNK_KEY, "state", "row_no").hint(
        "shuffle_hash"
    )
    chunks_with_state = chunks.drop("state", "row_no").join(initial_states, CHUNK_KEY)
    parsed_df = materialize(
        validate(chunks_with_state.mapInArrow(reader.split_chunks, schema)), bulky=True
    )

    fragments = parsed_df.where("chunk_no IS NOT NULL")
    record_key = ["file_id", "file_kind", "row_no"]
    record_sizes = fragments.groupBy(*record_key).agg(*named_exprs(n_bytes="sum(size)"))
    oversized = LookupTable(
        record_sizes.where(f"n_bytes > {max_record_bytes}"), record_key
    )
    reassembled_df = (
        oversized.attach(fragments, "left_anti")
        .groupBy(*record_key)
        .applyInArrow(lambda group: reader.join(group), schema)
    )
    rejected_df = oversized.table.select(
        *record_key,
        *named_exprs(reason="'too_long'", detail="concat(n_bytes, ' bytes')"),
    )
    for stage_df in (
        prefix_scan_df,
        parsed_df,
        materialize(validate(reassembled_df), bulky=True),
    ):
        lines = lines.union(stage_df.where("chunk_no IS NULL"))
    return lines.select(LINE_COLUMNS).unionByName(rejected_df, allowMissingColumns=True)


class _FileHeader(NamedTuple):
    """A file's parsed header, the bytes read past it, and the file offset of those bytes."""

    header: list[str]
    rest: bytes
    offset: int


@dataclass(frozen=True)
class _ChunkReader:
    """Executor-side parsing logic. Chunks and fragments are handled as dicts of ``CHUNK_SCHEMA`` fields."""

    layouts: Mapping[str, Layout]
    chunk_bytes: int
    max_record_bytes: int

    def open_files(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_cache = FileSystemCache()
        return coalesce_batches(
            batch for file in _rows(batches) for batch in self._open(file, fs_cache)
        )

    def summarize(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_cache = FileSystemCache()
        for chunk in _rows(batches):
            try:
                content = _read_chunk_content(chunk, fs_cache)
                start = min(
                    3, len(content) - len(content.lstrip(UTF8_CONTINUATION_BYTES))
                )
                end = start + codecs.utf_8_decode(content[start:])[1]
            except ARCHIVE_READ_ERRORS as error:
                yield _build_chunk_batch(chunk | _build_error_fields(error), data=None)
                continue
            scans = (self._scan(chunk, content, state) for state in ParserState)
            last_states, n_records = zip(
                *((int(scan.last_state), len(scan.record_ends())) for scan in scans)
            )
            partial_chars = {"cut_start": content[:start], "cut_end": content[end:]}
            yield _build_chunk_batch(
                chunk | partial_chars,
                data=None,
                positions=None,
                last_states=last_states,
                n_records=n_records,
            )

    def split_chunks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        fs_cache = FileSystemCache()
        return coalesce_batches(
            batch
            for chunk in _rows(batches)
            for batch in self._split(chunk, _read_chunk_content(chunk, fs_cache))
        )

    def join(self, fragments: pa.Table) -> pa.Table:
        parts = fragments.sort_by("chunk_no").to_pylist()
        content = b"".join(
            _read_chunk_content(part, FileSystemCache()) for part in parts
        )
        return pa.Table.from_batches(
            self._records(parts[0], content, parts[0]["row_no"]), CHUNK_SCHEMA
        )

    def _open(self, file: dict, fs_cache: FileSystemCache) -> Iterator[pa.RecordBatch]:
        """Yield the output lines of a small or rejected file, or else its chunks (chunk 0 holds the file-level entry)."""
        file_entry = {
            name: file[name] for name in ("file_id", "file_kind", "file_name", "sha256")
        }
        layout = self.layouts.get(file["file_kind"])
        chunk_no = None
        if file["status"] != "ok":
            yield _build_chunk_batch(file_entry, reason=file["status"])
            return
        try:
            if layout is None:
                raise KeyError("unknown kind of file")
            with (
                io.BytesIO(file["payload"])
                if "payload" in file
                else fs_cache.open(file["uri"])
            ) as source:
                stream = open_member(source, layout.members)
                header, content, offset = self._start(stream, layout.separator)
                content += stream.read(max(self.chunk_bytes - len(content), 0))
                header_entry = file_entry | _match_header(header, layout.header)
                if len(content) < self.chunk_bytes:
                    content.decode()
                    yield _build_chunk_batch(header_entry)
                    yield from (
                        ()
                        if header_entry["reason"]
                        else self._records(header_entry, content, 0)
                    )
                    return
                shared_fields = header_entry | {
                    "reason": None,
                    "detail": None,
                    "cells": None,
                }
                yield _build_chunk_batch(
                    header_entry | _compress_content(content), chunk_no=(chunk_no := 0)
                )
                for chunk_no, chunk in enumerate(
                    self._chunks(stream, file.get("uri"), offset + len(content)),
                    start=1,
                ):
                    yield _build_chunk_batch(shared_fields | chunk, chunk_no=chunk_no)
        except ARCHIVE_READ_ERRORS as error:
            last_chunk = (
                {}
                if chunk_no is None
                else _compress_content(b"") | {"chunk_no": chunk_no + 1}
            )
            yield _build_chunk_batch(
                file_entry | _build_error_fields(error) | last_chunk
            )

    def _start(self, stream: BinaryIO, separator: str) -> _FileHeader:
        prefix = stream.read(len(codecs.BOM_UTF8))
        content = prefix.removeprefix(codecs.BOM_UTF8)
        bytes_read = len(prefix)
        while True:
            block = stream.read(
                max(min(HEADER_READ_BYTES, self.chunk_bytes), len(content))
            )
            content = (content + block).lstrip(b"\r\n")
            bytes_read = bytes_read + len(block)
            record_ends = ChunkScan(content, separator).record_ends()
            header_end = int(record_ends[0]) if len(record_ends) else len(content)
            if header_end > self.max_record_bytes:
                raise ValueError(
                    f"the header has more than {self.max_record_bytes} bytes"
                )
            if len(record_ends) or not block:
                break
        content[:header_end].decode()
        header = ChunkScan(content[:header_end], separator).records().values
        if len(header) > MAX_CELLS:
            raise ValueError(f"the header has more than {MAX_CELLS} columns")
        return _FileHeader(
            header.to_pylist(),
            content[header_end:],
            bytes_read - len(content) + header_end,
        )

    def _chunks(self, stream: BinaryIO, uri: str | None, offset: int) -> Iterator[dict]:
        if isinstance(stream, pa.NativeFile):
            for start in range(offset, stream.size(), self.chunk_bytes):
                yield {
                    "uri": uri,
                    "offset": start,
                    "size": min(self.chunk_bytes, stream.size() - start),
                }
        else:
            while content := stream.read(self.chunk_bytes):
                yield _compress_content(content)

    def _split(self, chunk: dict, content: bytes) -> Iterator[pa.RecordBatch]:
        """Yield a chunk's complete records, plus fragments of the records that span its boundaries."""
        scan = self._scan(chunk, content, chunk["state"])
        first_row_no = chunk["row_no"]
        record_ends = scan.record_ends()
        starts_mid_record = chunk["state"] != ParserState.LINE_START
        start, end = (
            (record_ends[0] if starts_mid_record else 0, record_ends[-1])
            if len(record_ends)
            else (0, 0)
        )
        yield from self._records(
            chunk, content[start:end], first_row_no + starts_mid_record
        )
        if start:
            yield _build_chunk_batch(
                chunk | _compress_content(content[: start - 1]), cells=None
            )
        if scan.last_state != ParserState.LINE_START:
            remainder = (
                content
                if starts_mid_record and not end
                else content[end:].lstrip(b"\r\n")
            )
            yield _build_chunk_batch(
                chunk | _compress_content(remainder),
                cells=None,
                row_no=first_row_no + len(record_ends),
            )

    def _records(
        self, file: dict, content: bytes, first_row_no: int
    ) -> Iterator[pa.RecordBatch]:
        records = self._scan(file, content).records()
        n_columns = file["width"]
        column_indices = np.array(file["positions"], int)
        offsets = records.offsets.to_numpy()
        valid_rows, malformed_rows = (
            np.flatnonzero(mask)
            for mask in (np.diff(offsets) == n_columns, np.diff(offsets) != n_columns)
        )
        if len(valid_rows):
            selected_cells = records.values.take(
                (offsets[valid_rows, None] + column_indices).ravel()
            )
            yield _build_line_batch(
                file,
                first_row_no + valid_rows,
                cells=ragged_array(
                    np.full(len(valid_rows), len(column_indices)), selected_cells
                ),
            )
        if len(malformed_rows):
            field_counts = pa.array(np.diff(offsets)[malformed_rows]).cast(pa.string())
            details = pc.binary_join_element_wise(
                field_counts, f"fields instead of {n_columns}", " "
            )
            cells = pc.list_slice(records.take(malformed_rows), 0, MAX_CELLS)
            yield _build_line_batch(
                file,
                first_row_no + malformed_rows,
                reason=pa.repeat("field_count", len(malformed_rows)),
                detail=details,
                cells=cells,
            )

    def _scan(
        self, piece: dict, content: bytes, state: int = ParserState.LINE_START
    ) -> ChunkScan:
        return ChunkScan(content, self.layouts[piece["file_kind"]].separator, state)


def _prefix_scan(summaries: pa.Table) -> pa.Table:
    """Return a file's file-level entry and, unless it is rejected, each chunk's initial state and first row number."""
    chunks = summaries.sort_by("chunk_no").to_pylist()
    file_entry = {name: chunks[0][name] for name in LINE_COLUMNS}
    if unreadable_chunk := next(
        (chunk for chunk in chunks if chunk["reason"] == "unreadable"), None
    ):
        file_entry |= {
            "reason": unreadable_chunk["reason"],
            "detail": unreadable_chunk["detail"],
        }
    else:
        try:
            for prev_chunk, next_chunk in pairwise(
                [{"cut_end": b""}, *chunks, {"cut_start": b""}]
            ):
                (prev_chunk["cut_end"] + next_chunk["cut_start"]).decode()
        except UnicodeDecodeError as error:
            file_entry |= _build_error_fields(error)

    rows, state, row_no = [file_entry], 0, 0
    for chunk in () if file_entry["reason"] else chunks:
        rows.append(
            {
                "file_id": chunk["file_id"],
                "chunk_no": chunk["chunk_no"],
                "state": state,
                "row_no": row_no,
            }
        )
        state, row_no = chunk["last_states"][state], row_no + chunk["n_records"][state]
    return pa.Table.from_pylist(rows, CHUNK_SCHEMA)


def _match_header(header: list[str], required_columns: Sequence[str] | None) -> dict:
    missing = sorted(set(required_columns or ()) - set(header))
    column_indices = (
        range(len(header))
        if required_columns is None or missing
        else map(header.index, required_columns)
    )
    error_fields = (
        {"reason": "missing_columns", "detail": ", ".join(missing)}
        if missing
        else {"reason": None}
    )
    return error_fields | {
        "cells": header,
        "width": len(header),
        "positions": list(column_indices),
    }


def _build_error_fields(error: Exception) -> dict:
    detail = f"{type(error).__name__}: {error}"
    return {
        "reason": "unreadable",
        "detail": detail.encode(errors="backslashreplace").decode(),
    }


def _compress_content(content: bytes) -> dict:
    return {"data": pa.compress(content, "zstd", asbytes=True), "size": len(content)}


def _read_chunk_content(piece: dict, fs_cache: FileSystemCache) -> bytes:
    if piece["data"] is not None:
        return pa.decompress(piece["data"], piece["size"], "zstd", asbytes=True)
    with fs_cache.open(piece["uri"]) as file:
        return file.read_at(piece["size"], piece["offset"])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        row
        for batch in batches
        for i in range(len(batch))
        for row in batch.slice(i, 1).to_pylist()
    )


def _build_chunk_batch(fields: dict, **overrides: object) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(
        pa.array([fields | overrides], pa.struct(CHUNK_SCHEMA))
    )


def _build_line_batch(
    file: dict, row_numbers: np.ndarray, **columns: pa.Array
) -> pa.RecordBatch:
    for name in ("file_id", "file_kind"):
        columns[name] = pa.repeat(
            pa.scalar(file[name], CHUNK_SCHEMA.field(name).type), len(row_numbers)
        )
    columns["row_no"] = row_numbers
    arrays = [
        (
            columns[field.name]
            if field.name in columns
            else pa.nulls(len(row_numbers), field.type)
        )
        for field in CHUNK_SCHEMA
    ]
    return pa.record_batch(arrays, schema=CHUNK_SCHEMA)
