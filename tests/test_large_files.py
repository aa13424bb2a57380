"""Tests for files split across many tasks. All files are synthetic, and many are deliberately corrupted."""

import csv
import hashlib
import io
import random
import tracemalloc
import zipfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fairfold.plans import ingest
from fairfold.sources import archives, csv_chunks
from fairfold.sources.csv_cells import ChunkScan, ParserState
from fairfold.sources.deliveries import CsvLayout, read_lines, scan_folder
from fairfold.sources.results import get_latest_run
from fairfold.streaming.jobs import stream_file_ingest
from tests.support import assert_same_rows
from tests.test_deliveries import HEADER, write_source_files

CSV_FRAGMENTS = [
    ";",
    '"',
    '""',
    "\n",
    "\r\n",
    "\r",
    "é",
    "語",
    " ",
    "\0",
    "\ufeff",
    "x;y\n",
    'x;"a\nb"\n',
]
CSV_BODIES = st.lists(st.sampled_from(CSV_FRAGMENTS)).map("".join)
MEMBERS = ("inner.zip", "folder/data.csv")
LAYOUTS = {
    kind: CsvLayout(dict.fromkeys("ba", "string"), ";", members=members)
    for kind, members in (("csv", ()), ("zip", MEMBERS))
}


def parse_csv_sequentially(text: str) -> list[list[str]]:
    return list(filter(None, csv.reader(io.StringIO(text, newline=""), delimiter=";")))


def make_nested_zip(content: bytes, methods=(zipfile.ZIP_DEFLATED,) * 2) -> bytes:
    for member, method in zip(reversed(MEMBERS), methods):
        with zipfile.ZipFile(buffer := io.BytesIO(), "w", method) as archive:
            archive.writestr("other.txt", "ignored")
            archive.writestr(member, content)
        content = buffer.getvalue()
    return content


@settings(deadline=None, max_examples=500)
@given(CSV_BODIES)
def test_bulk_parsing_matches_sequential_parsing(body):
    assert ChunkScan(
        body.encode(), ";"
    ).records().to_pylist() == parse_csv_sequentially(body)


@settings(deadline=None, max_examples=300)
@given(CSV_BODIES, st.integers(1, 9))
def test_parser_state_carries_across_chunks(body, chunk_size):
    content = body.encode()
    state = ParserState.LINE_START
    ends = []
    for start in range(0, len(content), chunk_size):
        scan = ChunkScan(content[start : start + chunk_size], ";", state)
        state = scan.last_state
        ends = [*ends, *(start + scan.record_ends())]
    assert ends == ChunkScan(content, ";").record_ends().tolist()
    assert len(ends) + (state != ParserState.LINE_START) == len(
        parse_csv_sequentially(body)
    )


@pytest.mark.parametrize("outer", [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED])
def test_nested_archive_is_streamed_with_bounded_memory(monkeypatch, tmp_path, outer):
    monkeypatch.setattr(archives, "TAIL_BYTES", 2**16)
    content = random.Random(0).randbytes(2**23)
    (tmp_path / "big.zip").write_bytes(
        make_nested_zip(content, (zipfile.ZIP_DEFLATED, outer))
    )
    tracemalloc.start()
    with open(tmp_path / "big.zip", "rb") as file:
        stream = archives.open_member(file, MEMBERS)
        digest = hashlib.sha256()
        while chunk := stream.read(2**16):
            digest.update(chunk)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        digest.digest() == hashlib.sha256(content).digest() and peak < len(content) / 8
    )


@pytest.mark.parametrize(
    "chunk_bytes, as_payloads", [(23, False), (64, True), (2**20, False)]
)
def test_parsed_lines_are_independent_of_chunk_size(
    spark, monkeypatch, tmp_path, chunk_bytes, as_payloads
):
    monkeypatch.setattr(csv_chunks, "CHUNK_BYTES", chunk_bytes)
    rng = random.Random(1)
    texts = [
        f"\ufeff\n\r\na;b\n{''.join(rng.choices(CSV_FRAGMENTS, k=size))}"
        for size in (0, 3, 40, 300, 300, 300)
    ]
    texts += [
        "a;b\n" + "".join(f'{n};"x\ny"\n' + "odd\n\n" * (n % 30) for n in range(99)),
        "a;b\n1;" + "語" * 90,
    ]
    files, expected = {}, []
    for file_no, text in enumerate(texts):
        _, *records = parse_csv_sequentially(text.removeprefix("\ufeff"))
        lines = [
            (i, None, cells[::-1]) if len(cells) == 2 else (i, "field_count", cells)
            for i, cells in enumerate(records)
        ]
        files |= {
            f"{file_no} é.csv": text.encode(),
            f"{file_no} é.zip": make_nested_zip(text.encode()),
        }
        expected += [
            (f"{file_no} é.{kind}", *line)
            for kind in LAYOUTS
            for line in [(None, None, None), *lines]
        ]

    valid_csv = texts[6].encode()
    uncompressed = (zipfile.ZIP_STORED,) * 2
    with zipfile.ZipFile(tampered_zip := io.BytesIO(), "w") as archive:
        inner_zip = zipfile.ZipFile(
            io.BytesIO(make_nested_zip(valid_csv, uncompressed))
        ).read(MEMBERS[0])
        archive.writestr(MEMBERS[0], inner_zip.replace(b"98;", b"89;"))
    corrupt_files = {
        "end.csv": valid_csv + "語".encode()[:2],
        "middle.csv": valid_csv + b"\x80" + valid_csv,
        "cut.zip": make_nested_zip(valid_csv)[:-9],
    }
    corrupt_files |= {
        "altered.zip": tampered_zip.getvalue(),
        "both.csv": b"c" + valid_csv + b"\xff",
        "header.csv": b"\xff" + valid_csv,
    }
    expected += [(name, None, "unreadable", None) for name in corrupt_files] + [
        ("short.csv", None, "missing_columns", None)
    ]
    for name, content in (
        files := files | corrupt_files | {"short.csv": b"c" + valid_csv}
    ).items():
        (tmp_path / name).write_bytes(content)

    files_df = scan_folder(spark, str(tmp_path), "csv").withColumn(
        "file_kind", F.expr("right(file_name, 3)")
    )
    if as_payloads:
        payloads_df = (
            spark.read.format("binaryFile")
            .load(str(tmp_path))
            .selectExpr("path file_name", "content payload")
        )
        files_df = files_df.drop("uri").join(payloads_df, "file_name")
    actual = [
        (
            sorted(files)[line.file_id - 1],
            line.row_no,
            line.reason,
            None if line.row_no is None else line.cells,
        )
        for line in read_lines(files_df, LAYOUTS).collect()
    ]
    assert_same_rows(actual, expected)


def test_file_with_quoted_newlines_is_split_across_tasks(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(csv_chunks, "CHUNK_BYTES", 2**14)
    content = ("a;b\n" + "".join(f'"{n}\n;";{n}\n' for n in range(50_000))).encode()
    (tmp_path / "pinned.csv").write_bytes(content)
    (tmp_path / "tampered.csv").write_bytes(content + b"\n")
    files_df = scan_folder(spark, str(tmp_path), "csv").withColumn(
        "expected_sha256", F.lit(hashlib.sha256(content).hexdigest())
    )
    lines = read_lines(files_df, LAYOUTS)
    records = lines.filter("row_no IS NOT NULL").withColumn("task", F.input_file_name())
    n_rows, n_correct, n_tasks = records.selectExpr(
        "count(*)", "count_if(cells[0] = row_no)", "count(DISTINCT task)"
    ).first()
    assert n_rows == n_correct == 50_000 and n_tasks > 4
    assert_same_rows(
        lines.filter("row_no IS NULL").select("file_id", "reason"),
        [(1, None), (2, "hash_changed")],
    )


def test_oversized_records_do_not_fail_batch_or_streaming_ingest(
    spark, data_dir, tmp_path
):
    line = "A,B,1,2,3,4,x,2021\n"
    unclosed_quote = f'{HEADER}\n{line}"{line * 500_000}'
    long_record = f"{HEADER}\n{'A' * 5 * 2**20}{line}{line}"
    folder = write_source_files(
        data_dir,
        tmp_path / "in",
        *(text.encode() for text in (unclosed_quote, long_record, f"{HEADER}\n{line}")),
    )
    expected_statuses = [(0, "loaded", 1, 1), (1, "loaded", 2, 0), (2, "loaded", 1, 0)]
    assert_same_rows(
        stream_file_ingest(spark, folder).drop("file_kind", "missing_columns"),
        expected_statuses,
    )

    loaded = ingest.survey_csv_ingest(
        spark, folder, str(tmp_path / "out"), max_record_bytes=6 * 2**20
    )
    expected = [(0, 0, 1), (1, 0, 5 * 2**20 + 1), (1, 1, 1), (2, 0, 1)]
    assert_same_rows(loaded.select("file_id", "row_no", F.length("species")), expected)
    quarantine = get_latest_run(spark, str(tmp_path / "out")).read("quarantine")
    assert_same_rows(
        quarantine,
        [(0, "survey_csv", 1, "too_long", f"{1 + 500_000 * len(line)} bytes", None)],
    )
