import csv
import hashlib
import io
import zipfile

import pytest

from fairfold.errors import MissingColumnsError, VerificationError
from fairfold.plans import ingest
from fairfold.sources.deliveries import CsvLayout, read_csv
from fairfold.sources.results import get_latest_run
from fairfold.sources.tables import SPECIMENS
from fairfold.streaming.jobs import stream_file_ingest
from tests.support import assert_same_rows, records, write_test_table

HEADER = (
    "species,island,bill_length_mm,bill_depth_mm,flipper_length_mm,body_mass_g,sex,year"
)
TYPE_PARSERS = {"string": str, "double": float, "bigint": int, "int": int}


def read_in_memory(file: dict) -> tuple[str, str | None, list[tuple], int]:
    """Parse a file without Spark and return its status, missing columns, valid records and invalid record count."""
    content = file["payload"]
    layout = ingest.CSV_LAYOUTS[file["file_kind"]]
    if content is None:
        return "missing", None, [], 0
    if len(content) < (file["min_bytes"] or 0):
        return "too_small", None, [], 0
    if file["expected_sha256"] not in (None, hashlib.sha256(content).hexdigest()):
        return "hash_changed", None, [], 0
    try:
        for member in layout.members:
            content = zipfile.ZipFile(io.BytesIO(content)).read(member)
        reader = csv.DictReader(
            io.StringIO(content.decode("utf-8-sig"), newline=""),
            delimiter=layout.separator,
        )
    except (zipfile.BadZipFile, KeyError, ValueError):
        return "unreadable", None, [], 0
    if missing_columns := set(layout.header) - set(reader.fieldnames or []):
        return "missing_columns", ", ".join(sorted(missing_columns)), [], 0
    valid_records, rows = [], list(reader)
    for row_no, row in enumerate(rows):
        try:
            if None not in row and None not in row.values():
                values_with_types = zip(
                    (row[name] for name in layout.header), layout.columns.values()
                )
                valid_records.append(
                    (
                        file["file_id"],
                        row_no,
                        *(
                            None if value in ("", "NA") else TYPE_PARSERS[dtype](value)
                            for value, dtype in values_with_types
                        ),
                    )
                )
        except ValueError:
            continue
    return "loaded", None, valid_records, len(rows) - len(valid_records)


def distinct_files(data_dir):
    return {
        file["file_id"]: file for file in records(data_dir, "source_files")
    }.values()


def write_source_files(data_dir, output_dir, *payloads):
    files = [
        {
            "file_id": file_id,
            "file_kind": "survey_csv",
            "file_name": f"{file_id}.csv",
            "payload": payload,
        }
        for file_id, payload in enumerate(payloads)
    ]
    return write_test_table(data_dir, "source_files", files, output_dir)


@pytest.mark.parametrize(
    "job, kind",
    [
        (ingest.campaign_archive_ingest, "campaign_zip"),
        (ingest.survey_csv_ingest, "survey_csv"),
    ],
)
def test_ingested_records_match_in_memory_reference(spark, data_dir, job, kind):
    files = [file for file in distinct_files(data_dir) if file["file_kind"] == kind]
    assert_same_rows(
        job(spark, data_dir),
        [record for file in files for record in read_in_memory(file)[2]],
    )


def test_streaming_ledger_matches_in_memory_reference(spark, data_dir):
    expected = []
    for file in distinct_files(data_dir):
        status, missing_columns, valid_records, n_invalid = read_in_memory(file)
        expected.append(
            (
                file["file_id"],
                file["file_kind"],
                status,
                missing_columns,
                len(valid_records),
                n_invalid,
            )
        )
    assert_same_rows(stream_file_ingest(spark, data_dir), expected)


def test_malformed_records_and_files_are_quarantined_with_a_reason(
    spark, data_dir, tmp_path
):
    # These files are synthetic and deliberately malformed.
    lines = [
        '"A,""b""\nc", NA,1e1,.5,NA,,x,2021',
        "",
        "A,B,1d,2,3,4,x,2021.0",
        "A,B,1,2,3,4,x,3000000000",
        "A,B",
    ]
    malformed_csv = ("\ufeff" + "\r\n".join([HEADER, *lines])).encode()
    corrupt_tail_csv = (HEADER + "\nA,B,1,2,3,4,x,2021" * 1000).encode() + b"\xff"
    input_dir = write_source_files(
        data_dir,
        tmp_path / "in",
        malformed_csv,
        corrupt_tail_csv,
        b"species,sex\n",
        HEADER.encode(),
        None,
    )

    for _ in range(2):
        ingest.survey_csv_ingest(spark, input_dir, str(tmp_path / "out"))
    run = get_latest_run(spark, str(tmp_path / "out"))
    assert_same_rows(
        run.read("records"),
        [(0, 0, 'A,"b"\nc', " NA", 10.0, 0.5, None, None, "x", 2021)],
    )
    quarantined = {
        (row.file_id, row.row_no): row for row in run.read("quarantine").collect()
    }
    assert {key: row.reason for key, row in quarantined.items()} == {
        (0, 1): "bad_number",
        (0, 2): "bad_number",
        (0, 3): "field_count",
        (1, None): "unreadable",
        (2, None): "missing_columns",
        (4, None): "missing",
    }
    assert quarantined[0, 1].detail == "bill_length_mm, survey_year"
    assert (
        quarantined[2, None].detail
        == "bill_depth_mm, bill_length_mm, body_mass_g, flipper_length_mm, island, year"
    )


def test_strict_integrity_check_reports_file_name(spark, data_dir, tmp_path):
    assert (
        ingest.payload_integrity(
            spark, write_source_files(data_dir, tmp_path / "good", b""), strict=True
        ).count()
        == 1
    )
    with pytest.raises(VerificationError, match=r"1\.csv.*missing"):
        ingest.payload_integrity(
            spark,
            write_source_files(data_dir, tmp_path / "bad", b"", None),
            strict=True,
        )


def test_ingests_files_directly_from_directory(spark, tmp_path):
    for name in ("b", "a"):
        (tmp_path / f"{name}.csv").write_text(f"{HEADER}\n{name},B,1,2,3,4,x,2021\n")
    ingested_df = ingest.survey_csv_ingest(spark, str(tmp_path), files=str(tmp_path))
    assert_same_rows(ingested_df.select("file_id", "species"), [(1, "a"), (2, "b")])


def test_read_csv_matches_columns_by_header_name(spark, tmp_path):
    (tmp_path / "birds.csv").write_text(
        f"extra,{','.join(reversed(HEADER.split(',')))}\n9,2021,,NA,3,2,1.5,B,A\n"
    )
    layout = ingest.CSV_LAYOUTS["survey_csv"]
    assert_same_rows(
        read_csv(spark, str(tmp_path), layout),
        [("A", "B", 1.5, 2.0, 3.0, None, None, 2021)],
    )
    with pytest.raises(MissingColumnsError, match="age, campaign"):
        read_csv(spark, str(tmp_path), ingest.CSV_LAYOUTS["campaign_zip"])


def test_read_csv_round_trip_is_lossless(spark, data_dir, tmp_path):
    layout = CsvLayout(SPECIMENS.columns)
    specimens = SPECIMENS.read(spark, data_dir)
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    specimens.write.csv(
        f"{tmp_path}/birds",
        header=True,
        nullValue="NA",
        escape='"',
        **whitespace_options,
    )
    assert_same_rows(
        read_csv(spark, f"{tmp_path}/birds", layout, quoted_line_breaks=True),
        specimens,
        tolerance=0,
    )


def test_deduplicates_files_without_shuffling_payloads(
    spark, data_dir, tmp_path, capsys
):
    files = [
        file for file in distinct_files(data_dir) if file["file_kind"] == "survey_csv"
    ]
    input_dir = write_test_table(
        data_dir, "source_files", files + files[:2] * 9, tmp_path
    )
    deduplicated_df = ingest.deduplicate_files(spark, input_dir, "survey_csv")
    deduplicated_df.explain()
    assert " Exchange " not in capsys.readouterr().out
    assert sorted(row.file_id for row in deduplicated_df.collect()) == sorted(
        file["file_id"] for file in files
    )
