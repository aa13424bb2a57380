"""Tests for loading CSV part files as one table. The inline files are synthetic, and some are deliberately malformed."""

import csv
import io

import pandas as pd
import pytest

from fairfold.plans.ingest import csv_dataset_ingest
from fairfold.sources.results import get_latest_run
from tests.support import records

CSV_PARTS = [
    b"id,code,mass,ok,extra,x,x\n1,007,3,NA,5,1,a\n2,8,4,,6,2,b\n",
    b'ok,x,code,id,mass,ROW_NO\ntrue,3,"two\nlines",3,4.5,7\ntoo,few\nFALSE,4,NA, 4 ,1e3,8\n',
    b"id,only.header\n",
    b"id,unreadable\nword,\xff\n",
]


def load(spark, tmp_path, parts):
    (tmp_path / "parts").mkdir()
    for part_no, part in enumerate(parts):
        (tmp_path / "parts" / f"part-{part_no}.csv").write_bytes(part)
    return csv_dataset_ingest(
        spark, "", str(tmp_path / "out"), files=str(tmp_path / "parts")
    )


def test_merges_columns_by_name_and_infers_types_across_parts(spark, tmp_path):
    df = load(spark, tmp_path, CSV_PARTS)
    assert df.dtypes == [
        ("file_id", "bigint"),
        ("row_no", "bigint"),
        ("id", "bigint"),
        ("code", "string"),
        ("mass", "double"),
        ("ok", "boolean"),
        ("extra", "double"),
        ("x", "bigint"),
        ("x.1", "string"),
        ("ROW_NO.1", "double"),
        ("only.header", "double"),
    ]
    assert sorted(df.collect()) == [
        (1, 0, 1, "007", 3.0, None, 5.0, 1, "a", None, None),
        (1, 1, 2, "8", 4.0, None, 6.0, 2, "b", None, None),
        (2, 0, 3, "two\nlines", 4.5, True, None, 3, None, 7.0, None),
        (2, 2, 4, None, 1000.0, False, None, 4, None, 8.0, None),
    ]
    quarantine_df = (
        get_latest_run(spark, str(tmp_path / "out"))
        .read("quarantine")
        .select("file_id", "row_no", "reason")
    )
    assert sorted(quarantine_df.collect()) == [
        (2, 1, "field_count"),
        (4, None, "unreadable"),
    ]


@pytest.mark.parametrize(
    "parts, names", [(CSV_PARTS[2:], ["id", "only.header"]), (CSV_PARTS[3:], [])]
)
def test_parts_without_records_return_empty_table_with_string_columns(
    spark, tmp_path, parts, names
):
    df = load(spark, tmp_path, parts)
    assert df.dtypes[2:] == [(name, "string") for name in names] and df.isEmpty()


def test_ingested_surveys_match_pandas_read_of_combined_csv(spark, data_dir, tmp_path):
    actual = (
        csv_dataset_ingest(spark, data_dir, str(tmp_path))
        .toPandas()
        .sort_values(["file_id", "row_no"])
    )
    payloads = {
        file["file_id"]: file["payload"] for file in records(data_dir, "source_files")
    }
    loaded_files = (
        get_latest_run(spark, str(tmp_path))
        .read("ledger")
        .where("status = 'loaded'")
        .collect()
    )
    rows = []
    for file_id in sorted(file.file_id for file in loaded_files):
        header, *lines = filter(
            None,
            csv.reader(io.StringIO(payloads[file_id].decode("utf-8-sig"), newline="")),
        )
        file_rows = (
            {"file_id": file_id, "row_no": row_no, **dict(zip(header, fields))}
            for row_no, fields in enumerate(lines)
        )
        rows += [
            row for row, fields in zip(file_rows, lines) if len(fields) == len(header)
        ]
    combined_csv = io.StringIO(pd.DataFrame(rows).to_csv(index=False))
    expected = pd.read_csv(
        combined_csv, na_values=["", "NA"], keep_default_na=False, low_memory=False
    )
    assert len(loaded_files) > 10
    pd.testing.assert_frame_equal(
        actual.reset_index(drop=True).fillna(float("nan")), expected
    )
