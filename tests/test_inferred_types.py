import csv
import hashlib
import io
import re
import zipfile

import pandas as pd
import pytest

from fairfold.plans import ingest
from fairfold.sources.inferred_types import InferredTables
from fairfold.sources.results import get_latest_run
from tests.support import assert_same_rows, write_test_table
from tests.test_deliveries import distinct_files
from tests.test_large_files import MEMBERS, make_nested_zip

# Synthetic columns covering the edge cases of type inference.
COLUMNS = {
    "whole": [" +7 ", "007", "-9223372036854775808"],
    "close": ["9007199254740993", "9007199254740992", "1"],
    "huge": ["1", "9223372036854775808", "2"],
    "gap": ["1", '"NA"', "1.0"],
    "zeros": ["-0.0", "0", ".0e5"],
    "ends": ["-INF", "+Infinity", "1e999"],
    "nothing": ["", '""', "NA"],
    "truth": ["TRUE", "", "true"],
    "spaced": [" true", "false", "false"],
    "nan": ["nan", "1d", "٣"],
    "broken": ['"1\n"', "2", "3"],
    "long": ["x" * 99, "x" * 99, "x" * 98 + "y"],
}
EDGE_CASE_CSV = "\n".join(
    ",".join(row) for row in [[*COLUMNS, "whole"], *zip(*COLUMNS.values(), "abc")]
).encode()


def infer_and_cast(cells: list[str]) -> tuple[str, list]:
    non_null = [cell for cell in cells if cell not in ("", "NA")]
    if cells and all(
        re.fullmatch(" *[+-]?[0-9]+ *", cell) and -(2**63) <= int(cell) < 2**63
        for cell in cells
    ):
        return "bigint", list(map(int, cells))
    if cells and all(
        re.fullmatch(r"(?ai) *[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf(inity)?) *", cell)
        for cell in non_null
    ):
        return "double", list(map(float, non_null))
    if cells and all(cell.lower() in ("true", "false") for cell in non_null):
        return "boolean", [cell.lower() for cell in non_null]
    return "string", non_null


def profile_in_memory(file: dict) -> list[tuple]:
    content = file["payload"]
    layout = ingest.CSV_LAYOUTS.get(file["file_kind"])
    if content is None or layout is None or len(content) < (file.get("min_bytes") or 0):
        return []
    if file.get("expected_sha256") not in (None, hashlib.sha256(content).hexdigest()):
        return []
    try:
        for member in layout.members:
            content = zipfile.ZipFile(io.BytesIO(content)).read(member)
        text = io.StringIO(content.decode("utf-8-sig"), newline="")
        header, *records = filter(None, csv.reader(text, delimiter=layout.separator))
    except (zipfile.BadZipFile, KeyError, ValueError):
        return []
    profile_rows = []
    valid_records = [record for record in records if len(record) == len(header)]
    for position, name in enumerate(header):
        dtype, values = infer_and_cast([record[position] for record in valid_records])
        min_max = [
            float(agg(values)) if values and dtype in ("bigint", "double") else None
            for agg in (min, max)
        ]
        counts = len(valid_records), len(valid_records) - len(values), len(set(values))
        profile_rows.append(
            (file["file_id"], position + 1, name, dtype, *counts, *min_max)
        )
    return profile_rows


def test_column_profiles_match_in_memory_reference(spark, data_dir, tmp_path):
    edge_cases = [
        ("survey_csv", EDGE_CASE_CSV),
        ("survey_csv", b"only,a,header"),
        ("survey_csv", b""),
        ("other", EDGE_CASE_CSV),
    ]
    files = [
        *distinct_files(data_dir),
        *(
            {"file_id": -i, "file_kind": kind, "file_name": "", "payload": payload}
            for i, (kind, payload) in enumerate(edge_cases, 1)
        ),
    ]
    profile = ingest.inferred_csv_ingest(
        spark, write_test_table(data_dir, "source_files", files + files[-4:], tmp_path)
    )
    assert [dtype for _, dtype in profile.dtypes] == [
        "bigint",
        "int",
        "string",
        "string",
        *["bigint"] * 3,
        "double",
        "double",
    ]
    assert_same_rows(
        profile, [row for file in files for row in profile_in_memory(file)]
    )


def test_types_inferred_from_files_on_disk_match_pandas(spark, tmp_path):
    content = b"n|x|gap|flag|name|name\n1|2.5|3|True|a b|\n-4|1e3|NA|false| 7x|NA\n"
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_bytes(content)
    (tmp_path / "in/b.ZIP").write_bytes(make_nested_zip(content + b"too|short\n"))
    ingest.inferred_csv_ingest(
        spark,
        "",
        str(tmp_path / "out"),
        files=str(tmp_path / "in"),
        separator="|",
        members=MEMBERS,
    )

    run = get_latest_run(spark, str(tmp_path / "out"))
    tables = InferredTables(run.read("schemas"), run.read("records"))
    for file_id in (1, 2):
        loaded = (
            tables.table(file_id).orderBy("row_no").drop("row_no").toArrow().to_pandas()
        )
        pd.testing.assert_frame_equal(loaded, pd.read_csv(io.BytesIO(content), sep="|"))
    assert_same_rows(
        run.read("quarantine").select("file_id", "row_no", "reason"),
        [(2, 2, "field_count")],
    )
    with pytest.raises(ValueError, match="separator"):
        ingest.inferred_csv_ingest(spark, "", separator='"')
