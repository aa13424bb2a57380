"""Tests for model exports with user-supplied cases and for source file provenance in releases."""

import hashlib
import itertools
import json
import math

import pytest

from fairfold.errors import VerificationError
from fairfold.models import export
from fairfold.operators.digests import compute_rows_digest, compute_sorted_text_digest
from fairfold.plans import portable
from fairfold.sources.results import Run, get_latest_run
from fairfold.sources.tables import BIRD_CATEGORICAL_COLUMNS, MEASUREMENT_COLUMNS
from tests.support import assert_same_rows, records, write_test_table
from tests.test_deliveries import distinct_files, read_in_memory

CUSTOM_CASE = dict(zip(MEASUREMENT_COLUMNS, (40, 18.5, 190, 3800))) | {
    "island": "A",
    "sex": "f",
    "survey_year": 2020,
}


def test_low_cardinality_export_has_enough_cases_and_passes_verification(
    spark, small_data_dir, tmp_path
):
    levels = itertools.cycle(itertools.product("ABC", "fm", (2020, 2021, 2022)))
    birds = [
        bird | dict(zip(BIRD_CATEGORICAL_COLUMNS, values))
        for bird, values in zip(records(small_data_dir, "specimens"), levels)
    ]
    input_dir = write_test_table(small_data_dir, "specimens", birds, tmp_path)
    write_test_table(small_data_dir, "model_artifacts", [], tmp_path)
    assert (
        portable.model_refit_verify(spark, input_dir, f"{tmp_path}/out")
        .first()
        .verified
    )

    def read_cases(run: Run) -> list[dict]:
        return [
            json.loads(line)
            for (line,) in spark.read.text(run.path(export.CASES_TABLE)).collect()
        ]

    padded_run = get_latest_run(spark, f"{tmp_path}/out").section("export")
    custom_run = Run(spark, f"{tmp_path}/own")
    artifact, provenance = export.read_export(padded_run)
    inputs = [case["input"] for case in read_cases(padded_run)]
    (filler,) = (
        case["input"]
        for case in read_cases(padded_run)
        if case["scenario"].startswith("filler")
    )
    assert (
        len(inputs) == 42
        and inputs.count(filler) == 1
        and len(provenance["data_sha256"]) == 64
    )

    export.write_export(
        custom_run, artifact, portable.SPECIES_FORMAT, {}, [CUSTOM_CASE], top_n=9
    )
    export.verify_expected_cases(custom_run, artifact, portable.SPECIES_FORMAT)
    (case,) = (
        case
        for case in read_cases(custom_run)
        if case["scenario"].startswith(("own", "filler"))
    )
    assert (
        case["input"] == CUSTOM_CASE | {"survey_year": "2020"}
        and len(case["expected"]["contributions"]) == 9
    )
    with pytest.raises(ValueError, match="Island is not a supported"):
        export.write_export(
            custom_run.section("bad"),
            artifact,
            portable.SPECIES_FORMAT,
            {},
            [CUSTOM_CASE | {"island": "Z"}],
        )


def test_table_digest_depends_on_content_but_not_row_order(spark):
    df = spark.range(50)
    assert compute_rows_digest(df) == compute_rows_digest(df.repartition(7))
    assert (
        len(
            {
                compute_rows_digest(variant_df)["sha256"]
                for variant_df in (df, df.limit(49), df.union(df), df.limit(0))
            }
        )
        == 4
    )


def test_release_records_source_provenance_and_detects_changes(
    spark, data_dir, tmp_path
):
    def is_complete(record: tuple) -> bool:
        return all(
            value is not None and (not isinstance(value, float) or math.isfinite(value))
            for value in record
        )

    files = [
        file for file in distinct_files(data_dir) if file["file_kind"] == "survey_csv"
    ]
    sources = [
        (
            file["file_id"],
            file["file_name"],
            hashlib.sha256(file["payload"]).hexdigest(),
            n_rows,
        )
        for file in files
        if (n_rows := sum(map(is_complete, read_in_memory(file)[2])))
    ]
    digest = hashlib.sha256(
        "".join(sorted(source[2] for source in sources)).encode()
    ).hexdigest()
    totals = (sum(source[3] for source in sources), digest)
    output_dir = f"{tmp_path}/out"
    assert_same_rows(
        portable.export_provenance(spark, data_dir, output_dir),
        [source + totals for source in sources],
    )
    artifact = get_latest_run(spark, output_dir).read_json(export.MODEL_FILE)
    assert (artifact["training_rows"], artifact["data_sha256"]) == totals

    renamed_files = [
        file | {"file_id": -file["file_id"], "file_name": "other.csv"} for file in files
    ]
    portable.export_provenance(
        spark,
        write_test_table(data_dir, "source_files", renamed_files, tmp_path / "a"),
        output_dir,
        check=True,
    )
    remaining_files = [file for file in files if file["file_id"] != sources[0][0]]
    with pytest.raises(VerificationError, match="not the sources"):
        portable.export_provenance(
            spark,
            write_test_table(data_dir, "source_files", remaining_files, tmp_path / "b"),
            output_dir,
            check=True,
        )


def test_sorted_digests_are_fetched_in_chunks(spark, monkeypatch):
    text_df = spark.range(50_000).selectExpr("sha2(string(id), 256) AS text")
    chunk_sizes = []
    original_iterator = type(text_df).toLocalIterator

    def iterator_spy(df):
        for row in original_iterator(df):
            chunk_sizes.append(len(row[0]))
            yield row

    monkeypatch.setattr(type(text_df), "toLocalIterator", iterator_spy)
    concatenated = "".join(
        sorted(hashlib.sha256(b"%d" % i).hexdigest() for i in range(50_000))
    )
    assert (
        compute_sorted_text_digest(text_df)
        == hashlib.sha256(concatenated.encode()).hexdigest()
    )
    assert 1 < len(chunk_sizes) < 50
    assert (
        compute_sorted_text_digest(text_df.filter("false"))
        == hashlib.sha256().hexdigest()
    )
