"""Jobs that ingest source files into typed tables and quarantine invalid data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairfold.sources.bulky_rows import deduplicate_by_key, with_row_location
from fairfold.sources.csv_chunks import MAX_RECORD_BYTES
from fairfold.sources.deliveries import (
    CsvLayout,
    check_integrity,
    build_ledger,
    load_deliveries,
    build_quarantine,
    read_lines,
    require_intact,
    scan_folder,
)
from fairfold.sources.inferred_types import InferredTables, union_files_by_name
from fairfold.sources.results import Run, publish
from fairfold.sources.scratch import materialize
from fairfold.sources.tables import BIRD_COLUMNS, CALL_COLUMNS, SOURCE_FILES

__all__ = [
    "payload_integrity",
    "campaign_archive_ingest",
    "survey_csv_ingest",
    "inferred_csv_ingest",
    "csv_dataset_ingest",
]

# CSV layout for each file kind: separator, header name mapping and archive members.
CSV_LAYOUTS = {
    "campaign_zip": CsvLayout(
        CALL_COLUMNS,
        separator=";",
        header_names={
            "credit_default": "default",
            "contact_month": "month",
            "emp_var_rate": "emp.var.rate",
            "cons_price_idx": "cons.price.idx",
            "cons_conf_idx": "cons.conf.idx",
            "nr_employed": "nr.employed",
        },
        members=("bank-additional.zip", "bank-additional/bank-additional-full.csv"),
    ),
    "survey_csv": CsvLayout(BIRD_COLUMNS, header_names={"survey_year": "year"}),
}


def deduplicate_files(
    spark: SparkSession, data_dir: str, file_kind: str | None = None
) -> DataFrame:
    """Deduplicate the source files, optionally filtered by ``file_kind``, without shuffling their payloads."""
    files = with_row_location(SOURCE_FILES.scan(spark, data_dir))
    return deduplicate_by_key(
        files.filter(F.col("file_kind") == file_kind) if file_kind else files,
        SOURCE_FILES.key,
    )


def ingest(
    run: Run,
    data_dir: str,
    file_kind: str,
    files: str | None = None,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Write the ``records``, ``quarantine`` and ``ledger`` for one file kind, and return the records.

    Reads from the folder or glob pattern ``files`` if given, otherwise from the ``source_files`` table.
    """
    source_files = (
        scan_folder(run.spark, files, file_kind)
        if files
        else deduplicate_files(run.spark, data_dir, file_kind)
    )
    delivery = load_deliveries(
        source_files, {file_kind: CSV_LAYOUTS[file_kind]}, max_record_bytes
    )
    outputs = run.write_all(
        records=delivery.records[file_kind],
        quarantine=delivery.quarantine,
        ledger=delivery.ledger,
    )
    return outputs["records"]


def payload_integrity(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Check every payload against its minimum size and expected digest; with ``strict``, raise on any failure."""
    checked_files = check_integrity(SOURCE_FILES.scan(spark, data_dir))
    report = checked_files.select(
        "file_id", "file_name", "actual_bytes", "actual_sha256", "status"
    ).distinct()
    if strict:
        report = materialize(report)
        require_intact(report)
    return report.drop("file_name")


def campaign_archive_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files: str | None = None,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Verify the nested campaign archives and load their call records, preserving source order.

    ``files`` is a folder of archives, of any size, to read instead of the table. Records larger than
    ``max_record_bytes`` are quarantined.
    """
    with publish(spark, "campaign_archive_ingest", output_dir) as run:
        return ingest(run, data_dir, "campaign_zip", files, max_record_bytes)


def survey_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files: str | None = None,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Verify the bird survey CSV files and load their records, including incomplete ones.

    ``files`` is a folder of CSV files, of any size, to read instead of the table. Records larger than
    ``max_record_bytes`` are quarantined.
    """
    with publish(spark, "survey_csv_ingest", output_dir) as run:
        return ingest(run, data_dir, "survey_csv", files, max_record_bytes)


def inferred_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files: str | None = None,
    separator: str | None = None,
    members: Sequence[str] = CSV_LAYOUTS["campaign_zip"].members,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Load CSV files with no declared schema, infer each file's column types from all its records, and profile them.

    ``files`` is a folder to read instead of the table; its '.zip' files are treated as archives, with ``members`` as
    the nested path to the CSV. ``separator`` defaults to ';' for archives and ',' for plain files. Writes the per-file
    ``schemas``, the typed ``records``, their ``profile``, the ``quarantine`` and the ``ledger``.
    """
    layouts = {
        kind: CsvLayout(
            separator=separator or default_layout.separator,
            members=default_layout.members and tuple(members),
        )
        for kind, default_layout in CSV_LAYOUTS.items()
    }
    if files:
        kind = F.expr(
            "if(endswith(lower(file_name), '.zip'), 'campaign_zip', file_kind)"
        )
        source_files = scan_folder(spark, files, "survey_csv").withColumn(
            "file_kind", kind
        )
    else:
        source_files = deduplicate_files(spark, data_dir)
    lines = read_lines(source_files, layouts, max_record_bytes)
    inferred_tables = InferredTables.of(lines)
    with publish(spark, "inferred_csv_ingest", output_dir) as run:
        outputs = run.write_all(
            **vars(inferred_tables),
            quarantine=build_quarantine(lines),
            ledger=build_ledger(lines),
        )
        return run.write(
            "profile", InferredTables(outputs["schemas"], outputs["records"]).profile()
        )


def csv_dataset_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files: str | None = None,
    file_kind: str = "survey_csv",
    separator: str | None = None,
    members: Sequence[str] = (),
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Load a dataset's part files into a single table with an inferred schema.

    The parts are the source files of one ``file_kind``, or the contents of the folder ``files``. Their columns may
    differ in number and order. ``separator`` and ``members`` (the nested archive path to each CSV) default to the
    layout of the file kind. Writes the ``records`` as a regular table, the ``quarantine`` and the ``ledger``.
    """
    default_layout = CSV_LAYOUTS.get(file_kind, CsvLayout())
    layout = CsvLayout(
        separator=separator or default_layout.separator,
        members=tuple(members) or default_layout.members,
    )
    source_files = (
        scan_folder(spark, files, file_kind)
        if files
        else deduplicate_files(spark, data_dir, file_kind)
    )
    lines = read_lines(source_files, {file_kind: layout}, max_record_bytes)
    with publish(spark, "csv_dataset_ingest", output_dir) as run:
        outputs = run.write_all(
            records=union_files_by_name(lines),
            quarantine=build_quarantine(lines),
            ledger=build_ledger(lines),
        )
        return outputs["records"]
