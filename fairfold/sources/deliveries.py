"""Ingest delivered files: check integrity, extract nested archives and parse the CSV records inside them.

Each file is a row of ``file_id``, ``file_kind``, ``file_name``, ``min_bytes`` and ``expected_sha256``. It has either
an inline ``payload``, or a ``uri`` and ``listed_bytes``, in which case it may be of any size. Only archive extraction
and CSV parsing run in Python. Validation, type casting and status tracking are Spark expressions.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairfold.errors import VerificationError
from fairfold.functions.columns import named_exprs, quoted
from fairfold.operators.batches import spread
from fairfold.operators.cleaning import require_columns
from fairfold.operators.ordering import number_rows
from fairfold.sources.csv_cells import validate_separator
from fairfold.sources.csv_chunks import MAX_RECORD_BYTES, split_files
from fairfold.sources.loose_files import file_digest
from fairfold.sources.scratch import materialize

# Cell values that are parsed as null.
NULL_VALUES = ("", "NA")
# Valid double literals. A plain cast would also accept Java literals such as 1d.
DECIMAL_PATTERN = (
    r"(?i)^\s*+[+-]?((\d++\.?+\d*+|\.\d++)(e[+-]?\d++)?|nan|inf|infinity)\s*+$"
)

IS_VALID_RECORD = "row_no IS NOT NULL AND reason IS NULL"
LINE_SCHEMA = "file_id bigint, file_kind string, row_no bigint, reason string, detail string, cells array<string>"
LEDGER_SCHEMA = """file_id bigint, file_kind string, status string, missing_columns string,
    good_records bigint, bad_records bigint"""


@dataclass(frozen=True)
class CsvLayout:
    """The format of one file kind: column SQL types, header names where they differ, and archive nesting.

    ``members`` is the path through nested ZIP archives to the CSV, and is empty for a plain file. Without ``columns``,
    every column is kept and none is required.
    """

    columns: Mapping[str, str] | None = None
    separator: str = ","
    header_names: Mapping[str, str] = field(default_factory=dict)
    members: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        validate_separator(self.separator)

    @property
    def header(self) -> list[str] | None:
        return self.columns and [
            self.header_names.get(name, name) for name in self.columns
        ]


@dataclass(frozen=True)
class Delivery:
    """Valid ``records`` by file kind, a ``quarantine`` of rejected files and records, and a per-file ``ledger``.

    The ledger has ``LEDGER_SCHEMA``, followed by each file's ``file_name`` and, if it was hashed, its ``sha256``.
    """

    records: Mapping[str, DataFrame]
    quarantine: DataFrame
    ledger: DataFrame


def scan_folder(
    spark: SparkSession, path: str, file_kind: str, min_bytes: int | None = None
) -> DataFrame:
    """List the non-empty files under a path or glob as deliveries, numbered in name order, without reading them."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    listing_df = files_df.select(
        *named_exprs(file_name="path", uri="_metadata.file_path", listed_bytes="length")
    )
    return materialize(number_rows(listing_df, ["file_name"])).select(
        *named_exprs(file_id="rank_no", expected_sha256="string(NULL)"),
        *listing_df.columns,
        F.lit(file_kind).alias("file_kind"),
        F.lit(min_bytes).cast("bigint").alias("min_bytes"),
    )


def read_csv(
    spark: SparkSession, path: str, layout: CsvLayout, quoted_line_breaks: bool = False
) -> DataFrame:
    """Read trusted CSV files with Spark's native reader. They must share one header, and malformed records raise.

    With ``quoted_line_breaks``, each file is read by a single task. :func:`load_deliveries` can split such files
    across tasks, and also validates them.
    """
    dialect = {"sep": layout.separator, "escape": '"', "multiLine": quoted_line_breaks}
    raw_df = spark.read.csv(
        path, header=True, enforceSchema=False, mode="FAILFAST", **dialect
    )
    require_columns(raw_df, layout.header, path)
    return raw_df.selectExpr(
        *(
            f"CAST({null_if_missing(quoted(header_name))} AS {sql_type}) AS {quoted(name)}"
            for header_name, (name, sql_type) in zip(
                layout.header, layout.columns.items()
            )
        )
    )


def check_integrity(files_df: DataFrame) -> DataFrame:
    """Add ``actual_bytes``, ``actual_sha256`` and ``status``. A check is skipped if its expected value is null.

    A file without an inline payload is hashed from its URI, and only if it has an expected checksum.
    """
    if "payload" in files_df.columns:
        size_and_hash = F.octet_length("payload").cast("bigint"), F.sha2("payload", 256)
    else:
        size_and_hash = (
            F.col("listed_bytes"),
            file_digest(F.expr("nvl2(expected_sha256, uri, NULL)"))["sha256"],
        )
    return files_df.withColumns(
        dict(zip(("actual_bytes", "actual_sha256"), size_and_hash))
    ).select(
        "*",
        *named_exprs(
            status="""CASE WHEN actual_bytes IS NULL THEN 'missing'
                           WHEN actual_bytes < min_bytes THEN 'too_small'
                           WHEN actual_sha256 != expected_sha256 THEN 'hash_changed'
                           ELSE 'ok' END""",
        ),
    )


def require_intact(checked_df: DataFrame) -> None:
    """Raise ``VerificationError`` for the first file, if any, that failed :func:`check_integrity`."""
    failure = (
        checked_df.filter("status != 'ok'")
        .select("file_id", "file_name", "status")
        .orderBy("file_id")
        .first()
    )
    if failure:
        raise VerificationError(
            f"file {failure.file_id} ({failure.file_name}) failed its integrity check: {failure.status}"
        )


def read_lines(
    files_df: DataFrame,
    layouts: Mapping[str, CsvLayout],
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Verify deduplicated files and parse each into cells, using the layout for its ``file_kind``.

    ``row_no`` numbers a file's records from 0, including invalid ones, and is null in the file-level row. Malformed
    content never raises: an unreadable file gets a ``reason``, as does a record with the wrong field count or larger
    than ``max_record_bytes``. A task needs about ten times that much memory for such a record.
    """
    return split_files(_verify_files(files_df), layouts, max_record_bytes)


def load_deliveries(
    files_df: DataFrame,
    layouts: Mapping[str, CsvLayout],
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> Delivery:
    """Cast the records of :func:`read_lines` to their declared types, also quarantining those with invalid numbers."""
    invalid_numeric_columns = F.coalesce(
        *(
            F.when(
                F.col("file_kind") == kind,
                F.expr(_invalid_numeric_columns_expr(layout)),
            )
            for kind, layout in layouts.items()
        )
    )

    def validate_numbers(lines_df: DataFrame) -> DataFrame:
        error_columns = {
            "reason": F.expr("if(unreadable != '', 'bad_number', reason)"),
            "detail": F.expr("if(unreadable != '', unreadable, detail)"),
        }
        checked_df = lines_df.withColumn(
            "unreadable", F.when(F.expr(IS_VALID_RECORD), invalid_numeric_columns)
        )
        return checked_df.withColumns(error_columns).drop("unreadable")

    lines_df = split_files(
        _verify_files(files_df), layouts, max_record_bytes, validate_numbers
    )
    valid_df = lines_df.filter(IS_VALID_RECORD)
    records_by_kind = {
        kind: valid_df.filter(F.col("file_kind") == kind).selectExpr(
            "file_id", "row_no", *_cast_cell_exprs(layout)
        )
        for kind, layout in layouts.items()
    }
    return Delivery(records_by_kind, build_quarantine(lines_df), build_ledger(lines_df))


def build_quarantine(lines_df: DataFrame) -> DataFrame:
    """Return the rejected files and invalid records, with ``LINE_SCHEMA``."""
    return lines_df.filter("reason IS NOT NULL").drop("file_name", "sha256")


def build_ledger(lines_df: DataFrame) -> DataFrame:
    return lines_df.groupBy("file_id", "file_kind").agg(
        *named_exprs(
            status="coalesce(max(reason) FILTER (WHERE row_no IS NULL), 'loaded')",
            missing_columns="max(detail) FILTER (WHERE reason = 'missing_columns')",
            good_records=f"count_if({IS_VALID_RECORD})",
            bad_records="count_if(row_no IS NOT NULL AND reason IS NOT NULL)",
            file_name="max(file_name)",
            sha256="max(sha256)",
        )
    )


def _verify_files(files_df: DataFrame) -> DataFrame:
    content_column = "payload" if "payload" in files_df.columns else "uri"
    checked_df = check_integrity(spread(files_df))
    return checked_df.selectExpr(
        "file_id",
        "file_kind",
        "file_name",
        "actual_sha256 AS sha256",
        "status",
        content_column,
    )


def null_if_missing(cell: str) -> str:
    return f"if({cell} IN {NULL_VALUES}, NULL, {cell})"


def _cell(position: int) -> str:
    return null_if_missing(f"cells[{position}]")


def _cast_cell_exprs(layout: CsvLayout) -> list[str]:
    return [
        f"try_cast({_cell(position)} AS {sql_type}) AS {quoted(name)}"
        for position, (name, sql_type) in enumerate(layout.columns.items())
    ]


def _invalid_numeric_columns_expr(layout: CsvLayout) -> str:
    """Build a SQL expression listing a record's columns that cannot be parsed as their declared type."""
    failure_exprs = ["NULL"]
    for position, (name, sql_type) in enumerate(layout.columns.items()):
        cell = _cell(position)
        if sql_type == "double":
            failure_exprs.append(
                f"if({cell} NOT RLIKE r'{DECIMAL_PATTERN}', '{name}', NULL)"
            )
        elif sql_type != "string":
            failure_exprs.append(
                f"if({cell} IS NOT NULL AND try_cast({cell} AS {sql_type}) IS NULL, '{name}', NULL)"
            )
    return f"concat_ws(', ', {', '.join(failure_exprs)})"
