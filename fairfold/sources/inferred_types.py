"""Schema inference for CSV files without a declared layout, based on all records of each file.

A column is 'bigint' if every cell is a 64-bit integer. Otherwise it is 'double' if every non-null cell is numeric,
then 'boolean' if every non-null cell is true or false, and else 'string', as is any column of a file without records.
This matches pandas' type inference. Type compatibility is tracked as three flags per column that merge with AND, so
it can be aggregated within each partition, and also across the part files of one dataset.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from fairfold.functions.columns import named_exprs
from fairfold.operators.lookup import LookupTable, collect_bounded, create_local_df
from fairfold.sources.deliveries import IS_VALID_RECORD, null_if_missing
from fairfold.sources.scratch import materialize

# Valid literals for each type. Matching ignores case and spaces around numbers.
INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
NUMBER_PATTERN = (
    r"(?i)\A *+[+-]?(([0-9]++\.?+[0-9]*+|\.[0-9]++)(e[+-]?[0-9]++)?|inf|infinity) *+\z"
)
BOOLEAN_PATTERN = r"(?i)\A(true|false)\z"

CANDIDATE_TYPES = ("bigint", "double", "boolean", "string")
COLUMN_KEY = ["file_id", "column_no"]
RECORD_KEY = ["file_id", "row_no"]
IS_HEADER = "row_no IS NULL AND reason IS NULL"
# Longer strings are grouped by their hash to avoid shuffling the full values.
SHORT_TEXT_BYTES = 64


@dataclass(frozen=True)
class InferredTables:
    """Typed records from files that may each have a different schema.

    ``schemas`` has ``file_id``, ``column_no`` (1-based), ``column_name`` and ``column_type``. ``records`` has
    ``file_id``, ``row_no`` and ``values``: one struct per column with the fields ``as_<type>``, of which at most one
    is non-null.
    """

    schemas: DataFrame
    records: DataFrame

    @classmethod
    def of(cls, lines_df: DataFrame) -> "InferredTables":
        """Build from the output of :func:`fairfold.sources.deliveries.read_lines`, for layouts without columns."""
        valid_df = lines_df.where(IS_VALID_RECORD)
        headers_df = lines_df.where(IS_HEADER)
        when_clauses = " ".join(
            f"WHEN `{name}` THEN '{name}'" for name in CANDIDATE_TYPES[:-1]
        )
        schemas_df = materialize(
            _explode_cells(headers_df, "cells")
            .join(_infer_compatible_types(valid_df), COLUMN_KEY, "left")
            .select(
                *COLUMN_KEY,
                *named_exprs(
                    column_name="col",
                    column_type=f"CASE {when_clauses} ELSE 'string' END",
                ),
            )
        )

        ordered_types_expr = (
            "sort_array(collect_list(struct(column_no, column_type))).column_type"
        )
        types_lookup = LookupTable(
            schemas_df.groupBy("file_id").agg(*named_exprs(types=ordered_types_expr)),
            ["file_id"],
        )
        field_exprs = (
            f"CAST(if(kind = '{name}', {null_if_missing('cell')}, NULL) AS {name}) AS as_{name}"
            for name in CANDIDATE_TYPES
        )
        values_expr = (
            f"zip_with(cells, types, (cell, kind) -> struct({', '.join(field_exprs)}))"
        )
        return cls(
            schemas_df,
            types_lookup.attach(valid_df).select(
                "file_id", "row_no", *named_exprs(values=values_expr)
            ),
        )

    def table(self, file_id: int) -> DataFrame:
        """Return one file as ``row_no`` plus its typed columns. Duplicate names are suffixed '.1', '.2' and so on."""
        file_filter = F.col("file_id") == file_id
        fields = sorted(collect_bounded(self.schemas.where(file_filter), "columns"))
        columns = (
            F.col("values")[field.column_no - 1][f"as_{field.column_type}"].alias(name)
            for field, name in zip(
                fields,
                _deduplicate_names((field.column_name for field in fields), ["row_no"]),
            )
        )
        return self.records.where(file_filter).select("row_no", *columns)

    def profile(self) -> DataFrame:
        """Return the schemas with ``n_rows``, ``n_missing``, ``n_distinct``, and the min and max of numeric columns."""
        is_short = f"octet_length(col.as_string) <= {SHORT_TEXT_BYTES}"
        value_counts_df = (
            _explode_cells(self.records, "values")
            .groupBy(
                *COLUMN_KEY,
                "col.as_bigint",
                "col.as_boolean",
                *named_exprs(
                    number="nvl(col.as_double, col.as_bigint)",
                    is_short=is_short,
                    text=f"if({is_short}, col.as_string, sha2(col.as_string, 256))",
                ),
            )
            .count()
            .withColumn(
                "is_missing",
                F.expr("number IS NULL AND as_boolean IS NULL AND text IS NULL"),
            )
        )
        count_exprs = {
            "n_rows": "sum(count)",
            "n_missing": "sum(if(is_missing, count, 0))",
            "n_distinct": "count_if(!is_missing)",
        }
        stats_df = value_counts_df.groupBy(*COLUMN_KEY).agg(
            *named_exprs(
                **count_exprs, min_value="min(number)", max_value="max(number)"
            )
        )
        return self.schemas.join(stats_df, COLUMN_KEY, "left").na.fill(
            0, list(count_exprs)
        )


def union_files_by_name(lines_df: DataFrame) -> DataFrame:
    """Union the valid records of all files into one table: ``file_id``, ``row_no``, and every column of any header.

    Columns are matched by exact name, and duplicates within a header by occurrence. They are ordered by first
    appearance, and duplicate names are suffixed '.1', '.2' and so on. A column's type is inferred from all records of
    all files, treating it as null in files that lack it. Cells are cast only once that type is known, so a code such
    as '007' keeps its leading zeros if any file has text in that column. Only column metadata is collected.
    """
    valid_df = lines_df.where(IS_VALID_RECORD)
    join_keys = ["col", "copy_no"]
    occurrence_expr = (
        "row_number() OVER (PARTITION BY file_id, col ORDER BY column_no) AS copy_no"
    )
    headers_df = _explode_cells(lines_df.where(IS_HEADER), "cells").selectExpr(
        "*", occurrence_expr
    )
    file_columns_df = materialize(
        headers_df.join(_infer_compatible_types(valid_df), COLUMN_KEY, "left")
    )
    summary_df = file_columns_df.groupBy(*join_keys).agg(
        *named_exprs(
            first="min(struct(file_id, column_no))",
            n_rows="nvl(sum(n_rows), 0)",
            n_rows_as_first="nvl(sum(n_rows) FILTER (WHERE column_no = 1), 0)",
            **{name: f"nvl(every(`{name}`), true)" for name in CANDIDATE_TYPES[:-1]},
        )
    )
    fields = sorted(
        collect_bounded(summary_df, "columns"), key=lambda field: field.first
    )
    if not fields:
        return valid_df.select(RECORD_KEY)

    field_indices = [
        (field.col, field.copy_no, index) for index, field in enumerate(fields)
    ]
    indexed_df = file_columns_df.join(
        create_local_df(
            lines_df.sparkSession, field_indices, "col string, copy_no int, number int"
        ),
        join_keys,
    )
    column_maps_df = indexed_df.groupBy("file_id").agg(
        *named_exprs(own="map_from_entries(collect_list(struct(number, column_no)))")
    )
    positions_expr = f"transform(sequence(0, {len(fields) - 1}), number -> try_element_at(own, number) - 1) AS positions"
    total_rows = sum(field.n_rows_as_first for field in fields)
    columns = (
        F.expr(null_if_missing(f"get(cells, positions[{index}])"))
        .cast(_resolve_common_type(field, total_rows))
        .alias(name)
        for index, (field, name) in enumerate(
            zip(fields, _deduplicate_names((field.col for field in fields), RECORD_KEY))
        )
    )
    return (
        LookupTable(column_maps_df.selectExpr("file_id", positions_expr), ["file_id"])
        .attach(valid_df)
        .select(*RECORD_KEY, *columns)
    )


def _infer_compatible_types(records_df: DataFrame) -> DataFrame:
    """Return, per file and column, ``n_rows`` and a flag for each non-string type that is true if all cells match it."""
    cells_df = _explode_cells(records_df, "cells").selectExpr(
        *COLUMN_KEY, f"{null_if_missing('col')} AS cell"
    )
    return cells_df.groupBy(*COLUMN_KEY).agg(
        *named_exprs(
            n_rows="count(*)",
            bigint=f"every(if(cell RLIKE r'{INTEGER_PATTERN}', try_cast(cell AS bigint) IS NOT NULL, false))",
            double=f"every(nvl(cell RLIKE r'{NUMBER_PATTERN}', true))",
            boolean=f"every(nvl(cell RLIKE r'{BOOLEAN_PATTERN}', true))",
        )
    )


def _resolve_common_type(field: Row, total_rows: int) -> str:
    candidates = (
        CANDIDATE_TYPES[:-1] if field.n_rows == total_rows else CANDIDATE_TYPES[1:-1]
    )
    return next((name for name in candidates if total_rows and field[name]), "string")


def _deduplicate_names(names: Iterable[str], reserved: Iterable[str]) -> Iterator[str]:
    name_counts = Counter(reserved)
    for name in names:
        while count := name_counts[name.lower()]:
            name_counts[name.lower()] += 1
            name = f"{name}.{count}"
        name_counts[name.lower()] += 1
        yield name


def _explode_cells(df: DataFrame, array_column: str) -> DataFrame:
    return df.select("file_id", F.posexplode(array_column)).selectExpr(
        "file_id", "pos + 1 AS column_no", "col"
    )
