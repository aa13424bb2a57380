"""Filter and deduplicate rows by storage location when their ``payload`` (e.g. a raw file) is too large to shuffle."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyarrow.parquet import ParquetFile
from pyspark.sql import DataFrame

from fairfold.functions.columns import named_exprs, quoted
from fairfold.operators.batches import extend_schema, split_by_column, append_columns
from fairfold.operators.lookup import LookupTable, create_local_df
from fairfold.session import get_shuffle_partitions
from fairfold.sources.loose_files import FileSystemCache

ROW_LOCATION_COLUMNS = ["_stored_file", "_stored_row"]
# Up to this many duplicate keys are collected and broadcast, which avoids materializing a table.
FEW_REPEATS = 10_000
PAYLOAD_BATCH_SIZE = 16


def with_row_location(df: DataFrame) -> DataFrame:
    """Add ``ROW_LOCATION_COLUMNS`` (file path and row index) to a Parquet scan."""
    return df.selectExpr(
        "*", "_metadata.file_path AS _stored_file", "_metadata.row_index AS _stored_row"
    )


def deduplicate_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep one row per key. Only keys and row locations are shuffled, after map-side aggregation."""
    first_locations = df.groupBy(*key).agg(
        *named_exprs(
            _first=f"min(struct({', '.join(ROW_LOCATION_COLUMNS)}))", _copies="count(*)"
        )
    )
    duplicates_df = first_locations.filter("_copies > 1").select(
        *key, *named_exprs(_file="_first._stored_file", _row="_first._stored_row")
    )
    duplicate_rows = duplicates_df.limit(FEW_REPEATS + 1).collect()
    if len(duplicate_rows) > FEW_REPEATS:
        return filter_by_location(df, first_locations.select("_first.*"))
    broadcast_df = create_local_df(
        df.sparkSession, duplicate_rows, duplicates_df.schema.toNullable().toDDL()
    ).hint("broadcast")
    is_first = "_row IS NULL OR _row = _stored_row AND _file = _stored_file"
    return (
        df.join(broadcast_df, list(key), "left")
        .filter(is_first)
        .select(_get_data_columns(df))
    )


def filter_by_location(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the rows at the given locations. Payloads are never shuffled, regardless of the number of locations.

    The locations are encoded as bitmaps, which are broadcast if their measured size is small. Otherwise the matching
    rows are repartitioned by source file without their payloads, and each task reads back only the payloads it needs.
    """
    word_index = "_stored_row div 64"
    bit_index = "int(_stored_row % 64)"
    bitmaps = locations.groupBy("_stored_file", *named_exprs(_word=word_index)).agg(
        *named_exprs(_mask=f"bit_or(shiftleft(1L, {bit_index}))")
    )
    bitmap_lookup = LookupTable(bitmaps, ["_stored_file", "_word"])
    keyed_df = df.select("*", *named_exprs(_word=word_index))
    if bitmap_lookup.is_broadcast:
        return (
            bitmap_lookup.attach(keyed_df)
            .filter(f"getbit(_mask, {bit_index}) = 1")
            .select(_get_data_columns(df))
        )

    matched_df = (
        keyed_df.drop("payload")
        .join(bitmap_lookup.table, bitmap_lookup.on)
        .filter(f"getbit(_mask, {bit_index}) = 1")
    )
    partitioned_df = matched_df.repartition(
        get_shuffle_partitions(df.sparkSession), "_stored_file"
    ).sortWithinPartitions(*ROW_LOCATION_COLUMNS)
    return partitioned_df.mapInArrow(
        _attach_payloads, extend_schema(matched_df, "payload binary")
    ).select(_get_data_columns(df))


def _get_data_columns(df: DataFrame) -> list[str]:
    return [quoted(name) for name in df.columns if name not in ROW_LOCATION_COLUMNS]


def _attach_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fs_cache = FileSystemCache()
    for uri, rows in (
        item for batch in batches for item in split_by_column(batch, "_stored_file")
    ):
        row_indices = rows["_stored_row"].to_numpy()
        with fs_cache.open(uri) as file:
            for row_offset, payloads in _read_payload_batches(
                ParquetFile(file), row_indices
            ):
                start, end = np.searchsorted(
                    row_indices, [row_offset, row_offset + len(payloads)]
                )
                if start < end:
                    selected_payloads = payloads.take(
                        row_indices[start:end] - row_offset
                    ).cast(pa.binary())
                    yield append_columns(
                        rows.take(np.arange(start, end)), payload=selected_payloads
                    )


def _read_payload_batches(
    file: ParquetFile, row_indices: np.ndarray
) -> Iterator[tuple[int, pa.Array]]:
    """Yield ``(row_offset, payloads)`` in small batches from the row groups that contain any of ``row_indices``."""
    group_sizes = [
        file.metadata.row_group(group).num_rows for group in range(file.num_row_groups)
    ]
    group_offsets = np.cumsum([0, *group_sizes])
    for group in np.unique(
        np.searchsorted(group_offsets, row_indices, "right") - 1
    ).tolist():
        row_offset = group_offsets[group]
        for batch in file.iter_batches(
            PAYLOAD_BATCH_SIZE, [group], ["payload"], use_threads=False
        ):
            yield row_offset, batch["payload"]
            row_offset += len(batch)
