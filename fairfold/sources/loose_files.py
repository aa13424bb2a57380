"""Distributed listing, hashing and writing of raw files in folders of any size, using streaming I/O on the executors.

Spark's ``binaryFile`` source skips empty files and names with a leading '_' or '.', and cannot read files over 2 GB.
Tasks therefore access these files through Arrow, which supports mounted file systems, HDFS, S3, GCS and Azure.
"""

import hashlib
import math
import posixpath
from collections import deque
from collections.abc import Iterator
from functools import reduce
from itertools import batched
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fairfold.operators.lookup import LookupTable, create_local_df
from fairfold.session import get_shuffle_partitions
from fairfold.sources import filesystem
from fairfold.sources.scratch import materialize

READ_BUFFER_BYTES = 2**20
BYTES_PER_TASK = 2**28
# A task lists up to this many subfolders beyond its assigned folders, and defers the rest to other tasks.
EXTRA_FOLDERS = 256
ROWS_PER_BATCH = 10_000
# Maximum file name and path lengths, in bytes, on common file systems.
MAX_NAME_BYTES, MAX_PATH_BYTES = 255, 4095
# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
ARROW_SCHEMES = {"s3a": "s3"}
LISTING_SCHEMA = "file_path string, uri string, listed_bytes bigint, is_folder boolean"


class FileSystemCache:
    """A per-task cache of Arrow file system connections."""

    def __init__(self):
        self._connected: dict[str, tuple[FileSystem, str]] = {}

    def locate(self, uri: str) -> tuple[FileSystem, str]:
        parsed_uri = urlsplit(uri)
        root_uri = f"{ARROW_SCHEMES.get(parsed_uri.scheme, parsed_uri.scheme)}://{parsed_uri.netloc}/"
        if root_uri not in self._connected:
            self._connected[root_uri] = FileSystem.from_uri(root_uri)
        fs, base_path = self._connected[root_uri]
        return fs, base_path.rstrip("/") + unquote(parsed_uri.path)

    def open(self, uri: str) -> pa.NativeFile:
        fs, path = self.locate(uri)
        return fs.open_input_file(path)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the files under a folder, with their relative ``file_path``, ``uri`` and ``listed_bytes``."""
    if not filesystem.exists(spark, folder):
        raise FileNotFoundError(folder)
    root_uri = filesystem.to_uri(spark, folder).rstrip("/") + "/"

    def walk_folders(assigned_folders: list[str]) -> Iterator[tuple]:
        (fs, base_path), queue = FileSystemCache().locate(root_uri), deque(
            assigned_folders
        )
        for _ in range(len(assigned_folders) + EXTRA_FOLDERS):
            for entry in (
                fs.get_file_info(FileSelector(base_path + queue.popleft()))
                if queue
                else ()
            ):
                path = entry.path.removeprefix(base_path)
                if entry.type == FileType.Directory:
                    queue.append(path)
                elif entry.type == FileType.File:
                    yield path, root_uri + quote(path), entry.size, False
        yield from ((path, "", 0, True) for path in queue)

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            entry
            for batch in batches
            for entry in walk_folders(batch["file_path"].to_pylist())
        )
        column_names = [field.split()[0] for field in LISTING_SCHEMA.split(",")]
        return (
            pa.record_batch(list(map(list, zip(*rows))), column_names)
            for rows in batched(entries, ROWS_PER_BATCH)
        )

    listing_dfs = []
    folders_df = create_local_df(spark, [("",)], "file_path string")
    n_folders = 1
    while n_folders:
        repartitioned_df = folders_df.repartition(
            min(n_folders, get_shuffle_partitions(spark))
        )
        listing_dfs.append(
            materialize(repartitioned_df.mapInArrow(list_partition, LISTING_SCHEMA))
        )
        folders_df = listing_dfs[-1].filter("is_folder").select("file_path")
        n_folders = folders_df.count()
    return (
        reduce(DataFrame.union, listing_dfs).filter("NOT is_folder").drop("is_folder")
    )


def file_digest(uri: Column) -> Column:
    """Stream a file to compute its ``sha256`` and ``n_bytes``. Both are null if the file does not exist."""

    def hash_file(
        fs_cache: FileSystemCache, file_uri: str | None
    ) -> tuple[str | None, int | None]:
        if file_uri is None:
            return None, None
        hasher, n_bytes = hashlib.sha256(), 0
        try:
            with fs_cache.open(file_uri) as file:
                while chunk := file.read(READ_BUFFER_BYTES):
                    hasher.update(chunk)
                    n_bytes += len(chunk)
        except FileNotFoundError:
            return None, None
        return hasher.hexdigest(), n_bytes

    @F.arrow_udf("sha256 string, n_bytes bigint")
    def digest_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fs_cache = FileSystemCache()
        result_type = pa.struct({"sha256": pa.string(), "n_bytes": pa.int64()})
        return (
            pa.array(
                [hash_file(fs_cache, file_uri) for file_uri in uris.to_pylist()],
                result_type,
            )
            for uris in batches
        )

    # Mark the UDF nondeterministic so the optimizer does not copy it into filters, which would read every file twice.
    return digest_udf.asNondeterministic()(uri)


def hash_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return a materialized table with the ``file_path``, ``sha256`` and ``n_bytes`` of every file under a folder."""
    listing_df = list_files(spark, folder)
    n_files, n_bytes = listing_df.selectExpr(
        "count(*)", "nvl(sum(listed_bytes), 0)"
    ).first()
    n_tasks = max(
        1,
        min(
            n_files,
            max(get_shuffle_partitions(spark), math.ceil(n_bytes / BYTES_PER_TASK)),
        ),
    )
    hashed_df = listing_df.repartition(n_tasks).select(
        "file_path", file_digest(F.col("uri")).alias("digest")
    )
    return materialize(
        hashed_df.select("file_path", "digest.*").filter("sha256 IS NOT NULL")
    )


def with_path_errors(files: DataFrame, path: str, folder: str) -> DataFrame:
    """Validate the relative paths in column ``path`` for writing under ``folder``, adding ``fault`` (null if valid).

    The error codes are 'bad_segment' (empty, '.' or '..'), 'bad_character', 'too_long', and 'under_a_file' for a path
    with an ancestor folder that conflicts with another file's path.
    """
    max_relative_bytes = (
        MAX_PATH_BYTES
        - len(
            unquote(
                urlsplit(filesystem.to_uri(files.sparkSession, folder)).path
            ).encode()
        )
        - 1
    )
    segments_expr = f"split({path}, '/')"
    error_expr = f"""CASE WHEN exists({segments_expr}, part -> part IN ('', '.', '..')) THEN 'bad_segment'
                     WHEN contains({path}, char(0)) OR NOT is_valid_utf8({path}) THEN 'bad_character'
                     WHEN exists({segments_expr}, part -> octet_length(part) > {MAX_NAME_BYTES}) THEN 'too_long'
                     WHEN octet_length({path}) > {max_relative_bytes} THEN 'too_long' END"""
    checked_df = materialize(files.selectExpr("*", f"{error_expr} AS fault"))
    valid_paths_df = checked_df.filter("fault IS NULL").select(path)
    ancestors_expr = f"transform(slice({segments_expr}, 2, size({segments_expr})), (part, depth) -> substring_index({path}, '/', depth + 1))"
    ancestors_df = valid_paths_df.selectExpr(
        path, f"explode({ancestors_expr}) AS folder"
    )
    conflicts_lookup = LookupTable(
        ancestors_df.select("folder")
        .distinct()
        .join(valid_paths_df.toDF("folder"), "folder", "left_semi"),
        ["folder"],
    )
    if conflicts_lookup.table.isEmpty():
        return checked_df
    conflicting_paths_df = (
        conflicts_lookup.attach(ancestors_df)
        .selectExpr(path, "'under_a_file' AS clash")
        .distinct()
    )
    return (
        checked_df.join(conflicting_paths_df, path, "left")
        .withColumn("fault", F.coalesce("fault", "clash"))
        .select(checked_df.columns)
    )


def write_files(files: DataFrame, folder: str) -> None:
    """Write each ``payload`` to its validated ``file_path`` in a new or empty folder, from the task that reads it.

    Nothing else is written there, not even temporary files. Task retries are idempotent, but the folder is only
    complete once this function returns.
    """
    if not filesystem.is_missing_or_empty(files.sparkSession, folder):
        raise FileExistsError(f"{folder} is not empty")
    root_uri = filesystem.to_uri(files.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystemCache().locate(root_uri)
        for batch in batches:
            for path, payload in zip(batch["file_path"].to_pylist(), batch["payload"]):
                fs.create_dir(posixpath.dirname(f"{base_path}/{path}"))
                with fs.open_output_stream(
                    f"{base_path}/{path}", compression=None
                ) as file:
                    file.write(payload.as_py())
        yield from ()

    FileSystem.create_dir(*FileSystemCache().locate(root_uri))
    files.select("file_path", "payload").mapInArrow(
        write_partition, "nothing int"
    ).collect()
