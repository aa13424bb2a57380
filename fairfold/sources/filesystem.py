"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

import os
from collections.abc import Iterator
from urllib.parse import quote

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from fairfold.errors import VerificationError


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def to_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to a fully qualified, percent-encoded URI that resolves the same way on every node."""
    fs, hadoop_path = _resolve_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return f"{uri.getScheme()}://{uri.getAuthority() or ''}{quote(uri.getPath())}"


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_within(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether ``path`` is ``folder`` or a descendant of it, after canonicalizing both."""

    def canonicalize(raw_path: str) -> str:
        fs, hadoop_path = _resolve_path(spark, raw_path)
        uri = fs.makeQualified(hadoop_path).toUri()
        real_path = (
            os.path.realpath(uri.getPath())
            if uri.getScheme() == "file"
            else uri.getPath()
        )
        return f"{uri.getScheme()}://{uri.getAuthority() or ''}{real_path.rstrip('/')}/"

    return canonicalize(path).startswith(canonicalize(folder))


def is_missing_or_empty(spark: SparkSession, path: str) -> bool:
    """Return whether a path does not exist or is an empty folder."""
    fs, hadoop_path = _resolve_path(spark, path)
    return not fs.exists(hadoop_path) or not len(fs.listStatus(hadoop_path))


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of all files under a path."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() == "ChecksumException":
            raise VerificationError(
                f"{path} was changed after it was written"
            ) from error
        raise
    finally:
        stream.close()


def read_chunks(
    spark: SparkSession, path: str, offset: int, chunk_size: int
) -> Iterator[bytes]:
    """Yield a file's content in chunks of ``chunk_size`` bytes, starting at byte ``offset``."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        stream.seek(offset)
        while chunk := bytes(stream.readNBytes(chunk_size)):
            yield chunk
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file atomically by renaming a temporary file. Never overwrites an existing file."""
    fs, hadoop_path = _resolve_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    temp_path = hadoop_path.suffix(".partial")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def create_temp_folder(spark: SparkSession, path: str) -> None:
    """Create a new folder that is deleted when the application exits."""
    fs, hadoop_path = _resolve_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder that this application created."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.delete(hadoop_path, True)
