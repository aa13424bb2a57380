"""Materialize intermediate tables in a scratch folder shared by all executors."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from fairfold.session import is_local
from fairfold.sources import filesystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# By default, the Parquet writer checks its buffer sizes only every 100 to 10,000 rows.
LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": 2**24,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 16,
}

_folder_cache: dict[tuple[str, str], str] = {}
_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scratch_paths: set[str] = set()
_scoped_paths: ContextVar[list[str]] = ContextVar("scoped_paths")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. If none is set, only local sessions fall back to a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fairfold-"))
    return sc.getCheckpointDir()


def get_scratch_folder(spark: SparkSession) -> str:
    """Return this application's folder for intermediate tables. It is deleted when the application exits."""
    checkpoint_folder = get_checkpoint_folder(spark)
    cache_key = spark.sparkContext.applicationId, checkpoint_folder
    if cache_key not in _folder_cache:
        folder = f"{checkpoint_folder}/scratch-{uuid.uuid4().hex}"
        filesystem.create_temp_folder(spark, folder)
        _folder_cache[cache_key] = folder
    return _folder_cache[cache_key]


def write_table(
    df: DataFrame, path: str, compression: str | None = None, bulky: bool = False
) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back. Set ``bulky`` if individual rows may be megabytes in size."""
    df.write.options(**LARGE_ROW_WRITE_OPTIONS if bulky else {}).parquet(
        path, compression=compression
    )
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _table_paths[stored_df] = path
    return stored_df


def materialize(
    df: DataFrame, compression: str | None = None, bulky: bool = False
) -> DataFrame:
    """Compute ``df`` once and truncate its lineage, unless it is already materialized.

    The Parquet table survives executor loss, and later reads benefit from column pruning.
    """
    if is_materialized(df):
        return df
    path = f"{get_scratch_folder(df.sparkSession)}/{uuid.uuid4().hex}"
    _scratch_paths.add(path)
    _scoped_paths.get([]).append(path)
    return write_table(df, path, compression, bulky)


def is_materialized(df: DataFrame) -> bool:
    """Return whether ``df`` is the untransformed result of :func:`write_table` or :func:`materialize`."""
    return df in _table_paths


def release(*dfs: DataFrame) -> None:
    """Delete tables written by :func:`materialize`, which must not be read again. Other DataFrames are ignored."""
    for df in dfs:
        _remove_scratch_path(df.sparkSession, _table_paths.get(df))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, :func:`release` every table that this thread materialized within the block.

    Yields a function that exempts one such table from this scope's cleanup and returns it.
    """

    def retain(df: DataFrame) -> DataFrame:
        paths.remove(_table_paths[df])
        outer_paths.append(_table_paths[df])
        return df

    outer_paths = _scoped_paths.get([])
    token = _scoped_paths.set(paths := [])
    try:
        yield retain
    finally:
        _scoped_paths.reset(token)
        for path in paths:
            _remove_scratch_path(spark, path)


def _remove_scratch_path(spark: SparkSession, path: str | None) -> None:
    if path in _scratch_paths:
        _scratch_paths.discard(path)
        filesystem.remove(spark, path)


def get_stored_bytes(stored_df: DataFrame) -> int:
    """Return the on-disk size of a table from :func:`write_table` or :func:`materialize`, without running a Spark job."""
    return filesystem.get_total_bytes(stored_df.sparkSession, _table_paths[stored_df])
