"""Corpus utilities: partition rows into blocks, materialize stages, and join results back to documents."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from fairfold.session import get_shuffle_partitions
from fairfold.sources.scratch import materialize, get_stored_bytes

BLOCK_BYTES = 8 * 2**20
# Added to each row's text size, so that a block of empty texts is also bounded.
ROW_OVERHEAD_BYTES = 64
TARGET_FILE_BYTES = 8 * 2**20
TINY_FILES_PER_FILE = 16
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class Blocks:
    """Distinct rows with a ``text`` column, hash-partitioned into ``count`` similarly sized blocks by ``block`` id.

    Duplicate texts with different ids are distributed like any other rows.
    """

    rows: DataFrame
    count: int
    n_tasks: int

    @classmethod
    def deal(cls, df: DataFrame, block_bytes: int = BLOCK_BYTES) -> "Blocks":
        spark = df.sparkSession
        n_blocks = max(
            math.ceil(estimate_corpus_bytes(df) / block_bytes),
            spark.sparkContext.defaultParallelism,
        )
        n_tasks = min(n_blocks, get_shuffle_partitions(spark))
        with_block_id = df.selectExpr(
            "*", f"int(pmod(xxhash64(*), {n_blocks})) AS block"
        )
        return cls(
            with_block_id.repartitionById(n_tasks, "block").distinct(),
            n_blocks,
            n_tasks,
        )

    @classmethod
    def of(cls, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> "Blocks":
        """Partition documents with a non-null ``doc_id`` and ``text``. ``text_key`` distinguishes texts sharing an id."""
        blocks = cls.deal(
            docs.selectExpr(
                "bigint(doc_id) AS doc_id", "string(text) AS text"
            ).na.drop(),
            block_bytes,
        )
        return replace(
            blocks, rows=blocks.rows.selectExpr("*", "xxhash64(text) AS text_key")
        )


def estimate_corpus_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes plus ``ROW_OVERHEAD_BYTES`` per row."""
    return (
        docs.selectExpr(
            f"sum(coalesce(octet_length(text), 0) + {ROW_OVERHEAD_BYTES}L)"
        ).first()[0]
        or 0
    )


def group_without_coalescing(df: DataFrame, *keys: str) -> GroupedData:
    """Group rows without letting AQE coalesce partitions, for work that costs far more than its data size suggests."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys).groupBy(*keys)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete each query's shuffle files as soon as that query finishes."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def materialize_stage(df: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Write an intermediate result to shared storage as a compressed table, and clean up its shuffle files.

    ``like`` is a materialized table of similar or larger size. If it is small, the output is compacted into a few
    files, since writing and opening one small file per shuffle partition would cost more than the stage itself.
    """
    n_files = (
        math.inf if like is None else get_stored_bytes(like) // TARGET_FILE_BYTES + 1
    )
    if n_files * TINY_FILES_PER_FILE <= get_shuffle_partitions(df.sparkSession):
        df = df.repartition(n_files)
    with short_lived_shuffles(df.sparkSession):
        return materialize(df, compression="zstd")


def digest(expr: str) -> str:
    """Return a SQL expression for a 16-byte hash of a string or binary value, for use as a join key."""
    return f"unhex(left(sha2({expr}, 256), 32))"


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing any existing columns with the same names."""
    temp_name = unique_column_name(df, "_record")
    with_struct = df.select("*", struct_col.alias(temp_name))
    fields = with_struct.schema[temp_name].dataType.names
    return with_struct.drop(*fields).select("*", f"{temp_name}.*").drop(temp_name)


def join_document_results(
    docs: DataFrame, results: DataFrame, build_struct: Callable[[Column], Column]
) -> DataFrame:
    """Left join ``results`` to ``docs`` and add the fields of the struct returned by ``build_struct`` to every row.

    ``results`` must have at most one row per ``doc_id`` and ``text_key``. ``build_struct`` receives the matching row
    as a struct column, which is null for unmatched documents.
    """
    temp_name = unique_column_name(docs, "_found")
    join_condition = F.expr(
        f"bigint(doc_id) = {temp_name}.doc_id AND xxhash64(string(text)) = {temp_name}.text_key"
    )
    joined = docs.join(
        results.select(F.struct("*").alias(temp_name)), join_condition, "left"
    )
    return with_struct_fields(joined, build_struct(F.col(temp_name))).drop(temp_name)
