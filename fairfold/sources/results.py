"""Atomic publication of a job's results.

Each run writes to a new folder ``<output_dir>/run-<time>-<id>`` and commits by adding the marker file
``_PUBLISHED``. Readers use the latest run with a marker. An interrupted run is therefore never visible, a rerun
never mixes with stale files, and nothing is ever overwritten or deleted.
"""

import json
import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from fairfold.session import map_concurrently
from fairfold.sources import filesystem
from fairfold.sources.scratch import get_checkpoint_folder, write_table

PUBLISHED_MARKER = "_PUBLISHED"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """The output folder of a single job run."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def section(self, name: str) -> "Run":
        """Return a ``Run`` for a subfolder, for results that consist of several files."""
        return Run(self.spark, self.path(name))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table and return a DataFrame that reads it back."""
        return write_table(df, self.path(name))

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write independent tables concurrently and return DataFrames that read them back."""
        written_dfs = map_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )
        return dict(zip(tables, written_dfs))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def write_json(self, name: str, document: Any) -> None:
        """Write a small JSON document with sorted keys, so that equal documents are byte-identical."""
        text = json.dumps(
            document, indent=2, sort_keys=True, ensure_ascii=False, allow_nan=False
        )
        filesystem.write_bytes(self.spark, self.path(name), f"{text}\n".encode())

    def read_bytes(self, name: str) -> bytes:
        return filesystem.read_bytes(self.spark, self.path(name))

    def read_json(self, name: str) -> Any:
        return json.loads(self.read_bytes(name))


def resolve_output_folder(spark: SparkSession, job: str, output_dir: str | None) -> str:
    """Return ``output_dir``, defaulting to a unique path for the job under the session's checkpoint folder."""
    return (
        str(output_dir).rstrip("/")
        if output_dir
        else f"{get_checkpoint_folder(spark)}/{job}-{uuid.uuid4().hex}"
    )


@contextmanager
def publish(spark: SparkSession, job: str, output_dir: str | None) -> Iterator[Run]:
    """Start a new run, and publish it if the block exits without an error."""
    run_name = f"run-{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    run = Run(spark, f"{resolve_output_folder(spark, job, output_dir)}/{run_name}")
    yield run
    filesystem.write_bytes(spark, run.path(PUBLISHED_MARKER), job.encode())
    logger.info("%s published %s", job, run.folder)


def get_latest_run(spark: SparkSession, output_dir: str) -> Run:
    """The newest published run in an output folder."""
    markers = filesystem.glob(spark, f"{output_dir}/run-*/{PUBLISHED_MARKER}")
    if not markers:
        raise FileNotFoundError(f"no published run in {output_dir}")
    return Run(spark, markers[-1].removesuffix(f"/{PUBLISHED_MARKER}"))
