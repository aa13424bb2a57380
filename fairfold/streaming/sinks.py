"""Streaming sinks that commit each micro-batch exactly once."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairfold.operators.lookup import create_local_df
from fairfold.session import SHUFFLE_PARTITIONS_KEY, get_shuffle_partitions
from fairfold.sources import filesystem
from fairfold.sources.results import PUBLISHED_MARKER
from fairfold.sources.scratch import materialize, scratch_scope

# Unless the session overrides these, state is kept on disk in RocksDB, and each batch uploads only its changelog.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Upsert tables are bucketed by key. A batch that writes to a bucket with this many parts compacts it into one part.
MAX_PARTS = 16


@dataclass(frozen=True)
class MicroBatch:
    """The output folder of a stream, and the number of one of its batches."""

    folder: str
    number: int


def process_available_batches(
    stream_df: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, MicroBatch], None],
) -> None:
    """Call ``process_batch`` on every available micro-batch, checkpointing in ``folder``."""

    def handle_batch(rows: DataFrame, batch_id: int) -> None:
        # Materialize the batch so stateful operators run exactly once, however often ``process_batch`` reads it.
        with scratch_scope(rows.sparkSession):
            process_batch(materialize(rows), MicroBatch(folder, batch_id))

    conf = stream_df.sparkSession.conf
    writer = stream_df.writeStream.foreachBatch(handle_batch).option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    # A query captures its config when it starts, so the session's config can be restored immediately afterwards.
    defaults = {
        **STATE_STORE_DEFAULTS,
        SHUFFLE_PARTITIONS_KEY: str(get_shuffle_partitions(stream_df.sparkSession)),
    }
    unset_keys = [name for name in defaults if conf.get(name, None) is None]
    try:
        for name in unset_keys:
            conf.set(name, defaults[name])
        query = writer.trigger(availableNow=True).start()
    finally:
        for name in unset_keys:
            conf.unset(name)
    query.awaitTermination()


@dataclass(frozen=True)
class IncrementalTable:
    """A Parquet table with one folder and commit marker per micro-batch, so replaying a batch is idempotent.

    If ``merge`` is set, ``add`` is an upsert; ``merge`` must reduce any mix of old and new rows to one row per ``key``.
    A batch writes only its own rows, as a new delta part in each affected bucket. Buckets with multiple parts are
    merged on read; the others are scanned directly.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    merge: Callable[[DataFrame, tuple[str, ...]], DataFrame] | None = None
    n_buckets: int = 1

    def add(self, rows: DataFrame, batch: MicroBatch) -> None:
        spark = rows.sparkSession
        prefix = f"{batch.folder}/{self.name}/batch-{batch.number:012d}"
        if filesystem.glob(spark, f"{prefix}-*/{PUBLISHED_MARKER}"):
            return
        bucket_col, buckets_to_compact = (
            F.pmod(F.xxhash64(F.lit(0), *self.key), self.n_buckets),
            [],
        )
        if self.merge:
            parts_by_bucket = self._current_parts(spark, batch.folder)
            if full_buckets := [
                bucket_id
                for bucket_id, parts in parts_by_bucket.items()
                if len(parts) >= MAX_PARTS
            ]:
                buckets_to_compact = [
                    bucket_id
                    for (bucket_id,) in rows.filter(bucket_col.isin(full_buckets))
                    .select(bucket_col)
                    .distinct()
                    .collect()
                ]
                rows = rows.unionByName(
                    self._scan(
                        spark,
                        [
                            parts_by_bucket[bucket_id]
                            for bucket_id in buckets_to_compact
                        ],
                    )
                )
            rows = self.merge(rows, self.key)
        partition_col = F.concat(
            bucket_col.cast("string"),
            F.when(bucket_col.isin(buckets_to_compact), "-whole").otherwise("-changes"),
        )
        folder = f"{prefix}-{uuid.uuid4().hex[:8]}"
        rows.withColumn("part", partition_col).write.partitionBy("part").parquet(folder)
        filesystem.write_bytes(spark, f"{folder}/{PUBLISHED_MARKER}", b"")

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Read the table as of the last committed batch of the stream that writes to ``output_dir``."""
        buckets = list(self._current_parts(spark, output_dir).values())
        unmerged_buckets = [parts for parts in buckets if self.merge and len(parts) > 1]
        rows = self._scan(
            spark, [parts for parts in buckets if parts not in unmerged_buckets]
        )
        return (
            rows.unionByName(self.merge(self._scan(spark, unmerged_buckets), self.key))
            if unmerged_buckets
            else rows
        )

    def _scan(self, spark: SparkSession, buckets: list[list[str]]) -> DataFrame:
        if not buckets:
            return create_local_df(spark, [], self.schema)
        return spark.read.schema(self.schema).parquet(*chain(*buckets))

    def _current_parts(
        self, spark: SparkSession, output_dir: str
    ) -> dict[int, list[str]]:
        """Return the paths of each bucket's latest compacted part and the delta parts committed since."""
        batch_glob = f"{output_dir}/{self.name}/batch-*"
        committed_dirs = {
            marker.removesuffix(f"/{PUBLISHED_MARKER}")
            for marker in filesystem.glob(spark, f"{batch_glob}/{PUBLISHED_MARKER}")
        }
        parts_by_bucket: dict[int, list[str]] = {}
        for path in filesystem.glob(spark, f"{batch_glob}/part=*"):
            batch_dir, _, partition_value = path.rpartition("/part=")
            bucket_id, kind = partition_value.split("-")
            if batch_dir in committed_dirs:
                parts_by_bucket[int(bucket_id)] = (
                    [path]
                    if kind == "whole"
                    else [*parts_by_bucket.get(int(bucket_id), []), path]
                )
        return parts_by_bucket
