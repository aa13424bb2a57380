"""NumPy helpers for Spark tasks: Arrow conversions and aggregation of per-task results."""

import math
import pickle
from collections.abc import Callable, Hashable, Iterable, Iterator
from contextlib import contextmanager
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

Batch = pa.RecordBatch | pa.Table
KeyedSummaries = Iterable[tuple[Hashable, Any]]

# Maximum number of partitions whose summaries are merged by one task or by the final collect.
FAN_IN = 32
# If the summaries in one merge would exceed this size, the fan-in is reduced and the aggregation tree gets deeper.
MAX_MERGE_BYTES = 128 * 2**20
# Distance matrices are computed in chunks of this many entries so that they fit in the CPU cache.
ENTRIES_PER_CHUNK = 2**17
BATCH_BYTES = 4 * 2**20


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length numeric lists to a matrix with one row per list."""
    values = np.asarray(pc.list_flatten(lists))
    return values.reshape(len(lists), len(values) // max(len(lists), 1))


def list_array(rows: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one list per row."""
    return ragged_array(np.full(len(rows), rows.shape[1]), pa.array(rows.ravel()))


def ragged_array(lengths: np.ndarray, values: pa.Array) -> pa.ListArray:
    """Build a list column by splitting ``values`` into consecutive slices of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def append_columns(batch: Batch, **columns: pa.Array | np.ndarray) -> Batch:
    """Return the batch with the given columns appended."""
    return type(batch).from_pydict(
        {**dict(zip(batch.column_names, batch.columns)), **columns}
    )


def extend_schema(
    rows: DataFrame, added_ddl: str, drop_cols: Iterable[str] = ()
) -> StructType:
    """Return the schema of ``rows``, made nullable, with ``drop_cols`` removed and ``added_ddl`` appended."""
    retained_fields = [field for field in rows.schema if field.name not in drop_cols]
    return StructType([*retained_fields, *StructType.fromDDL(added_ddl)]).toNullable()


def split_by_column(batch: Batch, name: str) -> Iterator[tuple[Any, Batch]]:
    """Yield each distinct value of a column with its rows. The column must not contain nulls."""
    values = pc.unique(batch[name])
    for value in values:
        yield value.as_py(), (
            batch if len(values) == 1 else batch.filter(pc.equal(batch[name], value))
        )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach ``min_bytes``. The last batch may be smaller."""
    buffer, n_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        n_bytes += batch.get_total_buffer_size()
        if n_bytes >= min_bytes:
            yield pa.concat_batches(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def squared_distances(
    points: np.ndarray, references: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each slice of ``points`` with its squared Euclidean distances to all ``references``.

    Distances come from a single matrix product, so their error is about 1e-14 times the squared spread of the rows.
    The error is biased negative and the result is clipped at zero, so identical rows have a distance of exactly 0.
    """

    def center_and_augment(
        rows: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = rows - references[0]
        return rows, np.einsum("ij,ij->i", rows, rows) * (1 - 1e-14), np.ones(len(rows))

    left = np.column_stack(center_and_augment(points))
    rows, norms, ones = center_and_augment(references)
    right = np.vstack([-2 * rows.T, ones, norms])
    chunk_size = max(32, ENTRIES_PER_CHUNK // len(references))
    for start in range(0, len(points), chunk_size):
        chunk = slice(start, start + chunk_size)
        sq_dists = left[chunk] @ right
        yield chunk, np.maximum(sq_dists, 0, out=sq_dists)


def nearest_indices(points: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest neighbor in ``references``."""
    return np.concatenate(
        [
            sq_dists.argmin(axis=1)
            for _, sq_dists in squared_distances(points, references)
        ]
    )


def sums_by_label(
    labels: np.ndarray, points: np.ndarray, n_labels: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the count and the sum of the points for each zero-based label."""
    n_dims = points.shape[1]
    sums = np.bincount(
        (labels[:, None] * n_dims + np.arange(n_dims)).ravel(),
        points.ravel(),
        n_labels * n_dims,
    )
    return np.bincount(labels, minlength=n_labels), sums.reshape(n_labels, n_dims)


def random_hashes(seed: int, streams: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Return a matrix of uniform 64-bit hashes, one per stream and item, that is deterministic across retries."""
    return _splitmix64(
        _splitmix64(_splitmix64(np.array([seed])), streams)[:, None], _splitmix64(items)
    )


def _splitmix64(state: np.ndarray, values: np.ndarray | int = 1) -> np.ndarray:
    """Return the outputs at positions ``values`` of the SplitMix64 generator seeded with ``state``."""
    mixed = state.astype(np.uint64) + np.atleast_1d(values).astype(
        np.uint64
    ) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a scanned table to one partition per core, unless it already has more partitions than cores."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(n_cores) if rows.rdd.getNumPartitions() <= n_cores else rows


def add_fields(left: tuple, right: tuple) -> tuple:
    """Return the element-wise sum of two summaries."""
    return tuple(a + b for a, b in zip(left, right))


class TreeAggregator:
    """Aggregates a DataFrame into a small set of keyed NumPy summaries.

    Each task reduces its batches to one set of summaries, and these partial results are merged by tree aggregation.
    If ``is_packed`` is set, each row holds a pickled object that represents one batch.
    """

    def __init__(self, rows: DataFrame, is_packed: bool = False):
        self.rows, self.is_packed = rows, is_packed
        self.n_partitions = rows.rdd.getNumPartitions()

    def reduce(
        self,
        summarize: Callable[[Any], KeyedSummaries],
        merge: Callable[[Any, Any], Any] = add_fields,
        n_bytes: int = 0,
    ) -> dict:
        """Run one pass. ``summarize`` yields ``(key, summary)`` pairs, and ``merge`` combines two with the same key.

        ``n_bytes`` is the estimated size of one full set of summaries. It is only needed when that can be large.
        """

        def reduce_by_key(summaries: KeyedSummaries) -> dict:
            totals = {}
            for key, summary in summaries:
                totals[key] = merge(totals[key], summary) if key in totals else summary
            return totals

        def deserialize_partials(batch: Batch) -> KeyedSummaries:
            return (
                item
                for packed in batch["packed"]
                for item in pickle.loads(packed.as_py()).items()
            )

        def summarize_packed(batch: Batch) -> KeyedSummaries:
            return (
                item
                for packed in batch["packed"]
                for item in summarize(pickle.loads(packed.as_buffer()))
            )

        def aggregate_partitions(
            rows: DataFrame, get_summaries: Callable[[pa.RecordBatch], KeyedSummaries]
        ) -> DataFrame:
            def aggregate_batches(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                totals = reduce_by_key(
                    item for batch in batches for item in get_summaries(batch)
                )
                yield pa.record_batch({"packed": [pickle.dumps(totals)]})

            return rows.mapInArrow(aggregate_batches, "packed binary")

        partials_df = aggregate_partitions(
            self.rows, summarize_packed if self.is_packed else summarize
        )
        n_partitions = self.n_partitions
        fan_in = min(FAN_IN, max(MAX_MERGE_BYTES // max(n_bytes, 1), 2))
        while n_partitions > fan_in:
            n_partitions = math.ceil(n_partitions / fan_in)
            keyed_df = partials_df.selectExpr(
                "packed", f"spark_partition_id() % {n_partitions} AS merger"
            )
            partials_df = aggregate_partitions(
                keyed_df.repartitionById(n_partitions, "merger"), deserialize_partials
            )
        return reduce_by_key(
            item
            for row in partials_df.collect()
            for item in pickle.loads(row.packed).items()
        )


@contextmanager
def repeated_passes(
    rows: DataFrame, pack: Callable[[pa.RecordBatch], Any] | None = None
) -> Iterator[TreeAggregator]:
    """Yield a :class:`TreeAggregator` over ``rows``, which stay cached, with lineage intact, until the block exits.

    If ``pack`` is given, the plain data it returns for each batch is cached and summarized instead of the batch.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"packed": [pickle.dumps(pack(batch))]})
            for batch in batches
        )

    cached_df = (
        spread(rows).mapInArrow(pack_batches, "packed binary") if pack else spread(rows)
    ).persist()
    try:
        yield TreeAggregator(cached_df, is_packed=pack is not None)
    finally:
        cached_df.unpersist()
