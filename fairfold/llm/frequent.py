"""Count values across a corpus and select the most frequent ones, up to a row limit."""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairfold.operators.lookup import collect_bounded

# A task aggregates and flushes its buffered counts once they reach this many rows.
MAX_BUFFERED_ROWS = 2**20


def summed(counts: Iterable[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Partially aggregate ``count`` by key within a task, in bounded memory. A key may be emitted more than once."""

    def sum_by_key(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        keys = tables[0].column_names[:-1]
        sums = (
            pa.concat_tables(tables)
            .group_by(keys, use_threads=False)
            .aggregate([("count", "sum")])
        )
        return sums.rename_columns([*keys, "count"]).to_batches(2**16)

    buffer, n_buffered_rows = [], 0
    for table in counts:
        buffer.append(table)
        n_buffered_rows += len(table)
        if n_buffered_rows >= MAX_BUFFERED_ROWS:
            yield from sum_by_key(buffer)
            buffer, n_buffered_rows = [], 0
    if buffer:
        yield from sum_by_key(buffer)


def collect_most_frequent(counts: DataFrame, limit: int) -> pa.Table:
    """Collect the result of :func:`filter_most_frequent` to the driver as an Arrow table."""
    return filter_most_frequent(counts, limit).toArrow()


def filter_most_frequent(
    counts: DataFrame, limit: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the rows of a materialized table with the highest ``count``, at most ``limit`` per group.

    The cutoff comes from a histogram with eight buckets per doubling of the count, which avoids sorting the table.
    Rows with equal counts are either all kept or all dropped.
    """
    group_key_sql = f"xxhash64({', '.join([*by, '0'])})"
    bucket_sql = "int(8 * log2(count))"
    histogram = collect_bounded(
        counts.groupBy(F.expr(group_key_sql), F.expr(bucket_sql)).count(),
        "levels of counts",
    )
    cumulative_rows, min_buckets = Counter(), {}
    for key, bucket, n_rows in sorted(histogram, reverse=True):
        cumulative_rows[key] += n_rows
        if cumulative_rows[key] <= limit:
            min_buckets[key] = bucket
    cutoffs_sql = ", ".join(f"{key}L, {bucket}" for key, bucket in min_buckets.items())
    return counts.filter(
        f"{bucket_sql} >= try_element_at(map({cutoffs_sql}), {group_key_sql})"
        if min_buckets
        else "false"
    )
