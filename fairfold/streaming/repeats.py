"""Deduplication of streaming DataFrames."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fairfold.operators.batches import append_columns


def deduplicate_stream(stream_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Emit the first row that arrives for each key and drop later duplicates.

    A streaming ``dropDuplicates`` does no partial aggregation before its shuffle, so a heavily duplicated key would
    overload one task. To avoid that skew, each Arrow batch is first deduplicated on the map side.
    """
    key = list(key)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.table(
                append_columns(batch.select(key), position=np.arange(len(batch)))
            )
            first_positions = keys.group_by(key, use_threads=False).aggregate(
                [("position", "min")]
            )
            yield batch.take(first_positions["position_min"].to_numpy())

    return stream_df.mapInArrow(
        deduplicate_batches, stream_df.schema.toNullable()
    ).dropDuplicates(key)
