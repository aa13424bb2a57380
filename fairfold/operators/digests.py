"""Table-level digests that are independent of row order."""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

# Row hashes are summed in chunks of this many hex digits, so that no realistic row count overflows the sums.
HEX_DIGITS_PER_CHUNK = 16


def compute_rows_digest(df: DataFrame) -> dict[str, int | str]:
    """Return ``n_rows`` and a ``sha256`` that changes if a row is added, removed or edited. Collects only sums."""
    hashed_df = df.selectExpr(
        "sha2(to_json(struct(*), map('ignoreNullFields', 'false')), 256) AS hash"
    )
    chunks = (
        f"conv(substring(hash, {offset + 1}, {HEX_DIGITS_PER_CHUNK}), 16, 10)"
        for offset in range(0, 64, HEX_DIGITS_PER_CHUNK)
    )
    totals = hashed_df.selectExpr(
        "count(*)", *(f"sum(CAST({chunk} AS decimal(28, 0)))" for chunk in chunks)
    ).first()
    return {
        "n_rows": totals[0],
        "sha256": hashlib.sha256(" ".join(map(str, totals)).encode()).hexdigest(),
    }


def compute_sorted_text_digest(text_df: DataFrame) -> str:
    """Return the SHA-256 of a string column's sorted, concatenated values.

    Spark sorts the values and concatenates each batch into one chunk. SHA-256 is sequential, so the driver hashes them.
    """

    def concat_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"chunk": ["".join(batch[0].to_pylist()).encode()]})
            for batch in batches
        )

    digest = hashlib.sha256()
    for (chunk,) in (
        text_df.orderBy(text_df.columns)
        .mapInArrow(concat_strings, "chunk binary")
        .toLocalIterator()
    ):
        digest.update(chunk)
    return digest.hexdigest()
