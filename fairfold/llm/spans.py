"""Utilities for removing spans from documents."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from fairfold.llm.corpus import join_document_results
from fairfold.llm.texts import to_byte_strings, iter_text_batches

Span = tuple[int, int]

SPANS_TYPE = "array<struct<start: int, end: int>>"
BATCH_BYTES = 2**22


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    merged = []
    for start, end in sorted(spans):
        if not merged or start > merged[-1][1]:
            merged.append((start, end))
        elif end > merged[-1][1]:
            merged[-1] = merged[-1][0], end
    return merged


def outside(items: Sequence, spans: list[Span]) -> list[Sequence]:
    """Return the slices of ``items`` before, between and after the spans, which must already be merged."""
    offsets = [0, *(offset for span in spans for offset in span), len(items)]
    return [items[start:end] for start, end in zip(offsets[::2], offsets[1::2])]


def remove_spans(
    docs: DataFrame,
    spans: DataFrame,
    remove_fn: Callable[[bytes, list[Span]], tuple],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``remove_fn`` to each document's bytes and merged spans, adding the results as the ``schema_ddl`` columns.

    ``spans`` has columns ``doc_id``, ``text_key``, ``start`` and ``end``. Each document receives only its own spans.
    """
    result_schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(result_schema)

    @F.arrow_udf(result_schema)
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, span_lists in batches:
            spans_iter = iter(span_lists)
            for text_batch in iter_text_batches(texts, BATCH_BYTES):
                results = [
                    remove_fn(text, merge_spans(next(spans_iter).as_py() or ()))
                    for text in to_byte_strings(text_batch)
                ]
                yield pa.array(results, arrow_type)

    spans_by_doc = spans.groupBy("doc_id", "text_key").agg(
        F.expr("collect_list(array(start, end)) AS spans")
    )
    return join_document_results(
        docs,
        spans_by_doc,
        lambda doc_result: remove_spans_udf(
            F.col("text").cast("string"), doc_result["spans"]
        ),
    )
