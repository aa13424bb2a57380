"""Exact ROC AUC and average precision for large groups, computed by shuffling sorted runs of scores instead of rows.

Each group's scores are range-partitioned into slices of bounded size. A task sorts its buffered scores into a run and
sends each slice the matching chunk, with the counts of preceding rows. Each slice can then derive its rows' ranks after
a single shuffle of about eight bytes per score. Scores are negated throughout so that the highest sort first.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fairfold.functions.columns import NESTED_TYPES, named_exprs, quoted
from fairfold.operators.batches import extend_schema, coalesce_batches, append_columns
from fairfold.operators.ordering import DEFAULT_SEED

# Maps the key of each group that needs multiple slices to the lower bounds of all slices but the first.
SliceBoundaries = Mapping[tuple, np.ndarray]

RUN_BYTES = 32 * 2**20
SLICE_ROWS = 2**20
SAMPLED_PER_SLICE = 256
# Approximate average group size at which sorted runs become worthwhile. Affects performance only.
MIN_RANKING_ROWS = 2**14

CLASS_NAMES = ("responders", "others")
RUN_SLICE_FIELDS = ", ".join(
    f"_{class_name} binary, _{class_name}_copies binary, _{class_name}_ahead bigint, _{class_name}_total bigint"
    for class_name in CLASS_NAMES
)
AUC_FIELDS = (
    "_responders bigint, _others bigint, _precision double, _others_ahead double"
)


def sample_slice_boundaries(
    scored: DataFrame, by: Sequence[str]
) -> SliceBoundaries | None:
    """Estimate slice boundaries from a sample, or return None for small groups or nested key types.

    The boundaries affect only load balancing.
    """
    if any(
        isinstance(field.dataType, NESTED_TYPES) for field in scored.select(*by).schema
    ):
        return None
    boundaries_sql = f"filter(_sample, (score, i) -> (i + 1) % {SAMPLED_PER_SLICE} = 0)"
    group_struct_sql = (
        f"struct({', '.join([f'{boundaries_sql} AS _cuts', *map(quoted, by)])})"
    )
    (summary,) = (
        scored.select(*by, *named_exprs(_score="-double(score)"))
        .sample(SAMPLED_PER_SLICE / SLICE_ROWS, DEFAULT_SEED)
        .groupBy(*by)
        .agg(
            *named_exprs(
                _sample="sort_array(collect_list(_score) FILTER (WHERE NOT isnan(_score)))"
            )
        )
        .selectExpr(
            "nvl(avg(size(_sample)), 0) AS sampled",
            f"collect_list({group_struct_sql}) FILTER (WHERE size(_sample) > {SAMPLED_PER_SLICE}) AS large",
        )
        .toArrow()
        .to_pylist()
    )
    if summary["sampled"] * SLICE_ROWS / SAMPLED_PER_SLICE < MIN_RANKING_ROWS:
        return None
    return {
        tuple(group[name] for name in by): np.unique(group["_cuts"])
        for group in summary["large"]
    }


def compute_auc_from_runs(
    scored: DataFrame, by: Sequence[str], boundaries: SliceBoundaries
) -> DataFrame:
    """Compute ``n_rows``, ``base_rate``, ``average_precision`` and ``roc_auc`` per group, ignoring unscored rows."""
    by, run_bytes = list(by), RUN_BYTES

    def build_run_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, run_bytes):
            scores, is_positive = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("_score", "_responded")
            )
            for indices in _group_positions_by_key(
                batch.select(by), np.flatnonzero(~np.isnan(scores))
            ):
                group_boundaries = boundaries.get(
                    tuple(batch[name][indices[0]].as_py() for name in by), np.zeros(0)
                )
                key_batch = batch.select(by).take(
                    np.full(len(group_boundaries) + 1, indices[0])
                )
                yield append_columns(
                    key_batch,
                    **_split_run_into_slices(
                        scores[indices], is_positive[indices], group_boundaries
                    ),
                )

    def aggregate_slice(chunks: pa.Table) -> pa.Table:
        return append_columns(
            chunks.select(by).slice(0, 1), **_compute_partial_auc_terms(chunks)
        )

    keys_df = scored.select(*by)
    return (
        scored.select(
            *by, *named_exprs(_score="-double(score)", _responded="target <=> 1")
        )
        .mapInArrow(
            build_run_chunks,
            extend_schema(keys_df, f"_slice bigint, {RUN_SLICE_FIELDS}"),
        )
        .groupBy(*by, "_slice")
        .applyInArrow(aggregate_slice, extend_schema(keys_df, AUC_FIELDS))
        .groupBy(*by)
        .agg(
            *named_exprs(
                n_rows="max(_responders + _others)",
                base_rate="max(_responders / (_responders + _others))",
                average_precision="coalesce(sum(_precision), 0)",
                roc_auc="if(max(_responders) > 0, 1 - try_divide(sum(_others_ahead), max(_others)), NULL)",
            )
        )
    )


def _group_positions_by_key(keys: pa.RecordBatch, rows: np.ndarray) -> list[np.ndarray]:
    """Group the row indices in ``rows`` by key, returning one array per group."""
    if not len(rows):
        return []
    if not keys.num_columns:
        return [rows]
    indexed_keys = pa.table(append_columns(keys.take(rows), _row=rows))
    groups = indexed_keys.group_by(keys.column_names, use_threads=False).aggregate(
        [("_row", "list")]
    )
    return [indices.values.to_numpy() for indices in groups["_row_list"]]


def _split_run_into_slices(
    scores: np.ndarray, is_positive: np.ndarray, boundaries: np.ndarray
) -> dict[str, np.ndarray | pa.Array]:
    """Return the ``_slice`` and ``RUN_SLICE_FIELDS`` columns for one run. Empty chunks are kept for their counts."""
    fields = {"_slice": np.arange(len(boundaries) + 1)}
    for class_name, class_scores in zip(
        CLASS_NAMES, (scores[is_positive], scores[~is_positive])
    ):
        distinct_scores, counts = np.unique(class_scores, return_counts=True)
        offsets = np.concatenate(
            [[0], np.searchsorted(distinct_scores, boundaries), [len(distinct_scores)]]
        )
        fields[f"_{class_name}"] = _to_binary_array(distinct_scores, offsets)
        fields[f"_{class_name}_copies"] = _to_binary_array(
            counts.astype(np.int32), offsets
        )
        fields[f"_{class_name}_ahead"] = np.append(0, counts.cumsum())[offsets[:-1]]
        fields[f"_{class_name}_total"] = np.full(len(boundaries) + 1, len(class_scores))
    return fields


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def _compute_partial_auc_terms(chunks: pa.Table) -> dict[str, list]:
    """Return the ``AUC_FIELDS``: the group's class totals and this slice's share of two means over all positives."""

    def decode_class(class_name: str) -> tuple[np.ndarray, np.ndarray, int, int]:
        score_bytes, count_bytes = (
            b"".join(chunks[name].to_pylist())
            for name in (f"_{class_name}", f"_{class_name}_copies")
        )
        n_before, total = (
            chunks[name].to_numpy().sum()
            for name in (f"_{class_name}_ahead", f"_{class_name}_total")
        )
        return (
            np.frombuffer(score_bytes),
            np.frombuffer(count_bytes, np.int32),
            n_before,
            total,
        )

    (pos_scores, pos_counts, pos_before, pos_total), (
        neg_scores,
        neg_counts,
        neg_before,
        neg_total,
    ) = map(decode_class, CLASS_NAMES)
    thresholds, pos_bins = np.unique(pos_scores, return_inverse=True)
    new_tp = np.bincount(pos_bins, pos_counts)
    neg_bins = np.searchsorted(thresholds, neg_scores)
    tied_neg_counts = neg_counts * (
        np.append(thresholds, np.nan)[neg_bins] == neg_scores
    )
    new_fp, tied_fp = (
        np.bincount(neg_bins, counts, len(thresholds) + 1)[:-1]
        for counts in (neg_counts, tied_neg_counts)
    )
    cumulative_tp = pos_before + new_tp.cumsum()
    cumulative_fp = neg_before + new_fp.cumsum()
    recall_gains = new_tp / pos_total
    return {
        "_responders": [pos_total],
        "_others": [neg_total],
        "_precision": [
            np.sum(recall_gains * (cumulative_tp / (cumulative_tp + cumulative_fp)))
        ],
        "_others_ahead": [np.sum(recall_gains * (cumulative_fp - tied_fp / 2))],
    }
