"""Skew-resistant ranks and running totals over groups of any size.

A plain window function sends each group to a single task. Here the rows are first range-partitioned into slices
of similar size. Each slice is scanned independently, offset by the totals of the preceding slices, so a heavily
skewed group or a long run of tied values is distributed across the whole cluster.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from fairfold.functions.columns import named_exprs, quoted
from fairfold.operators.lookup import LookupTable
from fairfold.session import get_shuffle_partitions
from fairfold.sources.scratch import materialize, get_stored_bytes

KeyColumns = str | Sequence[str]

DEFAULT_SEED = 42
ROW_COUNT = {"rows": "1"}
# Up to this size on disk, sorting a table directly is faster than range-partitioning it.
ONE_SLICE_BYTES = 2 * 2**20
SLICES_PER_TASK = 4
MAX_SLICES = 32_768
KEYS_SAMPLED_PER_SLICE = 16


def with_running_totals(
    rows: DataFrame,
    order_by: Sequence[str],
    sums: Mapping[str, str],
    by: Sequence[str] = (),
    only_ranks: str | None = None,
) -> DataFrame:
    """Add ``<name>_so_far`` (including the current row) and ``<name>_total`` for each SQL expression in ``sums``.

    ``order_by`` lists SQL expressions, sorted ascending, that together uniquely identify a row within its group.

    ``only_ranks`` is a SQL expression over ``rows_total`` that yields an array of ranks; it requires ``ROW_COUNT``
    in ``sums``. Only rows at those ranks are returned, and only the slices containing them are shuffled and sorted.
    """
    materialized_df = materialize(rows)
    if get_stored_bytes(materialized_df) > ONE_SLICE_BYTES:
        totals_df = _scan(
            _assign_range_slices(materialized_df, [*map(quoted, by), *order_by]),
            order_by,
            sums,
            by,
            only_ranks,
        )
    else:
        totals_df = _running_totals_single_window(materialized_df, order_by, sums, by)
    return (
        totals_df.filter(f"array_contains({only_ranks}, rows_so_far)")
        if only_ranks
        else totals_df
    )


def number_rows(
    rows: DataFrame, order_by: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add the 1-based row number within each group as ``rank_no`` and the group size as ``n_rows``."""
    return _rename_to_rank_columns(with_running_totals(rows, order_by, ROW_COUNT, by))


def shuffle_rows(
    rows: DataFrame, key: KeyColumns, seed: int, salt: str, by: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`number_rows`, but in a random order determined only by the seed, salt, group and key."""
    key = [key] if isinstance(key, str) else key
    hash_sql = random_hash_sql(seed, salt, *by, *key)
    # Hashes are uniform, so their leading bits give balanced slices without sampling the data.
    slice_bits = _slice_count(rows).bit_length() - 1
    sliced_df = rows.selectExpr(
        "*", f"int(shiftright({hash_sql}, {64 - slice_bits})) AS _slice"
    )
    return _rename_to_rank_columns(
        _scan(sliced_df, [hash_sql, *map(quoted, key)], ROW_COUNT, by)
    )


def random_hash_sql(seed: int, salt: str, *columns: str) -> str:
    """Return SQL for a uniform 64-bit hash that is deterministic across retries and partitionings."""
    return f"xxhash64({int(seed)}L, '{salt}', {', '.join(map(quoted, columns))})"


def random_fraction_sql(seed: int, salt: str, *columns: str) -> str:
    """Return SQL that scales :func:`random_hash_sql` to the interval [0, 1)."""
    return (
        f"(shiftrightunsigned({random_hash_sql(seed, salt, *columns)}, 11) / {2**53})"
    )


def locate(
    rows: DataFrame, value: str, boundaries: str, max_boundaries: int, output: str
) -> DataFrame:
    """Count the entries of the sorted array ``boundaries`` that are <= ``value``, by binary search in generated code.

    Group by the output column before filtering on it; otherwise the filter is pushed down through every search step.
    """
    result_df = rows.withColumn(output, F.lit(0))
    for power in reversed(range(max_boundaries.bit_length())):
        step = 1 << power
        next_index_sql = f"{output} + if(get({boundaries}, {output} + {step - 1}) <= {value}, {step}, 0)"
        result_df = result_df.withColumn(output, F.expr(next_index_sql))
    return result_df


def _partition_by_clause(columns: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(map(quoted, columns))}" if columns else ""


def _slice_count(rows: DataFrame) -> int:
    return min(SLICES_PER_TASK * get_shuffle_partitions(rows.sparkSession), MAX_SLICES)


def _assign_range_slices(rows: DataFrame, sort_key: Sequence[str]) -> DataFrame:
    """Add ``_slice``, a range partition ID that is non-decreasing in the sort key.

    The boundaries come from a bounded sample and are embedded in the plan as a literal, so every pass and every
    retried task sees the same slices. They affect only load balancing, never the result.
    """
    n_slices = _slice_count(rows)
    fields = ", ".join(
        f"{expr} AS k{position}" for position, expr in enumerate(sort_key)
    )
    keyed_df = rows.selectExpr("*", f"struct({fields}) AS _key")
    sample_fraction = min(1.0, KEYS_SAMPLED_PER_SLICE * n_slices / max(rows.count(), 1))
    quantiles_sql = f"transform(sequence(1L, {n_slices - 1}), i -> get(keys, int(i * size(keys) div {n_slices})))"
    boundaries_json = (
        keyed_df.sample(sample_fraction, DEFAULT_SEED)
        .selectExpr("sort_array(collect_list(_key)) AS keys")
        .selectExpr(f"to_json(array_compact({quantiles_sql}))")
        .first()[0]
    )
    boundaries = F.sort_array(
        F.from_json(F.lit(boundaries_json), ArrayType(keyed_df.schema["_key"].dataType))
    )
    sliced_df = locate(
        keyed_df.withColumn("_cuts", boundaries),
        "_key",
        "_cuts",
        n_slices - 1,
        "_slice",
    )
    return sliced_df.drop("_key", "_cuts")


def _running_totals_single_window(
    rows: DataFrame, order_by: Sequence[str], sums: Mapping[str, str], by: Sequence[str]
) -> DataFrame:
    window_prefix = f"{_partition_by_clause(by)} ORDER BY {', '.join(order_by)} ROWS BETWEEN UNBOUNDED PRECEDING"
    return rows.selectExpr(
        "*",
        *(
            f"sum({expr}) OVER ({window_prefix} AND CURRENT ROW) AS {name}_so_far"
            for name, expr in sums.items()
        ),
        *(
            f"sum({expr}) OVER ({window_prefix} AND UNBOUNDED FOLLOWING) AS {name}_total"
            for name, expr in sums.items()
        ),
    )


def _scan(
    sliced_df: DataFrame,
    order_by: Sequence[str],
    sums: Mapping[str, str],
    by: Sequence[str],
    only_ranks: str | None = None,
) -> DataFrame:
    """Compute prefix sums per slice, prepending a carry row that holds the totals of the preceding slices."""
    group_cols = [quoted(name) for name in by]
    summands_df = sliced_df.selectExpr(
        "*", *(f"{expr} AS _{name}" for name, expr in sums.items())
    )

    # These two windows see one row per slice, so each group has at most MAX_SLICES rows.
    group_window = _partition_by_clause(by)
    preceding_window = f"{group_window} ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    carry_df = (
        summands_df.groupBy("_slice", *group_cols)
        .agg(*named_exprs(**{f"_{name}_in_slice": f"sum(_{name})" for name in sums}))
        .selectExpr(
            "*",
            "true AS _is_carry",
            *(
                f"coalesce(sum(_{name}_in_slice) OVER ({preceding_window}), 0) AS _{name}"
                for name in sums
            ),
            *(
                f"sum(_{name}_in_slice) OVER ({group_window}) AS _{name}_total"
                for name in sums
            ),
        )
    )
    if only_ranks:
        contains_rank = f"exists({only_ranks}, rank -> rank > _rows AND rank <= _rows + _rows_in_slice)"
        carry_df = materialize(
            carry_df.selectExpr("*", "_rows_total AS rows_total").filter(contains_rank)
        )
        summands_df = LookupTable(
            carry_df.select("_slice", *group_cols), ["_slice", *by]
        ).attach(summands_df)

    slice_window = f"""{_partition_by_clause(['_slice', *by])}
        ORDER BY _is_carry NULLS LAST, {', '.join(order_by)} ROWS UNBOUNDED PRECEDING"""
    totals_df = summands_df.unionByName(carry_df, allowMissingColumns=True).selectExpr(
        *(quoted(name) for name in sliced_df.columns if name != "_slice"),
        "_is_carry",
        *(f"sum(_{name}) OVER ({slice_window}) AS {name}_so_far" for name in sums),
        *(
            f"first(_{name}_total) OVER ({slice_window}) AS {name}_total"
            for name in sums
        ),
    )
    return totals_df.filter("_is_carry IS NULL").drop("_is_carry")


def _rename_to_rank_columns(totals_df: DataFrame) -> DataFrame:
    return totals_df.withColumnsRenamed(
        {"rows_so_far": "rank_no", "rows_total": "n_rows"}
    )
