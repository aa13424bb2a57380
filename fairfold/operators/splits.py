"""Exact-size splits and folds: ordered for data that drifts over time, random otherwise.

Random splits hash the row key with the seed, so they do not depend on how rows are stored or partitioned.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from fairfold.functions.columns import column, nested_literal, named_exprs, quoted
from fairfold.functions.formulas import fraction_to_row_count
from fairfold.operators.fit_codes import explode_fit_nos
from fairfold.operators.lookup import LookupTable
from fairfold.operators.ordering import (
    DEFAULT_SEED,
    ROW_COUNT,
    KeyColumns,
    number_rows,
    with_running_totals,
    shuffle_rows,
)
from fairfold.sources.scratch import materialize


@dataclass(frozen=True)
class OrderedSplit:
    """A split in source order, defined by the first key of each validation block and of the late segment.

    Only the keys are sorted. Rows are assigned by comparing their key with the boundary keys in ``cuts``, so they
    are never shuffled. ``starts`` holds the 0-based row positions of those boundaries.
    """

    source: DataFrame
    order: Sequence[str]
    starts: tuple[int, ...]
    cuts: Sequence[Row]

    @property
    def fold_starts(self) -> tuple[int, ...]:
        return self.starts[:-1]

    @property
    def early(self) -> DataFrame:
        return self.source.filter(~self._reaches(-1))

    @property
    def late(self) -> DataFrame:
        return self.source.filter(self._reaches(-1))

    def fold_members(self) -> DataFrame:
        """Return the early rows used to train at least one fold, with those folds as ``fit_nos``."""
        later_folds = F.sequence(self._part() + 1, F.lit(len(self.fold_starts)))
        return self.source.filter(~self._reaches(-2)).withColumn("fit_nos", later_folds)

    def fold_training(self) -> DataFrame:
        """Return each early row once per fold that trains on it, with that fold as ``fit_no``."""
        return explode_fit_nos(self.fold_members())

    def fold_validation(self) -> DataFrame:
        """Return the rows of the validation blocks, with their fold as ``fit_no``."""
        return self.early.filter(self._reaches(0)).withColumn("fit_no", self._part())

    def design(self) -> DataFrame:
        """Return each key with its 0-based ``row_pos``, ``segment`` ('early' or 'late') and ``validation_fold``."""
        key_cols = list(map(quoted, self.order))
        numbered_df = number_rows(self.source, key_cols).select(
            *key_cols, *named_exprs(row_pos="rank_no - 1"), self._part().alias("part")
        )
        return numbered_df.selectExpr(*key_cols, "row_pos", *self._part_names())

    def summary(self) -> DataFrame:
        """Return the row range, row count and mean ``target`` of both segments and each validation block."""
        part_stats_df = self.source.groupBy(self._part().alias("part")).agg(
            *named_exprs(size="count(*)", positives="sum(target)")
        )
        return (
            part_stats_df.selectExpr("*", *self._part_names())
            .selectExpr(
                "*",
                "explode(array_compact(array(segment, concat('fold_', validation_fold)))) AS slice_name",
            )
            .withColumn(
                "start",
                F.get(nested_literal([0, *self.starts], "array<bigint>"), "part"),
            )
            .groupBy("slice_name")
            .agg(
                *named_exprs(
                    start_row="min(start)",
                    end_row="max(start + size) - 1",
                    n_rows="sum(size)",
                    positive_rate="sum(positives) / sum(size)",
                    train_rows="if(startswith(slice_name, 'fold_'), min(start), NULL)",
                )
            )
        )

    def _reaches(self, boundary_index: int) -> Column:
        return _is_at_or_after(self.order, self.cuts[boundary_index])

    def _part(self) -> Column:
        """Return 0 for the initial training window, the block number for validation rows, and one more for late rows."""
        return _count_boundaries_reached(self.order, self.cuts)

    def _part_names(self) -> list[str]:
        is_early = f"part < {len(self.cuts)}"
        return [
            f"if({is_early}, 'early', 'late') AS segment",
            f"if({is_early}, nullif(part, 0), NULL) AS validation_fold",
        ]


def split_in_order(
    rows: DataFrame,
    order_by: Sequence[str],
    train_fraction: float = 0.75,
    n_folds: int = 4,
    min_train_rows: int | None = None,
) -> OrderedSplit:
    """Split rows into an early and a late segment, with expanding-window validation folds in the early one.

    The ``order_by`` columns must be non-null and together form a unique key.

    The first fold trains on ``min_train_rows`` rows, by default half of the early segment. The remaining early rows
    form near-equal blocks, and each fold validates on one block and trains on everything before it.
    """
    if not 0 < train_fraction < 1:
        raise ValueError("train_fraction must lie strictly between 0 and 1")
    if n_folds < 1:
        raise ValueError("at least one fold is needed")
    materialized_df = materialize(rows)
    n_rows = materialized_df.count()
    n_early_rows = int(n_rows * train_fraction)
    initial_train_size = n_early_rows // 2 if min_train_rows is None else min_train_rows
    block_size, remainder = divmod(n_early_rows - initial_train_size, n_folds)
    if min(initial_train_size, block_size, n_rows - n_early_rows) < 1:
        raise ValueError(
            f"{n_rows} rows leave a segment, the first training window or a validation block empty"
        )

    starts = tuple(
        initial_train_size + fold * block_size + min(fold, remainder)
        for fold in range(n_folds + 1)
    )
    boundaries = _get_keys_at_ranks(
        materialized_df,
        order_by,
        f"array({', '.join(f'{start + 1}L' for start in starts)})",
    )
    return OrderedSplit(materialized_df, order_by, starts, boundaries)


def assign_consecutive_blocks(rows: DataFrame, key: str, n_blocks: int) -> DataFrame:
    """Divide the sorted distinct keys into near-equal blocks and add each row's 1-based ``block_no``."""
    materialized_df = materialize(rows)
    first_rank_sql = f"before * (rows_total div {n_blocks}) + least(before, rows_total % {n_blocks}) + 1"
    first_ranks_sql = (
        f"transform(sequence(0, {n_blocks - 1}), before -> {first_rank_sql})"
    )
    boundaries = _get_keys_at_ranks(
        materialized_df.select(quoted(key)).distinct(), [key], first_ranks_sql
    )
    return materialized_df.withColumn(
        "block_no", _count_boundaries_reached([key], boundaries)
    )


def stratified_holdout(
    rows: DataFrame,
    key: KeyColumns,
    label: str,
    test_share: float | Column = 0.25,
    *,
    n_folds: int = 5,
    by: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample a stratified test set and assign the remaining rows to stratified folds.

    Adds ``segment`` ('train' or 'test'), ``fold_no`` (null for test rows), ``class_rows`` and
    ``class_test_rows``. The test size is rounded up and allocated to classes by the largest remainder method.
    Groups in ``by`` are split separately, and ``test_share`` may be an expression over the ``by`` columns.
    """
    if not isinstance(test_share, Column) and not 0 < test_share < 1:
        raise ValueError("test_share must lie strictly between 0 and 1")
    return _assign_stratified_splits(rows, key, label, test_share, n_folds, by, seed)


def stratified_folds(
    rows: DataFrame,
    key: KeyColumns,
    label: str,
    *,
    n_folds: int = 5,
    n_repeats: int = 1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each row once per ``repeat_no``, with the ``fold_no`` that holds it out and its ``class_rows``.

    Within a repeat, both fold sizes and per-class counts differ by at most 1 across folds.
    """
    if n_repeats < 1:
        raise ValueError("at least one repeat is needed")
    repeated_df = rows.selectExpr(
        "*", f"explode(sequence(1, {n_repeats})) AS repeat_no"
    )
    return _assign_stratified_splits(
        repeated_df, key, label, 0.0, n_folds, ["repeat_no"], seed
    ).drop("segment", "class_test_rows")


def three_way_split(
    rows: DataFrame,
    key: KeyColumns,
    test_share: float = 0.20,
    validation_share: float = 0.25,
    *,
    by: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample a test set, then a validation set from the remaining rows. Adds ``segment`` and the three split sizes."""
    if not (0 < test_share < 1 and 0 < validation_share < 1):
        raise ValueError("shares must lie strictly between 0 and 1")
    return (
        shuffle_rows(rows, key, seed, "three-way split", by)
        .withColumn("test_rows", F.expr(fraction_to_row_count("n_rows", test_share)))
        .withColumn(
            "validation_rows",
            F.expr(fraction_to_row_count("(n_rows - test_rows)", validation_share)),
        )
        .selectExpr(
            *map(quoted, rows.columns),
            """CASE WHEN rank_no <= test_rows THEN 'test'
                    WHEN rank_no <= test_rows + validation_rows THEN 'validation'
                    ELSE 'train' END AS segment""",
            "n_rows - validation_rows - test_rows AS train_rows",
            "validation_rows",
            "test_rows",
        )
    )


def _get_keys_at_ranks(
    rows: DataFrame, order_by: Sequence[str], ranks_sql: str
) -> list[Row]:
    """Collect the keys at a small number of ranks, in rank order."""
    key_cols = [quoted(name) for name in order_by]
    ranked_keys_df = with_running_totals(
        rows, key_cols, ROW_COUNT, only_ranks=ranks_sql
    ).select("rows_so_far", F.struct(*key_cols))
    return [boundary for _, boundary in sorted(ranked_keys_df.collect())]


def _is_at_or_after(order_by: Sequence[str], boundary: Sequence) -> Column:
    """Check whether a row's key is lexicographically at or after the boundary. Supports predicate pushdown."""
    if len(order_by) == 1:
        return column(order_by[0]) >= boundary[0]
    return (column(order_by[0]) > boundary[0]) | (
        column(order_by[0]) == boundary[0]
    ) & _is_at_or_after(order_by[1:], boundary[1:])


def _count_boundaries_reached(
    order_by: Sequence[str], boundaries: Sequence[Row]
) -> Column:
    return sum(
        (_is_at_or_after(order_by, boundary).cast("int") for boundary in boundaries),
        F.lit(0),
    )


def _assign_stratified_splits(
    rows: DataFrame,
    key: KeyColumns,
    label: str,
    test_share: float | Column,
    n_folds: int,
    by: Sequence[str],
    seed: int,
) -> DataFrame:
    """Randomly order each class, hold out its first rows for testing, and assign the rest to folds round-robin.

    Each class continues the round-robin where the previous class stopped, which keeps fold sizes balanced.
    """
    if n_folds < 2:
        raise ValueError("at least two folds are needed")
    class_quotas = LookupTable(
        _compute_class_quotas(rows, label, test_share, by), [*by, label]
    )
    train_index_sql = "dealt_before + rank_no - class_test_rows - 1"
    return class_quotas.attach(
        shuffle_rows(rows, key, seed, "stratified split", [*by, label])
    ).selectExpr(
        *map(quoted, rows.columns),
        "class_rows",
        "class_test_rows",
        "if(rank_no <= class_test_rows, 'test', 'train') AS segment",
        f"if(rank_no <= class_test_rows, NULL, int(({train_index_sql}) % {n_folds} + 1)) AS fold_no",
    )


def _compute_class_quotas(
    rows: DataFrame, label: str, test_share: float | Column, by: Sequence[str]
) -> DataFrame:
    """Return each class's row count, its test row count, and the number of training rows in classes with lower labels."""
    group_window = Window.partitionBy(*by)
    remainder_window = group_window.orderBy(F.desc("remainder"), label)
    preceding_window = group_window.orderBy(label).rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Cast to decimal because the product of two row counts can exceed 64 bits.
    numerator_sql = "CAST(test_rows AS decimal(19)) * class_rows"
    shares_df = (
        rows.groupBy(*by, label)
        .agg(*named_exprs(class_rows="count(*)"))
        .withColumns(
            {
                "n_rows": F.sum("class_rows").over(group_window),
                "test_share": F.lit(test_share),
            }
        )
        .withColumn("test_rows", F.expr(fraction_to_row_count("n_rows", "test_share")))
        .selectExpr(
            "*",
            f"{numerator_sql} div n_rows AS whole",
            f"{numerator_sql} % n_rows AS remainder",
        )
    )
    unallocated_rows = F.col("test_rows") - F.sum("whole").over(group_window)
    quota = F.col("whole") + (
        F.row_number().over(remainder_window) <= unallocated_rows
    ).cast("int")
    train_offset = F.sum(F.expr("class_rows - class_test_rows")).over(preceding_window)
    return shares_df.select(
        *by, label, "class_rows", quota.alias("class_test_rows")
    ).withColumn("dealt_before", F.coalesce(train_offset, F.lit(0)))
