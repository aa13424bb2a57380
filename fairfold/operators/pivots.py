"""Pivot-based partitioning of points, used to prune partitions during nearest-neighbour search.

The rows of each fit start in a single cell. At each level, every oversized cell is split: one task fits pivots by
k-means on a bounded sample of the cell, and its rows are reassigned to the cell of their nearest pivot. Pivots are
stored in tables, and training points never leave the executors. Nearby pivots get consecutive IDs and form a *group*,
so the cells within a point's search radius span only a few groups.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fairfold.operators.batches import (
    Batch,
    nearest_indices,
    extend_schema,
    list_array,
    to_matrix,
    split_by_column,
    squared_distances,
    sums_by_label,
    append_columns,
)
from fairfold.operators.lookup import MAX_BROADCAST_BYTES, LookupTable
from fairfold.operators.ordering import DEFAULT_SEED, random_fraction_sql
from fairfold.operators.tiles import meet
from fairfold.sources.scratch import materialize, get_stored_bytes

# Child IDs of cell c start at c * FAN_OUT. A cell that is not split has only the first child.
FAN_OUT = 256
CELLS_PER_GROUP = 8
MAX_LEVELS = 6
# Cell sizes vary, so below the first level a cell is split only if it exceeds the target row count by this factor.
CELL_OVERFLOW_FACTOR = 4
ROWS_SAMPLED_PER_PIVOT = 32
LLOYD_ITERATIONS = 5
# Tolerance for rounding error in the matrix products, relative to the squared spread of the points.
ROUNDING_TOLERANCE = 1e-9

# Takes the rows and pivots of one cell and returns parallel arrays of row indices and selected pivot indices.
PivotSelector = Callable[[Batch, np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class _Level:
    """One tree level: the ``pivots`` of each ``_cell`` it splits, also held ``in_memory`` if small enough."""

    table: DataFrame
    in_memory: dict[int, np.ndarray] | None

    def descend(
        self, rows: DataFrame, select_pivots: PivotSelector, by_group: bool = False
    ) -> DataFrame:
        """Emit each row once per child of its ``_cell`` chosen by ``select_pivots``.

        With ``by_group``, emit it once per group of chosen children instead, with the group ID in ``_cell`` and a
        bitmask of those children in ``_members``.
        """
        pivots_by_cell = self.in_memory
        fan_out = FAN_OUT
        cells_per_group = CELLS_PER_GROUP
        schema = (
            extend_schema(rows, "_members bigint")
            if by_group
            else rows.schema.toNullable()
        )

        def assign_to_children(
            cell_id: int, cell_batch: Batch, pivots: np.ndarray | None
        ) -> Batch:
            row_idx, child_idx = (
                (np.arange(len(cell_batch)), np.zeros(len(cell_batch), np.int64))
                if pivots is None
                else select_pivots(cell_batch, pivots)
            )
            if not by_group:
                return append_columns(
                    cell_batch.take(row_idx), _cell=cell_id * fan_out + child_idx
                )
            group_ids, cell_bits = np.divmod(
                cell_id * fan_out + child_idx, cells_per_group
            )
            run_starts = np.flatnonzero(
                np.diff(row_idx, prepend=-1) | np.diff(group_ids, prepend=-1)
            )
            cell_masks = np.bitwise_or.reduceat(1 << cell_bits, run_starts)
            return append_columns(
                cell_batch.take(row_idx[run_starts]),
                _cell=group_ids[run_starts],
                _members=cell_masks,
            )

        def assign_map_side(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for cell_id, cell_batch in (
                item for batch in batches for item in split_by_column(batch, "_cell")
            ):
                yield assign_to_children(
                    cell_id,
                    cell_batch.drop_columns("_cell"),
                    pivots_by_cell.get(cell_id),
                )

        def assign_cogrouped(
            cell_id: int, cell_batch: pa.Table, pivots_table: pa.Table
        ) -> pa.Table:
            return assign_to_children(
                cell_id,
                cell_batch,
                (
                    to_matrix(pivots_table["pivots"][0].values)
                    if len(pivots_table)
                    else None
                ),
            )

        if pivots_by_cell is not None:
            return rows.mapInArrow(assign_map_side, schema)
        probes_df = rows.selectExpr("* EXCEPT (_cell)", "array(_cell) AS _cells")
        return meet(probes_df, self.table, assign_cogrouped, schema)


class PivotTree:
    """Partitions training rows into cells of about ``cell_rows``. ``residents`` holds the rows with their ``_cell``."""

    def __init__(self, training_df: DataFrame, cell_rows: int):
        self.levels: list[_Level] = []
        self.residents = self.home_cells(training_df)
        for depth in range(MAX_LEVELS):
            cell_sizes_df = self.residents.groupBy("_cell").count()
            oversized_cells = LookupTable(
                cell_sizes_df.filter(
                    f"count > {cell_rows * (CELL_OVERFLOW_FACTOR if depth else 1)}"
                ),
                ["_cell"],
            )
            if oversized_cells.table.isEmpty():
                break
            self.levels.append(
                _fit_level(oversized_cells.attach(self.residents), cell_rows)
            )
            self.residents = materialize(
                self.levels[-1].descend(self.residents, _select_nearest_pivot)
            )

    def home_cells(self, rows: DataFrame) -> DataFrame:
        """Add the ID of the leaf cell containing each row's ``point`` as ``_cell``."""
        return self._descend(rows, _select_nearest_pivot)

    def groups_in_reach(self, rows: DataFrame) -> DataFrame:
        """Find the candidate cells for each row's ``point``, pruning at every level by boundary distance > ``_bound``.

        Returns one row per input row and cell group: ``_cell`` is the cell ID divided by ``CELLS_PER_GROUP``, and
        ``_members`` is a bitmask of the remainders. The tree must have at least one level.
        """
        return self.levels[-1].descend(
            self._descend(rows, _select_pivots_within_bound, -1),
            _select_pivots_within_bound,
            by_group=True,
        )

    def _descend(
        self, rows: DataFrame, select_pivots: PivotSelector, n_levels: int | None = None
    ) -> DataFrame:
        rows = rows.selectExpr("*", "bigint(fit_no) AS _cell")
        for level in self.levels[:n_levels]:
            rows = level.descend(rows, select_pivots)
        return rows


def _fit_level(oversized_df: DataFrame, cell_rows: int) -> _Level:
    def fit_pivots(sample: pa.Table) -> pa.Table:
        points = to_matrix(sample.sort_by("draw")["point"])
        centroids = points[: sample["n_pivots"][0].as_py()]
        for _ in range(LLOYD_ITERATIONS):
            counts, sums = sums_by_label(
                nearest_indices(points, centroids), points, len(centroids)
            )
            centroids = sums[counts > 0] / counts[counts > 0, None]
        pivots = pa.ListArray.from_arrays(
            [0, len(centroids)], list_array(_order_pivots_by_group(centroids))
        )
        return pa.table({"_cell": sample["_cell"][:1], "pivots": pivots})

    random_sql = random_fraction_sql(DEFAULT_SEED, "pivots", "_cell", "row_id")
    pivots_df = materialize(
        oversized_df.selectExpr(
            "*",
            f"least(ceil(count / {cell_rows}), {FAN_OUT}) AS n_pivots",
            f"{random_sql} AS draw",
        )
        .filter(f"draw < {ROWS_SAMPLED_PER_PIVOT} * n_pivots / count")
        .groupBy("_cell")
        .applyInArrow(fit_pivots, "_cell bigint, pivots array<array<double>>")
    )
    if get_stored_bytes(pivots_df) > MAX_BROADCAST_BYTES:
        return _Level(pivots_df, None)
    return _Level(
        pivots_df,
        {cell_id: np.array(pivots) for cell_id, pivots in pivots_df.collect()},
    )


def _order_pivots_by_group(pivots: np.ndarray) -> np.ndarray:
    """Order pivots into groups by repeatedly taking the outermost remaining pivot and its nearest neighbours."""
    groups = []
    while len(pivots):
        outermost = pivots[
            np.linalg.norm(pivots - pivots.mean(axis=0), axis=1).argmax()
        ]
        group, pivots = np.split(
            pivots[np.linalg.norm(pivots - outermost, axis=1).argsort()],
            [CELLS_PER_GROUP],
        )
        groups.append(group)
    return np.concatenate(groups)


def _select_nearest_pivot(
    rows: Batch, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.arange(len(rows)), nearest_indices(to_matrix(rows["point"]), pivots)


def _select_pivots_within_bound(
    rows: Batch, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select, for each row, the pivots whose bisector with the row's nearest pivot is within ``_bound`` of the row."""
    pivot_distances = np.array(
        [np.linalg.norm(pivots - pivot, axis=1) for pivot in pivots]
    ).clip(np.finfo(float).tiny)
    bounds = rows["_bound"].to_numpy()
    index_pairs = []
    for chunk, sq_distances in squared_distances(to_matrix(rows["point"]), pivots):
        thresholds = 2 * bounds[chunk, None] * pivot_distances[
            sq_distances.argmin(axis=1)
        ] + ROUNDING_TOLERANCE * sq_distances.max(axis=1, keepdims=True)
        row_idx, pivot_idx = np.nonzero(
            sq_distances - sq_distances.min(axis=1, keepdims=True) <= thresholds
        )
        index_pairs.append((row_idx + chunk.start, pivot_idx))
    return tuple(map(np.concatenate, zip(*index_pairs)))
