"""Distributed k-nearest-neighbour search with pivot-based partition pruning.

Training rows are partitioned into cells around pivots (Lu et al., 2012). Each query first searches its home cell,
which gives an upper bound on the distance to its k-th neighbour. It then probes only the cells whose boundary lies
within that bound, so the result is exact. Nearby cells are probed as a group, so a query is shuffled once per
group. Pairwise rows are never emitted: each probe returns at most k neighbours.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fairfold.functions.columns import nested_literal, named_exprs, quoted
from fairfold.operators.batches import (
    extend_schema,
    to_matrix,
    ragged_array,
    split_by_column,
    squared_distances,
    append_columns,
)
from fairfold.operators.ordering import DEFAULT_SEED, random_fraction_sql
from fairfold.operators.pivots import CELLS_PER_GROUP, ROUNDING_TOLERANCE, PivotTree
from fairfold.operators.tiles import meet
from fairfold.sources.scratch import materialize

ROWS_PER_CELL = 4096
# Approximate search evaluates these radius fractions on about CALIBRATION_QUERIES queries (all, if there are fewer).
SEARCH_RADIUS_FRACTIONS = (0.1, 0.2, 0.3, 0.5, 1.0)
CALIBRATION_QUERIES = 500
# Relative differences in distance below this tolerance are rounding error and count as ties.
TIE_TOLERANCE = 1e-10

NEIGHBOURS_TYPE = "array<struct<distance double, row_id bigint, label int>>"
_SEARCH_STATE_COLUMNS = ("point", "neighbours", "_radius", "_home")


def find_nearest_neighbours(
    queries_df: DataFrame,
    training_df: DataFrame,
    k: int,
    *,
    recall: float = 1.0,
    cell_rows: int = ROWS_PER_CELL,
) -> DataFrame:
    """Replace each query's ``point`` with ``neighbours``: its k nearest ``(distance, row_id, label)``, nearest first.

    Both inputs need ``fit_no`` and ``point``, and only rows with the same ``fit_no`` are compared. Training rows
    also need ``label`` and ``row_id``, which breaks ties. The remaining query columns are passed through and must
    uniquely identify each query.

    A ``recall`` below 1 enables approximate search, targeting that fraction of the true neighbours. A cell is then
    pruned unless its boundary lies within a fraction of the search radius, calibrated on a sample of the queries.
    In high dimensions a neighbour is rarely directly across a boundary, so a small fraction costs little recall.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be at least 1, and recall must lie in (0, 1]")
    search = _NeighbourSearch(training_df, k, cell_rows)
    neighbours_df = search.at_home(queries_df)
    if search.has_borders:
        neighbours_df = materialize(neighbours_df)
        radius_fraction = (
            1.0 if recall == 1 else search.reach_for(neighbours_df, recall)
        )
        neighbours_df = search.across_borders(
            neighbours_df.withColumn("_reach", F.lit(radius_fraction))
        )
    passthrough_cols = (quoted(name) for name in queries_df.columns if name != "point")
    return neighbours_df.select(*passthrough_cols, "neighbours").filter(
        "size(neighbours) > 0"
    )


def with_majority_vote(neighbours_df: DataFrame) -> DataFrame:
    """Add the most common neighbour label as ``predicted`` (smallest label on ties) and its count as ``votes``."""
    labels = "neighbours.label"
    majority_sql = f"array_min(transform({labels}, own -> struct(size(array_remove({labels}, own)) AS others, own AS label)))"
    return neighbours_df.selectExpr(
        "*",
        f"{majority_sql}.label AS predicted",
        f"size(neighbours) - {majority_sql}.others AS votes",
    )


class _NeighbourSearch:
    """Two-phase k-NN search over training rows partitioned into cells."""

    def __init__(self, training_df: DataFrame, k: int, cell_rows: int):
        self.k = k
        self.cells = PivotTree(
            materialize(_limit_duplicate_points(training_df, k)), cell_rows
        )
        self.has_borders = bool(self.cells.levels)
        self.residents = self.cells.residents

    def at_home(self, queries_df: DataFrame) -> DataFrame:
        """Search each query's home cell, adding ``neighbours``, the search ``_radius`` and the cell ID ``_home``."""
        k = self.k

        def search_cell(
            cell_id: int, queries: pa.Table, training: pa.Table
        ) -> pa.Table:
            neighbours, radius = _find_nearest_within_radius(
                training, to_matrix(queries["point"]), k, np.full(len(queries), np.inf)
            )
            return append_columns(
                queries,
                neighbours=neighbours,
                _radius=radius,
                _home=np.full(len(queries), cell_id),
            )

        assigned_df = self.cells.home_cells(queries_df)
        schema = extend_schema(
            queries_df, f"neighbours {NEIGHBOURS_TYPE}, _radius double, _home bigint"
        )
        return meet(
            assigned_df.selectExpr("* EXCEPT (_cell)", "array(_cell) AS _cells"),
            self.residents,
            search_cell,
            schema,
        )

    def across_borders(self, neighbours_df: DataFrame) -> DataFrame:
        """Refine the :meth:`at_home` result by probing cells whose boundary is within ``_reach * _radius``."""
        k = self.k

        def search_group(
            group_id: int, queries: pa.Table, training: pa.Table
        ) -> pa.Table:
            points = to_matrix(queries["point"])
            radius = queries["_radius"].to_numpy()
            cell_masks = queries["_members"]
            query_idx_chunks, candidate_chunks = [], []
            for cell_bit, cell_table in list(split_by_column(training, "_member")) or [
                (0, training)
            ]:
                probe_idx = np.flatnonzero(cell_masks.to_numpy() >> cell_bit & 1)
                candidates, _ = _find_nearest_within_radius(
                    cell_table, points[probe_idx], k, radius[probe_idx]
                )
                query_idx_chunks.append(probe_idx.repeat(candidates.value_lengths()))
                candidate_chunks.append(candidates.flatten())
            order = np.argsort(query_idx := np.concatenate(query_idx_chunks))
            fields = map(
                np.asarray, pa.concat_arrays(candidate_chunks).take(order).flatten()
            )
            neighbours, _ = _select_k_nearest(
                k, len(queries), query_idx[order], *fields
            )
            return append_columns(queries.select(key_cols), neighbours=neighbours)

        @F.arrow_udf(NEIGHBOURS_TYPE)
        def select_top_k(candidates: pa.Array) -> pa.Array:
            query_idx = np.arange(len(candidates)).repeat(candidates.value_lengths())
            return _select_k_nearest(
                k,
                len(candidates),
                query_idx,
                *map(np.asarray, candidates.flatten().flatten()),
            )[0]

        key_cols = [
            name for name in neighbours_df.columns if name not in _SEARCH_STATE_COLUMNS
        ]
        probes_df = self.visits(neighbours_df).selectExpr(
            "* EXCEPT (_cell)", "array(_cell) AS _cells"
        )
        schema = extend_schema(
            neighbours_df, f"neighbours {NEIGHBOURS_TYPE}", _SEARCH_STATE_COLUMNS
        )
        grouped_training_df = self.residents.selectExpr(
            "* EXCEPT (_cell)",
            f"_cell % {CELLS_PER_GROUP} AS _member",
            f"_cell div {CELLS_PER_GROUP} AS _cell",
        )
        return (
            meet(probes_df, grouped_training_df, search_group, schema)
            .filter("size(neighbours) > 0")
            .unionByName(neighbours_df.select(*map(quoted, key_cols), "neighbours"))
            .groupBy(*map(quoted, key_cols))
            .agg(*named_exprs(neighbours="flatten(collect_list(neighbours))"))
            .withColumn("neighbours", select_top_k("neighbours"))
        )

    def visits(self, neighbours_df: DataFrame) -> DataFrame:
        """Return one row per query and group (``_cell``) to probe, with a ``_members`` mask excluding the home cell."""
        bounded_df = neighbours_df.selectExpr(
            "* EXCEPT (neighbours)", "_reach * _radius AS _bound"
        )
        home_mask = f"if(_home div {CELLS_PER_GROUP} = _cell, shiftleft(1L, int(_home % {CELLS_PER_GROUP})), 0)"
        probes_df = self.cells.groups_in_reach(bounded_df).withColumn(
            "_members", F.expr(f"_members & ~{home_mask}")
        )
        return probes_df.filter("_members != 0").drop("_bound")

    def reach_for(self, neighbours_df: DataFrame, target_recall: float) -> float:
        """Return the smallest radius fraction whose sample recall is at least one standard error above the target."""
        sample_fraction = CALIBRATION_QUERIES / max(neighbours_df.count(), 1)
        key_cols = [
            name for name in neighbours_df.columns if name not in _SEARCH_STATE_COLUMNS
        ]
        sample_df = neighbours_df.filter(
            f"{random_fraction_sql(DEFAULT_SEED, 'reach', *key_cols)} < double({sample_fraction})"
        )
        exact_radius = F.min(F.array_max("neighbours.distance")).over(
            Window.partitionBy(*map(quoted, key_cols))
        )
        recall_sql = "size(filter(neighbours.distance, apart -> apart <= _radius)) / size(neighbours)"
        recall_df = (
            self.across_borders(
                sample_df.withColumn(
                    "_reach",
                    F.explode(nested_literal(SEARCH_RADIUS_FRACTIONS, "array<double>")),
                )
            )
            .withColumn("_radius", exact_radius)
            .filter("size(neighbours) > 0")
            .groupBy("_reach")
            .agg(
                F.expr(f"avg({recall_sql}) - stddev_pop({recall_sql}) / sqrt(count(*))")
            )
        )
        return min(
            (
                fraction
                for fraction, recall in recall_df.collect()
                if recall >= target_recall
            ),
            default=1.0,
        )


def _limit_duplicate_points(training_df: DataFrame, k: int) -> DataFrame:
    """Keep the first k duplicates of a point, as no others can be neighbours. Spark applies this before the shuffle."""
    row_number_sql = "row_number() OVER (PARTITION BY xxhash64(point), fit_no, point ORDER BY row_id)"
    numbered_df = training_df.selectExpr(
        "fit_no",
        "bigint(row_id)",
        "int(label)",
        "point",
        f"{row_number_sql} AS copy_no",
    )
    return numbered_df.filter(f"copy_no <= {k}").drop("copy_no")


def _find_nearest_within_radius(
    training: pa.Table, query_points: np.ndarray, k: int, radius: np.ndarray
) -> tuple[pa.ListArray, np.ndarray]:
    """Apply :func:`_select_k_nearest` to the training rows within each query point's radius.

    Candidates are preselected with a matrix product, then their distances are recomputed exactly.
    """
    candidate_chunks = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(training):
        training_points = to_matrix(training["point"])
        sq_spread = np.square(training_points - training_points[0]).sum(axis=1).max()
        for chunk, sq_distances in squared_distances(query_points, training_points):
            sq_bound = radius[chunk] ** 2
            if len(training_points) > k:
                # Each block minimum comes from a distinct row, so the k-th smallest bounds the k-th nearest distance.
                block_minima = np.minimum.reduceat(
                    sq_distances,
                    np.arange(
                        0, len(training_points), max(1, len(training_points) // (4 * k))
                    ),
                    axis=1,
                )
                sq_bound = np.minimum(
                    sq_bound, np.partition(block_minima, k - 1, axis=1)[:, k - 1]
                )
            flat_idx = np.flatnonzero(
                sq_distances
                <= (sq_bound + ROUNDING_TOLERANCE * (sq_bound + sq_spread))[:, None]
            )
            query_idx, training_idx = flat_idx // len(
                training_points
            ) + chunk.start, flat_idx % len(training_points)
            candidate_chunks.append(
                (
                    query_idx,
                    training_idx,
                    np.linalg.norm(
                        query_points[query_idx] - training_points[training_idx], axis=1
                    ),
                )
            )
    query_idx, training_idx, distances = map(np.concatenate, zip(*candidate_chunks))
    row_ids, labels = (
        training[name].to_numpy()[training_idx] for name in ("row_id", "label")
    )
    return _select_k_nearest(
        k, len(query_points), query_idx, distances, row_ids, labels
    )


def _select_k_nearest(
    k: int,
    n_queries: int,
    query_idx: np.ndarray,
    distances: np.ndarray,
    row_ids: np.ndarray,
    labels: np.ndarray,
) -> tuple[pa.ListArray, np.ndarray]:
    """Return each query's k nearest candidates and the distance to the k-th (infinite if there are fewer than k).

    Candidates must be sorted by ``query_idx``.
    """
    rank = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
    order = np.lexsort((distances, query_idx))
    starts_tie_group = (rank == 0) | (
        np.diff(distances[order], prepend=0) > TIE_TOLERANCE * distances[order]
    )
    order = order[np.lexsort((row_ids[order], starts_tie_group.cumsum()))]

    radius = np.full(n_queries, np.inf)
    radius[query_idx[rank == k - 1]] = distances[order[rank == k - 1]]
    top_k_idx = order[rank < k]
    neighbours = pa.StructArray.from_arrays(
        [distances[top_k_idx], row_ids[top_k_idx], labels[top_k_idx]],
        ["distance", "row_id", "label"],
    )
    return (
        ragged_array(
            np.bincount(query_idx[top_k_idx], minlength=n_queries), neighbours
        ),
        radius,
    )
