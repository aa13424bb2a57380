"""Cogroup two DataFrames in tiles of bounded size, to compare rows without materializing every pair."""

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from fairfold.functions.columns import named_exprs, row_salt_sql
from fairfold.operators.lookup import LookupTable
from fairfold.session import get_shuffle_partitions
from fairfold.sources.scratch import materialize

TILE_VISITORS = 32_768
# Tiles are few and expensive, so they are hashed to more partitions than there are cores.
PARTITIONS_PER_TASK = 4
MAX_PARTITIONS = 32_768


def meet(
    visitors: DataFrame,
    residents: DataFrame,
    compare: Callable[[int, pa.Table, pa.Table], pa.Table],
    schema: StructType,
    tile_scale: int = 1,
) -> DataFrame:
    """Cogroup query rows (``visitors``) with reference rows (``residents``) by cell and union the ``compare`` results.

    Each reference row has a ``_cell`` id, and the caller must keep the number per cell small. Each query row lists
    the cells to probe in the array ``_cells``. A cell with many query rows is salted into tiles, and its reference
    rows are replicated to each tile. A ``tile_scale`` above 1 makes the tiles larger, which helps when comparisons
    are cheap relative to that replication.
    ``compare`` receives the cell id, a tile's query rows (at least one) and the cell's reference rows (possibly none).
    """
    queries_df = materialize(visitors)
    probes_df = queries_df.selectExpr("* EXCEPT (_cells)", "explode(_cells) AS _cell")
    group_keys = ["_cell"]
    rows_per_tile = tile_scale * TILE_VISITORS
    n_partitions = PARTITIONS_PER_TASK * get_shuffle_partitions(visitors.sparkSession)
    n_queries, n_probes = queries_df.selectExpr(
        "count(*)", "nvl(sum(array_size(_cells)), 0)"
    ).first()
    # Each task sorts its entire partition, so use enough partitions for each to hold about one tile of probes.
    n_partitions = max(
        n_partitions, min(math.ceil(n_probes / rows_per_tile), MAX_PARTITIONS)
    )
    if n_queries > rows_per_tile:
        tile_counts = LookupTable(
            probes_df.groupBy("_cell").agg(
                *named_exprs(_tiles=f"ceil(count(*) / {rows_per_tile})")
            ),
            group_keys,
        )
        probes_df = tile_counts.attach(probes_df).selectExpr(
            "* EXCEPT (_tiles)", f"pmod({row_salt_sql(probes_df)}, _tiles) AS _tile"
        )
        residents = tile_counts.attach(residents).selectExpr(
            "* EXCEPT (_tiles)", "explode(sequence(0L, _tiles - 1)) AS _tile"
        )
        group_keys = ["_cell", "_tile"]

    def compare_tile(
        key: tuple[pa.Scalar, ...], query_rows: pa.Table, reference_rows: pa.Table
    ) -> pa.Table:
        if not len(query_rows):
            return pa.table({})
        return compare(
            key[0].as_py(), query_rows.drop_columns(group_keys), reference_rows
        )

    grouped = [
        df.repartition(n_partitions, *group_keys).groupBy(*group_keys)
        for df in (probes_df, residents)
    ]
    return grouped[0].cogroup(grouped[1]).applyInArrow(compare_tile, schema)
