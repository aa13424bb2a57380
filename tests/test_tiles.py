import pyarrow as pa
from pyspark import TaskContext

from fairfold.operators import tiles


def test_task_count_scales_with_probe_volume(spark, monkeypatch):
    monkeypatch.setattr(tiles, "TILE_VISITORS", 50)
    probe_df = spark.range(400).selectExpr("id", "sequence(0L, 7L) AS _cells")

    def count_pairs(cell: int, probe_rows: pa.Table, cell_rows: pa.Table) -> pa.Table:
        return pa.table(
            {
                "task": [TaskContext.get().partitionId()],
                "pairs": [len(probe_rows) * len(cell_rows)],
            }
        )

    counts_df = tiles.meet(
        probe_df,
        spark.range(16).selectExpr("id % 8 AS _cell"),
        count_pairs,
        "task bigint, pairs bigint",
    )
    pairs_per_task = counts_df.toPandas().groupby("task").pairs.sum()
    assert pairs_per_task.sum() == 400 * 16
    assert len(pairs_per_task) > 32
