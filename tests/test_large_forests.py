from fairfold.models import forest
from fairfold.models.candidates import Problem, fit_candidates
from fairfold.models.tree_nodes import column_values
from fairfold.operators.encoding import VectorFeatures
from tests.support import assert_same_rows


def test_forest_too_large_to_broadcast_scores_rows_in_small_batches(spark, monkeypatch):
    df = spark.range(600).selectExpr(
        "id", "array(sin(id), cos(id * id)) AS features", "id % 2 AS y"
    )
    fitted = fit_candidates(
        df, Problem("id", "y", VectorFeatures()), {"forest": forest.Forest(n_trees=3)}
    )
    expected = fitted.predict(df).collect()

    def size_limited_column_values(batch):
        if len(batch) > 100:
            raise MemoryError(f"{len(batch)} rows at once")
        return column_values(batch)

    monkeypatch.setattr(forest, "MAX_BROADCAST_NODES", 0)
    monkeypatch.setattr(forest, "SCORED_BYTES", 2000)
    monkeypatch.setattr(forest, "column_values", size_limited_column_values)
    assert_same_rows(fitted.predict(df), expected, tolerance=0)
