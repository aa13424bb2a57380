from fairfold.models import Forest
from fairfold.models.candidates import Problem, fit_candidates
from fairfold.operators.encoding import VectorFeatures
from fairfold.operators.fit_codes import FitCodes, explode_fit_nos


def test_only_rows_sampled_for_tree_training_are_encoded(spark, monkeypatch):
    df = spark.range(2000).selectExpr(
        "id", "array(1, 2) AS fit_nos", "array(sin(id)) AS features", "id % 2 AS y"
    )
    encoded_counts = []
    original_expand = FitCodes.expand

    def expand_spy(encodings: FitCodes, stored):
        encoded_counts.append(explode_fit_nos(stored).count())
        return original_expand(encodings, stored)

    monkeypatch.setattr(FitCodes, "expand", expand_spy)
    candidates = {"forest": Forest(n_trees=2, bootstrap=False, max_samples=100)}
    (models,) = fit_candidates(
        df, Problem("id", "y", VectorFeatures()), candidates
    ).families
    roots = [
        root
        for fit_no in (1, 2)
        for root in models.nodes("forest", fit_no).filter("node_no = 1").collect()
    ]
    assert encoded_counts == [sum(root.n_rows for root in roots)]
