import numpy as np

from fairfold.models import logistic
from fairfold.models.candidates import Problem, fit_candidates
from fairfold.operators.batches import TreeAggregator
from fairfold.operators.encoding import VectorFeatures


def test_pilot_fit_reaches_same_optimum_in_fewer_full_passes(spark, monkeypatch):
    df = spark.range(40_000).selectExpr(
        "id",
        "array(sin(id), cos(3 * id)) AS features",
        "int(9 * sin(id) + cos(id * id) > 1) AS target",
    )
    passes = []
    original_reduce = TreeAggregator.reduce
    monkeypatch.setattr(
        TreeAggregator,
        "reduce",
        lambda self, *args: passes.append(self) or original_reduce(self, *args),
    )

    def fit() -> tuple[np.ndarray, int]:
        fitted = fit_candidates(
            df,
            Problem("id", "target", VectorFeatures()),
            {"model": logistic.Logistic()},
        )
        return fitted.families[0].weights[0]["model"], passes.count(passes[-1])

    expected, passes_without_pilot = fit()
    monkeypatch.setattr(logistic, "PILOT_CLASS_ROWS", 1900)
    actual, passes_with_pilot = fit()
    np.testing.assert_allclose(actual, expected, atol=1e-9)
    assert passes_with_pilot < passes_without_pilot
