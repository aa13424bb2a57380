import numpy as np

from fairfold.models.logistic import LinearModels
from tests.support import assert_same_rows


def test_batched_candidate_scoring_matches_individual_scoring(spark):
    rng = np.random.default_rng(0)
    weights = {
        fit_no: {name: rng.normal(size=(2, 6)) for name in "ab"} for fit_no in (0, 1)
    }
    encoded_df = spark.range(100).selectExpr(
        "id",
        "int(id % 2) AS fit_no",
        "array(sin(id), id / 9) AS numeric_values",
        "array(int(id % 4) - 1) indicators",
    )
    batched_df = LinearModels(weights).predict(encoded_df)
    individual_dfs = [
        LinearModels(
            {
                fit_no: {name: fit_weights[name]}
                for fit_no, fit_weights in weights.items()
            }
        ).predict(encoded_df)
        for name in "ab"
    ]
    assert (
        "lambdafunction"
        not in batched_df._jdf.queryExecution().optimizedPlan().toString()
    )
    assert_same_rows(
        batched_df, individual_dfs[0].union(individual_dfs[1]), tolerance=0
    )
