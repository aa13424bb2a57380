"""Test fits with too many categorical levels to broadcast, and partial aggregates too large to merge in one step."""

import numpy as np
import pandas as pd
import pytest
from pyspark import TaskContext

from fairfold.models import Forest, Logistic
from fairfold.models.candidates import Problem, fit_candidates
from fairfold.operators import batches, encoding
from fairfold.operators.batches import TreeAggregator
from fairfold.operators.encoding import FeatureRoles
from fairfold.operators.fit_codes import explode_fit_nos
from fairfold.operators.lookup import create_local_df


def test_join_encoding_matches_broadcast_encoding(spark, monkeypatch):
    rng = np.random.default_rng(0)
    shops = np.maximum(rng.integers(-20, 40, 400), 0).tolist()
    amounts = rng.normal(size=400).tolist()
    records = [
        (
            i,
            [0, 1][i % 2 :],
            amount if i % 7 else None,
            str(shop) if i % 11 else None,
            int(amount + shop % 3 > 1),
        )
        for i, (shop, amount) in enumerate(zip(shops, amounts))
    ]
    df = create_local_df(
        spark,
        records,
        "order_id bigint, fit_nos array<int>, amount double, shop string, target int",
    )
    problem = Problem("order_id", "target", FeatureRoles(["amount"], ["shop"]))
    candidates = {"logistic": Logistic(), "forest": Forest(n_trees=3, min_leaf=5)}

    broadcast_fit = fit_candidates(df, problem, candidates)
    monkeypatch.setattr(encoding, "MAX_CODED_LEVELS", 10)
    monkeypatch.setattr(encoding, "MAX_INLINE_LEVELS", 10)
    join_fit = fit_candidates(df, problem, candidates)
    assert join_fit.encoder.codes() is None

    key_cols = ["model_name", "fit_no", "order_id"]
    expected, actual = (
        fitted.predict(explode_fit_nos(df)).orderBy(*key_cols).toPandas()
        for fitted in (broadcast_fit, join_fit)
    )
    pd.testing.assert_frame_equal(actual[key_cols], expected[key_cols])
    np.testing.assert_allclose(
        np.stack(actual.probabilities), np.stack(expected.probabilities), atol=1e-9
    )


@pytest.mark.parametrize(
    "n_bytes, fan_in",
    [(0, 9), (batches.MAX_MERGE_BYTES // 3, 3), (2 * batches.MAX_MERGE_BYTES, 2)],
)
def test_large_partial_aggregates_limit_merge_fan_in(spark, n_bytes, fan_in):
    def merge(left: tuple, right: tuple) -> tuple:
        task_context = TaskContext.get()
        return left[0] + right[0], [
            *left[1],
            *right[1],
            task_context and task_context.taskAttemptId(),
        ]

    def summarize(batch):
        yield "ids", (int(batch["id"].to_numpy().sum()), [])

    total, merge_task_ids = TreeAggregator(spark.range(0, 90, 1, 9)).reduce(
        summarize, merge, n_bytes
    )["ids"]
    assert total == sum(range(90))
    assert max(map(merge_task_ids.count, merge_task_ids)) + 1 == fan_in
