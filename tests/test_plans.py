"""Tests for physical plan properties that affect performance on large tables."""

import re

import pytest

from fairfold.jobs import JOBS
from fairfold.streaming.repeats import deduplicate_stream


@pytest.fixture
def plan(spark, small_data_dir, capsys):
    def explain(job_name: str) -> str:
        JOBS[job_name](spark, small_data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_scoring_uses_no_python_udfs_and_shuffles_only_to_deduplicate(plan):
    plan_text = plan("logit_contributions")
    assert (
        "Python" not in plan_text
        and len(re.findall(r"\(\d+\) Exchange", plan_text)) == 1
    )


def test_deduplicates_skewed_keys(spark):
    df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id % 100) AS key", "key * 2 AS value"
    )
    assert sorted(deduplicate_stream(df, ["key"]).collect()) == [
        (key, 2 * key) for key in range(100)
    ]
