import re
from pathlib import Path

from fairfold.jobs import JOBS

README = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")


def test_every_job_is_listed():
    assert all(f"`{name}`" in README for name in JOBS)


def test_custom_tables_example_runs(spark):
    orders_df = spark.range(400).selectExpr(
        "id AS order_id",
        "sin(id) AS amount",
        "string(id % 3) AS channel",
        "int(amount + cos(id * id) > 1) AS target",
    )
    namespace = {"orders": orders_df}
    exec(
        re.search(r"## Using your own tables\s+```python(.*?)```", README, re.DOTALL)[
            1
        ],
        namespace,
    )
    assert namespace["study"].summary.filter("selected").first().late_auc > 0.7
