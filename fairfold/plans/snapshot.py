"""Write a snapshot of the clustering and regression metrics, and check that it is up to date."""

import json
from typing import Any, Literal

from pyspark.sql import DataFrame, SparkSession

from fairfold.errors import VerificationError
from fairfold.functions.json_documents import diff_json_strings
from fairfold.models.kmeans import SilhouetteMethod
from fairfold.operators.lookup import create_local_df
from fairfold.operators.ordering import DEFAULT_SEED
from fairfold.plans.regression import select_regression_model
from fairfold.plans.wines import sweep_wine_clusters
from fairfold.session import run_concurrently
from fairfold.sources.results import get_latest_run, publish
from fairfold.sources.tables import to_ddl

__all__ = ["metrics_snapshot"]

SNAPSHOT_FILE = "snapshot.json"
SNAPSHOT_VERSION = 1
SNAPSHOT_COLUMNS = {
    "schema_version": "int",
    "random_state": "int",
    "selected_k": "int",
    "silhouette": "double",
    "adjusted_rand_index": "double",
    "selected_model": "string",
    "test_rmse": "double",
    "test_r2": "double",
}
# Round metrics to this many decimals so that numerical noise does not make the snapshot stale.
METRIC_DECIMALS = {
    "silhouette": 3,
    "adjusted_rand_index": 3,
    "test_rmse": 2,
    "test_r2": 3,
}


def _compute_summary_metrics(
    spark: SparkSession, data_dir: str, seed: int, silhouette: SilhouetteMethod
) -> dict[str, Any]:
    clustering_row, regression_row = run_concurrently(
        spark,
        lambda: sweep_wine_clusters(spark, data_dir, seed=seed, silhouette=silhouette)
        .summary.filter("selected")
        .first(),
        lambda: select_regression_model(spark, data_dir, seed=seed)
        .leaderboard.filter("selected")
        .first(),
    )
    metrics = clustering_row.asDict() | regression_row.asDict()
    return {
        "schema_version": SNAPSHOT_VERSION,
        "random_state": seed,
        "selected_k": clustering_row["k"],
        "selected_model": regression_row["model_name"],
        **{
            name: metrics[name] and round(metrics[name], decimals)
            for name, decimals in METRIC_DECIMALS.items()
        },
    }


def metrics_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    mode: Literal["write", "check", "both"] = "both",
    silhouette: SilhouetteMethod = "sampled",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Record the headline clustering and regression results in ``snapshot.json``, and check it by rebuilding.

    'write' only records. 'check' only compares with the snapshot in ``output_dir``, and fails if that is
    missing or stale. 'both' records, rebuilds and reports the comparison as ``is_current``. An 'exact' ``silhouette``
    measures all distances instead of those of a sample; a snapshot must be checked in the way that it was written.
    """

    def compute_snapshot() -> dict[str, Any]:
        return _compute_summary_metrics(spark, data_dir, seed, silhouette)

    def write_snapshot() -> dict[str, Any]:
        with publish(spark, "metrics_snapshot", output_dir) as run:
            run.write_json(SNAPSHOT_FILE, compute_snapshot())
        return run.read_json(SNAPSHOT_FILE)

    if mode == "write":
        snapshot, is_current = write_snapshot(), None
    elif mode == "both":
        snapshot, recomputed = run_concurrently(spark, write_snapshot, compute_snapshot)
        is_current = snapshot == recomputed
    elif mode == "check" and output_dir:
        snapshot, is_current = (
            get_latest_run(spark, output_dir).read_json(SNAPSHOT_FILE),
            True,
        )
        if diffs := diff_json_strings(
            json.dumps(snapshot), json.dumps(compute_snapshot()), tolerance=0
        ):
            raise VerificationError(
                f"the snapshot is stale at {', '.join(diff['json_path'] for diff in diffs)}"
            )
    else:
        raise ValueError(
            "mode must be 'write', 'both', or 'check' with an output folder"
        )
    row = [*(snapshot[name] for name in SNAPSHOT_COLUMNS), is_current]
    return create_local_df(
        spark, [row], f"{to_ddl(SNAPSHOT_COLUMNS)}, is_current boolean"
    )
