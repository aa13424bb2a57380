"""Registry of all jobs, collected from the job modules."""

from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from fairfold.plans import (
    campaign,
    digits,
    evidence,
    ingest,
    matrices,
    portable,
    prediction_logs,
    profiles,
    regression,
    response,
    score_logs,
    site,
    snapshot,
    species,
    trees,
    wines,
)
from fairfold.streaming import jobs as streams

Job = Callable[..., DataFrame]

JOB_MODULES = (
    ingest,
    profiles,
    campaign,
    response,
    score_logs,
    species,
    portable,
    matrices,
    trees,
    digits,
    wines,
    regression,
    snapshot,
    prediction_logs,
    evidence,
    site,
    streams,
)

JOBS: dict[str, Job] = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}


def get_equivalent_sql(job: Job) -> str | None:
    """Return the job's equivalent DuckDB query, if any. The query reads views named after the input tables."""
    package = job.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = resources.files(package) / "sql" / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
