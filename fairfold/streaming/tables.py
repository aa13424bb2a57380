"""Output tables of the streaming jobs. Read one with ``LATEST_PREDICTIONS.read(spark, output_dir)``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairfold.functions.columns import named_exprs
from fairfold.plans.ingest import CSV_LAYOUTS
from fairfold.sources.deliveries import LEDGER_SCHEMA, LINE_SCHEMA
from fairfold.sources.tables import to_ddl
from fairfold.streaming.sinks import IncrementalTable


def _sum_by_key(rows: DataFrame, key: tuple[str, ...]) -> DataFrame:
    return rows.groupBy(*key).agg(
        *(F.sum(name).alias(name) for name in rows.columns if name not in key)
    )


def _get_latest_predictions(predictions: DataFrame, key: tuple[str, ...]) -> DataFrame:
    fields = "requested_at, request_id, model_id, predicted_species, probability, warning_count"
    return (
        predictions.groupBy(*key)
        .agg(*named_exprs(latest=f"max(struct({fields}))"))
        .select(*key, "latest.*")
    )


RECORD_TABLES = {
    kind: IncrementalTable(
        kind, f"file_id bigint, row_no bigint, {to_ddl(layout.columns)}"
    )
    for kind, layout in CSV_LAYOUTS.items()
}
REJECTED_LINES = IncrementalTable("quarantine", LINE_SCHEMA)
FILE_LEDGER = IncrementalTable("ledger", LEDGER_SCHEMA)

LATEST_PREDICTIONS = IncrementalTable(
    "latest",
    """bird_id bigint, requested_at timestamp, request_id bigint, model_id bigint,
    predicted_species string, probability double, warning_count int""",
    key=("bird_id",),
    merge=_get_latest_predictions,
    n_buckets=16,
)
REJECTED_REQUESTS = IncrementalTable(
    "quarantine",
    "request_id bigint, model_id bigint, status string",
    key=("request_id",),
    merge=lambda rows, key: rows.distinct(),
    n_buckets=16,
)

DAILY_REQUESTS = IncrementalTable(
    "daily",
    """request_day date, model_id bigint,
    n_requests bigint, n_no_model bigint, n_bad_input bigint, n_scored bigint, n_warned bigint""",
    key=("request_day", "model_id"),
    merge=_sum_by_key,
)
DAILY_CONFUSION = IncrementalTable(
    "daily",
    """model_name string, score_day date,
    true_positives bigint, false_positives bigint, false_negatives bigint, true_negatives bigint""",
    key=("model_name", "score_day"),
    merge=_sum_by_key,
)
