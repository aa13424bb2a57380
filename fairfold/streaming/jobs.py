"""Streaming ingest, scoring and monitoring jobs, built from the same operators as the batch jobs."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairfold.functions.columns import named_exprs, to_utc_date
from fairfold.operators.lookup import collect_bounded
from fairfold.operators.ranking import (
    confusion_counts_at_threshold,
    with_balanced_accuracy,
)
from fairfold.plans.ingest import CSV_LAYOUTS
from fairfold.plans.inputs import with_target
from fairfold.plans.portable import load_stored_models
from fairfold.sources.bulky_rows import (
    ROW_LOCATION_COLUMNS,
    filter_by_location,
    with_row_location,
)
from fairfold.sources.deliveries import load_deliveries
from fairfold.sources.results import resolve_output_folder
from fairfold.sources.tables import (
    CAMPAIGN_CONTACTS,
    CONTACT_SCORES,
    SCORE_REQUESTS,
    SOURCE_FILES,
    to_ddl,
)
from fairfold.streaming import tables
from fairfold.streaming.repeats import deduplicate_stream
from fairfold.streaming.sinks import MicroBatch, process_available_batches

__all__ = [
    "stream_file_ingest",
    "stream_score_upsert",
    "stream_input_monitor",
    "stream_threshold_metrics",
]

FILES_PER_BATCH = 1000


def stream_file_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Validate and load each delivered file exactly once, even if it is redelivered, and return the ``ledger``.

    Valid records are appended to one table per file kind, and everything else to ``quarantine``. Only ids go
    through the state store; the payloads of new ids are then read directly from the source files.
    """

    def ingest_batch(new_files_df: DataFrame, batch: MicroBatch) -> None:
        source_paths = collect_bounded(
            new_files_df.select(ROW_LOCATION_COLUMNS[0]).distinct(),
            "files in a batch",
            files_per_batch,
        )
        if not source_paths:
            return
        source_df = spark.read.schema(to_ddl(SOURCE_FILES.columns)).parquet(
            *(unquote(path) for (path,) in source_paths)
        )
        delivery = load_deliveries(
            filter_by_location(with_row_location(source_df), new_files_df), CSV_LAYOUTS
        )
        for kind, records_df in delivery.records.items():
            tables.RECORD_TABLES[kind].add(records_df, batch)
        tables.REJECTED_LINES.add(delivery.quarantine, batch)
        # Write the ledger last, so it never lists a file whose records have not been committed.
        tables.FILE_LEDGER.add(delivery.ledger.drop("file_name", "sha256"), batch)

    folder = resolve_output_folder(spark, "stream_file_ingest", output_dir)
    file_ids_df = with_row_location(
        SOURCE_FILES.stream(spark, data_dir, files_per_batch)
    ).select("file_id", *ROW_LOCATION_COLUMNS)
    process_available_batches(
        deduplicate_stream(file_ids_df, ["file_id"]), folder, ingest_batch
    )
    return tables.FILE_LEDGER.read(spark, folder)


def stream_score_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Score incoming requests and upsert each bird's ``latest`` prediction; rejected requests go to ``quarantine``.

    Selecting the latest request per bird is idempotent and independent of arrival order, so the stream is stateless.
    """

    def upsert_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        tables.LATEST_PREDICTIONS.add(
            batch_df.filter("status = 'ok' AND bird_id IS NOT NULL").drop("status"),
            batch,
        )
        tables.REJECTED_REQUESTS.add(
            batch_df.filter("status != 'ok'").select(
                "request_id", "model_id", "status"
            ),
            batch,
        )

    scored_df = load_stored_models(spark, data_dir).score(
        SCORE_REQUESTS.stream(spark, data_dir, files_per_batch)
    )
    columns = [
        "bird_id",
        "requested_at",
        "request_id",
        "model_id",
        "status",
        "probability",
        "warning_count",
    ]
    folder = resolve_output_folder(spark, "stream_score_upsert", output_dir)
    process_available_batches(
        scored_df.selectExpr(*columns, "predicted AS predicted_species"),
        folder,
        upsert_batch,
    )
    return tables.LATEST_PREDICTIONS.read(spark, folder).drop("requested_at")


def stream_input_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Maintain ``daily`` counts, per model, of requests that are rejected or fall outside the training range."""
    scored_df = load_stored_models(spark, data_dir).score(
        SCORE_REQUESTS.stream(spark, data_dir, files_per_batch)
    )
    counts_df = scored_df.select(
        "request_id",
        to_utc_date("requested_at").alias("request_day"),
        "model_id",
        *named_exprs(
            n_requests="1L",
            n_no_model="bigint(status = 'no_model')",
            n_bad_input="bigint(status = 'bad_input')",
            n_scored="bigint(status = 'ok')",
            n_warned="if(warning_count > 0, 1L, 0L)",
        ),
    )
    folder = resolve_output_folder(spark, "stream_input_monitor", output_dir)
    process_available_batches(
        deduplicate_stream(counts_df, ["request_id"]).drop("request_id"),
        folder,
        tables.DAILY_REQUESTS.add,
    )
    return tables.DAILY_REQUESTS.read(spark, folder).withColumn(
        "warned_share", F.try_divide("n_warned", "n_scored")
    )


def stream_threshold_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Join scores to call outcomes, in either arrival order, and maintain each model's ``daily`` confusion counts."""

    def update_confusion_counts(batch_df: DataFrame, batch: MicroBatch) -> None:
        tables.DAILY_CONFUSION.add(
            confusion_counts_at_threshold(batch_df, ["model_name", "score_day"]), batch
        )

    scores_df = (
        CONTACT_SCORES.stream(spark, data_dir, files_per_batch)
        .dropna(subset="score")
        .select(
            "contact_id",
            "model_name",
            "score",
            to_utc_date("scored_at").alias("score_day"),
        )
    )
    outcomes_df = with_target(
        CAMPAIGN_CONTACTS.stream(spark, data_dir, files_per_batch)
    ).select("contact_id", "target")
    joined_df = deduplicate_stream(scores_df, CONTACT_SCORES.key).join(
        deduplicate_stream(outcomes_df, ["contact_id"]), "contact_id"
    )
    folder = resolve_output_folder(spark, "stream_threshold_metrics", output_dir)
    process_available_batches(joined_df, folder, update_confusion_counts)
    return with_balanced_accuracy(tables.DAILY_CONFUSION.read(spark, folder))
