"""Portable species models: export, verification, and scoring with explanations."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairfold.errors import VerificationError
from fairfold.functions.columns import nested_literal, named_exprs
from fairfold.functions.formulas import is_finite
from fairfold.models import export
from fairfold.models.candidates import fit_candidates
from fairfold.operators.artifacts import (
    ARTIFACT_SCHEMA,
    ModelFormat,
    compare_with_artifact,
    validate_artifacts,
)
from fairfold.operators.cleaning import cast_to_categorical, drop_incomplete
from fairfold.operators.digests import compute_rows_digest, compute_sorted_text_digest
from fairfold.operators.lookup import create_local_df
from fairfold.operators.scoring import (
    TOP_CONTRIBUTIONS,
    PortableModels,
    explode_entries,
    rank_classes,
)
from fairfold.plans.ingest import CSV_LAYOUTS, deduplicate_files, ingest
from fairfold.plans.inputs import read_complete_specimens
from fairfold.plans.species import SOFTMAX_CANDIDATES, SPECIES_PROBLEM
from fairfold.session import run_concurrently
from fairfold.sources import filesystem
from fairfold.sources.deliveries import load_deliveries
from fairfold.sources.results import Run, get_latest_run, publish
from fairfold.sources.scratch import materialize
from fairfold.sources.tables import (
    BIRD_CATEGORICAL_COLUMNS,
    BIRD_COLUMNS,
    MEASUREMENT_COLUMNS,
    MODEL_ARTIFACTS,
    SCORE_REQUESTS,
)

__all__ = [
    "model_export",
    "model_refit_verify",
    "export_provenance",
    "artifact_validation",
    "batch_score",
    "input_validation",
    "range_warnings",
    "class_probabilities",
    "logit_contributions",
    "boundary_scenarios",
]

# Artifact ID of the species models, and the form metadata (label, unit and step) for each input.
SPECIES_FORMAT = ModelFormat(
    artifact_id="species-logistic-v1",
    n_classes=3,
    numeric={
        "bill_length_mm": {"label": "Bill length", "unit": "mm", "step": 0.1},
        "bill_depth_mm": {"label": "Bill depth", "unit": "mm", "step": 0.1},
        "flipper_length_mm": {"label": "Flipper length", "unit": "mm", "step": 1.0},
        "body_mass_g": {"label": "Body mass", "unit": "g", "step": 50.0},
    },
    categorical={
        "island": {"label": "Island"},
        "sex": {"label": "Sex"},
        "survey_year": {"label": "Survey year"},
    },
)

CustomCases = str | Sequence[Mapping]

SURVEY_FILE_KIND = "survey_csv"
VERIFICATION_SCHEMA = """origin string, model_id bigint, same_rows boolean, same_layout boolean,
    statistic_gap double, coefficient_gap double, verified boolean"""


def load_stored_models(
    spark: SparkSession, data_dir: str, top_n: int = TOP_CONTRIBUTIONS
) -> PortableModels:
    """Load the valid models from the ``model_artifacts`` table."""
    return PortableModels(
        MODEL_ARTIFACTS.read(spark, data_dir, "artifact"), SPECIES_FORMAT, top_n
    )


def _score_requests(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None = None,
    top_n: int = TOP_CONTRIBUTIONS,
) -> DataFrame:
    requests = SCORE_REQUESTS.read(spark, data_dir, "model_id", *SPECIES_FORMAT.inputs)
    return load_stored_models(spark, models_dir or data_dir, top_n).score(requests)


def _fit_artifact(
    training_df: DataFrame, key: tuple[str, ...] = ("specimen_id",)
) -> export.Document:
    """Fit a new model on complete records and return its portable artifact."""
    fitted = fit_candidates(
        training_df, replace(SPECIES_PROBLEM, key=key), SOFTMAX_CANDIDATES
    )
    return export.build_portable_artifact(fitted, SPECIES_FORMAT, training_df.count())


def _load_custom_cases(spark: SparkSession, cases: CustomCases) -> Sequence[Mapping]:
    return (
        json.loads(filesystem.read_bytes(spark, cases))
        if isinstance(cases, str)
        else cases
    )


def _export_specimen_model(
    run: Run, data_dir: str, cases: CustomCases, top_n: int
) -> None:
    training_df = read_complete_specimens(run.spark, data_dir)
    artifact, digest = run_concurrently(
        run.spark,
        lambda: _fit_artifact(training_df),
        lambda: compute_rows_digest(training_df.select(*BIRD_COLUMNS)),
    )
    provenance = {"data_sha256": digest["sha256"]}
    export.write_export(
        run,
        artifact,
        SPECIES_FORMAT,
        provenance,
        _load_custom_cases(run.spark, cases),
        top_n,
    )


def model_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cases: CustomCases = (),
    top_n: int = TOP_CONTRIBUTIONS,
) -> DataFrame:
    """Fit the species classifier and publish it with expected cases and the digest of its training rows.

    ``cases`` are additional inputs to record with their results, given as a list or JSON file of objects. Returns the
    contents of the written model file, with one row per class and encoded feature.
    """
    with publish(spark, "model_export", output_dir) as run:
        _export_specimen_model(run, data_dir, cases, top_n)
    model_df = spark.range(1).select(
        F.inline(
            F.array(nested_literal(run.read_json(export.MODEL_FILE), ARTIFACT_SCHEMA))
        )
    )
    return (
        model_df.selectExpr("*", "posexplode(classes) AS (class_no, class_name)")
        .selectExpr("*", "posexplode(transformed_features) AS (position, feature_name)")
        .selectExpr(
            "class_name",
            "position + 1 AS feature_no",
            "feature_name",
            "get(preprocessing.imputer_statistics, position) AS fill_value",
            "get(preprocessing.scaler_mean, position) AS scaler_mean",
            "get(preprocessing.scaler_scale, position) AS scaler_scale",
            "bigint(training_rows) AS training_rows",
            "classifier.coefficients[class_no][position] AS coefficient",
            "classifier.intercepts[class_no] AS intercept",
        )
    )


def model_refit_verify(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    export_dir: str | None = None,
    cases: CustomCases = (),
    offline: bool = False,
) -> DataFrame:
    """Verify an exported model against its provenance, then compare it and all stored models with a refit.

    ``export_dir`` is the output of a ``model_export`` run; if omitted, a model is exported first using the
    custom ``cases``. Modified files and stale expected cases raise an error. ``offline`` skips the refit.
    Writes the ``report``.
    """
    with publish(spark, "model_refit_verify", output_dir) as run:
        export_run = (
            get_latest_run(spark, export_dir) if export_dir else run.section("export")
        )

        def get_or_create_export() -> tuple[export.Document, export.Document]:
            if not export_dir:
                _export_specimen_model(export_run, data_dir, cases, TOP_CONTRIBUTIONS)
            return export.read_export(export_run)

        if offline:
            get_or_create_export()
            return run.write(
                "report",
                create_local_df(
                    spark, [("exported", *[None] * 5, True)], VERIFICATION_SCHEMA
                ),
            )

        (artifact, _), refit_artifact = run_concurrently(
            spark,
            get_or_create_export,
            lambda: _fit_artifact(read_complete_specimens(spark, data_dir)),
        )
        export.verify_expected_cases(export_run, refit_artifact, SPECIES_FORMAT)
        exported_df = export.artifact_to_df(spark, artifact).select(
            F.lit("exported").alias("origin"), "*"
        )
        stored_df = MODEL_ARTIFACTS.read(spark, data_dir, "artifact").select(
            F.lit("stored").alias("origin"), "*"
        )
        validated_df = materialize(
            validate_artifacts(exported_df.union(stored_df), SPECIES_FORMAT)
        )
        return run.write("report", compare_with_artifact(validated_df, refit_artifact))


def export_provenance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cases: CustomCases = (),
    top_n: int = TOP_CONTRIBUTIONS,
    check: bool = False,
) -> DataFrame:
    """Train and release the species model from verified survey files, and list those files in ``sources``.

    The model records a combined digest of its sources. With ``check``, nothing is fitted or published: the job fails if
    the latest release in ``output_dir`` was modified, or if the current survey files no longer match its sources.
    """
    if check:
        if not output_dir:
            raise ValueError("check needs the output folder of a release")
        return _check_release(get_latest_run(spark, output_dir), data_dir)
    with publish(spark, "export_provenance", output_dir) as run:
        ingest_run = run.section("ingest")
        training_df, sources, training_metadata = _get_survey_training_data(
            ingest(ingest_run, data_dir, SURVEY_FILE_KIND), ingest_run.read("ledger")
        )
        written_sources = run.write("sources", sources)
        provenance = training_metadata | {
            "sources": compute_rows_digest(written_sources)
        }
        artifact = _fit_artifact(training_df, ("file_id", "row_no")) | training_metadata
        export.write_export(
            run,
            artifact,
            SPECIES_FORMAT,
            provenance,
            _load_custom_cases(spark, cases),
            top_n,
        )
    return written_sources


def _get_survey_training_data(
    records: DataFrame, ledger: DataFrame
) -> tuple[DataFrame, DataFrame, export.Document]:
    """Return the training records, their source files, and the overall ``training_rows`` and ``data_sha256``."""
    complete_df = drop_incomplete(records, list(BIRD_COLUMNS)).filter(
        " AND ".join(map(is_finite, MEASUREMENT_COLUMNS))
    )
    digests = ledger.selectExpr("file_id", "file_name", "sha256 AS source_sha256")
    sources = materialize(
        digests.join(
            complete_df.groupBy("file_id").agg(*named_exprs(file_rows="count(*)")),
            "file_id",
        )
    )
    training_metadata = {
        "training_rows": complete_df.count(),
        "data_sha256": compute_sorted_text_digest(sources.select("source_sha256")),
    }
    enriched_sources = sources.withColumn(
        "training_rows", F.lit(training_metadata["training_rows"]).cast("bigint")
    )
    enriched_sources = enriched_sources.withColumn(
        "data_sha256", F.lit(training_metadata["data_sha256"])
    )
    return (
        cast_to_categorical(complete_df, ["survey_year"]),
        enriched_sources,
        training_metadata,
    )


def _check_release(run: Run, data_dir: str) -> DataFrame:
    (artifact, provenance), sources = export.read_export(run), run.read("sources")
    if compute_rows_digest(sources) != provenance["sources"]:
        raise VerificationError(
            f"the list of sources does not match the digest in {export.PROVENANCE_FILE}"
        )
    delivery = load_deliveries(
        deduplicate_files(run.spark, data_dir, SURVEY_FILE_KIND),
        {SURVEY_FILE_KIND: CSV_LAYOUTS[SURVEY_FILE_KIND]},
    )
    *_, training_metadata = _get_survey_training_data(
        delivery.records[SURVEY_FILE_KIND], delivery.ledger
    )
    if any(
        document.get(name) != value
        for document in (artifact, provenance)
        for name, value in training_metadata.items()
    ):
        raise VerificationError(
            "the delivered files are not the sources of the released model"
        )
    return sources


def artifact_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each stored model's version, feature order, numeric values and matrix shape before it is used for scoring."""
    validated_df = validate_artifacts(
        MODEL_ARTIFACTS.read(spark, data_dir, "artifact"), SPECIES_FORMAT
    )
    return validated_df.selectExpr(
        "model_id", "status", "array_size(model.transformed_features) AS encoded_width"
    )


def batch_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    models_dir: str | None = None,
) -> DataFrame:
    """Score every request with the model it references. Writes ``scored``; failed requests go to ``quarantine``.

    ``models_dir`` is the folder containing the ``model_artifacts`` table, and defaults to ``data_dir``.
    """
    class_indices = range(SPECIES_FORMAT.n_classes)
    results = materialize(
        _score_requests(spark, data_dir, models_dir).select(
            "request_id",
            "model_id",
            "status",
            *named_exprs(predicted_species="predicted"),
            *named_exprs(**{f"logit_{k + 1}": f"logits[{k}]" for k in class_indices}),
            *named_exprs(
                **{f"probability_{k + 1}": f"probabilities[{k}]" for k in class_indices}
            ),
            "warning_count",
        )
    )
    with publish(spark, "batch_score", output_dir) as run:
        outputs = run.write_all(
            scored=results.filter("status = 'ok'"),
            quarantine=results.filter("status != 'ok'").select(
                "request_id", "model_id", "status"
            ),
        )
    return outputs["scored"].unionByName(
        outputs["quarantine"], allowMissingColumns=True
    )


def input_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all input validation errors for each request that references a valid model."""
    validation_errors = explode_entries(_score_requests(spark, data_dir), "problems")
    return validation_errors.selectExpr(
        "request_id", "feature_name", "message", "place = 1 AS is_first"
    )


def range_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a warning for every scored measurement outside its model's training range."""
    scored_df = _score_requests(spark, data_dir).select("request_id", "warnings")
    return explode_entries(scored_df, "warnings").drop("place")


def class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the species by descending probability for each scored request."""
    ranked_df = rank_classes(_score_requests(spark, data_dir))
    return ranked_df.selectExpr(
        "request_id", "class_name AS species", "probability", "place"
    )


def logit_contributions(
    spark: SparkSession, data_dir: str, *, top_n: int = TOP_CONTRIBUTIONS
) -> DataFrame:
    """Return the ``top_n`` encoded features with the largest effect on each scored request's predicted species logit."""
    return explode_entries(
        _score_requests(spark, data_dir, top_n=top_n), "contributions"
    ).selectExpr(
        "request_id",
        "place",
        "predicted AS predicted_species",
        "feature_name",
        "contribution",
        "direction",
    )


def boundary_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and score what-if scenarios at the boundary values of each valid model's inputs."""
    models = load_stored_models(spark, data_dir)
    return models.score(models.scenarios()).selectExpr(
        "model_id",
        "scenario",
        *BIRD_CATEGORICAL_COLUMNS,
        *MEASUREMENT_COLUMNS,
        "predicted AS predicted_species",
        "probability",
        "warning_count",
        "contributions[0].feature_name AS top_feature",
    )
