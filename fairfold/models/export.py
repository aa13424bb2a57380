"""Export a fitted softmax regression as portable JSON, with expected test cases and provenance.

An export contains ``model.json``, ``cases.json`` and ``provenance.json``. Every combination of categorical levels has a
case, so the cases are stored as JSON Lines in the ``cases`` table, and ``cases.json`` holds that table's digest.
"""

import hashlib
import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import fairfold
from fairfold.errors import MissingColumnsError, VerificationError
from fairfold.functions.columns import quoted
from fairfold.models.candidates import Fitted
from fairfold.operators.artifacts import SCHEMA_VERSION, ModelFormat, validate_artifacts
from fairfold.operators.comparison import compare_documents
from fairfold.operators.digests import compute_rows_digest
from fairfold.operators.lookup import create_local_df
from fairfold.operators.profiling import CONTROL_PADDING
from fairfold.operators.scoring import TOP_CONTRIBUTIONS, PortableModels
from fairfold.sources.results import Run
from fairfold.sources.scratch import materialize

Document = dict[str, Any]

MODEL_FILE = "model.json"
CASES_FILE = "cases.json"
PROVENANCE_FILE = "provenance.json"
CASES_TABLE = "cases"
# Minimum number of expected cases needed to cover the boundary values of the inputs.
MIN_CASES = 42
# Numeric tolerance within which another scorer must reproduce the expected values.
CASE_TOLERANCE = 1e-10


def build_portable_artifact(
    fitted: Fitted, model_format: ModelFormat, training_rows: int
) -> Document:
    """Build the JSON artifact for a single fitted softmax regression. Inputs default to their median or mode."""
    (weights,) = fitted.families[0].weights[0].values()
    # Centring leaves probabilities unchanged and gives the first class of a binary model interpretable coefficients.
    weights = weights - weights.mean(axis=0)
    numeric_stats = dict(
        zip(model_format.numeric, fitted.encoder.entries(0, list(model_format.numeric)))
    )
    categorical_stats = dict(
        zip(
            model_format.categorical,
            fitted.encoder.entries(0, list(model_format.categorical)),
        )
    )
    options = dict(zip(categorical_stats, fitted.encoder.level_lists(0)))

    def build_numeric_input(name: str) -> Document:
        low, median, high = (
            numeric_stats[name][field]
            for field in ("observed_min", "fill_number", "observed_max")
        )
        return {
            "name": name,
            **model_format.numeric[name],
            **dict.fromkeys(["default", "observed_median"], median),
            "observed_min": low,
            "observed_max": high,
            "control_min": low - CONTROL_PADDING * (high - low),
            "control_max": high + CONTROL_PADDING * (high - low),
        }

    def build_categorical_input(name: str) -> Document:
        return {
            "name": name,
            **model_format.categorical[name],
            "default": categorical_stats[name]["fill_level"],
            "options": options[name],
        }

    stat_fields = {
        "imputer_statistics": "fill_number",
        "scaler_mean": "scaler_mean",
        "scaler_scale": "scaler_scale",
    }
    indicators = [
        f"categorical__{name}_{level}"
        for name, levels in options.items()
        for level in levels
    ]
    return {
        "schema_version": SCHEMA_VERSION,
        "artifact_id": model_format.artifact_id,
        "training_rows": training_rows,
        "classes": list(fitted.problem.classes),
        "transformed_features": [f"numeric__{name}" for name in numeric_stats]
        + indicators,
        "classifier": {
            "coefficients": weights[:, :-1].tolist(),
            "intercepts": weights[:, -1].tolist(),
        },
        "preprocessing": {
            "numeric_features": list(numeric_stats),
            **{
                key: [entry[field] for entry in numeric_stats.values()]
                for key, field in stat_fields.items()
            },
            "categorical_features": list(categorical_stats),
            "categorical_options": list(options.values()),
        },
        "inputs": {
            "numeric": list(map(build_numeric_input, numeric_stats)),
            "categorical": list(map(build_categorical_input, categorical_stats)),
        },
    }


def artifact_to_df(spark: SparkSession, artifact: Document) -> DataFrame:
    """Wrap an artifact in a single-row models DataFrame. ``model_id`` is null because it has not been stored yet."""
    return create_local_df(
        spark, [(None, json.dumps(artifact))], "model_id bigint, artifact string"
    )


def write_export(
    run: Run,
    artifact: Document,
    model_format: ModelFormat,
    origin: Document,
    custom_cases: Sequence[Mapping[str, Any]] = (),
    top_n: int = TOP_CONTRIBUTIONS,
) -> None:
    """Write the model, its expected cases, and a provenance record with their digests and the data's ``origin``.

    The cases are the model's boundary scenarios, any ``custom_cases`` (which need a valid value for every input), and
    enough padding cases to reach ``MIN_CASES``. Each case includes its ``top_n`` feature contributions.
    """
    artifact_df = artifact_to_df(run.spark, artifact)
    models = PortableModels(artifact_df, model_format, top_n)
    requests_df = models.scenarios().unionByName(
        _build_requests(run.spark, model_format, "own", custom_cases)
    )
    first_cases = requests_df.limit(MIN_CASES + len(custom_cases)).collect()
    if len(first_cases) == len(custom_cases):
        raise VerificationError(
            f"the model is not portable: {validate_artifacts(artifact_df, model_format).first().status}"
        )
    if custom_cases and (
        invalid_case := models.score(requests_df).filter("status != 'ok'").first()
    ):
        raise ValueError(
            f"an expected case cannot be scored: {invalid_case.problems[0].message}"
        )
    if len(first_cases) < MIN_CASES:
        existing_cases = [
            {name: case[name] for name in model_format.inputs} for case in first_cases
        ]
        requests_df = requests_df.unionByName(
            _build_requests(
                run.spark,
                model_format,
                "filler",
                _generate_padding_cases(artifact, existing_cases),
            )
        )
    scored_df = models.score(requests_df).select(
        F.to_json(F.struct("scenario", _input_struct(model_format), _expected_struct()))
    )
    scored_df.write.text(run.path(CASES_TABLE))

    summary = {
        "tolerance": CASE_TOLERANCE,
        "top_n": top_n,
        "cases": compute_rows_digest(_read_case_lines(run)),
    }
    run.write_json(MODEL_FILE, artifact)
    run.write_json(CASES_FILE, _get_artifact_identity(artifact) | summary)
    provenance = {
        **_get_artifact_identity(artifact),
        **origin,
        "training_rows": artifact["training_rows"],
        "sha256": _compute_file_digests(run),
        "versions": {"fairfold": fairfold.__version__, "spark": run.spark.version},
    }
    run.write_json(PROVENANCE_FILE, provenance)


def read_export(run: Run) -> tuple[Document, Document]:
    """Return an export's model and provenance after verifying digests, schema version, artifact ID and case count."""
    provenance = run.read_json(PROVENANCE_FILE)
    for name, digest in _compute_file_digests(run).items():
        if provenance.get("sha256", {}).get(name) != digest:
            raise VerificationError(
                f"{name} does not match the digest in {PROVENANCE_FILE}"
            )
    artifact = run.read_json(MODEL_FILE)
    summary = run.read_json(CASES_FILE)
    expected_identity = {
        **_get_artifact_identity(artifact),
        "schema_version": SCHEMA_VERSION,
    }
    if any(
        _get_artifact_identity(document) != expected_identity
        for document in (artifact, summary, provenance)
    ):
        raise VerificationError(
            "the exported files disagree on schema version or artifact id"
        )
    if summary["cases"]["n_rows"] < MIN_CASES:
        raise VerificationError(f"the export has fewer than {MIN_CASES} expected cases")
    if compute_rows_digest(_read_case_lines(run)) != summary["cases"]:
        raise VerificationError(
            f"the expected cases do not match the digest in {CASES_FILE}"
        )
    return artifact, provenance


def verify_expected_cases(
    run: Run, refit_artifact: Document, model_format: ModelFormat
) -> None:
    """Raise ``VerificationError``, reporting one mismatch, if a refitted model fails to reproduce any expected case."""
    models = PortableModels(
        artifact_to_df(run.spark, refit_artifact),
        model_format,
        run.read_json(CASES_FILE)["top_n"],
    )
    case = F.from_json(
        "value",
        f"scenario string, input struct<{_input_schema(model_format)}>, expected string",
    )
    cases_df = _read_case_lines(run).select(case.alias("case"))
    requests_df = cases_df.selectExpr(
        "bigint(NULL) AS model_id",
        "case.scenario",
        "case.input.*",
        "case.expected AS exported",
    )
    rescored_df = models.score(requests_df).select(
        "scenario", "exported", F.to_json(_expected_struct()).alias("refitted")
    )
    if mismatch := compare_documents(
        materialize(rescored_df), ["scenario"], "exported", "refitted"
    ).first():
        raise VerificationError(
            f"the expected case {mismatch.scenario} is stale at {mismatch.json_path}: {mismatch.reason}"
        )


def _read_case_lines(run: Run) -> DataFrame:
    return run.spark.read.text(run.path(CASES_TABLE))


def _input_struct(model_format: ModelFormat) -> Column:
    return F.struct(*map(quoted, model_format.inputs)).alias("input")


def _expected_struct() -> Column:
    return F.expr(
        """struct(predicted, map_from_arrays(classes, probabilities) AS probabilities, logits,
        warnings.message AS warnings, contributions) AS expected"""
    )


def _input_schema(model_format: ModelFormat) -> str:
    types = dict.fromkeys(model_format.numeric, "double") | dict.fromkeys(
        model_format.categorical, "string"
    )
    return ", ".join(f"{quoted(name)} {sql_type}" for name, sql_type in types.items())


def _build_requests(
    spark: SparkSession,
    model_format: ModelFormat,
    prefix: str,
    cases: Sequence[Mapping],
) -> DataFrame:
    records = []
    for case_no, case in enumerate(cases, start=1):
        if missing := set(model_format.inputs) - set(case):
            raise MissingColumnsError(f"expected case {case_no}", missing)
        numeric_values = [float(case[name]) for name in model_format.numeric]
        records.append(
            (
                None,
                f"{prefix}-{case_no}",
                *numeric_values,
                *(str(case[name]) for name in model_format.categorical),
            )
        )
    return create_local_df(
        spark,
        records,
        f"model_id bigint, scenario string, {_input_schema(model_format)}",
    )


def _generate_padding_cases(
    artifact: Document, existing_cases: Sequence[Mapping]
) -> list[Document]:
    """Generate new cases to reach ``MIN_CASES`` by incrementing all numeric defaults one step at a time."""
    inputs = artifact["inputs"]
    default_levels = {spec["name"]: spec["default"] for spec in inputs["categorical"]}
    generated_cases = (
        {
            spec["name"]: spec["default"] + steps * spec["step"]
            for spec in inputs["numeric"]
        }
        | default_levels
        for steps in range(1, MIN_CASES + 1)
    )
    return [case for case in generated_cases if case not in existing_cases][
        : MIN_CASES - len(existing_cases)
    ]


def _get_artifact_identity(document: Document) -> Document:
    return {key: document.get(key) for key in ("schema_version", "artifact_id")}


def _compute_file_digests(run: Run) -> dict[str, str]:
    return {
        name: hashlib.sha256(run.read_bytes(name)).hexdigest()
        for name in (MODEL_FILE, CASES_FILE)
    }
