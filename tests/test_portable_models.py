import hashlib
import itertools
import json
import math
from pathlib import Path

import numpy as np
import pytest

from fairfold.errors import VerificationError
from fairfold.models import export
from fairfold.operators.artifacts import validate_artifacts
from fairfold.operators.lookup import create_local_df
from fairfold.operators.scoring import PortableModels
from fairfold.plans import portable, species
from fairfold.sources.results import Run, get_latest_run
from fairfold.sources.tables import BIRD_CATEGORICAL_COLUMNS, MEASUREMENT_COLUMNS
from fairfold.streaming.jobs import stream_input_monitor, stream_score_upsert
from tests import brute_force
from tests.support import assert_same_rows, read_pandas_table, records


class ReferencePrediction:
    """Expected prediction for a single request, computed with dense vectors."""

    def __init__(self, model: dict | None, request: dict):
        self.request, self.status = request, "no_model"
        if model is None:
            return
        numeric = model["inputs"]["numeric"]
        categorical = model["inputs"]["categorical"]
        measurements = np.array([request[name] for name in MEASUREMENT_COLUMNS], float)
        self.problems = [
            (spec["name"], f"{spec['label']} must be a finite number.")
            for spec, value in zip(numeric, measurements)
            if not math.isfinite(value)
        ]
        self.problems += [
            (spec["name"], f"{spec['label']} is not a supported category.")
            for spec in categorical
            if request[spec["name"]] not in spec["options"]
        ]
        self.status = "bad_input" if self.problems else "ok"
        if self.problems:
            return
        scaled = (measurements - model["preprocessing"]["scaler_mean"]) / model[
            "preprocessing"
        ]["scaler_scale"]
        encoded = [
            *scaled,
            *(
                request[spec["name"]] == option
                for spec in categorical
                for option in spec["options"]
            ),
        ]
        terms = np.array(model["classifier"]["coefficients"]) * encoded
        self.classes = model["classes"]
        self.logits = (terms.sum(axis=1) + model["classifier"]["intercepts"]).tolist()
        self.chances = brute_force.softmax(np.array(self.logits)).tolist()
        self.order = np.argsort(np.negative(self.chances), kind="stable")
        self.species, self.chance = self.classes[self.order[0]], max(self.chances)
        feature_names = [
            name.partition("__")[2] for name in model["transformed_features"]
        ]
        self.top = sorted(
            zip(feature_names, terms[self.order[0]].tolist()),
            key=lambda term: -abs(term[1]),
        )[:5]
        self.outside = [
            spec
            for spec in numeric
            if not spec["observed_min"] <= request[spec["name"]] <= spec["observed_max"]
        ]


@pytest.fixture(scope="module")
def models(spark, data_dir):
    valid_ids = {
        row.model_id
        for row in portable.artifact_validation(spark, data_dir).collect()
        if row.status == "ok"
    }
    return {
        row["model_id"]: json.loads(row["artifact"])
        for row in records(data_dir, "model_artifacts")
        if row["model_id"] in valid_ids
    }


@pytest.fixture(scope="module")
def outcomes(data_dir, models):
    return {
        row["request_id"]: ReferencePrediction(models.get(row["model_id"]), row)
        for row in records(data_dir, "score_requests")
    }


@pytest.fixture(scope="module")
def scored(outcomes):
    return {
        request_id: outcome
        for request_id, outcome in outcomes.items()
        if outcome.status == "ok"
    }


@pytest.fixture(scope="module")
def exported(spark, data_dir, tmp_path_factory):
    export_dir = str(tmp_path_factory.mktemp("export"))
    return export_dir, portable.model_export(spark, data_dir, export_dir).toPandas()


def test_artifact_validation_reports_first_error(spark, models):
    # The malformed artifacts below are synthetic test data.
    valid_artifact = models[max(models)]

    def dump_with_override(path: str, value) -> str:
        artifact = json.loads(json.dumps(valid_artifact))
        section, _, key = path.rpartition(".")
        (artifact[section] if section else artifact)[key] = value
        return json.dumps(artifact)

    coefficients = valid_artifact["classifier"]["coefficients"]
    cases = [
        ("ok", dump_with_override("schema_version", 1.0)),
        ("ok", '{"schema_version": 2, ' + json.dumps(valid_artifact)[1:]),
        *(
            ("not_object", text)
            for text in (
                None,
                "",
                "[]",
                "null",
                json.dumps(valid_artifact) + "x",
                dump_with_override("extra", math.nan),
            )
        ),
        *(
            ("identity", dump_with_override("schema_version", version))
            for version in ("1", True, 2, None)
        ),
        ("classes", dump_with_override("classes", "abc")),
        (
            "feature_order",
            dump_with_override(
                "preprocessing.numeric_features", MEASUREMENT_COLUMNS[::-1]
            ),
        ),
        ("feature_order", dump_with_override("preprocessing", [])),
        ("features", dump_with_override("transformed_features", "seven letters")),
        *(
            ("not_finite", dump_with_override("classifier.intercepts", [0, 0, invalid]))
            for invalid in (None, "1", True, [1])
        ),
        (
            "not_finite",
            dump_with_override("preprocessing.scaler_mean", [123456]).replace(
                "123456", "1e999"
            ),
        ),
        *(
            ("coefficients", dump_with_override("classifier.coefficients", invalid))
            for invalid in (
                coefficients[:2],
                [*coefficients[:2], [1]],
                [1, 2, 3],
                [*coefficients[:2], None],
            )
        ),
    ]
    artifacts_df = create_local_df(spark, cases, "expected string, artifact string")
    statuses = (
        validate_artifacts(artifacts_df, portable.SPECIES_FORMAT)
        .select("expected", "status")
        .collect()
    )
    assert [row.status for row in statuses] == [row.expected for row in statuses]


def test_batch_scores(spark, data_dir, outcomes):
    expected = [
        (request_id, outcome.request["model_id"], outcome.status)
        + (
            (outcome.species, *outcome.logits, *outcome.chances, len(outcome.outside))
            if outcome.status == "ok"
            else (None,) * 8
        )
        for request_id, outcome in outcomes.items()
    ]
    assert_same_rows(portable.batch_score(spark, data_dir), expected)


def test_input_validation_errors(spark, data_dir, outcomes):
    rejected = {
        request_id: outcome
        for request_id, outcome in outcomes.items()
        if outcome.status == "bad_input"
    }
    expected = [
        (request_id, *error, i == 0)
        for request_id, outcome in rejected.items()
        for i, error in enumerate(outcome.problems)
    ]
    assert_same_rows(portable.input_validation(spark, data_dir), expected)


def test_range_warnings(spark, data_dir, scored):
    template = "{label} ({unit}) is outside the observed training range of {observed_min:.1f} to {observed_max:.1f}."
    expected = [
        (
            request_id,
            spec["name"],
            outcome.request[spec["name"]],
            spec["observed_min"],
            spec["observed_max"],
            template.format(**spec),
        )
        for request_id, outcome in scored.items()
        for spec in outcome.outside
    ]
    assert_same_rows(portable.range_warnings(spark, data_dir), expected)


@pytest.mark.usefixtures("as_if_large")
def test_ranked_probabilities(spark, data_dir, scored):
    expected = [
        (request_id, outcome.classes[k], outcome.chances[k], rank)
        for request_id, outcome in scored.items()
        for rank, k in enumerate(outcome.order, 1)
    ]
    assert_same_rows(portable.class_probabilities(spark, data_dir), expected)


def test_contributions(spark, data_dir, scored):
    expected = [
        (
            request_id,
            rank,
            outcome.species,
            name,
            contribution,
            "pulls against" if contribution < 0 else "supports",
        )
        for request_id, outcome in scored.items()
        for rank, (name, contribution) in enumerate(outcome.top, 1)
    ]
    assert_same_rows(portable.logit_contributions(spark, data_dir), expected)


def test_boundary_scenarios(spark, data_dir, models):
    cases = portable.boundary_scenarios(spark, data_dir).collect()
    for model_id, model_cases in itertools.groupby(
        sorted(cases), key=lambda case: case.model_id
    ):
        model, model_cases = models[model_id], list(model_cases)
        assert len(model_cases) == 23 + math.prod(
            map(len, model["preprocessing"]["categorical_options"])
        )
        for case in model_cases:
            outcome = ReferencePrediction(model, case.asDict())
            assert_same_rows(
                [case[-4:]],
                [
                    (
                        outcome.species,
                        outcome.chance,
                        len(outcome.outside),
                        outcome.top[0][0],
                    )
                ],
            )
        mass_spec = model["inputs"]["numeric"][-1]
        assert [
            case.body_mass_g
            for case in model_cases
            if case.scenario == "body_mass_g-above"
        ] == [mass_spec["observed_max"] + mass_spec["step"]]
    assert {case.model_id for case in cases} == set(models)


def test_stream_upserts_latest_prediction_per_bird(spark, data_dir, scored):
    sorted_by_time = sorted(
        scored.items(), key=lambda item: (item[1].request["requested_at"], item[0])
    )
    latest = {
        outcome.request["bird_id"]: (
            request_id,
            outcome.request["model_id"],
            outcome.species,
            outcome.chance,
            len(outcome.outside),
        )
        for request_id, outcome in sorted_by_time
    }
    expected = [
        (bird_id, *fields) for bird_id, fields in latest.items() if bird_id is not None
    ]
    assert_same_rows(stream_score_upsert(spark, data_dir), expected)


def test_stream_counts_requests_per_utc_day(spark, data_dir, outcomes):
    by_day_and_model = {}
    for outcome in outcomes.values():
        by_day_and_model.setdefault(
            (outcome.request["requested_at"].date(), outcome.request["model_id"]), []
        ).append(outcome)
    expected = []
    for key, group in by_day_and_model.items():
        counts = [
            sum(outcome.status == status for outcome in group)
            for status in ("no_model", "bad_input", "ok")
        ]
        n_warned = sum(
            outcome.status == "ok" and bool(outcome.outside) for outcome in group
        )
        expected.append(
            (
                *key,
                len(group),
                *counts,
                n_warned,
                n_warned / counts[-1] if counts[-1] else None,
            )
        )
    assert_same_rows(stream_input_monitor(spark, data_dir), expected)


def test_exported_model_converges_to_optimum(data_dir, exported):
    birds = (
        read_pandas_table(data_dir, "specimens")
        .dropna()
        .astype({"survey_year": int})
        .astype({"survey_year": str})
    )
    features = brute_force.encode(
        birds, birds, MEASUREMENT_COLUMNS, BIRD_CATEGORICAL_COLUMNS
    )
    export_pdf = exported[1]
    coefficients = export_pdf.pivot(
        index="class_name", columns="feature_no", values="coefficient"
    )
    intercepts = export_pdf.groupby("class_name").intercept.first().to_numpy()
    probabilities = brute_force.softmax(
        features @ coefficients.to_numpy().T + intercepts
    )
    residuals = probabilities - (
        birds.species.to_numpy()[:, None] == coefficients.index.to_numpy()
    )
    assert (
        np.abs(residuals.T @ features + coefficients.to_numpy()).max() < 1e-8
        and np.abs(residuals.sum(axis=0)).max() < 1e-8
    )
    assert set(export_pdf.training_rows) == {len(birds)}
    assert (
        export_pdf.groupby("feature_no").fill_value.first().dropna().tolist()
        == birds[list(MEASUREMENT_COLUMNS)].median().tolist()
    )


def test_exported_artifact_scores_match_fitted_model(spark, data_dir, exported):
    artifact = get_latest_run(spark, exported[0]).read_json(export.MODEL_FILE)
    requests_df = species.complete_cases(spark, data_dir).selectExpr(
        "*", "bigint(NULL) AS model_id"
    )
    actual_df = PortableModels(
        export.artifact_to_df(spark, artifact), portable.SPECIES_FORMAT
    ).score(requests_df)
    expected_df = species.logistic_multinomial(spark, data_dir).where(
        "was_training AND is_predicted"
    )
    assert_same_rows(
        actual_df.select("specimen_id", "predicted", "probability"),
        expected_df.select("specimen_id", "class_name", "probability"),
        1e-10,
    )


def test_incomplete_specimens_are_scored_with_imputed_values(spark, data_dir, exported):
    birds = read_pandas_table(data_dir, "specimens").sort_values("specimen_id")
    birds["survey_year"] = birds.survey_year.map("{:.0f}".format, na_action="ignore")
    features = brute_force.encode(
        birds.dropna(),
        birds[birds.isna().any(axis=1)],
        MEASUREMENT_COLUMNS,
        BIRD_CATEGORICAL_COLUMNS,
    )
    classifier = get_latest_run(spark, exported[0]).read_json(export.MODEL_FILE)[
        "classifier"
    ]
    expected = brute_force.softmax(
        features @ np.transpose(classifier["coefficients"]) + classifier["intercepts"]
    )
    actual = (
        species.logistic_multinomial(spark, data_dir)
        .where("NOT was_training")
        .toPandas()
    )
    assert len(expected) > 100
    np.testing.assert_allclose(
        actual.pivot(index="specimen_id", columns="class_name", values="probability"),
        expected,
    )


def test_refit_verifies_export_but_not_older_models(spark, data_dir, models, exported):
    report = portable.model_refit_verify(
        spark, data_dir, export_dir=exported[0]
    ).collect()
    assert [tuple(row) for row in report if row.verified is not False] == [
        ("exported", None, True, True, 0.0, 0.0, True)
    ]
    assert {
        row.model_id
        for row in report
        if row.origin == "stored" and row.statistic_gap > 0
    } == set(models)
    assert (
        portable.model_refit_verify(
            spark, "absent", export_dir=exported[0], offline=True
        )
        .first()
        .verified
    )


@pytest.mark.parametrize(
    "changes, is_signed, message",
    [
        ({"tolerance": 1}, False, "digest"),
        ({"artifact_id": "other"}, True, "disagree"),
        ({"cases": {"n_rows": 41}}, True, "fewer than 42"),
        ({}, True, "cases do not match"),
    ],
)
def test_tampered_export_is_rejected(
    spark, exported, tmp_path, changes, is_signed, message
):
    # The tampering below is simulated for this test.
    (run_dir,) = Path(exported[0]).glob("run-*")
    files = {file.name: file.read_bytes() for file in run_dir.glob("*.json")}
    files["cases.json"] = json.dumps(json.loads(files["cases.json"]) | changes).encode()
    if is_signed:
        provenance = json.loads(files["provenance.json"])
        provenance["sha256"]["cases.json"] = hashlib.sha256(
            files["cases.json"]
        ).hexdigest()
        files["provenance.json"] = json.dumps(provenance).encode()
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    lines = b"".join(part.read_bytes() for part in run_dir.glob("cases/part-*"))
    (tmp_path / "cases").write_bytes(
        lines.replace(b"supports", b"pulls against", 0 if changes else 1)
    )
    with pytest.raises(VerificationError, match=message):
        export.read_export(Run(spark, str(tmp_path)))


def test_export_trained_on_different_data_is_stale(spark, small_data_dir, exported):
    with pytest.raises(VerificationError, match="stale"):
        portable.model_refit_verify(spark, small_data_dir, export_dir=exported[0])
