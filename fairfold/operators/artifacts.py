"""JSON format, validation and comparison of portable softmax classifiers."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairfold.functions.columns import nested_literal, named_exprs
from fairfold.functions.formulas import is_finite
from fairfold.functions.json_documents import (
    TOLERANCE,
    as_number,
    as_text,
    is_object,
    member,
    parse_document,
)

SCHEMA_VERSION = 1

ARTIFACT_SCHEMA = """
    training_rows double,
    classes array<string>,
    transformed_features array<string>,
    classifier struct<coefficients array<array<double>>, intercepts array<double>>,
    preprocessing struct<
        numeric_features array<string>, imputer_statistics array<double>,
        scaler_mean array<double>, scaler_scale array<double>,
        categorical_features array<string>, categorical_options array<array<string>>>,
    inputs struct<
        numeric array<struct<
            name string, label string, unit string, step double, default double,
            observed_min double, observed_median double, observed_max double>>,
        categorical array<struct<name string, label string, default string>>>
"""


@dataclass(frozen=True)
class ModelFormat:
    """Specification of a portable model family: artifact id, class count, and form metadata per input, in order."""

    artifact_id: str
    n_classes: int
    numeric: Mapping[str, Mapping[str, Any]]
    categorical: Mapping[str, Mapping[str, Any]]

    @property
    def inputs(self) -> list[str]:
        return [*self.numeric, *self.categorical]


def validate_artifacts(artifacts_df: DataFrame, model_format: ModelFormat) -> DataFrame:
    """Replace the JSON ``artifact`` with ``status`` (first failed check, or 'ok') and ``model`` (null if invalid)."""

    def get_array(path: str) -> str:
        return member("document", path, "array<variant>")

    def all_finite(values: str) -> str:
        return f"forall({values}, item -> {is_finite(as_number('item'))})"

    def matches_names(path: str, names: Sequence[str]) -> str:
        return f"transform({get_array(path)}, item -> {as_text('item')}) = array({', '.join(map(repr, names))})"

    n_features = f"array_size({get_array('transformed_features')})"
    statistics = ["imputer_statistics", "scaler_mean", "scaler_scale"]
    numeric_paths = [
        *(f"preprocessing.{name}" for name in statistics),
        "classifier.intercepts",
    ]
    coefficients = member(
        "document", "classifier.coefficients", "array<array<variant>>"
    )
    checks = {
        "not_object": is_object("document"),
        "identity": f"""{as_number(member('document', 'schema_version'))} = {SCHEMA_VERSION}
            AND {as_text(member('document', 'artifact_id'))} = {model_format.artifact_id!r}""",
        "classes": f"array_size({get_array('classes')}) = {model_format.n_classes}",
        "feature_order": f"""{matches_names('preprocessing.numeric_features', model_format.numeric)}
            AND {matches_names('preprocessing.categorical_features', model_format.categorical)}""",
        "features": f"{n_features} >= {len(model_format.inputs)}",
        "not_finite": " AND ".join(
            all_finite(get_array(path)) for path in numeric_paths
        ),
        "coefficients": f"""array_size({coefficients}) = {model_format.n_classes}
            AND forall({coefficients}, line -> array_size(line) = {n_features} AND {all_finite('line')})""",
    }
    when_clauses = " ".join(
        f"WHEN ({condition}) IS NOT TRUE THEN '{status}'"
        for status, condition in checks.items()
    )
    return (
        artifacts_df.withColumn("document", parse_document("artifact"))
        .withColumn("status", F.expr(f"CASE {when_clauses} ELSE 'ok' END"))
        .withColumn(
            "model",
            F.from_json(
                F.expr("if(status = 'ok', to_json(document), NULL)"), ARTIFACT_SCHEMA
            ),
        )
        .drop("artifact", "document")
    )


def compare_with_artifact(
    validated_df: DataFrame, artifact: Mapping[str, Any], tolerance: float = TOLERANCE
) -> DataFrame:
    """Compare each valid model with a reference artifact. Differences within the tolerance are reported as 0."""

    def max_abs_diff(template: str) -> str:
        max_diff = f"array_max(zip_with({template.format('model')}, {template.format('other')}, (a, b) -> abs(a - b)))"
        return f"if({max_diff} <= double({tolerance}), 0D, {max_diff})"

    statistics_template = """concat(
        {0}.preprocessing.imputer_statistics, {0}.preprocessing.scaler_mean, {0}.preprocessing.scaler_scale,
        sort_array({0}.inputs.numeric).observed_min, sort_array({0}.inputs.numeric).observed_max)"""
    weights_template = (
        "concat(flatten({0}.classifier.coefficients), {0}.classifier.intercepts)"
    )
    return (
        validated_df.filter("status = 'ok'")
        .withColumn("other", nested_literal(artifact, ARTIFACT_SCHEMA))
        .select(
            "*",
            *named_exprs(
                same_rows="model.training_rows <=> other.training_rows",
                same_layout="""model.classes <=> other.classes
                    AND model.transformed_features <=> other.transformed_features""",
                statistic_gap=max_abs_diff(statistics_template),
                coefficient_gap=f"if(same_layout, {max_abs_diff(weights_template)}, NULL)",
                verified="same_rows AND same_layout AND statistic_gap = 0 AND coefficient_gap = 0",
            ),
        )
        .drop("status", "model", "other")
    )
