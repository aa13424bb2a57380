"""Fit named candidate models and their preprocessing, for a single fit or for all folds at once."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
from pyspark.ml.param import Params
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from fairfold.functions.columns import column, named_exprs, quoted
from fairfold.functions.vectors import argmax
from fairfold.models.base import Models, Recipe, TrainingSet
from fairfold.models.forest import ForestModels
from fairfold.models.knn import NeighbourModels
from fairfold.models.logistic import LinearModels
from fairfold.models.mllib import SparkModels
from fairfold.operators.cleaning import require_columns
from fairfold.operators.encoding import (
    ENCODED_COLUMNS,
    ColumnEncoder,
    FeatureRoles,
    VectorEncoder,
    VectorFeatures,
    with_fit_nos,
)
from fairfold.operators.fit_codes import FitCodes, Precoded, explode_fit_nos
from fairfold.operators.lookup import collect_bounded
from fairfold.operators.ordering import DEFAULT_SEED
from fairfold.session import map_concurrently, run_concurrently
from fairfold.sources.results import Run
from fairfold.sources.scratch import materialize, release

Candidates = Mapping[str, Recipe]

SERIALIZABLE_TYPES = (
    ColumnEncoder,
    VectorEncoder,
    LinearModels,
    ForestModels,
    NeighbourModels,
    SparkModels,
)


@dataclass(frozen=True)
class Problem:
    """A classification task. ``key`` uniquely identifies a row; ``classes`` defaults to the training labels."""

    key: str | tuple[str, ...]
    label: str
    features: FeatureRoles | VectorFeatures
    classes: Sequence[int | str] | None = None

    @property
    def key_columns(self) -> list[str]:
        return [self.key] if isinstance(self.key, str) else list(self.key)

    def row_id(self, df: DataFrame) -> Column:
        """Return the ID used to seed sampling and break ties: the key if it is a single integer, otherwise its hash."""
        key_cols = list(map(column, self.key_columns))
        is_integer_key = len(key_cols) == 1 and isinstance(
            df.schema[self.key_columns[0]].dataType, IntegralType
        )
        return key_cols[0].cast("bigint") if is_integer_key else F.xxhash64(*key_cols)

    def class_labels(self) -> Column:
        return F.array(*map(F.lit, self.classes))


@dataclass(frozen=True)
class Fitted:
    """Fitted candidate models together with their fitted preprocessing."""

    problem: Problem
    encoder: ColumnEncoder | VectorEncoder
    families: Sequence[Models]
    parameters: Mapping[str, str]

    def encode(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return the key, ``fit_no``, label (as ``actual``, if present), ``keep`` columns and encoded features."""
        label = self.problem.label
        actual = [f"{quoted(label)} AS actual"] if label in df.columns else []
        passthrough_cols = map(
            quoted, dict.fromkeys(["fit_no", *self.problem.key_columns, *keep])
        )
        return self.encoder.transform(_with_fit_no(df)).selectExpr(
            *passthrough_cols, *actual, *ENCODED_COLUMNS
        )

    def predict_encoded(self, encoded_df: DataFrame) -> DataFrame:
        """Return one row per input row and candidate, with ``model_name``, ``probabilities`` and ``predicted``."""
        scored_dfs = map_concurrently(
            encoded_df.sparkSession,
            lambda family: family.predict(encoded_df),
            self.families,
        )
        return self.with_predicted(reduce(DataFrame.unionByName, scored_dfs))

    def with_predicted(self, scored_df: DataFrame) -> DataFrame:
        """Add ``predicted``, the class at the argmax of ``probabilities``. Ties resolve to the first class."""
        return scored_df.withColumn(
            "predicted",
            F.get(self.problem.class_labels(), F.expr(argmax("probabilities"))),
        )

    def predict(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Encode and score raw rows, using the models for each row's ``fit_no``."""
        return self.predict_encoded(self.encode(df, keep))

    def per_class(self, predictions: DataFrame) -> DataFrame:
        """Explode each prediction into one row per ``class``, with its ``probability``."""
        entries = F.arrays_zip(
            self.problem.class_labels().alias("class"),
            F.col("probabilities").alias("probability"),
        )
        return predictions.select("*", F.inline(entries)).drop("probabilities")

    def save(self, run: Run) -> None:
        """Write the models, preprocessing and parameters to a new directory."""
        components = {
            "encoder": self.encoder,
            **{f"family_{i}": family for i, family in enumerate(self.families)},
        }
        map_concurrently(
            run.spark, lambda name: components[name].save(run.section(name)), components
        )
        manifest = {
            "key": self.problem.key_columns,
            "label": self.problem.label,
            "classes": list(self.problem.classes),
            "parameters": self.parameters,
            "parts": [
                [name, type(component).__name__]
                for name, component in components.items()
            ],
        }
        run.write_json("model.json", manifest)

    @classmethod
    def load(cls, run: Run, custom_types: Sequence[type] = ()) -> "Fitted":
        """Load models written by :meth:`save`. ``custom_types`` lists any user-defined model classes they use."""
        manifest = run.read_json("model.json")
        registry = {
            type_.__name__: type_ for type_ in (*SERIALIZABLE_TYPES, *custom_types)
        }
        encoder, *families = (
            registry[type_name].load(run.section(name))
            for name, type_name in manifest["parts"]
        )
        problem = Problem(
            tuple(manifest["key"]),
            manifest["label"],
            encoder.roles,
            tuple(manifest["classes"]),
        )
        return cls(problem, encoder, families, manifest["parameters"])


def fit_candidates(
    train_df: DataFrame,
    problem: Problem,
    candidates: Candidates,
    seed: int = DEFAULT_SEED,
) -> Fitted:
    """Fit the preprocessing and every candidate on the labelled rows, independently for each fit.

    Rows are assigned to fits by a ``fit_nos`` array or a single ``fit_no``. Without either column, all belong to fit 0.
    """
    if not candidates:
        raise ValueError("at least one candidate is needed")
    require_columns(
        train_df,
        [*problem.key_columns, problem.label, *problem.features.columns],
        "the training table",
    )
    spark = train_df.sparkSession
    labelled_df = with_fit_nos(train_df).filter(column(problem.label).isNotNull())

    def fit_encoder() -> tuple[ColumnEncoder | VectorEncoder, FitCodes | None]:
        encoder = problem.features.fit(labelled_df)
        return encoder, encoder.codes()

    # The materialized rows do not depend on per-fit statistics, so they can be prepared while the encoder is fitted.
    (problem, counts, stored_df), (encoder, encodings) = run_concurrently(
        spark, lambda: _prepare_training_rows(labelled_df, problem), fit_encoder
    )
    if encodings is None:
        release(stored_df)
        stored_df = _encode_rows_per_fit(labelled_df, problem, encoder)
        encodings = FitCodes(dict.fromkeys(encoder.widths, Precoded()))
    class_counts = {
        fit_no: np.zeros(len(problem.classes), np.int64) for fit_no in encoder.widths
    }
    for fit_no, label, n_rows in counts:
        class_counts[fit_no][problem.classes.index(label)] = n_rows
    training_set = TrainingSet(
        stored_df, encodings, encoder.widths, encoder.level_counts, class_counts, seed
    )

    specs_by_family: dict[type, dict[str, Recipe]] = {}
    for name, spec in candidates.items():
        specs_by_family.setdefault(type(spec), {})[name] = spec
    families = map_concurrently(
        spark,
        lambda family: family.fit_all(specs_by_family[family], training_set),
        specs_by_family,
    )
    return Fitted(
        problem,
        encoder,
        families,
        {name: repr(spec) for name, spec in candidates.items()},
    )


def describe_model_spec(spec: Recipe) -> dict:
    """Return a candidate's model family and hyperparameters as a JSON-serializable dict."""

    def serialize(value: object) -> object:
        if isinstance(value, Params):
            return {
                type(value).__name__: {
                    param.name: setting
                    for param, setting in value.extractParamMap().items()
                }
            }
        return repr(value)

    return {
        "family": type(spec).__name__,
        **json.loads(json.dumps(vars(spec), default=serialize)),
    }


def _prepare_training_rows(
    df: DataFrame, problem: Problem
) -> tuple[Problem, list[Row], DataFrame]:
    """Return the problem with resolved classes, row counts per fit and label, and the materialized training rows."""
    counts = collect_bounded(
        explode_fit_nos(df).groupBy("fit_no", quoted(problem.label)).count(),
        "pairs of fit and class",
    )
    if not counts:
        raise ValueError("there are no labelled training rows")
    problem = replace(
        problem,
        classes=tuple(problem.classes or sorted({label for _, label, _ in counts})),
    )
    stored_df = df.select(
        "fit_nos",
        *_id_and_label_columns(df, problem),
        *problem.features.stored_columns(),
    )
    return problem, counts, materialize(stored_df)


def _encode_rows_per_fit(
    df: DataFrame, problem: Problem, encoder: ColumnEncoder
) -> DataFrame:
    """Encode each row once per fit using joins. Used when there are too many categorical levels to ship to tasks."""
    encoded_cols = named_exprs(
        fit_nos="array(fit_no)", numbers="numeric_values", level_keys="indicators"
    )
    return materialize(
        encoder.transform(explode_fit_nos(df)).select(
            *_id_and_label_columns(df, problem), *encoded_cols
        )
    )


def _id_and_label_columns(df: DataFrame, problem: Problem) -> list[Column]:
    class_index = (
        F.array_position(problem.class_labels(), column(problem.label)) - 1
    ).cast("int")
    return [problem.row_id(df).alias("row_id"), class_index.alias("label")]


def _with_fit_no(df: DataFrame) -> DataFrame:
    return df if "fit_no" in df.columns else df.withColumn("fit_no", F.lit(0))
