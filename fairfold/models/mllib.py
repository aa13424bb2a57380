"""Adapter for using any probabilistic MLlib classifier as a candidate model."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairfold.functions.columns import nested_literal, quoted
from fairfold.models.base import TrainingSet
from fairfold.operators.encoding import ENCODED_COLUMNS
from fairfold.session import map_concurrently
from fairfold.sources.results import Run


@dataclass(frozen=True)
class SparkEstimator:
    """Wraps an unfitted ``pyspark.ml`` classifier. It uses the same leakage-free encoding as other candidates."""

    estimator: Estimator
    balanced: bool = False

    @classmethod
    def fit_all(
        cls, recipes: Mapping[str, "SparkEstimator"], training: TrainingSet
    ) -> "SparkModels":
        keys = [(fit_no, name) for fit_no in training.widths for name in recipes]
        models = map_concurrently(
            training.stored.sparkSession,
            lambda key: recipes[key[1]].fit(training, key[0]),
            keys,
        )
        return SparkModels(
            dict(zip(keys, models)), _get_feature_shapes(training), training.n_classes
        )

    def fit(self, training: TrainingSet, fit_no: int) -> Model:
        train_df = _assemble_feature_vectors(
            training.rows, _get_feature_shapes(training), fit_no
        )
        estimator = (
            self.estimator.copy().setFeaturesCol("_features").setLabelCol("label")
        )
        if self.balanced:
            weights = nested_literal(
                training.class_weights(fit_no, balanced=True).tolist(), "array<double>"
            )
            train_df = train_df.withColumn("_weight", F.get(weights, "label"))
            estimator.setWeightCol("_weight")
        model = estimator.fit(train_df)
        return (
            model.setProbabilityCol("_chances")
            .setRawPredictionCol("_raw")
            .setPredictionCol("_class")
        )


@dataclass(frozen=True)
class SparkModels:
    """One MLlib model per fit and candidate. ``shapes`` holds each fit's numeric and indicator feature counts."""

    models: Mapping[tuple[int, str], Model]
    shapes: Mapping[int, Sequence[int]]
    n_classes: int

    def predict(self, encoded: DataFrame) -> DataFrame:
        passthrough_cols = [
            quoted(name) for name in encoded.columns if name not in ENCODED_COLUMNS
        ]
        # Pad with zeros: a model trained without the highest class labels returns a shorter probability vector.
        padded = F.concat(
            vector_to_array("_chances"), F.array_repeat(F.lit(0.0), self.n_classes)
        )
        scored_dfs = (
            model.transform(
                _assemble_feature_vectors(encoded, self.shapes, fit_no)
            ).select(
                *passthrough_cols,
                F.lit(name).alias("model_name"),
                F.slice(padded, 1, self.n_classes).alias("probabilities")
            )
            for (fit_no, name), model in self.models.items()
        )
        return reduce(DataFrame.unionByName, scored_dfs)

    def save(self, run: Run) -> None:
        metadata = {
            "keys": list(self.models),
            "shapes": list(self.shapes.items()),
            "n_classes": self.n_classes,
        }
        run.write_json("index.json", metadata)
        PipelineModel(list(self.models.values())).save(run.path("models"))

    @classmethod
    def load(cls, run: Run) -> "SparkModels":
        metadata = run.read_json("index.json")
        models = PipelineModel.load(run.path("models")).stages
        return cls(
            dict(zip(map(tuple, metadata["keys"]), models)),
            dict(metadata["shapes"]),
            metadata["n_classes"],
        )


def _get_feature_shapes(training: TrainingSet) -> dict[int, tuple[int, int]]:
    return {
        fit_no: (training.widths[fit_no] - sum(counts), sum(counts))
        for fit_no, counts in training.level_counts.items()
    }


def _assemble_feature_vectors(
    encoded: DataFrame, shapes: Mapping[int, Sequence[int]], fit_no: int
) -> DataFrame:
    """Return one fit's rows with ``_features``. Indicators stay sparse, so row size does not grow with cardinality."""
    n_numeric, n_indicators = shapes[fit_no]
    numeric_vector = array_to_vector("numeric_values").alias(
        "_numbers", metadata={"ml_attr": {"num_attrs": n_numeric}}
    )
    df = encoded.filter(F.col("fit_no") == fit_no).select("*", numeric_vector)
    if not n_indicators:
        return df.withColumnRenamed("_numbers", "_features")
    one_hot_encoder = CountVectorizerModel.from_vocabulary(
        list(map(str, range(n_indicators))), "indicators", "_levels"
    )
    df = one_hot_encoder.transform(
        df.withColumn("indicators", F.col("indicators").cast("array<string>"))
    )
    input_cols = ["_numbers", "_levels"] if n_numeric else ["_levels"]
    return VectorAssembler(inputCols=input_cols, outputCol="_features").transform(df)
