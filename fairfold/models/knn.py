"""Exact k-nearest neighbours classification with unweighted voting."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairfold.functions.columns import nested_literal
from fairfold.models.base import TrainingSet, with_dense_features
from fairfold.operators.neighbours import find_nearest_neighbours
from fairfold.sources.results import Run


@dataclass(frozen=True)
class Neighbours:
    """Predicts class frequencies among the ``k`` nearest training rows, breaking distance ties by smallest id."""

    k: int = 5

    def __post_init__(self) -> None:
        if self.k < 1:
            raise ValueError("k must be at least 1")

    @classmethod
    def fit_all(
        cls, recipes: Mapping[str, "Neighbours"], training: TrainingSet
    ) -> "NeighbourModels":
        ks = {name: recipe.k for name, recipe in recipes.items()}
        return NeighbourModels(ks, training.rows, training.widths, training.n_classes)


@dataclass(frozen=True)
class NeighbourModels:
    """Fitted k-NN models that store the training rows. All candidates share one search for the largest k."""

    ks: Mapping[str, int]
    rows: DataFrame
    widths: Mapping[int, int]
    n_classes: int

    def predict(self, encoded: DataFrame) -> DataFrame:
        query_df, train_df = (
            with_dense_features(df, self.widths, "point") for df in (encoded, self.rows)
        )
        candidates = [{"model_name": name, "_k": k} for name, k in self.ks.items()]
        probability_sql = (
            "(size(_voters) - size(array_remove(_voters, class_no))) / size(_voters)"
        )
        return (
            find_nearest_neighbours(query_df, train_df, max(self.ks.values()))
            .select(
                "*",
                F.inline(
                    nested_literal(
                        candidates, "array<struct<model_name string, _k int>>"
                    )
                ),
            )
            .selectExpr(
                "* EXCEPT (neighbours, _k)", "slice(neighbours.label, 1, _k) AS _voters"
            )
            .selectExpr(
                "* EXCEPT (_voters)",
                f"transform(sequence(0, {self.n_classes - 1}), class_no -> {probability_sql}) AS probabilities",
            )
        )

    def save(self, run: Run) -> None:
        run.write_json(
            "index.json",
            {
                "ks": self.ks,
                "widths": list(self.widths.items()),
                "n_classes": self.n_classes,
            },
        )
        run.write("rows", self.rows)

    @classmethod
    def load(cls, run: Run) -> "NeighbourModels":
        metadata = run.read_json("index.json")
        return cls(
            metadata["ks"],
            run.read("rows"),
            dict(metadata["widths"]),
            metadata["n_classes"],
        )
