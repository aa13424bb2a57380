"""Feature crosses: categorical columns with one level per combination of their input columns' levels."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairfold.functions.columns import column, named_exprs
from fairfold.operators.cleaning import require_columns
from fairfold.operators.profiling import stack_columns
from fairfold.sources.results import Run

SEPARATOR = "|"


@dataclass(frozen=True)
class Crossing:
    """A feature cross with output column ``name``. ``fills`` maps each input column to its imputation value."""

    name: str
    fills: Mapping[str, str | None]

    @classmethod
    def fit(
        cls, train_df: DataFrame, name: str, input_cols: Sequence[str]
    ) -> "Crossing":
        """Learn each input column's mode from the training data only, breaking ties by the smallest value."""
        require_columns(train_df, input_cols, "the training table")
        counts_df = (
            stack_columns(train_df, input_cols, "string")
            .na.drop()
            .groupBy("feature_name", "value")
            .count()
        )
        modes = dict(
            counts_df.groupBy("feature_name")
            .agg(*named_exprs(mode="min(struct(-count, value)).value"))
            .collect()
        )
        return cls(name, {col: modes.get(col) for col in input_cols})

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the crossed column. It is null only where an input is null and has no imputation value."""
        first, *others = (
            F.coalesce(column(col).cast("string"), F.lit(fill))
            for col, fill in self.fills.items()
        )
        return df.withColumn(
            self.name,
            F.concat(first, *(F.concat(F.lit(SEPARATOR), col) for col in others)),
        )

    def save(self, run: Run) -> None:
        run.write_json(
            "crossing.json", {"name": self.name, "fills": list(self.fills.items())}
        )

    @classmethod
    def load(cls, run: Run) -> "Crossing":
        saved = run.read_json("crossing.json")
        return cls(saved["name"], dict(saved["fills"]))
