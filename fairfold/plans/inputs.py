"""Views of the input tables shared by multiple jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairfold.operators.cleaning import (
    cast_to_categorical,
    drop_incomplete,
    equality_indicator,
)
from fairfold.operators.lookup import collect_bounded, create_local_df
from fairfold.sources.tables import (
    BIRD_COLUMNS,
    MATRIX_CATALOG,
    MATRIX_SAMPLES,
    SPECIMENS,
    to_ddl,
)

# Values used in the call records for a missing string, a positive response, and "never called in an earlier campaign".
UNKNOWN_TOKEN = "unknown"
POSITIVE_LABEL = "yes"
NEVER_CALLED_SENTINEL = 999

MAX_DATASETS = 1000


def with_target(calls: DataFrame) -> DataFrame:
    """Add a ``target`` column: 1 if the call's ``y`` is exactly 'yes', otherwise 0."""
    return calls.withColumn("target", equality_indicator("y", POSITIVE_LABEL))


def read_complete_specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the specimens with no missing species or features, casting the survey year to categorical."""
    return cast_to_categorical(
        drop_incomplete(SPECIMENS.read(spark, data_dir), list(BIRD_COLUMNS)),
        ["survey_year"],
    )


def read_dataset_samples(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Read all samples of one numeric dataset."""
    return MATRIX_SAMPLES.read(spark, data_dir).filter(F.col("dataset") == dataset)


class DatasetCatalog:
    """Lookup of each numeric dataset's task, feature names and class names, limited to ``MAX_DATASETS`` entries."""

    def __init__(self, spark: SparkSession, data_dir: str):
        entries = collect_bounded(
            MATRIX_CATALOG.read(spark, data_dir), "datasets", MAX_DATASETS
        )
        self._tasks = {entry.dataset: entry.task for entry in entries}
        self._table = create_local_df(spark, entries, to_ddl(MATRIX_CATALOG.columns))

    def datasets(self, task: str) -> list[str]:
        return [
            dataset
            for dataset, dataset_task in self._tasks.items()
            if dataset_task == task
        ]

    def name_classes(
        self, df: DataFrame, code_col: str = "class_code", output: str = "class_name"
    ) -> DataFrame:
        """Add the class name for each class code, or null if the row's ``dataset`` has no such class."""
        return self._look_up(df, output, f"get(class_names, {code_col})")

    def name_features(self, df: DataFrame) -> DataFrame:
        """Add the ``feature_name`` for each ``feature_no``, a 1-based index into the features of the row's ``dataset``."""
        return self._look_up(df, "feature_name", "get(feature_names, feature_no - 1)")

    def _look_up(self, df: DataFrame, output: str, lookup_expr: str) -> DataFrame:
        joined_df = df.join(F.broadcast(self._table), "dataset", "left")
        return joined_df.selectExpr(*df.columns, f"{lookup_expr} AS {output}")
