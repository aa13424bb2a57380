"""Data profiling jobs for exploring the input tables before model selection."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairfold.operators import profiling
from fairfold.plans.inputs import (
    NEVER_CALLED_SENTINEL,
    UNKNOWN_TOKEN,
    DatasetCatalog,
    read_complete_specimens,
)
from fairfold.sources.tables import (
    BIRD_CATEGORICAL_COLUMNS,
    BIRD_COLUMNS,
    CALL_COLUMNS,
    CAMPAIGN_CONTACTS,
    MATRIX_SAMPLES,
    MEASUREMENT_COLUMNS,
    SPECIMENS,
)

__all__ = [
    "feature_matrix_scan",
    "class_balance",
    "class_exemplars",
    "token_counts",
    "null_counts",
    "numeric_ranges",
    "category_levels",
    "describe_columns",
    "approx_campaign_profile",
]


def _explode_features(samples: DataFrame) -> DataFrame:
    exploded_df = samples.selectExpr("* EXCEPT (features)", "posexplode(features)")
    return exploded_df.selectExpr(
        "* EXCEPT (pos, col)", "pos + 1 AS feature_no", "col AS feature_value"
    )


def feature_matrix_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the numeric matrices in long format: one row per sample and feature, with feature and class names."""
    catalog = DatasetCatalog(spark, data_dir)
    samples = catalog.name_classes(MATRIX_SAMPLES.read(spark, data_dir))
    return catalog.name_features(_explode_features(samples)).select(
        "sample_id",
        "feature_no",
        "dataset",
        "feature_name",
        "feature_value",
        "class_name",
        "outcome",
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row counts and proportions per class for the calls, the specimens and every labelled matrix."""
    samples = DatasetCatalog(spark, data_dir).name_classes(
        MATRIX_SAMPLES.read(spark, data_dir)
    )
    sources = [
        samples.selectExpr("dataset AS source_name", "class_name"),
        CAMPAIGN_CONTACTS.read(spark, data_dir, "y").select(
            F.lit(CAMPAIGN_CONTACTS.name), "y"
        ),
        SPECIMENS.read(spark, data_dir, "species").select(
            F.lit(SPECIMENS.name), "species"
        ),
    ]
    return profiling.class_balance(
        reduce(DataFrame.union, sources), "class_name", ["source_name"]
    )


def class_exemplars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first sample of each class in source order."""
    labelled_samples = MATRIX_SAMPLES.read(
        spark, data_dir, "dataset", "class_code", "features"
    ).dropna(subset="class_code")
    first_samples = profiling.first_per_group(
        labelled_samples, "sample_id", ["dataset", "class_code"]
    )
    exemplars = DatasetCatalog(spark, data_dir).name_classes(first_samples)
    return exemplars.select(
        "dataset", "class_code", "class_name", "sample_id", "features"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the string columns of the calls by their count of the missing-value token 'unknown'."""
    string_cols = [
        name for name, sql_type in CALL_COLUMNS.items() if sql_type == "string"
    ]
    counts = profiling.token_counts(
        CAMPAIGN_CONTACTS.read(spark, data_dir, *string_cols), UNKNOWN_TOKEN
    )
    return counts.withColumnRenamed("token_count", "unknown_count")


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and NaN values in every source column of the specimens and the calls."""
    missing_counts = [
        profiling.count_missing_by_column(
            table.read(spark, data_dir, *columns), list(columns)
        ).select(F.lit(table.name).alias("table_name"), "*")
        for table, columns in [
            (SPECIMENS, BIRD_COLUMNS),
            (CAMPAIGN_CONTACTS, CALL_COLUMNS),
        ]
    ]
    return reduce(DataFrame.union, missing_counts)


def numeric_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measurement's range and median among complete specimens, with bounds for input controls."""
    return profiling.numeric_ranges(
        read_complete_specimens(spark, data_dir), MEASUREMENT_COLUMNS
    )


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sorted levels of each categorical feature among complete specimens."""
    return profiling.category_levels(
        read_complete_specimens(spark, data_dir), BIRD_CATEGORICAL_COLUMNS
    )


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of every feature in every matrix."""
    group_cols = ["dataset", "feature_no"]
    feature_values = _explode_features(MATRIX_SAMPLES.read(spark, data_dir))
    stats_df = profiling.describe(feature_values, "feature_value", group_cols).drop(
        "n_missing"
    )
    return (
        DatasetCatalog(spark, data_dir)
        .name_features(stats_df)
        .select(*group_cols, "feature_name", *stats_df.columns[len(group_cols) :])
    )


def approx_campaign_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric columns of the calls with approximate quartiles, treating the pdays sentinel 999 as null."""
    numeric_cols = [
        name for name, sql_type in CALL_COLUMNS.items() if sql_type != "string"
    ]
    calls = CAMPAIGN_CONTACTS.read(spark, data_dir, *numeric_cols)
    return profiling.approximate_profile(
        calls.withColumn("pdays", F.nullif("pdays", F.lit(NEVER_CALLED_SENTINEL))),
        numeric_cols,
    )
