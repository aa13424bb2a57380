"""Tabulate the coefficients of a binary linear classifier, with the name and row count of each categorical level."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairfold.functions.columns import nested_literal, named_exprs
from fairfold.models.candidates import Fitted
from fairfold.operators.lookup import create_local_df


def build_effect_table(
    fitted: Fitted, model_name: str, train_df: DataFrame
) -> DataFrame:
    """Return one row per encoded feature of a single fit, with a 1-based ``feature_no`` and numeric features first.

    Categorical levels have a ``level_name`` and ``level_rows``, their row count in ``train_df`` after imputation. Every
    row has the ``feature_name``, the ``coefficient`` for the log odds of the second class, and the model's
    ``intercept``.
    """
    spark = train_df.sparkSession
    encoder = fitted.encoder
    roles = fitted.problem.features
    *coefficients, intercept = (
        np.diff(fitted.families[0].weights[0][model_name], axis=0).ravel().tolist()
    )
    effects = pa.table(
        {
            "feature_no": np.arange(len(coefficients), dtype=np.int32) + 1,
            "coefficient": coefficients,
        }
    )

    numeric_rows = [
        (feature_no, feature, None, None)
        for feature_no, feature in enumerate(roles.numeric, start=1)
    ]
    features_df = create_local_df(
        spark,
        numeric_rows,
        "feature_no int, feature_name string, level_name string, level_rows bigint",
    )
    if roles.categorical:
        offsets = {
            entry["feature_name"]: entry["first_indicator"]
            for entry in encoder.entries(0, roles.categorical)
        }
        indicator = nested_literal(offsets, "map<string, int>")[
            F.col("feature_name")
        ] + F.col("level_no")
        # With plain explode, Spark adds a filter for empty arrays that re-evaluates the encoding for every row.
        counts_df = (
            fitted.encode(train_df)
            .selectExpr("explode_outer(indicators) indicator")
            .groupBy("indicator")
            .count()
        )
        levels_df = encoder.levels.withColumn("indicator", indicator).join(
            counts_df, "indicator"
        )
        features_df = features_df.union(
            levels_df.select(
                *named_exprs(feature_no=f"{len(numeric_rows) + 1} + indicator"),
                "feature_name",
                "level_text",
                "count",
            )
        )
    return features_df.join(spark.createDataFrame(effects), "feature_no").withColumn(
        "intercept", F.lit(intercept)
    )
