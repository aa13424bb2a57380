"""Invertible standardization of array columns, fitted per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairfold.functions.columns import named_exprs, quoted
from fairfold.operators.lookup import LookupTable


class Scaler:
    """Standardize each element of an array column using its mean and population standard deviation.

    Constant features use a standard deviation of 1. ``statistics`` has one row per group in ``by``, with a
    ``scaling`` column holding an array of ``(mean, deviation)``.
    """

    def __init__(self, statistics: DataFrame, by: Sequence[str] = ()):
        self._lookup = LookupTable(statistics, by)
        self.statistics = self._lookup.table

    @classmethod
    def fit(cls, df: DataFrame, features_col: str, by: Sequence[str] = ()) -> "Scaler":
        is_constant = "min(col) = max(col)"
        stats_sql = f"""struct(if({is_constant}, min(col), avg(col)) AS mean,
                           if({is_constant}, 1D, stddev_pop(col)) AS deviation)"""
        stats_df = (
            df.select(*by, F.posexplode(quoted(features_col)))
            .groupBy(*by, "pos")
            .agg(*named_exprs(entry=stats_sql))
        )
        return cls(
            stats_df.groupBy(*by).agg(
                *named_exprs(
                    scaling="sort_array(collect_list(struct(pos, entry))).entry"
                )
            ),
            by,
        )

    def transform(self, df: DataFrame, features_col: str, output_col: str) -> DataFrame:
        """Standardize an array column and add the result as ``output_col``."""
        return self._apply(df, features_col, output_col, "(x - s.mean) / s.deviation")

    def inverse(self, df: DataFrame, scaled_col: str, output_col: str) -> DataFrame:
        """Convert a standardized array column back to its original units and add the result as ``output_col``."""
        return self._apply(df, scaled_col, output_col, "x * s.deviation + s.mean")

    def _apply(
        self, df: DataFrame, input_col: str, output_col: str, element_sql: str
    ) -> DataFrame:
        output_expr = F.expr(
            f"zip_with({quoted(input_col)}, scaling, (x, s) -> {element_sql})"
        )
        return (
            self._lookup.attach(df).withColumn(output_col, output_expr).drop("scaling")
        )
