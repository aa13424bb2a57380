"""Expressions on ``array<double>`` columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairfold.functions.columns import quoted


def affine_transform(values: Column, weights: Column, intercept: Column) -> Column:
    """Return the intercept plus the dot product, summed in array order so that results are deterministic."""
    return F.aggregate(
        F.zip_with(values, weights, lambda x, weight: x * weight),
        intercept,
        lambda acc, x: acc + x,
    )


def with_softmax(df: DataFrame, logits_col: str, n_classes: int) -> DataFrame:
    """Replace the logits column with softmax ``probabilities``, subtracting the max logit to avoid overflow."""
    exp_terms = [
        f"exp({quoted(logits_col)}[{k}] - array_max({quoted(logits_col)}))"
        for k in range(n_classes)
    ]
    probabilities = ", ".join(f"{term} / _total_weight" for term in exp_terms)
    return df.selectExpr("*", f"{' + '.join(exp_terms)} AS _total_weight").selectExpr(
        f"* EXCEPT ({quoted(logits_col)}, _total_weight)",
        f"array({probabilities}) AS probabilities",
    )


def polynomial_terms(features_col: str) -> Column:
    """Return the features followed by all degree-2 products ``x[i] * x[j]`` with ``i <= j``, ordered by i, then j."""
    values = quoted(features_col)
    products = f"transform({values}, (x, i) -> transform(slice({values}, i + 1, size({values})), y -> x * y))"
    return F.expr(f"concat({values}, flatten({products}))")


def argmax(values: str) -> str:
    """Return SQL for the 0-based index of the maximum element. Ties resolve to the first occurrence."""
    return f"int(array_position({values}, array_max({values})) - 1)"
