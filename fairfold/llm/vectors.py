"""Embedding validation and normalization for cosine similarity."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairfold.llm.corpus import materialize_stage

IS_VALID_EMBEDDING_SQL = """forall(embedding, x -> coalesce(abs(x) < double('inf'), false)) AND exists(embedding, x -> x != 0)"""


def validate_vectors(df: DataFrame) -> DataFrame:
    """Materialize one row per non-null ``vec_id``, with a null ``embedding`` if the id has no valid vector.

    A vector is invalid if it is empty, all zeros, or contains a null, NaN or infinity. If an id has several valid
    vectors, the first in sort order is kept.
    """
    is_float32 = dict(df.select("embedding").dtypes)["embedding"] == "array<float>"
    typed_df = df.select(
        F.col("vec_id").cast("bigint"),
        F.col("embedding").cast("array<float>" if is_float32 else "array<double>"),
    )
    min_valid_embedding = F.expr(
        f"min(if({IS_VALID_EMBEDDING_SQL}, embedding, NULL)) AS embedding"
    )
    return materialize_stage(
        typed_df.filter("vec_id IS NOT NULL").groupBy("vec_id").agg(min_valid_embedding)
    )


def rescale_rows(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows as float64, scaled by powers of two to avoid overflow when squared, and their L2 norms."""
    vectors = vectors.astype(np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.sqrt((vectors * vectors).sum(axis=1))


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Return the L2-normalized rows as float64."""
    vectors, norms = rescale_rows(vectors)
    return vectors / norms[:, None]
