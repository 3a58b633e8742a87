"""Normalize and sample vectors for similarity search."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from reelrank.functions.arrays import to_matrix


def normalize_factors(factors: DataFrame, id_column: str) -> DataFrame:
    """L2-normalize ``features`` into ``vector`` so that dot products equal cosine similarities.

    Zero vectors cannot be normalized and are dropped.
    """
    norm_expr = (
        "sqrt(aggregate(features, 0D, (total, x) -> total + CAST(x AS DOUBLE) * x))"
    )
    repeated_norm_expr = f"array_repeat({norm_expr}, size(features))"
    return factors.filter(
        "array_min(features) != 0 OR array_max(features) != 0"
    ).selectExpr(
        id_column,
        f"zip_with(features, {repeated_norm_expr}, (x, norm) -> try_divide(x, norm)) AS vector",
    )


def sample_vectors(
    df: DataFrame, id_column: str, vector_column: str, sample_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and vectors of up to ``sample_size`` rows, sampled deterministically by id hash."""
    hash_ordered = df.select(id_column, vector_column).orderBy(
        xxhash64(id_column), id_column
    )
    sample = hash_ordered.limit(sample_size).toArrow()
    return sample[id_column].to_numpy(), to_matrix(sample[vector_column])
