"""Shared vector utilities for the embedding operators."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, forall, lit


def is_finite_vector(vector: Column) -> Column:
    """Check that an array is non-null and has no null, NaN or infinite elements. Never returns null."""
    all_finite = forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return coalesce(all_finite, lit(False))


def l2_normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm in float64, regardless of magnitude. Zero rows are unchanged."""
    scaled = scale_rows_by_max_abs(matrix)
    norms = np.linalg.norm(scaled, axis=1, keepdims=True)
    return scaled / np.where(norms > 0, norms, 1)


def scale_rows_by_max_abs(matrix: np.ndarray) -> np.ndarray:
    """Scale each row's maximum absolute value into [0.5, 1), using a power of two to avoid rounding."""
    matrix = matrix.astype(np.float64)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, initial=0, keepdims=True))
    return np.ldexp(matrix, -exponents)
