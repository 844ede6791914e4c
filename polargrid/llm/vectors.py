"""Shared helpers for embedding operators: vector validation, NumPy conversion and normalization."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from polargrid.functions.sql import literal

_IS_FINITE = f"forall(embedding, x -> coalesce(abs(x) < {literal(math.inf)}, false))"
# False for a vector that is null, empty or zero, or has a component that is null or not finite.
IS_USABLE = f"coalesce({_IS_FINITE} AND exists(embedding, x -> x != 0), false)"


def cast_vectors(vectors: DataFrame) -> DataFrame:
    """Select only ``vec_id`` and ``embedding``, cast to ``bigint`` and ``array<double>``."""
    return vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS embedding"
    )


def to_matrix(list_array: pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length Arrow lists to a matrix with one row per list."""
    return list_array.combine_chunks().flatten().to_numpy().reshape(len(list_array), -1)


def rescale_by_power_of_two(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two so its largest component is near 1. This introduces no rounding error."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Normalize each vector to unit length, avoiding overflow and underflow for very large or small components."""
    scaled = rescale_by_power_of_two(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
