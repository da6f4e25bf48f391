"""Shared helpers for embedding operators: vector validation and executor-side NumPy operations."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, exists, forall, lit, size


def is_valid_vector(vector: Column) -> Column:
    """Return false (never null) if the vector is null, all zeros, or has a null or non-finite component."""
    all_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return coalesce(all_finite & exists(vector, lambda value: value != 0), lit(False))


@dataclass(frozen=True)
class VectorSpace:
    """The most common dimension among a table's valid vectors (the largest wins ties) and its vector count."""

    dimensions: int
    vectors: int

    @staticmethod
    def of(df: DataFrame, vector: Column) -> VectorSpace:
        length_counts_df = (
            df.filter(is_valid_vector(vector))
            .groupBy(size(vector).alias("length"))
            .count()
        )
        return VectorSpace(
            *(length_counts_df.orderBy(desc("count"), desc("length")).first() or (1, 0))
        )

    def holds(self, vector: Column) -> Column:
        return is_valid_vector(vector) & (size(vector) == self.dimensions)


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix with one row per vector."""
    return np.asarray(pc.list_flatten(vectors), np.float64).reshape(-1, dimensions)


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Scale non-zero rows to unit L2 norm, avoiding overflow and underflow for extreme values."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def paired_dot_products(
    left: np.ndarray,
    right: np.ndarray,
    left_indices: np.ndarray,
    right_indices: np.ndarray,
) -> np.ndarray:
    """Compute dot products of row pairs. Unlike matrix multiplication, equal pairs give exactly the same result."""
    products = np.empty(len(left_indices))
    chunk_size = max(2**16 // left.shape[1], 1)
    for start in range(0, len(products), chunk_size):
        chunk = slice(start, start + chunk_size)
        products[chunk] = (left[left_indices[chunk]] * right[right_indices[chunk]]).sum(
            axis=1
        )
    return products
