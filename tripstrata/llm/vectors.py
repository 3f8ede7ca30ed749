"""Utilities for validating embeddings and working with them as NumPy matrices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.columns import is_finite


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for the valid rows, deduplicated by ID.

    Rows are dropped if the ID is null or the vector is null, all zeros, or has a null or non-finite component. If
    an ID has several valid vectors, the lexicographically greatest is kept.
    """
    is_valid_vector = F.forall("embedding", is_finite) & F.exists(
        "embedding", lambda component: component != 0
    )
    valid_df = embeddings.where(F.isnotnull("vec_id") & is_valid_vector)
    return valid_df.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.max("embedding").alias("embedding")
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a float64 matrix with one row per vector."""
    list_array = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return (
        list_array.flatten().to_numpy().astype(np.float64).reshape(len(list_array), -1)
    )


def to_unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors as in ``to_matrix`` and L2-normalize each row."""
    matrix = to_matrix(vectors)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def pairwise_squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute squared Euclidean distances between all rows of two matrices using a single matrix product.

    Rounding error grows with the squared norms of the rows.
    """
    distances = left @ (-2 * right).T
    distances += np.square(left).sum(axis=1)[:, None]
    distances += np.square(right).sum(axis=1)
    return np.maximum(distances, 0, out=distances)
