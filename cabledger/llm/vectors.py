"""Utilities for embeddings as Spark columns and as NumPy matrices inside tasks."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exists, forall, lit


def is_valid_vector(vector: Column | str) -> Column:
    """Return whether all components of a vector are finite and at least one is nonzero."""
    all_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    return coalesce(all_finite & exists(vector, lambda x: x != 0), lit(False))


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` from rows with a non-null id and a valid vector."""
    valid_df = df.filter(col("vec_id").isNotNull() & is_valid_vector("embedding"))
    return valid_df.select(col("vec_id").cast("long"), "embedding")


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert vectors to the rows of a float64 matrix, zero-padding shorter vectors."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    matrix = np.zeros((len(vectors), dimensions))
    value_mask = np.arange(dimensions) < vectors.value_lengths().to_numpy()[:, None]
    matrix[value_mask] = vectors.flatten().to_numpy()
    return matrix


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, rescaling first to avoid overflow or underflow when squaring."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def row_blocks(num_rows: int, block_size: int) -> list[slice]:
    """Split ``num_rows`` rows into consecutive slices of at most ``block_size`` rows."""
    return [
        slice(i, min(i + block_size, num_rows)) for i in range(0, num_rows, block_size)
    ]
