"""Utilities for embeddings stored as (`vec_id`, `embedding`) rows or as matrices with one row per vector."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and a finite, non-zero embedding, cast it to double and add `dimensions`."""
    is_finite = (
        "forall(embedding, value -> coalesce(abs(value) < double('inf'), false))"
    )
    return (
        vectors.select(
            F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")
        )
        .filter(
            f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, value -> value <> 0)"
        )
        .withColumn("dimensions", F.size("embedding"))
    )


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, preserving cosine similarity and avoiding overflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def units(vectors: np.ndarray) -> np.ndarray:
    """Return the L2-normalised vectors as float32."""
    vectors = rescale_vectors(vectors)
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute cosine similarity row by row, so identical vectors get identical scores regardless of shard."""
    return (left * right).sum(axis=1) / (
        np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
    )
