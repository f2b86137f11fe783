"""Embeddings as columns and as matrices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import flatten_lists, ragged_indices
from tickloom.llm.frames import bounded_sample


def is_valid_embedding() -> Column:
    """Whether ``embedding`` is neither null nor zero, and all its components are finite numbers."""
    largest = F.greatest(
        F.abs(F.array_max("embedding")), F.abs(F.array_min("embedding"))
    )
    return F.coalesce(
        (largest > 0) & (largest < np.inf) & ~F.exists("embedding", F.isnull),
        F.lit(False),
    )


def vector_digest(*others: Column) -> Column:
    """128 bits that stand for ``embedding`` and the other values."""
    return F.struct(
        *(
            F.xxhash64(F.lit(half), "embedding", *others).alias(half)
            for half in ("high", "low")
        )
    )


def as_matrix(
    embeddings: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """One row of doubles per embedding, cut or padded with zeros to ``width``, by default the median length."""
    values, offsets = flatten_lists(
        embeddings if isinstance(embeddings, pa.Array) else embeddings.combine_chunks()
    )
    lengths = np.diff(offsets)
    width = width or int(np.median(lengths))
    if (lengths == width).all():
        return values.astype(np.float64).reshape(-1, width)
    matrix, (row, place) = np.zeros((len(lengths), width)), ragged_indices(lengths)
    matrix[row[place < width], place[place < width]] = values[place < width]
    return matrix


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """Rows of length one, or zero. Scaling by a power of two first is exact, and keeps squares from overflowing."""
    scaled = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 0.5)


def sample_matrix(vectors: DataFrame, limit: int) -> np.ndarray:
    """At most ``limit`` of the embeddings, or one row of ones if there are none."""
    embeddings = (
        bounded_sample(vectors, limit).select("embedding").toArrow()["embedding"]
    )
    return as_matrix(embeddings) if len(embeddings) else np.ones((1, 2))
