"""Helpers for validating embedding tables and computing exact cosine similarity."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Identical vectors have the same digest; the collision probability is negligible.
DIGEST_COLUMNS = ("digest_low", "digest_high")

_VALUES_PER_BATCH = 1 << 18


def _is_finite_nonzero(vector: Column) -> Column:
    """Check that all components are finite and some are non-zero. Spark sorts NaN above infinity."""
    low = F.array_min(vector)
    high = F.array_max(vector)
    is_finite = (low > float("-inf")) & (high < float("inf"))
    return is_finite & ((low != 0) | (high != 0)) & ~F.exists(vector, F.isnull)


def with_digest(vectors_df: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` and add the digest columns."""
    vector = F.col("embedding")
    digest = (
        F.xxhash64(F.lit(name), F.size(vector), vector).alias(name)
        for name in DIGEST_COLUMNS
    )
    return vectors_df.select(F.col("vec_id").cast("long"), vector, *digest)


def filter_valid_vectors(
    vectors_df: DataFrame, dimensions: int | None = None
) -> tuple[DataFrame, int]:
    """Return the ``vec_id``, ``embedding`` and digest of valid rows, and the vector dimension.

    Drops rows with a null id and vectors that are null, all zero, contain a null or non-finite
    component, or whose size differs from ``dimensions`` (by default, the most common size).
    """
    vector = F.col("embedding")
    valid_df = with_digest(vectors_df).filter(
        F.col("vec_id").isNotNull() & _is_finite_nonzero(vector)
    )
    if dimensions is None:
        dimensions = (
            valid_df.select(F.mode(F.size(vector), deterministic=True)).first()[0] or 1
        )
    return valid_df.filter(F.size(vector) == dimensions), dimensions


def rebatch_by_rows(
    batches: Iterable[pa.RecordBatch], max_rows: int = 1024
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices of at most ``max_rows`` rows."""
    return (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def to_scaled_matrix(
    embeddings: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Convert vectors to float64 rows, each scaled by a power of two so squaring cannot overflow."""
    matrix = np.asarray(pc.list_flatten(embeddings), np.float64).reshape(-1, dimensions)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def lengths(matrix: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row."""
    return np.sqrt(np.square(matrix).sum(axis=1))


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    return matrix / lengths(matrix)[:, None]


def paired_cosines(
    left: np.ndarray,
    right: np.ndarray,
    left_indices: np.ndarray,
    right_indices: np.ndarray,
) -> np.ndarray:
    """Return the cosine similarity of each row pair. Identical pairs give bit-identical results."""
    dot_products = np.empty(len(left_indices))
    batch_size = max(_VALUES_PER_BATCH // left.shape[1], 1)
    for start in range(0, len(dot_products), batch_size):
        batch = slice(start, start + batch_size)
        dot_products[batch] = (
            left[left_indices[batch]] * right[right_indices[batch]]
        ).sum(axis=1)
    return dot_products / (lengths(left)[left_indices] * lengths(right)[right_indices])
