"""Shared helpers for the embedding operators."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, exists, forall, lit, size


def is_valid_vector(vector: Column | str) -> Column:
    """Return false for a vector that is null, empty or all zeros, or has a null or non-finite component."""
    is_finite = forall(vector, lambda component: F.abs(component) < float("inf"))
    return coalesce(
        is_finite & exists(vector, lambda component: component != 0), lit(False)
    )


def get_most_common_dimension(vectors: DataFrame) -> tuple[int, int]:
    """Return the most common `embedding` dimension (the largest on ties) and its row count, or (0, 0) for empty input."""
    dimension_counts_df = vectors.groupBy(size("embedding").alias("dimension")).count()
    most_common = dimension_counts_df.orderBy(desc("count"), desc("dimension")).first()
    return tuple(most_common) if most_common else (0, 0)


def as_matrix(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    list_array = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    return list_array.flatten().to_numpy().astype(dtype).reshape(len(list_array), -1)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows. Scaling by the largest absolute value first avoids overflow and underflow."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
