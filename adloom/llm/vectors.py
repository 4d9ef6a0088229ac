"""Quantize embeddings to integer vectors for operators that need exact arithmetic.

The integers are stored as doubles. The floor of a double is itself a double, so no component can overflow.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, forall, transform, when

# Doubles represent every integer below this limit exactly, and every double at or above it is an integer.
EXACT_DOUBLE_LIMIT = float(1 << 53)


def quantize(embeddings_df: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and a ``vector`` of floor(scale * x), computed in double precision.

    Rows are dropped if the embedding is null, or if any scaled component is null or not finite.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    # Spark orders NaN above infinity, so this check also rejects NaN.
    is_finite = forall(scaled, lambda x: F.abs(x) < float("inf"))
    quantized = transform(
        scaled, lambda x: when(F.abs(x) < EXACT_DOUBLE_LIMIT, floor(x)).otherwise(x)
    )
    return embeddings_df.filter(is_finite).select(
        col("vec_id").cast("long"), quantized.alias("vector")
    )


def to_matrix(vectors: pa.ListArray, dimension: int) -> np.ndarray:
    """Stack vectors as the rows of a matrix, zero-padding those shorter than ``dimension``."""
    matrix = np.zeros((len(vectors), dimension))
    matrix[np.arange(dimension) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def to_python_ints(values: np.ndarray) -> np.ndarray:
    """Convert integral values to Python ints, which are slow but never overflow."""
    return np.frompyfunc(int, 1, 1)(values)


def long_or_null(value: int) -> int | None:
    """Return ``value`` if it fits in a bigint, otherwise None."""
    return value if -(1 << 63) <= value < 1 << 63 else None
