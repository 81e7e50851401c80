"""Integer-valued vectors with exact inner products at any magnitude.

Components are integers or integer-valued doubles. Doubles can also hold values outside the int64
range.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from halfstar.llm.words import RaggedArray, concat_ranges

# Scores passed between tasks saturate at these int64 limits.
LOWEST, HIGHEST = -(2**63), 2**63 - 1

# From this magnitude on, doubles have no fractional part and cannot represent every integer.
_EXACT_DOUBLE_LIMIT = 2.0**53


def quantize(vector: Column | str, scale: int) -> Column:
    """Map each component to ``floor(scale * x)`` as a double, or to null if it is not finite."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        floored = F.when(
            F.abs(scaled) < _EXACT_DOUBLE_LIMIT, F.floor(scaled).cast("double")
        )
        return floored.when(F.abs(value) < math.inf, scaled)

    return F.transform(vector, quantize_component)


def is_complete(vector: Column | str) -> Column:
    """Return whether the vector and all of its components are non-null."""
    return F.isnotnull(vector) & ~F.exists(vector, F.isnull)


def check_score_overflow(score_col: str) -> Column:
    """Return the score, raising an error if it is at a :func:`clip_to_scores` saturation limit."""
    in_range = (F.col(score_col) > LOWEST) & (F.col(score_col) < HIGHEST)
    return F.when(in_range, F.col(score_col)).otherwise(
        F.raise_error("a score does not fit 64 bits")
    )


def to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert each table's ``vector`` column to matrix rows, zero-padded to a common width >= 1."""
    arrays = [
        RaggedArray.from_arrow(table["vector"].combine_chunks()) for table in tables
    ]
    width = max(array.sizes.max(initial=1) for array in arrays)
    padded = [np.zeros((len(array), width), array.values.dtype) for array in arrays]
    for matrix, array in zip(padded, arrays, strict=True):
        matrix.put(
            concat_ranges(np.arange(len(array)) * width, array.sizes), array.values
        )
    return padded


def cast_for_exact_products(*matrices: np.ndarray) -> list[np.ndarray]:
    """Cast two matrices to doubles if their row inner products stay exact, else to Python ints."""
    doubles = [matrix.astype(np.float64, copy=False) for matrix in matrices]
    max_product = math.prod(float(np.abs(matrix).max(initial=1)) for matrix in doubles)
    if max_product * matrices[0].shape[1] < _EXACT_DOUBLE_LIMIT:
        return doubles
    return [np.frompyfunc(int, 1, 1)(matrix) for matrix in matrices]


def clip_to_scores(products: np.ndarray) -> np.ndarray:
    """Cast exact inner products to int64, clipping to :data:`LOWEST` and :data:`HIGHEST`."""
    clipped = products.clip(LOWEST, HIGHEST) if products.dtype == object else products
    return clipped.astype(np.int64)
