"""Fixed-length numeric arrays, as column expressions and as NumPy matrices inside tasks.

Expressions are unrolled over the known length. Unlike ``zip_with`` and ``aggregate``, they support
whole-stage code generation.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(left: str, right: str, length: int) -> Column:
    """Return the dot product of two array columns, or null if either is null."""
    return F.expr(" + ".join(f"{left}[{i}] * {right}[{i}]" for i in range(length)))


def elementwise(template: str, length: int) -> Column:
    """Build an array by substituting each index for ``{i}`` in the SQL ``template``."""
    return F.expr(f"array({', '.join(template.format(i=i) for i in range(length))})")


def constant_array(
    values: Iterable[float | None], element_type: str = "double"
) -> Column:
    """Build a numeric array literal in a single JVM call, regardless of its length."""
    literals = ", ".join("NULL" if value is None else f"'{value}'" for value in values)
    return F.expr(f"CAST(array({literals}) AS ARRAY<{element_type}>)")


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )
