"""The largest singular values of a sparse user-by-item matrix.

MLlib's SVD keeps vectors with one entry per item on a single machine. Here they are a table with
one row per item: a block Davidson iteration multiplies it by the matrix in blocks of users, and
only the small Gram matrices of its columns are collected to the driver.

Forming a Gram matrix squares the singular values, so those far below the largest are lost to
rounding. If such values are requested, the solver falls back to QR-based subspace iteration.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.defaults import SEED
from halfstar.functions.vectors import elementwise, to_list_array, to_matrix
from halfstar.operators.bucketing import BucketedFacts
from halfstar.operators.gram import multiply, times_by_joins, user_blocks
from halfstar.operators.lookup import Lookup
from halfstar.sources.storage import (
    Checkpoints,
    checkpoint_iteration,
    materialize,
    materialize_with_metrics,
)

_OVERSAMPLING = 10
_NUM_MERGE_TASKS = 8
# Eigenvalues below this fraction of the largest are rounding noise.
_NOISE_FLOOR = 1e-12
# Eigenvalues above this fraction of the largest are safely above the noise floor.
_RESOLUTION_THRESHOLD = 1e-8
# Rounding the input to doubles already perturbs singular values by this fraction of the largest.
_ROUNDING_TOLERANCE = 1e-14


def singular_values(
    cells: DataFrame,
    count: int = 30,
    tolerance: float = 0.01,
    max_iterations: int = 100,
    seed: int = SEED,
) -> list[float]:
    """Return the ``count`` largest singular values, limited by the matrix's smaller dimension.

    ``cells`` has one ``(user_id, item_id, value)`` row per pair. The iteration stops once the
    residuals show every value to be within the relative ``tolerance`` of a true one. Only values
    within the rounding error of the input itself are reported as 0.
    """
    # Range partitioning keeps a typical user's cells in one task but still splits skewed users.
    matrix = BucketedFacts(materialize(cells.repartitionByRange("user_id", "item_id")))
    n_vectors = count + _OVERSAMPLING
    initial_basis = _random_initial_basis(matrix.frame, n_vectors, seed)
    if initial_basis.n_rows == 0:
        return []

    user_counts, totals = materialize_with_metrics(
        matrix.frame.groupBy("user_id").agg(F.count("*").alias("user_n")),
        n_users=F.count("*"),
        n_cells=F.sum("user_n"),
    )
    n_values = min(count, initial_basis.n_rows, totals["n_users"])
    with user_blocks(matrix.frame, totals["n_cells"], user_counts) as blocks:
        multiply_gram = blocks.times if blocks else partial(times_by_joins, matrix)
        values = _davidson_values(
            multiply_gram, initial_basis, n_vectors, n_values, tolerance, max_iterations
        )
    return values or _subspace_iteration_values(
        matrix, n_values, tolerance, max_iterations, seed
    )


def _davidson_values(
    multiply_gram: Callable[[Lookup, int], DataFrame],
    initial_basis: Lookup,
    n_vectors: int,
    count: int,
    tolerance: float,
    max_iterations: int,
) -> list[float] | None:
    """Compute singular values by block Davidson iteration on A'A.

    Returns None if the smallest requested value is too small to resolve this way.
    """
    # One row per item: its entries of the basis, its image under A'A and the next trial vectors.
    state = initial_basis.frame
    with Checkpoints() as state_checkpoints, Checkpoints() as product_checkpoints:
        for iteration in range(1, max_iterations + 1):
            trial_vectors = initial_basis.with_frame(state).select("vector")
            products = product_checkpoints.advance(
                multiply_gram(trial_vectors, n_vectors).toDF("item_id", "product")
            )
            extended = state_checkpoints.advance(
                state.join(products, "item_id").select(
                    "item_id",
                    F.concat("basis", "vector", "image", "product").alias("row"),
                )
            )
            ritz_values, residual_norms, coefficients = _rayleigh_ritz(
                _gram_matrix(extended), n_vectors
            )
            thresholds = 2 * tolerance * ritz_values + _NOISE_FLOOR * ritz_values[0]
            converged = (residual_norms <= thresholds)[:count].all()
            # The first iterations underestimate the eigenvalues, so don't fall back too early.
            if (converged or iteration > 2) and ritz_values[
                count - 1
            ] < _RESOLUTION_THRESHOLD * ritz_values[0]:
                return None
            if converged:
                return np.sqrt(ritz_values[:count]).tolist()
            state = checkpoint_iteration(
                state_checkpoints.advance(
                    _apply_linear_combinations(extended, coefficients)
                ),
                iteration,
            )
    raise RuntimeError(
        f"singular values did not converge in {max_iterations} iterations"
    )


def _subspace_iteration_values(
    matrix: BucketedFacts, count: int, tolerance: float, max_iterations: int, seed: int
) -> list[float]:
    """Compute singular values by subspace iteration, orthonormalizing after every product.

    This projects out the dominant components before they can numerically overwhelm the small ones.
    """
    n_vectors = 2 * count + _OVERSAMPLING

    def orthonormalize(table: Lookup, r_factor: np.ndarray) -> Lookup:
        rows = table.frame.withColumnRenamed("vector", "row")
        return Lookup.materialize(
            _apply_linear_combinations(rows, {"vector": _invert_r_factor(r_factor)}),
            *table.keys,
        )

    random_vector = elementwise(
        f"xxhash64({seed}, {{i}}, item_id) / {2.0**63}", n_vectors
    ).alias("vector")
    item_ids = matrix.frame.select("item_id").distinct()
    item_basis = Lookup.materialize(item_ids.select("*", random_vector), "item_id")
    for iteration in range(1, max_iterations + 1):
        user_products = Lookup.materialize(
            multiply(matrix, item_basis, "user_id", n_vectors), "user_id"
        )
        user_basis = orthonormalize(
            user_products, _compute_r_factor(user_products.frame.select("vector"))
        )
        item_products = Lookup.materialize(
            multiply(matrix, user_basis, "item_id", n_vectors), "item_id"
        )
        joined = item_basis.frame.join(
            item_products.frame.withColumnRenamed("vector", "product"), "item_id"
        )
        r_factor = _compute_r_factor(joined.select(F.concat("vector", "product")))[
            :, n_vectors:
        ]

        # The lower rows of R hold the component of the product orthogonal to the current subspace.
        _, values, vt = np.linalg.svd(r_factor)
        residual_norms = np.linalg.norm(r_factor[n_vectors:] @ vt.T, axis=0)
        noise_floor = _ROUNDING_TOLERANCE * values[0]
        if (
            iteration > 1
            and (residual_norms <= tolerance * values + noise_floor)[:count].all()
        ):
            return np.where(values > noise_floor, values, 0.0)[:count].tolist()
        item_basis = orthonormalize(item_products, np.linalg.qr(r_factor, mode="r"))
        item_basis = item_basis.with_frame(
            checkpoint_iteration(item_basis.frame, iteration)
        )
    raise RuntimeError(
        f"singular values did not converge in {max_iterations} iterations"
    )


def _compute_r_factor(rows: DataFrame) -> np.ndarray:
    """Compute the square R factor of a single column of row vectors by tall-skinny QR (TSQR)."""

    def reduce_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = []
        for batch in batches:
            factors = [
                np.linalg.qr(np.vstack([*factors, to_matrix(batch[0])]), mode="r")
            ]
        yield from (
            pa.record_batch({"row": to_list_array(factor)}) for factor in factors
        )

    schema = "row ARRAY<DOUBLE>"
    partial_factors = rows.mapInArrow(reduce_rows, schema).repartition(_NUM_MERGE_TASKS)
    stacked = to_matrix(
        partial_factors.mapInArrow(reduce_rows, schema).toArrow()["row"]
    )
    return np.linalg.qr(
        np.vstack([stacked, np.zeros((stacked.shape[1],) * 2)]), mode="r"
    )


def _invert_r_factor(r_factor: np.ndarray) -> np.ndarray:
    """Return the orthonormalizing transform for an R factor, zeroing linearly dependent columns."""
    independent = []
    for column in range(len(r_factor)):
        residual = np.linalg.qr(r_factor[:, [*independent, column]], mode="r")[-1, -1]
        if abs(residual) > _ROUNDING_TOLERANCE * np.linalg.norm(r_factor[:, column]):
            independent.append(column)
    inverse = np.zeros_like(r_factor)
    inverse[independent, : len(independent)] = np.linalg.inv(
        np.linalg.qr(r_factor[:, independent], mode="r")
    )
    return inverse


def _random_initial_basis(cells: DataFrame, n_vectors: int, seed: int) -> Lookup:
    """Generate random initial vectors weighted towards high-norm columns.

    Those columns usually contribute most to the largest singular values.
    """
    squared_norms = materialize(
        cells.groupBy("item_id").agg(F.sum(F.col("value") ** 2).alias("energy"))
    )
    top_items = (
        squared_norms.filter(F.col("energy") > 0)
        .orderBy(F.desc("energy"))
        .take(n_vectors)
    )
    squared_norm_cap = top_items[-1]["energy"] if top_items else 1.0
    empty_array = F.array().cast("array<double>")
    initial_basis = squared_norms.withColumn(
        "lean", F.least(F.col("energy") / squared_norm_cap, F.lit(1)) ** 2
    ).select(
        "item_id",
        empty_array.alias("basis"),
        empty_array.alias("image"),
        elementwise(
            f"lean * xxhash64({seed}, {{i}}, item_id) / {2.0**63}", n_vectors
        ).alias("vector"),
    )
    return Lookup.materialize(initial_basis, "item_id")


def _gram_matrix(table: DataFrame) -> np.ndarray:
    """Compute the Gram matrix X'X, where the ``row`` column holds the rows of X."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrices = (to_matrix(batch["row"]) for batch in batches)
        total = np.ravel(sum((matrix.T @ matrix for matrix in matrices), 0.0))
        yield pa.record_batch({"place": np.arange(len(total)), "value": total})

    sums = (
        table.select("row")
        .mapInArrow(compute_partial_gram, "place BIGINT, value DOUBLE")
        .groupBy("place")
        .agg(F.sum("value").alias("value"))
    )
    values = sums.toArrow().sort_by("place")["value"].to_numpy()
    return values.reshape(round(np.sqrt(len(values))), -1)


def _rayleigh_ritz(
    gram: np.ndarray, n_vectors: int
) -> tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]:
    """Run a Rayleigh-Ritz step on the Gram matrix of a basis concatenated with its image.

    Returns the ``n_vectors`` largest eigenvalue estimates, their residual norms, and the
    coefficient matrices that map a row to the next state: the leading Ritz vectors, their images,
    and the normalized residuals as new trial vectors.
    """
    size = len(gram) // 2
    basis_eigvals, basis_eigvecs = np.linalg.eigh(gram[:size, :size])
    independent = basis_eigvals > _NOISE_FLOOR * basis_eigvals[-1]
    orthonormal = basis_eigvecs[:, independent] / np.sqrt(basis_eigvals[independent])
    eigvals, eigvecs = np.linalg.eigh(orthonormal.T @ gram[:size, size:] @ orthonormal)

    padding = max(n_vectors - len(eigvals), 0)
    ritz_values = np.pad(eigvals[::-1], (0, padding))[:n_vectors]
    ritz_values[ritz_values <= _NOISE_FLOOR * ritz_values[0]] = 0.0
    ritz_vectors = np.pad(orthonormal @ eigvecs[:, ::-1], ((0, 0), (0, padding)))[
        :, : 2 * n_vectors
    ]

    residuals = np.vstack(
        [-ritz_vectors[:, :n_vectors] * ritz_values, ritz_vectors[:, :n_vectors]]
    )
    norms = np.sqrt(((gram @ residuals) * residuals).sum(axis=0).clip(min=0))
    coefficients = {
        "basis": np.vstack([ritz_vectors, np.zeros_like(ritz_vectors)]),
        "image": np.vstack([np.zeros_like(ritz_vectors), ritz_vectors]),
        "vector": np.divide(
            residuals, norms, out=np.zeros_like(residuals), where=norms > 0
        ),
    }
    return ritz_values, norms, coefficients


def _apply_linear_combinations(
    table: DataFrame, coefficients: dict[str, np.ndarray]
) -> DataFrame:
    key = table.columns[0]

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = to_matrix(batch["row"])
            columns = {
                name: to_list_array(rows @ matrix)
                for name, matrix in coefficients.items()
            }
            yield pa.record_batch({key: batch[key], **columns})

    schema = ", ".join(
        [f"{key} BIGINT", *(f"{name} ARRAY<DOUBLE>" for name in coefficients)]
    )
    return table.mapInArrow(transform_batches, schema)
