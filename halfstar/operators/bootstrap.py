"""Distributed bootstrap sums over a table of any size."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.defaults import SEED
from halfstar.operators.ordering import with_row_number

BLOCK_SIZE = 4_096


def resampled_sums(
    units: DataFrame,
    key: str,
    measures: Sequence[str],
    n_resamples: int,
    seed: int = SEED,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Sum the measures for each ``resample`` of n units drawn with replacement from all n units.

    Resamples are never materialized. Units are split into blocks in key order, and each block
    independently computes its share of the n draws and samples them. The result depends only on
    the units and the seed.
    """
    numbered, n_units = with_row_number(units.select(key, *measures), [key])
    columns = list(measures)

    def resample_block(block: pa.Table) -> pa.Table:
        block_id = block["block"][0].as_py()
        sorted_block = block.sort_by("position")
        values = np.column_stack(
            [sorted_block[name].to_numpy() for name in columns]
        ).astype(float)
        rng = np.random.default_rng([seed, block_id, block_id + 1])
        sums = np.array(
            [
                np.bincount(rng.integers(len(values), size=n), minlength=len(values))
                @ values
                for n in _block_draw_counts(
                    block_id, block_size, n_units, n_resamples, seed
                )
            ]
        )
        return pa.table([np.arange(n_resamples), *sums.T], ["resample", *columns])

    schema = ", ".join(["resample BIGINT", *(f"{name} DOUBLE" for name in columns)])
    n_partitions = int(units.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        numbered.withColumn("block", F.floor((F.col("position") - 1) / block_size))
        .repartition(min(n_partitions, n_units // block_size + 1), "block")
        .groupBy("block")
        .applyInArrow(resample_block, schema)
        .groupBy("resample")
        .agg(*(F.sum(name).alias(name) for name in columns))
    )


def _block_draw_counts(
    block_id: int, block_size: int, n_units: int, n_resamples: int, seed: int
) -> np.ndarray:
    """Return the number of draws allocated to the block in each resample.

    The block range is bisected repeatedly and its draws are split binomially. Each split is seeded
    by its range, so all blocks compute the same split and their counts sum to ``n_units``.
    """
    start, end = 0, -(-n_units // block_size)
    draws = np.full(n_resamples, n_units)
    while end - start > 1:
        mid = (start + end) // 2
        n_range_units = min(end * block_size, n_units) - start * block_size
        rng = np.random.default_rng([seed, start, end])
        lower_draws = rng.binomial(draws, (mid - start) * block_size / n_range_units)
        if block_id < mid:
            end, draws = mid, lower_draws
        else:
            start, draws = mid, draws - lower_draws
    return draws
