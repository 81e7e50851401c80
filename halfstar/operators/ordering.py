"""Row numbers, top-k and exact quantiles, without sorting a whole table in one task."""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.vectors import constant_array
from halfstar.sources.storage import materialize

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_COUNTER_MASK = 2**33 - 1
_ROWS_PER_RANGE = 250_000


def partition_into_small_ranges(
    frame: DataFrame, n_rows: int, key: str, secondary_key: str
) -> DataFrame:
    """Range-partition about ``n_rows`` rows for an aggregation with many or wide groups per ``key``.

    A task holds and shuffles a partial aggregate for every group in its partition. Fixed-size
    partitions bound that number and keep a typical key in one task, so its groups are shuffled
    once. A hot key is still split by ``secondary_key``. Small inputs are returned unchanged.
    """
    if n_rows <= _ROWS_PER_RANGE:
        return frame
    cores = frame.sparkSession.sparkContext.defaultParallelism
    return frame.repartitionByRange(
        max(cores, math.ceil(n_rows / _ROWS_PER_RANGE)), key, secondary_key
    )


def top_k(
    frame: DataFrame, group_keys: Sequence[str], order: Sequence[str | Column], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``position`` column.

    Spark applies the limit in each task before the shuffle, so even a huge group shuffles only
    ``k`` rows per task.
    """
    position = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order))
    return frame.withColumn("position", position).filter(F.col("position") <= k)


def with_row_number(
    frame: DataFrame, order: Sequence[str | Column], name: str = "position"
) -> tuple[DataFrame, int]:
    """Add a global 1-based row number and also return the row count. ``order`` must have no ties.

    Each range partition is sorted by its own task; only the partition sizes are collected.
    """
    partitioned = materialize(
        frame.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_range", F.spark_partition_id())
        .withColumn(
            "_row", F.monotonically_increasing_id().bitwiseAND(_ROW_COUNTER_MASK)
        )
    )
    offset, n_rows = _range_offsets(partitioned, F.count("*"))
    return (
        partitioned.select(*frame.columns, (offset + F.col("_row") + 1).alias(name)),
        n_rows,
    )


def exact_quantiles(
    frame: DataFrame, column: str, probabilities: Sequence[Fraction]
) -> list[float]:
    """Return linearly interpolated quantiles of a column of finite numbers, or ``[]`` if empty.

    The rows are first reduced to a count per distinct value. Those counts stay distributed, so
    the column may also be continuous.
    """
    counts = frame.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
    partitioned = materialize(
        counts.repartitionByRange("value").withColumn("_range", F.spark_partition_id())
    )
    offset, n_rows = _range_offsets(partitioned, F.sum("n"))
    if n_rows == 0:
        return []

    positions = [(n_rows - 1) * probability for probability in probabilities]
    ranks = sorted(
        {rank for pos in positions for rank in (math.floor(pos), math.ceil(pos))}
    )
    cumulative_count = offset + F.sum("n").over(
        Window.partitionBy("_range").orderBy("value")
    )
    rank_values = partitioned.withColumn("rows_up_to", cumulative_count).agg(
        *(F.min(F.when(F.col("rows_up_to") > rank, F.col("value"))) for rank in ranks)
    )
    value_by_rank = dict(zip(ranks, rank_values.first(), strict=True))

    def interpolate(pos: Fraction) -> float:
        lower = value_by_rank[math.floor(pos)]
        upper = value_by_rank[math.ceil(pos)]
        return lower + float(pos % 1) * (upper - lower)

    return [interpolate(pos) for pos in positions]


def _range_offsets(partitioned: DataFrame, size: Column) -> tuple[Column, int]:
    """Return a column with the starting offset of each row's partition, and the total size."""
    sizes = dict(partitioned.groupBy("_range").agg(size).collect())
    ordered_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0) + 1))
    offsets = list(accumulate(ordered_sizes, initial=0))
    return constant_array(offsets, "bigint")[F.col("_range")], offsets[-1]
