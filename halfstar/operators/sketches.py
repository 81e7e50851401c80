"""Approximate aggregations with known error bounds, using fixed-size mergeable sketches."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.ratings import has_both_ids
from halfstar.functions.reshape import explode_rows
from halfstar.functions.times import calendar_columns, is_valid_time
from halfstar.operators.profile import stack_activity
from halfstar.sources.storage import materialize_with_metrics


def distinct_by_year(ratings: DataFrame, precision: int = 15) -> DataFrame:
    """Estimate distinct users, items and pairs per year and overall (period ``all``).

    The log is read once. The overall and cumulative figures are unions of the yearly
    HyperLogLog sketches, whose standard error is ``1.04 / sqrt(2 ** precision)``.
    """
    sketch_cols = {
        "users": "user_id",
        "items": "item_id",
        "pairs": F.xxhash64("user_id", "item_id"),
    }
    yearly_sketches = (
        ratings.filter(has_both_ids() & is_valid_time())
        .groupBy(*calendar_columns("year"))
        .agg(
            F.count("*").alias("n"),
            *(
                F.hll_sketch_agg(column, precision).alias(name)
                for name, column in sketch_cols.items()
            ),
        )
    )
    # This unpartitioned window is safe because there are at most 9,999 years.
    users_to_date = F.hll_union_agg("users").over(Window.orderBy("year"))
    per_year = yearly_sketches.select(
        F.col("year").cast("string").alias("period"),
        "n",
        *(F.hll_sketch_estimate(name).alias(f"n_{name}") for name in sketch_cols),
        F.hll_sketch_estimate(users_to_date).alias("n_users_to_date"),
    )
    overall = yearly_sketches.agg(
        F.lit("all").alias("period"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"n_{name}")
            for name in sketch_cols
        ),
    )
    return per_year.unionByName(overall.withColumn("n_users_to_date", F.col("n_users")))


def activity_quantiles(
    tallies: dict[str, DataFrame],
    percents: Sequence[int] = (25, 50, 75, 90, 99),
    rank_error: float = 0.0002,
) -> DataFrame:
    """Compute approximate quantiles of the number of ratings per key, for each variable."""
    probabilities = [percent / 100 for percent in percents]
    summaries = (
        stack_activity(tallies)
        .groupBy("variable")
        .agg(
            F.count("*").alias("n_keys"),
            F.percentile_approx("n", probabilities, math.ceil(1 / rank_error)).alias(
                "quantiles"
            ),
        )
    )
    rows = explode_rows(
        {
            "percent": percent,
            "n_keys": F.col("n_keys"),
            "quantile": F.col("quantiles")[index],
        }
        for index, percent in enumerate(percents)
    )
    return summaries.select("variable", rows)


def find_heavy_hitters(
    ratings: DataFrame, min_support: float = 0.001, error: float = 0.0001
) -> DataFrame:
    """Return every item with at least ``min_support`` of all ratings, with its estimated count.

    Each task keeps ``1 / error`` counters (Misra and Gries, 1982) and shuffles only those,
    however long the tail of rare items is. Counts are underestimated by at most ``error`` times
    the number of ratings, and no item below ``min_support - error`` is reported.
    """
    n_counters = math.ceil(1 / error)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = np.empty(0, np.int64)
        counts = np.empty(0, np.int64)
        n_seen = 0
        for batch in batches:
            n_seen += batch.num_rows
            items, counts = _update_misra_gries(
                items, counts, batch["item_id"].to_numpy(), n_counters
            )
        # Append a sentinel row with a null item_id to carry the partition's row count.
        yield pa.record_batch(
            {
                "item_id": pa.array([*items, None], pa.int64()),
                "n": np.append(counts, 0),
                "n_seen": np.append(np.zeros_like(counts), n_seen),
            }
        )

    counters = (
        ratings.select("item_id")
        .filter(F.col("item_id").isNotNull())
        .mapInArrow(count_partition, "item_id BIGINT, n BIGINT, n_seen BIGINT")
    )
    materialized, totals = materialize_with_metrics(counters, n_total=F.sum("n_seen"))
    n_total = F.lit(totals["n_total"]).cast("bigint")
    return (
        materialized.groupBy("item_id")
        .agg(F.sum("n").alias("n"), n_total.alias("n_total"))
        .filter(F.col("n") > (min_support - error) * n_total)
    )


def _update_misra_gries(
    items: np.ndarray, counts: np.ndarray, batch_items: np.ndarray, n_counters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count a batch, then decrement all counts equally until at most ``n_counters`` are positive."""
    items, indices = np.unique(
        np.concatenate([items, batch_items]), return_inverse=True
    )
    counts = np.bincount(
        indices, np.concatenate([counts, np.ones(len(batch_items))])
    ).astype(np.int64)
    if len(items) > n_counters:
        counts -= np.partition(counts, -n_counters - 1)[-n_counters - 1]
    return items[counts > 0], counts[counts > 0]
