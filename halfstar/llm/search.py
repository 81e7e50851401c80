"""Exact top-k inner product search with norm buckets (Teflioudi, Gemulla and Mykytiuk, 2015).

Vectors are sorted by descending norm and split into shards, which are searched in rounds. After
each round, a query's k-th best score becomes its threshold (``bar``) for the next, and the query is
pruned once no remaining vector can reach it. Each task searches one shard for one block of queries,
bucket by bucket, converting the score threshold to a cosine threshold to pick a pruning strategy.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.integer_vectors import (
    HIGHEST,
    LOWEST,
    clip_to_scores,
    check_score_overflow,
    cast_for_exact_products,
    is_complete,
    to_padded_matrices,
)
from halfstar.operators.ordering import top_k, with_row_number
from halfstar.session import create_small_dataframe
from halfstar.sources.storage import (
    checkpoint_iteration,
    materialize,
    materialize_with_metrics,
)

_MATCH_SCHEMA = "query_id BIGINT, vec_id BIGINT, score BIGINT"
_ROUND_GROWTH_FACTOR = 4
_BUCKET_SIZE = 256
# At or above this cosine threshold, coordinate pruning is faster than a matrix product.
_COORDINATE_THRESHOLD = 0.9
_FOCUS_COORDINATES = 4
# Widen bounds by this much so that rounding errors can't prune a true match.
_TOLERANCE = 1e-7


def find_top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    shard_size: int = 2**14,
    block_size: int = 2**12,
) -> DataFrame:
    """Find the top ``k`` vectors by inner product for each query, excluding the query's own id.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. The result
    has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. Ties go to the smaller id.

    Rows with a null id, vector or component are dropped. Ids are deduplicated by keeping the
    lexicographically greatest vector. Vectors with fewer dimensions are zero-padded. Scores are
    exact, and the job fails if a returned score would overflow 64 bits. If either input is empty,
    so is the result. A task holds ``shard_size`` vectors and about ``block_size`` queries, even
    when the vectors are identical.
    """
    candidates, n_vectors = with_row_number(
        _prepare_vectors_with_norms(vectors), [F.desc("length"), "vec_id"]
    )
    candidates = candidates.withColumn(
        "shard", F.expr(f"(position - 1) div {shard_size}")
    )
    n_shards = math.ceil(n_vectors / shard_size)
    active_queries = _prepare_vectors_with_norms(queries).withColumnRenamed(
        "vec_id", "query_id"
    )
    top_matches = create_small_dataframe(
        vectors.sparkSession, [], f"{_MATCH_SCHEMA}, position INT"
    )

    first_shard, iteration = 0, 0
    while first_shard < n_shards:
        last_shard = min(first_shard + _ROUND_GROWTH_FACTOR**iteration, n_shards) - 1
        shards = candidates.filter(F.col("shard").between(first_shard, last_shard))
        active_queries, n_active = _filter_active_queries(
            active_queries, top_matches, k, shards.agg(F.max("length")).first()[0]
        )
        if n_active == 0:
            break
        n_blocks = math.ceil(n_active / block_size)
        query_blocks = active_queries.select(
            "*",
            F.pmod(F.xxhash64("query_id"), F.lit(n_blocks)).alias("block"),
            _explode_range(first_shard, last_shard).alias("shard"),
        )
        new_matches = (
            query_blocks.groupBy("block", "shard")
            .cogroup(
                shards.withColumn("block", _explode_range(0, n_blocks - 1)).groupBy(
                    "block", "shard"
                )
            )
            .applyInArrow(partial(_search_shard, k), _MATCH_SCHEMA)
        )
        first_shard = last_shard + 1
        iteration = iteration + 1
        all_matches = new_matches.unionByName(top_matches.drop("position"))
        top_matches = materialize(
            top_k(all_matches, ["query_id"], [F.desc("score"), "vec_id"], k)
        )
        top_matches = checkpoint_iteration(top_matches, iteration)
        active_queries = checkpoint_iteration(active_queries, iteration)
    score = check_score_overflow("score").alias("score")
    return top_matches.select(
        "query_id", F.col("position").alias("rank"), "vec_id", score
    )


def _prepare_vectors_with_norms(vectors: DataFrame) -> DataFrame:
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return (
        vectors.select(F.col("vec_id").cast("bigint"), "vector")
        .filter(F.col("vec_id").isNotNull() & is_complete("vector"))
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("length", F.sqrt(squared_norm))
    )


def _filter_active_queries(
    queries: DataFrame, top_matches: DataFrame, k: int, max_norm: float
) -> tuple[DataFrame, int]:
    """Return the queries whose score threshold is reachable given ``max_norm``, and their count."""
    min_scores = top_matches.filter(F.col("position") == k).select(
        "query_id", F.col("score").alias("bar")
    )
    joined_df = (
        queries.drop("bar").join(min_scores, "query_id", "left").fillna({"bar": LOWEST})
    )
    active_queries = joined_df.filter(
        F.col("length") * max_norm * (1 + _TOLERANCE) >= F.col("bar")
    )
    materialized_df, metrics = materialize_with_metrics(active_queries, n=F.count("*"))
    return materialized_df, metrics["n"]


def _explode_range(first: int, last: int) -> Column:
    return F.explode(F.sequence(F.lit(first).cast("bigint"), F.lit(last)))


class _TopKMatches:
    """Running top-k matches for a block of queries. Empty slots hold the query's threshold."""

    def __init__(self, min_scores: np.ndarray, k: int):
        self.scores = np.repeat(min_scores[:, None], k, axis=1)
        self.ids = np.full_like(self.scores, HIGHEST)
        self.vacant = np.ones_like(self.scores, bool)

    def offer(
        self, query_rows: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge in candidate matches, keeping the top k for each query."""
        kth_scores = self.scores[query_rows, -1]
        kth_ids = self.ids[query_rows, -1]
        is_better = (scores > kth_scores) | ((scores == kth_scores) & (ids <= kth_ids))
        updated_rows = np.unique(query_rows[is_better])
        k = self.scores.shape[1]
        row_indices = np.concatenate(
            (query_rows[is_better], np.repeat(updated_rows, k))
        )
        buffers = self.ids, self.scores, self.vacant
        ids, scores, is_empty = (
            np.concatenate((candidates[is_better], buffer[updated_rows].ravel()))
            for candidates, buffer in zip(
                (ids, scores, np.zeros_like(is_better)), buffers, strict=True
            )
        )
        order = np.lexsort((ids, ~scores, row_indices))
        top_indices = order[
            np.searchsorted(row_indices[order], updated_rows)[:, None] + np.arange(k)
        ]
        for buffer, merged in zip(buffers, (ids, scores, is_empty), strict=True):
            buffer[updated_rows] = merged[top_indices]


def _search_shard(k: int, block: pa.Table, shard: pa.Table) -> pa.Table:
    shard = shard.sort_by("position")
    queries, vectors = to_padded_matrices(block, shard)
    query_ids = block["query_id"].to_numpy()
    query_norms = block["length"].to_numpy()
    vec_ids = shard["vec_id"].to_numpy()
    norms = shard["length"].to_numpy()
    # An integer vector with norm below 1 is zero, so the bounds hold for any direction.
    query_norms = np.maximum(query_norms, 1)
    norms = np.maximum(norms, 1)
    top_matches = _TopKMatches(block["bar"].to_numpy(), k)

    for start in range(0, len(vectors), _BUCKET_SIZE):
        bucket = slice(start, start + _BUCKET_SIZE)
        rows, columns, scores = _search_bucket(
            queries,
            query_norms,
            top_matches.scores[:, -1],
            vectors[bucket],
            norms[bucket],
        )
        ids = vec_ids[bucket][columns]
        not_self = ids != query_ids[rows]
        top_matches.offer(rows[not_self], ids[not_self], scores[not_self])

    filled_slots = np.nonzero(~top_matches.vacant)
    columns = (
        query_ids[filled_slots[0]],
        top_matches.ids[filled_slots],
        top_matches.scores[filled_slots],
    )
    return pa.table(list(columns), names=["query_id", "vec_id", "score"])


def _search_bucket(
    queries: np.ndarray,
    query_norms: np.ndarray,
    min_scores: np.ndarray,
    vectors: np.ndarray,
    norms: np.ndarray,
) -> list[np.ndarray]:
    """Return query indices, vector indices and scores of unpruned pairs. ``norms`` must descend."""
    min_norms = min_scores / query_norms - _TOLERANCE * norms[0]
    thresholds = min_norms / norms[0]

    by_norm = np.flatnonzero(thresholds < _COORDINATE_THRESHOLD)
    n_candidates = np.count_nonzero(norms >= min_norms[by_norm].min(initial=np.inf))
    products = _compute_scores(queries[by_norm], vectors[:n_candidates])
    rows, columns = np.nonzero(products >= min_scores[by_norm, None])
    matches = [(by_norm[rows], columns, products[rows, columns])]

    by_coordinates = np.flatnonzero(
        (thresholds >= _COORDINATE_THRESHOLD) & (thresholds <= 1)
    )
    feasible = _compute_feasibility_mask(
        queries[by_coordinates] / query_norms[by_coordinates, None],
        vectors / norms[:, None],
        thresholds[by_coordinates],
    )
    for row in np.flatnonzero(feasible.any(axis=1)):
        query_index = by_coordinates[row]
        columns = np.flatnonzero(feasible[row])
        scores = _compute_scores(queries[query_index, None], vectors[columns])[0]
        matches.append((np.full(len(columns), query_index), columns, scores))
    return [np.concatenate(arrays) for arrays in zip(*matches, strict=True)]


def _compute_feasibility_mask(
    queries: np.ndarray, vectors: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return a mask of the unit vectors that could meet each unit query's cosine threshold.

    The angle between two vectors is at least the difference between their angles to any axis. Only
    the axes of the query's largest-magnitude coordinates are checked.
    """
    max_angles = np.arccos(thresholds)[:, None] + _TOLERANCE
    vector_angles = np.arccos(vectors.clip(-1, 1)).T
    feasible = np.ones((len(queries), len(vectors)), bool)
    for axes in np.argsort(-np.abs(queries), axis=1)[:, :_FOCUS_COORDINATES].T:
        query_angles = np.arccos(
            np.take_along_axis(queries, axes[:, None], axis=1).clip(-1, 1)
        )
        feasible &= np.abs(vector_angles[axes] - query_angles) <= max_angles
    return feasible


def _compute_scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    queries, vectors = cast_for_exact_products(queries, vectors)
    return clip_to_scores(queries @ vectors.T)
