"""Exact nearest neighbours among the columns of a sparse user-by-item matrix.

The similarities are the sparse product of the matrix with itself. A self-join on the user would
shuffle one row for each pair of items that a user rated. Instead, items are hash-partitioned into
blocks, and each unordered pair of blocks is a tile. A tile receives just two slices of a user's
entries, multiplies them row by row (Gustavson, 1978), and emits each item's top-k candidates. With
T tiles an entry is replicated at most about ``sqrt(2 T)`` times, however active its user is. Most
slices have only one or two entries, so users are hashed into bundles, and a bundle's slices are
packed into one shuffle row per tile and block.

To handle skew, an item whose workload exceeds the per-block target gets a dedicated block. Its
tiles are salted by user (the ``share`` column), and Spark aggregates their partial sums.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.defaults import TOP_K, POPULAR_MIN_RATINGS
from halfstar.operators.lookup import Lookup, attach
from halfstar.operators.ordering import top_k
from halfstar.sources.storage import materialize, materialize_with_metrics

PRODUCTS_PER_TILE = 8_000_000

_TILES_PER_CORE = 2
_ENTRIES_PER_BUNDLE = 250_000
_PRODUCTS_PER_STEP = 2**20
# Rank similarities at this precision so that floating-point summation order cannot break ties.
_DECIMALS = 9
_TILE = ("low_block", "high_block", "share")
_SLICES_SCHEMA = (
    "low_block BIGINT, high_block BIGINT, share BIGINT, is_whole BOOLEAN, bundle INT, "
    "block BIGINT, sizes ARRAY<INT>, item_ids ARRAY<BIGINT>, weights ARRAY<DOUBLE>"
)
_SUMS_SCHEMA = "item_id BIGINT, neighbor_id BIGINT, n_shared BIGINT, similarity DOUBLE"


def cosine_neighbors(
    cells: DataFrame,
    k: int = TOP_K,
    count_threshold: int = POPULAR_MIN_RATINGS,
    products_per_tile: int = PRODUCTS_PER_TILE,
) -> DataFrame:
    """Return each item's ``k`` nearest neighbours by cosine similarity.

    ``cells`` has one ``(user_id, item_id, value)`` row per pair. Only items with strictly more than
    ``count_threshold`` users and a non-zero vector are included, and neighbours must share a user.
    The output columns are ``(item_id, position, neighbor_id, n_shared, similarity)``.
    """

    def compute_similarities(tile: pa.Table) -> pa.Table:
        return pa.Table.from_batches(_multiply_tile(tile, k))

    entries = _normalize_item_vectors(materialize(cells), count_threshold)
    slices, n_tiles = partition_into_tiles(entries, products_per_tile)
    similarities = (
        slices.repartition(n_tiles, *_TILE)
        .groupBy(*_TILE)
        .applyInArrow(compute_similarities, _SUMS_SCHEMA)
        .groupBy("item_id", "neighbor_id")
        .agg(
            F.sum("n_shared").alias("n_shared"), F.sum("similarity").alias("similarity")
        )
    )
    nearest = top_k(
        similarities,
        ["item_id"],
        [F.round("similarity", _DECIMALS).desc(), "neighbor_id"],
        k,
    )
    return nearest.select(
        "item_id", "position", "neighbor_id", "n_shared", "similarity"
    )


def _normalize_item_vectors(cells: DataFrame, count_threshold: int) -> DataFrame:
    """L2-normalize eligible items so that dot products of ``weight`` are cosine similarities."""
    norms = (
        cells.groupBy("item_id")
        .agg(
            F.count("*").alias("n"), F.sqrt(F.sum(F.col("value") ** 2)).alias("length")
        )
        .where((F.col("n") > count_threshold) & (F.col("length") > 0))
    )
    return attach(cells, Lookup.materialize(norms, "item_id"), how="inner").select(
        "user_id", "item_id", (F.col("value") / F.col("length")).alias("weight")
    )


def partition_into_tiles(
    entries: DataFrame, products_per_tile: int
) -> tuple[DataFrame, int]:
    """Replicate each user's block slices to the tiles that need them. Also return the tile count."""
    entries = materialize(entries)
    degrees, totals = materialize_with_metrics(
        entries.groupBy("user_id").agg(F.count("*").alias("degree")),
        users=F.count("*"),
        entries=F.zeroifnull(F.sum("degree")),
        products=F.zeroifnull(F.sum(F.col("degree") ** 2)),
    )
    cores = entries.sparkSession.sparkContext.defaultParallelism
    n_tiles = max(
        math.ceil(totals["products"] / products_per_tile), _TILES_PER_CORE * cores
    )
    n_blocks = math.ceil(math.sqrt(2 * n_tiles))

    workload_in_blocks = F.sum("degree") * n_blocks / totals["products"]
    workload = F.greatest(workload_in_blocks, F.count("*") / products_per_tile)
    skewed_items = (
        attach(entries, Lookup(degrees, ("user_id",), totals["users"]))
        .groupBy("item_id")
        .agg(F.ceil(workload).alias("n_shares"))
        .where(F.col("n_shares") > 1)
        .withColumn("own_block", n_blocks + F.monotonically_increasing_id())
    )
    block = F.coalesce("own_block", F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)))
    n_bundles = max(math.ceil(totals["entries"] / _ENTRIES_PER_BUNDLE), cores)
    replicated_slices = (
        attach(entries, Lookup.materialize(skewed_items, "item_id"))
        .fillna({"n_shares": 1})
        .select(*entries.columns, block.alias("block"), "n_shares")
        .withColumn("bundle", F.pmod(F.hash("user_id"), F.lit(n_bundles)))
        .repartitionById(n_bundles, "bundle")
        .groupBy("bundle")
        .applyInArrow(_replicate_to_tiles, _SLICES_SCHEMA)
    )
    return replicated_slices, n_tiles


def _replicate_to_tiles(bundle: pa.Table) -> pa.Table:
    """Emit one row per tile and block, packing the slices of users present in both blocks."""
    bundle = bundle.sort_by([("block", "ascending"), ("user_id", "ascending")])
    names = "block", "n_shares", "item_id", "weight"
    block_ids, salt_counts, item_ids, weights = (
        bundle[name].to_numpy() for name in names
    )
    user_ids, user_idx = np.unique(bundle["user_id"], return_inverse=True)
    user_hashes = (pd.util.hash_array(user_ids) >> 1).astype(np.int64)
    tables = []
    for other_block, block_start in zip(
        *np.unique(block_ids, return_index=True), strict=True
    ):
        indices = np.flatnonzero(
            np.isin(user_idx, user_idx[block_ids == other_block], kind="table")
        )
        n_salts = np.maximum(salt_counts[indices], salt_counts[block_start])
        salts = user_hashes[user_idx[indices]] % n_salts
        order = np.lexsort((salts, block_ids[indices]))
        indices = indices[order]
        n_salts = n_salts[order]
        salts = salts[order]

        is_row_start = (np.diff(block_ids[indices], prepend=-1) != 0) | (
            np.diff(salts, prepend=-1) != 0
        )
        row_starts = np.flatnonzero(is_row_start)
        slice_starts = np.flatnonzero(
            is_row_start | (np.diff(user_idx[indices], prepend=-1) != 0)
        )
        offsets = np.append(row_starts, len(indices))
        row_blocks = block_ids[indices[row_starts]]
        sizes = np.diff(slice_starts, append=len(indices)).astype(np.int32)
        columns = {
            "low_block": np.minimum(row_blocks, other_block),
            "high_block": np.maximum(row_blocks, other_block),
            "share": salts[row_starts],
            "is_whole": n_salts[row_starts] == 1,
            "bundle": pa.repeat(bundle["bundle"][0], len(row_starts)),
            "block": row_blocks,
            "sizes": pa.ListArray.from_arrays(
                slice_starts.searchsorted(offsets), sizes
            ),
            "item_ids": pa.ListArray.from_arrays(
                offsets, item_ids[indices].astype(np.int64)
            ),
            "weights": pa.ListArray.from_arrays(offsets, weights[indices]),
        }
        tables.append(pa.table(columns))
    return pa.concat_tables(tables)


def _multiply_tile(tile: pa.Table, k: int) -> Iterator[pa.RecordBatch]:
    """Yield the dot products between the items of a tile's two blocks, in both directions."""
    tile = tile.sort_by([("block", "ascending"), ("bundle", "ascending")])
    is_unsalted = tile["is_whole"][0].as_py()
    is_diagonal = tile["block"][0] == tile["block"][-1]
    # In an off-diagonal tile, every user has one slice in each half.
    halves = (
        (tile, tile)
        if is_diagonal
        else (tile[: len(tile) // 2], tile[len(tile) // 2 :])
    )
    for left, right, n_shared, similarity in _row_products(*halves):
        for items, neighbors in [(left, right), (right, left)][
            : 1 if is_diagonal else 2
        ]:
            candidate_idx = np.flatnonzero(items != neighbors)
            if is_unsalted:
                candidate_idx = candidate_idx[
                    _top_k_mask(items[candidate_idx], similarity[candidate_idx], k)
                ]
            yield pa.record_batch(
                [
                    column[candidate_idx]
                    for column in (items, neighbors, n_shared, similarity)
                ],
                names=["item_id", "neighbor_id", "n_shared", "similarity"],
            )


def _row_products(left: pa.Table, right: pa.Table) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of left item, right item, shared user count and dot product.

    A left item is never split across batches.
    """
    left_ids, left_weights, left_sizes = _flatten_slices(left)
    right_ids, right_weights, right_sizes = _flatten_slices(right)
    left_items, rows = np.unique(left_ids, return_inverse=True)
    right_items, columns = np.unique(right_ids, return_inverse=True)
    user_idx = np.repeat(np.arange(len(right_sizes)), left_sizes)
    starts = np.cumsum(right_sizes) - right_sizes

    workload = np.bincount(rows, right_sizes[user_idx])
    order = np.argsort(rows, kind="stable")
    batch_ids = ((np.cumsum(workload) - workload) // _PRODUCTS_PER_STEP)[rows[order]]
    for left_idx in np.split(order, np.flatnonzero(np.diff(batch_ids)) + 1):
        counts = right_sizes[user_idx[left_idx]]
        offsets = starts[user_idx[left_idx]] - (np.cumsum(counts) - counts)
        right_idx = np.arange(counts.sum()) + offsets.repeat(counts)
        flat_idx = rows[left_idx].repeat(counts) * len(right_items) + columns[right_idx]
        codes, pairs = pd.factorize(flat_idx)
        products = left_weights[left_idx].repeat(counts) * right_weights[right_idx]
        row, column = np.divmod(pairs, len(right_items))
        yield left_items[row], right_items[column], np.bincount(codes), np.bincount(
            codes, products
        )


def _flatten_slices(slices: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lists = (slices[name].combine_chunks() for name in ("item_ids", "weights", "sizes"))
    return tuple(column.flatten().to_numpy() for column in lists)


def _top_k_mask(items: np.ndarray, similarity: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of each item's top ``k`` pairs, including possible ties after rounding."""
    order = np.lexsort((-similarity, items))
    start, end = (
        np.searchsorted(items[order], items, side) for side in ("left", "right")
    )
    return (
        similarity
        >= similarity[order[np.minimum(start + k, end) - 1]] - 2 * 10.0**-_DECIMALS
    )
