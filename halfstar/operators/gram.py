"""Multiply a table of item vectors by the Gram matrix A'A of a large, sparse user-by-item matrix A.

Joining and aggregating would shuffle up to two vectors per cell. Instead, users are hash-partitioned
into cached blocks. Each block receives its item vectors once, multiplies them by its slices of A and
A' in a single task, and emits one vector per item. User vectors are never shuffled.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.vectors import elementwise, to_list_array, to_matrix
from halfstar.operators.bucketing import BucketedFacts
from halfstar.operators.lookup import Lookup, attach
from halfstar.sources.storage import materialize

# Up to this many cells, joins are faster than building blocks.
_MAX_JOINED_CELLS = 250_000
# Users with more cells would skew a block, so they go through joins, which salt hot keys.
_MAX_USER_CELLS = 250_000
_MAX_BLOCK_CELLS = 3_000_000
_ARRAYS = {"user_ids": np.int64, "sizes": np.int32, "places": np.int32, "values": float}
_BLOCKS = "block INT, item_ids ARRAY<BIGINT>, " + ", ".join(
    f"{name} BINARY" for name in _ARRAYS
)
_VECTORS = "item_id BIGINT, vector ARRAY<DOUBLE>"


class Block(NamedTuple):
    """A block's user ids and its cells in coordinate (COO) format: user index, item index, value."""

    user_ids: np.ndarray
    users: np.ndarray
    items: np.ndarray
    values: np.ndarray


BlockFunction = Callable[[Block, pa.Table], pa.Table]


@dataclass(frozen=True)
class UserBlocks:
    """One packed row per block, a routing table from items to ``blocks``, and the hot users' cells."""

    packed: DataFrame
    routes: DataFrame
    n_blocks: int
    hot: BucketedFacts | None

    def apply(
        self, func: BlockFunction, schema: str, items: Lookup | None = None
    ) -> DataFrame:
        """Apply ``func`` to each block and its rows of ``items``, or just its item ids if omitted.

        ``items`` must have a row for every item. Hot users' cells are excluded.
        """

        def apply_to_block(packed: pa.Table, item_rows: pa.Table) -> pa.Table:
            return func(_unpack(packed, item_rows), item_rows)

        routed = (
            self.routes if items is None else items.frame.join(self.routes, "item_id")
        )
        replicated = routed.withColumn("block", F.explode("blocks")).drop("blocks")
        items_by_block = replicated.repartitionById(self.n_blocks, "block").groupBy(
            "block"
        )
        return (
            self.packed.groupBy("block")
            .cogroup(items_by_block)
            .applyInArrow(apply_to_block, schema)
        )

    def times(self, vectors: Lookup, width: int) -> DataFrame:
        """Return A'A times ``vectors`` as ``(item_id, vector)``. Every item must have a ``vector``."""
        partial_products = self.apply(
            _multiply_block, _VECTORS, vectors.select("vector")
        )
        if self.hot is not None:
            partial_products = partial_products.union(
                times_by_joins(self.hot, vectors, width)
            )
        # Items are unique within a block, so map-side aggregation would not reduce the shuffle.
        by_item = partial_products.repartition(self.n_blocks, "item_id").groupBy(
            "item_id"
        )
        return by_item.agg(elementwise("sum(vector[{i}])", width).alias("vector"))


@contextmanager
def user_blocks(
    cells: DataFrame, n_cells: int, users: DataFrame
) -> Iterator[UserBlocks | None]:
    """Yield the cells as blocks cached until the context exits, or None if there are too few cells.

    ``cells`` has ``(user_id, item_id, value)``; values of duplicate pairs are summed. ``users`` has
    each ``user_id`` with its cell count, ``user_n``.
    """
    if n_cells <= _MAX_JOINED_CELLS:
        yield None
        return
    parallelism = cells.sparkSession.sparkContext.defaultParallelism
    n_blocks = parallelism * math.ceil(n_cells / _MAX_BLOCK_CELLS / parallelism)
    hot_users = users.filter(F.col("user_n") > _MAX_USER_CELLS).select("user_id")
    hot_users = Lookup.materialize(hot_users, "user_id")
    hot_cells = None
    if hot_users.n_rows:
        hot_cells = BucketedFacts(
            materialize(attach(cells, hot_users, how="left_semi"))
        )
        cells = attach(cells, hot_users, how="left_anti")

    blocks = materialize(
        cells.withColumn("block", F.pmod(F.hash("user_id"), F.lit(n_blocks)))
        .repartitionById(n_blocks, "block")
        .groupBy("block")
        .applyInArrow(_pack, _BLOCKS)
    )
    block_items = blocks.select("block", F.explode("item_ids").alias("item_id"))
    routes = materialize(
        block_items.groupBy("item_id").agg(F.collect_list("block").alias("blocks"))
    )
    partitioned = blocks.drop("item_ids").repartitionById(n_blocks, "block")
    packed = partitioned.sortWithinPartitions("block").persist()
    try:
        # Populate the cache first; only then does Spark know the blocks need no further shuffle.
        packed.write.format("noop").mode("append").save()
        yield UserBlocks(packed, routes, n_blocks, hot_cells)
    finally:
        packed.unpersist()


def multiply(
    matrix: BucketedFacts, vectors: Lookup, output_key: str, width: int
) -> DataFrame:
    """Multiply the matrix or its transpose by the other side's vectors, as ``(output_key, vector)``."""
    products = elementwise("sum(value * vector[{i}])", width)
    return matrix.attach(vectors).groupBy(output_key).agg(products.alias("vector"))


def times_by_joins(matrix: BucketedFacts, vectors: Lookup, width: int) -> DataFrame:
    """Compute :meth:`UserBlocks.times` using joins, for matrices with few cells or few users."""
    user_vectors = Lookup.materialize(
        multiply(matrix, vectors, "user_id", width), "user_id"
    )
    return multiply(matrix, user_vectors, "item_id", width)


def _pack(cells: pa.Table) -> pa.Table:
    """Serialize a block's cells in user order, encoding items as indexes into the sorted item ids."""
    cells = cells.sort_by([("user_id", "ascending"), ("item_id", "ascending")])
    item_ids, item_indexes = np.unique(cells["item_id"], return_inverse=True)
    user_ids, cell_counts = np.unique(cells["user_id"], return_counts=True)
    return pa.table(
        {
            "block": cells["block"][:1],
            "item_ids": to_list_array(item_ids.astype(np.int64)[None]),
            "user_ids": [user_ids.astype(np.int64).tobytes()],
            "sizes": [cell_counts.astype(np.int32).tobytes()],
            "places": [item_indexes.astype(np.int32).tobytes()],
            "values": [np.asarray(cells["value"], float).tobytes()],
        }
    )


def _unpack(packed: pa.Table, item_rows: pa.Table) -> Block:
    """Deserialize a block from :func:`_pack`, remapping item indexes to positions in ``item_rows``."""
    user_ids, cell_counts, item_indexes, values = (
        np.frombuffer(packed[name][0].as_buffer(), dtype)
        for name, dtype in _ARRAYS.items()
    )
    users = np.arange(len(cell_counts)).repeat(cell_counts)
    items = np.argsort(item_rows["item_id"])[item_indexes]
    return Block(user_ids, users, items, values)


def _multiply_block(block: Block, item_rows: pa.Table) -> pa.Table:
    _, users, items, values = block
    vectors = to_matrix(item_rows["vector"]).copy()
    for column in vectors.T:
        user_sums = np.bincount(users, values * column.copy()[items])
        column[:] = np.bincount(items, values * user_sums[users])
    return pa.table(
        {
            "item_id": item_rows["item_id"].cast("int64"),
            "vector": to_list_array(vectors),
        }
    )
