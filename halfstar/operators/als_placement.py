"""Partitioning of ratings (sparse matrix cells) into blocks for alternating least squares.

Every block that holds one of a key's ratings needs its vector, so the partitioning determines the
shuffle volume. Keys are classified by rating count, as in a hybrid graph cut (Chen et al., 2015):

- An ordinary key is hash-partitioned to one block, which sends its vector to each block needing it.
- A popular key is also hash-partitioned, but its copies would grow with the number of blocks, so
  its vector is broadcast once per executor. Only a bounded number of the most rated keys qualify.
- A key with too many ratings for one block is split across several, salted by a hash of each row.
- A wide item has many ratings in every user block. Each block pre-aggregates its part of the item's
  normal equations, so no user vectors are shuffled for the items that most users rate.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from halfstar.defaults import SEED
from halfstar.functions.chance import seeded_hash
from halfstar.functions.reshape import explode_rows
from halfstar.operators.als_blocks import ORDINARY, POPULAR, SPLIT, WIDE
from halfstar.operators.entities import OTHER_SIDE, SIDES

# One key fills at most this fraction of a block, unless it has too few ratings to justify a relay.
_KEY_SHARE = 1 / 4
_MIN_SHARE_CELLS = 250_000
# Every block sends normal equations for a wide key, which can be as large as 150 vectors.
_WIDE_CELLS_PER_BLOCK = 1_000
# Below this count, shuffling one copy per rating is cheaper than a broadcast.
_MIN_POPULAR_CELLS = 4
_BANDS_PER_DOUBLING = 8


def assign_partitions(
    cells: DataFrame,
    n_cells: int,
    n_blocks: int,
    row_key: str,
    counts: DataFrame | None = None,
    max_popular: int = 0,
) -> DataFrame:
    """Emit a user-side and an item-side row for each rating, with its bucket in ``pile``.

    The item-side row is dropped if the user block pre-aggregates the rating for a wide item.
    The first ``n_blocks`` buckets are the user blocks, and the rest are the item blocks. At most
    ``max_popular`` keys per side are marked popular. ``cells`` is scanned only once if ``counts``
    provides one row per key, with its ``user_n`` or ``item_n``.
    """
    split_threshold = max(_MIN_SHARE_CELLS, n_cells / n_blocks * _KEY_SHARE)
    wide_threshold = _WIDE_CELLS_PER_BLOCK * n_blocks
    # A relay adds a stage, so items are marked wide only if some item needs a relay anyway.
    relay_threshold = max(split_threshold, wide_threshold)
    bins = (
        _key_count_histogram(cells, counts)
        if max_popular or n_cells > relay_threshold
        else []
    )

    assigned = cells
    for side in SIDES:
        n, side_bins = F.col(f"{side}_n"), [row for row in bins if row.side == side]
        has_wide = side == "item" and any(
            row.most > relay_threshold for row in side_bins
        )
        role = (
            F.when((n > wide_threshold) & has_wide, WIDE)
            .when(n > split_threshold, SPLIT)
            .when(_is_popular(n, side_bins, max_popular), POPULAR)
            .otherwise(ORDINARY)
        )
        salt = F.pmod(seeded_hash(row_key, side, SEED), F.ceil(n / split_threshold))
        block = F.pmod(F.hash(f"{side}_id") + salt, F.lit(n_blocks)).cast("int")
        assigned = assigned.withColumns(
            {f"{side}_role": role.cast("byte"), f"{side}_block": block}
        )
    exploded = assigned.select(
        _explode_by_side(n_blocks), "value", F.col("fold").cast("byte")
    )
    # No user block has a split user's vector, so a wide item keeps its ratings from those users.
    return exploded.filter((F.col("role") != WIDE) | (F.col("partner_role") == SPLIT))


def _key_count_histogram(cells: DataFrame, counts: DataFrame | None) -> list[Row]:
    """Return a log-scale histogram of ratings per key for each side, highest counts first."""
    if counts is None:
        side_counts = (cells[f"{side}_id", f"{side}_n"].distinct() for side in SIDES)
        counts = DataFrame.unionByName(*side_counts, allowMissingColumns=True)
    bins = (
        counts.select(
            explode_rows(
                {"side": F.lit(side), "n": F.col(f"{side}_n")} for side in SIDES
            )
        )
        .filter(F.isnotnull("n"))
        .groupBy("side", F.floor(F.log2("n") * _BANDS_PER_DOUBLING))
        .agg(
            F.count("*").alias("n_keys"),
            F.min("n").alias("fewest"),
            F.max("n").alias("most"),
        )
    )
    return sorted(bins.collect(), key=lambda row: -row.most)


def _is_popular(n: Column, bins: list[Row], max_popular: int) -> Column:
    """Check whether rating count ``n`` is in the top bins totaling at most ``max_popular`` keys."""
    n_keys, threshold = 0, None
    for row in bins:
        n_keys += row.n_keys
        if n_keys <= max_popular:
            threshold = max(row.fewest, _MIN_POPULAR_CELLS)
    return F.lit(False) if threshold is None else n >= threshold


def _explode_by_side(n_blocks: int) -> Column:
    # The partner's block is only needed when a vector is sent directly between the two blocks.
    is_sent = (F.col("user_role") == ORDINARY) | (F.col("item_role") == ORDINARY)
    return explode_rows(
        {
            "pile": F.col(f"{side}_block") + SIDES.index(side) * n_blocks,
            "id": F.col(f"{side}_id").cast("bigint"),
            "role": F.col(f"{side}_role"),
            "partner_role": F.col(f"{other_side}_role"),
            "partner_block": F.when(is_sent, F.col(f"{other_side}_block")).otherwise(0),
            "partner_id": F.col(f"{other_side}_id").cast("bigint"),
        }
        for side, other_side in OTHER_SIDE.items()
    )
