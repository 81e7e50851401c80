"""Uniform random shuffle into exactly sized shards, in a single exchange (Gustedt, 2008).

Under a uniform permutation, the row counts sent from each input partition to each output partition
follow a multivariate hypergeometric distribution. This count matrix is sampled first. Each input
then permutes its rows and routes them by the matrix, and each output permutes the rows it receives.

A shard may be too large for one task, so each output partition (``piece``) covers a range of one
shard's slots. The matrix is never materialized: each input partition derives its row from the seed.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halfstar.functions.chance import seeded_hash
from halfstar.llm.frames import (
    alias_columns,
    get_shuffle_partitions,
    unwrap_rows,
    wrap_rows,
)
from halfstar.sources.storage import materialize_as_table, read_table, write_table

# monotonically_increasing_id stores the row offset in these low bits and the partition id above.
_POSITION_BITS = 33


def shuffle_into_shards(df: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within that shard, both consecutive from 0.

    Shard row counts differ by at most one, with larger shards first, and every permutation is
    equally likely. The result is deterministic for the same input partitions, settings and seed.
    The input is materialized first so that a retried task routes the same rows the same way.

    Assignment is independent of row content. Null, empty, very long and identical texts and
    duplicate rows each get their own slot and are distributed like any other row. All columns are
    preserved, except that existing ``shard`` and ``slot`` columns are replaced. With fewer rows
    than shards, the last shards are empty. Empty input gives empty output.
    """
    if n_shards < 1:
        raise ValueError(f"there must be at least one shard, got {n_shards}")
    materialized_df = materialize_as_table(
        wrap_rows(df, origin=F.monotonically_increasing_id())
    )
    row_counts = dict(
        materialized_df.groupBy(F.shiftright("origin", _POSITION_BITS))
        .count()
        .collect()
    )
    source_sizes = np.array(
        [row_counts.get(source, 0) for source in range(max(row_counts, default=0) + 1)]
    )
    partitions_per_shard = math.ceil(
        max(len(row_counts), get_shuffle_partitions(df)) / n_shards
    )
    exchange = Exchange(source_sizes, n_shards, partitions_per_shard, seed)

    assigned_df = materialized_df.withColumn("piece", exchange.piece_of("origin"))
    shuffle_window = Window.partitionBy("piece").orderBy(
        seeded_hash("origin", "slots", seed)
    )
    shard, first_slot = exchange.start_of("piece")
    return unwrap_rows(
        assigned_df.repartitionById(n_shards * partitions_per_shard, "piece"),
        shard=shard,
        slot=first_slot + F.row_number().over(shuffle_window) - 1,
    )


def write_shards(df: DataFrame, folder: str, n_shards: int, seed: int = 0) -> DataFrame:
    """Write the result of :func:`shuffle_into_shards` to table ``shards``, partitioned by shard.

    Each file holds a sorted, contiguous range of one shard's slots. The ``manifest`` table is
    written last and lists the files: ``shard``, ``file`` (relative to ``folder``), ``n_bytes``,
    ``first_slot`` and ``n_rows``. Use it instead of the file names, which sort incorrectly with
    100,000 or more tasks.
    """
    shuffled_df = shuffle_into_shards(df, n_shards, seed).sortWithinPartitions(
        "shard", "slot"
    )
    written_df = write_table(shuffled_df, folder, "shards", "shard")
    file_metadata = written_df.metadataColumn("_metadata")
    # Keep the last four path components: table, version, shard and file name.
    relative_path = F.substring_index(file_metadata["file_path"], "/", -4)
    grouped_by_file = written_df.groupBy(
        "shard", *alias_columns(file=relative_path, n_bytes=file_metadata["file_size"])
    )
    manifest = grouped_by_file.agg(
        *alias_columns(first_slot=F.min("slot"), n_rows=F.count("*"))
    )
    write_table(manifest, folder, "manifest")
    return written_df


def build_read_plan(spark: SparkSession, folder: str, from_slot: int = 0) -> DataFrame:
    """List the :func:`write_shards` files to read when resuming training at ``from_slot``.

    Returns manifest rows in read order, each with the number of rows to ``skip`` at the start of
    its file. Exhausted and empty shards are omitted.
    """
    manifest = read_table(spark, folder, "manifest")
    remaining_files = manifest.filter(F.col("first_slot") + F.col("n_rows") > from_slot)
    rows_to_skip = F.greatest(from_slot - F.col("first_slot"), F.lit(0))
    return remaining_files.withColumn("skip", rows_to_skip).orderBy(
        "shard", "first_slot"
    )


@dataclass(frozen=True)
class Exchange:
    """Routing plan from source partitions to output partitions, with ``n_pieces`` per shard."""

    source_sizes: np.ndarray
    n_shards: int
    n_pieces: int
    seed: int

    def piece_sizes(self) -> np.ndarray:
        """Return each output partition's row count in shard order (the matrix's column sums)."""
        base_size, remainder = divmod(int(self.source_sizes.sum()), self.n_shards)
        shard_sizes = base_size + (np.arange(self.n_shards) < remainder)
        return np.diff(
            np.outer(shard_sizes, np.arange(self.n_pieces + 1)) // self.n_pieces
        ).ravel()

    def start_of(self, partition_col: str) -> tuple[Column, Column]:
        """Return an output partition's shard and first slot, matching :meth:`piece_sizes`."""
        base_size, remainder = divmod(int(self.source_sizes.sum()), self.n_shards)
        shard = f"int({partition_col} div {self.n_pieces})"
        shard_size = f"({base_size}L + int({shard} < {remainder}))"
        first_slot = (
            f"{partition_col} % {self.n_pieces} * {shard_size} div {self.n_pieces}"
        )
        return F.expr(shard), F.expr(first_slot)

    def counts_from(self, source: int) -> np.ndarray:
        """Return the number of rows a source sends to each output partition (one matrix row).

        The range of sources is repeatedly bisected, with one sample dividing its slots between the
        halves. Each sample is seeded by its range, so all sources in the range get the same split.
        """
        slot_counts = self.piece_sizes()
        start = 0
        end = len(self.source_sizes)
        while end - start > 1:
            middle = (start + end) // 2
            n_left = int(self.source_sizes[start:middle].sum())
            left_counts = sample_hypergeometric(
                self._chance(start, end), slot_counts, n_left
            )
            if source < middle:
                slot_counts, end = left_counts, middle
            else:
                slot_counts = slot_counts - left_counts
                start = middle
        return slot_counts

    def destinations(self, source: int) -> np.ndarray:
        """Return the output partition of each row in a source (the pre-exchange permutation)."""
        counts = self.counts_from(source)
        partition_ids = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
        return self._chance(source, source + 1).permutation(partition_ids)

    def piece_of(self, row_id_col: str) -> Column:
        """Map each row id to its output partition. The row data never leaves the JVM."""

        def assign_partitions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            get_destinations = lru_cache(maxsize=2)(self.destinations)
            for batch in batches:
                sources, offsets = np.divmod(batch.to_numpy(), 2**_POSITION_BITS)
                partition_ids = np.empty(len(batch), np.int32)
                for source in np.unique(sources).tolist():
                    partition_ids[sources == source] = get_destinations(source)[
                        offsets[sources == source]
                    ]
                yield pa.array(partition_ids)

        return F.arrow_udf(assign_partitions, "int")(row_id_col)

    def _chance(self, start: int, end: int) -> np.random.Generator:
        return np.random.default_rng([start, end, self.seed % 2**64])


def sample_hypergeometric(
    rng: np.random.Generator, population: np.ndarray, n_samples: int
) -> np.ndarray:
    """Sample ``n_samples`` items without replacement and return the count for each category.

    NumPy's sampler is limited to a billion items. This one selects every item with equal
    probability, then corrects any surplus or shortfall the same way until the total is exact. No
    step favors any item, so all subsets of the final size are equally likely.
    """
    sampled = np.zeros_like(population)
    while shortfall := n_samples - int(sampled.sum()):
        eligible = population - sampled if shortfall > 0 else sampled
        sampled = sampled + np.sign(shortfall) * rng.binomial(
            eligible, abs(shortfall) / eligible.sum()
        )
    return sampled
