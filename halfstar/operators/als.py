"""Matrix factorization by alternating least squares (Zhou, Wilkinson, Schreiber and Pan, 2008).

The ratings (matrix cells) are partitioned into blocks twice, by user and by item, and are never
shuffled again. A key is a user or an item, and its partners are the keys it shares a rating with.
In each half-step a block receives its partners' factor vectors, solves for its own keys and sends
their vectors to the blocks that need them. Only vectors are shuffled, and on a large matrix only
those that few blocks need: vectors of the most rated keys are broadcast, up to a fixed size limit.

MLlib has the same algorithm, but takes only 32-bit ids, gives all ratings of a key to one task,
and without native BLAS is several times slower. Here a heavily skewed key is split across several
blocks by salting. Each sends its partial normal equations (moments) to a reducer, the relay, which
sums them, solves once and distributes the vector. The result therefore matches standard ALS up to
rounding, regardless of partitioning. All cross-validation folds reuse the same blocks.

Over a whole fit the shuffled vectors are many times larger than the ratings. Concurrent fits are
therefore limited, and each cleans up its shuffle files as it goes, so disk usage does not grow
with the number of iterations or tuning candidates.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial
from threading import Semaphore
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from halfstar.defaults import SEED, TRAINING_ITERATIONS
from halfstar.functions.vectors import to_list_array, to_matrix
from halfstar.operators import als_blocks
from halfstar.operators.als_blocks import NO_FOLD, RELAY, SPLIT, Block
from halfstar.operators.als_placement import assign_partitions
from halfstar.operators.entities import OTHER_SIDE, SIDES
from halfstar.operators.lookup import Lookup, attach
from halfstar.session import run_in_parallel
from halfstar.sources.storage import (
    Checkpoints,
    current_version_path,
    materialize,
    read_table,
    write_table,
)

VECTOR_BROADCAST_SETTING = "spark.halfstar.vectorBroadcastBytes"
DEFAULT_VECTOR_BROADCAST = 256 * 2**20

# There is one block per core, within these bounds on a block's work and memory.
_MIN_BLOCK_CELLS = 40_000
_MAX_BLOCK_CELLS = 4_000_000
_MAX_RECEIVED_NUMBERS = 64_000_000
_TASKS_PER_CORE = 3
# Broadcasting triggers extra jobs, and saves few copies unless there are many blocks.
_MIN_CELLS_FOR_BROADCAST = 2_000_000
_MIN_BLOCKS_FOR_BROADCAST = 6
_ITERATIONS_PER_CHECKPOINT = 5
# Limit on the shuffled vector bytes a run retains, unless a single iteration exceeds it.
_MAX_SHUFFLE_BYTES = 2**28
# Training folds together saves jobs, but multiplies each block's input size and the disk usage.
_MAX_CELLS_FOR_JOINT_FOLDS = 1_000_000
# Further runs are queued once the active ones give each core this many tasks.
_WAITING_TASKS_PER_CORE = 1.5
_CELLS_BUNDLED_AT_ONCE = 2**18
# Spark copies a row many times in transit, which is fast only if the row fits in the CPU cache.
_MAX_PARCEL_BYTES = 2**17
_PARCELS_PER_BATCH = 16

# Serialized ratings for one bucket (``pile``), and the sum of their squared values.
_BUNDLES = pa.schema({"pile": "int32", "cells": "binary", "squares": "float64"})
# A serialized block, its partner ids, how many of those are popular and whether any is split.
_PACKED = pa.schema(
    {
        "arrays": pa.list_(pa.binary()),
        "partners": pa.list_(pa.int64()),
        "n_popular": "int64",
        "any_split": "bool",
    }
)
# Vector messages, each addressed to one block. ``id`` orders the messages from one sender. The
# message for a split key uses the key's id and is sent to every block.
_PARCELS = pa.schema(
    {"block": "int32", "sender": "int32", "id": "int64", "vectors": "binary"}
)
# Result rows: a key's vector, with its side as ``kind``, or a partial aggregate for an iteration.
# ``block`` is negative. They share a DataFrame with the vector messages to avoid extra jobs.
_FINDINGS = pa.schema(
    {
        "block": "int32",
        "kind": "string",
        "id": "int64",
        "numbers": pa.list_(pa.float64()),
    }
)
_LOSS = "loss"
_HELD_OUT = "held_out"
_WIDE_MOMENTS = "moments"
_MESSAGES = pa.unify_schemas([_PARCELS, _FINDINGS])
_MOMENTS = pa.schema({"split_id": "int64", "moments": "binary"})
# Vectors of popular keys, to be collected and broadcast.
_POPULAR = pa.schema({"popular_ids": "binary", "vectors": "binary"})
_OUTPUT = pa.unify_schemas([_MESSAGES, _MOMENTS, _POPULAR])

# Looks up the vectors of popular keys by id.
_VectorsById = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class FactorSettings:
    """ALS hyperparameters: rank, L2 penalty per rating, number of iterations and seed."""

    rank: int = 10
    penalty: float = 0.1
    iterations: int = TRAINING_ITERATIONS
    seed: int = SEED

    def __post_init__(self) -> None:
        if min(self.rank, self.penalty, self.iterations) <= 0:
            raise ValueError(
                f"rank, penalty and iterations must be positive, got {self}"
            )

    @property
    def description(self) -> str:
        """The tuned hyperparameters other than rank, formatted for reports."""
        return f"penalty={self.penalty}"

    @property
    def label(self) -> str:
        """A directory name built from every setting except the number of iterations."""
        return f"rank-{self.rank}-penalty-{float(self.penalty)}-seed-{self.seed}"


class Factorization(NamedTuple):
    """Fitted ``(id, factors)`` per side, and the loss history ``(iteration, n_rows, rmse, loss)``.

    The loss is the training objective, so it never increases: the mean over all ratings of the
    squared error plus the penalty times the squared norms of both vectors.
    """

    vectors: dict[str, DataFrame]
    losses: DataFrame


class _FitGroup(NamedTuple):
    """Fits that are trained together, each holding out one fold."""

    settings: FactorSettings
    held_out: Sequence[int]

    @property
    def shape(self) -> tuple[int, int]:
        """The shape of one key's vectors: ``(n_fits, rank)``."""
        return len(self.held_out), self.settings.rank

    def random_vectors(self, ids: np.ndarray) -> np.ndarray:
        """Return the initial vectors for the given item ids."""
        return als_blocks.random_vectors(ids, *self.shape, self.settings.seed)


class _RunState(NamedTuple):
    """The fits being trained and the checkpoints of their messages."""

    fits: _FitGroup
    checkpoints: Checkpoints


class _HalfStep(NamedTuple):
    """The update of one side in an iteration, and the kinds of result rows it should emit."""

    fits: _FitGroup
    iteration: int
    side: str
    wanted: Sequence[str]


@dataclass(frozen=True)
class BlockedMatrix:
    """A sparse matrix stored as one serialized row per side and block. See :func:`blocked_matrix`.

    ``items_needed`` lists the item ``id`` that each user ``block`` expects at each index
    (``place``), with an ``is_popular`` flag. ``n_copies`` is the number of vectors the blocks
    receive per iteration of one fit. ``turns`` limits the number of concurrent runs.
    """

    blocks: dict[str, DataFrame]
    items_needed: DataFrame
    n_blocks: int
    sum_of_squares: float
    sides_with_split_keys: frozenset[str]
    has_popular_keys: bool
    n_cells: int
    n_copies: int
    turns: Semaphore

    def factorize(
        self, settings: FactorSettings, memory: str | None = None
    ) -> Factorization:
        """Fit user and item factors on all ratings.

        ``memory`` is a checkpoint directory that must be specific to this matrix. The item vectors
        and the loss history are saved there every few iterations. A restarted fit resumes from the
        latest checkpoint and matches an uninterrupted fit, even with a different number of blocks.
        """
        fits = _FitGroup(settings, [NO_FOLD])
        kind = F.col("kind")
        state_dir = f"{memory}/{settings.label}" if memory else None
        start, messages = self._resume(fits, state_dir)
        spark, pending_writes = messages.sparkSession, []
        with Checkpoints() as checkpoints:
            for stop in [
                stop for stop in _checkpoint_iterations(settings) if stop > start
            ]:
                # Write the previous checkpoint interval's results while the next one runs.
                run_interval = partial(
                    self._run, messages, fits, start, stop, checkpoints
                )
                checkpointed, *_ = run_in_parallel(spark, run_interval, *pending_writes)
                checkpoints.remove_all_but(checkpointed)
                results = checkpointed.where(kind.isNotNull()).select(_FINDINGS.names)
                if state_dir:
                    pending_writes = [
                        partial(write_table, results, state_dir, f"iteration-{stop}")
                    ]
                start, messages = stop, checkpointed.where(~kind.eqNullSafe("item"))
        vectors = results.select("kind", "id", F.col("numbers").alias("factors"))
        by_side = {side: vectors.where(kind == side).drop("kind") for side in SIDES}
        return Factorization(by_side, _aggregate_losses(results, settings.penalty))

    def held_out_squares(self, settings: FactorSettings, n_folds: int) -> float:
        """Return the sum of squared errors when each fold is predicted by a fit on the others.

        A key with no ratings in the training folds gets a zero vector.
        """
        size = folds_per_run(self.n_cells, n_folds)
        runs = (
            _FitGroup(settings, range(start, start + size))
            for start in range(0, n_folds, size)
        )
        spark = self.items_needed.sparkSession
        return sum(
            run_in_parallel(spark, *(partial(self._score, fits) for fits in runs))
        )

    def _score(self, fits: _FitGroup) -> float:
        """Train the fits and return the sum of squared errors on their held-out folds."""
        n_iterations = fits.settings.iterations
        with self.turns, Checkpoints() as checkpoints:
            run, messages = _RunState(fits, checkpoints), self._first_parcels(fits)
            for iteration in range(1, n_iterations):
                messages = self._iterate(messages, run, iteration)
                if self._needs_checkpoint(fits, iteration):
                    messages = checkpoints.advance(messages)
            scored = self._iterate(messages, run, n_iterations, _HELD_OUT)
            return (
                checkpoints.advance(scored.agg(F.sum(F.col("numbers")[0]))).first()[0]
                or 0.0
            )

    def _needs_checkpoint(self, fits: _FitGroup, n_iterations: int) -> bool:
        """Return whether a run should checkpoint now to free its shuffle files.

        Runs that use relays or broadcasts already checkpoint in every iteration.
        """
        if self.sides_with_split_keys or self.has_popular_keys:
            return False
        n_bytes = (
            self.n_copies
            * len(fits.held_out)
            * fits.settings.rank
            * np.float32().itemsize
        )
        interval = max(
            1, min(_ITERATIONS_PER_CHECKPOINT, _MAX_SHUFFLE_BYTES // max(n_bytes, 1))
        )
        return n_iterations % interval == 0

    def _run(
        self,
        messages: DataFrame,
        fits: _FitGroup,
        start: int,
        stop: int,
        stretches: Checkpoints,
    ) -> DataFrame:
        """Run iterations ``start + 1`` through ``stop`` and return the checkpointed messages.

        The output includes the losses and the vectors. Intermediate checkpoints belong to
        ``stretches``, and only the final iteration's results outlive it.
        """
        with Checkpoints() as checkpoints:
            run = _RunState(fits, checkpoints)
            for iteration in range(start + 1, stop):
                messages = self._iterate(messages, run, iteration, _LOSS)
                if self._needs_checkpoint(fits, iteration - start):
                    messages = checkpoints.advance(messages)
            if stop < fits.settings.iterations:
                return stretches.add(self._iterate(messages, run, stop, _LOSS, "item"))
            messages = self._iterate(messages, run, stop, _LOSS, *SIDES)
            return materialize(messages.where(F.isnotnull("kind")))

    def _resume(self, fits: _FitGroup, state_dir: str | None) -> tuple[int, DataFrame]:
        """Return the last saved iteration (0 if none) and the input messages for the next one."""
        spark = self.items_needed.sparkSession
        for stop in reversed(_checkpoint_iterations(fits.settings)[:-1]):
            if state_dir and current_version_path(
                spark, state_dir, f"iteration-{stop}"
            ):
                results = read_table(spark, state_dir, f"iteration-{stop}")
                items, losses = (
                    results.where(F.col("kind") == kind) for kind in ("item", _LOSS)
                )
                messages = self._first_parcels(
                    fits, Lookup.measure(items["id", "numbers"], "id")
                )
                return stop, messages.unionByName(losses, allowMissingColumns=True)
        return 0, self._first_parcels(fits)

    def _first_parcels(
        self, fits: _FitGroup, saved_vectors: Lookup | None = None
    ) -> DataFrame:
        """Build each user block's initial messages from saved item vectors, or else random ones.

        Random vectors for popular items are omitted, as each block generates them from their ids.
        """

        def to_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if "numbers" in batch.schema.names:
                    vectors = to_matrix(batch["numbers"]).astype(np.float32)
                else:
                    vectors = fits.random_vectors(batch["id"].to_numpy())
                starts = np.flatnonzero(np.diff(batch["block"], prepend=-1))
                blocks = batch["block"].take(starts)
                offsets = batch["place"].take(starts)
                payloads = [chunk.tobytes() for chunk in np.split(vectors, starts[1:])]
                rows = _build_messages(
                    block=blocks, sender=blocks, id=offsets, vectors=payloads
                )
                yield from rows.to_batches()

        block_items = self.items_needed
        if saved_vectors is None:
            block_items = block_items.where(~F.col("is_popular"))
        else:
            block_items = attach(block_items, saved_vectors).repartitionById(
                self.n_blocks, "block"
            )
            block_items = block_items.sortWithinPartitions("block", "place")
        return block_items.mapInArrow(to_messages, _to_spark_schema(_MESSAGES))

    def _iterate(
        self, inbox: DataFrame, run: _RunState, iteration: int, *wanted: str
    ) -> DataFrame:
        """Solve for the users and then the items. Metrics are computed after both updates."""
        fits, checkpoints = run
        user_kinds = [kind for kind in wanted if kind == "user"]
        item_kinds = [kind for kind in wanted if kind != "user"]
        item_inbox = self._solve(
            inbox, _HalfStep(fits, iteration, "user", user_kinds), checkpoints
        )
        return self._solve(
            item_inbox, _HalfStep(fits, iteration, "item", item_kinds), checkpoints
        )

    def _solve(
        self, inbox: DataFrame, step: _HalfStep, checkpoints: Checkpoints
    ) -> DataFrame:
        """Solve for every key on one side and return the messages for the other side."""
        needs_relay = step.side in self.sides_with_split_keys
        if self.has_popular_keys:
            # Every half-step is checkpointed here, so the final user vectors can skip the shuffle.
            is_final = F.col("kind").eqNullSafe("user")
            with _popular_vectors(inbox, step) as get_popular:
                incoming = inbox.where(F.isnotnull("block") & ~is_final)
                output = self._solve_blocks(incoming, step, get_popular)
                if (
                    step.side == "item"
                    and step.iteration == step.fits.settings.iterations
                ):
                    output = output.unionByName(
                        inbox.where(is_final), allowMissingColumns=True
                    )
                output = checkpoints.advance(output)
        else:
            output = self._solve_blocks(inbox, step)
            # Checkpoint so the moments can be shuffled to the relays without the vector messages.
            output = checkpoints.advance(output) if needs_relay else output
        messages = output.where(F.isnull("split_id")).drop(*_MOMENTS.names)
        if not needs_relay:
            return messages
        all_blocks = F.sequence(F.lit(0), F.lit(self.n_blocks - 1))
        receivers = F.when(F.col("sender") == RELAY, all_blocks).otherwise(
            F.array("block")
        )
        relayed = (
            output.where(F.isnotnull("split_id"))
            .select(_MOMENTS.names)
            .repartition("split_id")
            .mapInArrow(partial(_relay, step), _to_spark_schema(_MESSAGES))
            .withColumn("block", F.explode(receivers))
        )
        return messages.unionByName(relayed, allowMissingColumns=True)

    def _solve_blocks(
        self, inbox: DataFrame, step: _HalfStep, get_popular: _VectorsById | None = None
    ) -> DataFrame:
        """Solve each block and return its messages, relay moments and vectors to broadcast."""
        fits = step.fits

        def solve_block(block_row: pa.Table, messages: pa.Table) -> pa.Table:
            if block_row.num_rows == 0:
                return _forward_results(messages.filter(messages["kind"].is_valid()))
            block = als_blocks.unpack(block_row["arrays"][0])
            received = _gather_partner_vectors(block, messages, fits, get_popular)
            factors = als_blocks.solve(
                block, received, fits.held_out, fits.settings.penalty
            )
            return _concat_outputs(
                _build_vector_messages(block, factors),
                *_compute_block_results(step, block, factors, received),
                _build_relay_moments(
                    als_blocks.partial_moments(block, received, fits.held_out)
                ),
                *_build_broadcast_rows(block, factors),
            )

        shuffled = inbox.select(_MESSAGES.names).repartitionById(self.n_blocks, "block")
        blocks = self.blocks[step.side].select("block", "arrays")
        cogrouped = blocks.groupBy("block").cogroup(shuffled.groupBy("block"))
        return cogrouped.applyInArrow(solve_block, _to_spark_schema(_OUTPUT))


def folds_per_run(n_cells: int, n_folds: int) -> int:
    """Return how many cross-validation folds to train together: all, or one on a large matrix."""
    return n_folds if n_cells <= _MAX_CELLS_FOR_JOINT_FOLDS else 1


def block_count(
    cores: int, n_cells: int, n_keys: int, floats_per_key: int, concurrent_runs: int = 1
) -> int:
    """Choose the number of blocks for a matrix whose larger side has ``n_keys`` keys."""
    max_cells = _MAX_BLOCK_CELLS
    if n_keys * floats_per_key > _MAX_RECEIVED_NUMBERS:
        max_cells = min(max_cells, _MAX_RECEIVED_NUMBERS // floats_per_key)
    min_blocks = math.ceil(n_cells / max_cells)
    if min_blocks > cores:
        return cores * math.ceil(min_blocks / cores)
    # More blocks mean more copies of each vector, so use fewer when runs share the cores.
    parallelism = min(cores, math.ceil(_TASKS_PER_CORE * cores / concurrent_runs))
    return max(min_blocks, min(parallelism, n_cells // _MIN_BLOCK_CELLS + 1))


@contextmanager
def blocked_matrix(
    cells: DataFrame,
    n_cells: int,
    n_blocks: int,
    row_key: str,
    counts: DataFrame | None = None,
    floats_per_key: int = FactorSettings.rank,
    concurrent_runs: int = 1,
) -> Iterator[BlockedMatrix]:
    """Partition ratings into cached blocks backed by a checkpoint, and release both on exit.

    ``cells`` has ``user_id``, ``item_id``, ``value``, ``fold``, a unique ``row_key``, and the
    rating counts of the user and the item in ``user_n`` and ``item_n``. It is scanned only once
    if ``counts`` provides one row per key, with its count in one of those two columns.

    The combined broadcast size of ``concurrent_runs`` runs, with ``floats_per_key`` values per
    key, stays within the session's ``spark.halfstar.vectorBroadcastBytes``.
    """
    spark, max_popular = cells.sparkSession, 0
    max_runs = math.ceil(
        _WAITING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism / n_blocks
    )
    if n_cells >= _MIN_CELLS_FOR_BROADCAST and n_blocks >= _MIN_BLOCKS_FOR_BROADCAST:
        max_bytes = int(
            spark.conf.get(VECTOR_BROADCAST_SETTING, str(DEFAULT_VECTOR_BROADCAST))
        )
        key_bytes = np.int64().itemsize + floats_per_key * np.float32().itemsize
        max_popular = max(max_bytes, 0) // (key_bytes * min(max_runs, concurrent_runs))

    with Checkpoints() as checkpoints, ExitStack() as cleanup:
        assigned = assign_partitions(
            cells, n_cells, n_blocks, row_key, counts, max_popular
        )
        bundles, metrics = checkpoints.add_with(
            assigned.mapInArrow(_bundle_cells, _to_spark_schema(_BUNDLES)),
            squares=F.zeroifnull(
                F.sum(F.when(F.col("pile") < n_blocks, F.col("squares")))
            ),
        )
        partition_jobs = (
            partial(_partition_blocks, bundles, side, n_blocks) for side in SIDES
        )
        blocks, partner_stats = {}, {}
        for side, result in zip(
            SIDES, run_in_parallel(spark, *partition_jobs), strict=True
        ):
            blocks[side], partner_stats[side] = result
        for cached in blocks.values():
            cleanup.callback(cached.unpersist)
        split_sides = frozenset(
            OTHER_SIDE[side] for side in SIDES if partner_stats[side].any_split
        )
        items_needed = blocks["user"].select(
            "block",
            (F.size("partners") - F.col("n_popular")).alias("n_sent"),
            F.posexplode("partners").alias("place", "id"),
        )
        yield BlockedMatrix(
            blocks,
            items_needed.selectExpr(
                "block", "place", "id", "place >= n_sent AS is_popular"
            ),
            n_blocks,
            metrics["squares"],
            split_sides,
            any(partner_stats[side].n_popular for side in SIDES),
            n_cells,
            sum(partner_stats[side].n_copies for side in SIDES),
            Semaphore(max_runs),
        )


def _bundle_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize ratings into a few rows per bucket to reduce shuffle size and sorting."""

    def serialize(buffered: list[pa.RecordBatch]) -> pa.RecordBatch:
        cells = pa.Table.from_batches(buffered).combine_chunks().sort_by("pile")
        buckets = cells["pile"].to_numpy()
        starts = np.flatnonzero(np.diff(buckets, prepend=-1))
        sums_of_squares = np.add.reduceat(
            np.square(cells["value"], dtype=float), starts
        )
        columns = [buckets[starts], als_blocks.bundle(cells, starts), sums_of_squares]
        return pa.record_batch(columns, schema=_BUNDLES)

    buffered, n_buffered = [], 0
    for batch in batches:
        buffered.append(batch)
        n_buffered += len(batch)
        if n_buffered >= _CELLS_BUNDLED_AT_ONCE:
            yield serialize(buffered)
            buffered, n_buffered = [], 0
    if n_buffered:
        yield serialize(buffered)


def _partition_blocks(
    bundles: DataFrame, side: str, n_blocks: int
) -> tuple[DataFrame, Row]:
    """Return one side's blocks, cached and partitioned by block id, and their partner stats."""
    # Unlike a grouped map, an aggregate lets Spark see that each block stays in its partition.
    pack_udf = F.arrow_udf(_pack_block, _to_spark_schema(_PACKED))
    cached = (
        bundles.where(F.floor(F.col("pile") / n_blocks) == SIDES.index(side))
        .select((F.col("pile") % n_blocks).alias("block"), "cells")
        .repartitionById(n_blocks, "block")
        .groupBy("block")
        .agg(pack_udf("block", "cells").alias("packed"))
        .select("block", "packed.*")
        .sortWithinPartitions("block")
        .persist()
    )
    # Materialize the cache: only then does Spark know that the blocks need no further shuffle.
    cached.write.format("noop").mode("append").save()
    partner_stats = cached.agg(
        F.zeroifnull(F.sum(F.size("partners"))).alias("n_copies"),
        F.sum("n_popular").alias("n_popular"),
        F.bool_or("any_split").alias("any_split"),
    )
    return cached, partner_stats.first()


def _pack_block(block: pa.Array, bundles: pa.Array) -> pa.Scalar:
    cells = als_blocks.unbundle(bundles)
    any_split = bool(cells["partner_role"].to_numpy().max() >= SPLIT)
    return pa.scalar(
        (*als_blocks.pack(block[0].as_py(), cells), any_split), pa.struct(_PACKED)
    )


def _checkpoint_iterations(settings: FactorSettings) -> list[int]:
    """Return the iterations after which messages are checkpointed, including the final one."""
    interval = _ITERATIONS_PER_CHECKPOINT
    return [*range(interval, settings.iterations, interval), settings.iterations]


def _build_messages(**columns: Any) -> pa.Table:
    """Build a message table from the given columns, filling the rest with nulls."""
    nulls = {
        field.name: pa.nulls(len(columns["block"]), field.type) for field in _MESSAGES
    }
    return pa.table(nulls | columns, _MESSAGES)


def _build_vector_messages(block: Block, vectors: np.ndarray) -> pa.Table:
    """Build messages that send this block's vectors to the other side's blocks that need them."""
    is_start = np.diff(block["receivers"], prepend=-1) != 0
    is_start[:: max(_MAX_PARCEL_BYTES // vectors[0].nbytes, 1)] = True
    starts = np.flatnonzero(is_start)
    payloads = [
        vectors.take(keys, 0).tobytes()
        for keys in np.split(block["outgoing"], starts)[1:]
    ]
    senders = block["number"].repeat(len(starts))
    rows = _build_messages(
        block=block["receivers"][starts], sender=senders, id=starts, vectors=payloads
    )
    return pa.Table.from_batches(rows.to_batches(_PARCELS_PER_BATCH), _MESSAGES)


def _compute_block_results(
    step: _HalfStep, block: Block, factors: np.ndarray, received: np.ndarray
) -> Iterator[pa.Table]:
    """Yield the requested results for a block's unsplit keys, and moments for wide partners."""
    wide_moments = dict(als_blocks.partner_moments(block, factors, step.fits.held_out))
    for kind in [*step.wanted, _WIDE_MOMENTS] if wide_moments else step.wanted:
        ids = [step.iteration]
        is_unsplit = ~block["is_split"]
        if kind == _WIDE_MOMENTS:
            ids = list(wide_moments)
            values = [sums.ravel() for sums in wide_moments.values()]
        elif kind == _LOSS:
            values = [als_blocks.loss_terms(block, factors, received)]
        elif kind == _HELD_OUT:
            values = [
                [
                    als_blocks.held_out_squares(
                        block, factors, received, step.fits.held_out
                    )
                ]
            ]
        else:
            ids = block["ids"][is_unsplit]
            values = factors[is_unsplit, 0]
        block_ids = ~block["number"].repeat(len(ids))
        lists = to_list_array(np.array(values, float))
        yield _build_messages(
            block=block_ids, kind=pa.repeat(kind, len(ids)), id=ids, numbers=lists
        )


def _aggregate_losses(results: DataFrame, penalty: float) -> DataFrame:
    n_rows, sse, sq_norms = (F.sum(F.col("numbers")[term]) for term in range(3))
    return (
        results.where(F.col("kind") == _LOSS)
        .groupBy(F.col("id").cast("int").alias("iteration"))
        .agg(
            n_rows.cast("bigint").alias("n_rows"),
            F.sqrt(sse / n_rows).alias("rmse"),
            ((sse + penalty * sq_norms) / n_rows).alias("loss"),
        )
    )


def _gather_partner_vectors(
    block: Block,
    messages: pa.Table,
    fits: _FitGroup,
    get_popular: _VectorsById | None = None,
) -> np.ndarray:
    """Assemble a block's partner vectors in the order in which the block indexes them."""
    senders = messages["sender"].to_numpy()
    ids = messages["id"].fill_null(0).to_numpy()
    is_needed = (senders != RELAY) | np.isin(ids, block["split_partners"])
    order = (i for i in np.lexsort((ids, senders)) if is_needed[i])
    payload = b"".join(messages["vectors"][i].as_buffer() for i in order)
    sent = np.frombuffer(payload, np.float32).reshape(-1, *fits.shape)
    return (
        np.concatenate([sent, get_popular(block["popular_partners"])])
        if get_popular
        else sent
    )


@contextmanager
def _popular_vectors(
    inbox: DataFrame, step: _HalfStep
) -> Iterator[_VectorsById | None]:
    """Yield a lookup of popular vectors for one half-step, or None if the messages include them."""
    if "popular_ids" not in inbox.columns:
        yield step.fits.random_vectors if step.iteration == 1 else None
        return
    broadcast = inbox.sparkSession.sparkContext.broadcast(
        _collect_popular(inbox, step.fits)
    )

    def get_vectors(wanted: np.ndarray) -> np.ndarray:
        ids, vectors = broadcast.value
        return vectors.take(ids.searchsorted(wanted), axis=0)

    try:
        yield get_vectors
    finally:
        broadcast.destroy()


def _collect_popular(
    inbox: DataFrame, fits: _FitGroup
) -> tuple[np.ndarray, np.ndarray]:
    """Collect one side's popular ids and their vectors to the driver, sorted by id."""
    rows = inbox.where(F.isnotnull("popular_ids")).select(_POPULAR.names).toArrow()
    ids = np.frombuffer(
        b"".join(payload.as_buffer() for payload in rows["popular_ids"]), np.int64
    )
    ids, positions = np.unique(ids, return_inverse=True)
    vectors = np.empty((len(ids), *fits.shape), np.float32)
    offset = 0
    for payload in rows["vectors"]:
        chunk = np.frombuffer(payload.as_buffer(), np.float32).reshape(-1, *fits.shape)
        vectors[positions[offset : offset + len(chunk)]] = chunk
        offset += len(chunk)
    return ids, vectors


def _build_broadcast_rows(block: Block, vectors: np.ndarray) -> Iterator[pa.Table]:
    """Yield the ids and vectors of a block's popular keys, chunked to the message size limit."""
    popular_idx = np.flatnonzero(block["is_popular"])
    chunk_size = max(_MAX_PARCEL_BYTES // vectors[0].nbytes, 1)
    for start in range(0, len(popular_idx), chunk_size):
        keys = popular_idx[start : start + chunk_size]
        yield pa.table(
            [[block["ids"][keys].tobytes()], [vectors[keys].tobytes()]], schema=_POPULAR
        )


def _build_relay_moments(moments: Iterable[tuple[int, np.ndarray]]) -> pa.Table:
    rows = [{"split_id": key, "moments": sums.tobytes()} for key, sums in moments]
    return pa.Table.from_pylist(rows, _MOMENTS)


def _forward_results(results: pa.Table) -> pa.Table:
    """Pass earlier result rows through, converting wide-key moments into input for the relays."""
    is_wide = results["kind"].to_numpy() == _WIDE_MOMENTS
    wide_rows = results.filter(is_wide)
    moments = (sums.values.to_numpy() for sums in wide_rows["numbers"])
    relay_rows = _build_relay_moments(
        zip(wide_rows["id"].to_pylist(), moments, strict=True)
    )
    return _concat_outputs(results.filter(~is_wide), relay_rows)


def _concat_outputs(*tables: pa.Table) -> pa.Table:
    """Concatenate tables into the output schema, filling missing columns with nulls."""
    return pa.concat_tables([_OUTPUT.empty_table(), *tables], promote_options="default")


def _relay(
    step: _HalfStep, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals, (settings, held_out) = defaultdict(float), step.fits
    for batch in batches:
        for row in batch.to_pylist():
            totals[row["split_id"]] += np.frombuffer(row["moments"])
    for key, sums in totals.items():
        moments = sums.reshape(len(held_out), 2, settings.rank + 2, -1)
        factors, held_out_sse, loss = als_blocks.solve_moments(
            moments, settings.penalty
        )
        results = {
            step.side: {"id": key, "numbers": factors[0].tolist()},
            _LOSS: {"id": step.iteration, "numbers": loss},
            _HELD_OUT: {"id": step.iteration, "numbers": [held_out_sse]},
        }
        rows = [
            {"block": ~(key % RELAY), "kind": kind, **results[kind]}
            for kind in step.wanted
        ]
        message = {"sender": RELAY, "id": key, "vectors": factors.tobytes()}
        yield pa.RecordBatch.from_pylist([message, *rows], _MESSAGES)


def _to_spark_schema(schema: pa.Schema) -> StructType:
    return from_arrow_schema(schema)
