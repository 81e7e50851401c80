"""Exchange clustering (Kneser and Ney, 1993) of token stream units for a class-based model.

Bigram counts are materialized once, in sparse blocks of units, and class assignments are stored in
a table. In each sweep, every task finds the maximum-likelihood class for a subset of its units.
The classes of a bounded number of frequent *resident* units are sent to every task; the rest are
joined to the blocks that need them. Only resident classes and class transition counts are collected
to the driver.

A frequent unit may be adjacent to nearly every other unit, so resident units store only their
resident neighbours. The blocks of non-resident units supply the remaining counts by class.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.frames import get_shuffle_partitions
from halfstar.llm.words import (
    combine_hashes,
    batch_by_size,
    find_run_starts,
    iter_value_counts,
)
from halfstar.operators.lookup import Lookup, attach
from halfstar.sources.storage import materialize, materialize_as_table

_BLOCK_SCHEMA = "block BIGINT, counts BINARY"
_CELLS_PER_BLOCK = 2**22
_CELLS_PER_MERGE = 2**20
_UNITS_PER_STEP = 32


@dataclass(frozen=True)
class TokenStreams:
    """Tokenized texts with a vocabulary of ``n_units`` units and ``n_tokens`` tokens in total.

    Every text ends with the same unit. ``read`` converts batches of ``rows`` to arrays of complete
    texts. The classes of the first ``n_resident`` units are sent to every task.
    """

    rows: DataFrame
    read: Callable[[Iterable[pa.RecordBatch]], Iterator[np.ndarray]]
    n_units: int
    n_resident: int
    n_tokens: int


@dataclass(frozen=True)
class Clustering:
    """A table mapping each ``unit`` to its ``class``, plus the class transition counts.

    ``resident`` is a local copy of the resident units' classes.
    """

    classes: DataFrame
    resident: np.ndarray
    transitions: np.ndarray


def log_likelihood(transitions: np.ndarray) -> float:
    """Return the corpus log-likelihood under the class bigram model, up to a constant."""
    return _x_log_x(transitions).sum() - 2 * _x_log_x(transitions.sum(axis=0)).sum()


def cluster_units(streams: TokenStreams, n_classes: int, sweeps: int) -> Clustering:
    """Cluster units using all their bigrams. The result doesn't depend on which units are resident.

    Units are reassigned in parallel, so each sweep updates only a fraction of them. A sweep that
    lowers the likelihood is discarded, and the fraction is halved.
    """
    spark = streams.rows.sparkSession
    n_units = streams.n_units
    n_cells = 2 * max(min(n_units**2, streams.n_tokens), n_units * n_classes)
    n_blocks = max(
        math.ceil(n_cells / _CELLS_PER_BLOCK), get_shuffle_partitions(streams.rows)
    )
    layout = _BlockLayout(
        n_units, min(n_blocks, n_units), n_classes, streams.n_resident
    )
    # A block with no bigrams must still emit the class assignments of its units.
    empty_counts = F.lit(_compress_counts(*np.empty((2, 0), np.int64)))
    blocks = materialize(
        streams.rows.mapInArrow(
            partial(_count_bigrams, layout, streams.read), _BLOCK_SCHEMA
        )
        .union(spark.range(layout.n_blocks, numPartitions=1).select("id", empty_counts))
        .repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(_merge_counts, _BLOCK_SCHEMA)
    ).coalesce(spark.sparkContext.defaultParallelism)
    required_units = None
    if n_units > streams.n_resident:
        find_required_units = partial(_find_required_units, layout)
        required_units = materialize(
            blocks.mapInArrow(find_required_units, "block BIGINT, unit BIGINT")
        )

    def evaluate_assignment(assignment: DataFrame) -> tuple[Clustering, DataFrame]:
        classes = materialize_as_table(assignment)
        resident_table = (
            classes.filter(F.col("unit") < streams.n_resident).toArrow().sort_by("unit")
        )
        resident_classes = resident_table["class"].to_numpy()
        enriched_blocks = (
            blocks
            if required_units is None
            else _propagate_classes(layout, blocks, required_units, classes)
        )
        count_transitions = partial(_count_transitions, layout, resident_classes)
        cells = enriched_blocks.mapInArrow(
            count_transitions, "cell BIGINT, n BIGINT"
        ).groupBy("cell")
        totals = cells.agg(F.sum("n").alias("n")).toArrow()
        flat_counts = np.bincount(
            totals["cell"].to_numpy(), totals["n"].to_numpy(), n_classes**2
        )
        return (
            Clustering(
                classes,
                resident_classes,
                flat_counts.reshape(n_classes, -1).astype(float),
            ),
            enriched_blocks,
        )

    round_robin = spark.range(n_units).selectExpr(
        "id AS unit", f"int(id % {n_classes}) AS class"
    )
    (best, enriched_blocks), update_fraction = evaluate_assignment(round_robin), 0.5
    for sweep in range(sweeps):
        choose_classes = partial(
            _choose_classes,
            layout,
            best.resident,
            best.transitions,
            sweep,
            update_fraction,
        )
        candidate = evaluate_assignment(
            enriched_blocks.mapInArrow(choose_classes, "unit BIGINT, class INT")
        )
        if log_likelihood(candidate[0].transitions) >= log_likelihood(best.transitions):
            best, enriched_blocks = candidate
        else:
            update_fraction /= 2
    return best


def _propagate_classes(
    layout: _BlockLayout,
    blocks: DataFrame,
    required_units: DataFrame,
    classes: DataFrame,
) -> DataFrame:
    """Join each block to its required unit classes, then to the context counts emitted for it."""
    blocks_with_classes = _attach_entry_lists(
        blocks, attach(required_units, Lookup.measure(classes, "unit"))
    )
    context_counts = blocks_with_classes.mapInArrow(
        partial(_emit_context_counts, layout), "block BIGINT, place BIGINT, n BIGINT"
    )
    return _attach_entry_lists(
        blocks_with_classes,
        context_counts.groupBy("block", "place").agg(F.sum("n").alias("n")),
    )


def _attach_entry_lists(blocks: DataFrame, entries: DataFrame) -> DataFrame:
    """Attach each value column of ``entries`` as a per-block array, sorted by the first of them."""
    value_columns = entries.columns[1:]
    sorted_entries = F.sort_array(F.collect_list(F.struct(*value_columns))).alias(
        "entries"
    )
    entry_lists = (
        entries.groupBy("block")
        .agg(sorted_entries)
        .select("block", *(f"entries.{name}" for name in value_columns))
    )
    return attach(blocks, Lookup.materialize(entry_lists, "block"))


class _Contexts(NamedTuple):
    """Units with their current classes, context counts by side and class, and self-bigram counts."""

    units: np.ndarray
    homes: np.ndarray
    by_class: np.ndarray
    doubled: np.ndarray


@dataclass(frozen=True)
class _BlockLayout:
    """Round-robin partitioning of units into blocks, with one cell per unit, side and neighbour."""

    n_units: int
    n_blocks: int
    n_classes: int
    n_resident: int

    @property
    def block_cells(self) -> int:
        return math.ceil(self.n_units / self.n_blocks) * 2 * self.n_units

    def cells(self, stream: np.ndarray) -> np.ndarray:
        """Return both cells of each bigram, omitting resident units' non-resident neighbours."""
        rows, blocks = np.divmod(stream, self.n_blocks)
        row_offsets = blocks * self.block_cells + rows * 2 * self.n_units
        cell_indices = np.concatenate(
            (
                row_offsets + np.roll(stream, -1),
                row_offsets + self.n_units + np.roll(stream, 1),
            )
        )
        if self.n_units > self.n_resident:
            is_resident = stream < self.n_resident
            cell_indices = cell_indices[
                np.concatenate(
                    [~is_resident | np.roll(is_resident, shift) for shift in (-1, 1)]
                )
            ]
        return cell_indices.astype(np.min_scalar_type(self.n_blocks * self.block_cells))

    def units_of(self, block: pa.StructScalar) -> np.ndarray:
        return np.arange(block["block"].as_py(), self.n_units, self.n_blocks)

    def contexts(
        self, block: pa.StructScalar, resident_classes: np.ndarray
    ) -> _Contexts:
        """Compute the context counts for a block's units."""
        units, (cells, counts) = self.units_of(block), _decompress_counts(
            block["counts"].as_py()
        )
        sides = cells // self.n_units
        neighbours = cells - sides * self.n_units
        flat_indices = sides * self.n_classes + _get_unit_classes(
            neighbours, block, resident_classes
        )
        by_class = np.bincount(flat_indices, counts, len(units) * 2 * self.n_classes)
        if "place" in block and block["place"].is_valid:
            by_class[_get_list_values(block, "place")] += _get_list_values(block, "n")
        is_self_bigram = neighbours == units[sides >> 1]
        self_counts = (
            np.bincount(sides[is_self_bigram] >> 1, counts[is_self_bigram], len(units))
            / 2
        )
        current_classes = _get_unit_classes(units, block, resident_classes)
        return _Contexts(
            units, current_classes, by_class.reshape(len(units), 2, -1), self_counts
        )


def _get_unit_classes(
    units: np.ndarray, block: pa.StructScalar, resident_classes: np.ndarray
) -> np.ndarray:
    classes = resident_classes.take(units, mode="clip")
    non_resident = np.flatnonzero(units >= len(resident_classes))
    if len(non_resident):
        classes[non_resident] = _get_joined_classes(units[non_resident], block)
    return classes


def _get_joined_classes(units: np.ndarray, block: pa.StructScalar) -> np.ndarray:
    return _get_list_values(block, "class")[
        np.searchsorted(_get_list_values(block, "unit"), units)
    ]


def _get_list_values(block: pa.StructScalar, name: str) -> np.ndarray:
    return block[name].values.to_numpy()


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return (row for batch in batches for row in batch.to_struct_array())


def _count_bigrams(
    layout: _BlockLayout, read_tokens: Callable, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for cells, counts in iter_value_counts(map(layout.cells, read_tokens(batches))):
        block_starts = np.arange(layout.n_blocks + 1) * layout.block_cells
        bounds = np.searchsorted(cells, block_starts.astype(cells.dtype))
        blocks = np.flatnonzero(np.diff(bounds))
        spans = (slice(bounds[block], bounds[block + 1]) for block in blocks)
        compressed = [
            _compress_counts(cells[span] % layout.block_cells, counts[span])
            for span in spans
        ]
        yield pa.record_batch({"block": blocks, "counts": compressed})


def _merge_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row.as_py() for row in _iter_rows(batches))
    for block, block_rows in groupby(rows, lambda row: row["block"]):
        cells = counts = np.empty(0, np.int64)
        partial_counts = (
            _decompress_counts(block_row["counts"]) for block_row in block_rows
        )
        for group in batch_by_size(
            partial_counts, lambda pair: len(pair[0]), _CELLS_PER_MERGE
        ):
            cells, counts = map(
                np.concatenate, zip((cells, counts), *group, strict=True)
            )
            order = np.argsort(cells, kind="stable")
            run_starts = find_run_starts(cells[order])
            cells = cells[order[run_starts]]
            counts = np.add.reduceat(counts[order], run_starts)
        yield pa.record_batch(
            {"block": [block], "counts": [_compress_counts(cells, counts)]}
        )


def _compress_counts(cells: np.ndarray, counts: np.ndarray) -> bytes:
    deltas = np.diff(cells.astype(np.int64), prepend=0)
    return zstandard.compress(np.concatenate((deltas, counts)).tobytes(), level=1)


def _decompress_counts(compressed: bytes) -> tuple[np.ndarray, np.ndarray]:
    deltas, counts = np.frombuffer(zstandard.decompress(compressed), np.int64).reshape(
        2, -1
    )
    return np.cumsum(deltas), counts


def _find_required_units(
    layout: _BlockLayout, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in _iter_rows(batches):
        neighbours = _decompress_counts(block["counts"].as_py())[0] % layout.n_units
        units = np.append(neighbours, layout.units_of(block))
        required_units = pa.array(units[units >= layout.n_resident]).unique()
        yield pa.record_batch(
            {
                "block": pa.repeat(block["block"], len(required_units)),
                "unit": required_units,
            }
        )


def _emit_context_counts(
    layout: _BlockLayout, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the counts that non-resident units contribute to their resident neighbours' contexts.

    ``place`` is the flat index into the target block's context counts.
    """
    for block in _iter_rows(batches):
        cells, counts = _decompress_counts(block["counts"].as_py())
        sides, neighbours = np.divmod(cells, layout.n_units)
        units = layout.units_of(block)[sides >> 1]
        if (
            should_emit := (units >= layout.n_resident)
            & (neighbours < layout.n_resident)
        ).any():
            rows, blocks = np.divmod(neighbours[should_emit], layout.n_blocks)
            opposite_sides = 2 * rows + 1 - sides[should_emit] % 2
            flat_indices = opposite_sides * layout.n_classes + _get_joined_classes(
                units[should_emit], block
            )
            yield pa.record_batch(
                {"block": blocks, "place": flat_indices, "n": counts[should_emit]}
            )


def _count_transitions(
    layout: _BlockLayout,
    resident_classes: np.ndarray,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    transitions = np.zeros((layout.n_classes, layout.n_classes), np.int64)
    for block in _iter_rows(batches):
        contexts = layout.contexts(block, resident_classes)
        np.add.at(transitions, contexts.homes, contexts.by_class[:, 0].astype(np.int64))
    yield pa.record_batch(
        {"cell": np.arange(transitions.size), "n": transitions.ravel()}
    )


def _choose_classes(
    layout: _BlockLayout,
    resident_classes: np.ndarray,
    transitions: np.ndarray,
    sweep: int,
    share: float,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in _iter_rows(batches):
        units, classes, by_class, self_counts = layout.contexts(block, resident_classes)
        uniform_draws = (
            combine_hashes(units.astype(np.uint64), np.array(sweep)) / 2.0**64
        )
        sampled_rows = np.flatnonzero(
            (uniform_draws < share) & by_class.any(axis=(1, 2))
        )
        for start in range(0, len(sampled_rows), _UNITS_PER_STEP):
            rows = sampled_rows[start : start + _UNITS_PER_STEP]
            gains = compute_move_gains(
                transitions, classes[rows], by_class[rows], self_counts[rows]
            )
            classes[rows] = gains.argmax(axis=1)
        yield pa.record_batch({"unit": units, "class": classes})


def compute_move_gains(
    transitions: np.ndarray,
    current_classes: np.ndarray,
    contexts: np.ndarray,
    self_counts: np.ndarray,
) -> np.ndarray:
    """Return the log-likelihood, up to a constant, after moving each unit to each class.

    All other assignments are held fixed. Every unit must occur in the corpus. ``contexts`` holds
    each unit's successor counts by class, followed by its predecessor counts.
    """

    def x_log_x_delta(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
        return _x_log_x(counts + increments) - _x_log_x(counts)

    is_current_class = np.arange(len(transitions)) == current_classes[:, None]
    non_self_counts = contexts - (self_counts[:, None] * is_current_class)[:, None]
    # Between-class counts change only for classes that occur next to the unit.
    unit, side, neighbour = np.nonzero(contexts)
    entry = np.arange(len(unit))
    increments = non_self_counts[unit, side, neighbour]
    base_counts = np.stack((transitions.T, transitions))[side, neighbour]
    base_counts[entry, current_classes[unit]] -= increments
    same_class = np.flatnonzero(neighbour == current_classes[unit])
    base_counts[same_class] -= contexts[unit[same_class], 1 - side[same_class]]
    between_class_gain = x_log_x_delta(base_counts, increments[:, None])
    between_class_gain[entry, neighbour] = 0

    diagonal_counts = non_self_counts.sum(axis=1) + self_counts[:, None]
    frequencies = contexts[:, :1].sum(axis=2)
    within_class_gain = x_log_x_delta(
        transitions.diagonal() - diagonal_counts * is_current_class, diagonal_counts
    )
    marginal_delta = x_log_x_delta(
        transitions.sum(axis=0) - frequencies * is_current_class, frequencies
    )
    return (
        np.add.reduceat(between_class_gain, find_run_starts(unit))
        + within_class_gain
        - 2 * marginal_delta
    )


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
