"""Find similar passages between two shingle sequences, regardless of position.

A passage is a window of ``width`` consecutive shingles. Passages are compared by the Jaccard
similarity of their shingle sets. The result is equivalent to an all-pairs comparison of the two
sequences' passages.
"""

import math
from collections.abc import Iterator
from functools import cached_property

import numpy as np

from halfstar.llm.words import mix64

_OWN_AT_ONCE = 128
_OTHERS_AT_ONCE = 4096
_ROUNDING = 1e-9


def find_similar_ranges(
    left: np.ndarray, right: np.ndarray, width: int, similarity: float
) -> Iterator[np.ndarray]:
    """Yield the ranges covered by similar passages, first for ``left`` and then for ``right``.

    A range runs from the first to the last shingle shared by two similar passages. Each result has
    two rows: start positions and inclusive end positions.
    """
    passages = _Passages(left, width), _Passages(right, width)
    match_positions = passages[1].find(left)
    left_idx = np.flatnonzero(match_positions >= 0)
    right_idx = match_positions[left_idx]
    if (
        passages[0].repeats.size
        or passages[1].repeats.size
        or (right_idx[1:] < right_idx[:-1]).any()
    ):
        yield (ranges := _find_ranges_by_set_overlap(*passages, similarity))
        yield (
            _find_ranges_by_set_overlap(*passages[::-1], similarity)
            if ranges.size
            else ranges
        )
        return

    # Fast path: no shingle is repeated or reordered. Two passages are then similar iff they share a
    # run of min_overlap common shingles, and such a pair exists iff the run fits within one passage
    # in both sequences.
    min_overlap = max(
        math.ceil(2 * width * similarity / (1 + similarity) - _ROUNDING), 1
    )
    runs = np.arange(len(left_idx) - min_overlap + 1) + np.array(
        [[0], [min_overlap - 1]]
    )
    left_ranges = left_idx[runs]
    right_ranges = right_idx[runs]
    fits_window = (
        np.maximum(left_ranges[1] - left_ranges[0], right_ranges[1] - right_ranges[0])
        < width
    )
    yield from (left_ranges[:, fits_window], right_ranges[:, fits_window])


class _Passages:
    """The passages of a shingle sequence. Identical passages are deduplicated and compared once.

    ``repeats`` has one column per repeated shingle, holding its previous and current positions.
    """

    def __init__(self, shingles: np.ndarray, width: int):
        self.shingles, self.width = shingles, width
        self._order = shingles.argsort()
        self._sorted = shingles[self._order]
        dup_idx = np.flatnonzero(self._sorted[1:] == self._sorted[:-1])
        self.repeats = (
            shingles.argsort(kind="stable")[[dup_idx, dup_idx + 1]]
            if len(dup_idx)
            else dup_idx
        )

    def find(self, shingles: np.ndarray) -> np.ndarray:
        """Return a position in this sequence for each given shingle, or -1 if it is absent."""
        sorted_idx = self._sorted.searchsorted(shingles) % len(self._sorted)
        return np.where(
            self._sorted[sorted_idx] == shingles, self._order[sorted_idx], -1
        )

    @cached_property
    def kinds(self) -> np.ndarray:
        """The start position of each passage's first identical occurrence."""
        weights = mix64(np.arange(1, self.width + 1)) | np.uint64(1)
        passage_hashes = np.correlate(self.shingles, weights)
        _, first_indices, inverse = np.unique(
            passage_hashes, return_index=True, return_inverse=True
        )
        return first_indices[inverse]

    @cached_property
    def n_distinct(self) -> np.ndarray:
        """The number of distinct shingles in each passage."""
        previous, current = self.repeats.reshape(2, -1)
        dup_ranges = (
            np.minimum(np.maximum(current - self.width + 1, 0), previous + 1),
            previous + 1,
        )
        increments, decrements = (
            np.bincount(bounds, minlength=len(self.shingles)) for bounds in dup_ranges
        )
        return (
            self.width
            - (increments - decrements).cumsum()[: len(self.shingles) - self.width + 1]
        )

    def mostly_within(self, is_shared: np.ndarray, similarity: float) -> np.ndarray:
        """Return the starts of distinct passages with enough shared shingles to possibly match."""
        prefix_sums = np.concatenate(([0], is_shared.cumsum()))
        n_shared = prefix_sums[self.width :] - prefix_sums[: -self.width]
        starts = np.flatnonzero(n_shared >= similarity * self.n_distinct - _ROUNDING)
        return starts[self.kinds[starts] == starts] if len(starts) else starts

    def windows(self, values: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return one row of per-shingle ``values`` for the passage at each of ``starts``."""
        return values[starts[:, None] + np.arange(self.width)]


def _find_ranges_by_set_overlap(
    query: _Passages, target: _Passages, similarity: float
) -> np.ndarray:
    candidates = query.mostly_within(target.find(query.shingles) >= 0, similarity)
    if not len(candidates):
        return np.empty((2, 0), np.int64)
    offsets = np.full((2, len(query.kinds)), -1)
    for batch_start in range(0, len(candidates), _OWN_AT_ONCE):
        starts = candidates[batch_start : batch_start + _OWN_AT_ONCE]
        is_shared = _mark_shared_shingles(query, starts, target, similarity)
        shared_bounds = is_shared.argmax(axis=1), query.width - 1 - is_shared[
            :, ::-1
        ].argmax(axis=1)
        offsets[:, starts] = np.where(is_shared.any(axis=1), shared_bounds, -1)
    matched = np.flatnonzero(offsets[0, query.kinds] >= 0)
    return matched + offsets[:, query.kinds[matched]]


def _mark_shared_shingles(
    query: _Passages, starts: np.ndarray, target: _Passages, similarity: float
) -> np.ndarray:
    """Mark the shingles of each passage at ``starts`` that also occur in a similar target passage.

    Sets are encoded as indicator vectors, so one matrix product gives all intersection sizes.
    """
    vocab, columns = np.unique(
        query.windows(query.shingles, starts), return_inverse=True
    )
    columns = columns.reshape(len(starts), -1)
    vocab_idx = np.searchsorted(vocab, target.shingles) % len(vocab)
    in_vocab = vocab[vocab_idx] == target.shingles
    target_columns = np.where(in_vocab, vocab_idx, len(vocab))

    query_sets = _to_indicator_matrix(columns, len(vocab))
    match_counts = np.zeros((len(starts), len(vocab)), np.float32)
    candidates = target.mostly_within(in_vocab, similarity)
    for batch_start in range(0, len(candidates), _OTHERS_AT_ONCE):
        target_starts = candidates[batch_start : batch_start + _OTHERS_AT_ONCE]
        target_sets = _to_indicator_matrix(
            target.windows(target_columns, target_starts), len(vocab)
        )
        sizes = query.n_distinct[starts, None] + target.n_distinct[target_starts]
        is_similar = (
            query_sets @ target_sets.T
            >= sizes * (similarity / (1 + similarity)) - _ROUNDING
        )
        match_counts += is_similar.astype(np.float32) @ target_sets
    return np.take_along_axis(match_counts, columns, axis=1) > 0


def _to_indicator_matrix(columns: np.ndarray, n_columns: int) -> np.ndarray:
    """Build a matrix with ones in each row's ``columns``, ignoring the sentinel ``n_columns``."""
    matrix = np.zeros((len(columns), n_columns + 1), np.float32)
    np.put_along_axis(matrix, columns, 1, axis=1)
    return matrix[:, :-1]
