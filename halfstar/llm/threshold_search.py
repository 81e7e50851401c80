"""The threshold algorithm (Fagin, Lotem and Naor, 2003) for top-k search within score ranges.

Each dimension has a list of candidates sorted by that component. For a given anchor, each list is
scanned in descending order if the anchor's component is positive and ascending order if it is
negative, and every candidate seen is scored. The last entries scanned give an upper bound on the
score of all unseen candidates. Once that threshold is strictly below a window's k-th score, no
unseen candidate can enter the window, even on a tie.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np

# Scan the lists in growing batches so the work happens in NumPy rather than in the Python loop.
_INITIAL_DEPTH = 8
_DEPTH_GROWTH_FACTOR = 3


@dataclass
class TopKWindow:
    """The running top ``k`` candidates with scores in ``[low, high]``, by descending score.

    Ties are broken by the lowest row index.
    """

    k: int
    low: float = -math.inf
    high: float = math.inf
    rows: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    scores: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    @classmethod
    def between(cls, k: int, low: int | None, high: int | None) -> TopKWindow:
        """Create an empty window. A bound of None leaves that side unbounded."""
        return cls(
            k, -math.inf if low is None else low, math.inf if high is None else high
        )

    @property
    def bar(self) -> float:
        """The minimum score a candidate needs to enter the window."""
        return int(self.scores[-1]) if len(self.scores) == self.k else self.low

    def offer(self, rows: np.ndarray, scores: np.ndarray) -> None:
        """Merge newly scored candidates into the window, keeping the top ``k``."""
        in_range = (scores >= self.bar) & (scores <= self.high)
        rows = np.append(self.rows, rows[in_range])
        scores = np.append(self.scores, scores[in_range])
        top_k = np.lexsort((rows, -scores))[: self.k]
        self.rows, self.scores = rows[top_k], scores[top_k]


class SortedLists:
    """Row indices of a candidate matrix, sorted separately for each dimension."""

    def __init__(self, vectors: np.ndarray):
        self._vectors = vectors
        ascending = np.argsort(vectors.T, axis=1)
        self._lists = np.stack((ascending[:, ::-1], ascending))

    def fill(
        self, windows: Sequence[TopKWindow], anchor: np.ndarray, is_eligible: np.ndarray
    ) -> int:
        """Fill each window with the anchor's top eligible candidates; return the number scored."""
        is_pending = is_eligible.copy()
        active_windows = [window for window in windows if window.low <= window.high]
        batches = self._sorted_access(anchor)
        while active_windows and is_pending.any():
            is_seen, threshold = next(batches)
            rows = np.flatnonzero(is_seen & is_pending)
            is_pending[rows] = False
            scores = self._vectors.take(rows, axis=0) @ anchor
            for window in active_windows:
                window.offer(rows, scores)
            active_windows = [
                window for window in active_windows if threshold >= window.bar
            ]
        return np.count_nonzero(is_eligible) - np.count_nonzero(is_pending)

    def _sorted_access(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
        """For each batch, yield a mask of the rows seen and an upper bound on unseen scores."""
        # Zero components do not affect the score. An all-zero anchor scans one arbitrary list.
        dimensions = np.flatnonzero(anchor) if anchor.any() else np.array([0])
        weights = anchor[dimensions]
        directions = (weights < 0).astype(np.intp)
        is_seen = np.zeros(len(self._vectors), bool)
        depth, next_depth = 0, _INITIAL_DEPTH
        while depth < len(is_seen):
            entries = self._lists[directions, dimensions, depth:next_depth]
            is_seen[entries] = True
            yield is_seen, int(self._vectors[entries[:, -1], dimensions] @ weights)
            depth = next_depth
            next_depth = next_depth * _DEPTH_GROWTH_FACTOR
