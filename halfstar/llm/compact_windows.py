"""MinHash signatures for all passages of a text, using compact windows (Peng, Wang and Deng, 2023).

The Cartesian tree of a text's shingle hashes has the minimum at its root and the ranges on either
side as subtrees. All passages that lie within a node's span and contain the node share its shingle
as their MinHash, so one compact window represents them all. Only about two nodes per passage length
have a span wide enough to contain a passage.
"""

from dataclasses import dataclass

import numpy as np

from halfstar.llm.words import RaggedArray, combine_hashes, find_run_starts

# Multiplying by this odd constant permutes 32-bit positions; its modular inverse recovers them.
_PERMUTATION_MULTIPLIER = 0x9E3779B1
_INVERSE_MULTIPLIER = pow(_PERMUTATION_MULTIPLIER, -1, 2**32)
_LOW_BITS_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash LSH parameters. Passages are candidates if all hashes match in at least one band.

    With the defaults, recall is 95% for single passages at a Jaccard similarity of 0.8, higher for
    longer or more similar passages, and 100% for identical ones.
    """

    shingle_words: int = 5
    bands: int = 3
    hashes_per_band: int = 2
    seed: int = 0

    def stretches(
        self, words: RaggedArray, passage_words: int
    ) -> dict[str, np.ndarray]:
        """Return the runs of consecutive passages that share a signature ``key`` within a band.

        Each run has its ``text`` index and the starting word offsets of its ``first`` and ``last``
        passages. The runs of each band cover every passage exactly once.
        """
        shingles = words.shingles(self.shingle_words)
        width = passage_words - self.shingle_words + 1
        # Break hash ties by permuted position; otherwise a repeated word yields a degenerate tree.
        tiebreakers = (
            np.arange(len(shingles.values), dtype=np.uint64)
            * np.uint64(_PERMUTATION_MULTIPLIER)
            & _LOW_BITS_MASK
        )
        high_bits = shingles.values & ~_LOW_BITS_MASK
        shape = self.bands, self.hashes_per_band
        multipliers = (
            np.random.default_rng(self.seed).integers(
                2**63, size=shape, dtype=np.uint64
            )
            | 1
        )

        band_runs = []
        for band in multipliers:
            trees = [
                build_compact_windows(
                    high_bits * m + tiebreakers, shingles.bounds, width
                )
                for m in band
            ]
            band_runs.append(_join_windows(trees, shingles, width, salt=band[0]))
        columns = map(np.concatenate, zip(*band_runs, strict=True))
        return dict(zip(("key", "text", "first", "last"), columns, strict=True))


def build_compact_windows(
    ranks: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return nodes spanning at least ``width`` positions, and each node's first passage offset.

    A node's passages end where the next node's begin. All texts are traversed together, one tree
    level at a time.
    """
    padded = np.append(ranks, ranks[:1])
    spans = np.column_stack((bounds[:-1], bounds[1:]))
    nodes, starts = [bounds[:0]], [bounds[:0]]
    while len(spans := spans[spans[:, 1] - spans[:, 0] >= width]):
        min_ranks = np.minimum.reduceat(padded[: spans[-1, 1] + 1], spans.ravel())[::2]
        roots = (min_ranks * np.uint64(_INVERSE_MULTIPLIER) & _LOW_BITS_MASK).astype(
            np.int64
        )
        nodes.append(roots)
        starts.append(np.maximum(spans[:, 0], roots - width + 1))
        spans = np.column_stack((spans[:, 0], roots, roots + 1, spans[:, 1])).reshape(
            -1, 2
        )
    return np.sort(np.concatenate(nodes)), np.sort(np.concatenate(starts))


def _join_windows(
    trees: list[tuple[np.ndarray, np.ndarray]],
    shingles: RaggedArray,
    width: int,
    salt: np.uint64,
) -> tuple[np.ndarray, ...]:
    """Interval-join the trees' windows, merging adjacent intervals with the same signature."""
    breakpoints = np.sort(np.concatenate([starts for _, starts in trees]))
    keys = np.full(len(breakpoints), salt)
    for nodes, starts in trees:
        keys = combine_hashes(
            keys,
            shingles.values[nodes[np.searchsorted(starts, breakpoints, "right") - 1]],
        )
    text_indices = np.searchsorted(shingles.bounds, breakpoints, "right") - 1

    run_starts = find_run_starts(combine_hashes(keys, text_indices))
    keys = keys[run_starts]
    text_indices = text_indices[run_starts]
    first_starts = breakpoints[run_starts]
    next_starts = np.append(first_starts, len(shingles.values))[1:]
    last_starts = np.minimum(next_starts - 1, shingles.bounds[text_indices + 1] - width)
    return (
        keys,
        text_indices,
        first_starts - shingles.bounds[text_indices],
        last_starts - shingles.bounds[text_indices],
    )
