"""Order MinHash (Marçais, DeBlasio, Pandey and Kingsford, 2019): sketches for edit similarity."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from halfstar.llm.words import (
    RaggedArray,
    combine_hashes,
    find_run_starts,
    mix64,
    split_words,
)

SKETCH_TYPE = "STRUCT<n_words: BIGINT, keys: ARRAY<BIGINT>>"


@dataclass(frozen=True)
class OrderMinHash:
    """A family of ``n_sketches`` sketches, each of the ``picks`` lowest-hash k-mers in text order.

    Each k-mer is labelled with its occurrence index, so repeated k-mers count separately. Two texts
    whose k-mers have Jaccard similarity J and appear in the same order collide in a given sketch
    with probability of about ``J ** picks``. Both ends of a text are padded with ``padding`` blank
    words, so that its first and last words appear in as many k-mers as the others.
    """

    kmer_words: int = 5
    picks: int = 2
    n_sketches: int = 16
    padding: int = 0
    seed: int = 0

    def keys(self, words: RaggedArray) -> np.ndarray:
        """Return a matrix of bucket keys with one row per text and one column per sketch."""
        kmers = self._labelled_kmers(words)
        first_indices = kmers.bounds[:-1]
        last_indices = kmers.bounds[1:] - 1
        low_mask = np.uint64(2**32 - 1)
        # Pack each k-mer's position into the low bits, which stay zero after multiplication, so the
        # minimum also gives the argmin.
        high_bits = kmers.values & ~low_mask
        positions = np.arange(len(kmers.values), dtype=np.uint64)

        multipliers = (
            np.random.default_rng(self.seed).integers(2**63, size=self.n_sketches) | 1
        )
        keys = np.tile(multipliers.astype(np.uint64), (len(words), 1))
        selections = np.empty((self.picks, *keys.shape), np.int64)
        for sketch_idx, multiplier in enumerate(keys[0]):
            hashes = high_bits * multiplier + positions
            for selection in selections:
                min_positions = (
                    np.minimum.reduceat(hashes, first_indices) & low_mask
                ).astype(np.int64)
                # A text that has run out of k-mers repeats its last one.
                selection[:, sketch_idx] = np.minimum(min_positions, last_indices)
                hashes[selection[:, sketch_idx]] = np.iinfo(np.uint64).max
        for selection in np.sort(selections, axis=0):
            keys = combine_hashes(keys, kmers.values[selection])
        return keys

    def _labelled_kmers(self, words: RaggedArray) -> RaggedArray:
        """Hash each k-mer with its occurrence index, padding short texts to at least one k-mer."""
        right_padding = np.maximum(
            self.kmer_words - self.padding - words.sizes, self.padding
        )
        pad_positions = np.append(
            words.bounds[:-1].repeat(self.padding),
            words.bounds[1:].repeat(right_padding),
        )
        sizes = self.padding + words.sizes + right_padding
        kmers = RaggedArray.of_sizes(
            np.insert(words.values, pad_positions, 0), sizes
        ).shingles(self.kmer_words)

        salted_hashes = kmers.values ^ mix64(kmers.owners)
        order = np.argsort(salted_hashes, kind="stable")
        starts = find_run_starts(salted_hashes[order])
        occurrence_idx = np.empty(len(order), np.int64)
        occurrence_idx[order] = np.arange(len(order)) - starts.repeat(
            np.diff(starts, append=len(order))
        )
        return RaggedArray(combine_hashes(kmers.values, occurrence_idx), kmers.bounds)


# One edit changes five 5-word k-mers, so evenly spaced edits can change all of them even when 80% of
# the words match. At that similarity, at least 60% of the 2-word k-mers are unchanged. Unrelated
# texts share more of those, so the second family selects three k-mers to limit false positives.
STANDARD_SKETCHES = (
    OrderMinHash(),
    OrderMinHash(2, picks=3, n_sketches=48, padding=1, seed=1),
)


def sketch_texts(sketch_configs: Sequence[OrderMinHash], texts: pa.Array) -> pa.Array:
    """Return each text's word count and its bucket keys from all sketch families."""
    words = split_words(texts)
    keys = np.hstack([config.keys(words) for config in sketch_configs])
    key_lists = RaggedArray.of_sizes(keys.ravel(), np.full(*keys.shape)).to_arrow()
    return pa.StructArray.from_arrays([words.sizes, key_lists], ["n_words", "keys"])
