"""Sparse document-level features: hashed words, text statistics and hashed metadata."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from halfstar.llm.words import RaggedArray, Words, find_run_starts, split_words

FEATURES_TYPE = "STRUCT<indexes: ARRAY<INT>, amounts: ARRAY<FLOAT>>"

# Character classes whose frequencies are used as statistics. All other bytes form one more class.
_CHARACTER_KINDS = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n\r",
    ".,;:'\"-()",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_N_STATISTICS = len(_CHARACTER_KINDS) + 1 + 7
_KNOTS = 12
_PHRASE_WORDS = 3

# Feature index layout: bias, statistics, knots for each statistic, metadata buckets, word buckets.
_KNOT_OFFSET = 1 + _N_STATISTICS
_METADATA_OFFSET = _KNOT_OFFSET + _N_STATISTICS * _KNOTS
_METADATA_BUCKETS = 2**10
WORD_OFFSET = _METADATA_OFFSET + _METADATA_BUCKETS


@dataclass(frozen=True)
class SparseFeatures:
    """A sparse matrix with one row per text. No row is empty, since each has the bias feature."""

    indexes: RaggedArray
    amounts: RaggedArray

    @staticmethod
    def from_arrow(array: pa.StructArray) -> SparseFeatures:
        """Build the matrix from an Arrow array of :data:`FEATURES_TYPE`."""
        return SparseFeatures(*map(RaggedArray.from_arrow, array.flatten()))

    def to_arrow(self) -> pa.StructArray:
        """Convert to an Arrow array of :data:`FEATURES_TYPE`."""
        columns = self.indexes.to_arrow(), self.amounts.to_arrow()
        return pa.StructArray.from_arrays(columns, ["indexes", "amounts"])

    def take(self, row_indices: np.ndarray) -> SparseFeatures:
        """Select the rows at the given indices."""
        return SparseFeatures(
            self.indexes.take(row_indices), self.amounts.take(row_indices)
        )


def extract_features(
    texts: pa.Array, metadata: pa.Array, word_buckets: int
) -> SparseFeatures:
    """Extract sparse features from each text and its list of hashed metadata values."""
    words = split_words(texts)
    tags = RaggedArray.from_arrow(metadata)
    word_rows, buckets, counts = _count_by_bucket(words, word_buckets)
    term_frequencies = counts / words.sizes[word_rows]

    statistics = _compute_text_statistics(words, word_rows, term_frequencies)
    # Interpolate each statistic between its two adjacent knots so that its effect can be nonlinear.
    lower_knot, fraction = np.divmod(statistics.clip(0, 0.999) * (_KNOTS - 1), 1)
    knots = _KNOT_OFFSET + np.arange(_N_STATISTICS) * _KNOTS + lower_knot.astype(int)
    rows, columns = np.indices(statistics.shape)
    feature_groups = [
        (rows[:, 0], columns[:, 0], np.ones(len(words))),
        (rows, 1 + columns, statistics - 0.5),
        (rows, knots, 1 - fraction),
        (rows, knots + 1, fraction),
        (
            tags.owners,
            _METADATA_OFFSET + tags.values % _METADATA_BUCKETS,
            np.ones(len(tags.values)),
        ),
        (word_rows, WORD_OFFSET + buckets, np.sqrt(term_frequencies)),
    ]
    rows, feature_ids, values = (
        np.concatenate(arrays, axis=None)
        for arrays in zip(*feature_groups, strict=True)
    )
    order = np.argsort(rows, kind="stable")
    row_sizes = np.bincount(rows)
    return SparseFeatures(
        RaggedArray.of_sizes(feature_ids[order].astype(np.int32), row_sizes),
        RaggedArray.of_sizes(values[order].astype(np.float32), row_sizes),
    )


def _count_by_bucket(
    hashes: RaggedArray, n_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, bucket and hash count for each non-empty bucket of each text."""
    keys = np.sort(
        hashes.owners * n_buckets + (hashes.values % n_buckets).astype(np.int64)
    )
    run_starts = find_run_starts(keys)
    return *np.divmod(keys[run_starts], n_buckets), np.diff(
        run_starts, append=len(keys)
    )


def _compute_text_statistics(
    words: Words, word_rows: np.ndarray, term_frequencies: np.ndarray
) -> np.ndarray:
    """Compute one row of statistics per text, scaled to lie mostly between 0 and 1."""
    n_classes = len(_CHARACTER_KINDS) + 1
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(_CHARACTER_KINDS, start=1):
        byte_to_class[list(characters.encode())] = class_id
    flat_indices = words.text.owners * n_classes + byte_to_class[words.text.values]
    class_counts = np.bincount(flat_indices, minlength=len(words) * n_classes).reshape(
        -1, n_classes
    )

    n_words = np.maximum(words.sizes, 1)
    word_lengths = words.ends - words.starts
    shingles = words.shingles(_PHRASE_WORDS)
    n_distinct_shingles = np.bincount(
        _count_by_bucket(shingles, 2**32)[0], minlength=len(words)
    )
    return np.column_stack(
        [
            np.sqrt(class_counts / words.text.sizes[:, None]),
            np.log2(n_words) / 16,
            1 / np.sqrt(n_words),
            words.sums(word_lengths) / n_words / 16,
            words.sums(word_lengths <= 3) / n_words,
            np.bincount(word_rows, minlength=len(words)) / n_words,
            np.sqrt(np.bincount(word_rows, term_frequencies**2, len(words))),
            (shingles.sizes - n_distinct_shingles) / n_words,
        ]
    )
