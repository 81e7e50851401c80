"""Split Arrow batches of text into hashed words without allocating a Python object per word.

Words and shingles are compared by 64-bit hashes, which are deterministic across machines.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# Kernels process roughly this much text at a time so their arrays fit in the CPU cache.
SLICE_BYTES = 2**19

_COUNT_BATCH_BYTES = 2**25
_SPACE = ord(" ")
_LANE_BYTES = 8
_LANE_MASKS = np.array([256**size - 1 for size in range(_LANE_BYTES + 1)], np.uint64)
_LONG_WORD_BYTES = 48
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class WordDelimiters:
    """The ASCII characters that delimit words. ASCII letters in words are case-insensitive."""

    separators: bytes

    @property
    def translation(self) -> bytes:
        """A byte translation table that maps separators to spaces and lowercases ASCII letters."""
        return bytes(
            _SPACE if byte in self.separators else byte for byte in range(256)
        ).lower()

    def count(self, text: Column | str) -> Column:
        """Return the word count of ``text``, evaluated in the JVM; 0 for null."""
        word_pattern = (
            "[^" + "".join(rf"\x{byte:02X}" for byte in self.separators) + "]+"
        )
        return F.coalesce(F.regexp_count(text, F.lit(word_pattern)), F.lit(0)).cast(
            "bigint"
        )


BY_WHITESPACE = WordDelimiters(b" \t\n\v\f\r")
BY_PUNCTUATION = WordDelimiters(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows, one per text. Row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def of_sizes(values: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        """Build a ragged array from flat values and row lengths."""
        return RaggedArray(
            values, np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
        )

    @staticmethod
    def from_arrow(lists: pa.Array) -> RaggedArray:
        """Build a ragged array from an Arrow list array with no nulls."""
        return RaggedArray.of_sizes(
            lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
        )

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array, reinterpreting unsigned values as signed for Spark."""
        return pa.ListArray.from_arrays(
            self.bounds.astype(np.int32), as_signed(self.values)
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, text: int) -> np.ndarray:
        return self.values[self.bounds[text] : self.bounds[text + 1]]

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights`` by row, given one weight per value."""
        return np.bincount(self.owners, weights, len(self)).astype(np.float64)

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Select the rows at ``indices``, in the given order."""
        sizes = self.bounds[indices + 1] - self.bounds[indices]
        return RaggedArray.of_sizes(
            self.values[concat_ranges(self.bounds[indices], sizes)], sizes
        )

    def shingles(self, size: int) -> RaggedArray:
        """Hash each sliding window of ``size`` values per row. Shorter rows have no shingles."""
        values = self.values.astype(np.uint64, copy=False)
        hashes = values[: max(len(values) - size + 1, 0)].copy()
        for offset in range(1, size):
            hashes *= _HASH_MULTIPLIER
            hashes += values[offset : offset + len(hashes)]
        counts = np.maximum(self.sizes - size + 1, 0)
        return RaggedArray.of_sizes(
            mix64(hashes[concat_ranges(self.bounds[:-1], counts)]), counts
        )


@dataclass(frozen=True)
class Words(RaggedArray):
    """Word hashes with byte offsets into ``text``, which holds the newline-terminated texts."""

    starts: np.ndarray
    ends: np.ndarray
    text: RaggedArray


def split_words(texts: pa.Array, delimiters: WordDelimiters = BY_WHITESPACE) -> Words:
    """Split each text into hashed words. Null text produces no words."""
    empty, newline = (pa.scalar(value, pa.large_binary()) for value in (b"", b"\n"))
    binary_texts = texts.cast(pa.large_binary()).fill_null(empty)
    lines = pc.binary_join_element_wise(binary_texts, empty, newline)
    offsets = np.frombuffer(lines.buffers()[1], np.int64, len(lines) + 1)
    text = RaggedArray(
        np.frombuffer(lines.buffers()[2], np.uint8, offsets[-1]), offsets
    )

    normalized = (
        text.values.tobytes().translate(delimiters.translation) + b" " * _LANE_BYTES
    )
    bounds = np.flatnonzero(
        np.diff(np.frombuffer(normalized, np.uint8) != _SPACE, prepend=False)
    )
    starts = bounds[::2].copy()
    ends = bounds[1::2].copy()
    hashes = _hash_words(normalized, starts, ends - starts)
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends, text)


def hash_strings(strings: pa.StringArray) -> np.ndarray:
    """Hash each string without splitting or normalizing it. The input must not contain nulls."""
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int32)[strings.offset :][: len(strings) + 1]
    return _hash_words(
        data.to_pybytes() + bytes(_LANE_BYTES), bounds[:-1], np.diff(bounds)
    )


def _hash_words(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash words in vectorized 8-byte steps. Very long words are rare and hashed individually."""
    lanes = np.ndarray(len(data) - _LANE_BYTES + 1, "<u8", data, strides=(1,))

    def read_lane(indices: np.ndarray | slice, offset: int) -> np.ndarray:
        mask = _LANE_MASKS[np.minimum(sizes[indices] - offset, _LANE_BYTES)]
        return lanes[starts[indices] + offset] & mask

    hashes = mix64(
        read_lane(slice(None), 0) ^ (sizes.astype(np.uint64) * _HASH_MULTIPLIER)
    )
    pending = np.flatnonzero(sizes > _LANE_BYTES)
    for offset in range(_LANE_BYTES, _LONG_WORD_BYTES, _LANE_BYTES):
        hashes[pending] = mix64(hashes[pending] ^ read_lane(pending, offset))
        pending = pending[sizes[pending] > offset + _LANE_BYTES]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + sizes[i]])
    return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for 64-bit integers."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two arrays element-wise into order-sensitive hashes."""
    return mix64(left * _HASH_MULTIPLIER + right.astype(np.uint64, copy=False))


def as_signed(values: np.ndarray) -> np.ndarray:
    """Reinterpret unsigned integers as signed. Other dtypes are returned unchanged."""
    return values.view(f"i{values.itemsize}") if values.dtype.kind == "u" else values


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    offsets = np.cumsum(sizes) - sizes
    return np.repeat(starts - offsets, sizes) + np.arange(sizes.sum())


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def iter_value_counts(
    arrays: Iterable[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield sorted distinct values and their counts for each size-bounded batch of arrays."""
    for batch in batch_by_size(arrays, lambda array: array.nbytes, _COUNT_BATCH_BYTES):
        values = np.concatenate(batch)
        batch.clear()
        values.sort()
        run_starts = find_run_starts(values)
        yield values[run_starts], np.diff(run_starts, append=len(values))


def batch_by_size(
    items: Iterable[Any], size_fn: Callable[[Any], int], limit: int
) -> Iterator[list[Any]]:
    """Batch consecutive items, yielding each batch as soon as its total size reaches ``limit``."""
    batch, total_size = [], 0
    for item in items:
        batch.append(item)
        total_size += size_fn(item)
        if total_size >= limit:
            yield batch
            batch, total_size = [], 0
    if batch:
        yield batch


def iter_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive row slices with total size at most ``limit``, excluding their last row."""
    starts = find_run_starts((np.cumsum(sizes, dtype=np.int64) - sizes) // limit)
    return (slice(*pair) for pair in pairwise([*starts.tolist(), len(sizes)]))


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with roughly ``limit`` bytes of ``text``."""
    for batch in batches:
        for rows in iter_slices(_byte_sizes(batch["text"]), limit):
            yield batch[rows]


def text_udf(
    kernel: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``kernel(texts, *other_columns)`` on slices of each batch."""

    def apply_kernel(*columns: pa.Array) -> pa.Array:
        slices = iter_slices(_byte_sizes(columns[0]), SLICE_BYTES)
        return pa.concat_arrays(
            [kernel(*(column[rows] for column in columns)) for rows in slices]
        )

    return F.arrow_udf(apply_kernel, result_type)


def _byte_sizes(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()
