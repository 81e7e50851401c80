"""Find the matches in a signature bucket that are missed by comparing only against its leader.

A word can be part of a match only if most of the surrounding shingles occur in another text, so a
single shingle count prunes segments that share only boilerplate in linear time. Segments that could
still match more words are compared against their whole bucket, in tiles of bounded size. A
candidate is skipped only if it cannot match any more words, so the result is equivalent to an
all-pairs comparison within the bucket.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.llm.frames import alias_columns, get_shuffle_partitions
from halfstar.llm.passage_matching import find_similar_ranges
from halfstar.llm.words import RaggedArray, concat_ranges, find_run_starts, iter_slices
from halfstar.operators.lookup import Lookup, attach
from halfstar.sources.storage import materialize_as_table

SPAN_SCHEMA = "text_no BIGINT, start BIGINT, end BIGINT, is_later BOOLEAN"

# Bit flags for which texts contain a shingle, or still need to be searched for a word's match.
_EARLIER, _LATER = np.int8(1), np.int8(2)
_MEMBER_SCHEMA = "key BIGINT, text_no BIGINT, region BIGINT, first BIGINT, size BIGINT, wanted ARRAY<BYTE>"
_SIDE = 1024
_PARTNER_STEPS = (0, 32, 256)
_SLICE_WORDS = 2**16


@dataclass(frozen=True)
class MatchFilter:
    """Passage match criteria, with upper bounds on match coverage for pruning candidates."""

    shingle_words: int
    min_words: int
    similarity: float

    @property
    def width(self) -> int:
        """The number of shingles in a passage."""
        return self.min_words - self.shingle_words + 1

    def needed(self, max_repeats: np.ndarray) -> np.ndarray:
        """Return the minimum shingle overlap of similar passages with up to ``max_repeats`` repeats."""
        overlap = (
            (2 * self.width - max_repeats) * self.similarity / (1 + self.similarity)
        )
        return np.maximum(overlap - 1e-9, max(self.similarity * self.width, 1))

    def reachable(self, is_shared: RaggedArray, min_overlap: np.ndarray) -> np.ndarray:
        """Return a mask of words that could match. ``is_shared`` marks shingles at their first word."""
        counts = is_shared.sizes - self.min_words + 1
        starts = concat_ranges(is_shared.bounds[:-1], counts)
        prefix_sums = _prefix_sums(is_shared.values)
        low = prefix_sums[starts]
        high = prefix_sums[starts + self.width]
        can_match = high - low >= np.repeat(min_overlap, counts)
        positions = np.flatnonzero(is_shared.values)
        return _coverage_mask(
            self.spans(positions[low[can_match]], positions[high[can_match] - 1]),
            len(is_shared.values),
        )

    def narrowed(
        self, pending: RaggedArray, shared_flags: np.ndarray, min_overlap: np.ndarray
    ) -> RaggedArray:
        """Keep the pending flags that the earlier or later texts, each taken together, could match."""
        earlier, later = (
            direction
            * self.reachable(
                RaggedArray(shared_flags & direction > 0, pending.bounds), min_overlap
            )
            for direction in (_EARLIER, _LATER)
        )
        return RaggedArray(pending.values & (earlier | later), pending.bounds)

    def spans(self, first_indices: np.ndarray, last_indices: np.ndarray) -> np.ndarray:
        """Merge shingle ranges into word spans, dropping spans shorter than ``min_words``."""
        if not len(first_indices):
            return np.empty((0, 2), np.int64)
        spans = merge_intervals(first_indices, last_indices + self.shingle_words)
        return spans[spans[:, 1] - spans[:, 0] >= self.min_words]

    def matching_spans(
        self, left: np.ndarray, right: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the matching word spans of two shingle sequences, for ``left`` and then ``right``."""
        for first_indices, last_indices in find_similar_ranges(
            left, right, self.width, self.similarity
        ):
            yield self.spans(first_indices, last_indices)

    def widened(self, first_col: str, last_col: str) -> dict[str, Column]:
        """Pad a segment's bounds by the number of words in which similar passages may differ.

        Without padding, a match near either end could be rejected as too short.
        """
        margin = math.ceil((1 - self.similarity) * self.min_words)
        return {
            first_col: F.greatest(F.col(first_col) - margin, F.lit(0)),
            last_col: F.col(last_col) + margin,
        }


def merge_intervals(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the union of half-open intervals as ``(start, end)`` rows."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return np.column_stack((starts[is_boundary[:-1]], ends[is_boundary[1:]]))


def crowded_regions(shared: DataFrame, match_filter: MatchFilter) -> DataFrame:
    """Pad the segments in buckets of more than two members and group overlapping ones into regions."""
    large_buckets = (
        shared.groupBy("key").count().filter(F.col("count") > 2).select("key")
    )
    window = Window.partitionBy("text_no").orderBy("first", "last")
    prev_end = (
        F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1))
        + match_filter.min_words
    )
    region_start = F.when(
        prev_end.isNull() | (F.col("first") > prev_end), F.col("first")
    )
    segment = F.struct("key", "region", "first", "last")
    return materialize_as_table(
        attach(shared, Lookup.materialize(large_buckets, "key"), how="left_semi")
        .withColumns(match_filter.widened("first", "last"))
        .withColumn("opening", region_start)
        .withColumn("region", F.max("opening").over(window))
        .groupBy("text_no", "region")
        .agg(
            *alias_columns(
                first=F.min("first"),
                last=F.max("last"),
                stretches=F.collect_list(segment),
            )
        )
    )


def find_remaining_spans(
    regions: DataFrame,
    excerpts: DataFrame,
    shingles: DataFrame,
    known_spans: DataFrame,
    match_filter: MatchFilter,
) -> DataFrame:
    """Find additional spans by comparing each segment in ``regions`` with the rest of its bucket.

    ``excerpts`` holds the regions' ``words``, ``shingles`` holds the spans of their shingles that
    occur in multiple texts, and ``known_spans`` holds the ``earliest`` and ``later`` spans already
    found for each text.
    """
    segments = regions.groupBy("text_no").agg(
        F.flatten(F.collect_list("stretches")).alias("stretches"),
        (F.max("last") + match_filter.min_words).alias("size"),
    )
    encoded_positions = (
        shingles.select("text_no", F.expr("2 * start + int(is_later)").alias("mark"))
        .repartition("text_no")
        .groupBy("text_no")
        .agg(F.collect_list("mark").alias("marks"))
    )
    members = materialize_as_table(
        segments.join(encoded_positions.hint("merge"), "text_no")
        .join(known_spans.hint("merge"), "text_no", "left")
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("earliest", "later")}
        )
        .mapInArrow(partial(_filter_candidate_members, match_filter), _MEMBER_SCHEMA)
    )
    return _build_tiles(members, excerpts).mapInArrow(
        partial(_search_tiles, match_filter), SPAN_SCHEMA
    )


def _filter_candidate_members(
    match_filter: MatchFilter, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the segments that could match. ``wanted`` is empty if no additional words can match."""
    for chunk in (
        batch[rows]
        for batch in batches
        for rows in iter_slices(batch["size"].to_numpy(), _SLICE_WORDS)
    ):
        lengths = chunk["size"].to_numpy()
        encoded_positions = RaggedArray.from_arrow(chunk["marks"])
        bounds = _prefix_sums(lengths)
        shared_flags = np.zeros(bounds[-1], np.int8)
        shared_flags[
            bounds[encoded_positions.owners] + encoded_positions.values // 2
        ] = (_LATER | encoded_positions.values % 2 * _EARLIER)
        pending = np.full(bounds[-1], _EARLIER | _LATER)
        for name, remaining_flags in (("earliest", _EARLIER), ("later", 0)):
            endpoints = RaggedArray.from_arrow(chunk[name])
            spans = bounds[endpoints.owners] + np.minimum(
                endpoints.values, lengths[endpoints.owners]
            )
            pending[_coverage_mask(spans.reshape(-1, 2), len(pending))] = (
                remaining_flags
            )
        min_overlap = match_filter.needed(np.full(len(chunk), 2 * match_filter.width))
        pending = match_filter.narrowed(
            RaggedArray(pending, bounds), shared_flags, min_overlap
        ).values

        segments = chunk["stretches"].flatten()
        text_idx = np.repeat(np.arange(len(chunk)), chunk["stretches"].value_lengths())
        first_indices, last_indices = (
            segments.field(bound).to_numpy() for bound in ("first", "last")
        )
        starts, sizes = (
            bounds[text_idx] + first_indices,
            last_indices - first_indices + match_filter.min_words,
        )
        n_shared, n_pending = (
            prefix_sums[starts + sizes] - prefix_sums[starts]
            for prefix_sums in map(_prefix_sums, (shared_flags > 0, pending > 0))
        )
        can_match = n_shared >= min_overlap[text_idx]
        is_query = can_match & (n_pending > 0)
        positions = concat_ranges(starts[is_query], sizes[is_query])
        query_flags = RaggedArray.of_sizes(pending[positions], sizes[is_query])
        query_flags = match_filter.narrowed(
            query_flags, shared_flags[positions], min_overlap[text_idx[is_query]]
        )
        has_pending = query_flags.sums(query_flags.values) > 0
        is_query[np.flatnonzero(is_query)] = has_pending
        columns = {
            "key": segments.field("key"),
            "text_no": chunk["text_no"].take(text_idx),
            "region": segments.field("region"),
            "first": first_indices,
            "size": sizes,
            "wanted": RaggedArray.of_sizes(
                query_flags.values[has_pending[query_flags.owners]], sizes * is_query
            ).to_arrow(),
        }
        yield pa.record_batch(columns).filter(can_match)


def _build_tiles(members: DataFrame, excerpts: DataFrame) -> DataFrame:
    """Split each bucket's comparisons into a grid of tiles.

    A segment is a candidate in every tile of its column. If it has pending words, it is also a
    query in every tile of its row.
    """
    is_query = F.size("wanted") > 0
    bucket_sizes = members.groupBy("key").agg(
        *alias_columns(n=F.count("*"), n_asking=F.count_if(is_query))
    )
    active_buckets = Lookup.materialize(
        bucket_sizes.filter("n > 1 AND n_asking > 0"), "key"
    )
    n_rows, n_columns = (
        F.ceil(F.col(size_col) / _SIDE) for size_col in ("n_asking", "n")
    )
    row, column = (
        F.pmod(F.hash("text_no", "first"), count) for count in (n_rows, n_columns)
    )
    candidate_tiles = F.sequence(column, column + (n_rows - 1) * n_columns, n_columns)
    query_tiles = F.sequence(row * n_columns, (row + 1) * n_columns - 1)
    n_flags = F.when(
        F.floor(F.col("tile") / n_columns) == row, F.size("words")
    ).otherwise(0)
    segment = F.struct(
        "text_no", "first", "words", F.slice("wanted", 1, n_flags).alias("wanted")
    )
    words = excerpts.select("text_no", F.col("first").alias("region"), "words")
    return (
        attach(members, active_buckets, how="inner")
        .join(words.hint("merge"), ["text_no", "region"])
        .withColumn("words", F.expr("slice(words, int(first - region + 1), int(size))"))
        .withColumn(
            "tile",
            F.explode(
                F.when(is_query, F.array_union(candidate_tiles, query_tiles)).otherwise(
                    candidate_tiles
                )
            ),
        )
        .select("key", "tile", segment.alias("seat"))
        .repartition(get_shuffle_partitions(members), "key", "tile")
        .groupBy("key", "tile")
        .agg(F.collect_list("seat").alias("seats"))
    )


def _search_tiles(
    match_filter: MatchFilter, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in iter_slices(batch["seats"].value_lengths().to_numpy(), _SIDE):
            if spans := list(_TileIndex(batch["seats"][rows], match_filter).spans()):
                yield pa.RecordBatch.from_pylist(spans)


class _TileIndex:
    """An inverted shingle index over the segments in a batch of tiles, sorted by tile and text."""

    def __init__(self, tiles: pa.ListArray, match_filter: MatchFilter) -> None:
        self.screen = match_filter
        counts, segments = tiles.value_lengths().to_numpy(), tiles.flatten()
        tile_idx = np.repeat(np.arange(len(tiles)), counts)
        bounds = _prefix_sums(counts)
        sort_keys = (
            tile_idx * len(segments)
            + np.unique(segments.field("text_no"), return_inverse=True)[1]
        )
        segments, sort_keys = segments.take(np.argsort(sort_keys)), np.sort(sort_keys)
        self.numbers, self.firsts = (
            segments.field(name).to_numpy() for name in ("text_no", "first")
        )
        low, high = (
            np.searchsorted(sort_keys, sort_keys, side) for side in ("left", "right")
        )
        self.partners = {
            _EARLIER: (bounds[tile_idx], low),
            _LATER: (high, bounds[tile_idx + 1]),
        }

        words, query_flags = (
            RaggedArray.from_arrow(segments.field(name)) for name in ("words", "wanted")
        )
        self.shingles = words.shingles(match_filter.shingle_words)
        segment_idx = self.shingles.owners
        salted_hashes = self.shingles.values + tile_idx[segment_idx].astype(np.uint64)
        shingle_ids = (
            pa.array(salted_hashes)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
        # Encode each (shingle, segment) posting as the shingle's base offset plus the segment index.
        self.bases = RaggedArray(shingle_ids * len(segments), self.shingles.bounds)
        postings = np.sort(self.bases.values + segment_idx)
        self.cells = postings[find_run_starts(postings)]
        sorted_ids, self.seat_of_cell = np.divmod(self.cells, len(segments))
        self.n_recurring = self.shingles.sizes - np.bincount(self.seat_of_cell)

        run_starts = find_run_starts(sorted_ids)
        first, last = (
            self.seat_of_cell[endpoints][shingle_ids]
            for endpoints in (run_starts, np.roll(run_starts, -1) - 1)
        )
        shared_flags, pending = np.zeros((2, len(words.values)), np.int8)
        directions = _EARLIER * (first < low[segment_idx]) | _LATER * (
            last >= high[segment_idx]
        )
        shared_flags[concat_ranges(words.bounds[:-1], self.shingles.sizes)] = directions
        pending[concat_ranges(words.bounds[:-1], query_flags.sizes)] = (
            query_flags.values
        )
        max_repeats = (
            self.n_recurring
            + np.maximum.reduceat(self.n_recurring, bounds[:-1])[tile_idx]
        )
        self.wanted = match_filter.narrowed(
            RaggedArray(pending, words.bounds),
            shared_flags,
            match_filter.needed(max_repeats),
        )

    def spans(self) -> Iterator[dict]:
        """Yield spans that together cover every pending word matched by any candidate."""
        for segment_idx in np.flatnonzero(self.wanted.sums(self.wanted.values)):
            text_no = self.numbers[segment_idx]
            pending = self.wanted[segment_idx].copy()
            for direction, is_later in ((_EARLIER, True), (_LATER, False)):
                for span in self._matches(
                    segment_idx, direction, pending & direction > 0
                ):
                    pending[slice(*span)] = 0
                    start, end = self.firsts[segment_idx] + span
                    yield {
                        "text_no": text_no,
                        "start": start,
                        "end": end,
                        "is_later": is_later,
                    }

    def _matches(
        self, segment_idx: int, direction: np.int8, is_pending: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Greedily match a segment's pending words against earlier or later texts.

        Candidates are searched in batches to allow an early exit: among near-duplicates, the first
        few usually cover all pending words.
        """
        start, end = (bounds[segment_idx] for bounds in self.partners[direction])
        for low, high in pairwise(
            (*(min(start + offset, end) for offset in _PARTNER_STEPS), end)
        ):
            if low == high or not is_pending.any():
                return
            candidates, coverage = self._reach(segment_idx, low, high, is_pending)
            while (gains := coverage[:, is_pending].sum(axis=1)).any():
                best = gains.argmax()
                pair = self.shingles[segment_idx], self.shingles[candidates[best]]
                for span in next(self.screen.matching_spans(*pair)):
                    is_pending[slice(*span)] = False
                    yield span
                gains[best] = 0
                candidates = candidates[gains > 0]
                coverage = coverage[gains > 0]

    def _reach(
        self, segment_idx: int, low: int, high: int, is_pending: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the candidates in ``[low, high)`` that might match a pending word.

        Return their segment indices and a mask of the words that each could cover.
        """
        bases = self.bases[segment_idx]
        size = len(is_pending)
        starts, ends = np.searchsorted(self.cells, (bases + low, bases + high))
        is_shared = np.zeros((high - low, size), bool)
        positions = np.repeat(np.arange(len(bases)), ends - starts)
        is_shared[
            self.seat_of_cell[concat_ranges(starts, ends - starts)] - low, positions
        ] = True
        min_overlap = self.screen.needed(
            self.n_recurring[segment_idx] + self.n_recurring[low:high]
        )
        prefix_sums = _prefix_sums(is_pending)
        last = size - 1 - is_shared[:, ::-1].argmax(axis=1)
        end = np.minimum(last + self.screen.shingle_words, size)
        rows = np.flatnonzero(prefix_sums[end] > prefix_sums[is_shared.argmax(axis=1)])
        rows = rows[is_shared[rows].sum(axis=1) >= min_overlap[rows]]
        if not len(rows):
            return rows, is_shared[rows]
        shared_masks = RaggedArray(
            is_shared[rows].ravel(), np.arange(len(rows) + 1) * size
        )
        return low + rows, self.screen.reachable(
            shared_masks, min_overlap[rows]
        ).reshape(-1, size)


def _prefix_sums(amounts: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(amounts, dtype=np.int64)))


def _coverage_mask(spans: np.ndarray, size: int) -> np.ndarray:
    is_covered = np.zeros(size, bool)
    is_covered[concat_ranges(spans[:, 0], spans[:, 1] - spans[:, 0])] = True
    return is_covered
