"""Benchmark contamination detection with a prefix-filtered set join (Xiao et al., 2008).

Each window of a benchmark item is a *probe*: a set of shingles. A document window of the same
length matches if it contains a given fraction of them. With shingles sorted by ascending corpus
frequency, every matching window contains one of the probe's first few shingles, its prefix. Only
prefix shingles are joined, so common phrases produce no candidates unless the whole probe is
common.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.llm.frames import (
    DIGEST_COLUMNS,
    alias_columns,
    text_digest,
    unwrap_rows,
    wrap_rows,
)
from halfstar.llm.words import (
    BY_PUNCTUATION,
    RaggedArray,
    concat_ranges,
    as_signed,
    iter_slices,
    split_words,
    iter_value_counts,
    iter_text_slices,
    text_udf,
)
from halfstar.operators.lookup import (
    Lookup,
    attach,
    join_many,
    materialize_and_coalesce,
)
from halfstar.sources.storage import materialize_with_metrics

_MAX_FILTER_BITS = 2**27
_BATCH_SHINGLES = 2**18


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a document against a benchmark item.

    Items are split into sliding windows of ``window_words`` words; a shorter item forms a single
    window. A document window matches if it contains at least the ``containment`` fraction of an
    item window's shingles. With ``verbatim``, it must have the same words in the same order.
    """

    window_words: int = 50
    containment: float = 0.8
    verbatim: bool = False
    shingle_words: int = 5


def mark_contamination(
    docs: DataFrame, items: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add ``n_words``, ``n_hit`` (words in matching windows) and sorted ``item_ids`` to every row.

    ``items`` must have ``item_id`` and ``text``. Words are runs of letters, digits and non-ASCII
    characters; matching is case-insensitive for ASCII letters. Null and empty texts never match.
    Duplicate documents are all marked. Item ids are deduplicated; an item with a null id counts
    towards ``n_hit`` but is not listed. Texts are never truncated. The three columns overwrite any
    with the same names. Empty ``docs`` yields no rows, and empty ``items`` yields no hits.
    """
    windows = materialize_and_coalesce(
        items.select("item_id", "text").mapInArrow(
            partial(_extract_windows, matching),
            f"item_id {items.schema['item_id'].dataType.simpleString()}, "
            "width BIGINT, shingles ARRAY<BIGINT>",
        )
    ).withColumn("probe", F.xxhash64("shingles"))
    probes = windows.drop("item_id").distinct()
    matches = materialize_and_coalesce(find_matches(docs, probes, matching))

    preceding_rows = (
        Window.partitionBy(*DIGEST_COLUMNS)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_new_words = F.greatest(
        F.col("end") - F.greatest("start", F.max("end").over(preceding_rows)), F.lit(0)
    )
    matched_spans = matches.groupBy(*DIGEST_COLUMNS, "start").agg(
        F.max("end").alias("end")
    )
    matched_items = join_many(
        matches.select(*DIGEST_COLUMNS, "probe").distinct(),
        windows.select("probe", "item_id").distinct(),
        "probe",
    )
    contamination = (
        matched_spans.select(*DIGEST_COLUMNS, n_new_words.alias("fresh"))
        .unionByName(matched_items.drop("probe"), allowMissingColumns=True)
        .groupBy(*DIGEST_COLUMNS)
        .agg(
            *alias_columns(
                n_hit=F.sum("fresh"), item_ids=F.sort_array(F.collect_set("item_id"))
            )
        )
    )
    rows = wrap_rows(
        docs, n_words=text_udf(_count_words, "BIGINT")("text"), **text_digest()
    )
    return unwrap_rows(
        attach(rows, Lookup.materialize(contamination, *DIGEST_COLUMNS)),
        n_words=F.col("n_words"),
        n_hit=F.zeroifnull("n_hit"),
        item_ids=F.coalesce("item_ids", F.array()),
    )


def find_matches(
    docs: DataFrame, probes: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return the word spans ``[start, end)`` that match each ``probe``, keyed by text digest."""
    probes, probe_metrics = materialize_with_metrics(
        probes,
        widths=F.collect_set("width"),
        longest=F.max(F.size("shingles")),
        n_shingles=F.sum(F.size("shingles")),
    )
    widths = list(probe_metrics["widths"])
    context_radius = (probe_metrics["longest"] or 1) - 1
    n_bits = min(
        2 ** math.ceil(math.log2(256 * (probe_metrics["n_shingles"] or 1))),
        _MAX_FILTER_BITS,
    )
    distinct_shingles = F.array_distinct("shingles")
    min_overlap = F.greatest(
        F.ceil(F.size(distinct_shingles) * matching.containment - 1e-9), F.lit(1)
    )
    probe_shingles = probes.select(
        "*", min_overlap.alias("needed"), F.explode(distinct_shingles).alias("shingle")
    )
    item_filter = _ShingleFilter.of(probe_shingles, n_bits)

    shingle_counts = (
        docs.select("text")
        .mapInArrow(
            partial(_count_shingles, widths, item_filter), "shingle BIGINT, n BIGINT"
        )
        .groupBy("shingle")
        .agg(F.sum("n").alias("n"))
    )
    frequency_window = Window.partitionBy("probe").orderBy(
        F.asc_nulls_first("n"), "shingle"
    )
    prefixes = materialize_and_coalesce(
        attach(probe_shingles, Lookup.materialize(shingle_counts, "shingle"))
        .withColumn("rank", F.row_number().over(frequency_window))
        .filter(
            (F.col("rank") <= F.size(distinct_shingles) - F.col("needed") + 1)
            & (F.col("n") > 0)
        )
        .drop("rank", "n")
    )

    find_hits = partial(
        _find_prefix_hits,
        widths,
        context_radius,
        _ShingleFilter.of(prefixes, n_bits),
        item_filter,
    )
    prefix_hits = docs.select(*alias_columns(**text_digest()), "text").mapInArrow(
        find_hits,
        f"{DIGEST_COLUMNS[0]} BIGINT, {DIGEST_COLUMNS[1]} BIGINT, shingle BIGINT, context ARRAY<BIGINT>, "
        "context_start BIGINT, offset BIGINT, n_promising BIGINT",
    )
    # Identical texts produce identical hits; deduplicate so that each is verified only once.
    candidates = join_many(
        materialize_and_coalesce(prefix_hits.distinct()), prefixes, "shingle"
    )
    return _verify_candidates(candidates, matching.verbatim)


def _verify_candidates(candidates: DataFrame, verbatim: bool) -> DataFrame:
    probe_size = F.size("shingles")
    context_size = F.size("context")
    min_overlap = F.col("needed")
    # Prune hits whose context is too short or has too few shingles from any benchmark item.
    eligible = candidates.filter(
        (context_size >= min_overlap) & (F.col("n_promising") >= min_overlap)
    )
    # A window must cover the hit and fit within the text, unless the text is shorter than the probe.
    min_offset = F.greatest(F.col("offset") - probe_size + 1, F.lit(0))
    max_offset = F.greatest(F.least("offset", context_size - probe_size), min_offset)
    window = F.slice("context", (F.col("skip") + 1).cast("int"), probe_size)
    matches = eligible.withColumn(
        "skip", F.explode(F.sequence(min_offset, max_offset))
    ).filter(F.size(F.array_intersect(window, "shingles")) >= min_overlap)
    if verbatim:
        matches = matches.filter(window == F.col("shingles"))
    start = F.col("context_start") + F.col("skip")
    span = alias_columns(start=start, end=start + F.size(window) + F.col("width") - 1)
    return matches.select(*DIGEST_COLUMNS, "probe", *span)


@dataclass(frozen=True)
class _ShingleFilter:
    """A size-bounded, single-hash Bloom filter. Downstream joins drop its false positives."""

    words: np.ndarray

    @staticmethod
    def of(rows: DataFrame, n_bits: int) -> "_ShingleFilter":
        word_index = (
            F.shiftright("shingle", 6).bitwiseAND(n_bits // 64 - 1).alias("word")
        )
        bits = F.bit_or(F.expr("shiftleft(1L, int(shingle & 63))")).alias("bits")
        nonzero_words = rows.groupBy(word_index).agg(bits).toArrow()
        bitmap = np.zeros(n_bits // 64, np.int64)
        bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return _ShingleFilter(bitmap)

    def passes(self, shingles: np.ndarray) -> np.ndarray:
        return (
            self.words[shingles >> 6 & (len(self.words) - 1)] >> (shingles & 63) & 1
            == 1
        )


def _extract_windows(
    matching: MatchConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each item's windows. An item shorter than a shingle becomes one narrower shingle."""
    for batch in iter_text_slices(batches):
        words = split_words(batch["text"], BY_PUNCTUATION)
        window_words = np.minimum(words.sizes, matching.window_words)
        for width in range(1, matching.shingle_words + 1):
            rows = np.flatnonzero(
                np.minimum(window_words, matching.shingle_words) == width
            )
            shingles = words.take(rows).shingles(width)
            sizes = window_words[rows] - width + 1
            n_windows = shingles.sizes - sizes + 1
            starts = concat_ranges(shingles.bounds[:-1], n_windows)
            item_ids = batch["item_id"].take(rows.repeat(n_windows))
            sizes = sizes.repeat(n_windows)
            for chunk in iter_slices(sizes, _BATCH_SHINGLES):
                yield pa.record_batch(
                    {
                        "item_id": item_ids[chunk],
                        "width": np.full(len(sizes[chunk]), width),
                        "shingles": _extract_excerpts(
                            shingles, starts[chunk], sizes[chunk]
                        ).to_arrow(),
                    }
                )


def _extract_excerpts(
    shingles: RaggedArray, starts: np.ndarray, sizes: np.ndarray
) -> RaggedArray:
    return RaggedArray.of_sizes(
        as_signed(shingles.values[concat_ranges(starts, sizes)]), sizes
    )


def _iter_shingles(
    widths: Sequence[int], batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, RaggedArray]]:
    for batch in iter_text_slices(batches):
        words = split_words(batch["text"], BY_PUNCTUATION)
        for shingles in map(words.shingles, widths):
            yield batch, RaggedArray(as_signed(shingles.values), shingles.bounds)


def _count_shingles(
    widths: Sequence[int], wanted: _ShingleFilter, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filtered = (
        hashes.values[wanted.passes(hashes.values)]
        for _, hashes in _iter_shingles(widths, batches)
    )
    for shingles, counts in iter_value_counts(filtered):
        yield pa.record_batch({"shingle": shingles, "n": counts})


def _find_prefix_hits(
    widths: Sequence[int],
    context_radius: int,
    prefix_filter: _ShingleFilter,
    item_filter: _ShingleFilter,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each prefix shingle hit with up to ``context_radius`` shingles on either side."""
    for batch, shingles in _iter_shingles(widths, batches):
        hit_positions = np.flatnonzero(prefix_filter.passes(shingles.values))
        for chunk in iter_slices(
            np.full(len(hit_positions), 2 * context_radius + 1), _BATCH_SHINGLES
        ):
            positions = hit_positions[chunk]
            text_indices = np.searchsorted(shingles.bounds, positions, "right") - 1
            starts = np.maximum(
                positions - context_radius, shingles.bounds[text_indices]
            )
            ends = np.minimum(
                positions + context_radius + 1, shingles.bounds[text_indices + 1]
            )
            contexts = _extract_excerpts(shingles, starts, ends - starts)
            yield pa.record_batch(
                {
                    **{name: batch[name].take(text_indices) for name in DIGEST_COLUMNS},
                    "shingle": shingles.values[positions],
                    "context": contexts.to_arrow(),
                    "context_start": starts - shingles.bounds[text_indices],
                    "offset": positions - starts,
                    "n_promising": contexts.sums(
                        item_filter.passes(contexts.values)
                    ).astype(np.int64),
                }
            )


def _count_words(texts: pa.Array) -> pa.Array:
    return pa.array(split_words(texts, BY_PUNCTUATION).sizes)
