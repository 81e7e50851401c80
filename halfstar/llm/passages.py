"""Find exact and near-duplicate passages across documents and remove the later occurrences.

Segments that share a signature are first compared with the earliest one (the bucket leader), so a
passage in a million documents costs a million comparisons. The leader may be a less similar variant
or just boilerplate, which can hide a duplicate between two later documents. To catch these,
passages that collide in every band are also grouped by exact content, and segments that still have
unmatched words are compared against the rest of their bucket.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.llm.compact_windows import MinHashConfig
from halfstar.llm.copies import (
    SAMPLE_FRACTION,
    DistinctTexts,
    materialize_large_lookup,
    find_key_collisions,
)
from halfstar.llm.frames import alias_columns, unwrap_rows
from halfstar.llm.passage_tiles import (
    SPAN_SCHEMA,
    MatchFilter,
    crowded_regions,
    merge_intervals,
    find_remaining_spans,
)
from halfstar.llm.words import (
    RaggedArray,
    concat_ranges,
    as_signed,
    iter_slices,
    split_words,
    iter_text_slices,
    text_udf,
)
from halfstar.operators.lookup import Lookup, attach
from halfstar.session import run_in_parallel
from halfstar.sources.storage import materialize

# A segment covers the passages of a text that start at word offsets `first` through `last`.
_SEGMENT_COLUMNS = ("text_no", "first", "last")
_SPANS_TYPE = "ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"
_OUTCOME_TYPE = (
    "STRUCT<n_words: BIGINT, n_repeated: BIGINT, n_removed: BIGINT, "
    f"repeated: {_SPANS_TYPE}, removed: {_SPANS_TYPE}, text: STRING>"
)
_TILE_WORDS = 512
_SLICE_WORDS = 2**16


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    similarity: float = 0.8,
    minhash_config: MinHashConfig = MinHashConfig(),
) -> DataFrame:
    """Remove from each ``text`` any passage of at least ``min_words`` found in an earlier document.

    Passages match if their shingles meet the Jaccard ``similarity`` threshold. Words are split on
    whitespace and compared ignoring ASCII case. Exact duplicates are never missed. Passages repeated
    only within one document are kept. Documents are ordered by ``doc_id`` (nulls last); among
    duplicate rows, one is treated as the earliest.

    Every row is returned with its original ``n_words``, the word spans ``repeated`` in any other
    row, the spans ``removed``, and their word counts ``n_repeated`` and ``n_removed``. These
    overwrite input columns of the same names. Texts with nothing to remove, including null and empty
    ones, are unchanged. Texts are never truncated for matching, and empty input yields empty output.
    """
    spark = docs.sparkSession
    texts = DistinctTexts.of(docs)
    compute_signatures = partial(_compute_signatures, minhash_config, min_words)
    segments = [
        subset.each(text=F.col("text")).mapInArrow(
            compute_signatures, "key BIGINT, text_no BIGINT, range BIGINT"
        )
        for subset in (texts, texts.sample())
    ]
    shared = find_key_collisions(*segments, "text_no", "range").select(
        "key",
        "text_no",
        *_unpack_bounds("range", ""),
        F.col("leader.text_no").alias("leader_text_no"),
        *_unpack_bounds("leader.range", "leader_"),
    )
    match_filter = MatchFilter(minhash_config.shingle_words, min_words, similarity)
    pairs, exact_candidates, regions = run_in_parallel(
        spark,
        partial(_build_candidate_pairs, shared, match_filter),
        partial(_intersect_band_segments, shared, minhash_config.bands),
        partial(crowded_regions, shared, match_filter),
    )
    leaders = pairs.selectExpr(
        *(f"leader_{name} AS {name}" for name in _SEGMENT_COLUMNS)
    )
    tables = [pairs, leaders, exact_candidates, regions]
    member_excerpts, leader_excerpts, exact_excerpts, region_excerpts = (
        _build_excerpt_lookups(texts, tables, min_words)
    )
    leader_excerpts = leader_excerpts.renamed(
        **{name: f"leader_{name}" for name in leader_excerpts.frame.columns}
    )
    verify = partial(_verify_pairs, match_filter)
    near_spans, exact_spans, shingles = run_in_parallel(
        spark,
        lambda: materialize(
            attach(pairs, leader_excerpts, member_excerpts).mapInArrow(
                verify, SPAN_SCHEMA
            )
        ),
        lambda: _find_exact_match_spans(exact_excerpts.frame, min_words),
        lambda: _find_exact_match_spans(
            region_excerpts.frame, minhash_config.shingle_words
        ),
    )
    spans = materialize(_compact_spans(near_spans.unionByName(exact_spans), min_words))
    remaining_spans = find_remaining_spans(
        regions,
        region_excerpts.frame,
        shingles,
        _collect_span_lists(spans),
        match_filter,
    )
    return _remove_spans_from_rows(
        texts, spans.unionByName(_compact_spans(remaining_spans, min_words)), min_words
    )


def _compute_signatures(
    minhash_config: MinHashConfig, min_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute the segments of each text and their MinHash signatures.

    These rows are the job's largest shuffle, so each segment's bounds are packed into one integer.
    """
    for chunk in iter_text_slices(batches):
        segments = minhash_config.stretches(split_words(chunk["text"]), min_words)
        yield pa.record_batch(
            {
                "key": as_signed(segments["key"]),
                "text_no": chunk["text_no"].take(segments["text"]),
                "range": segments["first"] << 32 | segments["last"] - segments["first"],
            }
        )


def _unpack_bounds(column: str, prefix: str) -> list[Column]:
    first = F.shiftright(column, 32)
    last = first + F.col(column).bitwiseAND(2**32 - 1)
    return [first.alias(f"{prefix}first"), last.alias(f"{prefix}last")]


def _build_candidate_pairs(shared: DataFrame, match_filter: MatchFilter) -> DataFrame:
    """Pair segments with their leaders, merge pairs that are close in both texts, and pad them."""
    tiles = [
        F.floor(F.col(first_col) / _TILE_WORDS)
        for first_col in ("first", "leader_first")
    ]
    bound_aggs = {
        "first": F.min,
        "last": F.max,
        "leader_first": F.min,
        "leader_last": F.max,
    }
    return materialize(
        shared.filter(F.col("text_no") != F.col("leader_text_no"))
        .groupBy("text_no", "leader_text_no", *tiles)
        .agg(*(agg_fn(name).alias(name) for name, agg_fn in bound_aggs.items()))
        .withColumns(match_filter.widened("first", "last"))
        .withColumns(match_filter.widened("leader_first", "leader_last"))
        .select("text_no", "leader_text_no", *bound_aggs)
    )


def _intersect_band_segments(shared: DataFrame, n_bands: int) -> DataFrame:
    """Return the ranges where colliding segments from all bands overlap, using a sweep line."""
    start_event = F.struct(*alias_columns(first=F.col("first"), step=F.lit(1)))
    end_event = F.struct(*alias_columns(first=F.col("last") + 1, step=F.lit(-1)))
    window = Window.partitionBy("text_no").orderBy("first")
    return materialize(
        shared.select("text_no", F.inline(F.array(start_event, end_event)))
        .groupBy("text_no", "first")
        .agg(F.sum("step").alias("step"))
        .filter(F.col("step") != 0)
        .withColumns(
            {
                "depth": F.sum("step").over(window),
                "last": F.lead("first").over(window) - 1,
            }
        )
        .filter(F.col("depth") == n_bands)
        .select(*_SEGMENT_COLUMNS)
    )


def _build_excerpt_lookups(
    texts: DistinctTexts, tables: list[DataFrame], min_words: int
) -> list[Lookup]:
    """Build a lookup of ``words`` (32-bit hashes) for each segment table in a single corpus scan."""
    tagged_tables = (
        table.select(*_SEGMENT_COLUMNS, F.lit(i).alias("table"))
        for i, table in enumerate(tables)
    )
    segments_by_text = (
        reduce(DataFrame.union, tagged_tables)
        .distinct()
        .groupBy("text_no")
        .agg(F.collect_list(F.struct("first", "last", "table")).alias("stretches"))
        .select("text_no", "stretches.first", "stretches.last", "stretches.table")
    )
    schema = "text_no BIGINT, first BIGINT, last BIGINT, table INT, words ARRAY<INT>"
    excerpts = texts.with_column("text", segments_by_text).mapInArrow(
        partial(_extract_excerpts, min_words), schema
    )
    lookup = materialize_large_lookup(excerpts, *_SEGMENT_COLUMNS)
    subsets = (
        lookup.frame.filter(F.col("table") == i).drop("table")
        for i in range(len(tables))
    )
    return [lookup.with_frame(subset) for subset in subsets]


def _extract_excerpts(
    min_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_slices(batches):
        words = split_words(chunk["text"])
        first_indices, last_indices, table_ids = (
            RaggedArray.from_arrow(chunk[name]) for name in ("first", "last", "table")
        )
        text_idx = first_indices.owners
        sizes = last_indices.values - first_indices.values + min_words
        sizes = np.minimum(sizes, words.sizes[text_idx] - first_indices.values)
        columns = [
            chunk["text_no"].take(text_idx),
            first_indices.values,
            last_indices.values,
            table_ids.values,
        ]
        segments = pa.record_batch(columns, names=[*_SEGMENT_COLUMNS, "table"])
        for rows in iter_slices(sizes, _SLICE_WORDS):
            positions = concat_ranges(
                words.bounds[text_idx[rows]] + first_indices.values[rows], sizes[rows]
            )
            excerpts = RaggedArray.of_sizes(
                words.values[positions].astype(np.uint32), sizes[rows]
            )
            yield segments[rows].append_column("words", excerpts.to_arrow())


def _verify_pairs(
    match_filter: MatchFilter, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in _iter_word_slices(batches):
        member_shingles, leader_shingles = (
            RaggedArray.from_arrow(chunk[name]).shingles(match_filter.shingle_words)
            for name in ("words", "leader_words")
        )
        spans = []
        for row, pair in enumerate(
            chunk.drop_columns(["words", "leader_words"]).to_pylist()
        ):
            matches = match_filter.matching_spans(
                member_shingles[row], leader_shingles[row]
            )
            for prefix, matched_spans in zip(("", "leader_"), matches, strict=True):
                text_no, offset = pair[f"{prefix}text_no"], pair[f"{prefix}first"]
                spans += [
                    {
                        "text_no": text_no,
                        "start": start,
                        "end": end,
                        "is_later": not prefix,
                    }
                    for start, end in offset + matched_spans
                ]
        if spans:
            yield pa.RecordBatch.from_pylist(spans)


def _find_exact_match_spans(excerpts: DataFrame, min_words: int) -> DataFrame:
    passages = [
        subset.mapInArrow(
            partial(_hash_passages, min_words),
            "key BIGINT, text_no BIGINT, start BIGINT",
        )
        for subset in (excerpts, excerpts.sample(SAMPLE_FRACTION, seed=0))
    ]
    span_columns = alias_columns(
        end=F.col("start") + min_words, is_later=F.expr("text_no > leader.text_no")
    )
    return find_key_collisions(*passages, "text_no").select(
        "text_no", "start", *span_columns
    )


def _hash_passages(
    min_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in _iter_word_slices(batches):
        passages = RaggedArray.from_arrow(chunk["words"]).shingles(min_words)
        yield pa.record_batch(
            {
                "key": as_signed(passages.values),
                "text_no": chunk["text_no"].take(passages.owners),
                "start": concat_ranges(chunk["first"].to_numpy(), passages.sizes),
            }
        )


def _iter_word_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in iter_slices(
            batch["words"].value_lengths().to_numpy(), _SLICE_WORDS
        ):
            yield batch[rows]


def _compact_spans(spans: DataFrame, min_words: int) -> DataFrame:
    # Spans that start within min_words of each other overlap. Merging them first keeps each span
    # list bounded by the text's length, no matter how many documents duplicate it.
    return (
        spans.groupBy("text_no", "is_later", F.floor(F.col("start") / min_words))
        .agg(*alias_columns(start=F.min("start"), end=F.max("end")))
        .select("text_no", "is_later", F.array("start", "end").alias("span"))
    )


def _collect_span_lists(spans: DataFrame) -> DataFrame:
    return spans.groupBy("text_no").agg(
        F.flatten(F.collect_list(F.when(~F.col("is_later"), F.col("span")))).alias(
            "earliest"
        ),
        F.flatten(F.collect_list(F.when(F.col("is_later"), F.col("span")))).alias(
            "later"
        ),
    )


def _remove_spans_from_rows(
    texts: DistinctTexts, spans: DataFrame, min_words: int
) -> DataFrame:
    span_lists = _collect_span_lists(spans)
    full_span, no_spans = (
        F.lit(endpoints).cast("array<bigint>") for endpoints in ([0, 2**31], [])
    )
    earliest = F.when(F.col("n_copies") > 1, full_span).otherwise(
        F.coalesce("earliest", no_spans)
    )
    later = F.when(F.expr("row_no > text_no"), full_span).otherwise(
        F.coalesce("later", no_spans)
    )
    result = text_udf(partial(_remove_spans, min_words), _OUTCOME_TYPE)(
        "row.text", earliest, later
    )
    rows = texts.all_rows(span_lists).select("row", result.alias("outcome"))
    field_names = rows.schema["outcome"].dataType.names
    return unwrap_rows(rows, **{name: F.col("outcome")[name] for name in field_names})


def _remove_spans(min_words: int, texts: pa.Array, *span_lists: pa.Array) -> pa.Array:
    """Remove each text's ``later`` spans and their trailing whitespace.

    Return the word counts, the repeated and removed spans, and the cleaned text.
    """
    words = split_words(texts)
    earliest, later = map(RaggedArray.from_arrow, span_lists)
    no_spans = np.empty((0, 2), np.int64)
    repeated = [no_spans] * len(words)
    removed = [no_spans] * len(words)
    cleaned_texts = texts.to_pylist()
    for row in np.flatnonzero(
        (earliest.sizes + later.sizes > 0) & (words.sizes >= min_words)
    ):
        n_words = len(words[row])
        text_bytes = words.text[row][:-1]
        spans = (
            np.concatenate((later[row], earliest[row])).clip(max=n_words).reshape(-1, 2)
        )
        repeated[row], removed[row] = merge_intervals(*spans.T), merge_intervals(
            *spans[: len(later[row]) // 2].T
        )
        byte_offsets = (
            RaggedArray(words.starts, words.bounds)[row] - words.text.bounds[row]
        )
        pieces = np.split(
            text_bytes, np.append(byte_offsets, len(text_bytes))[removed[row].ravel()]
        )
        cleaned_texts[row] = b"".join(pieces[::2]).decode()

    (n_repeated, repeated), (n_removed, removed) = map(
        _build_span_columns, (repeated, removed)
    )
    return pa.StructArray.from_arrays(
        [
            words.sizes,
            n_repeated,
            n_removed,
            repeated,
            removed,
            pa.array(cleaned_texts, texts.type),
        ],
        ["n_words", "n_repeated", "n_removed", "repeated", "removed", "text"],
    )


def _build_span_columns(spans: list[np.ndarray]) -> tuple[np.ndarray, pa.Array]:
    """Return the number of words in each text's spans, and the spans as an Arrow list array."""
    flat_spans = RaggedArray.of_sizes(
        np.concatenate(spans), np.array([len(text_spans) for text_spans in spans])
    )
    starts, ends = flat_spans.values.T
    structs = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    span_lists = pa.ListArray.from_arrays(flat_spans.bounds.astype(np.int32), structs)
    return flat_spans.sums(ends - starts).astype(np.int64), span_lists
