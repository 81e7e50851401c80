"""Find all edges between groups of texts that share a bucket, without materializing every pair.

Any pair from different groups includes an outsider: a text outside the bucket's largest group.
Outsiders are compared with the whole bucket in tiles of bounded size, so even a skewed bucket is
spread over many tasks. A screening pass over large tiles of word histograms (profiles) prunes
nearly all texts. An alignment pass over small tiles then verifies the remaining candidates and
emits one edge for any two groups that should be merged.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.llm.alignment import max_edit_distance, is_similar
from halfstar.llm.copies import prune_lookup
from halfstar.llm.frames import alias_columns
from halfstar.llm.words import RaggedArray, split_words
from halfstar.operators.lookup import (
    Lookup,
    attach,
    distinct_keys,
    materialize_and_coalesce,
)

DETAILS_TYPE = "STRUCT<n_words: BIGINT, words: BINARY, profile: BINARY>"

_PROFILE_BINS = 256
_SCREENING_TILE_SIZE = 4096
_ALIGNMENT_TILE_SIZE = 256
_ROWS_PER_STEP = 16
_KEY_SLOTS = 64
_MEMBER_COLUMNS = ("key", "text_no", "label", "earlier_keys")


def text_details(texts: pa.Array) -> pa.Array:
    """Return each text's word count, 32-bit word hashes and hash histogram (capped at 255)."""
    words = split_words(texts)
    bin_indices = words.owners * _PROFILE_BINS + (words.values % _PROFILE_BINS).astype(
        np.int64
    )
    counts = np.bincount(bin_indices, minlength=len(words) * _PROFILE_BINS).clip(
        max=255
    )
    columns = {
        "n_words": words.sizes,
        "words": [words[i].astype(np.uint32).tobytes() for i in range(len(words))],
        "profile": [
            row.tobytes() for row in counts.astype(np.uint8).reshape(-1, _PROFILE_BINS)
        ],
    }
    return pa.record_batch(columns).to_struct_array()


def find_edges_between_groups(
    buckets: DataFrame, labels: Lookup, details: Lookup, similarity: float
) -> DataFrame:
    """Return edges ``(a, b)`` connecting all groups that have similar texts in a shared bucket.

    ``buckets`` pairs each bucket ``key`` with every ``text_no`` in it. ``labels`` has the ``label``
    of each text in a non-singleton group, and ``details`` has the :func:`text_details` of all texts.
    """
    preceding_window = (
        Window.partitionBy("text_no")
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    earlier_keys = F.collect_list("key").over(preceding_window)
    members = _filter_mixed_buckets(_merge_majority_buckets(buckets, labels))
    members = materialize_and_coalesce(members.withColumn("earlier_keys", earlier_keys))
    candidate_keys = _build_tiles(
        members, details.select("n_words", "profile"), _SCREENING_TILE_SIZE
    ).mapInArrow(partial(_screen_candidates, similarity), "key BIGINT, text_no BIGINT")
    candidates = members.select(*_MEMBER_COLUMNS).join(
        candidate_keys, candidate_keys.columns, "semi"
    )
    candidates = materialize_and_coalesce(candidates)
    tiles = _build_tiles(
        _filter_mixed_buckets(candidates),
        prune_lookup(details, candidates),
        _ALIGNMENT_TILE_SIZE,
    )
    return materialize_and_coalesce(
        tiles.mapInArrow(partial(_find_edges, similarity), "a BIGINT, b BIGINT")
    )


def _merge_majority_buckets(buckets: DataFrame, labels: Lookup) -> DataFrame:
    """Merge buckets with the same majority group, since near duplicates share dozens of buckets.

    The merged bucket contains every text of that group once, plus the outsiders of those buckets.
    """
    label = F.coalesce("label", "text_no").alias("label")
    members = _filter_mixed_buckets(
        attach(buckets, labels).select("key", "text_no", label)
    )
    has_majority = F.col("n") > 2 * F.col("n_outside")
    majority_label = F.when(has_majority, F.col("main"))
    key = F.when(has_majority, F.xxhash64("main")).otherwise(F.col("key"))
    minority_members = materialize_and_coalesce(
        members.filter(~has_majority | (F.col("label") != F.col("main")))
        .select(key.alias("key"), "text_no", "label", majority_label.alias("owner"))
        .distinct()
    )
    majority_groups = distinct_keys(minority_members, "owner").renamed(owner="label")
    majority_members = attach(
        labels.frame, majority_groups, how="left_semi"
    ).withColumn("key", F.xxhash64("label"))
    return minority_members.drop("owner").unionByName(majority_members)


def _filter_mixed_buckets(members: DataFrame) -> DataFrame:
    """Keep the members of buckets that contain multiple groups.

    Add the largest group's label (``main``), bucket size (``n``) and outsider count (``n_outside``).
    """
    largest_group = F.max(F.struct("count", "label"))
    mixed_buckets = (
        members.groupBy("key", "label")
        .count()
        .groupBy("key")
        .agg(
            *alias_columns(
                main=largest_group.label,
                n=F.sum("count"),
                n_outside=F.sum("count") - largest_group["count"],
            )
        )
        .filter(F.col("n_outside") > 0)
    )
    return attach(members, Lookup.materialize(mixed_buckets, "key"), how="inner")


def _build_tiles(members: DataFrame, details: Lookup, tile_size: int) -> DataFrame:
    """Partition each bucket's comparisons into a grid of tiles and collect each tile's members.

    Every text is a target (``is_asked``) in all tiles of its grid column. An outsider is also a
    probe (``asks``) in all tiles of its grid row.
    """
    n_rows, n_columns = (
        F.ceil(F.col(count_col) / tile_size) for count_col in ("n_outside", "n")
    )
    row, column = (F.pmod(F.hash("text_no"), count) for count in (n_rows, n_columns))
    is_outsider = F.col("label") != F.col("main")
    target_tiles = F.sequence(column, column + (n_rows - 1) * n_columns, n_columns)
    probe_tiles = F.sequence(row * n_columns, (row + 1) * n_columns - 1)
    tiles = F.when(is_outsider, F.array_union(target_tiles, probe_tiles)).otherwise(
        target_tiles
    )
    role_flags = alias_columns(
        is_outsider=is_outsider,
        asks=is_outsider & (F.floor(F.col("tile") / n_columns) == row),
        is_asked=F.col("tile") % n_columns == column,
    )
    member_struct = F.struct(
        *details.frame.columns, "label", "earlier_keys", *role_flags
    )
    return (
        attach(members, details)
        .withColumn("tile", F.explode(tiles))
        .groupBy("key", "tile")
        .agg(F.collect_list(member_struct).alias("seats"))
    )


def _screen_candidates(
    similarity: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for key, members in _iter_tiles(batches):
        is_candidate = np.zeros(len(members), bool)
        for pairs in _iter_candidate_pairs(members, similarity):
            is_candidate[pairs] = True
        if text_ids := members.field("text_no").filter(is_candidate):
            yield pa.record_batch(
                {"key": pa.repeat(key, len(text_ids)), "text_no": text_ids}
            )


def _find_edges(
    similarity: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, members in _iter_tiles(batches):
        words = members.field("words").to_pylist()
        labels = np.array(members.field("label"))
        edges = []
        for a, b in (
            pair
            for pairs in _iter_candidate_pairs(members, similarity)
            for pair in pairs
        ):
            if labels[a] != labels[b] and is_similar(words[a], words[b], similarity):
                labels[labels == labels[a]] = labels[b]
                edges.append((a, b))
        if edges:
            endpoints = members.field("text_no").to_numpy()[np.transpose(edges)]
            yield pa.record_batch(list(endpoints), names=["a", "b"])


def _iter_tiles(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Scalar, pa.StructArray]]:
    for batch in batches:
        for key, members in zip(batch["key"], batch["seats"], strict=True):
            yield key, members.values.sort(by="n_words")


def _iter_candidate_pairs(
    members: pa.StructArray, similarity: float
) -> Iterator[np.ndarray]:
    """Yield the pairs assigned to this tile that pass the profile distance filter.

    One edit changes the bin counts and the length by at most two in total. The L1 distance between
    the counts is at least the squared distance between their square roots, which a matrix product
    computes for many pairs at once. Texts that share several buckets are compared in the one with
    the lowest key.
    """
    text_ids, lengths, labels, is_outsider, is_probe, is_target = (
        np.asarray(members.field(name))
        for name in ("text_no", "n_words", "label", "is_outsider", "asks", "is_asked")
    )
    profiles = np.frombuffer(b"".join(members.field("profile").to_pylist()), np.uint8)
    profiles = profiles.reshape(-1, _PROFILE_BINS).astype(np.int16)
    sqrt_profiles = np.sqrt(profiles, dtype=np.float32)
    totals = profiles.sum(axis=1)
    earlier_keys = RaggedArray.from_arrow(members.field("earlier_keys"))
    # Slot collisions are harmless: at worst, a pair is compared twice.
    key_slots = np.zeros((len(members), _KEY_SLOTS), np.int64)
    key_slots[earlier_keys.owners, earlier_keys.values % _KEY_SLOTS] = (
        earlier_keys.values
    )
    max_edits = max_edit_distance(lengths, similarity)
    probes = np.flatnonzero(is_probe)

    for row_start in range(0, len(probes), _ROWS_PER_STEP):
        rows = probes[row_start : row_start + _ROWS_PER_STEP]
        column_start = np.searchsorted(lengths, lengths[rows[0]] - max_edits[rows[0]])
        columns = slice(
            column_start,
            np.searchsorted(lengths - max_edits, lengths[rows[-1]], "right"),
        )
        should_compare = is_target[columns] & (labels[rows, None] != labels[columns])
        should_compare &= ~is_outsider[columns] | (
            text_ids[rows, None] < text_ids[columns]
        )
        max_l1 = 2 * np.maximum(max_edits[rows, None], max_edits[columns])
        max_l1 -= np.abs(lengths[rows, None] - lengths[columns])
        lower_bound = (
            totals[rows, None]
            + totals[columns]
            - 2 * sqrt_profiles[rows] @ sqrt_profiles[columns].T
        )
        is_close = should_compare & (lower_bound < max_l1 + 1)

        for i in np.flatnonzero(is_close.any(axis=1)):
            probe = rows[i]
            targets = column_start + np.flatnonzero(is_close[i])
            l1_distances = np.abs(profiles[targets] - profiles[probe]).sum(axis=1)
            shares_earlier_bucket = (
                (key_slots[targets] == key_slots[probe]) & (key_slots[probe] != 0)
            ).any(axis=1)
            candidates = targets[
                (l1_distances <= max_l1[i, is_close[i]]) & ~shares_earlier_bucket
            ]
            yield np.column_stack((np.full(len(candidates), probe), candidates))
