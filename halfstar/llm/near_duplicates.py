"""Group exact and near-duplicate documents.

Groups are the connected components of a graph whose edges are verified by banded alignment. Any two
similar texts that share an Order MinHash bucket end up in the same group, without enumerating all
pairs in the bucket. Each text is first aligned with the leaders (shortest texts) of a few of its
buckets, which clusters any number of near-duplicates. A second pass then only has to find the edges
between groups.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.alignment import is_similar
from halfstar.llm.bucket_tiles import (
    DETAILS_TYPE,
    find_edges_between_groups,
    text_details,
)
from halfstar.llm.copies import (
    DistinctTexts,
    materialize_large_lookup,
    prune_lookup,
    find_key_collisions,
)
from halfstar.llm.frames import alias_columns, unwrap_rows
from halfstar.llm.order_minhash import (
    SKETCH_TYPE,
    STANDARD_SKETCHES,
    OrderMinHash,
    sketch_texts,
)
from halfstar.llm.words import text_udf
from halfstar.operators.graph import connected_components
from halfstar.operators.lookup import Lookup, attach, materialize_and_coalesce
from halfstar.operators.ordering import top_k
from halfstar.sources.storage import materialize_as_table

_MAX_INITIAL_CANDIDATES = 3


def group_near_duplicates(
    docs: DataFrame,
    similarity: float = 0.8,
    sketch_configs: Sequence[OrderMinHash] = STANDARD_SKETCHES,
) -> DataFrame:
    """Add a duplicate ``group_id``, the ``group_size`` in rows, and a ``keep`` flag to every row.

    Similarity is one minus the word-level edit distance divided by the longer text's word count.
    Words are split on whitespace and compared ignoring ASCII case. ``group_id`` is the group's
    smallest ``doc_id`` (nulls last), and exactly one row with that ID is flagged ``keep``, even if
    the ID is duplicated. Null, empty and blank texts form one group. Texts are never truncated for
    alignment. The three columns overwrite input columns of the same names, and empty input yields
    empty output.
    """
    texts = DistinctTexts.of(docs)
    buckets = [
        _assign_buckets(subset, sketch_configs) for subset in (texts, texts.sample())
    ]
    collisions = find_key_collisions(*buckets, "n_words", "text_no")
    details = materialize_large_lookup(
        texts.with_column("text", collisions.select("text_no").distinct())
        .withColumn("details", text_udf(text_details, DETAILS_TYPE)("text"))
        .select("text_no", "details.*"),
        "text_no",
    )
    labels = _label_connected_components(
        _verify_pairs(
            _select_top_candidate_pairs(collisions, similarity), details, similarity
        )
    )
    cross_group_edges = find_edges_between_groups(
        collisions, labels, details, similarity
    )
    if not cross_group_edges.isEmpty():
        group_edges = labels.frame.selectExpr("label AS a", "text_no AS b")
        labels = _label_connected_components(group_edges.unionByName(cross_group_edges))
    return _add_group_columns(texts, labels)


def _assign_buckets(
    texts: DistinctTexts, sketch_configs: Sequence[OrderMinHash]
) -> DataFrame:
    sketches = texts.each(
        sketch=text_udf(partial(sketch_texts, sketch_configs), SKETCH_TYPE)("text")
    )
    # Plain explode would make Spark add a filter that computes each sketch a second time.
    return sketches.select(
        "text_no", "sketch.n_words", F.explode_outer("sketch.keys").alias("key")
    )


def _select_top_candidate_pairs(collisions: DataFrame, similarity: float) -> DataFrame:
    """Pair each text with its top-k leaders by shared bucket count, after filtering on length."""
    pairs = (
        collisions.filter(F.col("text_no") != F.col("leader.text_no"))
        .filter(F.col("leader.n_words") >= F.col("n_words") * similarity)
        .groupBy(*alias_columns(a=F.col("leader.text_no"), b=F.col("text_no")))
        .count()
    )
    top_pairs = top_k(pairs, ["b"], [F.desc("count"), "a"], _MAX_INITIAL_CANDIDATES)
    return materialize_and_coalesce(top_pairs.select("a", "b"))


def _verify_pairs(pairs: DataFrame, details: Lookup, similarity: float) -> DataFrame:
    """Return the ``(a, b)`` pairs of text numbers whose texts meet the similarity threshold."""
    word_lookups = (
        details.select("words").renamed(text_no=side, words=f"words_{side}")
        for side in "ab"
    )
    pairs_with_words = attach(
        pairs, *(prune_lookup(lookup, pairs) for lookup in word_lookups)
    )
    return pairs_with_words.mapInArrow(partial(_align_pairs, similarity), pairs.schema)


def _align_pairs(
    similarity: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch["words_a"], batch["words_b"], strict=True)
        is_match = [is_similar(a.as_py(), b.as_py(), similarity) for a, b in pairs]
        yield batch.select(["a", "b"]).filter(is_match)


def _label_connected_components(edges: DataFrame) -> Lookup:
    """Label each text in ``edges`` with its connected component.

    Input and output are materialized as tables so that size estimates from one iterative run don't
    compound in the next.
    """
    materialized_edges = materialize_and_coalesce(materialize_as_table(edges))
    labels = connected_components(materialized_edges).renamed(node="text_no")
    return labels.with_frame(materialize_as_table(labels.frame))


def _add_group_columns(texts: DistinctTexts, labels: Lookup) -> DataFrame:
    copy_counts = texts.copies.frame.selectExpr("row_no AS text_no", "n_copies")
    labeled_texts = texts.with_column("doc_id", labels.frame).join(
        copy_counts, "text_no", "left"
    )
    n_rows = F.sum(F.coalesce("n_copies", F.lit(1)))
    aggregations = alias_columns(
        head=F.min("text_no"), head_id=F.min("doc_id"), n_rows=n_rows
    )
    groups = Lookup.materialize(
        labeled_texts.groupBy("label").agg(*aggregations), "label"
    )
    return unwrap_rows(
        texts.all_rows(attach(labels.frame, groups).drop("label")),
        group_id=F.coalesce("head_id", "first_id"),
        group_size=F.coalesce("n_rows", "n_copies"),
        keep=F.coalesce("head", "text_no") == F.col("row_no"),
    )
