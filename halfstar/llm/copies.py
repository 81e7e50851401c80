"""Exact duplicate detection and grouping of distinct texts by shared keys.

Deduplication runs on distinct texts, so a text with a million duplicates is processed only once.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from halfstar.llm.frames import (
    DIGEST_COLUMNS,
    alias_columns,
    get_shuffle_partitions,
    text_digest,
    wrap_rows,
)
from halfstar.operators.lookup import Lookup, attach, distinct_keys
from halfstar.operators.ordering import with_row_number
from halfstar.sources.storage import (
    materialize,
    materialize_as_table,
    materialize_with_metrics,
)

# Fraction of the input sampled to detect hot keys. It only affects load balancing across tasks.
SAMPLE_FRACTION = 0.01

_PIECES_PER_PARTITION = 4
_MIN_SAMPLED_PIECE = 8


@dataclass(frozen=True)
class DistinctTexts:
    """The distinct texts of a corpus.

    ``rows`` holds the wrapped documents, each with a unique ``row_no`` ordered by ``doc_id``, nulls
    last. A text's ``text_no`` is the ``row_no`` of its first row. ``copies`` contains only the rows
    whose text occurs more than once, with ``text_no``, ``first_id`` and ``n_copies``.
    """

    rows: DataFrame
    copies: Lookup

    @staticmethod
    def of(docs: DataFrame) -> DistinctTexts:
        """Identify exact duplicates by text digest."""
        rows = _add_row_numbers(docs)
        digests = materialize(
            rows.select("row_no", "row.doc_id", "row.text")
            .withColumns(text_digest())
            .drop("text")
        )
        aggregates = alias_columns(
            text_no=F.min("row_no"), first_id=F.min("doc_id"), n_copies=F.count("*")
        )
        duplicate_groups = (
            digests.groupBy(*DIGEST_COLUMNS)
            .agg(*aggregates)
            .filter(F.col("n_copies") > 1)
        )
        duplicates = attach(
            digests, Lookup.materialize(duplicate_groups, *DIGEST_COLUMNS), how="inner"
        )
        return DistinctTexts(
            rows,
            Lookup.materialize(duplicates.drop("doc_id", *DIGEST_COLUMNS), "row_no"),
        )

    def sample(self) -> DistinctTexts:
        """Return a small sample of the texts."""
        return replace(self, rows=self.rows.sample(SAMPLE_FRACTION, seed=0))

    def each(self, **columns: Column) -> DataFrame:
        """Return one row per distinct text, with ``text_no`` and columns derived from ``text``."""
        later_duplicates = self.copies.with_frame(
            self.copies.frame.filter("row_no > text_no")
        ).select()
        derived = self.rows.select("row_no", "row.text").select(
            "row_no", *alias_columns(**columns)
        )
        return attach(derived, later_duplicates, how="left_anti").withColumnRenamed(
            "row_no", "text_no"
        )

    def with_column(self, name: str, wanted: DataFrame) -> DataFrame:
        """Join a column from each text's first row to a DataFrame with one row per ``text_no``."""
        values = self.rows.select(F.col("row_no").alias("text_no"), f"row.{name}")
        return attach(values, Lookup.materialize(wanted, "text_no"), how="inner")

    def all_rows(self, results: DataFrame) -> DataFrame:
        """Return every row with ``text_no``, ``first_id``, ``n_copies`` and its text's results."""
        results_by_text = Lookup.materialize(results, "text_no")
        first_row_results = results_by_text.frame.withColumn("row_no", F.col("text_no"))
        row_results = attach(self.copies.frame, results_by_text).unionByName(
            first_row_results.join(self.copies.frame, "row_no", "anti"),
            allowMissingColumns=True,
        )
        defaults = {"text_no": "row_no", "first_id": "row.doc_id", "n_copies": F.lit(1)}
        return attach(self.rows, Lookup.materialize(row_results, "row_no")).withColumns(
            {name: F.coalesce(name, default) for name, default in defaults.items()}
        )


def _add_row_numbers(docs: DataFrame) -> DataFrame:
    """Wrap rows and add ``row_no``, avoiding a sort when ``doc_id`` is already a unique integer."""
    n_rows, n_ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    if n_ids == n_rows and isinstance(docs.schema["doc_id"].dataType, IntegralType):
        return wrap_rows(docs, row_no=F.col("doc_id").cast("bigint"))
    rows = wrap_rows(
        docs, doc_id=F.col("doc_id"), **text_digest(), origin=F.spark_partition_id()
    )
    numbered, _ = with_row_number(
        rows, [F.asc_nulls_last("doc_id"), *DIGEST_COLUMNS, "origin"], "row_no"
    )
    return numbered.select("row", "row_no")


def find_key_collisions(rows: DataFrame, sample: DataFrame, *order: str) -> DataFrame:
    """Return the rows whose ``key``, a 64-bit hash, is shared by more than one ``text_no``.

    Adds ``leader``, the minimum struct of the ``order`` columns per key. The rows are shuffled
    once. Hot keys in ``sample`` are salted into buckets, whose partial leaders are then merged.
    """
    key_counts, sample_metrics = materialize_with_metrics(
        sample.groupBy("key").count(), rows=F.sum("count"), most=F.max("count")
    )
    n_buckets = _PIECES_PER_PARTITION * get_shuffle_partitions(rows)
    bucket_size = max((sample_metrics["rows"] or 0) / n_buckets, _MIN_SAMPLED_PIECE)
    # Safe to broadcast: there are fewer than n_buckets hot keys.
    hot_keys = key_counts.filter(F.col("count") > bucket_size)
    salt = F.pmod(F.hash("text_no"), F.ceil(F.col("count") / bucket_size))
    rows_with_salt = rows.join(F.broadcast(hot_keys), "key", "left").withColumn(
        "piece", salt
    )
    key_xor_salt = F.col("key").bitwiseXOR(F.zeroifnull("piece"))

    key_window = Window.partitionBy("key")
    aggregates = {
        "leader": F.min(F.struct(*order)),
        "low": F.min("text_no"),
        "high": F.max("text_no"),
    }
    is_shared = F.col("low") < F.col("high")
    is_salted = F.col("piece").isNotNull()
    partial_results = materialize_as_table(
        rows_with_salt.withColumn("key", key_xor_salt)
        .withColumns({name: expr.over(key_window) for name, expr in aggregates.items()})
        .filter(is_shared | is_salted)
        .withColumn("key", key_xor_salt)
        .select(*rows.columns, "leader", "piece")
    )
    if (sample_metrics["most"] or 0) <= bucket_size:
        return partial_results.drop("piece")
    hot_key_collisions = (
        partial_results.filter(is_salted)
        .groupBy("key")
        .agg(*alias_columns(**aggregates))
        .filter(is_shared)
    )
    leaders = materialize(
        hot_key_collisions.select("key", F.col("leader").alias("overall"))
    )
    return (
        partial_results.join(F.broadcast(leaders), "key", "left")
        .filter(~is_salted | F.col("overall").isNotNull())
        .select(*rows.columns, F.coalesce("overall", "leader").alias("leader"))
    )


def materialize_large_lookup(df: DataFrame, *keys: str) -> Lookup:
    """Materialize a lookup of large values. It has no measured byte size, so is never broadcast."""
    materialized = materialize_as_table(df)
    return Lookup(materialized, keys, materialized.count())


def prune_lookup(lookup: Lookup, rows: DataFrame) -> Lookup:
    """Drop entries that ``rows`` does not reference, unless that would shuffle the lookup."""
    referenced_keys = distinct_keys(rows, *lookup.keys)
    if not referenced_keys.fits_broadcast:
        return lookup
    return lookup.with_frame(attach(lookup.frame, referenced_keys, how="left_semi"))
