"""Incremental Parquet tables with idempotent writes: replayed batches are ignored.

A table is partitioned as ``batch=B/run=R/bucket=K``. A single pointer file records the committed
run for each batch, so files from incomplete runs are never read. Reads of earlier batches or
specific keys filter on the partition columns, which enables partition pruning.

Every ``compact_every`` batches, one job compacts the older ones into a single batch. Folders no
longer referenced by the pointer may be expired. Batch IDs must increase, and each table must have
a single writer.
"""

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from halfstar.operators.lookup import Lookup, attach, distinct_keys
from halfstar.operators.ordering import top_k
from halfstar.session import create_small_dataframe
from halfstar.sources.storage import (
    exists,
    escape_glob,
    materialize_with_metrics,
    read_text,
    write_text_atomically,
)

ROWS_PER_BUCKET = 2_000_000

_START = -1
_POINTER = "_current.json"


class _Batch(NamedTuple):
    number: int
    run: str
    n_buckets: int


@dataclass(frozen=True)
class _BatchedTable:
    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str] = ()
    compact_every: int = field(default=100, kw_only=True)

    def next_batch(self) -> int:
        """Return the ID that follows the last committed batch."""
        return max((batch.number for batch in self._batches()), default=_START) + 1

    def start_from(self, get_initial_rows: Callable[[], DataFrame]) -> None:
        """Initialize a new table. ``get_initial_rows`` is not called if the table exists."""
        if not self._batches():
            self._commit(get_initial_rows(), _START)

    def read(
        self, before: int | None = None, matching: Lookup | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered by key or as it was before the latest batch."""
        return self._scan(self._batches(), before, matching).drop("batch")

    def compact(self) -> None:
        """Merge all batches into one, except the last, which a restarted job may still replay."""
        batches = self._batches()
        if len(older_batches := batches[:-1]) > 1:
            merged = self._write(
                self._condense(self._scan(older_batches)), older_batches[-1].number
            )
            self._point_at([merged, batches[-1]])

    def _condense(self, versions: DataFrame) -> DataFrame:
        """Return the rows that have not been superseded (all rows by default)."""
        return versions

    def _commit(self, rows: DataFrame, batch_id: int, keeps_older: bool = True) -> None:
        committed = self._batches()
        if committed and committed[-1].number >= batch_id:
            return
        fields = StructType.fromDDL(self.schema)
        typed_rows = rows.select(
            *(F.col(column.name).cast(column.dataType) for column in fields)
        )
        new_batch = self._write(
            self._condense(typed_rows.withColumn("batch", F.lit(batch_id))), batch_id
        )
        self._point_at([*committed, new_batch] if keeps_older else [new_batch])
        if len(committed) > self.compact_every:
            self.compact()

    def _write(self, rows: DataFrame, batch_id: int) -> _Batch:
        materialized, metrics = materialize_with_metrics(
            rows.drop("batch"), n=F.count("*")
        )
        n_buckets = (
            2 ** (metrics["n"] // ROWS_PER_BUCKET).bit_length() if self.keys else 1
        )
        run_id = uuid.uuid4().hex
        bucketed = materialized.withColumn("bucket", self._bucket(n_buckets))
        rebalanced = bucketed.hint("rebalance", *(["bucket"] if n_buckets > 1 else []))
        rebalanced.write.parquet(
            f"{self.path}/batch={batch_id}/run={run_id}", partitionBy="bucket"
        )
        return _Batch(batch_id, run_id, n_buckets)

    def _scan(
        self,
        batches: Sequence[_Batch],
        before: int | None = None,
        matching: Lookup | None = None,
    ) -> DataFrame:
        """Read stored rows with their ``batch`` column, optionally filtered by batch ID or key."""
        schema = f"{self.schema}, batch BIGINT"
        if not batches:
            return create_small_dataframe(self.spark, [], schema)
        paths = (
            escape_glob(f"{self.path}/batch={batch_id}/run={run_id}")
            for batch_id, run_id, _ in batches
        )
        reader = self.spark.read.schema(f"{schema}, run STRING, bucket BIGINT")
        rows = reader.option("basePath", self.path).parquet(*paths)
        if before is not None:
            rows = rows.filter(F.col("batch") < before)
        if matching is not None:
            if (bucket_counts := {batch.n_buckets for batch in batches}) != {1}:
                buckets = matching.frame.select(
                    F.explode(F.array(*map(self._bucket, bucket_counts)))
                )
                rows = rows.filter(
                    F.col("bucket").isin(buckets.distinct().toArrow()[0].to_pylist())
                )
            rows = attach(rows, matching.select(), how="left_semi")
        return rows.drop("run", "bucket")

    def _bucket(self, n_buckets: int) -> Column:
        """Return the bucket ID, offset by ``n_buckets`` so different bucket counts never collide."""
        if n_buckets == 1:
            return F.lit(1)
        fields = StructType.fromDDL(self.schema)
        keys = (F.col(key).cast(fields[key].dataType) for key in self.keys)
        return n_buckets + F.pmod(F.xxhash64(*keys), F.lit(n_buckets))

    def _batches(self) -> list[_Batch]:
        if not exists(self.spark, pointer_path := f"{self.path}/{_POINTER}"):
            return []
        return [
            _Batch(*batch) for batch in json.loads(read_text(self.spark, pointer_path))
        ]

    def _point_at(self, batches: Sequence[_Batch]) -> None:
        write_text_atomically(
            self.spark, f"{self.path}/{_POINTER}", json.dumps(batches)
        )


class SnapshotTable(_BatchedTable):
    """A table that is fully overwritten by each batch."""

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """Overwrite the table with a batch's rows, unless the batch is already committed."""
        self._commit(rows, batch_id, keeps_older=False)


class AppendTable(_BatchedTable):
    """An append-only table. Its ``keys``, if any, need not be unique."""

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch's rows, unless the batch is already committed."""
        self._commit(rows, batch_id)

    def not_yet_stored(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate ``rows`` by key against earlier batches. Input keys must be unique."""
        if not self._batches():
            return rows
        incoming = Lookup.materialize(rows, *self.keys)
        return incoming.frame.join(
            self.read(batch_id, incoming), list(self.keys), "left_anti"
        )


@dataclass(frozen=True)
class UpsertTable(_BatchedTable):
    """A merge-on-read table with one row per non-null key, stored as a snapshot plus changes.

    Each key resolves to the version with the highest ``precedence`` values. Ties are broken by the
    latest batch.
    """

    precedence: Sequence[str] = ()

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert a batch's rows, unless the batch is already committed."""
        self._commit(rows, batch_id)

    def add(
        self,
        increments: DataFrame,
        batch_id: int,
        derived: Mapping[str, Column] | None = None,
    ) -> None:
        """Add increments (one row per key) to the totals and recompute the ``derived`` columns."""
        incoming = Lookup.materialize(increments, *self.keys)
        sums = [
            F.sum(name).alias(name)
            for name in increments.columns
            if name not in self.keys
        ]
        existing = self.read(before=batch_id, matching=incoming).select(
            *increments.columns
        )
        totals = incoming.frame.unionByName(existing).groupBy(*self.keys).agg(*sums)
        self.upsert(totals.withColumns(dict(derived or {})), batch_id)

    def read(
        self, before: int | None = None, matching: Lookup | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered by key or as it was before the latest batch.

        If the set of changed keys is small enough to broadcast, unchanged snapshot rows are not
        shuffled.
        """
        batches = self._batches()
        versions = self._scan(batches, before, matching)
        if len(batches) < 2:
            return versions.drop("batch")
        if matching is None:
            is_change = F.col("batch") > batches[0].number
            snapshot = versions.filter(~is_change)
            changes = versions.filter(is_change)
            if (changed_keys := distinct_keys(changes, *self.keys)).fits_broadcast:
                candidates = changes.union(
                    attach(snapshot, changed_keys, how="left_semi")
                )
                merged = self._condense(candidates if self.precedence else changes)
                return (
                    attach(snapshot, changed_keys, how="left_anti")
                    .union(merged)
                    .drop("batch")
                )
        return self._condense(versions).drop("batch")

    def _condense(self, versions: DataFrame) -> DataFrame:
        order_by = [
            F.expr(expr).desc_nulls_last() for expr in (*self.precedence, "batch")
        ]
        return top_k(versions, self.keys, order_by, 1).drop("position")
