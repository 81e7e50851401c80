"""Joins between a large, skewed fact table and lookup tables with one row per key.

Nearly every job joins per-user or per-item values to each rating. A single movie can account for a
large share of all ratings, and the lookup tables grow with the data, so neither a plain shuffle
join nor a plain broadcast join is safe. A :class:`Lookup` therefore tracks its measured size, and
:func:`attach` chooses the join strategy: a broadcast join for small tables, and otherwise a shuffle
join that salts hot keys across many tasks. If a large lookup includes per-key counts, its most
frequent keys are still broadcast, and only rows with the remaining keys are shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from halfstar.sources.storage import materialize, materialize_with_metrics

BROADCAST_LIMIT_SETTING = "spark.halfstar.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20
TILE_ROWS = 2_048
SALT = "_salt"

_SLOT_BYTES = 8
_MIN_TASK_BYTES = 2**20
_FIXED_WIDTH = (NumericType, BooleanType, DateType, TimestampType, TimestampNTZType)
_SAMPLE_FRACTION = 0.01
# Maximum size of a hot key's salt bucket, as a fraction of an average shuffle partition.
_PIECE_SHARE = 0.25
# Broadcasting the most frequent keys costs an extra fact scan, so they must cover this share of rows.
_MIN_HEAD_SHARE = 0.25
_BANDS_PER_DOUBLING = 8


@dataclass(frozen=True)
class Lookup:
    """A table that is unique on ``keys``, with upper bounds on its size.

    ``column_bytes`` holds the total size of each string or array column.
    """

    frame: DataFrame
    keys: tuple[str, ...]
    n_rows: int
    column_bytes: dict[str, int] = field(default_factory=dict)

    @classmethod
    def materialize(cls, frame: DataFrame, *keys: str) -> Lookup:
        """Materialize a derived table, collecting its size metrics in the same pass.

        A small result is coalesced to a few partitions, regardless of how many tasks wrote it.
        """
        materialized, sizes = materialize_with_metrics(frame, **_size_metrics(frame))
        lookup = cls(materialized, keys, sizes.pop("_n_rows"), sizes)
        if lookup.n_bytes == math.inf:
            return lookup
        return lookup.with_frame(
            materialized.coalesce(lookup.n_bytes // _MIN_TASK_BYTES + 1)
        )

    @classmethod
    def measure(cls, frame: DataFrame, *keys: str) -> Lookup:
        """Build a lookup by measuring a table that is already materialized."""
        metrics = [expr.alias(name) for name, expr in _size_metrics(frame).items()]
        sizes = frame.agg(*metrics).first().asDict()
        return cls(frame, keys, sizes.pop("_n_rows"), sizes)

    def with_frame(self, frame: DataFrame) -> Lookup:
        """Return a copy backed by ``frame``: the same rows or a subset, with columns added or dropped."""
        return replace(self, frame=frame)

    def select(self, *columns: str | Column) -> Lookup:
        """Select the key columns and the given columns."""
        return self.with_frame(self.frame.select(*self.keys, *columns))

    def renamed(self, **new_names: str) -> Lookup:
        """Return a copy with the given key or value columns renamed."""
        return Lookup(
            self.frame.withColumnsRenamed(new_names),
            tuple(new_names.get(key, key) for key in self.keys),
            self.n_rows,
            {
                new_names.get(name, name): size
                for name, size in self.column_bytes.items()
            },
        )

    def narrowed_to(self, batch: DataFrame) -> Lookup:
        """Filter the lookup to the keys in ``batch`` if it is too large to broadcast.

        For a small batch this only scans the lookup, whereas a direct join would shuffle all of it.
        """
        if self.fits_broadcast:
            return self
        batch_keys = distinct_keys(batch, *self.keys)
        return Lookup.materialize(
            attach(self.frame, batch_keys, how="left_semi"), *self.keys
        )

    @property
    def values(self) -> list[str]:
        """The names of the non-key columns."""
        return [name for name in self.frame.columns if name not in self.keys]

    @property
    def n_bytes(self) -> float:
        """An upper bound on the uncompressed size in bytes; infinite if a column is unmeasured."""
        size = self.n_rows * _SLOT_BYTES * (len(self.frame.columns) + 1)
        for column in self.frame.schema:
            if not isinstance(column.dataType, _FIXED_WIDTH):
                size += self.column_bytes.get(column.name, math.inf)
        return size

    @property
    def fits_broadcast(self) -> bool:
        """Whether the uncompressed size is known to be within the session's broadcast limit."""
        return self.n_bytes <= _broadcast_limit(self.frame)


class _SkewSplit(NamedTuple):
    """A lookup split into its most frequent keys (head) and the rest (tail), with the tail's fact count."""

    head: Lookup
    tail: Lookup
    n_tail_facts: int

    @classmethod
    def of(cls, lookup: Lookup, count: str) -> _SkewSplit | None:
        """Split off the keys with the highest ``count``, or return None if they cover too few facts.

        The head is broadcast twice, in full and as keys only. The combined size fits within the limit.
        """
        frame = lookup.frame
        key_count = F.zeroifnull(count)
        metrics = (expr.alias(name) for name, expr in _size_metrics(frame).items())
        bands = (
            frame.groupBy(F.floor(F.log2(key_count) * _BANDS_PER_DOUBLING))
            .agg(
                F.min(key_count).alias("fewest"),
                F.sum(key_count).alias("n"),
                F.struct(*metrics).alias("size"),
            )
            .collect()
        )
        n_facts = sum(band.n for band in bands)
        n_head_facts = 0
        limit = _broadcast_limit(frame)
        cumulative_sizes = Counter()
        split = None
        for band in sorted(bands, key=lambda band: -band.fewest):
            cumulative_sizes.update(band.size.asDict())
            n_head_facts += band.n
            head_sizes = dict(cumulative_sizes)
            head = Lookup(frame, lookup.keys, head_sizes.pop("_n_rows"), head_sizes)
            if head.n_bytes + head.select().n_bytes > limit:
                break
            if n_head_facts >= _MIN_HEAD_SHARE * n_facts:
                split = head, band.fewest, n_facts - n_head_facts
        if split is None:
            return None
        head, min_head_count, n_tail_facts = split
        tail = lookup.with_frame(frame.filter(key_count < min_head_count))
        return cls(
            head.with_frame(frame.filter(key_count >= min_head_count)),
            tail,
            n_tail_facts,
        )

    def outside_head(self, facts: DataFrame) -> DataFrame:
        """Return the fact rows whose key is in the tail, missing from the lookup, or null."""
        return attach(facts, self.head.select(), how="left_anti")


class Salting(NamedTuple):
    """A plan for splitting hot keys across salt buckets to avoid skew in a shuffle join.

    ``frequent`` holds the number of salt buckets (``_pieces``) for each hot value of the hashed ``key``.
    """

    key: Column
    frequent: DataFrame

    @classmethod
    def of(cls, facts: DataFrame, lookup: Lookup) -> Salting:
        """Detect hot keys from a sample. Sampling affects only load balance, never the join result."""
        key = _key_hash(lookup)
        sample = facts.select(key.alias("_key")).sample(_SAMPLE_FRACTION, seed=0)
        materialized = Lookup.materialize(sample)
        n_buckets = _num_salt_buckets(facts, F.count("*") / (materialized.n_rows or 1))
        bucket_counts = materialized.frame.groupBy("_key").agg(
            n_buckets.alias("_pieces")
        )
        return cls(key, bucket_counts.filter(F.col("_pieces") > 1))

    @classmethod
    def by_counts(cls, lookup: Lookup, count: str, n_facts: int) -> Salting:
        """Detect hot keys from a lookup whose ``count`` column sums to ``n_facts``."""
        key = _key_hash(lookup)
        n_buckets = _num_salt_buckets(lookup.frame, F.col(count) / (n_facts or 1))
        hot_keys = lookup.frame.filter(n_buckets > 1).groupBy(key.alias("_key"))
        return cls(key, materialize(hot_keys.agg(F.max(n_buckets).alias("_pieces"))))

    def spread(self, facts: DataFrame) -> DataFrame:
        """Assign each fact row to a salt bucket.

        Salting by input partition id spreads even identical rows and is deterministic on task retry.
        """
        return self._with_salt(
            facts, F.pmod(F.hash(F.spark_partition_id()), F.col("_pieces"))
        )

    def join(
        self, rows: DataFrame, lookup: Lookup, how: str, null_safe: bool = False
    ) -> DataFrame:
        """Join rows salted by :meth:`spread` to a lookup, replicating its rows across salt buckets."""
        all_salts = F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1))
        replicated = self._with_salt(lookup.frame, all_salts).hint("merge")
        return _join(rows, replicated, (*lookup.keys, SALT), how, null_safe).drop(SALT)

    def _with_salt(self, frame: DataFrame, salt: Column) -> DataFrame:
        joined = frame.withColumn("_key", self.key).join(
            F.broadcast(self.frequent), "_key", "left"
        )
        return joined.fillna({"_pieces": 1}).select(*frame.columns, salt.alias(SALT))


def materialize_and_coalesce(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame and coalesce it if small, so downstream stages use fewer tasks."""
    return Lookup.materialize(frame).frame


def distinct_keys(rows: DataFrame, *keys: str) -> Lookup:
    """Return a lookup of the distinct keys in ``rows``."""
    return Lookup.materialize(rows.select(*keys).distinct(), *keys)


def attach(
    facts: DataFrame,
    *lookups: Lookup,
    how: str = "left",
    null_safe: bool = False,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join each lookup to ``facts`` on the lookup's keys. Fact rows are never duplicated.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. With ``null_safe``, null keys
    match each other. For a lookup too large to broadcast, the key columns of ``facts`` are scanned
    one extra time to detect hot keys. If that would recompute a join, pass a cheaper DataFrame with
    the same hot keys as ``skewed_like``.
    """
    joined = facts
    sample_source = facts if skewed_like is None else skewed_like
    for lookup in lookups:
        if lookup.fits_broadcast:
            joined = _join(
                joined, F.broadcast(lookup.frame), lookup.keys, how, null_safe
            )
        else:
            salting = Salting.of(sample_source, lookup)
            joined = salting.join(salting.spread(joined), lookup, how, null_safe)
    return joined


def attach_with_counts(
    facts: DataFrame, lookup: Lookup, count: str, n_facts: int
) -> DataFrame:
    """Run an inner :func:`attach` with a lookup aggregated from these same ``n_facts`` fact rows.

    Its ``count`` column already identifies the hot keys, so the facts are not sampled. For a large
    lookup those keys are broadcast, and a second scan shuffles only the remaining rows.
    """
    if lookup.fits_broadcast:
        return attach(facts, lookup, how="inner")
    split = _SkewSplit.of(lookup, count)
    if split is None:
        return _shuffle_join(
            facts, lookup, Salting.by_counts(lookup, count, n_facts), "inner"
        )
    salting = Salting.by_counts(split.tail, count, split.n_tail_facts)
    tail_rows = _shuffle_join(split.outside_head(facts), split.tail, salting, "inner")
    return attach(facts, split.head, how="inner").unionByName(tail_rows)


def attach_pair(facts: DataFrame, how: str, **lookups: Lookup) -> DataFrame:
    """Run a ``left`` or ``inner`` :func:`attach` with two lookups, each keyed by its count column name.

    The smaller lookup is broadcast last to keep its columns out of the larger one's shuffle. If it
    is too large but has its count column, only its most frequent keys are broadcast and ``facts`` is
    scanned twice. Later operations on the larger lookup's key need no shuffle unless it was salted.
    """
    (count, smaller), (_, larger) = sorted(
        lookups.items(), key=lambda entry: entry[1].n_bytes
    )
    if larger.fits_broadcast:
        return attach(facts, *lookups.values(), how=how)
    sampled_salting = Salting.of(facts, larger)
    salting = sampled_salting._replace(frequent=materialize(sampled_salting.frequent))
    if smaller.fits_broadcast:
        joined = attach(_shuffle_join(facts, larger, salting, how), smaller, how=how)
    elif count in smaller.values and (split := _SkewSplit.of(smaller, count)):
        tail_rows = attach_by_shuffle(split.outside_head(facts), split.tail, how)
        head_rows = attach(facts, split.head.select(), how="left_semi")
        joined = _shuffle_join(
            tail_rows.unionByName(head_rows, allowMissingColumns=True),
            larger,
            salting,
            how,
        )
        head_aliases = {name: f"_head_{name}" for name in smaller.values}
        coalesced_cols = {
            name: F.coalesce(name, alias) for name, alias in head_aliases.items()
        }
        joined = attach(joined, split.head.renamed(**head_aliases)).withColumns(
            coalesced_cols
        )
    else:
        joined = _shuffle_join(attach(facts, smaller, how=how), larger, salting, how)
    return joined.select(
        *facts.columns, *(name for lookup in lookups.values() for name in lookup.values)
    )


def filter_unmatched(facts: DataFrame, lookup: Lookup) -> DataFrame:
    """Run a ``left_anti`` :func:`attach`, optimized for facts whose keys mostly match.

    Only distinct keys are joined to a large lookup. The facts are then semi-joined to the unmatched keys.
    """
    known_keys, keys = lookup.select(), lookup.keys
    if known_keys.fits_broadcast:
        return attach(facts, known_keys, how="left_anti")
    unmatched_keys = (
        facts.select(*keys).distinct().join(known_keys.frame, list(keys), "left_anti")
    )
    return attach(
        facts,
        Lookup.materialize(unmatched_keys, *keys),
        how="left_semi",
        null_safe=True,
    )


def attach_by_shuffle(facts: DataFrame, lookup: Lookup, how: str = "left") -> DataFrame:
    """Join like :func:`attach`, but always shuffle, for a lookup not worth broadcasting at any size."""
    salting = Salting.of(facts, lookup)
    return salting.join(salting.spread(facts), lookup, how)


def tiled_skew_join(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Inner-join two materialized DataFrames that may have hot keys on either or both sides.

    A hot key's rows are hashed into buckets on each side, and each pair of buckets is joined as a
    separate tile. The result keeps the tile number in a ``tile`` column.
    """
    sides = {"_left": left, "_right": right}
    bucket_counts = {side: F.ceil(F.count(side) / TILE_ROWS) for side in sides}
    tagged_keys = (df.select(*keys, F.lit(1).alias(side)) for side, df in sides.items())
    hot_keys = Lookup.materialize(
        DataFrame.unionByName(*tagged_keys, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(*(count.alias(side) for side, count in bucket_counts.items()))
        .filter(F.col("_left") * F.col("_right") > 1),
        *keys,
    )
    n_rows, n_columns = (F.coalesce(side, F.lit(1)) for side in sides)
    tile_row = F.pmod(F.hash(*left.columns), n_rows)
    tile_column = F.pmod(F.hash(*right.columns), n_columns)
    tiles = (
        F.sequence(tile_row * n_columns, (tile_row + 1) * n_columns - 1),
        F.sequence(tile_column, tile_column + (n_rows - 1) * n_columns, n_columns),
    )
    left, right = (
        attach(df, hot_keys).select(*df.columns, F.explode(tile_ids).alias("tile"))
        for df, tile_ids in zip(sides.values(), tiles, strict=True)
    )
    return left.join(right, [*keys, "tile"])


def join_many(facts: DataFrame, table: DataFrame, *keys: str) -> DataFrame:
    """Inner-join like :func:`attach`, allowing ``table`` to have multiple rows per key."""
    return attach(facts, Lookup.materialize(table, *keys), how="inner")


def _join(
    facts: DataFrame, table: DataFrame, keys: tuple[str, ...], how: str, null_safe: bool
) -> DataFrame:
    aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) if null_safe else F.col(key) == F.col(alias)
        for key, alias in aliases.items()
    ]
    return facts.join(table.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _shuffle_join(
    facts: DataFrame, lookup: Lookup, salting: Salting, how: str
) -> DataFrame:
    """Run a shuffle join, salting only if there are hot keys."""
    if salting.frequent.isEmpty():
        # Without a salt, later operations on the same key can reuse the partitioning.
        return _join(
            facts, lookup.frame.hint("merge"), lookup.keys, how, null_safe=False
        )
    return salting.join(salting.spread(facts), lookup, how)


def _broadcast_limit(frame: DataFrame) -> int:
    return int(
        frame.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
    )


def _num_salt_buckets(frame: DataFrame, share: Column) -> Column:
    """Compute a key's salt bucket count from its share of rows and the session's shuffle partitions.

    Since the shares sum to 1, fewer than ``1 / _PIECE_SHARE`` keys per partition get multiple buckets.
    """
    n_partitions = int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return F.ceil(share * math.ceil(n_partitions / _PIECE_SHARE)).cast("int")


def _key_hash(lookup: Lookup) -> Column:
    """Hash the join key to one non-null value, so skew detection also covers null and composite keys."""
    schema = lookup.frame.schema
    return F.xxhash64(
        *(F.col(key).try_cast(schema[key].dataType) for key in lookup.keys)
    )


def _size_metrics(frame: DataFrame) -> dict[str, Column]:
    """Build aggregates for the row count and the byte size of each string and flat array column."""
    metrics = {"_n_rows": F.count("*")}
    for column in frame.schema:
        name = column.name
        match column.dataType:
            case StringType():
                size = F.octet_length(name) + _SLOT_BYTES
            case ArrayType(elementType=StringType()):
                size = F.octet_length(F.concat_ws("", name)) + 2 * _SLOT_BYTES * (
                    F.size(name) + 1
                )
            case ArrayType(elementType=element_type) if isinstance(
                element_type, _FIXED_WIDTH
            ):
                size = _SLOT_BYTES * (F.size(name) + 2)
            case _:
                continue
        metrics[name] = F.coalesce(F.sum(size), F.lit(0))
    return metrics
