"""Bucketed fact tables that can be joined repeatedly without being shuffled.

An iterative fit joins updated per-user and per-item values to the same ratings in every iteration.
Once those tables are too large to broadcast, a regular join would sample and shuffle the ratings
each time. Instead, the ratings are written once per join key as a bucketed table, with hot keys
already salted. Spark then shuffles only the lookup to match the ratings' buckets.
"""

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame

from halfstar.operators.lookup import SALT, Lookup, Salting, attach
from halfstar.sources.storage import materialize, qualify_path, shared_folder


class _BucketLayout(NamedTuple):
    rows: DataFrame
    salting: Salting


class BucketedFacts:
    """A fact table for repeated joins. A bucketed copy is created lazily for each join key."""

    def __init__(self, facts: DataFrame):
        self.frame = facts
        self._layouts: dict[tuple[str, ...], _BucketLayout] = {}

    def attach(self, lookup: Lookup, how: str = "inner") -> DataFrame:
        """Join like :func:`halfstar.operators.lookup.attach`, without reshuffling the facts."""
        if lookup.fits_broadcast:
            return attach(self.frame, lookup, how=how)
        if lookup.keys not in self._layouts:
            self._layouts[lookup.keys] = self._lay_out(lookup)
        bucketed, salting = self._layouts[lookup.keys]
        return salting.join(bucketed, lookup, how)

    def _lay_out(self, lookup: Lookup) -> _BucketLayout:
        sampled_salting = Salting.of(self.frame, lookup)
        salting = sampled_salting._replace(
            frequent=materialize(sampled_salting.frequent)
        )
        return _BucketLayout(
            store_in_buckets(salting.spread(self.frame), *lookup.keys, SALT), salting
        )


def store_in_buckets(rows: DataFrame, *keys: str) -> DataFrame:
    """Write a bucketed table to the shared folder so joins and aggregations on the keys avoid a shuffle.

    Writes one bucket, and one file, per shuffle partition.
    """
    spark = rows.sparkSession
    suffix = uuid.uuid4().hex
    table_name = f"buckets_{suffix}"
    path = qualify_path(spark, f"{shared_folder(spark)}/step-{suffix}")
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = (
        rows.repartition(n_buckets, *keys)
        .write.bucketBy(n_buckets, *keys)
        .sortBy(*keys)
    )
    writer.saveAsTable(table_name, "parquet", path=path)
    # Spark reads bucket metadata only from the catalog, but a resolved DataFrame keeps it after the drop.
    bucketed = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed
