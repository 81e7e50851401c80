"""Shared streaming utilities: exactly-once input, checkpointing and trigger modes."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from halfstar.operators.entities import filter_valid_ratings
from halfstar.sources.storage import escape_glob

# State grows with the number of events, so default to RocksDB to keep it on disk, off the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A ``foreachBatch`` job: an input stream, a micro-batch handler and a result reader.

    The checkpoint is stored in ``folder`` alongside the job's tables, so a job recreated on the
    same folder resumes where the last run stopped. ``store`` must be idempotent, since a batch can
    be replayed.
    """

    stream: DataFrame
    folder: str
    store: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]
    output_mode: str = "append"

    def catch_up(self) -> DataFrame:
        """Process all available input, then stop and return the result."""
        self._start(availableNow=True).awaitTermination()
        return self.result()

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start a background query that triggers at the given processing-time interval."""
        return self._start(processingTime=interval)

    def _start(self, **trigger: str | bool) -> StreamingQuery:
        with _apply_default_settings(self.stream.sparkSession, _STATE_SETTINGS):
            return (
                self.stream.writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", f"{self.folder}/checkpoint")
                .foreachBatch(self._store_batch)
                .trigger(**trigger)
                .start()
            )

    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            # Stateful operators commit only if the batch is fully consumed, even on replay.
            batch_df.write.format("noop").mode("append").save()
            self.store(batch_df, batch_id)
        finally:
            batch_df.unpersist()


@dataclass(frozen=True)
class FileSinkJob:
    """A job that appends stateless streams to Parquet tables in ``folder`` via Spark's file sink.

    The tables are exactly-once when read through Spark, even after an interruption. ``combine``
    receives the tables as keyword arguments and builds the job's result.
    """

    streams: Mapping[str, DataFrame]
    folder: str
    combine: Callable[..., DataFrame]

    def result(self) -> DataFrame:
        """Read the output tables and combine them into the current result."""
        tables = {
            name: df.sparkSession.read.schema(df.schema).parquet(
                escape_glob(self._path(name))
            )
            for name, df in self.streams.items()
        }
        return self.combine(**tables)

    def catch_up(self) -> DataFrame:
        """Process all available input, then stop and return the result."""
        for query in self._start(availableNow=True):
            query.awaitTermination()
        return self.result()

    def start(self, interval: str = "1 minute") -> list[StreamingQuery]:
        """Start one background query per output table."""
        return self._start(processingTime=interval)

    def _start(self, **trigger: str | bool) -> list[StreamingQuery]:
        return [
            df.writeStream.option(
                "checkpointLocation", f"{self.folder}/checkpoint/{name}"
            )
            .trigger(**trigger)
            .start(self._path(name), format="parquet")
            for name, df in self.streams.items()
        ]

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}"


def deduplicate_events(stream: DataFrame, key: str, *columns: str) -> DataFrame:
    """Select ``key`` and ``columns`` and deduplicate by ``key``, however late duplicates arrive.

    There is deliberately no watermark: it would drop late events, which these jobs must count.
    The state store holds one id per event. Each Arrow batch is deduplicated before the shuffle,
    so a retry storm doesn't skew a single task.
    """

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key], return_index=True)[1])

    projected = stream.select(key, *columns)
    return projected.mapInArrow(
        deduplicate_within_batches, projected.schema
    ).dropDuplicates([key])


def get_valid_ratings(feed: DataFrame, *extra_columns: str) -> DataFrame:
    """Return valid, deduplicated feed events with their ids, rating and any extra columns."""
    return deduplicate_events(
        filter_valid_ratings(feed),
        "event_id",
        "user_id",
        "item_id",
        "rating",
        *extra_columns,
    )


@contextmanager
def _apply_default_settings(
    spark: SparkSession, defaults: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, so a query copies them on startup."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
