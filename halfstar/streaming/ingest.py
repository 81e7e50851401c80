"""Streaming ingestion of raw lines and rating events into tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.ratings import is_valid_for_training
from halfstar.operators.entities import filter_valid_ratings
from halfstar.session import run_in_parallel
from halfstar.sources.archive import (
    LOADED,
    RATING_FIELDS,
    loaded_lines,
    parse_rating_lines,
    rejected_lines,
)
from halfstar.sources.incremental import AppendTable, UpsertTable
from halfstar.sources.tables import RATING_COLUMNS, SCHEMAS
from halfstar.streaming.job import FileSinkJob, StreamJob


def ingest_lines(lines: DataFrame, folder: str) -> FileSinkJob:
    """Parse a stream of ``(line_no, line)`` into the ``ratings`` and ``quarantine`` tables.

    The result has one row per input line, with its status and, if loaded, its four parsed fields.
    """
    parsed = parse_rating_lines(lines)
    streams = {
        "ratings": loaded_lines(parsed).select("line_no", *RATING_FIELDS),
        "quarantine": rejected_lines(parsed, "rating_lines").drop("source"),
    }

    def union_outputs(ratings: DataFrame, quarantine: DataFrame) -> DataFrame:
        loaded = ratings.withColumn("status", F.lit(LOADED))
        return quarantine.drop("line").unionByName(loaded, allowMissingColumns=True)

    return FileSinkJob(streams, folder, union_outputs)


def merge_latest_ratings(log: DataFrame, feed: DataFrame, folder: str) -> StreamJob:
    """Upsert the latest rating for each user-item pair into the ``latest`` table.

    The highest ``ts`` takes precedence, with ties broken by source (feed over log) and then by
    highest id. This ordering is independent of arrival order, so late and redelivered events need
    no streaming state. Events without an id or a finite rating are deduplicated and written to
    ``quarantine``.
    """
    spark = feed.sparkSession
    latest_table = UpsertTable(
        spark,
        f"{folder}/latest",
        f"{RATING_COLUMNS}, source STRING, source_id BIGINT",
        keys=["user_id", "item_id"],
        precedence=["ts", "source = 'feed'", "source_id"],
    )
    quarantine = AppendTable(
        spark, f"{folder}/quarantine", SCHEMAS["rating_feed"], ["event_id"]
    )

    def prepare_upserts(df: DataFrame, source: str, id_col: str) -> DataFrame:
        return filter_valid_ratings(df).withColumns(
            {"source": F.lit(source), "source_id": F.col(id_col)}
        )

    def process_batch(events: DataFrame, batch_id: int) -> None:
        invalid_events = events.filter(~is_valid_for_training()).distinct()
        new_invalid_events = quarantine.not_yet_stored(invalid_events, batch_id)
        run_in_parallel(
            spark,
            lambda: latest_table.upsert(
                prepare_upserts(events, "feed", "event_id"), batch_id
            ),
            lambda: quarantine.append(new_invalid_events, batch_id),
        )

    latest_table.start_from(lambda: prepare_upserts(log, "log", "row_id"))
    return StreamJob(feed, folder, process_batch, latest_table.read)
