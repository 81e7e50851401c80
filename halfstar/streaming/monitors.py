"""Streaming monitors for the rating feed: hourly activity, title ranking and daily model error."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.defaults import TARGET_RMSE, POPULAR_MIN_RATINGS
from halfstar.functions.ratings import is_finite_rating
from halfstar.functions.times import (
    SECONDS_PER_HOUR,
    is_valid_time,
    period_number,
    utc_date,
)
from halfstar.models.bias import BiasModel
from halfstar.operators.ordering import with_row_number
from halfstar.operators.rankings import best_first
from halfstar.operators.tallies import (
    item_tallies,
    mean_rating,
    roll_up,
    tally_aggregates,
)
from halfstar.sources.incremental import SnapshotTable, UpsertTable
from halfstar.streaming.job import StreamJob, deduplicate_events, get_valid_ratings

_MICROSECONDS_PER_SECOND = 1_000_000


def track_hourly_activity(
    feed: DataFrame, folder: str, late_after: int = SECONDS_PER_HOUR
) -> StreamJob:
    """Maintain event count, mean rating and late-event count per event-time hour in ``hourly``.

    An event is late if it was received more than ``late_after`` seconds after its event time. Late
    events are still counted and update the aggregates for their hour.
    """
    hourly = UpsertTable(
        feed.sparkSession,
        f"{folder}/hourly",
        "hour_start BIGINT, n BIGINT, n_rated BIGINT, avg_rating DOUBLE, n_late BIGINT",
        keys=["hour_start"],
    )
    is_late = (
        F.unix_micros("received_at")
        > (F.col("ts") + late_after) * _MICROSECONDS_PER_SECOND
    )
    hourly_updates = (
        deduplicate_events(
            feed.filter(is_valid_time()), "event_id", "rating", "ts", "received_at"
        )
        .groupBy(
            (period_number(SECONDS_PER_HOUR) * SECONDS_PER_HOUR).alias("hour_start")
        )
        .agg(*tally_aggregates(), F.count_if(is_late).alias("n_late"))
        .select("*", mean_rating())
    )
    return StreamJob(
        hourly_updates, folder, hourly.upsert, hourly.read, output_mode="update"
    )


def track_title_ranking(
    log: DataFrame,
    feed: DataFrame,
    movies: DataFrame,
    folder: str,
    count_threshold: int = POPULAR_MIN_RATINGS,
) -> StreamJob:
    """Maintain a ``ranking`` of titles with more than ``count_threshold`` ratings, best first.

    The log is read once to initialize the per-title ``totals``. Each batch increments the totals
    and recomputes the full ranking, since a change to one title can shift the positions of others.
    """
    spark = feed.sparkSession
    totals = UpsertTable(
        spark,
        f"{folder}/totals",
        "title STRING, n BIGINT, n_new BIGINT, total DOUBLE",
        ["title"],
    )
    ranking = SnapshotTable(
        spark,
        f"{folder}/ranking",
        "position INT, title STRING, n BIGINT, n_new BIGINT, avg_rating DOUBLE",
    )

    def aggregate_by_title(ratings: DataFrame) -> DataFrame:
        item_totals = item_tallies(ratings.filter(is_finite_rating()), movies)
        return roll_up(item_totals.filter(F.col("title").isNotNull()), "title").drop(
            "n_rated"
        )

    def rank_titles() -> DataFrame:
        eligible_titles = totals.read().filter(F.col("n") > count_threshold)
        avg_ratings = eligible_titles.selectExpr(
            "title", "n", "n_new", "total / n AS avg_rating"
        )
        return with_row_number(avg_ratings, best_first())[0]

    def process_batch(events: DataFrame, batch_id: int) -> None:
        totals.add(aggregate_by_title(events).withColumn("n_new", F.col("n")), batch_id)
        ranking.replace(rank_titles(), batch_id)

    totals.start_from(lambda: aggregate_by_title(log).withColumn("n_new", F.lit(0)))
    ranking.start_from(rank_titles)
    events = deduplicate_events(feed, "event_id", "item_id", "rating")
    return StreamJob(events, folder, process_batch, ranking.read)


def track_daily_error(
    model: BiasModel, feed: DataFrame, folder: str, target_rmse: float = TARGET_RMSE
) -> StreamJob:
    """Track a fixed model's RMSE on the feed per UTC day, and whether it is below the target."""
    daily = UpsertTable(
        feed.sparkSession,
        f"{folder}/daily",
        "day DATE, n BIGINT, n_scored BIGINT, squares DOUBLE, rmse DOUBLE, meets_target BOOLEAN",
        keys=["day"],
    )
    error = F.col("pred") - F.col("rating")
    rmse = F.sqrt(F.try_divide("squares", "n_scored"))

    def process_batch(events: DataFrame, batch_id: int) -> None:
        increments = (
            model.narrowed_to(events)
            .predict(events)
            .groupBy(utc_date().alias("day"))
            .agg(
                F.count("*").alias("n"),
                F.count("pred").alias("n_scored"),
                F.sum(error * error).alias("squares"),
            )
        )
        daily.add(
            increments, batch_id, {"rmse": rmse, "meets_target": rmse < target_rmse}
        )

    events = get_valid_ratings(feed.filter(is_valid_time()), "ts")
    return StreamJob(
        events, folder, process_batch, lambda: daily.read().drop("squares")
    )
