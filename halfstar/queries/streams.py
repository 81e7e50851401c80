"""Queries that run a streaming job over all available input and return its output table.

A stream's model is saved alongside its tables and reused when the job restarts.
"""

from pyspark.sql import DataFrame, SparkSession

from halfstar.models.bias import fit_biases, fit_genre_model, fit_regularized
from halfstar.models.evaluation import compute_drift
from halfstar.operators.entities import filter_valid_ratings
from halfstar.plans.lifecycle import learn_from_stream
from halfstar.plans.saved_models import resolve_model_version, load_or_fit_bias_model
from halfstar.queries.shared_sql import (
    EVENTS,
    GENRE_MODEL,
    PARSED_RATING_LINES,
    RATED_AT,
    REGULARIZED_MODEL,
    TALLY,
    VALID_RATING,
    VALID_TIME,
)
from halfstar.sources.storage import job_folder
from halfstar.sources.tables import Tables
from halfstar.streaming.ingest import ingest_lines, merge_latest_ratings
from halfstar.streaming.learning import track_user_effects
from halfstar.streaming.monitors import (
    track_daily_error,
    track_hourly_activity,
    track_title_ranking,
)
from halfstar.streaming.serving import serve_predictions, match_outcomes


def stream_ingest_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse a stream of raw rating lines into a ratings table and a quarantine table."""
    lines = Tables(spark, sf_dir).stream("rating_lines")
    return ingest_lines(lines, job_folder(spark, "line-ingest")).catch_up()


STREAM_INGEST_LINES_SQL = f"""
WITH {PARSED_RATING_LINES}
SELECT line_no, status, user_id, item_id, rating, ts FROM parsed_ratings WHERE status = 'loaded'
UNION ALL BY NAME SELECT line_no, status FROM parsed_ratings WHERE status <> 'loaded'"""


def merge_rating_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the feed into a table that holds each user's latest rating of each movie."""
    tables = Tables(spark, sf_dir)
    folder = job_folder(spark, "latest-ratings")
    return merge_latest_ratings(
        tables.ratings, tables.stream("rating_feed"), folder
    ).catch_up()


MERGE_RATING_FEED_SQL = f"""
SELECT * FROM (
    SELECT user_id, item_id, rating, ts, 'log' AS source, row_id AS source_id FROM ratings
    UNION ALL SELECT user_id, item_id, rating, ts, 'feed', event_id FROM rating_feed)
WHERE {VALID_RATING}
QUALIFY row_number() OVER (
    PARTITION BY user_id, item_id ORDER BY ts DESC NULLS LAST, source, source_id DESC) = 1"""


def stream_hourly_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track rating volume, mean rating and late arrivals in hourly event-time windows."""
    feed = Tables(spark, sf_dir).stream("rating_feed")
    return track_hourly_activity(feed, job_folder(spark, "hourly-activity")).catch_up()


STREAM_HOURLY_ACTIVITY_SQL = f"""
WITH {EVENTS}
SELECT CAST(floor(ts / 3600) AS BIGINT) * 3600 AS hour_start, {TALLY},
    count(*) FILTER (epoch_us(received_at) - ts * 1000000 > 3600000000) AS n_late
FROM events WHERE {VALID_TIME} GROUP BY ALL"""


def stream_title_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update the ranking of titles with more than 100 ratings as new ratings arrive."""
    tables = Tables(spark, sf_dir)
    feed = tables.stream("rating_feed")
    folder = job_folder(spark, "title-ranking")
    return track_title_ranking(tables.ratings, feed, tables.movies, folder).catch_up()


STREAM_TITLE_RANKING_SQL = f"""
WITH {EVENTS}
SELECT CAST(row_number() OVER (ORDER BY avg(rating) DESC, title) AS INT) AS position, title,
    count(*) AS n, count(event_id) AS n_new, avg(rating) AS avg_rating
FROM (SELECT * FROM ratings UNION ALL BY NAME SELECT * FROM events) JOIN movies USING (item_id)
WHERE isfinite(rating) AND title IS NOT NULL GROUP BY title HAVING count(*) > 100"""


def stream_daily_rmse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monitor the saved bias model's daily RMSE on incoming ratings against the target."""
    tables = Tables(spark, sf_dir)
    ratings = filter_valid_ratings(tables.ratings)
    folder = job_folder(spark, "daily-error")
    model = load_or_fit_bias_model(
        spark, folder, lambda: fit_genre_model(ratings, tables.movies)
    )
    return track_daily_error(model, tables.stream("rating_feed"), folder).catch_up()


STREAM_DAILY_RMSE_SQL = f"""
WITH {GENRE_MODEL}, {EVENTS}
SELECT *, rmse < 0.8649 AS meets_target FROM (
    SELECT CAST({RATED_AT} AS DATE) AS day, count(*) AS n,
        count(item_effect + user_effect) AS n_scored,
        sqrt(avg((mu + item_effect + user_effect + genres_effect - rating) ^ 2)) AS rmse
    FROM events LEFT JOIN item_terms USING (item_id) LEFT JOIN by_user USING (user_id)
    WHERE {VALID_RATING} AND {VALID_TIME} GROUP BY ALL)"""


def stream_score_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score a stream of prediction requests with the saved regularized model."""
    tables = Tables(spark, sf_dir)
    folder = job_folder(spark, "answers")
    model = load_or_fit_bias_model(
        spark, folder, lambda: fit_regularized(filter_valid_ratings(tables.ratings))
    )
    return serve_predictions(model, tables.stream("score_requests"), folder).catch_up()


STREAM_SCORE_REQUESTS_SQL = f"""
WITH {REGULARIZED_MODEL}
SELECT request_id, user_id, item_id, u IS NOT NULL AS known_user, m IS NOT NULL AS known_item,
    (FROM overall) + coalesce(u, 0) + coalesce(m, 0) AS pred
FROM (SELECT DISTINCT * FROM score_requests)
LEFT JOIN by_user USING (user_id) LEFT JOIN by_item USING (item_id)"""


def stream_request_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each prediction request to the ratings that follow it within a day."""
    tables = Tables(spark, sf_dir)
    folder = job_folder(spark, "outcomes")
    model = load_or_fit_bias_model(
        spark, folder, lambda: fit_regularized(filter_valid_ratings(tables.ratings))
    )
    requests = tables.stream("score_requests")
    feed = tables.stream("rating_feed")
    return match_outcomes(model, requests, feed, folder).catch_up()


STREAM_REQUEST_OUTCOMES_SQL = f"""
WITH {REGULARIZED_MODEL}, {EVENTS},
asked AS (SELECT DISTINCT * EXCLUDE (ts), ts AS asked_at FROM score_requests WHERE {VALID_TIME})
SELECT request_id, event_id, ts - asked_at AS wait_seconds, rating,
    (FROM overall) + coalesce(u, 0) + coalesce(m, 0) AS pred
FROM asked JOIN events USING (user_id, item_id)
LEFT JOIN by_user USING (user_id) LEFT JOIN by_item USING (item_id)
WHERE isfinite(rating) AND {VALID_TIME} AND ts BETWEEN asked_at AND asked_at + 86400"""


def stream_user_effects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update each active user's bias, holding the global mean and movie effects fixed."""
    tables = Tables(spark, sf_dir)
    folder = job_folder(spark, "user-effects")
    model = load_or_fit_bias_model(
        spark, folder, lambda: fit_biases(filter_valid_ratings(tables.ratings))
    )
    return track_user_effects(model, tables.stream("rating_feed"), folder).catch_up()


STREAM_USER_EFFECTS_SQL = f"""
WITH {GENRE_MODEL}, {EVENTS}
SELECT user_id, count(*) AS n, count(event_id) AS n_new, avg(rating - mu - item_effect) AS effect
FROM (SELECT * FROM ratings UNION ALL BY NAME SELECT * FROM events) JOIN by_item USING (item_id)
WHERE {VALID_RATING} GROUP BY user_id HAVING count(event_id) > 0"""


def stream_factor_updates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update the saved factor model from the feed, for existing and new users and movies."""
    tables = Tables(spark, sf_dir)
    feed = tables.stream("rating_feed")
    folder = job_folder(spark, "live-factor-model")
    _, entries = learn_from_stream(
        *resolve_model_version(tables), feed, tables.movies, folder
    )
    return entries


def mf_update_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure user and movie drift in the feed-updated factor model before it is promoted."""
    tables = Tables(spark, sf_dir)
    feed = tables.stream("rating_feed")
    folder = job_folder(spark, "live-factor-model")
    store, base_version = resolve_model_version(tables)
    updated_version, _ = learn_from_stream(
        store, base_version, feed, tables.movies, folder
    )
    return compute_drift(
        store.load(base_version.name), store.load(updated_version.name)
    )


# The mf_update_drift columns that are independent of the factor vectors and batch boundaries.
DRIFT_COUNTS_SQL = f"""
WITH {EVENTS},
per_key AS (
    SELECT side, count(row_id) AS n_old, count(event_id) AS n_more FROM (
        SELECT unnest(['user', 'item']) AS side, unnest([user_id, item_id]) AS id, row_id, event_id
        FROM (FROM ratings UNION ALL BY NAME FROM events) WHERE {VALID_RATING})
    GROUP BY side, id)
SELECT side, CAST(if(n_old = 0, 0, length(CAST(n_old AS VARCHAR))) AS INT) AS band,
    count(*) AS n_keys, count(*) FILTER (n_more > 0) AS n_updated,
    CAST(sum(n_more) AS BIGINT) AS n_ratings
FROM per_key GROUP BY ALL"""
