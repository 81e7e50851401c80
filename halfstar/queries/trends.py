"""Queries for rating trends by year, hour and weekday."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.models.bias import fit_genre_model
from halfstar.models.evaluation import decompose_yearly_means
from halfstar.operators.entities import filter_valid_ratings
from halfstar.operators.tallies import rating_by_time_unit, time_slot_tallies
from halfstar.operators.trends import calendar_trends, genre_trends, item_trends
from halfstar.queries.shared_sql import (
    GENRE_MODEL,
    HOUR,
    SINGLE_GENRES,
    TALLY,
    VALID_TIME,
    WEEKDAY,
    YEAR,
)
from halfstar.sources.tables import Tables

# Local quadratic regression (LOESS) over `points (series, x, y)`, solved by Cramer's rule.
_SMOOTHED = """
distances AS (
    SELECT a.series, a.x, a.y, CAST(b.x - a.x AS DOUBLE) AS d, b.y - a.y AS dy,
        row_number() OVER (PARTITION BY a.series, a.x ORDER BY abs(b.x - a.x)) AS nearness,
        count(*) OVER (PARTITION BY a.series, a.x) AS m
    FROM points a JOIN points b USING (series)),
scaled AS (
    SELECT *, d / nullif(max(abs(d)) FILTER (nearness = floor(0.75 * m))
        OVER (PARTITION BY series, x), 0) AS t
    FROM distances),
moments AS (
    SELECT series, x, y, count(w) AS n_weighted, sum(w) AS s0, sum(w * t) AS s1,
        sum(w * t ^ 2) AS s2, sum(w * t ^ 3) AS s3, sum(w * t ^ 4) AS s4,
        sum(w * dy) AS y0, sum(w * dy * t) AS y1, sum(w * dy * t ^ 2) AS y2
    FROM (SELECT *, CASE WHEN abs(t) < 1 THEN (1 - abs(t) ^ 3) ^ 3 END AS w FROM scaled)
    GROUP BY ALL),
smoothed_points AS (
    SELECT series, x, y, y + if(n_weighted < 3, 0,
        (y0 * (s2 * s4 - s3 * s3) - y1 * (s1 * s4 - s2 * s3) + y2 * (s1 * s3 - s2 * s2))
        / (s0 * (s2 * s4 - s3 * s3) - s1 * (s1 * s4 - s2 * s3) + s2 * (s1 * s3 - s2 * s2)))
        AS smoothed
    FROM moments)"""


def rating_by_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute rating volume and mean rating by the year of the rating timestamp."""
    return rating_by_time_unit(Tables(spark, sf_dir).ratings, "year")


RATING_BY_YEAR_SQL = f"SELECT {YEAR} AS year, {TALLY} FROM ratings GROUP BY ALL"


def rating_by_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute rating volume and mean rating by UTC hour of the day."""
    return rating_by_time_unit(Tables(spark, sf_dir).ratings, "hour")


RATING_BY_HOUR_SQL = f"SELECT {HOUR} AS hour, {TALLY} FROM ratings GROUP BY ALL"


def rating_by_weekday(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute rating volume and mean rating by day of the week (1 = Sunday)."""
    return rating_by_time_unit(Tables(spark, sf_dir).ratings, "weekday")


RATING_BY_WEEKDAY_SQL = (
    f"SELECT {WEEKDAY} AS weekday, {TALLY} FROM ratings GROUP BY ALL"
)


def smoothed_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Smooth the mean rating by year, hour and weekday, and the volume by hour and weekday."""
    return smoothed_trend_errors(spark, sf_dir).drop("std_error")


SMOOTHED_TREND_SQL = f"""
WITH dated AS (SELECT * FROM ratings WHERE isfinite(rating) AND {VALID_TIME}),
points AS (
    SELECT 'rating_by_year' AS series, {YEAR} AS x, avg(rating) AS y FROM dated GROUP BY 2
    UNION ALL SELECT 'rating_by_hour', {HOUR}, avg(rating) FROM dated GROUP BY 2
    UNION ALL SELECT 'rating_by_weekday', {WEEKDAY}, log10(avg(rating)) FROM dated
        GROUP BY 2 HAVING avg(rating) > 0
    UNION ALL SELECT 'count_by_hour', {HOUR}, log10(count(*)) FROM dated GROUP BY 2
    UNION ALL SELECT 'count_by_weekday', {WEEKDAY}, log10(count(*)) FROM dated GROUP BY 2),
{_SMOOTHED}
SELECT * FROM smoothed_points"""


def smoothed_trend_errors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the smoothed trends with standard errors for plotting confidence bands."""
    return calendar_trends(time_slot_tallies(Tables(spark, sf_dir).ratings))


def smoothed_item_trends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Smooth each movie's yearly mean rating to show its trend over time."""
    return item_trends(Tables(spark, sf_dir).ratings).drop("std_error")


SMOOTHED_ITEM_TRENDS_SQL = f"""
WITH points AS (
    SELECT item_id AS series, {YEAR} AS x, avg(rating) AS y, count(*) AS n
    FROM ratings WHERE item_id IS NOT NULL AND isfinite(rating) AND {VALID_TIME} GROUP BY ALL),
{_SMOOTHED}
SELECT series AS item_id, x AS year, n, points.y AS avg_rating, smoothed
FROM points JOIN smoothed_points USING (series, x)"""


def smoothed_genre_trends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Smooth each individual genre's yearly mean rating to show its trend over time."""
    tables = Tables(spark, sf_dir)
    return genre_trends(tables.ratings, tables.movies).drop("std_error")


SMOOTHED_GENRE_TRENDS_SQL = f"""
WITH {SINGLE_GENRES},
points AS (
    SELECT genre AS series, {YEAR} AS x, avg(rating) AS y, count(*) AS n
    FROM ratings JOIN single_genres USING (item_id)
    WHERE isfinite(rating) AND {VALID_TIME} GROUP BY ALL),
{_SMOOTHED}
SELECT series AS genre, x AS year, n, points.y AS avg_rating, smoothed
FROM points JOIN smoothed_points USING (series, x)"""


def year_trend_decomposition(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decompose each year's mean rating into movie, user and genre effects and a residual."""
    tables = Tables(spark, sf_dir)
    ratings = filter_valid_ratings(tables.ratings)
    return decompose_yearly_means(fit_genre_model(ratings, tables.movies), ratings)


YEAR_TREND_DECOMPOSITION_SQL = f"""
WITH {GENRE_MODEL}
SELECT {YEAR} AS year, count(*) AS n, avg(rating) AS avg_rating, avg(item_effect) AS item_part,
    avg(user_effect) AS user_part, avg(genres_effect) AS genres_part,
    avg(rating - pred) AS remainder
FROM fitted GROUP BY ALL"""
