"""Queries that create holdout splits and separate known from cold-start users and movies."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.defaults import VALIDATION_FRACTION
from halfstar.functions.ratings import is_finite_rating
from halfstar.functions.times import utc_year
from halfstar.operators import entities, splits
from halfstar.plans.ingest import ingest_archive
from halfstar.plans.study_sets import prepare_sets
from halfstar.queries.shared_sql import YEAR
from halfstar.sources.archive import Archive
from halfstar.sources.storage import job_folder
from halfstar.sources.tables import Tables

_RATING_COLUMNS = ("user_id", "item_id", "rating")


def stratified_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draw a reproducible 10% sample stratified by rating quartile, with exact stratum sizes."""
    finite_ratings = Tables(spark, sf_dir).ratings.filter(is_finite_rating())
    return splits.stratified_draw(
        finite_ratings.select("row_id", "rating"), VALIDATION_FRACTION
    )


def holdout_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hold out about 10% for validation, moving cold-start rows back to the development set."""
    ratings = entities.filter_valid_ratings(Tables(spark, sf_dir).ratings)
    return splits.holdout_split(ratings.select("row_id", *_RATING_COLUMNS))


def train_test_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split 80/20 into train and test, dropping test rows whose user or movie is not in train."""
    ratings = entities.filter_valid_ratings(Tables(spark, sf_dir).ratings)
    return splits.train_test_split(ratings.select("row_id", *_RATING_COLUMNS)).drop(
        "drawn"
    )


def prepare_study_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest a raw archive and write the development, validation, train and test sets."""
    folder = job_folder(spark, "study-sets")
    ingested = ingest_archive(Archive.open(spark, sf_dir), f"{folder}/ingest")
    study_sets = prepare_sets(ingested.ratings, f"{folder}/sets", row_key="line_no")
    return study_sets.assignment().select(
        "line_no", *_RATING_COLUMNS, "first_draw", "subset"
    )


def known_entities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return held-out ratings whose user and movie both appear in the ratings table."""
    tables = Tables(spark, sf_dir)
    return entities.filter_known_rows(tables.probe_ratings, tables.ratings)


KNOWN_ENTITIES_SQL = """
SELECT * FROM probe_ratings
WHERE user_id IN (SELECT user_id FROM ratings) AND item_id IN (SELECT item_id FROM ratings)"""


def cold_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return held-out ratings with a cold-start user or movie, flagging which is unseen."""
    tables = Tables(spark, sf_dir)
    return entities.filter_cold_start_rows(tables.probe_ratings, tables.ratings)


COLD_ROWS_SQL = """
SELECT * FROM (
    SELECT *, (user_id IN (SELECT user_id FROM ratings)) IS NOT TRUE AS cold_user,
        (item_id IN (SELECT item_id FROM ratings)) IS NOT TRUE AS cold_item
    FROM probe_ratings)
WHERE cold_user OR cold_item"""


def yearly_turnover(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return exact counts of new, retained and churned users and movies per year."""
    turnover = entities.compute_turnover(Tables(spark, sf_dir).ratings, utc_year())
    return turnover.withColumnRenamed("period", "year")


YEARLY_TURNOVER_SQL = f"""
WITH active AS (
    SELECT DISTINCT unnest(['user', 'item']) AS side, unnest([user_id, item_id]) AS id,
        {YEAR} AS year
    FROM ratings),
visits AS (
    SELECT *, lag(year) OVER own AS year_before, lead(year) OVER own AS year_after
    FROM active WHERE id IS NOT NULL AND year IS NOT NULL
    WINDOW own AS (PARTITION BY side, id ORDER BY year))
SELECT side, year, count(*) AS n_active, count(*) - count(year_before) AS n_new,
    count(*) FILTER (year_before = year - 1) AS n_retained, count(*) - count(year_after) AS n_last,
    CAST(sum(n_new) OVER (PARTITION BY side ORDER BY year) AS BIGINT) AS n_seen
FROM visits GROUP BY side, year"""
